"""postflow: Spark jobs for social-media post analytics.

The package ingests landed channel feeds (in batch or as a stream), keeps a
post document store and a time-series store of metric points, embeds post
text as mean word vectors, computes bucketed dashboard series and
histograms, fits least-squares lines, and trains, compares, saves and
applies models that predict a post's length, content flag and channel.

Layout:

* ``functions`` -- Column-level helpers (text, flags, parsing).
* ``sources``   -- table readers with declared schemas, and store writers.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- whole jobs: read tables from a folder, compose operators.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
