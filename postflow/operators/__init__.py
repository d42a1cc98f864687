"""DataFrame-to-DataFrame building blocks of the post analytics jobs."""
