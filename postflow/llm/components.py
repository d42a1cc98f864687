"""Connected components of a graph whose links may not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, to_smaller: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    if to_smaller:
        near = links
    else:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"), F.col("a").alias("at"), F.col("b").alias("old"))
    if to_smaller:
        own = least.select("a", F.col("least").alias("b"))
        return moved.select("a", "b").unionByName(own)
    return moved.where(F.col("old") > F.col("at")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of ``links`` (``a``, ``b``).

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until every node links to the smallest node of its component. Each round
    is checkpointed. Nodes without links do not appear.
    """
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        large = _star(current, to_smaller=False)
        current = _star(large, to_smaller=True).where("a <> b").distinct().checkpoint()
        summary = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if summary == state:
            break
        state = summary
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
