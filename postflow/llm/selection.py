"""Keep chosen rows of a table of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_ID = -(1 << 63)


def id_key(column: str = "doc_id") -> Column:
    """A document id usable as a join key: null ids are equal to each other."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_NO_ID))


def keep_chosen(docs: DataFrame, text_digest: Column, chosen: DataFrame) -> DataFrame:
    """The documents listed in ``chosen`` (``_id_key``, ``_digest``), one row for each entry.

    Id and text digest together name a document, so repeated ids with other
    texts are told apart and of repeated rows one stays. Columns are kept as
    they are.
    """
    keys = ["_id_key", "_digest"]
    keyed = docs.select(F.struct("*").alias("document"), id_key().alias("_id_key"), text_digest.alias("_digest"))
    return keyed.join(chosen.select(keys), keys, "left_semi").dropDuplicates(keys).select("document.*")
