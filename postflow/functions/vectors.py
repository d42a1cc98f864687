"""Conversions between stored embeddings (arrays of doubles) and ML vectors."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def embedding_vector(c: Column | str) -> Column:
    """A stored embedding as a dense ML vector (null stays null), computed in the JVM."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), array_to_vector(col))


def vector_values(c: Column | str) -> Column:
    """An ML vector back to an array of doubles (null stays null)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), vector_to_array(col))
