"""The content flag, as stored by several writer versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored spellings mapped to the canonical flag strings; anything else passes unchanged.
FALSE_SPELLINGS = ["N", "false"]
TRUE_SPELLINGS = ["Y", "true"]


def normalize_flag(c: Column | str) -> Column:
    """'N'/'false' to 'False', 'Y'/'true' to 'True'; other strings and null unchanged.

    Matching is exact and case-sensitive, without trimming.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = col.cast("string")
    return (
        F.when(s.isin(*FALSE_SPELLINGS), F.lit("False"))
        .when(s.isin(*TRUE_SPELLINGS), F.lit("True"))
        .otherwise(s)
    )


def flag_string(c: Column | str) -> Column:
    """A boolean flag written the way the newest store writer spells it: 'true' or 'false'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col, F.lit("true")).when(~col, F.lit("false"))
