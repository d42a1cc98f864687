"""Words and whitespace as every corpus operator here understands them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, newline, vertical tab, form feed and carriage return separate words.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def whole_text(name: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order, repeats included."""
    return F.array_remove(F.split(text, BLANK_RUN), "")


def count_of(pattern: str, text: Column) -> Column:
    """How often ``pattern`` matches in ``text``."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")
