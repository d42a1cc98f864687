"""Dates that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC date of an epoch time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))
