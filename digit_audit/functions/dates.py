"""Calendar dates that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(timestamp: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(local: str | Column) -> Column:
    """The hour, as a timestamp, of a time stored without a zone and meant as UTC."""
    return F.make_timestamp(
        F.year(local), F.month(local), F.day(local), F.hour(local), F.lit(0), F.lit(0), F.lit("UTC")
    )
