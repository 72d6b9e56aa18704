"""Instrument listings: which listing was active for a symbol on a day.

The listing side is a dimension table (hundreds of rows per 100 MB of
data).  It is broadcast only after its row count has been checked against a
bound (``broadcast_if_small``); above the bound the joins stay ordinary
shuffle joins, which AQE's skew handling splits when one ticker is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast to every task (rows; ~100 bytes each).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def active_on(day: Column, listed_on: Column, delisted_on: Column) -> Column:
    return (listed_on <= day) & (delisted_on.isNull() | (day <= delisted_on))


def _listing_side(listings: DataFrame, *extra: str) -> DataFrame:
    return broadcast_if_small(
        listings.select(F.col("symbol").alias("l_symbol"), "listed_on", "delisted_on", *extra)
    )


def attribute_listing(bars: DataFrame, listings: DataFrame, keys: Sequence[str] = ("symbol", "date"), day_col: str = "date") -> DataFrame:
    """Each bar (unique on ``keys``) with the listing active for its symbol that day.

    Adds ``listing_id, exchange, sector``; when several listings are active,
    the latest ``listed_on`` then greatest ``listing_id`` wins; NULL when none.
    """
    lst = _listing_side(listings, "listing_id", "exchange", "sector")
    cond = (F.col("symbol") == F.col("l_symbol")) & active_on(F.col(day_col), F.col("listed_on"), F.col("delisted_on"))
    matched = bars.join(lst, cond, "left")
    carried = [c for c in bars.columns if c not in keys]
    best = F.max_by(F.struct("listing_id", "exchange", "sector"), F.struct("listed_on", "listing_id"))
    return (
        matched.groupBy(*keys)
        .agg(*[F.first(c).alias(c) for c in carried], best.alias("l"))
        .select(*keys, *carried, "l.listing_id", "l.exchange", "l.sector")
    )


def latest_listing(listings: DataFrame) -> DataFrame:
    """Per symbol, the listing with the latest ``listed_on`` (ties: greatest id)."""
    return listings.groupBy("symbol").agg(
        F.max_by(F.struct("listing_id", "exchange", "sector"), F.struct("listed_on", "listing_id")).alias("l")
    ).select("symbol", "l.listing_id", "l.exchange", "l.sector")


def unlisted_rows(rows: DataFrame, listings: DataFrame, day_col: str = "day") -> DataFrame:
    """Rows (with ``symbol`` and ``day_col``) that no listing covers that day: a left anti join."""
    lst = _listing_side(listings)
    cond = (F.col("symbol") == F.col("l_symbol")) & active_on(F.col(day_col), F.col("listed_on"), F.col("delisted_on"))
    return rows.join(lst, cond, "left_anti")
