"""Trade reports: replay removal and daily bars.

Replays repeat a report exactly under the same ``trade_id``.  Deduplication
is a ``groupBy(trade_id)`` with ``min_by`` (earliest ``ingested_at``), which
Spark combines map-side; a trade id has a handful of copies at most, so no
group is large even when one symbol holds a third of the prints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digit_audit.functions.dates import utc_date
from digit_audit.functions.digits import is_positive_finite

PRINT_COLUMNS = ("trade_id", "symbol", "venue_code", "trade_ts", "price", "size", "conditions", "ingested_at")


def distinct_prints(prints: DataFrame, columns: tuple[str, ...] = PRINT_COLUMNS) -> DataFrame:
    """One row per ``trade_id``: the copy that arrived first; columns unchanged."""
    others = [c for c in columns if c != "trade_id"]
    order = F.struct(F.col("ingested_at"), *[F.col(c) for c in others if c not in ("ingested_at", "conditions")])
    payload = F.struct(*[F.col(c) for c in others])
    return prints.groupBy("trade_id").agg(F.min_by(payload, order).alias("p")).select("trade_id", *[F.col(f"p.{c}").alias(c) for c in others])


def daily_bars(prints: DataFrame) -> DataFrame:
    """Daily OHLCV bars per symbol from distinct prints with positive price and size.

    open: price at the earliest ``trade_ts`` (ties: smallest trade id);
    close: at the latest (ties: largest trade id).
    """
    trades = distinct_trade_values(prints, ("symbol",), ("trade_ts", "price", "size")).where(
        is_positive_finite(F.col("price")) & F.col("size").isNotNull() & (F.col("size") > 0)
    )
    micros = F.unix_micros(F.col("trade_ts"))
    return (
        trades.withColumn("date", utc_date("trade_ts"))
        .groupBy("symbol", "date")
        .agg(
            F.max_by(F.col("price"), F.struct(-micros, -F.col("trade_id"))).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by(F.col("price"), F.struct(micros, F.col("trade_id"))).alias("close"),
            F.sum("size").cast("double").alias("volume"),
            F.count(F.lit(1)).alias("n_trades"),
        )
    )


def distinct_trade_values(prints: DataFrame, keys: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """One row per trade id with its grouping ``keys`` and fixed-width ``values``.

    Copies of a trade id are identical rows, so grouping by the id together
    with its keys is grouping by the id.  Each value is taken from the
    earliest arrival with ``min_by`` over fixed-width types, which keeps the
    aggregate hash-based with map-side combining (no sort of all prints).
    """
    return prints.groupBy("trade_id", *keys).agg(
        *[F.min_by(F.col(v), F.col("ingested_at")).alias(v) for v in values]
    )
