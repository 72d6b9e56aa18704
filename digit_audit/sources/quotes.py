"""Landed daily quotes: normalizing, choosing current bars, validation and ingest.

A landed bar may arrive several times (late files, restatements, files loaded
twice).  All deduplication here is a grouped aggregate with map-side
combining (``max_by``, ``count``), never a collect of a whole group, so a
ticker with a third of all bars still spreads over many tasks by date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType
from pyspark.sql import functions as F

from digit_audit.functions.dates import utc_date
from digit_audit.operators.copies import expand_copies
from digit_audit.sources.listings import broadcast_if_small
from digit_audit.sources.store import run_folder

START_DATE = _dt.date(2000, 1, 1)

BAR_VALUES = ("open", "high", "low", "close", "adjusted", "volume")
LANDING_COLUMNS = ("symbol", "date", *BAR_VALUES, "source_file", "ingested_at")
QUOTE_COLUMNS = ("date", "open", "high", "low", "close", "volume", "symbol")


def normalize_symbol(symbol: Column) -> Column:
    """Ticker as compared across tables: trimmed and upper case."""
    return F.upper(F.trim(symbol))


def valid_close(close: Column) -> Column:
    """Close present, not NaN and above zero (a failing bar is dropped whole)."""
    return close.isNotNull() & ~F.isnan(close) & (close > 0)


def delivery_order() -> Column:
    """Newest delivery first: latest ``ingested_at``, then greatest ``source_file``.

    Rows tied on both should be equal; if they are not, the bar values break
    the tie (greatest first, NULL lowest) so the choice is still repeatable.
    """
    return F.struct(F.col("ingested_at"), F.col("source_file"), *[F.col(c) for c in BAR_VALUES])


def current_bars(landing: DataFrame) -> DataFrame:
    """Newest delivery per (normalized symbol, date); NULL dates are ignored.

    Values are copied unchanged from the chosen row, bad ones included.
    """
    rows = landing.where(F.col("date").isNotNull()).withColumn("symbol", normalize_symbol(F.col("symbol")))
    picked = rows.groupBy("symbol", "date").agg(
        F.max_by(F.struct(*[F.col(c) for c in LANDING_COLUMNS if c not in ("symbol", "date")]), delivery_order()).alias("bar")
    )
    return picked.select("symbol", "date", "bar.*")


def first_deliveries(landing: DataFrame) -> DataFrame:
    """Earliest delivery per (normalized symbol, date): the bars as first reported.

    Earliest ``ingested_at`` wins, then the greatest ``source_file``, then the
    greatest bar values, mirroring the order used for current bars.
    """
    rows = landing.where(F.col("date").isNotNull()).withColumn("symbol", normalize_symbol(F.col("symbol")))
    order = F.struct(-F.unix_micros(F.col("ingested_at")), F.col("source_file"), *[F.col(c) for c in BAR_VALUES])
    picked = rows.groupBy("symbol", "date").agg(
        F.max_by(F.struct(*[F.col(c) for c in LANDING_COLUMNS if c not in ("symbol", "date")]), order).alias("bar")
    )
    return picked.select("symbol", "date", "bar.*")


def cleaned_quotes(landing: DataFrame, start: _dt.date | None = START_DATE) -> DataFrame:
    """Quote rows ready for testing: symbol normalized, dated from ``start``, valid close."""
    rows = landing.withColumn("symbol", normalize_symbol(F.col("symbol")))
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start))
    return rows.where(valid_close(F.col("close")))


def validate_quotes(landing: DataFrame) -> DataFrame:
    """Route every landed row: ``reason`` is 'valid' or the first failed check.

    Checks in order: 'missing_date', 'bad_close', 'high_below_low', then
    'repeat' for all copies but one of a row identical in every column.
    Identical rows are grouped by all columns (NULL equals NULL, NaN equals
    NaN), counted with map-side combining, and regenerated from their count
    (large groups in parallel chunks), so no sort is needed.
    """
    c = F.col
    first_fail = (
        F.when(c("date").isNull(), "missing_date")
        .when(~valid_close(c("close")), "bad_close")
        .when(c("high").isNotNull() & c("low").isNotNull() & (c("high") < c("low")), "high_below_low")
    )
    checked = landing.withColumn("reason", first_fail)
    failed = checked.where(c("reason").isNotNull())
    counted = checked.where(c("reason").isNull()).groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    passed = (
        expand_copies(counted, "copies")
        .withColumn("reason", F.when(c("copy") == 1, "valid").otherwise("repeat"))
        .drop("copy")
    )
    return failed.unionByName(passed)


def corrected_bars(landing: DataFrame) -> DataFrame:
    """Bars delivered in at least two versions, with first and final close and volume.

    A version is a distinct tuple of the six bar values (NULL equals NULL and
    NaN equals NaN, as in grouping).  Two aggregates: versions per bar, then
    per bar the delivery counts and the earliest and latest deliveries.
    """
    rows = landing.where(F.col("date").isNotNull()).withColumn("symbol", normalize_symbol(F.col("symbol")))
    micros = F.unix_micros(F.col("ingested_at"))
    ties = [F.col(c) for c in BAR_VALUES]
    earliest_first = F.struct(-micros, F.col("source_file"), *ties)  # earliest arrival, then greatest file
    latest_first = F.struct(micros, F.col("source_file"), *ties)
    values = F.struct("close", "volume")
    per_version = rows.groupBy("symbol", "date", *BAR_VALUES).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by(values, earliest_first).alias("earliest"),
        F.max(earliest_first).alias("earliest_key"),
        F.max_by(values, latest_first).alias("latest"),
        F.max(latest_first).alias("latest_key"),
    )
    per_bar = per_version.groupBy("symbol", "date").agg(
        F.sum("deliveries").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max_by(F.col("earliest"), F.col("earliest_key")).alias("first"),
        F.max_by(F.col("latest"), F.col("latest_key")).alias("final"),
    )
    return per_bar.where(F.col("n_versions") >= 2).select(
        "symbol",
        "date",
        F.col("n_deliveries").cast("long").alias("n_deliveries"),
        F.col("n_versions").cast("long").alias("n_versions"),
        F.col("first.close").alias("first_close"),
        F.col("final.close").alias("final_close"),
        F.col("first.volume").alias("first_volume"),
        F.col("final.volume").alias("final_volume"),
    )


def late_arrivals(landing: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per symbol: rows, late rows (delay above ``late_after_days``) and the longest delay."""
    rows = landing.where(F.col("date").isNotNull()).select(
        normalize_symbol(F.col("symbol")).alias("symbol"),
        F.datediff(utc_date("ingested_at"), F.col("date")).alias("delay_days"),
    )
    return (
        rows.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay_days") > late_after_days).alias("n_late"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
        .where(F.col("n_late") > 0)
    )


def requested_symbols(requests: DataFrame) -> DataFrame:
    """Per run and normalized symbol, the earliest requested start date."""
    return (
        requests.select("run_name", normalize_symbol(F.col("symbol")).alias("symbol"), "start_date")
        .groupBy("run_name", "symbol")
        .agg(F.min("start_date").alias("start_date"))
    )


def ingest_quotes(landing: DataFrame, requests: DataFrame) -> DataFrame:
    """Landed rows of each run's requested symbols from their start dates, valid close only.

    Output ``run_name, date, open, high, low, close, volume, symbol``; every
    matching landed row is kept, repeats included.  The requests (one row per
    run and symbol) are broadcast after a size check, so a ticker holding a
    large share of the bars is never gathered into one join task.
    """
    rows = landing.where(F.col("date").isNotNull() & valid_close(F.col("close"))).select(
        normalize_symbol(F.col("symbol")).alias("symbol"), "date", "open", "high", "low", "close", "volume"
    )
    wanted = broadcast_if_small(requested_symbols(requests))
    joined = rows.join(wanted, "symbol").where(F.col("date") >= F.col("start_date"))
    return joined.select("run_name", *QUOTE_COLUMNS)


def ingest_status(landing: DataFrame, requests: DataFrame) -> DataFrame:
    """Per run and requested symbol: 'ok' when the feed holds the symbol at all, and rows kept."""
    wanted = requested_symbols(requests)
    known = landing.select(normalize_symbol(F.col("symbol")).alias("symbol")).distinct().withColumn("known", F.lit(True))
    kept = ingest_quotes(landing, requests).groupBy("run_name", "symbol").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        wanted.join(known, "symbol", "left")
        .join(kept, ["run_name", "symbol"], "left")
        .select(
            "run_name",
            "symbol",
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
            F.when(F.col("known"), "ok").otherwise("missing").alias("status"),
        )
    )


def ingested_row_counts(landing: DataFrame, requests: DataFrame) -> DataFrame:
    """Kept rows per run and symbol, run totals (symbol NULL) and a grand total (both NULL).

    The counts per run and symbol are stored, so that the totals need no second
    scan; runs that kept nothing get a zero total from the request list.
    """
    folder = run_folder(landing.sparkSession, "ingested_row_counts")
    counted = ingest_quotes(landing, requests).groupBy("run_name", "symbol").agg(F.count(F.lit(1)).alias("n_rows"))
    counted.write.parquet(folder)
    per_symbol = landing.sparkSession.read.schema(counted.schema).parquet(folder)
    runs = requests.select("run_name").distinct()
    run_totals = per_symbol.groupBy("run_name").agg(F.sum("n_rows").alias("n_rows"))
    per_run = runs.join(run_totals, "run_name", "left").select(
        "run_name", F.lit(None).cast("string").alias("symbol"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )
    grand = per_run.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows")).select(
        F.lit(None).cast("string").alias("run_name"), F.lit(None).cast("string").alias("symbol"), "n_rows"
    )
    return per_symbol.select("run_name", "symbol", F.col("n_rows").cast("long")).unionByName(per_run).unionByName(grand)


def scan_landed_quotes(spark, paths: list[str], fmt: str = "csv", options: dict | None = None) -> DataFrame:
    """Scan landed vendor files (any number of paths, one scan) into the landing shape.

    Files carry ``date, open, high, low, close, adjusted, volume, symbol`` with
    a header; ``source_file`` and ``ingested_at`` come from each file's name
    and modification time.  Malformed fields read as NULL (permissive mode),
    so one bad file never stops the load; validation quarantines such rows.
    """
    schema = StructType(
        [StructField("date", DateType()), *[StructField(c, DoubleType()) for c in BAR_VALUES], StructField("symbol", StringType())]
    )
    reader = spark.read.format(fmt).schema(schema).option("mode", "PERMISSIVE")
    if fmt == "csv":
        reader = reader.option("header", True)
    rows = reader.options(**(options or {})).load(paths)
    return rows.select(
        "symbol",
        "date",
        *BAR_VALUES,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
    )
