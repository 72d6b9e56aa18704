"""Keeping the current daily-bar table, and audits of current bars.

Current bars are the newest delivery per (symbol, date).  ``QuoteStore`` only ever
adds rows: a merge appends the bars that are newer than the stored ones, and readers
take the newest.  A stop in the middle of a merge therefore loses nothing, and
merging again adds what is missing.  Months that were changed often start afresh, so
the work of a merge does not grow with the merges before it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql import functions as F

from digit_audit.functions.grading import first_digit_level
from digit_audit.operators.fit import first_digit_counts, first_digit_mad, mad_from_counts
from digit_audit.operators.histogram import dense_histograms, digit_counts
from digit_audit.operators.series import measure_values
from digit_audit.plans.audit import with_label
from digit_audit.plans.listing_audits import current_series_verdicts
from digit_audit.sources.quotes import (
    BAR_VALUES,
    LANDING_COLUMNS,
    START_DATE,
    cleaned_quotes,
    corrected_bars,
    current_bars,
    first_deliveries,
    late_arrivals,
    validate_quotes,
    valid_close,
)
from digit_audit.sources.landed_files import LandedFiles, with_arrival
from digit_audit.sources.store import folder_exists, run_folder
from digit_audit.sources.tables import QUOTE_LANDING_SCHEMA, read_table

BAR_KEY = ("symbol", "date")
EDITION_SCHEMA = "bar_month string, edition int, started_with long"

log = logging.getLogger(__name__)


class QuoteStore:
    """Current bars by month, each month in editions ``bars/bar_month=YYYY-MM/edition=N``.

    An edition starts with a month's current bars and takes up later changes.  Once it
    holds twice the rows that it started with, the next one is written.  So a merge reads
    at most about twice the current bars of the months that it touches, however many
    merges came before.  A new edition counts from its line in ``editions`` on, which is
    written last; rows that a stop leaves elsewhere are never read or do no harm.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table_path = f"{path.rstrip('/')}/bars"
        self.editions_path = f"{path.rstrip('/')}/editions"

    def editions(self) -> dict[str, tuple[int, int]]:
        """Per month the number of its latest edition and the rows that this one started with."""
        if not folder_exists(self.spark, self.editions_path):
            return {}
        lines = self.spark.read.schema(EDITION_SCHEMA).parquet(self.editions_path)
        latest = lines.groupBy("bar_month").agg(F.max(F.struct("edition", "started_with")).alias("latest"))
        return {r["bar_month"]: tuple(r["latest"]) for r in latest.collect()}

    def _rows(self, editions: dict[str, int]) -> DataFrame:
        """All stored rows of the given edition of each month."""
        schema = StructType([*QUOTE_LANDING_SCHEMA.fields, StructField("bar_month", StringType())])
        if not editions:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.table_path}/bar_month={month}/edition={n}" for month, n in editions.items()]
        return self.spark.read.schema(schema).option("basePath", self.table_path).parquet(*folders)

    def _append(self, rows: DataFrame, editions: dict[str, int]) -> None:
        """Add ``rows`` (with ``bar_month``) to the given edition of their month."""
        number = F.create_map(*[F.lit(x) for entry in editions.items() for x in entry])[F.col("bar_month")]
        rows = rows.select(*LANDING_COLUMNS, "bar_month", number.alias("edition")).hint("rebalance", "bar_month")
        rows.write.mode("append").partitionBy("bar_month", "edition").parquet(self.table_path)

    def _start(self, editions: dict[str, int], sizes: dict[str, int]) -> None:
        """Make editions count whose rows are all written."""
        lines = [(month, n, sizes[month]) for month, n in editions.items()]
        self.spark.createDataFrame(lines, EDITION_SCHEMA).coalesce(1).write.mode("append").parquet(self.editions_path)

    def _sizes(self, editions: dict[str, int]) -> dict[str, int]:
        """Stored rows per month, which Parquet footers tell."""
        return {r["bar_month"]: r["count"] for r in self._rows(editions).groupBy("bar_month").count().collect()}

    def current(self, months: list[str] | None = None) -> DataFrame:
        """The newest delivery of every bar, of all months or of some."""
        latest = {month: n for month, (n, _) in self.editions().items() if months is None or month in months}
        return current_bars(self._rows(latest).select(*LANDING_COLUMNS)).select(*LANDING_COLUMNS)

    def merge(self, landed: DataFrame) -> dict[str, int]:
        """Add landed bars that are new or newer than the stored ones; returns both counts."""
        month = F.date_format("date", "yyyy-MM").alias("bar_month")
        months = [r["bar_month"] for r in landed.where("date IS NOT NULL").select(month).distinct().collect()]
        order = F.struct("ingested_at", "source_file", *BAR_VALUES)
        stored = self.current(months).select(*BAR_KEY, order.alias("stored"))
        is_new, is_newer = F.col("stored").isNull(), order > F.col("stored")
        changed = current_bars(landed).join(stored, list(BAR_KEY), "left").where(is_new | is_newer).select("*", month).persist()
        counted = changed.groupBy("bar_month").agg(F.count_if(is_new).alias("inserted"), F.count_if(~is_new).alias("replaced")).collect()
        if counted:
            known = self.editions()
            self._append(changed, {r["bar_month"]: known.get(r["bar_month"], (0, 0))[0] for r in counted})
            new = {r["bar_month"]: r["inserted"] for r in counted if r["bar_month"] not in known}
            if new:
                self._start(dict.fromkeys(new, 0), new)
            self._renew({r["bar_month"]: known[r["bar_month"]] for r in counted if r["bar_month"] in known})
        changed.unpersist()
        return {name: sum(r[name] for r in counted) for name in ("inserted", "replaced")}

    def _renew(self, editions: dict[str, tuple[int, int]]) -> None:
        """Start the next edition of months that hold twice the rows that their present one started with."""
        sizes = self._sizes({month: n for month, (n, _) in editions.items()})
        following = {month: n + 1 for month, (n, began) in editions.items() if sizes[month] >= 2 * began}
        if following:
            bars = self.current(list(following)).withColumn("bar_month", F.date_format("date", "yyyy-MM"))
            self._append(bars, following)
            self._start(following, self._sizes(following))


def quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed deliveries into a fresh current-quote table and return it."""
    store = QuoteStore(spark, run_folder(spark, "quote_upsert"))
    counts = store.merge(read_table(spark, data_dir, "quote_landing"))
    log.info("merged landed quotes: %d inserted, %d replaced", counts["inserted"], counts["replaced"])
    return store.current()


def incremental_upsert(spark: SparkSession, landing: DataFrame, store_path: str, max_files: int | None = None) -> DataFrame:
    """Current bars after taking landed files one by one, in order of arrival.

    A stopped job carries on with the next file; ``max_files`` stops after that many.
    """
    files = LandedFiles(spark, store_path)
    files.store(with_arrival(landing))
    log.info("published %d landed files", files.publish(max_files))
    return current_bars(files.published().select(*LANDING_COLUMNS))


def quote_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-quote table kept up to date file by file as landed files arrive."""
    landing = read_table(spark, data_dir, "quote_landing")
    return incremental_upsert(spark, landing, run_folder(spark, "quote_incremental_upsert"))


def quote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes every landed row to the clean set or quarantine, stored by reason."""
    folder = run_folder(spark, "quote_validation")
    routed = validate_quotes(read_table(spark, data_dir, "quote_landing"))
    # Valid rows land in reason=valid (the clean set), the rest in their quarantine partitions.
    routed.hint("rebalance", "reason").write.mode("overwrite").partitionBy("reason").parquet(f"{folder}/routed")
    schema = StructType([*QUOTE_LANDING_SCHEMA.fields, StructField("reason", StringType())])
    stored = spark.read.schema(schema).parquet(f"{folder}/routed")
    log.info("validated landed quotes: %s", {r["reason"]: r["count"] for r in stored.groupBy("reason").count().collect()})
    return stored.select("symbol", "date", "close", "source_file", "ingested_at", "reason")


def quote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose values changed between deliveries."""
    return corrected_bars(read_table(spark, data_dir, "quote_landing"))


def late_quote_arrivals(spark: SparkSession, data_dir: str, late_after_days: int = 3) -> DataFrame:
    """Per symbol, landed bars that arrived late and the longest delay."""
    return late_arrivals(read_table(spark, data_dir, "quote_landing"), late_after_days)


def current_quote_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades and verdicts of the current, deduplicated bars."""
    bars = current_bars(read_table(spark, data_dir, "quote_landing"))
    verdicts = with_label(current_series_verdicts(bars))
    return verdicts.select("label", "n", "d1", "d12", "d123", "d2", "d3", "oct1", "hex1", "final_grade")


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the verdict on bars as first delivered beside the verdict on current bars.

    Restated and late deliveries change closes and volumes; a series whose
    verdict differs between the two shows that corrections alter the audit's
    outcome.  One row per series present in either; ``changed`` is true when
    the verdicts differ (two NULL verdicts agree).
    """
    landing = read_table(spark, data_dir, "quote_landing")
    first = with_label(current_series_verdicts(first_deliveries(landing))).select(
        "label", F.col("n").alias("n_first"), F.col("final_grade").alias("verdict_first")
    )
    current = with_label(current_series_verdicts(current_bars(landing))).select(
        "label", F.col("n").alias("n_current"), F.col("final_grade").alias("verdict_current")
    )
    both = first.join(current, "label", "full_outer")
    changed = ~F.col("verdict_first").eqNullSafe(F.col("verdict_current")) | F.col("n_first").isNull() | F.col("n_current").isNull()
    return both.select("label", "n_first", "verdict_first", "n_current", "verdict_current", changed.alias("changed"))


def stale_bar_runs(spark: SparkSession, data_dir: str, min_bars: int = 2) -> DataFrame:
    """Runs of consecutive current bars that repeat the previous close with zero volume.

    Feeds keep sending such stale bars for delisted or halted tickers; they
    add repeated leading digits to close series.  A bar is stale when its
    volume is 0 and its close equals the close of the symbol's previous bar.
    Runs of at least ``min_bars`` stale bars are reported with their first and
    last date.  Windows are per symbol over daily bars, whose number per symbol
    is bounded by trading days.
    """
    bars = current_bars(read_table(spark, data_dir, "quote_landing")).select("symbol", "date", "close", "volume")
    by_date = Window.partitionBy("symbol").orderBy("date")
    flagged = bars.withColumn(
        "stale", (F.col("volume") == 0) & (F.col("close") == F.lag("close").over(by_date))
    ).withColumn("stale", F.coalesce("stale", F.lit(False)))
    # Gaps and islands: a new run id starts at every bar that is not stale.
    runs = flagged.withColumn("run", F.sum((~F.col("stale")).cast("int")).over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    stale = runs.where("stale").groupBy("symbol", "run").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
        F.first("close").alias("close"),
    )
    return stale.where(F.col("n_bars") >= min_bars).select("symbol", "first_date", "last_date", "n_bars", "close")


def _current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = current_bars(read_table(spark, data_dir, "quote_landing")).where(valid_close(F.col("close")))
    return measure_values(bars.withColumn("year", F.year("date")), ["symbol", "year"], {"close": "close", "volume": "volume"})


def yearly_first_digit_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current series' first-digit level, year by year."""
    mad = first_digit_mad(_current_values(spark, data_dir), ["symbol", "measure", "year"])
    return mad.select(
        "symbol", "measure", F.col("year").cast("int").alias("year"), "n", "mad_1", first_digit_level(F.col("mad_1")).alias("level")
    )


def first_digit_mad_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly first-digit MAD beside the previous year with data."""
    yearly = yearly_first_digit_conformity(spark, data_dir)
    w = Window.partitionBy("symbol", "measure").orderBy("year")
    return yearly.select(
        "symbol",
        "measure",
        "year",
        "mad_1",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("mad_1").over(w).alias("prev_mad_1"),
    ).withColumn("change", F.col("mad_1") - F.col("prev_mad_1"))


def cumulative_conformity_onset(spark: SparkSession, data_dir: str, cutoff: float = 0.015) -> DataFrame:
    """First year from which a series' cumulative first-digit MAD stays below ``cutoff``.

    Yearly digit counts (nine per series and year) are summed with a running
    window, so only the small yearly table is windowed.
    """
    yearly = first_digit_counts(_current_values(spark, data_dir), ["symbol", "measure", "year"])
    running = Window.partitionBy("symbol", "measure").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    cum = yearly.select(
        "symbol", "measure", "year",
        *[F.sum(c).over(running).alias(c) for c in ["n", *[f"c{b}" for b in range(1, 10)]]],
    ).withColumn("cum_mad", mad_from_counts())
    later = Window.partitionBy("symbol", "measure").orderBy("year").rowsBetween(0, Window.unboundedFollowing)
    flagged = cum.withColumn("stays_below", F.max("cum_mad").over(later) < cutoff)
    return flagged.groupBy("symbol", "measure").agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.min(F.when(F.col("stays_below"), F.col("year"))).cast("int").alias("onset_year"),
        F.max_by("cum_mad", "year").alias("final_mad"),
    )


def incremental_histograms(spark: SparkSession, landing: DataFrame, store_path: str, max_files: int | None = None) -> DataFrame:
    """Dense histograms after adding landed files' digit counts one by one, in order of arrival.

    Each file's counts are stored once, so a restart never adds a file twice.
    """
    values = measure_values(
        cleaned_quotes(with_arrival(landing), START_DATE),
        ["symbol", "source_file", "arrived_at"],
        {"close": "close", "volume": "volume"},
    )
    files = LandedFiles(spark, store_path)
    files.store(digit_counts(values, ["symbol", "measure", "source_file", "arrived_at"]))
    log.info("added %d landed files", files.publish(max_files))
    counts = files.published().groupBy("symbol", "measure", "dimension", "bin").agg(F.sum("observed").alias("observed"))
    dense = dense_histograms(counts, ["symbol", "measure"])
    return with_label(dense).select("label", "dimension", "bin", "bin_label", "observed")


def incremental_histogram_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense histograms kept up to date file by file as landed files arrive."""
    landing = read_table(spark, data_dir, "quote_landing")
    return incremental_histograms(spark, landing, run_folder(spark, "incremental_histogram_update"))
