"""Audits of current bars as they stood at earlier times, and the bars behind a failed one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from digit_audit.functions.dates import utc_date
from digit_audit.functions.grading import NONCONFORMITY, SEVERE
from digit_audit.operators.fit import test_statistics
from digit_audit.operators.histogram import dense_histograms, digit_counts
from digit_audit.operators.series import measure_values
from digit_audit.operators.verdicts import series_verdicts
from digit_audit.plans.audit import Audit, run_audit, with_label
from digit_audit.sources.listings import broadcast_if_small
from digit_audit.sources.quotes import START_DATE, current_bars, delivery_order, normalize_symbol, valid_close
from digit_audit.sources.store import folder_exists, run_folder, stored
from digit_audit.sources.tables import read_table

MEASURES = {"close": "close", "volume": "volume"}
HISTORY_SCHEMA = "label string, n long, mad_1 double, final_grade string, changed boolean, audit_year int"


def failing_series(audit: Audit) -> DataFrame:
    """``keys..., n, mad_1, final_grade, worst`` of each series with a failing verdict.

    ``worst`` holds ``bin, observed, z`` of its most over-represented first two digits: of
    the ninety possible pairs the one with the largest z-score.  It is NULL for series
    whose values have no second digit.
    """
    verdicts = series_verdicts(audit.stats, audit.keys).select(*audit.keys, "n", "mad_1", "final_grade")
    n, p = F.col("n").cast("double"), F.col("expected_share")
    z = (F.col("observed") / n - p) / F.sqrt(p * (1 - p) / n)
    worst = (
        audit.dense.where((F.col("dimension") == "d12") & (F.col("n") > 0))
        .withColumn("z", z)
        .groupBy(*audit.keys)
        .agg(F.max_by(F.struct("bin", "observed", "z"), F.struct("z", -F.col("bin"))).alias("worst"))
    )
    return verdicts.where(F.col("final_grade").isin(NONCONFORMITY, SEVERE)).join(worst, audit.keys, "left")


def bars_behind(values: DataFrame, failing: DataFrame) -> DataFrame:
    """The rows of ``values`` that start with the worst first two digits of their ``failing`` series."""
    first_two = F.when(F.length("digits") >= 2, F.substring("digits", 1, 2).cast("int"))
    worst = failing.where("worst IS NOT NULL").select("symbol", "measure", "worst.*")
    found = values.withColumn("bin", first_two).join(broadcast_if_small(worst), ["symbol", "measure", "bin"])
    return with_label(found).select("label", "date", "value", "bin", "observed", "z")


def excess_digit_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily bars behind each failing series' most over-represented first two digits.

    The values are stored once, for the audit and for looking up the bars.
    """
    bars = current_bars(read_table(spark, data_dir, "quote_landing"))
    kept = bars.where((F.col("date") >= F.lit(START_DATE)) & valid_close(F.col("close")))
    folder = run_folder(spark, "excess_digit_bars")
    values = stored(measure_values(kept, ["symbol"], MEASURES, carry=["date"]), f"{folder}/values")
    audit = run_audit(values, ["symbol", "measure"], counts_path=f"{folder}/counts")
    return bars_behind(values, stored(failing_series(audit), f"{folder}/failing"))


def bar_versions(landing: DataFrame) -> DataFrame:
    """Every bar as it stood at the end of each year in which it was delivered.

    ``from_year`` is that year and ``until_year`` the one in which a later delivery
    replaced it, NULL if none did.
    """
    rows = landing.where(F.col("date").isNotNull() & F.col("ingested_at").isNotNull()).withColumns(
        {"symbol": normalize_symbol(F.col("symbol")), "from_year": F.year(utc_date("ingested_at"))}
    )
    newest = rows.groupBy("symbol", "date", "from_year").agg(F.max_by(F.struct("close", "volume"), delivery_order()).alias("bar"))
    next_year = F.lead("from_year").over(Window.partitionBy("symbol", "date").orderBy("from_year"))
    return newest.select("symbol", "date", "from_year", next_year.alias("until_year"), "bar.*")


def year_end_verdicts(landing: DataFrame, years: list[int]) -> DataFrame:
    """``audit_year, label, n, mad_1, final_grade`` of the bars known at the end of each of ``years``.

    All years come from one pass: digits are counted per span of years in which a bar
    was current, and only these small counts are repeated for every year of the span.
    """
    kept = bar_versions(landing).where((F.col("date") >= F.lit(START_DATE)) & valid_close(F.col("close")))
    span = ["from_year", "until_year"]
    counts = digit_counts(measure_values(kept, ["symbol", *span], MEASURES), ["symbol", "measure", *span])
    current = F.filter(
        F.array(*map(F.lit, years)).cast("array<int>"),
        lambda y: (y >= F.col("from_year")) & (F.col("until_year").isNull() | (y < F.col("until_year"))),
    )
    keys = ["audit_year", "symbol", "measure"]
    yearly = (
        counts.withColumn("audit_year", F.explode(current))
        .groupBy(*keys, "dimension", "bin")
        .agg(F.sum("observed").alias("observed"))
    )
    stats = test_statistics(dense_histograms(yearly, keys), keys)
    return with_label(series_verdicts(stats, keys)).select("audit_year", "label", "n", "mad_1", "final_grade")


def extend_audit_history(spark: SparkSession, landing: DataFrame, path: str) -> DataFrame:
    """Bring the history of yearly audits at ``path`` up to date with ``landing`` and return it.

    There is an audit for each UTC year in which rows landed.  Audits that the history
    lacks are added; its last one is repeated, as more rows may have landed in that
    year since.  ``changed`` compares a verdict with the preceding audit's.
    """
    years = sorted(r["y"] for r in landing.select(F.year(utc_date("ingested_at")).alias("y")).distinct().collect() if r["y"])
    history = spark.read.schema(HISTORY_SCHEMA)
    known = []
    if folder_exists(spark, path):
        known = [r["audit_year"] for r in history.parquet(path).select("audit_year").distinct().collect()]
    due = [y for y in years if y not in known or y == max(known)]
    before = dict(zip(years[1:], years))
    # The audit before a due one is worked out again to compare with.
    audits = year_end_verdicts(landing, sorted({*due, *(before[y] for y in due if y in before)}))
    in_order = Window.partitionBy("label").orderBy("audit_year")
    preceding = F.create_map(*[F.lit(y) for pair in before.items() for y in pair]).cast("map<int,int>")
    follows = F.lag("audit_year").over(in_order) == F.try_element_at(preceding, F.col("audit_year"))
    differs = ~F.col("final_grade").eqNullSafe(F.lag("final_grade").over(in_order))
    rows = audits.withColumn("changed", F.when(follows, differs)).where(F.col("audit_year").isin(due))
    (
        rows.select("label", "n", "mad_1", "final_grade", "changed", "audit_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("audit_year")
        .parquet(path)
    )
    return history.parquet(path).select("audit_year", "label", "n", "mad_1", "final_grade", "changed")


def yearly_audit_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The quote audit as it stood at each year's end, kept in ``folder`` (a fresh one by default)."""
    folder = folder or run_folder(spark, "yearly_audit_history")
    return extend_audit_history(spark, read_table(spark, data_dir, "quote_landing"), f"{folder}/yearly_audits")
