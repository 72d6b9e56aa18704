"""Audit runs: each run requests symbols from a start date and audits what it loaded.

The request table is small, but it is used like any table: joined by
normalized symbol.  Per-run work is keyed by ``run_name`` so all runs are
computed in one plan rather than a loop of jobs.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from digit_audit.functions.grading import ACCEPTABLE, CLOSE, NONCONFORMITY, SEVERE
from digit_audit.operators.series import measure_values
from digit_audit.operators.verdicts import series_verdicts, wide_results
from digit_audit.plans.audit import run_audit, with_label
from digit_audit.plans.quote_audits import preview_results, read_results, run_stamp_text, store_results
from digit_audit.plans.summary_grading import CSV_TEXT
from digit_audit.sources.listings import broadcast_if_small
from digit_audit.sources.quotes import (
    QUOTE_COLUMNS,
    ingest_quotes,
    ingest_status as _ingest_status,
    ingested_row_counts,
    normalize_symbol,
    requested_symbols,
    valid_close,
)
from digit_audit.sources.store import run_folder
from digit_audit.sources.tables import read_table

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "quote_landing"), read_table(spark, data_dir, "audit_requests")


def quote_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the raw quote sets of all runs in ``folder`` (a fresh one by default) and return them.

    The stored set is partitioned by ``run_name`` and replaced whole, so that a run
    which keeps nothing any more leaves nothing behind.
    """
    landing, requests = _inputs(spark, data_dir)
    folder = folder or run_folder(spark, "quote_ingest")
    rows = ingest_quotes(landing, requests)
    store_raw_quotes(rows, f"{folder}/raw_quotes", whole=True)
    # With a declared schema a run named like a number stays text, and an empty set can be read.
    stored = spark.read.schema(rows.schema).parquet(f"{folder}/raw_quotes")
    stored.groupBy("run_name", "symbol").count().write.mode("overwrite").parquet(f"{folder}/row_counts")
    return stored.select("run_name", *QUOTE_COLUMNS)


def store_raw_quotes(rows: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None, whole: bool = False) -> int:
    """Replace each run's stored raw quotes; returns rows written.

    The partitions of other runs stay, unless the ``whole`` set is to be replaced.

    Any Spark data source can be the store (``fmt`` and ``options`` pass
    through, e.g. JSON, Parquet or a document-store connector).  Write errors
    propagate to the caller.
    """
    obs = Observation(f"raw_quotes_{uuid.uuid4().hex[:8]}")
    counted = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        counted.hint("rebalance", "run_name")
        .write.format(fmt)
        .options(**(options or {}))
        .mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy("run_name")
        .save(path)
    )
    # Spark observes nothing when there is no row at all.
    written = 0 if rows.isEmpty() else int(obs.get["rows"])
    log.info("stored %d raw quote rows at %s", written, path)
    return written


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and requested symbol: loaded or missing, and rows kept."""
    landing, requests = _inputs(spark, data_dir)
    return _ingest_status(landing, requests)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept raw rows per run and symbol, with run totals and a grand total."""
    landing, requests = _inputs(spark, data_dir)
    return ingested_row_counts(landing, requests)


def _run_audit(spark: SparkSession, data_dir: str, codes=None):
    landing, requests = _inputs(spark, data_dir)
    rows = ingest_quotes(landing, requests)
    values = measure_values(rows, ["run_name", "symbol"], {"close": "close", "volume": "volume"})
    keys = ["run_name", "symbol", "measure"]
    return run_audit(values, keys) if codes is None else run_audit(values, keys, codes)


def run_series_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series verdicts per audit run, on the quotes each run loaded."""
    audit = _run_audit(spark, data_dir)
    verdicts = series_verdicts(audit.stats, audit.keys)
    return verdicts.select(
        "run_name", F.concat_ws(" ", "symbol", "measure").alias("label"), "n", "mad_1", "final_grade"
    )


def verdict_changes(verdicts: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Labels whose verdict differs between two runs, or that one run lacks."""
    a = verdicts.where(F.col("run_name") == run_a).select("label", F.col("final_grade").alias("verdict_a"), F.lit(True).alias("present_a"))
    b = verdicts.where(F.col("run_name") == run_b).select("label", F.col("final_grade").alias("verdict_b"), F.lit(True).alias("present_b"))
    both = a.join(b, "label", "full_outer").select(
        "label",
        F.coalesce("present_a", F.lit(False)).alias("present_a"),
        "verdict_a",
        F.coalesce("present_b", F.lit(False)).alias("present_b"),
        "verdict_b",
    )
    differs = (F.col("present_a") != F.col("present_b")) | ~F.col("verdict_a").eqNullSafe(F.col("verdict_b"))
    return both.where(differs)


def verdict_changes_between_runs(spark: SparkSession, data_dir: str, run_a: str = "core-eod", run_b: str = "recheck-2015") -> DataFrame:
    """Series whose verdict differs between two audit runs."""
    return verdict_changes(run_series_verdicts(spark, data_dir), run_a, run_b)


def run_results_union(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Wide results of every run appended to one results history.

    Each run's rows carry that run's stamp; appending never merges runs.  The history
    in ``folder`` (a fresh one by default) grows with every call.
    """
    folder = folder or run_folder(spark, "run_results_union")
    audit = _run_audit(spark, data_dir, ("d1", "d12", "d2", "d3"))
    stats = audit.stats.withColumnRenamed("measure", "column")
    results = wide_results(stats, ["run_name", "symbol", "column"], run_stamp_text(spark))
    results.write.mode("append").parquet(f"{folder}/results_history")
    return spark.read.parquet(f"{folder}/results_history")


def _bad_closes(landing: DataFrame, requests: DataFrame) -> DataFrame:
    """Per run, the landed rows that its requests cover but whose close is unusable."""
    rows = landing.where(~valid_close(F.col("close"))).select(normalize_symbol(F.col("symbol")).alias("symbol"), "date")
    wanted = broadcast_if_small(requested_symbols(requests))
    covered = rows.join(wanted, "symbol").where(F.col("date") >= F.col("start_date"))
    return covered.groupBy("run_name").agg(F.count(F.lit(1)).alias("n_bad_close"))


GRADE_COUNTS = {"n_close": CLOSE, "n_acceptable": ACCEPTABLE, "n_nonconforming": NONCONFORMITY, "n_severe": SEVERE}


def audit_run_summary(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Carry out every requested audit from landed quotes to stored verdicts; one line per run.

    Replaces, in ``folder`` (a fresh one by default), the raw quotes, the wide results as
    JSON and the verdicts as CSV with a header.  All result rows carry one run time.  A
    failed write stops the job with Spark's error.
    """
    folder = folder or run_folder(spark, "audit_run_summary")
    landing, requests = _inputs(spark, data_dir)
    raw = quote_ingest(spark, data_dir, folder)
    keys = ["run_name", "symbol", "column"]
    values = measure_values(raw, ["run_name", "symbol"], {"close": "close", "volume": "volume"})
    stats = run_audit(values.withColumnRenamed("measure", "column"), keys).stats
    stats.write.mode("overwrite").parquet(f"{folder}/statistics")
    stats = spark.read.schema(stats.schema).parquet(f"{folder}/statistics")

    store_results(wide_results(stats, keys, run_stamp_text(spark)), f"{folder}/results")
    for row in preview_results(read_results(spark, f"{folder}/results")).collect():
        log.info("stored result: %s", row)

    verdicts = with_label(series_verdicts(stats, keys), measure="column").select("run_name", "label", "final_grade")
    verdicts.write.mode("overwrite").options(**CSV_TEXT).csv(f"{folder}/verdicts_csv")
    stored = spark.read.options(**CSV_TEXT, multiLine=True).schema(verdicts.schema).csv(f"{folder}/verdicts_csv")

    grade = F.col("final_grade")
    graded = stored.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n_series"),
        *[F.count_if(grade == text).alias(name) for name, text in GRADE_COUNTS.items()],
        F.count_if(grade.isNull()).alias("n_undetermined"),
    )
    loaded = _ingest_status(landing, requests).groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n_symbols"), F.count_if(F.col("status") == "missing").alias("n_missing"), F.sum("n_rows").alias("n_rows")
    )
    lines = loaded.join(_bad_closes(landing, requests), "run_name", "left").join(graded, "run_name", "left")
    counts = ["n_symbols", "n_missing", "n_rows", "n_bad_close", "n_series", *GRADE_COUNTS, "n_undetermined"]
    return lines.select("run_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
