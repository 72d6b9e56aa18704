"""Streaming maintenance of current bars and their verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digit_audit.functions.dimensions import CODES
from digit_audit.operators.histogram import dense_histograms, digit_counts
from digit_audit.operators.fit import test_statistics
from digit_audit.operators.series import measure_values
from digit_audit.operators.verdicts import series_verdicts
from digit_audit.plans.audit import with_label
from digit_audit.plans.quote_maintenance import QuoteStore
from digit_audit.sources.listings import broadcast_if_small
from digit_audit.sources.quotes import BAR_VALUES, LANDING_COLUMNS, START_DATE, current_bars, valid_close
from digit_audit.sources.store import folder_exists, run_folder
from digit_audit.sources.tables import QUOTE_LANDING_SCHEMA, table_glob
from digit_audit.streaming.common import read_landed, run_to_end, write_batch

SERIES_KEYS = ["symbol", "measure"]
COUNT_SCHEMA = "symbol string, measure string, dimension string, bin int, observed long"
# Batches after which the changes of digit counts are summed up.
SNAPSHOT_BATCHES = 20
VERDICT_SCHEMA = f"label string, n long, {', '.join(f'{c} string' for c in CODES)}, final_grade string, batch long"


def stream_quote_upsert(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None) -> QuoteStore:
    """Merge each streamed batch of landed rows into the current-quote table.

    The merge keeps the newest delivery per symbol and date and is idempotent,
    so a batch replayed after a failure leaves the table unchanged.
    """
    quotes = QuoteStore(spark, f"{store}/current")
    landed = read_landed(spark, source, QUOTE_LANDING_SCHEMA, files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        quotes.merge(batch)

    run_to_end(landed, f"{store}/_checkpoint", on_batch)
    return quotes


def streaming_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-quote table maintained from landed rows read as a stream."""
    store = run_folder(spark, "streaming_quote_upsert")
    return stream_quote_upsert(spark, table_glob(data_dir, "quote_landing"), store).current()


def _bar_cells(bars: DataFrame, sign: int) -> DataFrame:
    """Signed digit cells of audit-eligible bars (dated from the start, valid close)."""
    eligible = bars.where((F.col("date") >= F.lit(START_DATE)) & valid_close(F.col("close")))
    values = measure_values(eligible, ["symbol"], {"close": "close", "volume": "volume"})
    return digit_counts(values, SERIES_KEYS).withColumn("observed", F.col("observed") * sign)


def count_changes(batch: DataFrame, quotes: QuoteStore) -> DataFrame:
    """How the digit counts of current bars change when ``batch`` is merged into ``quotes``.

    New bars add their digits, and bars that they replace take theirs away.
    """
    incoming = current_bars(batch)
    # Only the months this batch touches can hold bars it replaces (partition pruning).
    months = [r[0] for r in incoming.select(F.date_format("date", "yyyy-MM")).distinct().collect()]
    pair = incoming.alias("n").join(quotes.current(months).alias("o"), ["symbol", "date"], "left")
    order = ("ingested_at", "source_file", *BAR_VALUES)
    newer = F.col("o.ingested_at").isNull() | (
        F.struct(*[F.col(f"n.{c}") for c in order]) > F.struct(*[F.col(f"o.{c}") for c in order])
    )
    changed = pair.where(newer)
    carried = [c for c in LANDING_COLUMNS if c not in ("symbol", "date")]
    winners = changed.select("symbol", "date", *[F.col(f"n.{c}").alias(c) for c in carried])
    losers = changed.where(F.col("o.ingested_at").isNotNull()).select(
        "symbol", "date", *[F.col(f"o.{c}").alias(c) for c in carried]
    )
    cells = _bar_cells(winners, 1).unionByName(_bar_cells(losers, -1))
    return _summed(cells)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*SERIES_KEYS, "dimension", "bin").agg(F.sum("observed").alias("observed")).where(F.col("observed") != 0)


def counts_so_far(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """The changes of digit counts up to a batch, those before the last snapshot summed up.

    A snapshot is written after every ``SNAPSHOT_BATCHES`` batches, so a batch reads at
    most that many changes however many came before.
    """
    first = batch_id // SNAPSHOT_BATCHES * SNAPSHOT_BATCHES
    paths = [f"{store}/counts/batch={i}" for i in range(first, batch_id + 1)]
    if first:
        paths.append(f"{store}/snapshots/batch={first - 1}")
    return spark.read.schema(COUNT_SCHEMA).parquet(*paths)


def stream_series_verdicts(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the verdicts of current series up to date as landed rows stream in.

    Each batch adds its changes of the digit counts, and new verdicts for the series
    that it touched; nothing stored before is written again.  The changes are stored
    before the bars are merged, so a batch repeated after a stop counts once.
    """
    quotes = QuoteStore(spark, f"{store}/current")
    landed = read_landed(spark, source, QUOTE_LANDING_SCHEMA, files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not folder_exists(spark, f"{store}/counts/batch={batch_id}/_SUCCESS"):
            write_batch(count_changes(batch, quotes), f"{store}/counts", batch_id)
        quotes.merge(batch)
        batch.unpersist()
        counts = counts_so_far(spark, store, batch_id)
        if (batch_id + 1) % SNAPSHOT_BATCHES == 0:
            write_batch(_summed(counts), f"{store}/snapshots", batch_id)
        changes = spark.read.schema(COUNT_SCHEMA).parquet(f"{store}/counts/batch={batch_id}")
        touched = broadcast_if_small(changes.select(*SERIES_KEYS).distinct())
        latest = series_table(_summed(counts.join(touched, SERIES_KEYS, "left_semi")))
        # A series that lost all its values gets a line without a count.
        labels = touched.select(F.concat_ws(" ", *SERIES_KEYS).alias("label"))
        write_batch(labels.join(latest, "label", "left"), f"{store}/verdicts", batch_id)

    run_to_end(landed, f"{store}/_checkpoint", on_batch)
    return latest_series_verdicts(spark, store)


def latest_series_verdicts(spark: SparkSession, store: str) -> DataFrame:
    """The newest verdict of every series in a store that ``stream_series_verdicts`` keeps."""
    rows = spark.read.schema(VERDICT_SCHEMA).parquet(f"{store}/verdicts")
    columns = [c for c in rows.columns if c not in ("label", "batch")]
    newest = rows.groupBy("label").agg(F.max_by(F.struct(*columns), "batch").alias("newest"))
    return newest.select("label", "newest.*").where(F.col("n").isNotNull())


def series_table(counts: DataFrame) -> DataFrame:
    """Verdict table ``label, n, d1..hex1, final_grade`` from sparse digit counts."""
    stats = test_statistics(dense_histograms(counts, SERIES_KEYS), SERIES_KEYS)
    verdicts = with_label(series_verdicts(stats, SERIES_KEYS))
    return verdicts.select("label", "n", *CODES, "final_grade")


def streaming_series_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current series verdicts kept up to date while landed quotes stream in."""
    store = run_folder(spark, "streaming_series_verdicts")
    return stream_series_verdicts(spark, table_glob(data_dir, "quote_landing"), store)
