"""An alarm on streamed trades whose sizes look invented: their digits are used too evenly."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digit_audit.sources.store import folder_exists, run_folder
from digit_audit.sources.tables import TRADE_PRINTS_SCHEMA, table_glob
from digit_audit.streaming.common import read_landed, run_to_end, state_on_disk, write_batch

THRESHOLD = 7.0
# What a first digit adds to the score: how much likelier it is if all nine are equally likely than under the law.
STEPS = [0.0, *[math.log((1 / 9) / math.log10(1 + 1 / d)) for d in range(1, 10)]]
# An alarm has a trade; a row without one is where a symbol stands after a batch.
RESULT_SCHEMA = "symbol string, alarm_no long, trade_id long, alarm_at timestamp, n_trades long, score double"


def follow_scores(trades: DataFrame, standing: DataFrame, threshold: float) -> DataFrame:
    """Alarms of ``trades`` (``symbol, trade_id, ingested_at, size``) and each symbol's standing after them.

    ``standing`` has earlier results without a trade.  It is sorted in before the trades of
    its symbol, so a task reads its symbols in one pass and holds one score at a time,
    however many trades a symbol has.
    """
    digit = F.substring(F.col("size").cast("string"), 1, 1).cast("int")
    rows = trades.select("symbol", "trade_id", "ingested_at", digit.alias("digit")).unionByName(
        standing.select("symbol", "alarm_no", "n_trades", "score"), allowMissingColumns=True
    )

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol, alarm_no, n, score, started = None, 0, 0, 0.0, False
        for batch in batches:
            found = []
            # Ids are text here, as numbers beside missing ones would become floats.
            for own, trade, at, digit, *before in zip(*[batch[c] for c in ("symbol", "trade", "at", "digit", "alarm_no", "n_trades", "score")]):
                if not started or own != symbol:
                    if started:
                        found.append((symbol, alarm_no, None, None, n, score))
                    symbol, alarm_no, n, score, started = own, 0, 0, 0.0, True
                if trade is None:
                    alarm_no, n, score = int(before[0]), int(before[1]), before[2]
                    continue
                n, score = n + 1, max(0.0, score + STEPS[int(digit)])
                if score >= threshold:
                    alarm_no += 1
                    found.append((symbol, alarm_no, trade, at, n, 0.0))
                    n, score = 0, 0.0
            yield pd.DataFrame(found, columns=["symbol", "alarm_no", "trade", "at", "n_trades", "score"])
        if started:
            yield pd.DataFrame([(symbol, alarm_no, None, None, n, score)], columns=["symbol", "alarm_no", "trade", "at", "n_trades", "score"])

    micros = F.unix_micros("ingested_at").cast("string")
    return (
        rows.repartition("symbol")
        .sortWithinPartitions("symbol", F.asc_nulls_first("ingested_at"), "trade_id")
        .select("symbol", F.col("trade_id").cast("string").alias("trade"), micros.alias("at"), "digit", "alarm_no", "n_trades", "score")
        .mapInPandas(follow, "symbol string, alarm_no long, trade string, at string, n_trades long, score double")
        .select("symbol", "alarm_no", F.col("trade").cast("long").alias("trade_id"), F.timestamp_micros(F.col("at").cast("long")).alias("alarm_at"), "n_trades", "score")
    )


def stream_digit_alarms(spark: SparkSession, source: str, store: str, threshold: float = THRESHOLD, files_per_batch: int | None = None) -> None:
    """Follow each symbol's score while trade reports stream in, files in order of arrival.

    Replays are dropped by trade id, also across batches.  A batch stores its alarms and
    the standing of all symbols together; the next one starts from there, so a stop and
    restart, or a batch that runs twice, changes nothing.
    """
    prints = read_landed(spark, source, TRADE_PRINTS_SCHEMA, files_per_batch)
    distinct = prints.select("symbol", "trade_id", "ingested_at", "size").dropDuplicates(["trade_id"]).where("size > 0")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        before = f"{store}/alarms/batch={batch_id - 1}"
        session = batch.sparkSession
        earlier = session.read.schema(RESULT_SCHEMA).parquet(before) if batch_id else session.createDataFrame([], RESULT_SCHEMA)
        write_batch(follow_scores(batch, earlier.where("trade_id IS NULL"), threshold), f"{store}/alarms", batch_id)

    with state_on_disk(spark):
        run_to_end(distinct, f"{store}/_checkpoint", on_batch)


def stored_alarms(spark: SparkSession, store: str) -> DataFrame:
    """``symbol, alarm_no, trade_id, alarm_at, n_trades``: all alarms so far."""
    if not folder_exists(spark, f"{store}/alarms"):
        return spark.createDataFrame([], RESULT_SCHEMA).drop("score")
    rows = spark.read.schema(RESULT_SCHEMA).parquet(f"{store}/alarms")
    return rows.where("trade_id IS NOT NULL").select("symbol", "alarm_no", "trade_id", "alarm_at", "n_trades")


def streaming_digit_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms on symbols whose streamed trade sizes look invented."""
    store = run_folder(spark, "streaming_digit_alarm")
    stream_digit_alarms(spark, table_glob(data_dir, "trade_prints"), store)
    return stored_alarms(spark, store)
