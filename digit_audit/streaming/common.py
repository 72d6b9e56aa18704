"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from digit_audit.functions.digits import digit_string, is_positive_finite


def read_landed(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Landed Parquet files at ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], output_mode: str = "append", query_name: str | None = None) -> None:
    """Process everything available now through ``on_batch``, then stop.

    A second call with the same checkpoint resumes from the saved offsets and
    state and only processes what has arrived since.
    """
    writer = stream.writeStream.foreachBatch(on_batch).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state in RocksDB instead of executor memory."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def first_digit(value) -> object:
    """First significant digit of a positive value (15-significant-digit form)."""
    return F.substring(digit_string(value), 1, 1).cast("int")


def positive_price(col: str = "price"):
    return is_positive_finite(F.col(col))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows to ``folder/batch=<id>``, replacing a retried attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
