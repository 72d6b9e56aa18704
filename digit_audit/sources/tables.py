"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QUOTE_LANDING_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adjusted", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("source_file", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

TRADE_PRINTS_SCHEMA = StructType(
    [
        StructField("trade_id", LongType()),
        StructField("symbol", StringType()),
        StructField("venue_code", StringType()),
        StructField("trade_ts", TimestampType()),
        StructField("price", DoubleType()),
        StructField("size", LongType()),
        StructField("conditions", ArrayType(StringType())),
        StructField("ingested_at", TimestampType()),
    ]
)

DECLARED = {"quote_landing": QUOTE_LANDING_SCHEMA, "trade_prints": TRADE_PRINTS_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching table ``name`` whether it is one file or a folder of files.

    Streaming file sources need a glob (or a folder) rather than a single file path.
    """
    return table_path(data_dir, name) + "*"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; landed feeds use a declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))
