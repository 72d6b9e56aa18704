"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from digit_audit.llm.exact_duplicates import without_exact_duplicates
from digit_audit.llm.mixing import mix_sources, smoothed_weights
from digit_audit.llm.packing import pack_documents
from digit_audit.llm.quality import good_documents
from digit_audit.llm.queries import default_tokenizer
from digit_audit.llm.simhash import one_of_each_group
from digit_audit.sources.store import run_folder
from digit_audit.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that small sources gain weight."""
    return mix_sources(docs, smoothed_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' tokens into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents; each is written as Parquet and read by the next."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
