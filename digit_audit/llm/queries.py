"""The corpus jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from digit_audit.llm.collocations import collocations
from digit_audit.llm.exact_duplicates import exact_duplicates
from digit_audit.llm.html_text import extract_main_text
from digit_audit.llm.lexical_search import search_documents
from digit_audit.llm.licences import find_licences
from digit_audit.llm.mixing import mix_sources, smoothed_weights
from digit_audit.llm.packing import piece_checksums
from digit_audit.llm.personal_data import personal_data_digests
from digit_audit.llm.quality import score_documents
from digit_audit.llm.secret_scan import secret_digests
from digit_audit.llm.simhash import near_duplicates
from digit_audit.llm.url_rules import RULE_SCHEMA, judge_urls
from digit_audit.sources.tables import table_path

# Verdict, host and path prefix.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, plain and encoded."""
    return secret_digests(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    return score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences."""
    return piece_checksums(_table(spark, data_dir, "documents"), default_tokenizer())


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    return judge_urls(_table(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, RULE_SCHEMA))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, repeated and shuffled so that small sources gain weight."""
    docs = _table(spark, data_dir, "documents")
    return mix_sources(docs, smoothed_weights(docs))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return find_licences(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark text."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_digests(_table(spark, data_dir, "documents"))
