"""Operators return ids and columns as they were given, whatever ids are missing and columns are named."""

import os

import pytest

from digit_audit.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from digit_audit.llm.html_text import extract_main_text
from digit_audit.llm.mixing import mix_sources
from digit_audit.llm.packing import pack_documents
from digit_audit.llm.simhash import one_of_each_group
from digit_audit.llm.sketches import compare_versions
from digit_audit.llm.url_rules import RULE_SCHEMA, judge_urls

IDS = [(1 << 60) + 1, (1 << 60) + 3, None, (1 << 60) + 5]


def pack(docs):
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("present", [3, 4])
@pytest.mark.parametrize("operator", [pack, exact_duplicates, compare_versions, extract_main_text,
                                      lambda d: judge_urls(d, d.sparkSession.createDataFrame([("block", "a.b", "/")], RULE_SCHEMA))])
def test_large_ids_stay_exact(spark, operator, present):
    ids = IDS if present == 4 else [i for i in IDS if i]
    name = "page_id" if operator not in (pack, exact_duplicates, compare_versions) else "doc_id"
    docs = spark.createDataFrame([(i, f"http://a.b/{n}", f"text {n % 2}") for n, i in enumerate(ids)], f"{name} long, url string, text string")
    docs = docs.selectExpr("*", "text AS html", "text AS edited")
    assert {r[name] for r in operator(docs).collect()} == set(ids)


@pytest.mark.parametrize("operator", [
    without_exact_duplicates,
    one_of_each_group,
    lambda d: mix_sources(d, d.sparkSession.createDataFrame([("s", 1.0)], "source string, weight double")),
])
def test_columns_of_any_name(spark, operator):
    names = ["suspect_id", "crowded_id", "mix_source", "mix_steps", "mix_key", "mix_copies", "mix_copy", "row", "key", "copies", "copy", "id", "bits"]
    docs = spark.createDataFrame([(i, "s", f"word{i} word{i * 7} word{i * 3}") for i in (1, 2, 3, 3)], "doc_id long, source string, text string")
    docs = docs.selectExpr("*", *[f"doc_id * 10 AS {n}" for n in names])
    got = operator(docs)
    assert got.columns == docs.columns
    assert all(r[n] == 10 * r["doc_id"] for r in got.collect() for n in names)
