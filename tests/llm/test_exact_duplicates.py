import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from digit_audit.llm import exact_duplicates as module
from digit_audit.llm.exact_duplicates import (
    exact_duplicates,
    exchange_shape,
    golomb_decode,
    golomb_encode,
    messages_to_owners,
    text_digests,
    without_exact_duplicates,
)


@pytest.mark.parametrize("values", [[], [0], [2**64 - 1], [5, 5, 5], [0, 1, 2, 3], [1, 2**40, 2**63, 2**64 - 1, 2**64 - 1]])
def test_golomb_round_trip(values):
    values = np.array(values, dtype=np.uint64)
    np.testing.assert_array_equal(golomb_decode(golomb_encode(values), len(values)), values)


def test_golomb_code_is_small():
    values = np.sort(np.random.default_rng(0).integers(0, 2**64, 10_000, dtype=np.uint64))
    code = golomb_encode(values)
    np.testing.assert_array_equal(golomb_decode(code, len(values)), values)
    assert len(code) < 0.9 * values.nbytes


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def check(rows, got):
    members = defaultdict(list)
    for doc_id, text in rows:
        members[lowered(text)].append(doc_id)
    assert len(got) == len(rows)
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in members.items()}
    kept = defaultdict(int)
    for r in got:
        ids = by_sha[r["text_sha256"]]
        assert r["doc_id"] in ids and r["group_size"] == len(ids)
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
        kept[r["text_sha256"]] += r["kept"]
    assert set(kept.values()) == {1}


def test_tables(spark, data_root):
    for name in ("sf0.01",):
        docs = spark.read.parquet(str(data_root / f"{name}/documents.parquet")).repartition(7)
        check([tuple(r) for r in docs.select("doc_id", "text").collect()], exact_duplicates(docs).collect())


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (3, "Same É"), (4, "same É"), (5, "same é"), (None, "SAME É"), (None, "only"), (6, "z" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS digest", "2 AS id", "3 AS suspect").repartition(3)
    check(rows, exact_duplicates(docs).collect())
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.select("doc_id").toPandas()["doc_id"].fillna(-1)) == [-1, 2, 4, 5, 6]
    assert exact_duplicates(docs.limit(0)).collect() == [] and without_exact_duplicates(docs.limit(0)).collect() == []


def test_messages_keep_their_size():
    for rows, partitions in [(10**6, 50), (10**9, 15_000), (5 * 10**10, 800_000), (10**13, 10**8)]:
        owners, together = exchange_shape(rows, partitions)
        assert rows / partitions * together / owners > 0.4 * module.FINGERPRINTS_PER_MESSAGE
    assert min(exchange_shape(0, 1)) >= 1


def test_a_text_that_fills_most_of_the_table(spark, monkeypatch):
    monkeypatch.setattr(module, "FINGERPRINTS_PER_OWNER", 50)
    monkeypatch.setattr(module, "FINGERPRINTS_PER_MESSAGE", 5)
    rows = [(i, "Everywhere" if i % 3 else f"text {i // 2}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    assert exchange_shape(900, 6)[0] > 5
    digests = text_digests(docs, "doc_id", "text").selectExpr("*", "sender AS sender_group").cache()
    sent = messages_to_owners(digests, 7).groupBy().sum("count").first()[0]
    assert sent == digests.select("sender", "fingerprint").distinct().count() < 350
    check(rows, exact_duplicates(docs).collect())
    assert without_exact_duplicates(docs).count() == len({t for _, t in rows})
