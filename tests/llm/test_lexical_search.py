import math
import re
from collections import Counter

import numpy as np

from digit_audit.llm.lexical_search import best_of, search_documents


def ranking(docs, queries, k):
    """The same ranking by scoring every document for every query."""
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    terms = lambda text: re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    found = set()
    for item_id, text in set(queries):
        scores = []
        for doc_id, counts in held:
            m = 75 + 25 * sum(counts.values()) * n_docs // max(n_words, 1)
            score = 0
            for t in terms(text):
                df = sum(t in c for _, c in held)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
            scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1):
            if score < 0:
                found.add((item_id, rank, doc_id, -score))
    return found


def test_matches_scoring_every_document(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(40)] + ["Été", "x1"]
    share = np.arange(1, 43) ** -1.0
    text = lambda n: " ".join(rng.choice(words, n, p=share / share.sum()))
    docs = [(int(i), text(rng.integers(1, 60))) for i in rng.permutation(700)]
    docs += [(1000 + i, "w3 w4, W5!") for i in range(50)] + [(2000, None), (2001, ""), (2002, "... !"), (2003, "w1 " * 5000)]
    queries = [(i, text(8)) for i in range(12)] + [(50, "w3 w4 w3"), (51, None), (52, "nowhere"), (53, "w5"), (53, "w5")]
    spread = spark.createDataFrame(docs, "doc_id long, text string").repartition(7).selectExpr("*", "1 AS query", "2 AS score", "3 AS words")
    got = search_documents(spread, spark.createDataFrame(queries, "item_id long, text string"), k=20)
    assert {tuple(r) for r in got.collect()} == ranking(docs, queries, 20)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1 << 60, "a b"), ((1 << 60) + 1, "a b"), (5, "c"), (6, "c"), (7, "c")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [r["doc_id"] for r in search_documents(docs, queries).orderBy("rank").collect()] == [1 << 60, (1 << 60) + 1, None]
    assert search_documents(docs.limit(0), queries).collect() == []
    assert search_documents(docs, queries.limit(0)).collect() == []


def test_reading_stops_only_when_final():
    rng = np.random.default_rng(1)
    gains = rng.integers(0, 50, (6, 3000)) * (rng.random((6, 3000)) < 0.4)
    lists = []
    for row in gains:
        docs = np.flatnonzero(row)
        docs = docs[np.argsort(-row[docs], kind="stable")]
        lists.append((docs, row[docs]))
    found, sums = best_of(lists, 3000, 10)
    total = gains.sum(axis=0)
    least = np.sort(total)[-10]
    assert set(np.flatnonzero(total >= least)) <= set(found) and (sums == total[found]).all()
