import numpy as np
import pytest
from itertools import product

from digit_audit.llm.quality import (
    WIDTH,
    LineField,
    document_scores,
    fit_quality,
    forward_backward,
    good_documents,
    lines_of,
    score_documents,
)


def test_forward_backward_matches_all_labellings():
    rng = np.random.default_rng(1)
    field = LineField(rng.normal(size=3 * WIDTH), rng.normal(size=(2, 2)))
    lines = lines_of(["one line", "Some words here.\nAND AND!! $$\nmore | cells |\nend", ""])
    good, pairs = forward_backward(field, lines)
    scores = lines.features @ field.weights
    expected_pairs = np.zeros((2, 2))
    for start, n in zip(lines.starts, lines.counts):
        total, marginal, joint = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(n)):
            weight = np.exp(
                sum(scores[start + i] for i in range(n) if labels[i])
                + sum(field.transitions[a, b] for a, b in zip(labels, labels[1:]))
            )
            total += weight
            marginal += weight * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                joint[a, b] += weight
        np.testing.assert_allclose(good[start : start + n], marginal / total, rtol=1e-9)
        expected_pairs += joint / total
    np.testing.assert_allclose(pairs, expected_pairs, rtol=1e-9)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    labels = spark.read.parquet(str(data_root / "sf0.01/labels.parquet"))
    held = score_documents(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(held) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in held]) > 0.95


def test_odd_rows_are_scored(spark):
    text = "A plain sentence about ordinary things.\nAnother one follows it."
    rows = [(i, text if i % 2 else "$$$ ||| AND AND AND!!!") for i in range(60)] + [(None, None), (100, ""), (100, "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS label")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None), (5, 7)], "doc_id long, quality int")
    scored = score_documents(docs, labels).collect()
    assert len(scored) == 63 and all(0 <= r["score"] <= 1 for r in scored)
    assert all(r["predicted"] == r["doc_id"] % 2 for r in scored if r["doc_id"] is not None and r["doc_id"] < 60)
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert score_documents(docs.limit(0), labels).collect() == []
    assert {r["score"] for r in score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_labels_of_the_held_out_fifth_are_not_used(spark):
    docs = spark.createDataFrame([(i, f"line {i}") for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, quality int")
    changed = labels.selectExpr("doc_id", "IF(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0, 1 - quality, quality) AS quality")
    one, other = fit_quality(docs, labels), fit_quality(docs, changed)
    np.testing.assert_array_equal(one.weights, other.weights)


def test_longer_lines_weigh_more():
    field = LineField(np.r_[0.0, 5.0, np.zeros(3 * WIDTH - 2)], np.zeros((2, 2)))
    short, long = document_scores(field, ["AA\nbbbbbbbbbbbbbbbbbbbb", "AAAAAAAAAAAAAAAAAAAA\nbb"])
    assert long > short
    assert document_scores(field, []).tolist() == []
    assert document_scores(field, [""])[0] == pytest.approx(0.5)
