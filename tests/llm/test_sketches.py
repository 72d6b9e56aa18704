import numpy as np
import pytest

from digit_audit.llm.sketches import compare_versions, differences, likeness, pieces


def hashes(rng, n):
    return rng.integers(0, 2**64, n, dtype=np.uint64)


def test_recovers_exactly_the_differing_pieces():
    rng = np.random.default_rng(0)
    old, new, expected = [], [], []
    for shared, gone, added in [(0, 0, 0), (50, 0, 0), (50, 1, 0), (500, 3, 4), (5, 200, 300), (0, 2000, 0)]:
        common, left, right = hashes(rng, shared), hashes(rng, gone), hashes(rng, added)
        old.append(np.r_[common, left])
        new.append(np.r_[right, common])
        expected.append(np.sort(np.r_[left, right]))
    count, digests = differences(old, new)
    assert count.tolist() == [len(x) for x in expected]
    for got, want in zip(digests, expected):
        np.testing.assert_array_equal(np.sort(got), want)


def test_likeness():
    text = " ".join(f"word{i}" + "." * (i % 7 == 0) for i in range(300))
    edited = text + " One more sentence."
    close, far, empty = likeness([pieces(t) for t in (text, text, "")], [pieces(t) for t in (edited, "other words only", " \n")])
    assert 0.95 < close < 1 and far == 0 and empty == 1


def test_repeated_pieces_count():
    assert len(np.unique(pieces("Same line.\n" * 5))) == 5


def test_table_with_odd_rows(spark):
    rows = [(1, None, "a b"), (2, "", None), (2, "", None), (None, "x y. " * 30_000, "x y. " * 30_000), (3, "A b c. D e f.", "A b c. G h i.")]
    versions = spark.createDataFrame(rows, "doc_id long, text string, edited string").selectExpr("*", "1 AS text_0")
    got = compare_versions(versions).collect()
    near = {r["doc_id"]: r["near_edited"] for r in got}
    assert len(got) == 5 and near == {1: 0, 2: 1, None: 1, 3: pytest.approx(0.5)}
    prints = {r["doc_id"]: (r["fingerprint"], r["edited_fingerprint"]) for r in got}
    assert prints[None][0] == prints[None][1] and prints[3][0] != prints[3][1] and prints[1][0] == prints[2][0]
    assert compare_versions(versions.limit(0)).collect() == []
