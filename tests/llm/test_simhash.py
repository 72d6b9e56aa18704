import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from digit_audit.llm.components import connected_components
from digit_audit.llm.simhash import link_near_fingerprints, near_duplicates, one_of_each_group, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(numbers, is_linked):
    """Smallest member of each member's component, by comparing all pairs."""
    parent = {x: x for x in numbers}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(numbers, 2):
        if is_linked(a, b):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in numbers}


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one TWO", "É É a\x1cb x y c", "a b c a b c a b c\x0bd ß"])
def test_fingerprint(text):
    assert simhash(text, 3) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_join_what_all_pairs_would(spark, distance):
    rng = np.random.default_rng(distance)
    numbers = set()
    for centre in rng.integers(0, 1 << 63, 12):
        value = int(centre)
        for _ in range(25):
            numbers.add(value)
            for bit in rng.integers(0, 64, rng.integers(1, 5)):
                value ^= 1 << int(bit)
    signed = {x - (1 << 64) if x >> 63 else x: x for x in numbers}
    links = link_near_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), distance)
    got = [(signed[r["a"]], signed[r["b"]]) for r in links.collect()]
    assert all(0 < (a ^ b).bit_count() <= distance for a, b in got)
    pairs = {frozenset(p) for p in got}
    assert groups(numbers, lambda a, b: frozenset((a, b)) in pairs) == groups(
        numbers, lambda a, b: (a ^ b).bit_count() <= distance
    )


def test_links_name_only_given_fingerprints(spark):
    # Four bits apart, and both near the value with all bits set, which is not given.
    links = link_near_fingerprints(spark.createDataFrame([(-2,), (-15,)], "fingerprint long"), 3)
    assert links.collect() == []


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(30)] + [(500, 499), (499, 500), (7, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got[i] for i in range(41)} == {got[0]} and {got[200 + i] for i in range(30)} == {got[100]}
    assert got[499] == got[500] and len(set(got.values())) == 3
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_documents_match_all_pairs(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    expected = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {i: f"{x:016x}" for i, x in prints.items()}


def test_odd_rows(spark):
    rows = [(5, None), (4, ""), (4, ""), (9, "one two three four"), (8, "One two  three four"), (None, "ONE two three four"), (7, "w " * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS component_id", "3 AS bits")
    got = near_duplicates(docs).collect()
    assert len(got) == 7
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(5, 4), (4, 4), (9, 8), (8, 8), (None, 8), (7, 7)}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [4, 7, 8]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_one_of_each_group_where_ids_repeat_or_are_missing(spark):
    rows = [(1, "one two three four"), (2, "ONE two three four"), (2, "quite another text is here"), (None, "one  two three four")]
    rows += [(None, "nobody numbered this text"), (None, "nobody numbered THIS text"), (3, "a b c d e"), (3, "A b c d e")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept) == [
        (0, "nobody numbered this text"),
        (1, "one two three four"),
        (2, "quite another text is here"),
        (3, "a b c d e"),
    ]
