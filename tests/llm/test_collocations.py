import re
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from digit_audit.llm import collocations as mining
from digit_audit.llm import shared
from digit_audit.llm.collocations import MisraGries, collocations


def expected(docs, min_count, top):
    """The same phrases from a plain count of all of them."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        rows = []
        for p, a in f.items():
            if len(p) == 1 or a < min_count:
                continue
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and b >= min_count and 100 * b >= 50 * a for q, b in f.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(result)


def random_docs(seed, n):
    rng = np.random.default_rng(seed)
    words = ["the", "The", "New", "york", "Été", "x\x1cy", "a-b", *[f"w{i}" for i in range(300)]]
    share = np.arange(1, len(words) + 1) ** -1.1
    gaps = np.array([" ", "  ", "\t", ". ", ",", "\n", "\r\n", " ; "])
    for i in range(n):
        size = int(rng.integers(0, 120))
        chosen = rng.choice(words, size, p=share / share.sum())
        between = rng.choice(gaps, size, p=[0.8, 0.03, 0.03, 0.05, 0.03, 0.02, 0.02, 0.02])
        yield ("en", "de", None)[i % 3], "".join(w + g for w, g in zip(chosen, between))


def test_matches_counting_every_phrase(spark):
    docs = [*random_docs(1, 400), ("fr", None), (None, ""), ("en", "new york " * 3000), ("fr", "one two three " * 12)]
    df = spark.createDataFrame(docs, "lang string, text string").selectExpr("*", "1 AS phrase", "2 AS size").repartition(5)
    got = collocations(df, top=60).collect()
    assert sorted(map(tuple, got)) == expected(docs, 10, 60)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(3)
    keys = np.r_[rng.zipf(1.3, 30_000) % 5000, np.arange(10_000, 40_000)].astype(np.uint64)
    rng.shuffle(keys)
    true = Counter(keys.tolist())
    summary = MisraGries(len(keys) // 10 + 1)
    for part in np.array_split(keys, 40):
        summary.merge(part, np.ones(len(part), dtype=np.int64))
        assert len(summary.keys) <= summary.capacity
    assert 0 < summary.lowered < 10
    assert {k for k, n in true.items() if n >= 10} <= set(summary.may_reach(10).tolist())
    assert all(c <= true[k] <= c + summary.lowered for k, c in zip(summary.keys.tolist(), summary.counts))


@pytest.mark.parametrize("at_once", [1, 7, 1000])
def test_phrases_across_stretches_count_once(monkeypatch, at_once):
    monkeypatch.setattr(mining, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(mining, "word_slices", lambda data: shared.word_slices(data, 20))
    texts = [text for _, text in random_docs(2, 60)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    got, n = Counter(), 0
    for stretch in chain.from_iterable(mining.stretches(iter([batch]))):
        n += stretch.n_words()
        for size in (1, 2, 3):
            phrases, times = stretch.phrases(size)
            for p, k in zip(phrases.tolist(), times.tolist()):
                got[tuple(stretch.words[i].decode() for i in p)] += k
    pieces = [re.findall(r"[^\x20\x09]+", p) for t in texts for p in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), t))]
    assert n == sum(map(len, pieces))
    assert got == Counter(tuple(p[i : i + k]) for p in pieces for k in (1, 2, 3) for i in range(len(p) - k + 1))
