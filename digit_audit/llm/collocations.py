"""Phrases whose words belong together, by how often they occur and how often their parts do.

Most phrases of a corpus occur once or twice, so counting all of them by name would
shuffle many times the text.  Two passes avoid that.  In the first, tasks send hashes
of their phrases to the owner of each hash range.  An owner keeps a Misra-Gries
summary: a bounded number of counters, all lowered together when there are too many.
With more counters than its phrases divided by the wanted frequency, no counter is
lowered by that much in all, so every frequent phrase survives.  The second pass
counts the surviving phrases by their words, exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from digit_audit.llm.shared import stored, text_or_empty, word_slices
from digit_audit.sources.listings import broadcast_if_small

MAX_WORDS = 3
# Phrases that one owner counts, on average.
PHRASES_PER_OWNER = 4_000_000
# Words after which a task sends what it has counted; with one more slice of text, numbers fit in WORD_BITS.
WORDS_AT_ONCE = 500_000
WORD_BITS = 21
# The surviving hashes are marked by their first bits: 32 MB, whatever the corpus.
FILTER_BITS = 28
# First level of the ranking within a language.
RANKING_PARTS = 64

# After lower-casing no word has a capital letter, so one can stand for the end of a piece.
_END = b"A"
_SEPARATORS = bytes.maketrans(b"\t.,;:!?\n\v\f\r", b" \n\n\n\n\n\n\n\n\n\n")
_SCALE = np.uint64(0x9E3779B97F4A7C15)


class PhraseCounter:
    """The phrases of one language's texts, counted a bounded number of words at a time.

    Words are numbered within such a stretch, so a phrase is a single whole number
    and no two phrases share one.
    """

    def __init__(self, lang: str):
        self.lang = lang
        self.seed = xxh64_intdigest(lang.encode("utf-8", "replace"))
        self._start([_END, _END])

    def _start(self, before: list[bytes]) -> None:
        """Begin a stretch after the words ``before``, whose own phrases are counted already."""
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.parts = [np.array([self.numbers[w] for w in [_END, *before]][1:], dtype=np.int64)]

    def add(self, text: str) -> Iterator[int]:
        """Take a text in, some words at a time; yields their number."""
        data = text.encode("utf-8", "replace").lower().translate(_SEPARATORS).replace(b"\n", b" A ") + b" A"
        for words in word_slices(data):
            self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            yield len(words)

    def finish(self) -> "Stretch":
        stretch = Stretch(self.lang, self.seed, list(self.numbers), np.concatenate(self.parts))
        self._start([stretch.words[i] for i in stretch.text[-2:]])
        return stretch


class Stretch:
    """Numbered words of a text, the first two being those before it; number 0 ends a piece."""

    def __init__(self, lang: str, seed: int, words: list[bytes], text: np.ndarray):
        self.lang, self.seed, self.words, self.text = lang, seed, words, text

    def n_words(self) -> int:
        return int(np.count_nonzero(self.text[2:]))

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct phrases of ``size`` words, a row of word numbers each, and how often they occur."""
        columns = [self.text[2 - i : len(self.text) - i] for i in reversed(range(size))]
        whole = np.logical_and.reduce([c > 0 for c in columns])
        packed = np.zeros(int(whole.sum()), dtype=np.int64)
        for c in columns:
            packed = packed << WORD_BITS | c[whole]
        packed, times = np.unique(packed, return_counts=True)
        shifts = np.arange(size)[::-1] * WORD_BITS
        return packed[:, None] >> shifts & (1 << WORD_BITS) - 1, times

    def hashes(self) -> np.ndarray:
        return np.array([xxh64_intdigest(w, self.seed) for w in self.words], dtype=np.uint64)


def phrase_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes, their order and number included."""
    mixed = np.zeros(len(words), dtype=np.uint64)
    for column in words.T:
        mixed = (mixed ^ mixed >> np.uint64(29)) * _SCALE + column
    mixed = (mixed ^ mixed >> np.uint64(32)) * _SCALE
    return mixed ^ mixed >> np.uint64(29)


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Stretch]]:
    """The texts of a task as numbered words, a bounded number of them at a time; each language has its own stretch."""
    counters: dict[str, PhraseCounter] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            if lang not in counters:
                counters[lang] = PhraseCounter(lang)
            for n in counters[lang].add(text.as_py()):
                size += n
                if size >= WORDS_AT_ONCE:
                    yield [c.finish() for c in counters.values()]
                    # The text may go on, so its language's last words are still needed.
                    counters, size = {lang: counters[lang]}, 0
    yield [c.finish() for c in counters.values()]


class MisraGries:
    """Counters of the most frequent keys; a key's true count is its counter to its counter plus ``lowered``."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.keys = np.empty(0, dtype=np.uint64)
        self.counts = np.empty(0, dtype=np.int64)
        self.lowered = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of keys, which may repeat; beyond the capacity all counters are lowered until it holds."""
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, dtype=np.int64)
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(self.keys) > self.capacity:
            excess = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            kept = self.counts > excess
            self.keys, self.counts = self.keys[kept], self.counts[kept] - excess
            self.lowered += int(excess)

    def may_reach(self, count: int) -> np.ndarray:
        """The keys that may have occurred ``count`` times or more; all that did are among them."""
        return self.keys[self.counts + self.lowered >= count]


def surviving_phrases(docs: DataFrame, min_count: int) -> np.ndarray:
    """A bit for each possible start of a phrase hash, set wherever a phrase may occur ``min_count`` times."""
    spark = docs.sparkSession
    n_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # A word and its separator take two bytes at least and six on average.
    wanted = max(n_bytes * MAX_WORDS // 6 // PHRASES_PER_OWNER, spark.sparkContext.defaultParallelism)
    owner_bits = min(math.ceil(math.log2(wanted)), FILTER_BITS - 3)
    owners = 1 << owner_bits
    # Within an owner's range 40 more bits tell phrases apart; equal ones only let a rare phrase survive.
    rest = np.uint64(64 - owner_bits - 40)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for group in stretches(batches):
            hashes, times = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
            for stretch in group:
                word_hashes = stretch.hashes()
                for size in range(1, MAX_WORDS + 1):
                    phrases, n = stretch.phrases(size)
                    hashes.append(phrase_hashes(word_hashes[phrases]))
                    times.append(n)
            hashes, times = np.concatenate(hashes) >> rest, np.concatenate(times)
            order = np.argsort(hashes)
            hashes, times = hashes[order], times[order]
            bounds = np.searchsorted(hashes, np.arange(owners + 1, dtype=np.uint64) << np.uint64(40))
            # Each byte of the sorted hashes by itself, the highest first, is shorter once compressed.
            planes = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:]
            parts = [(i, a, b) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            yield pa.RecordBatch.from_pydict(
                {
                    "owner": pa.array([i for i, _, _ in parts], pa.int64()),
                    "mass": pa.array([int(times[a:b].sum()) for _, a, b in parts], pa.int64()),
                    "hashes": pa.array([planes[a:b].T.tobytes() for _, a, b in parts], pa.binary()),
                    "times": pa.array([times[a:b].astype("<u4").tobytes() for _, a, b in parts], pa.binary()),
                }
            )

    def summarise(rows: pd.DataFrame) -> pd.DataFrame:
        summary = MisraGries(int(rows["mass"].sum()) // min_count + 1)
        waiting, size = [], 0
        for i, (hashes, times) in enumerate(zip(rows["hashes"], rows["times"]), 1):
            planes = np.frombuffer(hashes, np.uint8).reshape(5, -1)
            keys = np.zeros(planes.shape[1], dtype=np.uint64)
            for plane in planes:
                keys = keys << np.uint64(8) | plane
            waiting.append((keys, np.frombuffer(times, "<u4").astype(np.int64)))
            size += len(keys)
            if size > summary.capacity or i == len(rows):
                summary.merge(*map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
        marks = np.zeros(1 << FILTER_BITS - owner_bits, dtype=bool)
        marks[summary.may_reach(min_count) >> np.uint64(40 - FILTER_BITS + owner_bits)] = True
        return pd.DataFrame({"owner": [rows["owner"].iloc[0]], "marks": [np.packbits(marks).tobytes()]})

    sent = docs.mapInArrow(send, "owner long, mass long, hashes binary, times binary")
    marks = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    share = len(marks) // owners
    for row in stored(sent.groupBy("owner").applyInPandas(summarise, "owner long, marks binary")).toLocalIterator():
        marks[row["owner"] * share : (row["owner"] + 1) * share] = np.frombuffer(row["marks"], np.uint8)
    return marks


def counted_rows(lang: str, phrases: list[str | None], size: int, times: Sequence[int]) -> pa.RecordBatch:
    columns = {"lang": pa.repeat(lang, len(phrases)), "phrase": pa.array(phrases, pa.string())}
    columns |= {"size": pa.repeat(pa.scalar(size, pa.int32()), len(phrases)), "times": pa.array(times, pa.int64())}
    return pa.RecordBatch.from_pydict(columns)


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, size, times`` of all phrases of 1 to 3 words that occur ``min_count`` times or more.

    A row without a phrase has the number of all words of its language.  ``docs`` has
    ``lang`` and ``text`` without missing values.
    """
    docs = docs.select("lang", "text")
    marks = docs.sparkSession.sparkContext.broadcast(surviving_phrases(docs, min_count))

    def survive(hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - FILTER_BITS)
        return marks.value[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1 == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in chain.from_iterable(stretches(batches)):
            word_hashes = stretch.hashes()
            yield counted_rows(stretch.lang, [None], 0, [stretch.n_words()])
            for size in range(1, MAX_WORDS + 1):
                phrases, n = stretch.phrases(size)
                # A phrase is never more frequent than its parts, so these must have survived too.
                for part in range(1, size + 1):
                    for start in range(size - part + 1):
                        kept = survive(phrase_hashes(word_hashes[phrases[:, start : start + part]]))
                        phrases, n = phrases[kept], n[kept]
                words = [[stretch.words[i] for i in column] for column in phrases.T.tolist()]
                yield counted_rows(stretch.lang, [b" ".join(p).decode("utf-8", "replace") for p in zip(*words)], size, n)

    counted = docs.mapInArrow(count, "lang string, phrase string, size int, times long")
    summed = counted.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times"))
    return stored(summed.where((F.col("times") >= min_count) | F.col("phrase").isNull()))


def collocations(docs: DataFrame, min_count: int = 10, inside_share: float = 0.5, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's strongest phrases of two and three words.

    Words are separated by spaces and tabs, A-Z counts as a-z, and phrases do not cross
    punctuation or line ends.  ``a`` is a phrase's frequency, ``n`` the language's number
    of words.  Cut after any of its words, a phrase has parts that occur ``l`` and ``r``
    times and the score 1,000,000 a² / (l r), rounded down; the cut with the lowest score
    counts, of equal ones the earliest.  A phrase is left out if a longer one holds it in
    ``inside_share`` of its occurrences or more.

    Missing texts count as empty, documents without a language belong to ``und``.
    Repeated rows count as often as they occur.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty("text").alias("text"))
    counts = phrase_counts(docs, min_count)
    found = counts.where("size > 0")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = found.where("size > 1").select("lang", "phrase", F.col("times").alias("a"), "size", cut)
    parts = cuts.selectExpr("*", "substring_index(phrase, ' ', cut) AS left", "substring_index(phrase, ' ', cut - size) AS right")
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(found.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    # Products of three counts need more than 64 bits.
    score = F.expr("(1000000BD * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15))) DIV (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = parts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")

    pairs = F.array(F.expr("substring_index(phrase, ' ', 2)"), F.expr("substring_index(phrase, ' ', -2)"))
    longer = found.where("size = 3").select("lang", F.explode(pairs).alias("phrase"), "times")
    longer = longer.groupBy("lang", "phrase").agg(F.max("times").alias("longest"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longest") < F.lit(inside_share) * F.col("a"), F.lit(True)))

    strongest = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    ranked = free.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*strongest))).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*strongest))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(broadcast_if_small(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
