"""The documents that best match a query text, by shared words.

A word counts more the fewer documents hold it, and the more often a document
repeats it for its length; scores are whole numbers, so ties are exact.

Only words of the queries are kept of each document.  Tasks then search their own
share of the documents without looking any document up: each query word has a list
of the documents with it, highest gain first, and the lists are read a stretch at a
time.  What has been read bounds every document's score from below, what the unread
parts can still add bounds it from above.  Reading ends once no other document can
reach or tie with the best ones and their scores are final.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from digit_audit.llm.shared import stored, text_or_empty, word_slices

# Characters of query texts that are searched for at a time; more take another pass.
QUERY_CHARS = 20_000_000
# Entries read of each list at first; every further stretch is twice as long.
FIRST_STRETCH = 256

# ASCII letters and digits and everything outside ASCII belong to words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, A-Z as a-z, some at a time."""
    return word_slices((text or "").encode("utf-8", "replace").lower().translate(_WORD_BYTES))


def matching_words(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """``doc_id, length, words, times``: each document's number of words, and which of ``words`` it has how often."""
    numbers = {w: i for i, w in enumerate(words)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                length, counts = 0, Counter()
                for part in words_of(text.as_py()):
                    length += len(part)
                    counts.update(map(numbers.get, part))
                counts.pop(None, None)
                lengths.append(length)
                found.append(counts)
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            which = np.fromiter(chain.from_iterable(found), np.int32, ends[-1])
            times = np.fromiter(chain.from_iterable(c.values() for c in found), np.int64, ends[-1])
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (which, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "words", "times"])

    schema = "doc_id long, length long, words array<int>, times array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


def best_of(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that may be among the ``k`` highest sums of gains, ties included, and their sums.

    Each list names documents (0 to ``n_docs`` - 1, each once) and their gains, highest first.
    """
    low = np.zeros(n_docs)
    unread = np.ones((n_docs, len(lists)), dtype=bool)
    # Documents that can still reach the k-th best.
    open_docs = np.arange(n_docs)
    is_open = np.ones(n_docs, dtype=bool)
    start, stretch = 0, FIRST_STRETCH
    while True:
        for i, (docs, gains) in enumerate(lists):
            part = docs[start : start + stretch]
            wanted = is_open[part]
            low[part[wanted]] += gains[start : start + stretch][wanted]
            unread[part, i] = False
        start, stretch = start + stretch, stretch * 2
        # No unread entry of a list gains more than the last one read.
        still = np.array([float(gains[start - 1]) if start < len(gains) else 0.0 for _, gains in lists])
        known = low[open_docs]
        high = known + unread[open_docs] @ still
        if len(known) > k:
            reach = high >= np.partition(known, -k)[-k]
            is_open[open_docs[~reach]] = False
            open_docs, known, high = open_docs[reach], known[reach], high[reach]
        if np.array_equal(known, high):
            return open_docs, known.astype(np.int64)


def search_block(docs: DataFrame, queries: list[Row], k: int) -> DataFrame:
    """``query, item_id, doc_id, score``: every task's best documents for each of ``queries``, numbered by their place."""
    wanted = [Counter(chain.from_iterable(words_of(q["text"]))) for q in queries]
    words = sorted(set(chain.from_iterable(wanted)))
    held = stored(matching_words(docs, words))
    size = held.agg(F.count_if(F.col("length") > 0).alias("docs"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")).first()
    holders = dict(held.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    n_docs, n_words = size["docs"], size["words"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(words))], dtype=np.int64)
    numbers = {w: i for i, w in enumerate(words)}
    terms = [[(numbers[w], times) for w, times in q.items() if numbers[w] in holders] for q in wanted]
    item_ids = pa.array([q["item_id"] for q in queries], pa.int64())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["words"].offsets.to_numpy())
            doc = np.repeat(np.arange(len(sizes)), sizes)
            word = batch["words"].flatten().to_numpy()
            times = batch["times"].flatten().to_numpy()
            shared = np.array([75 + 25 * n * n_docs // max(n_words, 1) for n in batch["length"].to_pylist()], dtype=np.int64)
            gain = weights[word] * (1_000_000_000 * times // (1000 * times + 12 * shared[doc]))
            order = np.lexsort((-gain, word))
            doc, gain = doc[order], gain[order]
            bounds = np.searchsorted(word[order], np.arange(len(words) + 1))
            ids = batch["doc_id"].fill_null((1 << 63) - 1).to_numpy()
            found = []
            for number, query in enumerate(terms):
                lists = [(doc[bounds[w] : bounds[w + 1]], gain[bounds[w] : bounds[w + 1]] * t) for w, t in query]
                best, scores = best_of(lists, len(sizes), k)
                first = np.lexsort((ids[best], -scores))[:k]
                first = first[scores[first] > 0]
                found.append((np.full(len(first), number), best[first], scores[first]))
            if found:
                query, place, score = (pa.array(np.concatenate(x), pa.int64()) for x in zip(*found))
                columns = {"query": query, "item_id": item_ids.take(query), "doc_id": batch["doc_id"].take(place), "score": score}
                yield pa.RecordBatch.from_pydict(columns)

    return held.mapInArrow(search, "query long, item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each query its ``k`` best documents with a score above 0.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``; other columns
    are ignored.  Missing texts have no words.  Equal scores go by ascending ``doc_id``,
    documents without an id last.  Repeated queries count once; texts that share an
    ``item_id`` are ranked separately.
    """
    queries = queries.select(F.col("item_id").cast("long"), text_or_empty("text").alias("text")).distinct()
    chars = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // QUERY_CHARS + 1
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = []
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        found = search_block(docs, block, k).withColumn("rank", F.row_number().over(best_first))
        ranked.append(found.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, ranked)
