"""Packing tokenized documents into training sequences of balanced cost.

A document of n tokens costs n for the linear layers and n squared for attention,
in a fixed ratio.  Documents are taken longest first, and each goes to the
cheapest sequence that still has room for it.

Sequences hold exactly as many tokens as there are: whole sequences, and for what
is left over shorter ones whose lengths are powers of two, so none needs padding.
A document that fits nowhere whole is cut where a sequence is full.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digit_audit.llm.shared import text_or_empty
from digit_audit.llm.word_tokens import WordTokenizer, token_ids

SEQUENCE_TOKENS = 4096
# Attention costs as much as the linear layers for a document of this many tokens.
EVEN_COST_TOKENS = 8192
# A task packs documents together until they hold this many tokens.
BATCH_TOKENS = 6_000_000


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of every piece; sequences count from 0."""
    pieces, waiting, sequences = [], [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequences, 0))
            sequences += 1
        if n % capacity:
            waiting.append((-(n % capacity), doc, n - n % capacity))
    left = -sum(w[0] for w in waiting)
    rooms = [capacity] * (left // capacity) + [1 << i for i in range(capacity.bit_length()) if left % capacity >> i & 1]
    room, size = np.array(rooms, dtype=np.int64), np.array(rooms, dtype=np.int64)
    cost = np.zeros(len(rooms))
    heapq.heapify(waiting)
    while waiting:
        n, doc, start = heapq.heappop(waiting)
        n = -n
        fits = np.flatnonzero(room >= n)
        to = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(room))
        put = min(n, int(room[to]))
        pieces.append((doc, start, put, sequences + to, int(size[to] - room[to])))
        room[to] -= put
        cost[to] += put + put * put / EVEN_COST_TOKENS
        if put < n:
            heapq.heappush(waiting, (put - n, doc, start + put))
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 2,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: id, ``start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit integers.
    Every token of a document, ``end_id`` after its last one included, lies in one
    piece.  Documents are packed with those of the same partition, so none moves.
    A missing text counts as empty and gives only ``end_id``; repeated rows are
    packed separately.  ``tokenizer_path`` must be readable on every executor.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, first = WordTokenizer(tokenizer_path), TaskContext.get().partitionId() << 36
        names, tokens, held = [], [], 0

        def packed() -> pd.DataFrame:
            nonlocal first
            rows = pack([len(t) for t in tokens], capacity)
            out = pd.DataFrame(
                {
                    "id": pd.array([names[d] for d, *_ in rows], dtype="object"),
                    "start": [r[1] for r in rows],
                    "length": [r[2] for r in rows],
                    "ids": [tokens[d][start : start + n].tobytes() for d, start, n, *_ in rows],
                    "doc_tokens": [len(tokens[d]) for d, *_ in rows],
                    "sequence_id": [first + r[3] for r in rows],
                    "offset": [r[4] for r in rows],
                }
            )
            first += 1 + max((r[3] for r in rows), default=-1)
            return out

        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch.iloc[i : i + 200]
                names += part["id"].tolist()
                tokens += token_ids(tokenizer, part["text"].tolist(), end_id)
                held += sum(map(len, tokens[-len(part) :]))
                if held >= BATCH_TOKENS:
                    yield packed()
                    names, tokens, held = [], [], 0
        if names:
            yield packed()

    # Ids are text on their way through Python, where a missing one would turn the others into floats.
    packed_pieces = docs.select(F.col(id_col).cast("string").alias("id"), text_or_empty(text_col).alias("text")).mapInPandas(
        run, "id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return packed_pieces.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *packed_pieces.columns[1:])


def piece_checksums(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of packed ``docs``, with a checksum in place of the token ids."""
    return pack_documents(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
