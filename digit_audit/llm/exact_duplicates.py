"""Exact duplicates by exchanging Golomb-coded fingerprints.

Each sender, one partition or a few, sorts the fingerprints of its texts and sends
every owner of a fingerprint range its share, coded as gaps.  An owner sees which
fingerprints occur more than once and answers each sender with a bitmap.  Only the texts that
a bitmap marks are then shuffled and compared byte by byte.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digit_audit.llm.shared import stored, text_or_empty
from digit_audit.sources.listings import broadcast_if_small

# Fingerprints that one owner compares at least, on average, if there are several owners.
FINGERPRINTS_PER_OWNER = 2_000_000

# Fingerprints that a sender has for one owner, on average.
FINGERPRINTS_PER_MESSAGE = 1_000

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted unsigned 64-bit values as gaps in Golomb-Rice code.

    The first byte is the number of low bits of a gap that are kept as they are.
    Then come the high parts in unary, and after them the low bits.
    """
    if not len(values):
        return b"\0"
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(int(values[-1] // np.uint64(len(values))).bit_length() - 1, 0)
    high = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(high.sum()) + len(high), dtype=np.uint8)
    unary[np.cumsum(high + 1) - 1] = 1
    shifts = np.arange(width, dtype=np.uint64)
    low = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return bytes([width]) + np.packbits(unary).tobytes() + np.packbits(low).tobytes()


def golomb_decode(code: bytes, count: int) -> np.ndarray:
    """The ``count`` values behind ``golomb_encode``."""
    if not count:
        return np.empty(0, dtype=np.uint64)
    width, bits = code[0], np.unpackbits(np.frombuffer(code, dtype=np.uint8, offset=1))
    low_bytes = (count * width + 7) // 8
    ends = np.flatnonzero(bits[: len(bits) - 8 * low_bytes])[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    low = bits[len(bits) - 8 * low_bytes :][: count * width].reshape(count, width)
    for i in range(width):
        gaps |= low[:, i].astype(np.uint64) << np.uint64(i)
    return np.cumsum(gaps, dtype=np.uint64)


def text_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, digest, fingerprint, sender, row``: the SHA-256 of each text in lower case A-Z, its first 64 bits, and where the row was."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            # Lower-casing bytes changes A-Z only.
            digests = [hashlib.sha256(t.as_buffer().to_pybytes().lower()).digest() for t in batch.column(1)]
            n = len(digests)
            fingerprints = np.frombuffer(b"".join(digests), dtype=">i8")[::4].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(digests, pa.binary()),
                    pa.array(fingerprints),
                    pa.array([sender] * n, pa.int64()),
                    pa.array(range(at, at + n), pa.int64()),
                ],
                ["id", "digest", "fingerprint", "sender", "row"],
            )
            at += n

    return docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).mapInArrow(
        digest, f"id {id_type}, digest binary, fingerprint long, sender long, row long"
    )


def exchange_shape(rows: int, partitions: int) -> tuple[int, int]:
    """The number of owners, and how many partitions send together.

    Owners and senders both grow with the square root of the table, so that a
    message holds about ``FINGERPRINTS_PER_MESSAGE`` however large it gets.
    """
    per_owner = max(FINGERPRINTS_PER_OWNER, math.isqrt(rows * FINGERPRINTS_PER_MESSAGE))
    owners = max(1, rows // per_owner)
    return owners, max(1, owners * FINGERPRINTS_PER_MESSAGE * partitions // max(rows, 1))


def range_width(owners: int) -> int:
    """How many of the 64-bit fingerprints belong to one owner."""
    return (1 << 64) // owners + 1


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bits: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count) == 1


def messages_to_owners(digests: DataFrame, owners: int) -> DataFrame:
    """What each ``sender_group`` of ``digests`` tells each of ``owners`` about the fingerprints in its range.

    A fingerprint is sent once, with a mark if the sender has it repeatedly, so the
    copies of one text never gather in one owner.
    """
    span = range_width(owners)

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        values, counts = np.unique(rows["fingerprint"].to_numpy().astype(np.uint64), return_counts=True)
        bounds = np.searchsorted(values, np.array([i * span for i in range(1, owners)], dtype=np.uint64))
        group = int(rows["sender_group"].iloc[0])
        return pd.DataFrame(
            [
                (i, group, len(x), golomb_encode(x - np.uint64(i * span)), _bits(n > 1))
                for i, (x, n) in enumerate(zip(np.split(values, bounds), np.split(counts, bounds)))
                if len(x)
            ],
            columns=["owner", "sender_group", "count", "code", "repeated"],
        )

    return (
        digests.select("sender_group", "fingerprint")
        .groupBy("sender_group")
        .applyInPandas(send, "owner long, sender_group long, count long, code binary, repeated binary")
    )


def suspects(digests: DataFrame) -> DataFrame:
    """``digests`` with ``suspect``: whether another row has the same 64-bit fingerprint."""
    size = digests.agg(F.count("*").alias("rows"), F.max("sender").alias("last")).first()
    owners, together = exchange_shape(size["rows"], (size["last"] or 0) + 1)
    span = range_width(owners)
    digests = digests.withColumn("sender_group", F.floor(F.col("sender") / together))

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        sent = [golomb_decode(code, n) for code, n in zip(rows["code"], rows["count"])]
        repeated_there = [x[_flags(r, len(x))] for x, r in zip(sent, rows["repeated"])]
        every = np.sort(np.concatenate(sent + repeated_there))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        marks = [_bits(np.isin(x, repeated)) for x in sent]
        return pd.DataFrame({"owner": rows["owner"], "sender_group": rows["sender_group"], "marks": marks})

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for owner, group, count, code, marks in batch.itertuples(index=False):
                values = golomb_decode(code, count)[_flags(marks, count)] + np.uint64(owner * span)
                yield pd.DataFrame({"sender_group": group, "fingerprint": values.astype(np.int64)})

    messages = stored(messages_to_owners(digests, owners))
    answers = messages.groupBy("owner").applyInPandas(answer, "owner long, sender_group long, marks binary")
    repeated = (
        messages.join(answers, ["owner", "sender_group"])
        .select("owner", "sender_group", "count", "code", "marks")
        .mapInPandas(marked, "sender_group long, fingerprint long")
    )
    repeated = broadcast_if_small(stored(repeated).withColumn("suspect", F.lit(True)))
    return digests.join(repeated, ["sender_group", "fingerprint"], "left").select(
        "id", "digest", "sender", "row", F.coalesce("suspect", F.lit(False)).alias("suspect")
    )


def _lower(text_col: str) -> Column:
    return F.translate(text_or_empty(text_col), CAPITALS, SMALL)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are after lower-casing A-Z; a missing text counts as
    empty.  Of equal texts the row with the largest id stays; where that id
    repeats, one of its rows.  Missing ids stay only if no equal text has an id.
    """
    checked = stored(suspects(stored(text_digests(docs, id_col, text_col))))
    ids = broadcast_if_small(stored(checked.where("suspect").select(F.col("id").alias("suspect_id")).distinct()))
    texts = docs.join(ids, docs[id_col].eqNullSafe(ids["suspect_id"]), "left_semi").select(_lower(text_col).alias("text"))
    # Grouping by the text itself compares bytes; the digest then stands for the text.
    verified = texts.groupBy("text").agg(F.count("*").alias("group_size")).select(
        F.unhex(F.sha2("text", 256)).alias("digest"), "group_size"
    )
    last = checked.where("suspect").groupBy("digest").agg(F.max(F.struct("id", "sender", "row")).alias("last"))
    groups = broadcast_if_small(stored(verified.join(last, "digest")))
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    alone = checked.where("not suspect").select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha
    )
    grouped = checked.where("suspect").join(groups, "digest").select(
        F.col("id").alias(id_col),
        F.col("last.id").alias("keep_id"),
        "group_size",
        ((F.col("sender") == F.col("last.sender")) & (F.col("row") == F.col("last.row"))).alias("kept"),
        sha,
    )
    return alone.union(grouped)


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, one for each distinct text: that with the largest ``doc_id``."""
    checked = stored(suspects(stored(text_digests(docs, "doc_id", "text"))))
    ids = broadcast_if_small(stored(checked.where("suspect").select(F.col("id").alias("suspect_id")).distinct()))
    same = docs["doc_id"].eqNullSafe(ids["suspect_id"])
    last = (
        docs.join(ids, same, "left_semi")
        .groupBy(_lower("text").alias("compared_text"))
        .agg(F.max_by(F.struct(*docs.columns), F.struct("doc_id", "text")).alias("last"))
    )
    return docs.join(ids, same, "left_anti").union(last.select("last.*"))
