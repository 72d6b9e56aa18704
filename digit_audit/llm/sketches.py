"""Document fingerprints that show which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup table.  Every piece of a text is
hashed and added to three cells, each of which keeps a count, the sum of its
hashes and the sum of their checksums.  Subtracting two tables cancels what the
texts share.  A cell left with a single piece reveals its hash; removing that piece
from its other cells reveals more, until all differing pieces are known.  If some
cannot be recovered, both texts are entered into a larger table.

Paragraphs are taken sentence by sentence and those in runs of a few words, so
that a change inside a long paragraph leaves the rest of it in common.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from xxhash import xxh64_intdigest

from digit_audit.llm.shared import text_or_empty

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
RUN_WORDS = 6
HASHES = 3
# Cells per hash function in the fingerprint itself, and how a failed comparison grows them.
CELLS, GROWTH = 8, 4
ROUNDS = 60


def pieces(text: str) -> np.ndarray:
    """Hashes of the runs of words of each sentence; a repeated run counts each time."""
    seen: dict[str, int] = {}
    out = []
    for sentence in SENTENCE_END.split(text):
        words = sentence.split()
        for i in range(0, len(words), RUN_WORDS):
            run = " ".join(words[i : i + RUN_WORDS])
            seen[run] = n = seen.get(run, -1) + 1
            out.append(xxh64_intdigest(run, n))
    return np.array(out, dtype=np.uint64)


def _mix(values: np.ndarray, salt: int) -> np.ndarray:
    """A hash of each hash, another one for each salt."""
    x = values ^ np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Tables:
    """Lookup tables of many documents, one after the other, ``HASHES * cells`` cells each."""

    cells: int
    counts: np.ndarray
    keys: np.ndarray
    checks: np.ndarray

    @classmethod
    def empty(cls, tables: int, cells: int) -> Tables:
        n = tables * HASHES * cells
        return cls(cells, np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64))

    def add(self, table: np.ndarray, keys: np.ndarray, signs: np.ndarray) -> None:
        """Enter (sign 1) or remove (-1) ``keys`` into the tables numbered ``table``.

        Sums of keys wrap around, so that removing undoes entering.
        """
        signed = signs.astype(np.int64).view(np.uint64)
        checks = _mix(keys, HASHES)
        for h in range(HASHES):
            at = (table * HASHES + h) * self.cells + (_mix(keys, h) % np.uint64(self.cells)).astype(np.int64)
            np.add.at(self.counts, at, signs)
            np.add.at(self.keys, at, keys * signed)
            np.add.at(self.checks, at, checks * signed)

    def encoded(self, table: int) -> str:
        """One table as text: counts, keys and checksums in base64."""
        part = slice(table * HASHES * self.cells, (table + 1) * HASHES * self.cells)
        raw = self.counts[part].astype("<i4").tobytes() + self.keys[part].astype("<u8").tobytes()
        return base64.b64encode(raw + self.checks[part].astype("<u4").tobytes()).decode()


def tables_of(texts: list[np.ndarray], cells: int = CELLS) -> Tables:
    """The lookup tables of documents given by their pieces."""
    tables = Tables.empty(len(texts), cells)
    keys = np.concatenate([np.empty(0, np.uint64), *texts])
    tables.add(np.repeat(np.arange(len(texts)), [len(t) for t in texts]), keys, np.ones(len(keys), np.int64))
    return tables


def peel(difference: Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover the entries of subtracted tables, which this empties.

    Gives, for each entry, its table, key and sign, and for each table whether
    everything in it was recovered.
    """
    per_table = HASHES * difference.cells
    found = []
    for _ in range(ROUNDS):
        single = np.flatnonzero(np.abs(difference.counts) == 1)
        signs = difference.counts[single]
        signed = signs.view(np.uint64)
        keys = difference.keys[single] * signed
        sure = difference.checks[single] * signed == _mix(keys, HASHES)
        if not sure.any():
            break
        entries = np.zeros(int(sure.sum()), dtype=[("table", "i8"), ("key", "u8"), ("sign", "i8")])
        entries["table"], entries["key"], entries["sign"] = single[sure] // per_table, keys[sure], signs[sure]
        entries = np.unique(entries)
        difference.add(entries["table"], entries["key"].copy(), -entries["sign"])
        found.append(entries)
    left = (difference.counts != 0) | (difference.keys != 0)
    whole = ~left.reshape(-1, per_table).any(axis=1)
    every = np.concatenate(found) if found else np.zeros(0, dtype=[("table", "i8"), ("key", "u8"), ("sign", "i8")])
    return every["table"], every["key"], every["sign"], whole


def differences(old: list[np.ndarray], new: list[np.ndarray], cells: int = CELLS) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each pair of versions the number of differing pieces, and their hashes."""
    count, digests = np.zeros(len(old), np.int64), [np.empty(0, np.uint64)] * len(old)
    open_pairs = np.arange(len(old))
    while len(open_pairs):
        ours, theirs = tables_of([old[i] for i in open_pairs], cells), tables_of([new[i] for i in open_pairs], cells)
        ours.counts -= theirs.counts
        ours.keys -= theirs.keys
        ours.checks -= theirs.checks
        table, key, _, whole = peel(ours)
        order = np.argsort(table, kind="stable")
        bounds = np.searchsorted(table[order], np.arange(len(open_pairs) + 1))
        for i in np.flatnonzero(whole):
            digests[open_pairs[i]] = key[order[bounds[i] : bounds[i + 1]]]
            count[open_pairs[i]] = bounds[i + 1] - bounds[i]
        open_pairs = open_pairs[~whole]
        cells *= GROWTH
    return count, digests


def likeness(old: list[np.ndarray], new: list[np.ndarray]) -> np.ndarray:
    """The share of pieces that two versions have in common, 0 to 1; two without any are alike."""
    differing, _ = differences(old, new)
    total = np.array([len(a) + len(b) for a, b in zip(old, new)], dtype=float)
    return np.where(total > 0, 1 - differing / np.maximum(total, 1), 1.0)


def compare_versions(versions: DataFrame, text_col: str = "text", other_cols: Sequence[str] = ("edited",)) -> DataFrame:
    """``versions`` with a ``fingerprint`` of ``text_col`` and, for each other text column,
    ``<name>_fingerprint`` and ``near_<name>``, its likeness to ``text_col`` (0 to 1).

    The text columns themselves are not returned, and new columns replace old ones of
    the same name.  Missing texts count as empty;
    two texts without words are alike.  Equal texts have equal fingerprints.
    """
    texts = [text_col, *other_cols]
    new = ["fingerprint", *[f"{c}_fingerprint" for c in other_cols], *[f"near_{c}" for c in other_cols]]
    kept = [f for f in versions.schema.fields if f.name not in {*texts, *new}]
    types = [StringType()] * len(texts) + [DoubleType()] * len(other_cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                # The kept columns stay in Arrow's form, so no value changes.
                part = batch.slice(i, 500)
                found = [[pieces(t) for t in part[f"text_{k}"].to_pylist()] for k in range(len(texts))]
                columns = [part[f"kept_{k}"] for k in range(len(kept))]
                for own in found:
                    tables = tables_of(own)
                    columns.append(pa.array([tables.encoded(k) for k in range(len(own))], pa.string()))
                columns += [pa.array(likeness(found[0], other), pa.float64()) for other in found[1:]]
                yield pa.RecordBatch.from_arrays(columns, [*[f.name for f in kept], *new])

    return versions.select(
        *[F.col(f.name).alias(f"kept_{k}") for k, f in enumerate(kept)],
        *[text_or_empty(c).alias(f"text_{k}") for k, c in enumerate(texts)],
    ).mapInArrow(run, StructType([*kept, *[StructField(n, t) for n, t in zip(new, types)]]))
