"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints at most three bits apart have a value between them that one
reaches by changing at most one bit and the other by changing at most two.  So
every distinct fingerprint emits its variants within half the distance, the
variants are shuffled, and fingerprints that meet on one are linked.

Fewer variants do the same work: a value between two fingerprints can be chosen
by its parity, and of three differing bits two lie in the same half of the word.
Among those that meet on a variant, all are linked to one that is near enough to
every other, so a crowded variant gives as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from digit_audit.llm.components import connected_components
from digit_audit.llm.shared import stored, text_or_empty
from digit_audit.sources.listings import broadcast_if_small

SEED = 42
# Variants that one task sorts at a time, at most on average.
VARIANTS_PER_BUCKET = 1_000_000
# Fingerprints whose variants a task makes at a time.
FINGERPRINTS_AT_ONCE = 512


def simhash(text: str, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text; 0 if it has no words.

    A-Z count as a-z, words end at ASCII white space, and a bit is set if it is
    set in over half of the hashed shingles, repeats included.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    k = min(shingle_words, len(words))
    firsts = [0, *ends[: len(words) - k].tolist()]
    lasts = (ends[k - 1 :] - 1).tolist()
    hashes = b"".join([xxh64_digest(line[a:b], SEED) for a, b in zip(firsts, lasts)])
    # Bits are counted in slices, so that a very long text needs no large matrix.
    raw = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(raw), 65536):
        counts += np.unpackbits(raw[i : i + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(raw)).tobytes(), signed=True)


def fingerprint_column(text_col: str, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], index=texts.index, dtype="int64")

    return fingerprint(text_or_empty(text_col))


def flip_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All masks, those that fingerprints with an even number of set bits emit, and with an odd one.

    The first mask is 0, the next 64 have one bit, the rest two.  Even fingerprints
    emit their one-bit variants, odd ones themselves and, where the distance asks for
    them, one-bit variants and two-bit ones within a half.
    """
    singles = [1 << i for i in range(64)]
    pairs = [singles[i] | singles[j] for half in (range(32), range(32, 64)) for i, j in combinations(half, 2)]
    masks = np.array([0, *singles, *pairs], dtype=np.uint64)
    even = np.arange(1, 65 if max_distance else 1)
    odd = np.arange(0, (1, 1, 65, len(masks))[max_distance])
    return masks, even, odd


def link_near_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a, b`` that join all fingerprints at most ``max_distance`` bits apart.

    ``fingerprints`` has distinct values in its column ``fingerprint``.  Not every
    such pair gets a link of its own, but a path of links joins it, and no link is longer.
    """
    if max_distance not in range(4):
        raise ValueError("max_distance is 0 to 3")
    masks, even, odd = flip_masks(max_distance)
    # The member that others are linked to has changed at most this many bits.
    centre = (1, 1, 65, 65)[max_distance]
    emitted = fingerprints.count() * (len(even) + len(odd)) // 2
    tasks = max(emitted // VARIANTS_PER_BUCKET, fingerprints.sparkSession.sparkContext.defaultParallelism)
    buckets = np.uint64(tasks)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = batch["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
            for i in range(0, len(every), FINGERPRINTS_AT_ONCE):
                own = every[i : i + FINGERPRINTS_AT_ONCE]
                is_odd = np.bitwise_count(own) % 2 == 1
                parts = [(own[~is_odd], even), (own[is_odd], odd)]
                variants = np.concatenate([(x[:, None] ^ masks[codes]).ravel() for x, codes in parts])
                flips = np.concatenate([np.tile(codes, len(x)) for x, codes in parts]).astype(np.uint16)
                bucket = ((variants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % buckets
                order = np.argsort(bucket.astype(np.uint32), kind="stable")
                found, starts = np.unique(bucket[order], return_index=True)
                bounds = [*starts.tolist(), len(order)]
                variants, flips = variants[order], flips[order]
                yield pd.DataFrame(
                    {
                        "bucket": found.astype(np.int64),
                        "variants": [variants[a:b].tobytes() for a, b in zip(bounds, bounds[1:])],
                        "flips": [flips[a:b].tobytes() for a, b in zip(bounds, bounds[1:])],
                    }
                )

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        variants = np.frombuffer(b"".join(rows["variants"]), dtype=np.uint64)
        flips = np.frombuffer(b"".join(rows["flips"]), dtype=np.uint16)
        order = np.argsort(variants)
        variants, flips = variants[order], flips[order]
        new = np.r_[True, variants[1:] != variants[:-1]]
        alone = new & np.r_[new[1:], True]
        variants, flips, new = variants[~alone], flips[~alone], new[~alone]
        if not len(variants):
            return pd.DataFrame({"a": np.empty(0, np.int64), "b": np.empty(0, np.int64)})
        own = variants ^ masks[flips]
        none = np.uint64(0xFFFFFFFFFFFFFFFF)
        group, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        middle = np.minimum.reduceat(np.where(flips < centre, own, none), starts)[group]
        has_middle = np.logical_or.reduceat(flips < centre, starts)[group]
        near = has_middle & (np.bitwise_count(own ^ middle) <= max_distance) & (own != middle)
        links = np.unique(np.stack([own[near], middle[near]], axis=1), axis=0).view(np.int64)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    # Each fingerprint becomes hundreds of variants, so even a small table needs many tasks.
    sent = fingerprints.select("fingerprint").repartition(tasks).mapInPandas(emit, "bucket long, variants binary, flips binary")
    return sent.groupBy("bucket").applyInPandas(meet, "a long, b long")


def group_fingerprints(marked: DataFrame, max_distance: int) -> DataFrame:
    """``fingerprint, first_id, root, component_id`` for each distinct fingerprint of ``marked`` (``id, bits``).

    ``first_id`` is the smallest id with this fingerprint, ``root`` is the same for all that links join.
    """
    prints = stored(marked.groupBy(F.col("bits").alias("fingerprint")).agg(F.min("id").alias("first_id")))
    roots = stored(connected_components(link_near_fingerprints(prints, max_distance)))
    named = prints.join(roots, prints["fingerprint"] == roots["node"])
    smallest = named.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked = named.join(smallest, "root").select("fingerprint", "root", "linked_id")
    return prints.join(linked, "fingerprint", "left").select(
        "fingerprint",
        "first_id",
        F.coalesce("root", "fingerprint").alias("root"),
        F.coalesce("linked_id", "first_id").alias("component_id"),
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance``
    bits; the component is named by the smallest id that links lead to, itself
    included.  Missing texts count as empty and have fingerprint 0.  Repeated rows
    stay; missing ids take part in links but never name a component unless alone.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("bits")))
    component = group_fingerprints(marked, max_distance).select("fingerprint", "component_id")
    return (
        marked.join(broadcast_if_small(stored(component)), F.col("bits") == F.col("fingerprint"))
        .drop("fingerprint")
        .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs``, one for each group of near duplicates: that with the smallest ``doc_id``.

    Rows are told apart by id and fingerprint, so ids may repeat or be missing; a
    row without an id stays only if no near duplicate has one.
    """
    bits = fingerprint_column("text", shingle_words).alias("bits")
    marked = stored(docs.select(F.col("doc_id").alias("id"), bits))
    prints = stored(group_fingerprints(marked, max_distance))
    order = F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")
    first = prints.groupBy("root").agg(F.min_by("fingerprint", order).alias("first_print"))
    staying = prints.join(first, "root").select("fingerprint", "first_id", (F.col("fingerprint") == F.col("first_print")).alias("first"))
    rows = (
        marked.groupBy("id", "bits")
        .agg(F.count("*").alias("rows"))
        .join(broadcast_if_small(stored(staying)), F.col("bits") == F.col("fingerprint"))
        .select("id", "bits", "rows", (F.col("first") & F.col("id").eqNullSafe(F.col("first_id"))).alias("stays"))
    )
    crowded = stored(rows.where("rows > 1 OR NOT stays"))
    ids = broadcast_if_small(stored(crowded.select(F.col("id").alias("crowded_id")).distinct()))
    same = docs["doc_id"].eqNullSafe(ids["crowded_id"])
    dropped = broadcast_if_small(stored(crowded.where("NOT stays").select("id", F.col("bits").alias("dropped_bits"))))
    # Of the rows whose id a dropped row has too, or that share id and fingerprint, few are left here.
    left = (
        docs.join(ids, same, "left_semi")
        .select(F.struct(*docs.columns).alias("row"), "doc_id", "text", bits)
        .join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("bits") == F.col("dropped_bits")), "left_anti")
        .groupBy("doc_id", "bits")
        .agg(F.min_by("row", F.struct("text")).alias("row"))
    )
    return docs.join(ids, same, "left_anti").union(left.select("row.*"))
