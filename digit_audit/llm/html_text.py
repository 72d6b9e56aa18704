"""The main text of web pages, without what the pages of a host repeat.

A page's text inside its article element is kept but for menus, forms and the like.
Text outside it is joined, page by page, to one stream of words for each host.  A
suffix array of the stream brings equal passages side by side; a passage on one in
five of the host's different pages, and on three at least, is boilerplate.  Blocks
mostly covered by such passages are removed, as are those that the markup itself marks
as menus, headers, footers, notices or adverts.  What fewer pages share stays, and so
does a page of which nothing else would be left: it is a version of others, not a frame.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from digit_audit.llm.page_blocks import blocks
from digit_audit.llm.shared import stored, text_or_empty
from digit_audit.llm.url_rules import url_host
from digit_audit.sources.listings import broadcast_if_small

# Words that pages must share one after the other; a power of two.
REPEATED_WORDS = 8
# A passage is boilerplate if this many different pages of its host have it, and one in LEAST_SHARE of them.
LEAST_PAGES, LEAST_SHARE = 3, 5
# Hosts with more pages are compared in parts of about this many, and then across parts.
PAGES_PER_PART = 500


def suffix_ranks(words: np.ndarray, length: int) -> np.ndarray:
    """The place of every suffix in a suffix array that orders by the first ``length`` words.

    Suffixes that agree in these words share a place.  ``length`` is a power of two.
    """
    ranks, known = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while known < length:
        after = np.full(len(ranks), 0, dtype=np.int64)
        after[:-known] = ranks[known:] + 1
        ranks = np.unique(ranks * (len(ranks) + 2) + after, return_inverse=True)[1].astype(np.int64)
        known *= 2
    return ranks


def lay_out(streams: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pages' words one after the other as numbers, with a sign of its own after each page.

    Also gives which places hold words, and the distinct words by number.
    """
    sizes = np.array([len(s) for s in streams])
    codes, distinct = pd.factorize(np.array([w for s in streams for w in s], dtype=object))
    # The signs keep runs from crossing into the next page.
    ends = np.cumsum(sizes + 1) - 1
    words = np.empty(int(sizes.sum()) + len(streams), dtype=np.int64)
    is_word = np.ones(len(words), dtype=bool)
    is_word[ends] = False
    words[is_word] = codes
    words[ends] = len(codes) + np.arange(len(streams))
    return words, is_word, distinct


def passages(streams: list[list[str]], length: int = REPEATED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``length`` words within a page starts, and its hash, the same in every part of a host."""
    words, is_word, distinct = lay_out(streams)
    runs = len(words) - length + 1
    if runs <= 0 or not len(distinct):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = np.zeros(len(words), dtype=np.uint64)
    hashes[is_word] = np.array([xxh64_intdigest(w) for w in distinct], dtype=np.uint64)[words[is_word]]
    total, whole = np.zeros(runs, dtype=np.uint64), np.ones(runs, dtype=bool)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + runs]
        whole &= is_word[k : k + runs]
    starts = np.flatnonzero(whole)
    return starts, total[starts]


def page_numbers(streams: list[list[str]]) -> np.ndarray:
    """A hash of each page's words; pages with the same words throughout count as one page."""
    return np.array([xxh64_intdigest(" ".join(s)) for s in streams], dtype=np.uint64).view(np.int64)


def repeated_words(
    streams: list[list[str]], length: int = REPEATED_WORDS, known: np.ndarray | None = None
) -> list[np.ndarray]:
    """For each page's words, which of them lie in a run of ``length`` words that is boilerplate.

    Pages with the same words throughout count as one page.  ``known`` has the hashes of
    these runs where the pages are only a part of their host; else they are counted here.
    """
    if not any(streams):
        return [np.zeros(0, dtype=bool) for _ in streams]
    sizes = np.array([len(s) for s in streams])
    words, is_word, _ = lay_out(streams)
    if known is None:
        numbers = page_numbers(streams)
        page, ranks = np.repeat(numbers, sizes + 1), suffix_ranks(words, length)
        order = np.lexsort((page, ranks))
        is_first = np.r_[True, np.diff(ranks[order]) != 0]
        is_new_page = is_first | np.r_[True, np.diff(page[order]) != 0]
        n_pages = np.add.reduceat(is_new_page.astype(np.int64), np.flatnonzero(is_first))
        common = (n_pages >= LEAST_PAGES) & (n_pages * LEAST_SHARE >= len(np.unique(numbers)))
        first = order[common[np.cumsum(is_first) - 1]]
    else:
        places, hashes = passages(streams, length)
        first = places[np.isin(hashes, known)]
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    starts[first] += 1
    np.subtract.at(starts, np.minimum(first + length, len(words)), 1)
    covered = np.cumsum(starts[:-1]) > 0
    return np.split(covered[is_word], np.cumsum(sizes)[:-1])


def words_outside(pages: list[list[dict]]) -> list[list[str]]:
    """The words of each page that lie outside its article element."""
    return [[w for b in page if not b["in_article"] for w in b["text"].split()] for page in pages]


def main_texts(pages: list[list[dict]], known: np.ndarray | None = None) -> list[str]:
    """The main text of each page of a host, given as blocks; one block a line.

    ``known`` has the hashes of the host's boilerplate if these are not all of its pages.
    """
    covered = repeated_words(words_outside(pages), known=known)
    out = []
    for page, marks in zip(pages, covered):
        kept, own, at = [], [], 0
        for block in page:
            repeated = False
            if not block["in_article"]:
                n = len(block["text"].split())
                repeated, at = marks[at : at + n].mean() > 0.5, at + n
            if not block["is_aside"]:
                own.append(block["text"])
                if not repeated:
                    kept.append(block["text"])
        out.append("\n".join(kept or own))
    return out


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per page: id, URL, ``text`` and ``n_chars``, its code points.

    Pages are compared with others of their host, those without one among
    themselves.  A missing page or one without main text gives an empty text.
    Repeated rows are each returned; other columns are ignored.
    """
    host = url_host(F.col(url_col))
    crowded = broadcast_if_small(
        stored(
            pages.groupBy(host.alias("host")).count().where(F.col("count") > PAGES_PER_PART)
            .select("host", F.ceil(F.col("count") / PAGES_PER_PART).alias("parts"))
        )
    )
    # Ids are text on their way through Python, where a missing one would turn the others into floats.
    rows = (
        pages.select(F.col(id_col).cast("string").alias("id"), F.col(url_col).alias("url"), text_or_empty(html_col).alias("html"), host.alias("host"))
        .join(crowded, "host", "left")
        .withColumn("part", F.coalesce(F.pmod(F.xxhash64("id", "url"), F.col("parts")), F.lit(0)))
    )
    block = "array<struct<text:string,in_article:boolean,is_aside:boolean>>"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i : i + 500]
                yield part.drop(columns="html").assign(blocks=[[b._asdict() for b in blocks(h)] for h in part["html"]])

    def clean(group: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        # A part of a host has at least the line without a passage.
        known = np.array([int(p) for p in shared["passage"].dropna()], dtype=np.int64).view(np.uint64) if len(shared) else None
        return pd.DataFrame({"id": group["id"], "url": group["url"], "text": main_texts(group["blocks"].tolist(), known)})

    parsed = rows.select("id", "url", "html", "host", "part").mapInPandas(
        parse, f"id string, url string, host string, part long, blocks {block}"
    )
    shared = stored(boilerplate_of_parts(rows.where("parts IS NOT NULL").select("host", "parts", "html")))
    return (
        parsed.groupBy("host", "part")
        .cogroup(shared.groupBy("host", "part"))
        .applyInPandas(clean, "id string, url string, text string")
        .select(F.col("id").cast(pages.schema[id_col].dataType).alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
    )


def boilerplate_of_parts(pages: DataFrame) -> DataFrame:
    """``host, part, passage``: the boilerplate of hosts that are compared in parts, for each of their parts.

    ``pages`` has ``host, parts, html``.  Each passage is sent with the number of its
    page, and every page once without one, so that a host's pages are counted too.  A
    host has few passages that are on one in five of its pages.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                group = batch.iloc[i : i + 500]
                streams = words_outside([[b._asdict() for b in blocks(h)] for h in group["html"]])
                places, hashes = passages(streams)
                row = np.repeat(np.arange(len(group)), [len(s) + 1 for s in streams])[places]
                row = np.concatenate([np.arange(len(group)), row])
                passage = pd.array([None] * len(group) + [str(h) for h in hashes.view(np.int64)], dtype="object")
                found = group[["host", "parts"]].iloc[row].assign(passage=passage, page=page_numbers(streams)[row])
                yield found.drop_duplicates()

    sent = pages.mapInPandas(send, "host string, parts long, passage string, page long").distinct()
    counts = sent.groupBy("host", "parts", "passage").agg(F.count(F.lit(1)).alias("pages"))
    counts = stored(counts.where(F.col("passage").isNull() | (F.col("pages") >= LEAST_PAGES)))
    sizes = broadcast_if_small(counts.where("passage IS NULL").select("host", F.col("pages").alias("all_pages")))
    common = F.col("passage").isNull() | (F.col("pages") * LEAST_SHARE >= F.col("all_pages"))
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    return counts.join(sizes, "host").where(common).select("host", part, "passage")
