"""Judging URLs by nested host and path rules with a sort-merge range join.

Hosts are reversed, so that ``www.example.org`` becomes ``org.example.www.``.  In
this order a host and all its subdomains form one interval, and intervals nest.
URLs and rules are cut into the same key ranges and sorted together.  One sweep
over a range keeps a stack of the rules whose intervals are open; a URL is judged
by those on the stack, whichever of them has the longest host and path.

A host with very many URLs fills several ranges of one key.  Its URLs are dealt
among them, and rules go to every range that they touch, so no range is much
larger than the others.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# URLs sampled per range to place the bounds; the sample decides only who does the work.
SAMPLE_PER_RANGE = 40

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_SCHEMA = "verdict string, host string, path string"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/ ? #`` or the end, A-Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_key(host: Column) -> Column:
    """The labels of a host in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(rows: Iterable[tuple], default: str) -> Iterator[tuple]:
    """Judge the URLs among ``rows`` (key, is_url, id, host, path, verdict), sorted by key, rules first."""
    # Each open rule host: its key, and its rules by path.
    stack: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []
    for key, is_url, name, host, path, verdict in rows:
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        if not is_url:
            if not stack or stack[-1][0] != key:
                stack.append((key, {}, []))
            _, by_path, lengths = stack[-1]
            by_path.setdefault(path, (host + path, verdict))
            if len(path) not in lengths:
                lengths.append(len(path))
            continue
        fits = [
            (len(rule[0]), len(open_key), rule)
            for open_key, by_path, lengths in stack
            for n in lengths
            if len(path) >= n and (rule := by_path.get(path[:n]))
        ]
        rule = max(fits)[2] if fits else (None, default)
        yield name, host, path, *rule


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per page: id, ``host, path, rule, verdict``.

    ``rules`` has ``verdict, host, path``.  A rule fits its host and all subdomains
    if the URL's path starts with the rule's; the longest host and path together
    wins, then the longest host.  Of rules for the same host and path the first
    verdict in alphabetical order counts.  Where no rule fits, or the URL is
    missing or has no ``://``, ``rule`` is null and the verdict ``default``.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ids are text on their way through Python, where a missing one would turn the others into floats.
    urls = pages.select(
        F.col(id_col).cast("string").alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    ).withColumn("key", canonical_key(F.col("host")))
    sample = sorted(
        r["key"] for r in urls.select("key", F.xxhash64("id", "path").alias("h")).orderBy("h", "key").limit(SAMPLE_PER_RANGE * ranges).collect()
    )
    bounds = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    @F.pandas_udf("int")
    def url_range(keys: pd.Series, salt: pd.Series) -> pd.Series:
        """The range of a URL; a key that fills several ranges is dealt among them."""
        firsts = [bisect_left(bounds, k) for k in keys]
        widths = [bisect_right(bounds, k) - a + 1 for k, a in zip(keys, firsts)]
        return pd.Series([a + int(s) % w for a, w, s in zip(firsts, widths, salt)], dtype="int32")

    @F.pandas_udf("array<int>")
    def rule_ranges(keys: pd.Series) -> pd.Series:
        """Every range that has a URL below the rule's host."""
        return pd.Series([list(range(bisect_left(bounds, k), bisect_right(bounds, k + "\U0010ffff") + 1)) for k in keys])

    id_type = pages.schema[id_col].dataType.simpleString()
    dealt = urls.select(
        url_range("key", F.pmod(F.xxhash64("id", "path"), F.lit(1 << 30))).alias("range"),
        "key", F.lit(True).alias("is_url"), "id", "host", "path", F.lit(None).cast("string").alias("verdict"),
    )
    spread = (
        rules.groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path")
        .agg(F.min("verdict").alias("verdict"))
        .withColumn("key", canonical_key(F.col("host")))
        .select(
            F.explode(rule_ranges("key")).alias("range"),
            "key", F.lit(False).alias("is_url"), F.lit(None).cast("string").alias("id"), "host", "path", "verdict",
        )
    )

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["key", "is_url", "id", "host", "path", "verdict"]

        def rows() -> Iterator[tuple]:
            last = None
            for batch in batches:
                batch = batch.astype({"id": object})
                for where, *row in zip(batch["range"], *[batch[c] for c in columns]):
                    if where != last:
                        # A new range starts without open rules: no key starts with this one.
                        yield ("\0", False, None, "\0", "\0", None)
                        last = where
                    yield tuple(row)

        held = []
        for judged in _sweep(rows(), default):
            held.append(judged)
            if len(held) == 10_000:
                yield pd.DataFrame(held, columns=["id", "host", "path", "rule", "verdict"])
                held = []
        yield pd.DataFrame(held, columns=["id", "host", "path", "rule", "verdict"]).astype({"id": object})

    return (
        dealt.union(spread)
        .repartitionById(ranges, F.col("range"))
        .sortWithinPartitions("range", "key", "is_url")
        .mapInPandas(sweep, "id string, host string, path string, rule string, verdict string")
        .select(F.col("id").cast(id_type).alias(id_col), "host", "path", "rule", "verdict")
    )
