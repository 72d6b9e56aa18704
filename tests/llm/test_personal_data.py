import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from digit_audit.llm.personal_data import find_personal_data, personal_data_digests, running_sums

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if is_valid(k, m[0])]


def test_certain_spans_match_a_plain_search(spark):
    # Made-up data: random pieces of addresses and numbers, none belongs to anyone.
    pieces = ["a@b.c", "_d@e.f", "x.y%z", "@", ".", "+", "-", " ", "1.2.3.4", "255.256.1.1", "007.1.1.01", "4539148803436467",
              "4539 1488-0343 6467", "+1 (743) 555-3824", "+123", "0", "12", "é", "😀", "\n", "(", ")", "word"]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(pieces, rng.integers(0, 25))) for _ in range(1500)]
    texts += [None, "", "a@b.c " * 1500, "9" * 40_000, "a." * 30_000 + "@b" + ".c" * 30_000, "1 " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS certain", "2 AS kind")
    for row in personal_data_digests(docs).collect():
        want = plain_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(row["spans"].split(",")) | {""}
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in want) for k in PATTERNS]


def test_votes_decide_on_uncertain_spans(spark):
    # Made-up people and numbers.
    personal = ["Call (555) 123-4567 today", "my phone: 555-123-9876.", "write to jo (at) mail (dot) com", "SSN 078-05-1120",
                "Dear Dr. Anna Miller, thanks"]
    other = ["ISBN 978 3 16 148410", "order 20240117 0033", "built 2024-01-17 1200", "invoice 1234567", "about 1234567.89 in all", "part 7654321x"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate((personal + other) * 20)], "doc_id long, text string")
    added = {r["doc_id"]: r["added"] for r in find_personal_data(docs).collect()}
    for i, text in enumerate(personal + other):
        assert len(added[i]) == (i < len(personal)), text
    assert personal[0][added[0][0]["start"] : added[0][0]["end"]] == "(555) 123-4567"


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c"), (1 << 60, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["spans"]) for r in personal_data_digests(docs).collect())
    assert got == [(0, "email:0:5"), (1, "email:0:5"), (1, "email:0:5"), (1 << 60, "")]
    assert personal_data_digests(docs.limit(0)).collect() == []


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 1500])
def test_running_sums(spark, n):
    numbers = F.sequence(F.lit(1), F.lit(n)).cast("array<long>") if n else F.array().cast("array<long>")
    got = spark.range(1).select(running_sums(numbers).alias("sums")).first()["sums"]
    assert got == np.cumsum(np.arange(1, n + 1)).tolist()
