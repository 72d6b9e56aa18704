"""Grades, verdicts and dimension names."""

import itertools

from pyspark.sql import functions as F

from digit_audit.functions.dimensions import CODES
from digit_audit.functions.grading import (
    ACCEPTABLE,
    CLOSE,
    NONCONFORMITY,
    SEVERE,
    dimension_title,
    final_verdict,
    first_digit_level,
    legacy_text_grade,
    mad_grade,
    recode_dimension,
)

# mad, four-level, three-level, legacy three-level
BOUNDARIES = [
    (0.0, "Conforms to Benford", "C", "N"),
    (0.000057, "Conforms to Benford", "C", "N"),
    (0.0005, "Conforms to Benford", "C", "N"),
    (0.00051, "Conforms to Benford", "C", "C"),
    (0.006, "Slight deviation", "C", "C"),
    (0.0069, "Slight deviation", "C", "C"),
    (0.007, "Slight deviation", "A", "A"),
    (0.01, "Slight deviation", "A", "N"),
    (0.012, "Marginal deviation", "A", "A"),
    (0.0149, "Marginal deviation", "A", "A"),
    (0.015, "Significant deviation", "N", "N"),
    (None, None, None, None),
]
SHORT = {"C": CLOSE, "A": ACCEPTABLE, "N": NONCONFORMITY, "S": SEVERE, None: None}


def test_boundaries(spark):
    df = spark.createDataFrame([(b[0],) for b in BOUNDARIES], "mad double")
    rows = df.select(
        first_digit_level(F.col("mad")), mad_grade(F.col("mad")), legacy_text_grade(F.col("mad"))
    ).collect()
    for row, (mad, level, grade, legacy) in zip(rows, BOUNDARIES):
        assert tuple(row) == (level, SHORT[grade], SHORT[legacy]), mad


def _verdicts(spark, combos):
    schema = ", ".join(f"{c} string" for c in CODES)
    df = spark.createDataFrame([tuple(SHORT[g] for g in combo) for combo in combos], schema)
    return [r[0] for r in df.select(final_verdict({c: F.col(c) for c in CODES})).collect()]


def test_all_grade_combinations(spark):
    combos = list(itertools.product("CAN", repeat=7))
    got = _verdicts(spark, combos)
    counts = {v: got.count(SHORT[v]) for v in "CANS"}
    assert counts == {"C": 1, "A": 1151, "N": 954, "S": 81}


# core, secondary (oct1, hex1), normal (d12, d2, d3, d123), verdict
HAND = [
    ("C", "CC", "CCCC", "C"),
    ("C", "CC", "CCCA", "A"),
    ("A", "NC", "NNCC", "A"),
    ("C", "CC", "NNNC", "N"),
    ("C", "NN", "CCCC", "N"),
    ("N", "NC", "CCCC", "N"),
    ("N", "NN", "CCCC", "S"),
    ("N", "NN", "CCC-", "S"),
    ("C", "CC", "CCC-", None),
]


def test_hand_cases_with_missing_grades(spark):
    combos = []
    for core, sec, normal, _ in HAND:
        g = {"d1": core, "oct1": sec[0], "hex1": sec[1], "d12": normal[0], "d2": normal[1], "d3": normal[2], "d123": normal[3]}
        combos.append(tuple(None if g[c] == "-" else g[c] for c in CODES))
    assert _verdicts(spark, combos) == [SHORT[h[3]] for h in HAND]


def test_dimension_aliases(spark):
    names = [
        ("第一位(十进制)", "d1"),
        ("第一位(十进ᑴ)", "d1"),
        ("First digit (octal)", "oct1"),
        ("First Digit (Hexadecimal)", "hex1"),
        (" 前两位(十进制) ", "d12"),
        ("第二位(十进ᑴ)", "d2"),
        ("Third digit (decimal)", "d3"),
        ("前三位(十进制)", "d123"),
        ("d123", "d123"),
        ("Last Two Digits (Decimal)", None),
        ("first digit (decimal)", None),
    ]
    df = spark.createDataFrame(names, "raw string, code string")
    rows = df.select("code", recode_dimension(F.col("raw")).alias("got")).collect()
    assert [r["got"] for r in rows] == [n[1] for n in names]
    titles = df.select(dimension_title(recode_dimension(F.col("raw")))).collect()
    assert titles[0][0] == "First Digit (Decimal)" and titles[-1][0] is None
