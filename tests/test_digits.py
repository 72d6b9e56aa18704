"""Digit extraction on worked values, including the ones that differ from R's printing."""

import pytest
from pyspark.sql import functions as F

from digit_audit.functions.digits import (
    digit_fields,
    digit_string,
    hex_leading_label,
    octal_leading_label,
    pad_digits,
    true_radix_leading,
)

# value, digits, d1, d12, d123, d2, d3, oct1, hex1, true octal, true hex
CASES = [
    (123.45, "12345", 1, 12, 123, 2, 3, "3", "3", 1, "7"),
    (12.5, "125", 1, 12, 125, 2, 5, "1", "7", 1, "c"),
    (20.0, "20", 2, 20, None, 0, None, "2", "1", 2, "1"),
    (5.0, "5", 5, None, None, None, None, "5", "5", 5, "5"),
    (0.05, "5", 5, None, None, None, None, "5", "5", 3, "c"),
    (0.00123, "123", 1, 12, 123, 2, 3, "1", "7", 5, "5"),
    (105.0, "105", 1, 10, 105, 0, 5, "1", "6", 1, "6"),
    (0.30000000000000004, "3", 3, None, None, None, None, "3", "3", 2, "4"),
    (1000.0, "1000", 1, 10, 100, 0, 0, "1", "3", 1, "3"),
    (512.0, "512", 5, 51, 512, 1, 2, "1", "2", 1, "2"),
    (100000.0, "100000", 1, 10, 100, 0, 0, "3", "1", 3, "1"),
    (12000000.0, "12000000", 1, 12, 120, 2, 0, "5", "b", 5, "b"),
    (0.0005, "5", 5, None, None, None, None, "5", "5", 2, "2"),
    (2147483647.0, "2147483647", 2, 21, 214, 1, 4, "1", "7", 1, "7"),
    (2147483648.0, "2147483648", 2, 21, 214, 1, 4, None, None, 2, "8"),
    (0.999442994594574, "999442994594574", 9, 99, 999, 9, 9, None, None, 7, "f"),
]


@pytest.fixture(scope="module")
def extracted(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "v double")
    g = digit_string(F.col("v"))
    fields = digit_fields(g)
    out = df.select(
        "v",
        g.alias("digits"),
        *[fields[c].alias(c) for c in ("d1", "d12", "d123", "d2", "d3")],
        octal_leading_label(g).alias("oct1"),
        hex_leading_label(g).alias("hex1"),
        true_radix_leading(F.col("v"), 8).alias("true8"),
        F.lower(F.hex(true_radix_leading(F.col("v"), 16))).alias("true16"),
    )
    return {r["v"]: r for r in out.collect()}


@pytest.mark.parametrize("case", CASES, ids=[str(c[0]) for c in CASES])
def test_worked_values(extracted, case):
    r = extracted[case[0]]
    got = (r["digits"], r["d1"], r["d12"], r["d123"], r["d2"], r["d3"], r["oct1"], r["hex1"], r["true8"], r["true16"])
    assert got == case[1:]


def test_integral_and_decimal_text(spark):
    df = spark.createDataFrame([(20, "12.50"), (1234567890123456789, "0.0500")], "i long, d string")
    df = df.withColumn("d", F.col("d").cast("decimal(20,4)"))
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = df.select(digit_string(F.col("i"), types["i"]).alias("a"), digit_string(F.col("d"), types["d"]).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in rows] == [("20", "125"), ("1234567890123456789", "5")]


def test_padding(spark):
    df = spark.createDataFrame([("5",), ("20",), ("1234",)], "g string")
    assert [r[0] for r in df.select(pad_digits(F.col("g"))).collect()] == ["500", "200", "1234"]


def test_first_digit_ignores_decimal_point(spark):
    """Shifting the decimal point leaves the leading digits unchanged."""
    df = spark.range(1, 2000).select((F.col("id") * 1.37).alias("v"))
    a = df.select(digit_fields(digit_string(F.col("v")))["d123"].alias("x"))
    b = df.select(digit_fields(digit_string(F.col("v") * 1000))["d123"].alias("x"))
    assert sorted(r[0] or -1 for r in a.collect()) == sorted(r[0] or -1 for r in b.collect())
