"""Property tests of digit extraction against a plain-Python statement of the rule."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from digit_audit.functions.digits import digit_fields, digit_string


def expected_digits(v: float) -> str:
    """Positional digits of v rounded to 15 significant digits, point and edge zeros removed."""
    mantissa, exponent = f"{v:.14e}".split("e")
    m = mantissa.replace(".", "").rstrip("0")
    e = int(exponent)
    return m.ljust(max(len(m), e + 1), "0")


# Decimals of at most 15 significant digits, where every correct rounding agrees.
short_decimals = st.builds(
    lambda digits, scale: float(Decimal(digits).scaleb(scale)),
    st.integers(min_value=1, max_value=10**15 - 1).map(str),
    st.integers(min_value=-30, max_value=15),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(short_decimals, min_size=200, max_size=400))
def test_digit_string_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(digit_string(F.col("v"))).collect()]
    assert got == [expected_digits(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(st.lists(short_decimals, min_size=200, max_size=400), st.integers(min_value=-5, max_value=5))
def test_first_digit_ignores_scale(spark, values, shift):
    """Moving the decimal point keeps the first digit (longer tests may gain integer zeros)."""
    df = spark.createDataFrame([(v, float(Decimal(repr(v)).scaleb(shift))) for v in values], "a double, b double")
    rows = df.select(
        digit_fields(digit_string(F.col("a")))["d1"].alias("a"), digit_fields(digit_string(F.col("b")))["d1"].alias("b")
    ).collect()
    assert all(r["a"] == r["b"] for r in rows)
