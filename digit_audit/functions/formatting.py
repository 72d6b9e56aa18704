"""Text rendering of statistics for reports and charts (C printf formats)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_text(x: Column, places: int) -> Column:
    """``x`` with up to six fixed decimals, rounded as C does: by its exact binary value, ties to the even digit.

    Java's own format rounds the shortest decimal that names the number, so it prints
    1.005, which is a little less than that, as 1.01.
    """
    size = F.abs(x)
    whole = F.floor(size)
    rest = size - whole
    # The upper half of the fraction's bits and the lower half: times a small power of ten, both are exact.
    shifted = rest * 134217729.0
    upper = shifted - (shifted - rest)
    scale = 10.0**places
    high, low = upper * scale, (rest - upper) * scale
    below = F.floor(high + low)
    past_half = ((high - below) - 0.5) + low
    digits = below + F.when((past_half > 0) | ((past_half == 0) & (below % 2 == 1)), 1).otherwise(0)
    carried = (whole + F.when(digits == int(scale), 1).otherwise(0)).cast("string")
    text = F.concat(F.when(x < 0, "-").otherwise(""), carried, F.lit("."), F.lpad((digits % int(scale)).cast("string"), places, "0"))
    # From 2^53 on there is no fraction; NaN and infinity have none either.
    return F.when(x.isNotNull(), F.when(size < 2.0**53, text).otherwise(F.format_string(f"%.{places}f", x)))


def p_value_text(p: Column, places: int = 6) -> Column:
    """'%e' below 1e-4, else fixed decimals (six in reports, four in charts)."""
    return F.when(p.isNotNull(), F.when(p < 1e-4, F.format_string("%e", p)).otherwise(fixed_text(p, places)))


def percent_text(share: Column) -> Column:
    """A share as a percent with one decimal and a '%' sign (0.301 -> '30.1%')."""
    return F.concat(fixed_text(share * 100, 1), F.lit("%"))


def chart_subtitle(chi: Column, p: Column, mad: Column) -> Column:
    """'chi2=%.2f p=%s MAD=%.4f', p as '%e' below 1e-4 else '%.4f'; NULL if one of them is."""
    return F.concat(F.lit("chi2="), fixed_text(chi, 2), F.lit(" p="), p_value_text(p, 4), F.lit(" MAD="), fixed_text(mad, 4))


def run_stamp(at: str | None = None) -> Column:
    """One text time stamp for a whole run; pass ``at`` to pin it."""
    if at is not None:
        return F.lit(at)
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")
