"""Numbers as text, in functions and in the reports and charts that use them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from digit_audit.functions.formatting import chart_subtitle, fixed_text, p_value_text, percent_text
from digit_audit.operators.verdicts import wide_results
from digit_audit.plans.quote_audits import quote_base_comparison_data, quote_decimal_chart_data, quote_summary_stats, quote_test_report


@pytest.mark.parametrize("places", [1, 2, 4, 6])
def test_rounds_as_c_does(spark, places):
    # Python's own format follows C.
    rng = np.random.default_rng(places)
    near_ties = (rng.integers(0, 10**6, 3000) + 0.5) / 10**places
    exact_ties = rng.integers(0, 10**6, 500) / 64
    numbers = [0.0, 1.005, 0.125, 0.375, 2.5, 0.95, 9.995, 99.95, 0.9999999, 1e-9, 4.9e-7, 5e-7, 5.1e-7, 1e15, 2.0**53, -1.005, -0.001]
    numbers += [*near_ties, *np.nextafter(near_ties, 0), *exact_ties, *rng.lognormal(0, 6, 2000)]
    df = spark.createDataFrame([(float(x),) for x in numbers], "x double").select("x", fixed_text(F.col("x"), places).alias("text"))
    assert [(r["x"], r["text"]) for r in df.collect() if r["text"] != f"%.{places}f" % r["x"]] == []


def test_reports_and_percents(spark):
    one, none = F.lit(1.005), F.lit(None).cast("double")
    row = spark.range(1).select(
        p_value_text(F.lit(0.00001234)), p_value_text(F.lit(0.25)), p_value_text(F.lit(0.00015), 4), percent_text(F.lit(0.30103)),
        chart_subtitle(F.lit(0.125), F.lit(0.5), F.lit(0.00625)), fixed_text(none, 2), percent_text(none), chart_subtitle(one, none, one),
    ).first()
    assert tuple(row) == ("1.234000e-05", "0.250000", "0.0001", "30.1%", "chi2=0.12 p=0.5000 MAD=0.0063", None, None, None)


def p_text(p, places):
    return "%e" % p if p < 1e-4 else f"%.{places}f" % p


def test_report_and_charts_print_the_statistics(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    stats = {(r["label"], r["dimension"]): r for r in quote_summary_stats(spark, data_dir).collect()}
    report = quote_test_report(spark, data_dir).collect()
    assert len(report) == len(stats)
    for r in report:
        s, first = stats[r["label"], r["dimension"]], stats[r["label"], "d1"]["mad"]
        assert (r["chi_text"], r["p_text"]) == ((None, None) if s["chi_stat"] is None else ("%.2f" % s["chi_stat"], p_text(s["p_value"], 6)))
        assert r["mad_1_text"] == "%.6f" % first
        levels = [(0.006, "Conforms to Benford"), (0.012, "Slight deviation"), (0.015, "Marginal deviation"), (9, "Significant deviation")]
        assert r["level"] == next(name for limit, name in levels if first < limit)
    by_base = {10: "d1", 8: "oct1", 16: "hex1"}
    rows = [(r["dimension"], r) for r in quote_decimal_chart_data(spark, data_dir).collect()]
    rows += [(by_base[r["base"]], r) for r in quote_base_comparison_data(spark, data_dir).collect()]
    for dimension, r in rows:
        s = stats[r["label"], dimension]
        assert r["actual_pct"] == (None if r["actual"] is None else "%.1f%%" % (r["actual"] * 100))
        assert r["subtitle"] == (None if s["n"] == 0 else "chi2=%.2f p=%s MAD=%.4f" % (s["chi_stat"], p_text(s["p_value"], 4), s["mad"]))


def test_wide_results(spark):
    stats = [("a", d, float(i), i / 10, i / 100) for i, d in enumerate(["d1", "d12", "d123", "d2", "d3", "oct1", "hex1"], 1)]
    stats += [("b", "d1", 9.0, 0.9, 0.09), ("b", "d12", None, None, None)]
    df = spark.createDataFrame(stats, "symbol string, dimension string, chi_stat double, p_value double, mad double")
    got = {r["symbol"]: r.asDict() for r in wide_results(df, ["symbol"], "2024-01-01 00:00:00").collect()}
    assert got["a"] == {
        "symbol": "a", "chi_1": 1.0, "p_1": 0.1, "chi_12": 2.0, "p_12": 0.2, "chi_2": 4.0, "p_2": 0.4, "chi_3": 5.0, "p_3": 0.5,
        "mad_1": 0.01, "run_time": "2024-01-01 00:00:00",
    }
    assert (got["b"]["chi_1"], got["b"]["mad_1"], got["b"]["chi_12"], got["b"]["p_3"]) == (9.0, 0.09, None, None)
