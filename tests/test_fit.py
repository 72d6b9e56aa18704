"""Chi-square, p-values and MAD on generated series."""

import math

from pyspark.sql import functions as F

from digit_audit.operators.fit import chi_square_p_value
from digit_audit.operators.verdicts import series_verdicts
from digit_audit.operators.series import measure_values
from digit_audit.plans.audit import run_audit

P_VALUES = [
    (6, 12.591587243743977, 0.05),
    (8, 15.507313055865453, 0.05),
    (9, 16.918977604620448, 0.05),
    (14, 23.684791304840576, 0.05),
    (89, 100.0, 0.199817127109),
    (899, 900.0, 0.484327118687),
    (899, 1200.0, 5.681171948e-11),
    (8, 0.0, 1.0),
    (8, 1000000.0, 0.0),
    (8, None, None),
]


def test_p_values(spark):
    df = spark.createDataFrame(P_VALUES, "df int, chi double, p double")
    rows = df.select("p", chi_square_p_value(F.col("chi"), F.col("df")).alias("got")).collect()
    for r in rows:
        if r["p"] is None:
            assert r["got"] is None
        else:
            assert math.isclose(r["got"], r["p"], rel_tol=1e-9, abs_tol=1e-12)


def _audit(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    audit = run_audit(measure_values(df, [], {"v": "v"}), ["measure"])
    stats = {r["dimension"]: r for r in audit.stats.collect()}
    verdict = series_verdicts(audit.stats, ["measure"]).first()
    return stats, verdict


def test_integers_100_to_999(spark):
    stats, verdict = _audit(spark, range(100, 1000))
    d1 = stats["d1"]
    assert round(d1["chi_stat"], 4) == 361.5285
    assert math.isclose(d1["p_value"], 3.12972e-73, rel_tol=1e-5)
    assert round(d1["mad"], 6) == 0.059717
    assert [verdict[c][0] for c in ("d1", "d12", "d123", "d2", "d3", "oct1", "hex1")] == list("NCCACNN")
    assert verdict["final_grade"].startswith("Severe")


def test_powers_of_two_have_empty_bins(spark):
    stats, verdict = _audit(spark, [2**i for i in range(31)])
    assert (stats["d1"]["n"], stats["d12"]["n"], stats["d123"]["n"]) == (31, 27, 24)
    assert round(stats["d1"]["chi_stat"], 4) == 5.3090
    assert round(stats["d1"]["p_value"], 6) == 0.724093
    assert round(stats["d1"]["mad"], 6) == 0.029344
    assert verdict["final_grade"].startswith("Severe")


def test_log_uniform_series_conforms(spark):
    values = [math.floor(2 ** (7 + 24 * (i + 0.5) / 20000)) for i in range(20000)]
    stats, verdict = _audit(spark, values)
    assert round(stats["d1"]["chi_stat"], 4) == 30.5747
    assert round(stats["d1"]["mad"], 6) == 0.003882
    assert verdict["final_grade"].startswith("Close")


def test_empty_dimension_gives_null_statistics(spark):
    stats, verdict = _audit(spark, [1, 2, 3, 5, 7, 9])
    assert stats["d12"]["n"] == 0 and stats["d12"]["chi_stat"] is None and stats["d12"]["mad"] is None
    assert stats["d12"]["k"] == 90 and stats["d12"]["df"] == 89
    assert verdict["d12"] is None
