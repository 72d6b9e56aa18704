"""Screens over many tests or many tables."""

import numpy as np
import pytest

from digit_audit.operators.discoveries import with_adjusted_p_values
from digit_audit.plans import quote_audits, table_audits


def adjusted_by_definition(p: np.ndarray) -> np.ndarray:
    scaled = np.array([len(p) * q / (p <= q).sum() for q in p])
    return np.array([min(1.0, scaled[p >= own].min()) for own in p])


@pytest.mark.parametrize("size", [0, 1, 7, 500])
def test_adjusted_p_values_follow_their_definition(spark, size):
    rng = np.random.default_rng(size)
    # Rounding and zeros make ties.
    p = np.where(rng.random(size) < 0.2, 0.0, np.round(rng.random(size) ** 3, 3))
    tests = spark.createDataFrame([(i, float(x)) for i, x in enumerate(p)], "id int, p_value double")
    got = {r["id"]: r["p_adjusted"] for r in with_adjusted_p_values(tests).collect()}
    assert len(got) == size
    want = adjusted_by_definition(p)
    for i in range(size):
        assert got[i] == pytest.approx(want[i], rel=1e-12) and got[i] >= p[i]


def test_false_discovery_screen_covers_every_test(spark, data_root):
    sf = str(data_root / "sf0.001")
    stats = quote_audits.quote_summary_stats(spark, sf).where("p_value IS NOT NULL").toPandas().set_index(["label", "dimension"])
    got = quote_audits.false_discovery_screen(spark, sf).toPandas().set_index(["label", "dimension"])
    assert set(got.index) == set(stats.index) and len(got) == len(stats)
    p = stats["p_value"].where(stats["p_value"] >= 1e-300, 0.0)
    want = adjusted_by_definition(p.to_numpy())
    assert np.allclose(got.loc[stats.index, "p_adjusted"], want, rtol=1e-9, atol=0)
    assert (got.loc[stats.index, "significant"].to_numpy() == (want <= 0.05)).all()


def test_screen_lists_every_column(spark, data_root):
    made_up = spark.createDataFrame([(1.5, None), (-2.0, None), (float("nan"), 0)], "a double, b int")
    rows = {r["column_name"]: r for r in table_audits.screen_measures({"t": made_up}, {"t": ("a", "b")}).collect()}
    assert (rows["a"]["n"], rows["b"]["n"]) == (1, 0)
    assert rows["b"]["mad_1"] is None and rows["b"]["final_grade"] is None

    sf = str(data_root / "sf0.001")
    screen = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in table_audits.table_measure_screen(spark, sf).collect()}
    assert len(screen) == 19
    assert screen["documents", "n_chars"] == pytest.approx(tuple(table_audits.document_length_verdict(spark, sf).first()))
    assert screen["customer", "c_acctbal"] == pytest.approx(tuple(table_audits.customer_balance_verdict(spark, sf).first()))
