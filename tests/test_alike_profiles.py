"""Nearest digit profiles against a comparison of all pairs."""

from collections import Counter, defaultdict

import pytest

from digit_audit.plans.alike_profiles import alike_digit_profiles, first_two_digit_profiles, nearest_profiles
from digit_audit.plans.series_tests import current_values


def distance(a, b):
    return sum(abs(a[d] / a.total() - b[d] / b.total()) for d in range(10, 100)) / 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_pairs(spark, data_root, folder):
    landing = spark.read.parquet(f"{data_root}/{folder}/quote_landing.parquet")
    profiles = defaultdict(Counter)
    for r in current_values(landing).collect():
        if len(r["digits"] or "") > 1:
            profiles[r["symbol"], r["measure"]][int(r["digits"][:2])] += 1
    got = alike_digit_profiles(spark, f"{data_root}/{folder}").collect()
    assert {r["label"]: r["n"] for r in got} == {" ".join(k): c.total() for k, c in profiles.items()}
    for r in got:
        symbol, measure = r["label"].rsplit(" ", 1)
        own = profiles[symbol, measure]
        others = {f"{s} {m}": distance(own, c) for (s, m), c in profiles.items() if m == measure and s != symbol}
        assert r["distance"] == pytest.approx(min(others.values(), default=None), abs=1e-12)
        assert r["nearest_label"] is None if not others else others[r["nearest_label"]] == pytest.approx(r["distance"], abs=1e-12)


def test_copies_in_several_blocks_and_a_series_alone(spark):
    rows = [(f"S{i}", "close", f"{10 + (i // 2 * 7 + k * k) % 90}5") for i in range(40) for k in range(9)]
    rows += [("ALONE", "volume", "123"), ("NONE", "volume", None)]
    profiles = first_two_digit_profiles(spark.createDataFrame(rows, "symbol string, measure string, digits string")).cache()
    got = {r["symbol"]: r for r in nearest_profiles(profiles, series_per_block=6).collect()}
    assert len(got) == 41 and (got["ALONE"]["nearest"], got["ALONE"]["distance"]) == (None, None)
    for i in range(40):
        assert (got[f"S{i}"]["nearest"], got[f"S{i}"]["distance"]) == (f"S{i ^ 1}", 0)
    assert nearest_profiles(profiles.limit(0)).collect() == []
