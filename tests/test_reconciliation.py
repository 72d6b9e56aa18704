"""Outside MADs beside our own, vendor bars beside bars from prints."""

import math

import pandas as pd
import pytest

from digit_audit.plans import quote_audits, quote_maintenance, trade_audits
from digit_audit.plans.reconciliation import reconcile_mads, vendor_print_reconciliation
from digit_audit.sources.tables import read_table


def test_outside_mads_are_matched_by_series_and_test(spark, data_root):
    sf = str(data_root / "sf0.001")
    stats = quote_audits.quote_summary_stats(spark, sf).collect()
    own = {(r["label"], r["dimension"]): r["mad"] for r in stats}
    label = stats[0]["label"]
    # A made-up summary: a note after the label, a repeat, an unusable and an unknown line.
    summary = spark.createDataFrame(
        [(f"{label} (made up)", "d1", "0.001"), (label, "First digit (decimal)", "0.02"), (label, "d2", "NA"),
         (label, "d3", "1e999"), ("Nowhere close", "d1", "0.01"), (label, "other", "0.5")],
        "label string, dimension string, mad string",
    )
    rows = {(r["series"], r["dimension"]): r for r in reconcile_mads(summary, read_table(spark, sf, "quote_landing")).collect()}
    for key, mad in own.items():
        assert rows[key]["own_mad"] == pytest.approx(mad) if mad is not None else rows[key]["own_mad"] is None
    assert rows[label, "d1"]["external_mad"] == 0.02
    assert rows[label, "d1"]["agrees"] == (rows[label, "d1"]["own_grade"] == "Nonconformity (unnatural)")
    assert [rows[label, d]["external_mad"] for d in ("d2", "d3")] == [None, None]
    nowhere = rows["Nowhere close", "d1"]
    assert (nowhere["own_mad"], nowhere["external_grade"], nowhere["agrees"]) == (None, "Acceptable (natural)", None)
    assert (label, "other") not in rows
    assert {s.split(" ")[1] for s, _ in rows} == {"open", "close", "adjusted", "volume"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vendor_and_print_bars_side_by_side(spark, data_root, folder):
    sf = str(data_root / folder)
    prints = trade_audits.daily_bars_from_prints(spark, sf).toPandas()
    vendor = quote_maintenance.quote_upsert(spark, sf).toPandas()
    vendor = vendor[(vendor["date"] >= prints["date"].min()) & (vendor["date"] <= prints["date"].max())]
    want = pd.merge(vendor, prints, on=["symbol", "date"], how="outer", suffixes=("_v", "_p"), indicator=True).set_index(["symbol", "date"])
    got = vendor_print_reconciliation(spark, sf).toPandas().set_index(["symbol", "date"])
    assert got.index.is_unique and set(got.index) == set(want.index)
    want = want.loc[got.index]
    names = {"both": "both", "left_only": "vendor", "right_only": "prints"}
    assert [names[x] for x in want["_merge"]] == got["found_in"].tolist()
    for v, p, ratio in zip(want["close_v"], want["close_p"], got["close_ratio"]):
        usable = v > 0 and p > 0 and math.isfinite(v) and math.isfinite(p)
        assert ratio == pytest.approx(p / v) if usable else math.isnan(ratio)
