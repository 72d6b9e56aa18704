"""The ranked case list against the jobs whose results it brings together."""

import pytest

from digit_audit.functions.grading import NONCONFORMITY, SEVERE
from digit_audit.plans import audit_history, case_list
from digit_audit.plans.audit_history import excess_digit_bars
from digit_audit.plans.case_list import ranked_cases, store_audit_cases
from digit_audit.plans.listing_audits import bar_listing_attribution
from digit_audit.plans.quote_maintenance import current_quote_verdicts
from digit_audit.plans.series_tests import current_values, digit_change_points, invented_value_share
from digit_audit.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cases_bring_the_evidence_together(spark, data_root, folder, tmp_path):
    data_dir = str(data_root / folder)
    store_audit_cases(spark, data_dir, str(tmp_path))
    got = {r["label"]: r for r in store_audit_cases(spark, data_dir, str(tmp_path)).collect()}
    verdicts = {r["label"]: r for r in current_quote_verdicts(spark, data_dir).collect() if r["final_grade"] in (NONCONFORMITY, SEVERE)}
    assert got.keys() == verdicts.keys()
    excess = {r["label"]: (r["bin"], r["observed"]) for r in excess_digit_bars(spark, data_dir).collect()}
    changes = {r["label"]: r["change_date"] for r in digit_change_points(spark, data_dir).collect()}
    shares = {r["label"]: r["invented_share"] for r in invented_value_share(spark, data_dir).collect()}
    latest = {}
    for r in current_values(spark.read.parquet(f"{data_dir}/quote_landing.parquet")).collect():
        label = f"{r['symbol']} {r['measure']}"
        latest[label] = max(latest.get(label, (r["date"], "")), (r["date"], r["symbol"]))
    listed = {(r["date"], r["symbol"]): r for r in bar_listing_attribution(spark, data_dir).collect()}
    issuers = {r["listing_id"]: r["issuer_name"] for r in spark.read.parquet(f"{data_dir}/listings.parquet").collect()}
    for label, r in got.items():
        listing = listed[latest[label]]
        assert (r["issuer_name"], r["exchange"], r["sector"]) == (issuers.get(listing["listing_id"]), listing["exchange"], listing["sector"])
        assert (r["n"], r["final_grade"]) == (verdicts[label]["n"], verdicts[label]["final_grade"])
        assert (r["bin"], r["observed"]) == excess.get(label, (None, None))
        assert r["change_date"] == changes.get(label) and r["invented_share"] == pytest.approx(shares[label])
    order = sorted(got.values(), key=lambda r: (r["final_grade"] != SEVERE, -round(r["mad_1"], 10), r["label"]))
    assert [r["rank"] for r in order] == list(range(1, len(order) + 1))


def test_landed_quotes_are_read_once(spark, data_root, tmp_path, monkeypatch):
    data_dir, read = str(data_root / "sf0.001"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def read_counted(spark, data_dir, name):
        table = read_table(spark, data_dir, name)
        return table.mapInArrow(counted, table.schema) if name == "quote_landing" else table

    for module in (audit_history, case_list):
        monkeypatch.setattr(module, "read_table", read_counted)
    store_audit_cases(spark, data_dir, str(tmp_path))
    assert read.value == read_table(spark, data_dir, "quote_landing").count()


def test_ranks_across_bands(spark):
    rows = [(f"s{i % 50:02d}", (i % 7) * 0.00003 + (i % 3) * 0.1, SEVERE if i % 4 == 0 else NONCONFORMITY) for i in range(50)]
    got = ranked_cases(spark.createDataFrame(rows, "label string, mad_1 double, final_grade string")).orderBy("rank").collect()
    want = sorted(rows, key=lambda r: (r[2] != SEVERE, -round(r[1], 10), r[0]))
    assert [(r["rank"], r["label"]) for r in got] == [(i, r[0]) for i, r in enumerate(want, 1)]
