"""Audits at earlier times, bars behind failed audits, and the summary of all runs."""

import math

import pytest
from pyspark.sql import functions as F

from digit_audit.plans import quote_maintenance, run_audits
from digit_audit.plans.audit import with_label
from digit_audit.plans.audit_history import excess_digit_bars, extend_audit_history, yearly_audit_history
from digit_audit.plans.listing_audits import current_series_verdicts
from digit_audit.sources.quotes import current_bars
from digit_audit.sources.tables import read_table


def history_rows(df):
    return {(r["audit_year"], r["label"]): (r["n"], round(r["mad_1"], 12), r["final_grade"], r["changed"]) for r in df.collect()}


def test_each_year_is_audited_on_what_had_landed(spark, data_root):
    sf = str(data_root / "odd")
    landing = read_table(spark, sf, "quote_landing")
    got = history_rows(yearly_audit_history(spark, sf))
    years = sorted(r["y"] for r in landing.select(F.year("ingested_at").alias("y")).distinct().collect())
    before = {}
    for year in (years[0], years[5], years[6], years[-1]):
        known = landing.where(F.year("ingested_at") <= year)
        want = {r["label"]: r for r in with_label(current_series_verdicts(current_bars(known))).collect()}
        assert {label for y, label in got if y == year} == set(want)
        for label, r in want.items():
            n, mad, grade, changed = got[year, label]
            assert (n, grade) == (r["n"], r["final_grade"]) and mad == pytest.approx(r["mad_1"])
            if year == years[6]:
                assert changed == (None if label not in before else grade != before[label])
        before = {label: r["final_grade"] for label, r in want.items()}
    assert all(changed is None for (year, _), (*_, changed) in got.items() if year == years[0])


def test_history_built_in_steps_equals_one_built_at_once(spark, data_root, tmp_path):
    landing = read_table(spark, str(data_root / "odd"), "quote_landing")
    at_once = history_rows(extend_audit_history(spark, landing, str(tmp_path / "once")))
    steps = str(tmp_path / "steps")
    # The second step ends within a year, which the last one completes.
    for end in ("2009-01-01", "2026-03-01", "2100-01-01", "2100-01-01"):
        last = history_rows(extend_audit_history(spark, landing.where(F.col("ingested_at") < F.lit(end).cast("timestamp")), steps))
    assert last == at_once
    assert spark.read.parquet(steps).count() == len(at_once)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bars_with_the_most_excessive_digits(spark, data_root, folder):
    sf = str(data_root / folder)
    bars = current_bars(read_table(spark, sf, "quote_landing")).where("date >= DATE '2000-01-01' AND close > 0 AND NOT isnan(close)").collect()
    want = set()
    for r in quote_maintenance.current_quote_verdicts(spark, sf).collect():
        if r["final_grade"] not in ("Nonconformity (unnatural)", "Severe nonconformity (severely unnatural)"):
            continue
        symbol, measure = r["label"].rsplit(" ", 1)
        values = [(b["date"], b[measure]) for b in bars if b["symbol"] == symbol and b[measure] is not None and 0 < b[measure] < math.inf]
        pairs = []
        for day, value in values:
            digits = f"{value:.14e}".split("e")[0].replace(".", "").rstrip("0")
            whole = digits + "0" * (int(f"{value:.14e}".split("e")[1]) + 1 - len(digits))
            if len(whole) >= 2:
                pairs.append((int(whole[:2]), day, value))
        n = len(pairs)
        if not n:
            continue
        counts = {b: sum(x[0] == b for x in pairs) for b in range(10, 100)}
        share = {b: math.log10(1 + 1 / b) for b in counts}
        z = {b: (counts[b] / n - share[b]) / math.sqrt(share[b] * (1 - share[b]) / n) for b in counts}
        worst = max(z, key=lambda b: (z[b], -b))
        want |= {(r["label"], day, value, b, counts[b], round(z[b], 8)) for b, day, value in pairs if b == worst}
    got = [(*tuple(r)[:5], round(r["z"], 8)) for r in excess_digit_bars(spark, sf).collect()]
    assert len(got) == len(want) and set(got) == want


def test_run_summary_agrees_with_the_single_jobs(spark, data_root, tmp_path):
    sf = str(data_root / "odd")
    # Leftovers of an earlier call must not be counted.
    run_audits.audit_run_summary(spark, str(data_root / "sf0.01"), str(tmp_path))
    rows = {r["run_name"]: r for r in run_audits.audit_run_summary(spark, sf, str(tmp_path)).collect()}
    status = run_audits.ingest_status(spark, sf).collect()
    verdicts = run_audits.run_series_verdicts(spark, sf).collect()
    assert set(rows) == {r["run_name"] for r in status}
    for name, row in rows.items():
        own = [r for r in status if r["run_name"] == name]
        grades = [r["final_grade"] for r in verdicts if r["run_name"] == name]
        assert row["n_symbols"] == len(own) and row["n_missing"] == sum(r["status"] == "missing" for r in own)
        assert row["n_rows"] == sum(r["n_rows"] for r in own) and row["n_series"] == len(grades)
        assert row["n_severe"] == grades.count("Severe nonconformity (severely unnatural)")
        assert sum(row[c] for c in run_audits.GRADE_COUNTS) + row["n_undetermined"] == len(grades)
    header = next((tmp_path / "verdicts_csv").glob("part-*.csv")).read_text().splitlines()[0]
    assert header == "run_name,label,final_grade"
    assert spark.read.json(str(tmp_path / "results")).select("run_time").distinct().count() == 1
