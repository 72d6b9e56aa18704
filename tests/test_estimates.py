"""Sampling, percentile and resampling estimates against exact answers."""

import math

from pyspark.sql import functions as F

from digit_audit.operators.fit import first_digit_counts
from digit_audit.operators.series import measure_values
from digit_audit.plans import estimates, trade_audits
from digit_audit.plans.audit import run_audit
from digit_audit.sources.tables import read_table
from digit_audit.sources.trades import distinct_prints


def test_sampled_shares_within_bounds(spark, data_root):
    sf = str(data_root / "sf0.01")
    sample = trade_audits.sampled_trade_first_digit_audit(spark, sf, fraction=0.5, seed=3).collect()
    prints = read_table(spark, sf, "trade_prints")
    cols = ("trade_id", "symbol", "price", "ingested_at")
    exact = first_digit_counts(measure_values(distinct_prints(prints.select(*cols), cols), ["symbol"], {"price": "price"}), ["symbol"])
    pop = {r["symbol"]: r for r in exact.collect()}
    checked = 0
    for r in sample:
        m = r["m"]
        if m < 1000:
            continue
        p = pop[r["symbol"]][f"c{r['bin']}"] / pop[r["symbol"]]["n"]
        assert abs(r["share"] - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1 / m
        exact_mad = sum(abs(pop[r["symbol"]][f"c{b}"] / pop[r["symbol"]]["n"] - math.log10(1 + 1 / b)) for b in range(1, 10)) / 9
        assert abs(r["mad_1"] - exact_mad) <= 4 * math.sqrt(1 / m)
        checked += 1
    assert checked > 0


def test_percentiles_rank_error(spark, data_root):
    sf = str(data_root / "sf0.001")
    got = {r["dimension"]: r for r in trade_audits.mad_percentiles_by_dimension(spark, sf).collect()}
    prints = read_table(spark, sf, "trade_prints")
    cols = ("trade_id", "symbol", "trade_ts", "price", "ingested_at")
    trades = distinct_prints(prints.select(*cols), cols).withColumn("month", F.trunc(F.to_date("trade_ts"), "month"))
    stats = run_audit(measure_values(trades, ["symbol", "month"], {"price": "price"}), ["symbol", "month"]).stats
    for dim, rows in _group(stats.where(F.col("n") > 0).select("dimension", "mad").collect()).items():
        mads = sorted(rows)
        n = len(mads)
        assert got[dim]["n_series"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[dim][col]
            ranks = [i + 1 for i, m in enumerate(mads) if m == value]
            assert ranks, (dim, col)
            exact_rank = max(1, math.ceil(q * n))
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def _group(rows):
    out = {}
    for r in rows:
        out.setdefault(r["dimension"], []).append(r["mad"])
    return out


def test_bootstrap_interval_is_repeatable_and_brackets(spark):
    values = spark.range(1, 3000).select(
        F.lit("s").alias("symbol"), F.lit("close").alias("measure"), (F.col("id") * 1.7).alias("v")
    )
    series = measure_values(values, ["symbol"], {"close": "v"})
    counts = first_digit_counts(series, ["symbol", "measure"])
    a = estimates.bootstrap_first_digit_mad(counts, ["symbol", "measure"], rounds=300).first()
    b = estimates.bootstrap_first_digit_mad(counts, ["symbol", "measure"], rounds=300).first()
    assert a == b
    assert a["rounds"] == 300
    assert 0 < a["mad_lo"] < a["mad_hi"]
    # Resampling adds noise of its own, so the observed MAD lies towards the lower end.
    assert a["mad_lo"] - 0.003 <= a["mad_1"] <= a["mad_hi"]
    assert a["mad_hi"] - a["mad_lo"] < 0.05
