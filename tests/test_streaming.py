"""Streaming jobs: any batching and a stop/restart give the batch result."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from digit_audit.operators.histogram import digit_counts
from digit_audit.plans.quote_maintenance import incremental_histograms
from digit_audit.plans.audit import with_label
from digit_audit.operators.histogram import dense_histograms
from digit_audit.sources.quotes import START_DATE, cleaned_quotes, current_bars
from digit_audit.sources.tables import read_table
from digit_audit.streaming import events as sev
from digit_audit.streaming import quotes as sq
from digit_audit.streaming import trades as st
from digit_audit.plans import quote_maintenance
from landing import land_in_order, stage


def _plain(row):
    return tuple("nan" if x != x else x for x in row)


def _sorted(df):
    return sorted((_plain(r) for r in df.collect()), key=repr)


def _run_in_two_steps(paths, tmp_path, run):
    live = tmp_path / "live"
    stage(paths, live, len(paths) // 2)
    run(str(live))
    stage(paths, live, len(paths))
    run(str(live))


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.001")


def test_trade_digit_counts_restart(spark, sf, tmp_path):
    table = pq.read_table(Path(sf) / "trade_prints.parquet")
    paths = land_in_order(table, "ingested_at", 6, tmp_path / "landed")
    store = str(tmp_path / "store")
    _run_in_two_steps(paths, tmp_path, lambda src: st.stream_trade_digit_counts(spark, src, store, files_per_batch=1))
    got = _sorted(st.stored_trade_digit_counts(spark, store))
    from digit_audit.sources.trades import distinct_trade_values
    from digit_audit.operators.series import measure_values
    from digit_audit.operators.fit import first_digit_counts

    prints = read_table(spark, sf, "trade_prints")
    values = measure_values(distinct_trade_values(prints, ("symbol",), ("price",)), ["symbol"], {"price": "price"})
    counts = first_digit_counts(values, ["symbol"]).collect()
    want = sorted((r["symbol"], b, r[f"c{b}"], r["n"]) for r in counts for b in range(1, 10))
    assert got == want


def test_daily_price_mad_matches_batch(spark, sf, tmp_path):
    table = pq.read_table(Path(sf) / "trade_prints.parquet")
    paths = land_in_order(table, "ingested_at", 5, tmp_path / "landed")
    store = str(tmp_path / "store")
    _run_in_two_steps(paths, tmp_path, lambda src: st.stream_daily_price_mad(spark, src, store, files_per_batch=2))
    got = st.stored_window_mads(spark, store)
    from digit_audit.operators.fit import first_digit_mad
    from digit_audit.operators.series import measure_values
    from digit_audit.sources.trades import distinct_prints

    prints = read_table(spark, sf, "trade_prints")
    cols = ("trade_id", "symbol", "trade_ts", "price", "ingested_at")
    day = distinct_prints(prints.select(*cols), cols).withColumn("window_start", F.date_trunc("day", "trade_ts"))
    want = first_digit_mad(measure_values(day, ["symbol", "window_start"], {"price": "price"}), ["symbol", "window_start"])
    g = {(r["symbol"], r["window_start"]): (r["n"], round(r["mad_1"], 12)) for r in got.collect()}
    w = {(r["symbol"], r["window_start"]): (r["n"], round(r["mad_1"], 12)) for r in want.collect()}
    assert g == w


@pytest.mark.parametrize("snapshot_batches", [1, 4, 20])
def test_quote_upsert_and_verdicts_stream(spark, sf, tmp_path, monkeypatch, snapshot_batches):
    monkeypatch.setattr(sq, "SNAPSHOT_BATCHES", snapshot_batches)
    table = pq.read_table(Path(sf) / "quote_landing.parquet")
    paths = land_in_order(table, "ingested_at", 6, tmp_path / "landed")
    store = str(tmp_path / "store")
    _run_in_two_steps(paths, tmp_path, lambda src: sq.stream_series_verdicts(spark, src, store, files_per_batch=1))
    got = _sorted(sq.latest_series_verdicts(spark, store))
    want = _sorted(quote_maintenance.current_quote_verdicts(spark, sf))
    assert got == want
    bars = _sorted(sq.QuoteStore(spark, f"{store}/current").current())
    assert bars == _sorted(current_bars(read_table(spark, sf, "quote_landing")))


def test_verdict_stream_stopped_within_a_batch(spark, tmp_path, monkeypatch):
    # Made-up bars; the second delivery takes the close of Z away again.
    schema = "symbol string, date date, open double, high double, low double, close double, adjusted double, volume double, source_file string, ingested_at timestamp"
    day, bars = dt.date(2020, 1, 2), [("Z", 5.0, 1), ("Y", 12.5, 1), ("Z", None, 2)]
    rows = [(s, day, 1.0, 1.0, 1.0, close, 1.0, 123.0, f"f{n}", dt.datetime(2020, 1, n + 2)) for s, close, n in bars]
    landed, store = str(tmp_path / "landed"), str(tmp_path / "store")
    merge = sq.QuoteStore.merge

    def stop(self, batch):
        raise RuntimeError("stopped on purpose")

    for part, want in ((rows[:2], {"Y close", "Y volume", "Z close", "Z volume"}), (rows[2:], {"Y close", "Y volume"})):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landed)
        monkeypatch.setattr(sq.QuoteStore, "merge", stop)
        with pytest.raises(Exception, match="stopped on purpose"):
            sq.stream_series_verdicts(spark, landed, store)
        monkeypatch.setattr(sq.QuoteStore, "merge", merge)
        got = sq.stream_series_verdicts(spark, landed, store).collect()
        assert {r["label"] for r in got} == want and {r["n"] for r in got} == {1}


def test_event_histograms_stream(spark, sf, tmp_path):
    table = pq.read_table(Path(sf) / "events.parquet")
    paths = land_in_order(table, "event_id", 4, tmp_path / "landed")
    store = str(tmp_path / "store")
    _run_in_two_steps(paths, tmp_path, lambda src: sev.stream_event_histograms(spark, src, store, files_per_batch=1))
    got = sev.stored_event_histograms(spark, store)
    totals = {(r["event_type"], r["bin"]): r["s"] for r in got.groupBy("event_type", "bin").agg(F.sum("observed").alias("s")).collect()}
    events = read_table(spark, sf, "events")
    from digit_audit.operators.series import measure_values
    from digit_audit.operators.fit import first_digit_counts

    kept = events.where(F.col("ts").isNotNull())
    counts = first_digit_counts(measure_values(kept, ["event_type"], {"value": "value"}), ["event_type"]).collect()
    want = {(r["event_type"], b): r[f"c{b}"] for r in counts for b in range(1, 10)}
    assert totals == want


def test_incremental_histograms_resume(spark, sf, tmp_path):
    landing = read_table(spark, sf, "quote_landing")
    path = str(tmp_path / "hist")
    incremental_histograms(spark, landing, path, max_files=7)
    got = _sorted(incremental_histograms(spark, landing, path))
    values_counts = digit_counts(
        __import__("digit_audit.operators.series", fromlist=["x"]).measure_values(
            cleaned_quotes(landing, START_DATE), ["symbol"], {"close": "close", "volume": "volume"}
        ),
        ["symbol", "measure"],
    )
    want = _sorted(with_label(dense_histograms(values_counts, ["symbol", "measure"])).select("label", "dimension", "bin", "bin_label", "observed"))
    assert got == want


def _closed_windows(spark, store):
    from digit_audit.sources.store import folder_exists

    if not folder_exists(spark, f"{store}/closed"):
        return {}
    rows = spark.read.parquet(f"{store}/closed").collect()
    return {(r["symbol"], r["window_start"]): r["n"] for r in rows}


def _batch_hourly(spark, sf):
    from digit_audit.operators.fit import first_digit_counts
    from digit_audit.operators.series import measure_values
    from digit_audit.sources.trades import distinct_trade_values

    prints = read_table(spark, sf, "trade_prints")
    trades = distinct_trade_values(prints, ("symbol",), ("trade_ts", "price")).withColumn("window_start", F.date_trunc("hour", "trade_ts"))
    counts = first_digit_counts(measure_values(trades, ["symbol", "window_start"], {"price": "price"}), ["symbol", "window_start"])
    return {(r["symbol"], r["window_start"]): r["n"] for r in counts.collect()}


def test_closed_hourly_windows(spark, sf, tmp_path):
    table = pq.read_table(Path(sf) / "trade_prints.parquet")
    paths = land_in_order(table, "ingested_at", 6, tmp_path / "landed")
    stage(paths, tmp_path / "live", len(paths))
    batch = _batch_hourly(spark, sf)
    max_ts = read_table(spark, sf, "trade_prints").agg(F.max("trade_ts")).first()[0]

    # A limit longer than any reporting delay drops nothing: closed windows equal the batch result.
    generous = str(tmp_path / "generous")
    st.stream_hourly_closed_windows(spark, str(tmp_path / "live"), generous, lateness="6 days", files_per_batch=1)
    got = _closed_windows(spark, generous)
    import datetime as dt

    cutoff = max_ts - dt.timedelta(days=6)
    expected = {k: n for k, n in batch.items() if k[1] + dt.timedelta(hours=1) <= cutoff}
    assert got == expected

    # A tight limit only ever loses late reports.
    tight = str(tmp_path / "tight")
    st.stream_hourly_closed_windows(spark, str(tmp_path / "live"), tight, lateness="1 hour", files_per_batch=1)
    for key, n in _closed_windows(spark, tight).items():
        assert 0 < n <= batch[key]
