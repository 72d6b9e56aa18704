"""Landed-quote cleaning: dirty rows, ingest, validation and merge laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from digit_audit.plans.quote_maintenance import QuoteStore, incremental_upsert
from digit_audit.sources.quotes import current_bars, ingest_quotes, ingest_status, validate_quotes
from digit_audit.sources.tables import QUOTE_LANDING_SCHEMA, read_table

NAN = float("nan")
D = dt.date
TS = dt.datetime(2000, 2, 1, 3, 0)

# Invented landed bars for the test: (symbol, date, close, volume).
DIRTY = [
    ("AAA", D(1999, 12, 31), 10.5, 100.0),
    ("AAA", D(2000, 1, 3), 12.5, 1200.0),
    ("AAA", D(2000, 1, 4), None, 900.0),
    ("AAA", D(2000, 1, 5), 0.0, 900.0),
    ("AAA", D(2000, 1, 6), NAN, 900.0),
    ("AAA", D(2000, 1, 7), 13.25, 0.0),
    ("AAA", D(2000, 1, 10), 14.0, None),
    ("BBB", D(2000, 1, 3), 7.5, 300.0),
]


@pytest.fixture(scope="module")
def landing(spark):
    rows = [(s, d, c, c, c, c, c, v, "feed/eod/f1.csv", TS) for s, d, c, v in DIRTY]
    return spark.createDataFrame(rows, QUOTE_LANDING_SCHEMA)


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(
        [(1, "run", " aaa ", D(2000, 1, 1), TS), (2, "run", "ZZZ", D(2000, 1, 1), TS), (3, "run", "AAA", D(2000, 1, 2), TS)],
        "request_id long, run_name string, symbol string, start_date date, requested_at timestamp",
    )


def test_ingest_keeps_valid_closes_from_start(landing, requests):
    kept = ingest_quotes(landing, requests).orderBy("date").collect()
    assert [r["date"] for r in kept] == [D(2000, 1, 3), D(2000, 1, 7), D(2000, 1, 10)]
    status = {r["symbol"]: (r["n_rows"], r["status"]) for r in ingest_status(landing, requests).collect()}
    assert status == {"AAA": (3, "ok"), "ZZZ": (0, "missing")}


def test_series_drop_only_bad_values(spark, landing, requests):
    from digit_audit.operators.series import measure_values

    kept = ingest_quotes(landing, requests)
    values = measure_values(kept, ["symbol"], {"close": "close", "volume": "volume"})
    counts = {r["measure"]: r["count"] for r in values.groupBy("measure").count().collect()}
    assert counts == {"close": 3, "volume": 1}


def test_validation_reasons(spark):
    base = ("X", D(2020, 1, 2), 1.0, 2.0, 1.0, 1.5, 1.5, 10.0, "f.csv", TS)
    rows = [
        base,
        base,
        base,
        ("X", None, 1.0, 2.0, 1.0, 1.5, 1.5, 10.0, "f.csv", TS),
        ("X", D(2020, 1, 3), 1.0, 2.0, 1.0, NAN, 1.5, 10.0, "f.csv", TS),
        ("X", D(2020, 1, 3), 1.0, 1.0, 2.0, 1.5, 1.5, None, "f.csv", TS),
        ("X", D(2020, 1, 6), NAN, 2.0, 1.0, 1.5, 1.5, None, "f.csv", TS),
        ("X", D(2020, 1, 6), NAN, 2.0, 1.0, 1.5, 1.5, None, "f.csv", TS),
    ]
    df = spark.createDataFrame(rows, QUOTE_LANDING_SCHEMA)
    reasons = sorted(r["reason"] for r in validate_quotes(df).collect())
    assert reasons == sorted(["valid", "repeat", "repeat", "missing_date", "bad_close", "high_below_low", "valid", "repeat"])


def _rows(df):
    return sorted(tuple("nan" if x != x else x for x in r) for r in df.select("symbol", "date", "close", "volume", "source_file").collect())


def test_merge_is_order_free_and_idempotent(spark, data_root, tmp_path):
    landing = read_table(spark, str(data_root / "sf0.001"), "quote_landing")
    expected = _rows(current_bars(landing))
    files = [r[0] for r in landing.select("source_file").distinct().orderBy(F.rand(7)).collect()]
    store = QuoteStore(spark, str(tmp_path / "shuffled"))
    half = len(files) // 2
    # Merge the second half first, then the first half, then everything again.
    store.merge(landing.where(F.col("source_file").isin(files[half:])))
    store.merge(landing.where(F.col("source_file").isin(files[:half])))
    counts = store.merge(landing)
    assert counts["inserted"] == 0 and counts["replaced"] == 0
    assert _rows(store.current()) == expected


def test_incremental_upsert_shows_every_file_and_resumes(spark, data_root, tmp_path):
    landing = read_table(spark, str(data_root / "sf0.001"), "quote_landing")
    files = landing.groupBy("source_file").agg(F.min("ingested_at").alias("at")).orderBy("at", "source_file")
    first = [r["source_file"] for r in files.limit(3).collect()]
    path = str(tmp_path / "incremental")
    for n in (1, 2, 3):
        got = incremental_upsert(spark, landing, path, max_files=1)
        assert _rows(got) == _rows(current_bars(landing.where(F.col("source_file").isin(first[:n]))))
    assert _rows(incremental_upsert(spark, landing, path)) == _rows(current_bars(landing))


def test_a_write_that_stopped_half_way_is_ignored(spark, data_root, tmp_path):
    landing = read_table(spark, str(data_root / "sf0.001"), "quote_landing")
    path = str(tmp_path / "stopped")
    # A write that died leaves files without a success marker.
    landing.limit(5).write.parquet(f"{path}/rows/v000001")
    (tmp_path / "stopped/rows/v000001/_SUCCESS").unlink()
    assert _rows(incremental_upsert(spark, landing, path)) == _rows(current_bars(landing))


def test_dates_are_utc_in_any_session(spark, data_root):
    from digit_audit.plans.quote_maintenance import late_quote_arrivals

    data_dir = str(data_root / "sf0.001")
    expected = sorted(late_quote_arrivals(spark, data_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(late_quote_arrivals(spark, data_dir).collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels_survive_the_verdict_csv(spark, tmp_path):
    from digit_audit.plans.summary_grading import grade_summary

    labels = ["X close", " X close", "X close ", 'a "b" c', "back\\slash\\", "two\nlines"]
    summary = spark.createDataFrame([(x, "d1", "0.001") for x in labels], "label string, dimension string, mad string")
    got = grade_summary(spark, summary, str(tmp_path / "verdicts"))
    assert sorted(r["label"] for r in got.collect()) == sorted(labels)


def test_expand_copies_spreads_large_groups(spark):
    from digit_audit.operators.copies import expand_copies

    counted = spark.createDataFrame([("a", 7), ("b", 1), ("c", 23)], "k string, copies long")
    out = expand_copies(counted, "copies", per_task=5)
    got = sorted((r["k"], r["copy"]) for r in out.collect())
    want = sorted([("a", i) for i in range(1, 8)] + [("b", 1)] + [("c", i) for i in range(1, 24)])
    assert got == want
