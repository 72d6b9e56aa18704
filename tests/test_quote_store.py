"""The store of current bars: many merges, a bounded amount to read, stops at any point."""

import datetime as dt
import random

import pytest

from digit_audit.plans.quote_maintenance import QuoteStore
from digit_audit.sources.quotes import LANDING_COLUMNS
from digit_audit.sources.tables import QUOTE_LANDING_SCHEMA


def delivery(number, bars):
    """Made-up rows of one delivery: ``bars`` are (symbol, date, close)."""
    at = dt.datetime(2021, 1, 1) + dt.timedelta(hours=number)
    by_name = {"source_file": f"f{number:03d}", "ingested_at": at}
    return [
        tuple({**by_name, "symbol": s, "date": d, "close": c}.get(f.name, 1.0) for f in QUOTE_LANDING_SCHEMA.fields) for s, d, c in bars
    ]


def closes(bars):
    return {(r["symbol"], r["date"]): r["close"] for r in bars.collect()}


def test_reads_do_not_grow_with_merges(spark, tmp_path):
    store, want, pick = QuoteStore(spark, str(tmp_path)), {}, random.Random(5)
    days = [dt.date(2020, 1, 30) + dt.timedelta(days=i) for i in range(4)]
    for number in range(6):
        # The first delivery has every bar; later ones restate most of them, one symbol never.
        bars = [(s, d, float(number + 1)) for s in "ABCDE" for d in days if number == 0 or (s != "E" and pick.random() < 0.8)]
        rows = spark.createDataFrame(delivery(number, [*bars, ("A", None, 9.0)]), QUOTE_LANDING_SCHEMA)
        counts = store.merge(rows)
        assert counts == {"inserted": 20 if number == 0 else 0, "replaced": 0 if number == 0 else len(bars)}
        assert store.merge(rows) == {"inserted": 0, "replaced": 0}
        want |= {(s, d): c for s, d, c in bars}
        stored = store._sizes({month: n for month, (n, _) in store.editions().items()})
        assert set(stored) == {"2020-01", "2020-02"} and max(stored.values()) < 2 * 10
    assert closes(store.current()) == want and store.current().columns == list(LANDING_COLUMNS)
    assert closes(store.current(["2020-02"])) == {k: c for k, c in want.items() if k[1].month == 2}
    assert closes(store.current(["1999-01"])) == {}


@pytest.mark.parametrize("step", ["_append", "_start", "_renew"])
def test_stopped_merges_are_made_up_for(spark, tmp_path, monkeypatch, step):
    store, day = QuoteStore(spark, str(tmp_path)), dt.date(2020, 1, 2)
    original = getattr(QuoteStore, step)

    def stop(self, *args):
        if step == "_append":
            original(self, *args)
        raise RuntimeError("stopped on purpose")

    for number in range(4):
        rows = spark.createDataFrame(delivery(number, [("A", day, number + 1.0), (f"N{number}", day, 5.0)]), QUOTE_LANDING_SCHEMA)
        monkeypatch.setattr(QuoteStore, step, stop)
        try:
            store.merge(rows)
        except RuntimeError:
            pass
        monkeypatch.setattr(QuoteStore, step, original)
        store.merge(rows)
        assert closes(store.current()) == {("A", day): number + 1.0} | {(f"N{i}", day): 5.0 for i in range(number + 1)}


def test_nothing_landed(spark, tmp_path):
    store = QuoteStore(spark, str(tmp_path))
    assert store.merge(spark.createDataFrame([], QUOTE_LANDING_SCHEMA)) == {"inserted": 0, "replaced": 0}
    assert store.current().collect() == []
