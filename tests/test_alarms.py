"""Alarms on streamed trades against a plain loop over all of them."""

import datetime as dt
import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from digit_audit.streaming.alarms import stored_alarms, stream_digit_alarms, streaming_digit_alarm
from landing import land_in_order, stage


def plain_alarms(table, threshold=7.0):
    rows = {r["trade_id"]: r for r in reversed(table.select(["trade_id", "symbol", "size", "ingested_at"]).to_pylist())}
    state, found = {}, set()
    for r in sorted(rows.values(), key=lambda r: (r["ingested_at"], r["trade_id"])):
        if r["size"] and r["size"] > 0:
            number, n, score = state.get(r["symbol"], (0, 0, 0.0))
            digit = int(str(r["size"])[0])
            n, score = n + 1, max(0.0, score + math.log((1 / 9) / math.log10(1 + 1 / digit)))
            if score >= threshold:
                number += 1
                found.add((r["symbol"], number, r["trade_id"], r["ingested_at"].replace(tzinfo=None), n))
                n, score = 0, 0.0
            state[r["symbol"]] = number, n, score
    return found


def found_alarms(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_root, folder):
    table = pq.read_table(data_root / folder / "trade_prints.parquet")
    assert found_alarms(streaming_digit_alarm(spark, str(data_root / folder))) == plain_alarms(table)


def test_batches_and_restarts_change_nothing(spark, tmp_path):
    # Made-up trades: some symbols with evenly spread first digits, replays long after the first report.
    rng = np.random.default_rng(6)
    n = 6000
    symbols = rng.choice(["A", "B", "C", "hot"], n, p=[0.1, 0.1, 0.1, 0.7])
    even = rng.integers(1, 10, n) * 10 ** rng.integers(0, 4, n)
    natural = (10 ** rng.uniform(0, 4, n)).astype(int)
    start = dt.datetime(2025, 1, 2)
    rows = [
        {"trade_id": (1 << 60) + i, "symbol": s, "size": int(e if s in ("A", "hot") else k), "ingested_at": start + dt.timedelta(seconds=i // 3)}
        for i, (s, e, k) in enumerate(zip(symbols, even, natural))
    ]
    rows[10]["size"], rows[11]["size"] = None, 0
    schema = pa.schema([("trade_id", pa.int64()), ("symbol", pa.string()), ("size", pa.int64()), ("ingested_at", pa.timestamp("us", "UTC"))])
    table = pa.Table.from_pylist(rows, schema)
    want = plain_alarms(table)
    assert len(want) > 20
    # A replay arrives in a later file.
    paths = land_in_order(table, "ingested_at", 6, tmp_path / "landed")
    pq.write_table(pa.concat_tables([pq.read_table(paths[4]), table.slice(0, 500)]), tmp_path / "with_replays.parquet")
    (tmp_path / "with_replays.parquet").replace(paths[4])
    for i, p in enumerate(paths):
        os.utime(p, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    live, store = tmp_path / "live", str(tmp_path / "store")
    for upto in (2, 3, 6):
        stage(paths, live, upto)
        stream_digit_alarms(spark, str(live), store, files_per_batch=1)
    assert found_alarms(stored_alarms(spark, store)) == want
