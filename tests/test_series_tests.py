"""Second-order digits, change points, exact tests and mixtures against direct computations."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations_with_replacement
from math import factorial, log, log10, prod

import numpy as np
import pytest

from digit_audit.plans.series_tests import (
    ExactDigitTest, change_points, current_values, digit_change_points, exact_p_value, invented_value_share,
    mixture_share, monthly_volume_exact_test, second_order_digit_test, second_order_digits,
)

LAW = [log10(1 + 1 / d) for d in range(1, 10)]


def mad(digits):
    return sum(abs(digits.count(d) / len(digits) - LAW[d - 1]) for d in range(1, 10)) / 9


def series(spark, data_dir):
    """Kept values of every series in order of date, as (date, value, digits)."""
    found = {}
    for r in current_values(spark.read.parquet(f"{data_dir}/quote_landing.parquet")).collect():
        found.setdefault(f"{r['symbol']} {r['measure']}", []).append((r["date"], r["value"], r["digits"]))
    return {k: sorted(v) for k, v in found.items()}


def best_split(values):
    firsts = [int(d[0]) for _, _, d in values]
    every, best = Counter(firsts), []
    info = lambda c: sum(k * log(k / c.total()) for k in c.values())
    for i in range(1, len(firsts)):
        before = Counter(firsts[:i])
        best.append((2 * (info(before) + info(every - before) - info(every)), i))
    top = max(g for g, _ in best)
    i = min(i for g, i in best if g >= top * (1 - 1e-9))
    return top, values[i][0], i, mad(firsts[:i]), mad(firsts[i:])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_points_match_a_scan_of_every_split(spark, data_root, folder):
    data_dir = str(data_root / folder)
    want = {k: v for k, v in series(spark, data_dir).items() if len(v) > 1}
    got = {r["label"]: r for r in digit_change_points(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for label, values in want.items():
        row = got[label]
        assert row["n"] == len(values)
        if len({d[0] for *_, d in values}) == 1:
            assert list(row)[2:] == [None, 0.0, None, None, None]
        else:
            top, date, n_before, before, after = best_split(values)
            assert (row["change_date"], row["n_before"]) == (date, n_before)
            assert [row["g_stat"], row["mad_before"], row["mad_after"]] == pytest.approx([top, before, after], abs=1e-8)


def test_finds_a_planted_change(spark):
    start = dt.date(2020, 1, 1)
    rows = [("a", start + dt.timedelta(i), str(1 + i % 3) if i < 60 else str(7 + i % 3)) for i in range(200)]
    got = change_points(spark.createDataFrame(rows, "symbol string, date date, digits string"), ["symbol"]).first()
    assert (got["change_date"], got["n_before"]) == (start + dt.timedelta(60), 60)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_order_matches_a_direct_sort(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = {(r["label"], r["dimension"]): r for r in second_order_digit_test(spark, data_dir).collect()}
    seen = 0
    for label, values in series(spark, data_dir).items():
        exact = sorted({Decimal(f"{v:.14e}") for _, v, _ in values})
        gaps = [format((b - a).normalize(), "f").replace(".", "").lstrip("0") for a, b in zip(exact, exact[1:])]
        if not gaps:
            assert (label, "d1") not in got
            continue
        seen += 1
        row = got[label, "d1"]
        assert row["n"] == len(gaps) and row["mad"] == pytest.approx(mad([int(g[0]) for g in gaps]), abs=1e-12)
        long = [int(g[:2]) for g in gaps if len(g) > 1]
        row = got[label, "d12"]
        assert (row["n"], row["k"], row["df"]) == (len(long), 90, 89)
        if long:
            shares = {b: len(long) * log10(1 + 1 / b) for b in range(10, 100)}
            assert row["chi_stat"] == pytest.approx(sum((long.count(b) - e) ** 2 / e for b, e in shares.items()))
        else:
            assert row["chi_stat"] is None and row["p_value"] is None and row["mad"] is None
    assert len(got) == 2 * seen


def test_gaps_are_exact_decimals(spark):
    rows = [("a", v) for v in (12.300000000000001, 12.3, 12.31, 12.33, 0.1, 0.3, 3e9)]
    stats = second_order_digits(spark.createDataFrame(rows, "symbol string, value double"), ["symbol"]).where("dimension = 'd1'").first()
    # Gaps 0.2, 12, 0.01, 0.02 and 2999999987.67.
    assert stats["n"] == 5 and stats["mad"] == pytest.approx(mad([2, 1, 1, 2, 2]))


@pytest.mark.parametrize("n", [1, 2, 5])
def test_exact_p_values_match_full_enumeration(n):
    outcomes = [np.bincount(c, minlength=9) for c in combinations_with_replacement(range(9), n)]
    chi = [sum((c - n * p) ** 2 / (n * p) for c, p in zip(o, LAW)) for o in outcomes]
    chance = [factorial(n) * prod(p**int(c) / factorial(int(c)) for c, p in zip(o, LAW)) for o in outcomes]
    want = [sum(q for x, q in zip(chi, chance) if x >= own * (1 - 1e-12)) for own in chi]
    assert ExactDigitTest(7).p_values(np.array(outcomes)) == pytest.approx(want, rel=1e-9)
    if n == 1:
        assert sorted(want) == pytest.approx(sorted(1 - log10(d) for d in range(1, 10)))


def test_exact_test_by_month(spark, data_root):
    rows = monthly_volume_exact_test(spark, str(data_root / "sf0.001")).collect()
    volumes = [(k[: -len(" volume")], d.replace(day=1)) for k, v in series(spark, str(data_root / "sf0.001")).items() if k.endswith(" volume") for d, *_ in v]
    assert {(r["symbol"], r["month"]): r["n"] for r in rows} == Counter(volumes)
    assert all(0 < r["p_exact"] <= 1 for r in rows)
    last = {}
    for r in sorted(rows, key=lambda r: (r["n"], r["chi_stat"])):
        assert r["p_exact"] <= last.get(r["n"], 1) * (1 + 1e-9)
        last[r["n"]] = r["p_exact"]
    month = spark.createDataFrame([([20, 0, 0, 0, 0, 0, 0, 0, 3],)], "c array<long>")
    assert 0 < month.select(exact_p_value("c")).first()[0] < 1e-3


@pytest.mark.parametrize("planted", [0.0, 0.3, 0.7, 1.0])
def test_recovers_planted_shares(planted):
    natural = np.log10(1 + 1 / np.arange(10, 100))
    counts = np.random.default_rng(2).multinomial(200_000, (1 - planted) * natural + planted / 90)[None, :]
    share, gain = mixture_share(counts)
    assert share[0] == pytest.approx(planted, abs=0.03)
    double = mixture_share(2 * counts)
    assert double[0] == pytest.approx(share) and double[1] == pytest.approx(2 * gain)
    grid = np.linspace(0, 1, 2001)
    likelihood = (counts * np.log((1 - grid[:, None]) * natural + grid[:, None] / 90)).sum(axis=1)
    assert share[0] == pytest.approx(grid[likelihood.argmax()], abs=6e-4)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_series_has_a_share(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = {r["label"]: r for r in invented_value_share(spark, data_dir).collect()}
    want = {k: sum(len(d) > 1 for *_, d in v) for k, v in series(spark, data_dir).items()}
    assert {k: r["n"] for k, r in got.items()} == want
    assert all((r["invented_share"] is None) == (r["n"] == 0) and (r["gain"] or 0) >= 0 for r in got.values())
