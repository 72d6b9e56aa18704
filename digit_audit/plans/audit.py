"""The shared audit chain: values -> counts -> dense histograms -> statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digit_audit.functions.dimensions import CODES
from digit_audit.operators.fit import test_statistics
from digit_audit.operators.histogram import dense_histograms, digit_counts
from digit_audit.operators.series import measure_values
from digit_audit.sources.store import stored


@dataclass
class Audit:
    keys: list[str]
    values: DataFrame
    counts: DataFrame
    dense: DataFrame
    stats: DataFrame


def run_audit(values: DataFrame, keys: Sequence[str], codes: Sequence[str] = CODES, counts_path: str | None = None) -> Audit:
    """Run the digit tests on a long value table ``(keys..., digits)``.

    Where several results are taken from one audit, ``counts_path`` stores the digit
    counts, so that the values are counted once.
    """
    keys = list(keys)
    counts = digit_counts(values, keys, codes=codes)
    if counts_path:
        counts = stored(counts, counts_path)
    dense = dense_histograms(counts, keys)
    stats = test_statistics(dense, keys)
    return Audit(keys, values, counts, dense, stats)


def audit_measures(
    df: DataFrame,
    group_keys: Sequence[str],
    measures: Mapping[str, str | Column],
    codes: Sequence[str] = CODES,
) -> Audit:
    """Unpivot ``measures`` per ``group_keys`` and audit each (group, measure) series."""
    values = measure_values(df, group_keys, measures)
    return run_audit(values, [*group_keys, "measure"], codes)


def with_label(df: DataFrame, symbol: str = "symbol", measure: str = "measure") -> DataFrame:
    """Replace ``symbol, measure`` by the label '<symbol> <measure>'."""
    label = F.concat_ws(" ", F.col(symbol), F.col(measure)).alias("label")
    rest = [c for c in df.columns if c not in (symbol, measure)]
    return df.select(label, *rest)
