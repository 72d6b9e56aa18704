"""Long series tables: one labelled positive value per row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digit_audit.functions.digits import digit_string, is_positive_finite, pad_digits


def _as_column(df: DataFrame, spec: str | Column) -> tuple[Column, object]:
    col = F.col(spec) if isinstance(spec, str) else spec
    data_type = df.select(col).schema.fields[0].dataType
    return col, data_type


def measure_values(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str | Column],
    *,
    carry: Sequence[str] = (),
    pad: int | None = None,
) -> DataFrame:
    """Unpivot measures into ``(keys..., carry..., measure, value, digits)``.

    Only present, strictly positive, finite values are kept (negatives are
    dropped, not made absolute).  Each value's digit string is rendered from
    its own type before the unpivot, so integers and decimals keep all their
    digits.  ``pad`` right-fills the digit string with zeros to that width.
    """
    entries = []
    for name, spec in measures.items():
        col, data_type = _as_column(df, spec)
        digits = digit_string(col, data_type)
        if pad:
            digits = pad_digits(digits, pad)
        entry = F.struct(
            F.lit(name).alias("measure"),
            col.cast("double").alias("value"),
            digits.alias("digits"),
        )
        entries.append(F.when(is_positive_finite(col, data_type), entry))
    kept = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return df.select(*keys, *carry, F.inline(kept))


def series_label(*parts: str | Column) -> Column:
    """'<symbol> <measure>' style label."""
    return F.concat_ws(" ", *[F.col(p) if isinstance(p, str) else p for p in parts])
