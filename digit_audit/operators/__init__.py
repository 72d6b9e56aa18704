"""DataFrame operators of the digit audits.

Typical chain::

    values = measure_values(df, ["symbol"], {"close": "close", "volume": "volume"})
    counts = digit_counts(values, ["symbol", "measure"])
    dense  = dense_histograms(counts, ["symbol", "measure"])
    stats  = test_statistics(dense, ["symbol", "measure"])
    grades = series_verdicts(stats, ["symbol", "measure"])
"""

from digit_audit.operators.series import measure_values, series_label
from digit_audit.operators.histogram import dense_histograms, digit_counts
from digit_audit.operators.fit import test_statistics, chi_square_p_value, first_digit_mad
from digit_audit.operators.verdicts import series_verdicts, wide_results

__all__ = [
    "measure_values",
    "series_label",
    "digit_counts",
    "dense_histograms",
    "test_statistics",
    "chi_square_p_value",
    "first_digit_mad",
    "series_verdicts",
    "wide_results",
]
