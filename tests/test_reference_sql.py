"""Every job with reference SQL returns what the SQL states, on small and odd data."""

import pytest

from compare import compare
from digit_audit.plans import (
    feed_quality,
    listing_audits,
    quote_audits,
    quote_maintenance,
    run_audits,
    summary_grading,
    table_audits,
    trade_audits,
    trade_tests,
)
from digit_audit.reference_sql import reference_sql
from digit_audit.streaming import events as streaming_events
from digit_audit.streaming import quotes as streaming_quotes
from digit_audit.streaming import trades as streaming_trades

MODULES = [table_audits, quote_audits, quote_maintenance, run_audits, summary_grading, trade_audits, listing_audits, trade_tests, feed_quality,
           streaming_events, streaming_quotes, streaming_trades]
ALIASES = {"dense_histograms": quote_audits.quote_dense_histograms}
SQL = reference_sql()


def job(name):
    if name in ALIASES:
        return ALIASES[name]
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    ok, msg = compare(job(name)(spark, data_dir), SQL[name], data_dir)
    assert ok, msg
