"""Expected Benford shares."""

import math

import pytest
from pyspark.sql import functions as F

from digit_audit.functions.laws import expected_laws

# dimension, bins, first share, last share
FIRST_LAST = [
    ("d1", 9, 0.301029996, 0.045757491),
    ("d12", 90, 0.041392685, 0.004364805),
    ("d123", 900, 0.004321374, 0.000434512),
    ("d2", 10, 0.119679269, 0.084997352),
    ("d3", 10, 0.101784365, 0.098267164),
    ("oct1", 7, 0.333333333, 0.064215026),
    ("hex1", 15, 0.250000000, 0.023277351),
]


@pytest.fixture(scope="module")
def laws(spark):
    return expected_laws(spark).orderBy("dimension", "bin").collect()


def test_domain_size(laws):
    assert len(laws) == 1041


@pytest.mark.parametrize("dim,bins,first,last", FIRST_LAST)
def test_first_last_and_total(laws, dim, bins, first, last):
    rows = [r for r in laws if r["dimension"] == dim]
    assert len(rows) == bins
    assert math.isclose(rows[0]["expected_share"], first, abs_tol=1e-9)
    assert math.isclose(rows[-1]["expected_share"], last, abs_tol=1e-9)
    assert math.isclose(sum(r["expected_share"] for r in rows), 1.0, abs_tol=1e-12)


def test_hex_labels(spark):
    labels = expected_laws(spark).where(F.col("dimension") == "hex1").orderBy("bin").select("bin_label").collect()
    assert "".join(r[0] for r in labels) == "123456789abcdef"
