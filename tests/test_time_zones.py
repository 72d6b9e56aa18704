"""Dates and hours are UTC ones, whatever the session's time zone."""

import pytest
from pyspark.sql import functions as F

from digit_audit.functions.dates import utc_date, utc_hour
from digit_audit.plans import quote_maintenance


@pytest.fixture
def in_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda zone: spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_utc_hour_and_date(spark, in_zone, zone):
    in_zone(zone)
    # 02:30 on this day does not exist in New York.
    times = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:15' AS local, TIMESTAMP'2025-03-09 02:30:15Z' AS at")
    row = times.select(F.unix_seconds(utc_hour("local")).alias("hour"), utc_date("at").cast("string").alias("date")).first()
    assert (row["hour"], row["date"]) == (1741485600, "2025-03-09")


def test_late_arrivals_agree_between_zones(spark, in_zone, data_root):
    found = []
    for zone in ("UTC", "America/New_York"):
        in_zone(zone)
        found.append(sorted(map(tuple, quote_maintenance.late_quote_arrivals(spark, str(data_root / "sf0.001")).collect())))
    assert found[0] and found[0] == found[1]
