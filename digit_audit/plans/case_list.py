"""Suspicious quote series as a ranked list of cases for an auditor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from digit_audit.functions.grading import SEVERE
from digit_audit.plans.audit import run_audit, with_label
from digit_audit.plans.audit_history import bars_behind, failing_series
from digit_audit.plans.series_tests import SERIES, change_points, current_values, invented_shares
from digit_audit.sources.listings import attribute_listing, broadcast_if_small
from digit_audit.sources.store import VersionedTable, run_folder, stored
from digit_audit.sources.tables import read_table


def ranked_cases(cases: DataFrame) -> DataFrame:
    """``cases`` with ``rank``: severe ones first, then the largest first-digit MAD, then the label.

    Cases are ranked within narrow bands of the MAD, each after the number of cases in
    the bands before it, so no task sorts all of them.  ``cases`` is read twice and should
    be a stored table.
    """
    mad = F.round("mad_1", 10)
    banded = cases.withColumn("band", F.when(F.col("final_grade") == SEVERE, 0).otherwise(10_000) - F.floor(mad * 10_000))
    sizes = banded.groupBy("band").count()
    earlier = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("band", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("band").orderBy(F.desc(mad), "label"))
    return banded.withColumn("within", within).join(F.broadcast(offsets), "band").withColumn("rank", (F.col("offset") + F.col("within")).cast("int"))


def store_audit_cases(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Replace the case list at ``folder/cases`` and the bars behind each case at ``folder/bars``; returns the list.

    Each run writes new versions beside the earlier ones, so a stopped run changes nothing.

    A case is a series with a failing verdict.  It has the issuer of its latest value,
    the first two digits that stand out most, the date at which its digits changed most
    and the share of its values that looks invented.  Values, digit counts and verdicts are
    worked out once and stored for the steps that share them.
    """
    steps = run_folder(spark, "audit_case_steps")
    values = stored(current_values(read_table(spark, data_dir, "quote_landing")), f"{steps}/values")
    audit = run_audit(values, SERIES, counts_path=f"{steps}/counts")
    failing = stored(failing_series(audit), f"{steps}/failing")
    case_list, bars = (VersionedTable(spark, f"{folder}/{name}") for name in ("cases", "bars"))
    bars.write(bars_behind(values, failing))

    latest = values.groupBy(*SERIES).agg(F.max("date").alias("date"))
    listings = read_table(spark, data_dir, "listings")
    issuers = broadcast_if_small(listings.select("listing_id", "issuer_name"))
    cases = (
        attribute_listing(failing.join(latest, SERIES), listings, keys=SERIES)
        .join(issuers, "listing_id", "left")
        .join(change_points(values, SERIES).select(*SERIES, "change_date"), SERIES, "left")
        .join(invented_shares(audit.counts, SERIES).select(*SERIES, "invented_share"), SERIES, "left")
    )
    columns = ["rank", "label", "issuer_name", "exchange", "sector", "n", "mad_1", "final_grade", "worst.bin", "worst.observed", "change_date", "invented_share"]
    case_list.write(ranked_cases(stored(with_label(cases), f"{steps}/cases")).select(*columns))
    return case_list.read()


def audit_case_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """From landed quotes to a ranked list of suspicious series with their evidence."""
    return store_audit_cases(spark, data_dir, run_folder(spark, "audit_case_list"))
