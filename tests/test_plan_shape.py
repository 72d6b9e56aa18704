"""The audit plan scans raw data once, stays on the JVM and shuffles little."""

from digit_audit.plans import quote_audits, table_audits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_statistics_plan(spark, data_root):
    df = quote_audits.quote_summary_stats(spark, str(data_root / "sf0.001"))
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2000-01-01)" in plan or "GreaterThanOrEqual(date" in plan


def test_verdict_plan_prunes_columns(spark, data_root):
    df = table_audits.events_value_verdicts(spark, str(data_root / "sf0.001"))
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<event_type:string,value:double>" in plan
    assert "Python" not in plan


def test_results_ignore_partitioning(spark, data_root):
    from pyspark.sql import functions as F
    from digit_audit.plans.audit import audit_measures
    from digit_audit.sources.tables import read_table

    events = read_table(spark, str(data_root / "sf0.001"), "events")
    a = audit_measures(events, ["event_type"], {"value": "value"}).stats
    b = audit_measures(events.repartition(13, F.rand(5)), ["event_type"], {"value": "value"}).stats
    key = lambda r: (r["event_type"] or "", r["dimension"])
    ra = sorted(a.collect(), key=key)
    rb = sorted(b.collect(), key=key)
    assert [(r["n"], r["chi_stat"] and round(r["chi_stat"], 9)) for r in ra] == [(r["n"], r["chi_stat"] and round(r["chi_stat"], 9)) for r in rb]


def test_histograms_add_across_inputs(spark, data_root):
    from pyspark.sql import functions as F
    from digit_audit.operators.histogram import digit_counts
    from digit_audit.operators.series import measure_values
    from digit_audit.sources.tables import read_table

    events = read_table(spark, str(data_root / "sf0.001"), "events")
    part1, part2 = events.where(F.col("event_id") % 2 == 0), events.where(F.col("event_id") % 2 == 1)

    def counts(df):
        return {(r["event_type"], r["dimension"], r["bin"]): r["observed"] for r in digit_counts(measure_values(df, ["event_type"], {"value": "value"}), ["event_type"]).collect()}

    whole, a, b = counts(events), counts(part1), counts(part2)
    summed = {k: a.get(k, 0) + b.get(k, 0) for k in set(a) | set(b)}
    assert whole == summed


def test_broadcast_only_below_the_row_bound(spark):
    from pyspark.sql import functions as F
    from digit_audit.sources.listings import broadcast_if_small

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 5000).withColumn("k", F.col("id") % 50)
        dim = spark.range(0, 50).withColumnRenamed("id", "k")
        small_plan = big.join(broadcast_if_small(dim, max_rows=100), "k")._jdf.queryExecution().executedPlan().toString()
        large_plan = big.join(broadcast_if_small(dim, max_rows=10), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in small_plan
    assert "BroadcastHashJoin" not in large_plan
