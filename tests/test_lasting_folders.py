"""Jobs given a folder replace, extend or read what an earlier call stored there."""

from digit_audit.plans import quote_audits, run_audits


def test_results_are_replaced_and_read_back(spark, data_root, tmp_path):
    sf, folder = str(data_root / "sf0.001"), str(tmp_path)
    first = quote_audits.quote_digit_results(spark, sf, folder).count()
    assert quote_audits.quote_digit_results(spark, sf, folder).count() == first
    made_up = spark.createDataFrame([("A", "close", 0.5)], "symbol string, column string, mad_1 double")
    quote_audits.store_results(made_up, f"{folder}/results")
    assert [tuple(r) for r in quote_audits.results_readback(spark, sf, folder).collect()] == [("A", "close", None, None, 0.5)]


def test_history_grows_and_raw_quotes_are_replaced(spark, data_root, tmp_path):
    sf = str(data_root / "sf0.001")
    history = str(tmp_path / "history")
    first = run_audits.run_results_union(spark, sf, history).count()
    assert run_audits.run_results_union(spark, sf, history).count() == 2 * first
    raw = str(tmp_path / "raw")
    counts = [run_audits.quote_ingest(spark, sf, raw).groupBy("run_name").count().orderBy("run_name").collect() for _ in range(2)]
    assert counts[0] == counts[1]
