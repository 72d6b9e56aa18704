"""Sources and sinks: landed CSV files, summary CSVs, stored results and raw quotes."""

import datetime as dt

from pyspark.sql import functions as F

from digit_audit.plans.quote_audits import preview_results, read_results, store_results
from digit_audit.plans.run_audits import store_raw_quotes
from digit_audit.plans.summary_grading import grade_summary_csv, read_summary_csv
from digit_audit.sources.quotes import scan_landed_quotes, validate_quotes


def test_scan_landed_csv_files(spark, tmp_path):
    # Two invented vendor files; the second has a malformed close.
    (tmp_path / "eod").mkdir()
    (tmp_path / "eod" / "quotes_000.csv").write_text(
        "date,open,high,low,close,adjusted,volume,symbol\n2020-01-02,1,2,1,1.5,1.5,100,AAA\n2020-01-03,1,2,1,1.6,1.6,90,AAA\n"
    )
    (tmp_path / "eod" / "quotes_001.csv").write_text(
        "date,open,high,low,close,adjusted,volume,symbol\n2020-01-06,1,2,1,oops,1.5,80,aaa \n"
    )
    rows = scan_landed_quotes(spark, [str(tmp_path / "eod" / "quotes_000.csv"), str(tmp_path / "eod" / "quotes_001.csv")])
    got = sorted((r["symbol"], r["close"], r["source_file"].rsplit("/", 1)[-1]) for r in rows.collect())
    assert got == [("AAA", 1.5, "quotes_000.csv"), ("AAA", 1.6, "quotes_000.csv"), ("aaa ", None, "quotes_001.csv")]
    assert rows.where(F.col("ingested_at").isNull()).count() == 0
    reasons = sorted(r["reason"] for r in validate_quotes(rows).collect())
    assert reasons == ["bad_close", "valid", "valid"]


def test_summary_csv_round_trip(spark, tmp_path):
    # Invented summary export with an extra column and the misspelled Chinese name.
    lines = ["label,dimension,mad,n"]
    for dim, mad in [
        ("第一位(十进ᑴ)", "0.005"), ("First Two Digits (Decimal)", "0.001"), ("First three digits (decimal)", "0.0001"),
        ("Second Digit (Decimal)", "0.002"), ("Third digit (decimal)", "0.003"), ("d2", "0.004"),
        ("First Digit (Octal)", "0.006"), ("First digit (hexadecimal)", "5e-03"), ("Unknown Test", "0.9"),
    ]:
        lines.append(f'"X close","{dim}",{mad},10')
    (tmp_path / "summary.csv").write_text("\n".join(lines) + "\n")
    assert read_summary_csv(spark, str(tmp_path / "summary.csv")).columns == ["label", "dimension", "mad"]
    out = grade_summary_csv(spark, str(tmp_path / "summary.csv"), str(tmp_path / "verdicts"))
    assert [tuple(r) for r in out.collect()] == [("X close", "Close conformity (highly natural)")]
    header = next(p for p in (tmp_path / "verdicts").glob("part-*.csv")).read_text().splitlines()[0]
    assert header == "label,final_grade"
    assert spark.table("mad_verdicts").count() == 1
    grade_summary_csv(spark, str(tmp_path / "summary.csv"), str(tmp_path / "verdicts"))
    assert spark.read.option("header", True).csv(str(tmp_path / "verdicts")).count() == 1


def test_results_store_replaces_and_reads_nulls(spark, tmp_path):
    schema = "symbol string, column string, chi_1 double, p_1 double, chi_12 double, p_12 double, chi_2 double, p_2 double, chi_3 double, p_3 double, mad_1 double, run_time string"
    first = spark.createDataFrame([("B", "close", 1.0, 0.5, None, None, 2.0, 0.1, None, None, 0.01, "t1")] * 1, schema)
    second = spark.createDataFrame(
        [("A", "volume", 3.0, 0.2, None, None, 1.0, 0.3, None, None, 0.02, "t2"), ("A", "close", 4.0, 0.1, 1.0, 0.9, 2.0, 0.4, 3.0, 0.5, 0.03, "t2"),
         ("C", "close", 5.0, 0.1, 1.0, 0.9, 2.0, 0.4, 3.0, 0.5, 0.04, "t2"), ("B", "close", 6.0, 0.1, 1.0, 0.9, 2.0, 0.4, 3.0, 0.5, 0.05, "t2")],
        schema,
    )
    path = str(tmp_path / "results")
    store_results(first, path)
    store_results(second, path)
    back = read_results(spark, path)
    assert back.count() == 4 and set(r["run_time"] for r in back.collect()) == {"t2"}
    preview = [tuple(r) for r in preview_results(back).collect()]
    assert [p[:2] for p in preview] == [("A", "close"), ("A", "volume"), ("B", "close")]
    assert back.where((F.col("symbol") == "A") & (F.col("column") == "volume")).first()["chi_12"] is None


def test_raw_quotes_replace_only_their_run(spark, tmp_path):
    schema = "run_name string, date date, open double, high double, low double, close double, volume double, symbol string"
    d = dt.date(2020, 1, 2)
    path = str(tmp_path / "raw")
    store_raw_quotes(spark.createDataFrame([("r1", d, 1.0, 1.0, 1.0, 1.0, 1.0, "A"), ("r2", d, 2.0, 2.0, 2.0, 2.0, 2.0, "B")], schema), path, fmt="json")
    written = store_raw_quotes(spark.createDataFrame([("r1", d, 3.0, 3.0, 3.0, 3.0, 3.0, "C")], schema), path, fmt="json")
    assert written == 1
    back = spark.read.schema("date date, open double, high double, low double, close double, volume double, symbol string, run_name string").json(path)
    assert sorted((r["run_name"], r["symbol"]) for r in back.collect()) == [("r1", "C"), ("r2", "B")]
