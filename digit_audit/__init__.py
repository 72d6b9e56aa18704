"""Benford digit audits on Spark.

The package tests whether the digits of numeric columns follow Benford's law.
It turns any grouped numeric data into digit histograms, chi-square and MAD
statistics, three- and four-level grades and one verdict per series, using
built-in Spark expressions and DataFrame operations only.

Layout:
    functions  -- column expressions: digit extraction, expected shares, grades, text
    operators  -- DataFrame -> DataFrame building blocks: series, histograms, fits, verdicts
    sources    -- table readers, landed-quote cleaning, stores and sinks
    plans      -- end-to-end jobs over a folder of tables, one function per job
    streaming  -- Structured Streaming and file-by-file incremental jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
