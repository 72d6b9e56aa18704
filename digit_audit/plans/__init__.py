"""End-to-end jobs.  Each job reads its tables from a data folder holding one
``<table>.parquet`` per table and returns a DataFrame; jobs that store
results write them under the session's checkpoint folder."""
