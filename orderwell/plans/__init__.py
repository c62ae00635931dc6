"""Jobs: each reads the feeds from a data folder, runs operators, returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
system's defaults.  Where a job's result can be stated in plain SQL, the
module holds that SQL as a constant next to the job; the tests run it in
DuckDB over the same Parquet files and compare.
"""
