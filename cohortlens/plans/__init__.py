"""Named jobs. Each is a function of (spark, data_dir) returning a DataFrame built on
the study tables in ``data_dir``; SQL constants beside a job state the same result
for DuckDB over the same tables and serve as its test oracle."""
