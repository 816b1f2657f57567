"""Batch jobs. Each takes `(spark, source)` and optional settings, and returns a DataFrame.

`source` is a directory of Parquet tables or `catalog:<database>`. Jobs that write also take `output`, a directory in
which they store tables under job-specific names. It defaults to a new directory under `spark.checkpoint.dir`.

Where a job can be expressed in plain SQL, `sql/<job>.sql` holds the equivalent DuckDB query for the default settings.
"""
