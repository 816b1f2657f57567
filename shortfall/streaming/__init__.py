"""Structured Streaming jobs that process new files in the source tables.

Each job takes `(spark, source, output)`, processes the files added since its last run with that output folder, and
returns its output table. The final result is independent of batching, arrival order and restarts. No job uses a
watermark, because the rows it drops depend on read order; late data is identified by `loaded_at` instead.
"""
