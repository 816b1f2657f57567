"""Materialized results that are updated incrementally, one delivery (input batch) at a time.

Every class has `read()` and an idempotent `merge(delivery_id, ...)`, which applies a delivery exactly once even if it
is retried or interrupted. Batch jobs assign their own delivery IDs; streaming jobs use the micro-batch ID.
"""
