"""Readers and writers for source tables, databases, stored SQL statements, partitioned outputs and the run ledger."""
