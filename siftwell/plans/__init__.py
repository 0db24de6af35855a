"""Predefined snapshot queries. Each takes ``(spark, snapshot_folder)`` and returns a DataFrame.

Reports read the snapshot's tables directly. Job runs restore the snapshot into a sandbox, execute a real job and
return its stored output. Most queries have an equivalent DuckDB query that the tests use as a reference.
For approximate queries, the reference SQL computes the exact values that the estimates are validated against.
"""
