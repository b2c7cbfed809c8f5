"""Generic operators on DataFrames, independent of the register.

Versioning (one row per key, change points, interval closing, as-of
lookup), keyed merges for immutable Parquet tables, top-k selections and
the combination of one-row count aggregates.
"""
