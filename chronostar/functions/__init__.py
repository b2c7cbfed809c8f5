"""Column expressions: scope predicates, value normalisation and naming.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation.
"""
