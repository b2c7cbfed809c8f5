"""Column renaming for exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def snake_to_camel(name: str) -> str:
    """``code_departement`` -> ``codeDepartement``; the first part is kept as is."""
    first, *rest = name.split("_")
    return first + "".join(part[:1].upper() + part[1:].lower() for part in rest)


def camel_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to camelCase without touching values or types."""
    return df.toDF(*[snake_to_camel(c) for c in df.columns])
