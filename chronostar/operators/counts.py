"""Combining single-row count aggregates into one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding every column of several one-row count aggregates.

    Each aggregate is turned into (name, value) rows, the rows are unioned and
    pivoted back into one row, so the result is assembled by one tiny
    aggregation rather than by joining the aggregates.  Column names must be
    distinct; values are cast to ``long``.
    """
    names = [c for f in frames for c in f.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate column names: {names}")
    longs = [
        f.select(F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("long").alias("v")) for c in f.columns])).alias("e"))
        .select("e.k", "e.v")
        for f in frames
    ]
    rows = reduce(DataFrame.unionByName, longs)
    return rows.groupBy().pivot("k", names).agg(F.first("v")).select(*names)
