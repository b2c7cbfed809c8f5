"""Top-k and first-n selections with a total order.

Every ordering ends with a unique key, so ties never make the result depend
on partitioning or input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``.

    Plans as a per-partition top-k followed by a merge of at most
    ``k x partitions`` rows, never a full sort.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their 1-based rank.

    The rank filter lets the planner insert a per-partition group limit
    before the shuffle, so each group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def first_n_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct values of ``key`` as a one-column DataFrame."""
    return df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)


def top_and_bottom_k(df: DataFrame, measure: str, key: str, k: int, side: str = "side") -> DataFrame:
    """The ``k`` rows with the largest and the ``k`` with the smallest ``measure``.

    Ties go to the smaller ``key``.  ``side`` is ``top`` or ``bottom``; a row
    can appear on both sides when there are fewer than ``2 k`` rows.  Each
    side is a bounded top-k, never a full sort.
    """
    top = top_k(df, [F.desc(measure), F.asc(key)], k).withColumn(side, F.lit("top"))
    bottom = top_k(df, [F.asc(measure), F.asc(key)], k).withColumn(side, F.lit("bottom"))
    return top.unionByName(bottom)
