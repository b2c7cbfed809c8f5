"""Connected components and pairwise work over groups of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronostar.llm.tables import stored


def joined_labels(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For places 0 to ``count`` - 1 the smallest place that the pairs lead to."""
    label = np.arange(count)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    while (label[label] != label).any():
        label = label[label]
    return label


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that pairs ``a``, ``b`` lead to.

    Every node is tied to the smallest of its neighbours, from above and from
    below in turn, until nothing changes.  Each round is written to shared
    storage.  Nodes without a pair, and nulls, have no row.
    """
    ordered = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(ordered, "links")
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = mark
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        above = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")).select("link.*")
        links = stored(below.where("a <> b").distinct(), "links")


def paired_blocks(members: DataFrame, group: list[str], spread: str, block: int) -> DataFrame:
    """Deal the members of every group out so that each two of them meet once.

    A group of up to ``block`` members stays whole.  A larger one is split by a
    hash of ``spread`` into blocks, and each block is sent to one place per
    other block.  Adds ``own`` (the member's block), ``left`` and ``right`` (the
    two blocks that meet); groups of one member are left out.
    """
    sizes = members.groupBy(*group).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block)
    dealt = members.join(sizes, group).withColumn("own", F.pmod(F.xxhash64(spread), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
    return dealt.withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")}).drop("other", "members")
