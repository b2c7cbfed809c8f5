"""Exact top-k search by inner product over sorted lists, without random access.

Every dimension is a list of candidates sorted by value.  Lists are read from
the end that a query's sign prefers.  At any depth a candidate's score lies between
two bounds: what was read of it plus, for each list it has not shown up in, the
value last read there (at most) or the list's far end (at least).  Reading stops when
few candidates have an upper bound that reaches the k-th best lower one; no other can
qualify, and only these are scored in full.  The bounds of many queries at one depth
are matrix products over the cut lists.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 4_096
STRIP = 256
# Shares of the lists that are read before bounds are taken again.
DEPTHS = (0.7, 0.9)


def best_scores(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of queries and candidates and scores: at most ``k`` per query, ties
    to the smaller id, never a candidate with the query's own id."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    largest = float(np.abs(vectors).max(initial=1)) * float(np.abs(queries).max(initial=1)) * vectors.shape[1]
    exact = np.float32 if largest < 1 << 24 else np.float64
    lists = np.sort(vectors, axis=0)

    def cut(depth: float) -> tuple[np.ndarray, np.ndarray]:
        """What each candidate adds per list at most and at least: first for queries that
        read the lists from the top, then for those that read them from the bottom."""
        last = min(int(len(ids) * depth), len(ids) - 1)
        top, bottom = lists[len(ids) - 1 - last], lists[last]
        most = np.hstack([np.maximum(vectors, top), np.minimum(vectors, bottom)])
        least = np.hstack([np.where(vectors >= top, vectors, lists[0]), np.where(vectors <= bottom, vectors, lists[-1])])
        return most.astype(exact).T, least.astype(exact).T

    out: list[tuple[int, np.ndarray, np.ndarray]] = []
    waiting = np.arange(len(queries) if len(ids) else 0)
    for depth in DEPTHS:
        most, least = cut(depth)
        unsure = []
        for a in range(0, len(waiting), STRIP):
            strip = waiting[a : a + STRIP]
            signed = np.hstack([np.maximum(queries[strip], 0), np.minimum(queries[strip], 0)]).astype(exact)
            for q, above, below in zip(strip, signed @ most, signed @ least):
                other = ids != query_ids[q]
                below[~other] = -np.inf
                reached = np.partition(below, -k)[-k] if len(ids) > k else -np.inf
                rest = np.flatnonzero((above >= reached) & other)
                if len(rest) > max(len(ids) // 8, 4 * k) and depth < DEPTHS[-1]:
                    unsure.append(q)
                    continue
                scores = vectors[rest] @ queries[q]
                best = np.argsort(-scores, kind="stable")[:k]
                out.append((q, order[rest[best]], scores[best]))
        waiting = np.array(unsure, np.int64)
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.repeat([q for q, _, _ in out], [len(s) for _, _, s in out]), np.concatenate([c for _, c, _ in out]), np.concatenate([s for _, _, s in out])


def top_scores(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Components are turned into ``floor(scale * x)``.  ``is_query`` is a condition
    on ``id`` that marks the queries.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and a query with fewer
    candidates has fewer rows.  Vectors that are null, empty or hold a null or
    non-finite component, and rows without an id, take no part; vectors are
    compared with those of their length.  Rows that repeat an id count once.

    Queries and candidates meet in blocks, so no task holds all of either.
    """
    whole = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col(id_column).isNotNull() & whole & (F.size(vector_column) > 0)).select(F.col(id_column).alias("id"), numbers.alias("vector"))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    across, down = max(1, ceil(total / CANDIDATE_BLOCK)), max(1, ceil(asked / QUERY_BLOCK))
    at = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = rows.withColumns({"asks": F.lit(False), "column": at(across)}).withColumn("row", every(down))
    queries = rows.where(is_query).withColumns({"asks": F.lit(True), "row": at(down)}).withColumn("column", every(across))

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
        numbers = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        q, c, scores = best_scores(numbers[~asks], ids[~asks], numbers[asks], ids[asks], k) if asks.any() and not asks.all() else [np.zeros(0, np.int64)] * 3
        return pa.table({"query_id": ids[asks][q], "vec_id": ids[~asks][c], "score": scores.astype(np.int64)})

    kind = vectors.schema[id_column].dataType.simpleString()
    met = candidates.unionByName(queries).groupBy("size", "row", "column").applyInArrow(search, f"query_id {kind}, vec_id {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def closest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_scores(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("id") % 20 == 0)
