"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors at a small angle lie close together on almost every random direction.
Vectors are sorted along the first direction; around each one, those within a
window are counted once per direction on which they fall into its window, and
pairs with enough collisions are compared exactly.  The count that is enough
follows from the wanted recall at the lowest cosine.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar.llm.components import components, joined_labels, paired_blocks
from chronostar.llm.tables import stored

BLOCK = 2048
# Half a window, in standard deviations of the projected gap of a pair at the lowest cosine.
WINDOW = 2.4
# The same for the sorted direction, on which every pair has to collide.
SORTED_WINDOW = 4.2
STRIP = 128


def least_collisions(projections: int, recall: float) -> int:
    """The highest count that a pair at the lowest cosine reaches with the wanted
    probability, over all directions but the sorted one, which must collide."""
    hit = erf(WINDOW / sqrt(2))
    reached = 0.0
    for count in range(projections - 1, 0, -1):
        reached += comb(projections - 1, count) * hit**count * (1 - hit) ** (projections - 1 - count)
        if reached >= recall:
            return count
    return 0


def near_pairs(vectors: np.ndarray, cosine: float, projections: int, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs (first before second in sorted order) with at least ``cosine``."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    axes = np.random.default_rng(3).normal(size=(vectors.shape[1], projections))
    lines = unit @ axes
    order = np.argsort(lines[:, 0], kind="stable")
    unit, lines = unit[order], np.ascontiguousarray(lines[order].T.astype(np.float32))
    gap = sqrt(max(2 - 2 * cosine, 0))
    half = np.float32(WINDOW * gap + 1e-5)
    enough = least_collisions(projections, recall)
    ends = np.searchsorted(lines[0], lines[0] + np.float32(SORTED_WINDOW * gap + 1e-5), "right")
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for a in range(0, len(unit), STRIP):
        b = min(a + STRIP, len(unit))
        end = ends[b - 1]
        counts = np.zeros((b - a, end - a), np.uint8)
        for line in lines[1:]:
            counts += np.abs(line[a:b, None] - line[None, a:end]) <= half
        first, second = np.nonzero(counts >= enough)
        later = second > first
        first, second = first[later] + a, second[later] + a
        near = np.einsum("ij,ij->i", unit[first], unit[second]) >= cosine
        found.append((order[first[near]], order[second[near]]))
    return np.concatenate([f for f, _ in found]), np.concatenate([s for _, s in found])


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, projections: int = 14, recall: float = 0.9998, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """One row per id: ``vec_id``, ``n_links`` (other vectors of its label with at
    least ``cosine``), ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether that is its own).

    Vectors that are null, zero or hold a null or non-finite component, and
    those without a label or an id, link with nothing; so do vectors of
    different lengths.  Rows that repeat an id count once, by the smallest label.
    """
    whole = F.coalesce(F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector_column, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.when(whole, F.col(vector_column).cast("array<double>")).alias("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    able = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).withColumn("size", F.size("vector"))
    dealt = paired_blocks(able, ["label", "size"], "id", BLOCK)

    def compare(table: pa.Table) -> pa.Table:
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        a, b = near_pairs(flat.reshape(len(ids), -1), cosine, projections, recall)
        if table["left"][0] != table["right"][0]:
            crossing = own[a] != own[b]
            a, b = a[crossing], b[crossing]
        links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        smallest = np.argsort(ids, kind="stable")
        place = np.argsort(smallest)
        roots = ids[smallest][joined_labels(len(ids), place[a], place[b])[place]]
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "root": roots[linked]})

    kind = vectors.schema[id_column].dataType.simpleString()
    found = dealt.groupBy("label", "size", "left", "right").applyInArrow(compare, f"id {kind}, links long, root {kind}")
    found = stored(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    out = rows.select("id").join(links, "id", "left").join(roots, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def deduplicated_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-equal embeddings and the one of each that is kept."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
