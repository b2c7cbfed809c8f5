"""Whitening of embeddings from the singular values of a bidiagonal matrix.

The covariance is never formed.  Blocks of centred rows are reduced by QR to one
small triangular factor, which Householder reflections make bidiagonal.  The dqds
algorithm finds its singular values, small ones as accurately as large ones, and
twisted factorisations give the direction of each.  Only sums, triangular factors
and directions, whose sizes depend on the number of dimensions alone, leave the
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar.llm.tables import stored

# Entries are put on a grid, so that sums are exact in whatever order they are taken.
GRID, ORIGIN = 1024, 100_000
LARGEST = float(1 << 30)
EPS = float(np.finfo(float).eps)
# Triangular factors that one task or the driver stacks at once.
FACTORS = 32
# Eigenvalues closer than this, as a share, have their directions made orthogonal.
CLOSE = 1e-3


# ------------------------------------------------------------ small matrices

def bidiagonal(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal (neither negative) and right factor ``v``, so that
    ``square @ v`` has the same columns as the bidiagonal matrix but for a rotation."""
    a, n = square.copy(), len(square)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    for k in range(n):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 1:
            u = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    diagonal, above = np.diag(a), np.diag(a, 1)
    signs = np.ones(n)
    for k in range(n - 1):
        signs[k + 1] = np.copysign(1, signs[k] * diagonal[k]) * np.copysign(1, above[k])
    return np.abs(diagonal), np.abs(above), v * signs


def shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | float:
    """One dqds sweep: new ``q`` and ``e`` with every eigenvalue less by ``shift``, or,
    where the shift was too large, a better one."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for k in range(len(e)):
        if not d > 0:
            return shift / 4
        new_q[k] = d + e[k]
        ratio = q[k + 1] / new_q[k]
        new_e[k] = e[k] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    # A sweep that fails at its very end has all but found the smallest eigenvalue.
    return (new_q, new_e) if d >= 0 else max((shift + d) * (1 - 4 * EPS), 0.0)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, falling."""
    # What counts as zero: singular values 1e-20 times the matrix's size.
    least = (np.concatenate([diagonal, above]).max(initial=0) * 1e-20) ** 2
    if not least:
        return np.zeros(len(diagonal))
    found: list[float] = []
    parts = [(np.maximum(diagonal**2, least), above**2, 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            apart = np.flatnonzero(e <= np.maximum((10 * EPS) ** 2 * (moved + np.minimum(q[:-1], q[1:])), least))
            if len(apart):
                k = apart[-1] + 1
                parts.append((q[:k], e[: k - 1], moved))
                q, e = q[k:], e[k:]
                continue
            # The smaller eigenvalue of the last two rows, at most the smallest of all by a little.
            total = q[-2] + e[-1] + q[-1]
            shift = 2 * q[-2] * q[-1] / (total + sqrt(max(total**2 - 4 * q[-2] * q[-1], 0)))
            for attempt in range(4):
                swept = shifted(q, e, shift if attempt < 3 else 0.0)
                if isinstance(swept, tuple):
                    break
                shift = swept
            moved += shift if attempt < 3 else 0.0
            q, e = swept
            q = np.maximum(q, least)
        found.append(float(q[0]) + moved)
    return np.sort(found)[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> Iterator[tuple[np.ndarray, float]]:
    """Unit right singular vectors for the squared singular value ``value`` and how far
    each is from being one, mostly the best first: one per place where a factorisation
    from the top meets one from the bottom."""
    n = len(diagonal)
    d = np.maximum(diagonal, diagonal.max() * 1e-20 or 1e-150)
    pivots, ratio = d**2, above / d[:-1]
    down, up, top, bottom = np.zeros(n), np.zeros(n), np.empty(n), np.empty(n)
    top[0], bottom[-1] = -value, pivots[-1] - value
    for k in range(n - 1):
        pivot = pivots[k] + top[k] or EPS * value
        down[k] = pivots[k] * ratio[k] / pivot
        top[k + 1] = down[k] * ratio[k] * top[k] - value
    for k in range(n - 2, -1, -1):
        pivot = above[k] ** 2 + bottom[k + 1] or EPS * value
        up[k] = ratio[k] * pivots[k] / pivot
        bottom[k] = bottom[k + 1] * pivots[k] / pivot - value
    missed = np.abs(top + bottom + value)
    for r in np.argsort(missed, kind="stable"):
        z = np.zeros(n)
        z[r] = 1
        for k in range(r - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(r, n - 1):
            z[k + 1] = -up[k] * z[k]
        size = np.linalg.norm(z)
        if np.isfinite(size):
            yield z / size, missed[r] / size


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """Orthogonal unit right singular vectors of a bidiagonal matrix whose superdiagonal
    has no zeros, for its largest squared singular values."""
    found: list[np.ndarray] = []
    enough = 100 * len(diagonal) * EPS * values.max(initial=0)
    for value in values:
        near = np.array([z for z, other in zip(found, values) if other - value <= CLOSE * other]).reshape(-1, len(diagonal))
        best, size = None, -1.0
        for z, missed in twisted_vectors(diagonal, above, value):
            rest = z - (near @ z) @ near
            length = float(np.linalg.norm(rest))
            if best is None or (length > size and missed <= enough):
                best, size = rest, length
            if size > 0.5:
                break
        best = best / np.linalg.norm(best)
        best = best - (near @ best) @ near
        found.append(best / np.linalg.norm(best))
    return found


def principal_directions(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest ``count`` eigenvalues of ``factor.T @ factor`` that are not zero, their
    unit eigenvectors as columns, and the sum of all eigenvalues."""
    diagonal, above, right = bidiagonal(factor)
    n, total, found = len(diagonal), 0.0, []
    # Equal singular values leave zeros above the diagonal; each part between them is solved alone.
    cuts = [0, *(np.flatnonzero(above <= 4 * EPS * diagonal.max()) + 1).tolist(), n]
    for a, b in zip(cuts, cuts[1:]):
        values = squared_singular_values(diagonal[a:b], above[a : b - 1])
        total += float(values.sum())
        found += [(value, a, i) for i, value in enumerate(values[:count])]
    found = sorted(found, key=lambda f: (-f[0], f[1:]))[:count]
    found = [f for f in found if f[0] > found[0][0] * (n * EPS) ** 2]
    directions = np.zeros((n, len(found)))
    for a, b in zip(cuts, cuts[1:]):
        own = [i for i, f in enumerate(found) if f[1] == a]
        if own:
            directions[a:b, own] = np.array(right_vectors(diagonal[a:b], above[a : b - 1], np.array([found[i][0] for i in own]))).T
    return np.array([f[0] for f in found]), right @ directions, total


# -------------------------------------------------------------------- tables

def matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def summed(rows: DataFrame, width: int, size: int, function, kind: str) -> np.ndarray:
    """``function`` of a block of rows gives ``size`` numbers; their sums over all blocks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = function(matrix(batch, "x", width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": lists(total.reshape(1, size))})

    parts = rows.select("x").mapInArrow(add, f"sums array<{kind}>")
    found = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    return np.array([r["sum"] for r in found])


def triangular_factor(rows: DataFrame, width: int, count: int, sums: np.ndarray) -> np.ndarray:
    """The triangle whose square is that of all centred rows, by QR in blocks of rows."""

    def reduced(centre: bool):
        def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            factor = np.zeros((0, width))
            for batch in batches:
                block = matrix(batch, "x", width)
                block = (count * block - sums) / count if centre else block
                factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
            yield pa.RecordBatch.from_pydict({"x": lists(factor)})

        return reduce

    factors = stored(rows.select("x").mapInArrow(reduced(True), "x array<double>"), "qr")
    while (n := factors.count()) > FACTORS * width:
        factors = stored(factors.repartition(ceil(n / (FACTORS * width))).mapInArrow(reduced(False), "x array<double>"), "qr")
    stacked = np.array([r.x for r in factors.collect()])
    return np.linalg.qr(np.vstack([stacked, np.zeros((width, width))]), mode="r")


def squared_distance(offsets: np.ndarray) -> list[int | None]:
    """Exact sums of squares of whole numbers, None where one is too large for 64 bits."""
    if float(np.abs(offsets).max(initial=0)) ** 2 * offsets.shape[1] < 2.0**62:
        return (offsets**2).sum(axis=1).tolist()
    exact = (offsets.astype(object) ** 2).sum(axis=1)
    return [x if x < 1 << 63 else None for x in exact]


def whitened(vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector and principal component, numbered from 1 by falling variance.

    ``whitened`` is the centred vector along the component in standard deviations,
    ``explained`` the component's share of all variance, ``n`` the number of vectors
    and ``deviation`` the exact squared distance from the mean, as ``n`` times ``n``
    grid steps (null beyond 64 bits).  ``identity_error`` says how far the covariance
    of ``whitened``, taken over all rows, is from the identity matrix.

    Vectors that are null or empty, or hold a null, a non-finite entry or one beyond
    2**30, are left out; so are those not as long as most (of two lengths equally
    frequent, the greater counts).  Rows that repeat count each.  Components without
    variance have no rows, so equal vectors have none.  Other columns are not read.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"{id_column} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    entry = lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)) & ~F.isnan(c)
    usable = vectors.where(F.coalesce(F.forall(vector_column, entry) & (F.size(vector_column) > 0), F.lit(False)))
    steps = F.transform(vector_column, lambda c: F.floor(c.cast("double") * GRID) + F.lit(ORIGIN).cast("long"))
    rows = usable.select(F.col(id_column).alias("id"), steps.alias("x"))
    longest = rows.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if longest is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, count = longest["width"], longest["n"]
    rows = rows.where(F.size("x") == width)

    sums = summed(rows, width, width, lambda x: x.sum(axis=0), "long")
    squares, directions, trace = principal_directions(triangular_factor(rows, width, count, sums), components)
    found = len(squares)
    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    # A squared singular value is the component's variance times the number of rows.
    scaled = directions / np.sqrt(squares / count)
    projected = lambda x: ((count * x - sums) / count) @ scaled
    moments = summed(rows, width, found * (found + 1), lambda x: np.vstack([(y := projected(x)).T @ y, y.sum(axis=0)]).ravel(), "double").reshape(-1, found) / count
    error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(found)).max())
    shares = squares / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, "x", width)
            total = len(x) * found
            each = pa.array(np.repeat(np.arange(len(x)), found))
            columns = [
                batch["id"].take(each),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(total, count, np.int64)),
                pa.array(squared_distance(count * x - sums), pa.int64()).take(each),
                pa.array(projected(x).ravel()),
                pa.array(np.tile(shares, len(x))),
                pa.array(np.full(total, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings along their eight main directions, in standard deviations."""
    return whitened(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
