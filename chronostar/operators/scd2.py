"""Type-2 slowly changing dimension building blocks.

All operators work on any table with an entity key, an order column and a
list of tracked columns, so they are independent of the register.

Scale notes
-----------
* ``one_row_per`` is a grouped aggregate: repeats collapse map-side before
  the shuffle, and the shuffle is keyed on the entity *and* the order column,
  so an entity holding a large share of the rows is spread over many tasks.
* Once rows are unique per (entity, date) and dates are bounded (for example
  1900-01-01 to the run date), one entity can hold at most one row per day of
  that range.  The windows below are therefore bounded per partition key and
  never gather an unbounded group into one task.
* ``change_points`` followed by ``close_intervals`` plan as one exchange on
  the entity key, one sort and two window operators; if the input is already
  hash-partitioned on the key (for example by a join), no exchange is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def one_row_per(df: DataFrame, keys: Sequence[str], preference: Sequence[Column | str]) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``preference``, then by the other columns.

    ``preference`` entries are columns or expressions compared in order, NULL
    lowest.  The remaining columns break any tie, so the result does not
    depend on input order.  Implemented as ``max(struct(...))`` in a grouped
    aggregate (partial aggregation on the map side, no sort of whole groups).
    """
    keys = list(keys)
    pref_exprs, pref_names = [], set()
    for i, p in enumerate(preference):
        if isinstance(p, str):
            pref_exprs.append(F.col(p).alias(p))
            pref_names.add(p)
        else:
            pref_exprs.append(p.alias(f"__p{i}"))
    rest = [c for c in df.columns if c not in keys and c not in pref_names]
    packed = F.struct(*pref_exprs, *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    out = [c for c in df.columns if c not in keys]
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in out])


def change_points(df: DataFrame, key: Sequence[str], order: str, tracked: Sequence[str]) -> DataFrame:
    """Rows that open a new version: the first of each entity, and each row
    whose tracked values differ (NULL-safe) from the previous row's.

    A value that changes and changes back opens three versions: neighbours
    are compared, values are never de-duplicated globally.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order))
    current = F.struct(*_cols(tracked))
    return (
        df.withColumn("__changed", ~current.eqNullSafe(F.lag(current).over(w)))
        .where("__changed")
        .drop("__changed")
    )


def close_intervals(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    is_current: str = "is_current",
) -> DataFrame:
    """End each row at the next row's start; the open row is the current one.

    Intervals are half-open: ``[valid_from, valid_to)``.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order))
    nxt = F.lead(F.col(order)).over(w)
    return (
        df.withColumn(valid_to, nxt)
        .withColumn(is_current, F.col(valid_to).isNull())
        .withColumnRenamed(order, valid_from)
    )


def versions(df: DataFrame, key: Sequence[str], order: str, tracked: Sequence[str], **names: str) -> DataFrame:
    """Collapse rows unique per (key, order) into versions.

    Change points are found first and intervals closed afterwards, so a
    version ends at the next *change*, not at the next row.
    """
    return close_intervals(change_points(df, key, order, tracked), key, order, **names)


def versions_ending_at_next_row(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    tracked: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    is_current: str = "is_current",
) -> DataFrame:
    """Variant that closes every row at the next *row* before dropping unchanged ones.

    A merged run then leaves a gap after its first row, and an entity whose
    last row repeats the previous one has no open version.  Kept to compare
    with systems that version this way.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order))
    current = F.struct(*_cols(tracked))
    return (
        df.withColumn(valid_to, F.lead(F.col(order)).over(w))
        .withColumn("__changed", ~current.eqNullSafe(F.lag(current).over(w)))
        .where("__changed")
        .drop("__changed")
        .withColumn(is_current, F.col(valid_to).isNull())
        .withColumnRenamed(order, valid_from)
    )


def valid_on(d, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """Predicate: the half-open interval contains date ``d``.

    On the day of a change only the newer version qualifies.
    """
    day = d if isinstance(d, Column) else F.lit(d)
    return (F.col(valid_from) <= day) & (F.col(valid_to).isNull() | (F.col(valid_to) > day))


def as_of_lookup(
    events: DataFrame,
    versions_df: DataFrame,
    key: str,
    event_date: str,
    attributes: Sequence[str],
    valid_from: str = "valid_from",
) -> DataFrame:
    """For each distinct (key, date) of ``events``, the attributes of the version
    with the greatest ``valid_from`` on or before the date.

    Versions of one entity are contiguous, so that version is the one valid on
    the date.  This is an as-of join written as a union and one running
    window per key, O(n log n) with no pairwise product; the events side is
    reduced to distinct (key, date) pairs first so repeated questions do not
    grow the window.  Returns key, date and the attributes (NULL when no
    version qualifies, for example before the first version).
    """
    pairs = (
        events.select(F.col(key), F.col(event_date).alias("__d"))
        .where(F.col(key).isNotNull() & F.col("__d").isNotNull())
        .distinct()
    )
    found = F.struct(*[F.col(a) for a in attributes])
    vers = versions_df.select(
        F.col(key), F.col(valid_from).alias("__d"), F.lit(0).alias("__kind"), found.alias("__v")
    )
    asks = pairs.select(key, "__d", F.lit(1).alias("__kind"), F.lit(None).cast(vers.schema["__v"].dataType).alias("__v"))
    w = (
        Window.partitionBy(key)
        .orderBy(F.col("__d"), F.col("__kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged = vers.unionByName(asks).withColumn("__hit", F.last("__v", ignorenulls=True).over(w))
    return merged.where(F.col("__kind") == 1).select(
        F.col(key), F.col("__d").alias(event_date), *[F.col("__hit")[a].alias(a) for a in attributes]
    )
