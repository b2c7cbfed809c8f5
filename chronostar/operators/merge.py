"""Keyed merges for tables stored as immutable Parquet.

Parquet has no ``DELETE`` or ``MERGE``; these operators express the same
results as joins and unions whose output is written to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits that tell which keys may match, in words of 64: at most half a million words,
# however many keys there are.
FILTER_BITS = 1 << 25


def _keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    # Distinct keys: a key repeated very many times in the batch is collapsed
    # map-side, and the result is already partitioned for the join.
    return df.select(*key).distinct()


def likely_in(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key may occur in ``batch``: all that do, and a few others.

    Each key of the batch sets one bit, and the bits are broadcast.  A join that
    follows then shuffles little more than its result, where it would have shuffled
    all of ``df``.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = batch.groupBy(word.alias("__word")).agg(F.bit_or(one).alias("__bits"))
    return df.join(F.broadcast(words), (word == F.col("__word")) & (F.getbit("__bits", bit) == 1), "left_semi")


def matching(df: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``batch`` (a semi-join, each row once)."""
    return df.join(_keys(batch, key), list(key), "left_semi")


def not_in(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``other`` (an anti-join)."""
    return df.join(_keys(other, key), list(key), "left_anti")


def replace_by_key(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every key present in ``batch`` gets exactly its batch rows; other keys keep theirs.

    Applying the same batch twice gives the same result.
    """
    return not_in(stored, batch, key).unionByName(batch)


def insert_if_absent(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stored rows unchanged plus batch rows whose key is not stored yet."""
    return stored.unionByName(not_in(batch, stored, key))
