"""Helpers shared by the corpus operators: shared-storage tables and Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from chronostar.session import ensure_checkpoint_dir

# Text handled at once inside a task; bounds a worker's memory.
SLICE_BYTES = 8 << 20


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name below the checkpoint folder that all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back: its lineage is cut, and
    a lost executor costs no recomputation."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``size`` bytes of text, and
    give memory back after each."""
    for batch in batches:
        sizes = np.nan_to_num(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False).astype(float))
        part = (np.cumsum(sizes) // size).astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
                pa.default_memory_pool().release_unused()


def filled(texts: pa.Array) -> pa.Array:
    """Text without nulls, as 64-bit strings."""
    return pc.fill_null(texts, "").cast(pa.large_string())


class Words:
    """Texts split into words, each distinct word held once.

    Work that depends on one word only is done per distinct word, which is
    about a tenth of all words, and spread back by ``per_text``.
    """

    def __init__(self, lists: pa.Array):
        coded = lists.flatten().dictionary_encode()
        self.offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.codes = coded.indices.to_numpy()
        self.distinct: pa.Array = coded.dictionary

    def per_text(self, values: pa.Array) -> pa.Array:
        """Join one binary value per distinct word into one value per text."""
        lists = pa.LargeListArray.from_arrays(pa.array(self.offsets), values.take(pa.array(self.codes)))
        return pc.binary_join(lists, pa.scalar(b"", values.type))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum one vector per distinct word over the words of each text."""
        total = np.zeros((len(self.offsets) - 1, values.shape[1]))
        filled_rows = np.flatnonzero(np.diff(self.offsets))
        if len(filled_rows):
            total[filled_rows] = np.add.reduceat(values[self.codes], self.offsets[filled_rows], axis=0)
        return total


def white_space_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_split_whitespace(texts))
