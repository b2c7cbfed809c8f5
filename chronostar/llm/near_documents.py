"""Near-duplicate documents: a join on the Jaccard similarity of word n-grams.

MinHash signatures are cut into the trees of an LSH forest.  In each tree the
signatures are grouped by their prefix, the longest at first; while the pairs
found say that too many others are missed, prefixes are shortened.  Documents
that share a prefix are compared exactly, on their whole n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar.llm.components import components, joined_labels, paired_blocks
from chronostar.llm.tables import filled, stored, text_slices, white_space_words

TREES = 16
LONGEST = 5
BLOCK = 1024
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word from its bytes and their places."""
    data = words.cast(pa.large_binary())
    sizes = pc.binary_length(data).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer(b"".join(data.to_pylist()), np.uint8).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    place = (np.arange(len(raw)) - np.repeat(starts, sizes)).astype(np.uint64)
    mixed = (raw + np.uint64(0x100)) * (place * np.uint64(2) + np.uint64(1)) * MIX
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) ^ place * MIX
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed ^ mixed >> np.uint64(32), dtype=np.uint64)])
    return total[starts + sizes] - total[starts]


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 32-bit n-gram hashes of every text, end to end, and their
    offsets.  A text of fewer words is one n-gram; one without words has none."""
    words = white_space_words(texts)
    hashes = word_hashes(words.distinct)[words.codes]
    real = pc.greater(pc.binary_length(words.distinct), 0).to_numpy(zero_copy_only=False)[words.codes]
    of = np.repeat(np.arange(len(texts)), np.diff(words.offsets))[real]
    hashes = hashes[real]
    sizes = np.bincount(of, minlength=len(texts))
    starts = np.cumsum(sizes) - sizes
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    grams = np.zeros(len(hashes), np.uint64)
    left = np.repeat(starts + sizes, sizes) - np.arange(len(hashes))
    for i in range(n):
        word = np.where(left > i, padded[i : i + len(hashes)], np.uint64(0))
        grams = (grams ^ word) * MIX
        grams ^= grams >> np.uint64(31)
    first = np.arange(len(hashes)) == np.repeat(starts, sizes)
    taken = (left >= n) | first
    keys = np.unique(of[taken].astype(np.uint64) << np.uint64(32) | grams[taken] >> np.uint64(32))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(keys, np.arange(len(texts) + 1).astype(np.uint64) << np.uint64(32))


def signatures(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``TREES`` times ``LONGEST`` minima of every set that has members."""
    rng = np.random.default_rng(11)
    starts = offsets[:-1][np.diff(offsets) > 0]
    out = np.zeros((len(starts), TREES * LONGEST), np.uint32)
    if len(starts):
        for i in range(out.shape[1]):
            flip, times, again = (np.uint32(x) for x in rng.integers(1 << 32, size=3))
            order = (grams ^ flip) * (times | np.uint32(1))
            order ^= order >> np.uint32(15)
            order *= again | np.uint32(1)
            out[:, i] = np.minimum.reduceat(order, starts)
    return out


def set_keys(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    mixed = (grams.astype(np.uint64) + np.uint64(1)) * MIX
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed ^ mixed >> np.uint64(27), dtype=np.uint64)])
    return (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)


def blobs(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of an array as binary values."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * data.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def signed(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``same`` (a key of the n-gram set) and ``minima`` (16 bits of each
    minimum, tree by tree) of every document that has words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            grams, offsets = ngram_sets(filled(batch["text"]), n)
            has = np.diff(offsets) > 0
            minima = signatures(grams, offsets).astype("<u2").ravel()
            yield pa.RecordBatch.from_arrays([batch["doc_id"].filter(pa.array(has)), pa.array(set_keys(grams, offsets)[has]), blobs(minima, np.arange(has.sum() + 1) * TREES * LONGEST)], ["doc_id", "same", "minima"])

    return docs.mapInArrow(sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, same long, minima binary")


def with_sets(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``same`` and ``grams``, the n-gram set as 32-bit integers."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            grams, offsets = ngram_sets(filled(batch["text"]), n)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(set_keys(grams, offsets)), blobs(grams, offsets)], ["doc_id", "same", "grams"])

    return docs.mapInArrow(collect, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, same long, grams binary")


def similar_pairs(sets: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all pairs of sets with at least that Jaccard similarity, and it."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ends = np.searchsorted(sizes[order], sizes[order] / least + 1e-9, "right")
    _, members = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes[order])])
    marked = np.zeros(members.max() + 1, np.int32)
    found = []
    for i in range(len(sets) - 1):
        if ends[i] > i + 1:
            own = members[starts[i] : starts[i + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[members[starts[i + 1] : starts[ends[i]]]], starts[i + 1 : ends[i]] - starts[i + 1])
            marked[own] = 0
            alike = shared / (sizes[order[i]] + sizes[order[i + 1 : ends[i]]] - shared)
            near = np.flatnonzero(alike >= least)
            found.append((np.full(len(near), order[i]), order[near + i + 1], alike[near]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*found))


def prefix_links(docs: DataFrame, classes: DataFrame, n: int, depth: int, least: float) -> DataFrame:
    """Links among documents that share a prefix of ``depth`` minima in a tree.

    One row per document and compared group: ``doc_id``, ``links``, ``root`` (the
    smallest id its links lead to), ``pairs`` and ``expected`` (how many pairs
    like those found there are, found or not).  Groups with the same members in
    several trees are compared once, and each pair in its first tree only.  Sets
    are made anew for the documents compared, which are few, and not kept for all.
    """
    kind = classes.schema["doc_id"].dataType.simpleString()
    prefix = lambda tree: F.xxhash64(F.substring("minima", tree * LONGEST * 2 + 1, depth * 2), F.lit(tree))
    keyed = classes.select("doc_id", "same", "copies", F.array(*[prefix(t) for t in range(TREES)]).alias("keys"))
    nodes = keyed.select("doc_id", F.posexplode("keys").alias("tree", "node"))
    groups = nodes.groupBy("tree", "node").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who")).where("n > 1")
    groups = groups.groupBy("n", "who").agg(F.min(F.struct("tree", "node")).alias("first")).select("first.*")
    members = stored(paired_blocks(nodes.join(groups, ["tree", "node"]), ["tree", "node"], "doc_id", BLOCK), "forest-groups")
    compared = docs.join(members.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")
    ready = members.join(keyed, "doc_id").join(with_sets(compared, n), ["doc_id", "same"])

    def compare(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["doc_id"].to_numpy(), return_index=True)
        table = table.take(first)
        tree, own, copies = table["tree"][0].as_py(), table["own"].to_numpy(), table["copies"].to_numpy()
        a, b, alike = similar_pairs([np.frombuffer(x, np.uint32) for x in table["grams"].to_pylist()], least)
        keys = np.stack(table["keys"].to_pylist())[:, :tree]
        new = np.ones(len(a), bool)
        for column in keys.T:
            new &= column[a] != column[b]
        if table["left"][0] != table["right"][0]:
            new &= own[a] != own[b]
        a, b, alike = a[new], b[new], alike[new]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        expected = np.bincount(a, 1 / (1 - (1 - alike**depth) ** TREES), len(ids))
        linked = links > 0
        return pa.table({"doc_id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[joined_labels(len(ids), a, b)][linked], "pairs": np.bincount(a, minlength=len(ids))[linked].astype(np.int64), "expected": expected[linked].astype(float)})

    return ready.groupBy("tree", "node", "left", "right").applyInArrow(compare, f"doc_id {kind}, links long, root {kind}, pairs long, expected double")


def near_documents(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.995, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest id that
    links lead to) and ``n_links`` (other documents linked directly).

    Documents link when the Jaccard similarity of their sets of ``words``-word
    sequences is at least ``similarity``.  Documents with equal sets are one
    member of the join with its number of copies.  Texts that are null or have
    no words, and rows without an id, link with nothing; rows that repeat an id
    count as one document of as many copies.
    """
    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    named = narrow.where("doc_id is not null")
    table = stored(signed(named, words), "signatures")
    classes = stored(table.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.min("minima").alias("minima")), "ngram-classes")
    for depth in range(LONGEST, 0, -1):
        found = stored(prefix_links(named, classes, words, depth, similarity), "document-links")
        pairs, expected = found.agg(F.sum("pairs"), F.sum("expected")).first()
        if not pairs or pairs >= recall * expected:
            break
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "doc_id")
    by_class = classes.select("same", "doc_id", "copies").join(links, "doc_id", "left").join(roots, "doc_id", "left")
    by_class = by_class.select("same", F.coalesce("component", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = table.select("doc_id", "same").join(by_class, "same").select("doc_id", "class_id", "n_links")
    has_words = F.col("text").rlike(r"[^ \t\n\x0B\f\r]")
    alone = narrow.where(~F.coalesce(has_words, F.lit(False)) | F.col("doc_id").isNull())
    return joined.unionByName(alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
