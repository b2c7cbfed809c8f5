"""Removal of long byte strings that occur earlier in a corpus, exactly.

Every string of ``SPAN`` bytes has an anchor: the ``GRAM`` bytes in it whose hash
is the smallest.  Equal strings have equal anchors, so only places that share an
anchor need to be compared.  Neighbouring strings with one anchor make a phrase.
A phrase that occurs as a whole at an earlier place is settled by its hash.  The
first occurrences of different phrases with one anchor can still share strings
at their borders; only for these are the bytes fetched and compared.

The anchor of a very common line has a phrase for every text around the line,
too many for one task.  The strings of such crowded anchors are dealt one by one,
by their own hashes, so that they spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronostar.llm.tables import stored, text_slices

SPAN = 100
GRAM = 40
# An anchor is crowded with at least CROWD phrases and one in SHARE of all, so that
# there are never more than SHARE crowded anchors.
CROWD = 1000
SHARE = 10_000
# Positions hashed at once; keeps the arrays in a processor's cache.
STEP = 1 << 18
A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
PLACE = np.dtype([("anchor", "u8"), ("phrase", "u8"), ("doc", "i8"), ("code", "i8"), ("start", "i8"), ("length", "i8")])
# How places travel: a name and a compact type.
KINDS = [("anchor", "u8"), ("phrase", "u8"), ("doc", "i8"), ("code", "i8"), ("start", "u4"), ("length", "u1")]
RANGE = np.dtype([("doc", "i8"), ("code", "i8"), ("start", "i8"), ("length", "i8")])


def mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(29)
    x *= B
    return x


def run_hashes(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of the 4, 8, 32 and 64 bytes from each position."""
    h = mixed((data.astype(np.uint64) + np.uint64(1)) * A)
    kept, size = {}, 1
    while size < 64:
        h = mixed(h[:-size] * A + h[size:])
        size *= 2
        if size in (4, 8, 32, 64):
            kept[size] = h
    return kept


def phrases(data: np.ndarray, ends: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, phrase hash, start and number of strings of all phrases.

    ``ends`` holds the ends of the texts that ``data`` consists of.  Each string of
    a ``crowded`` anchor is a phrase of its own, with its own hash for an anchor.
    """
    out = []
    for at in range(0, max(len(data) - SPAN + 1, 0), STEP):
        part = data[at : at + STEP + SPAN - 1]
        count = len(part) - SPAN + 1
        h = run_hashes(np.concatenate([part, np.zeros(SPAN, np.uint8)]))
        grams = mixed(h[32][: len(part)] * A + h[8][32 : 32 + len(part)])
        place = np.arange(len(part), dtype=np.uint64)
        low = (grams & ~np.uint64((1 << 20) - 1)) | place
        size, width = 1, SPAN - GRAM + 1
        while size * 2 <= width:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        anchors = (np.minimum(low[:count], low[width - size :][:count]) & np.uint64((1 << 20) - 1)).astype(np.int64)
        cross = np.zeros(count + 1, np.int64)
        inside = ends[np.searchsorted(ends, at, "right") : np.searchsorted(ends, at + len(part), "left")] - at
        np.add.at(cross, np.clip(inside - SPAN + 1, 0, count), 1)
        np.add.at(cross, np.clip(inside, 0, count), -1)
        whole = np.cumsum(cross)[:count] == 0
        new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])])
        first = np.flatnonzero(new)
        last = np.concatenate([first[1:], [count]]) - 1
        keep = whole[first]
        first, last = first[keep], last[keep]
        string = lambda p: mixed(mixed(h[64][p] * A + h[32][p + 64]) * A + h[4][p + 96])
        phrase = mixed(string(first) * A + string(last) + (last - first).astype(np.uint64))
        anchor, sizes = grams[anchors[first]], last - first + 1
        split = np.isin(anchor, crowded)
        out.append((anchor[~split], phrase[~split], first[~split] + at, sizes[~split]))
        if split.any():
            first, sizes = first[split], sizes[split]
            each = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
            out.append((string(each), np.zeros(len(each), np.uint64), each + at, np.ones(len(each), np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def ranges(places: np.ndarray) -> np.ndarray:
    """The documents and ranges of places, without their hashes."""
    out = np.zeros(len(places), RANGE)
    for name in RANGE.names:
        out[name] = places[name]
    return out


def joined(spans: np.ndarray) -> np.ndarray:
    """Ranges of documents, with those that follow on each other made one."""
    spans = spans[np.lexsort([spans[x] for x in ("start", "code", "doc")])]
    new = np.ones(len(spans), bool)
    new[1:] = spans["start"][1:] > (spans["start"] + spans["length"])[:-1]
    for name in ("doc", "code"):
        new[1:] |= spans[name][1:] != spans[name][:-1]
    out, last = spans[new], spans[np.append(new[1:], True)[: len(new)]]
    out["length"] = last["start"] + last["length"] - out["start"]
    return out


def settled(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of each phrase, and all later ones."""
    places = places[np.lexsort([places[x] for x in ("start", "code", "doc", "phrase", "anchor")])]
    again = np.zeros(len(places), bool)
    again[1:] = (places["anchor"][1:] == places["anchor"][:-1]) & (places["phrase"][1:] == places["phrase"][:-1])
    # Rows that repeat a document are one place.
    same = again.copy()
    for name in ("doc", "code", "start"):
        same[1:] &= places[name][1:] == places[name][:-1]
    return places[~again], places[again & ~same]


def earlier_strings(fragments: list[bytes], places: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of strings in ``fragments`` that also start at an earlier place, as
    (number of the fragment, start in the document, length in strings)."""
    sizes = places["length"]
    data = np.frombuffer(b"".join(fragments), np.uint8)
    h = run_hashes(np.concatenate([data, np.zeros(SPAN, np.uint8)]))
    of = np.repeat(np.arange(len(sizes)), sizes)
    shift = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    lengths = np.array([len(x) for x in fragments])
    p = (np.cumsum(lengths) - lengths)[of] + shift
    strings = mixed(mixed(h[64][p] * A + h[32][p + 64]) * A + h[4][p + 96])
    start = places["start"][of] + shift
    order = np.lexsort([start, places["code"][of], places["doc"][of], strings])
    repeated = np.zeros(len(of), bool)
    # Rows that repeat a document are one place.
    other = start[order[1:]] != start[order[:-1]]
    for name in ("doc", "code"):
        value = places[name][of[order]]
        other |= value[1:] != value[:-1]
    repeated[order[1:]] = (strings[order[1:]] == strings[order[:-1]]) & other
    edges = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
    cut = np.flatnonzero(repeated[1:] & (of[1:] != of[:-1])) + 1
    begins, stops = np.unique(np.concatenate([np.flatnonzero(edges == 1), cut])), np.unique(np.concatenate([np.flatnonzero(edges == -1), cut[repeated[cut - 1]]]))
    for a, b in zip(begins.tolist(), stops.tolist()):
        yield int(of[a]), int(start[a]), b - a


def crowded_anchors(docs: DataFrame) -> np.ndarray:
    """Anchors with so many phrases that one task should not compare them all.

    An anchor counts in the slices of text where it has one in ``SHARE`` phrases or
    more, which leaves little to shuffle.  One with two in ``SHARE`` of all phrases
    is always found.  The choice decides how work is dealt, not what is removed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "bytes"):
            texts = batch["bytes"].to_pylist()
            anchor, phrase, _, _ = phrases(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(x) for x in texts]), np.zeros(0, np.uint64))
            _, different = np.unique(anchor ^ phrase * A, return_index=True)
            values, counts = np.unique(anchor[different], return_counts=True)
            often = (counts > 1) & (counts * SHARE >= len(different))
            yield pa.RecordBatch.from_arrays([pa.array([None, *values[often].view(np.int64).tolist()], pa.int64()), pa.array([len(different), *counts[often].tolist()], pa.int64())], ["anchor", "n"])

    counts = docs.select("bytes").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    counts = stored(counts, "anchor-counts")
    total = counts.where("anchor is null").agg(F.sum("n")).first()[0] or 0
    found = counts.where("anchor is not null").where(F.col("n") >= max(CROWD, total / SHARE)).select("anchor").collect()
    return np.array([r.anchor for r in found], np.int64).view(np.uint64)


def repeated_spans(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc``, ``code``, ``start`` and ``length`` (in bytes) of everything to remove
    from ``docs`` (``doc``, ``code``, ``bytes`` and ``row``); spans can overlap.

    ``row`` goes through the join unused, so that Spark shuffles the texts once
    for this and for the join that removes the spans."""
    crowded = crowded_anchors(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "bytes"):
            texts = batch["bytes"].to_pylist()
            sizes = np.array([len(x) for x in texts])
            ends = np.cumsum(sizes)
            anchor, phrase, start, length = phrases(np.frombuffer(b"".join(texts), np.uint8), ends, crowded)
            of = np.searchsorted(ends, start, "right")
            places = np.zeros(len(start), PLACE)
            places["anchor"], places["phrase"], places["start"], places["length"] = anchor, phrase, start - (ends - sizes)[of], length
            places["doc"], places["code"] = batch["doc"].to_numpy()[of], batch["code"].to_numpy()[of]
            first, later = settled(places)
            dealt = (first["anchor"] >> np.uint64(40)) % np.uint64(buckets)
            order = np.argsort(dealt, kind="stable")
            cuts = np.searchsorted(dealt[order], np.arange(buckets + 1))
            more = np.array_split(joined(ranges(later)), buckets)
            columns = [[np.ascontiguousarray(first[name][order[a:b]]).astype(kind).tobytes() for a, b in zip(cuts, cuts[1:])] for name, kind in KINDS]
            yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), *(pa.array(c, pa.binary()) for c in columns), pa.array([m.tobytes() for m in more], pa.binary())], ["bucket", *(name for name, _ in KINDS), "later"])

    def settle(table: pa.Table) -> pa.Table:
        places = np.zeros(sum(len(x) for x in table["anchor"].to_pylist()) // 8, PLACE)
        for name, kind in KINDS:
            places[name] = np.frombuffer(b"".join(table[name].to_pylist()), kind)
        first, later = settled(places)
        done = np.concatenate([np.frombuffer(b"".join(table["later"].to_pylist()), RANGE), ranges(later)])
        shared = np.zeros(len(first), bool)
        shared[1:] = first["anchor"][1:] == first["anchor"][:-1]
        shared[:-1] |= shared[1:].copy()
        first = first[shared]
        column = lambda name: pa.array(np.concatenate([done[name], first[name]]))
        anchors = pa.array(np.concatenate([np.zeros(len(done), np.int64), first["anchor"].view(np.int64)]), mask=np.arange(len(done) + len(first)) < len(done))
        return pa.table({"doc": column("doc"), "code": column("code"), "start": column("start"), "length": column("length"), "anchor": anchors})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "bytes"):
            counts = pc.list_value_length(batch["wanted"]).to_numpy()
            wanted = batch["wanted"].flatten()
            of = np.repeat(np.arange(len(counts)), counts)
            start, length = wanted.field("start"), wanted.field("length")
            texts = batch["bytes"].to_pylist()
            parts = [texts[i][s : s + n + SPAN - 1] for i, s, n in zip(of.tolist(), start.to_pylist(), length.to_pylist())]
            dealt = pc.cast(pa.array((wanted.field("anchor").to_numpy().view(np.uint64) >> np.uint64(40)) % np.uint64(buckets)), pa.int32())
            yield pa.RecordBatch.from_arrays([dealt, batch["doc"].take(pa.array(of)), batch["code"].take(pa.array(of)), start, length, pa.array(parts, pa.binary())], ["bucket", "doc", "code", "start", "length", "fragment"])

    def compare(table: pa.Table) -> pa.Table:
        places = np.zeros(len(table), PLACE)
        for name in ("doc", "code", "start", "length"):
            places[name] = table[name].to_numpy()
        found = np.array(list(earlier_strings(table["fragment"].to_pylist(), places)), np.int64).reshape(-1, 3)
        return pa.table({"doc": places["doc"][found[:, 0]], "code": places["code"][found[:, 0]], "start": found[:, 1], "length": found[:, 2]})

    span = "doc long, code long, start long, length long"
    blobs = docs.select("doc", "code", "bytes").mapInArrow(find, "bucket int, " + ", ".join(f"{name} binary" for name, _ in KINDS) + ", later binary")
    known = blobs.groupBy("bucket").applyInArrow(settle, span + ", anchor long")
    wanted = known.where("anchor is not null").groupBy("doc", "code").agg(F.collect_list(F.struct("start", "length", "anchor")).alias("wanted"))
    fragments = docs.join(wanted.hint("shuffle_hash"), ["doc", "code"]).mapInArrow(fetch, "bucket int, " + span + ", fragment binary")
    borders = fragments.groupBy("bucket").applyInArrow(compare, span)
    every = known.where("anchor is null").drop("anchor").unionByName(borders)
    return every.withColumn("length", F.col("length") + (SPAN - 1))


def widened(text: bytes, runs: list[list[int]]) -> list[list[int]]:
    """Runs of UTF-8 bytes with the rest of the characters that they cut in two."""
    inside = lambda place: place < len(text) and text[place] & 0xC0 == 0x80
    found: list[list[int]] = []
    for a, b in runs:
        while inside(a):
            a -= 1
        while inside(b):
            b += 1
        if found and a <= found[-1][1]:
            found[-1][1] = b
        else:
            found.append([a, b])
    return found


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", whole_characters: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``n_bytes``, ``spans`` (removed runs of bytes as
    ``start`` and ``length``, apart and in order), ``kept`` (the other bytes) and
    ``row`` (the columns of ``docs`` but the text).

    A byte goes when a string of ``SPAN`` bytes over it also starts earlier: in a
    document with a smaller id, or before it in its own.  Strings never reach
    over documents and are judged on the input.  Null texts count as empty.
    Rows that repeat id and text count as one document; texts that share an id
    are ordered by a hash.  Documents with a null id come first.  With
    ``whole_characters`` what is left of a character cut in two goes as well.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))
    whole = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    others = F.struct(*[c for c in docs.columns if c != text_column])
    rows = docs.select(others.alias("row"), order.alias("doc"), whole.alias("bytes")).withColumn("code", F.xxhash64("bytes"))
    spans = repeated_spans(rows, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spans = spans.groupBy("doc", "code").agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch["bytes"].to_pylist(), batch["spans"]):
                runs: list[list[int]] = []
                if found.is_valid:
                    start, length = found.values.field("start").to_numpy(), found.values.field("length").to_numpy()
                    order = np.argsort(start, kind="stable")
                    begin, end = start[order], np.maximum.accumulate((start + length)[order])
                    apart = np.flatnonzero(np.concatenate([[True], begin[1:] > end[:-1]]))
                    runs = [[a, b] for a, b in zip(begin[apart].tolist(), end[np.concatenate([apart[1:] - 1, [len(end) - 1]])].tolist())]
                if whole_characters:
                    runs = widened(text, runs)
                edges = [0, *(x for run in runs for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "length": b - a} for a, b in runs])
            yield pa.RecordBatch.from_arrays([batch["row"], pc.binary_length(batch["bytes"]).cast(pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), pa.array(kept, pa.binary())], ["row", "n_bytes", "spans", "kept"])

    schema = StructType([rows.schema["row"], *StructType.fromDDL("n_bytes long, spans array<struct<start:bigint,length:bigint>>, kept binary")])
    return rows.join(spans.hint("shuffle_hash"), ["doc", "code"], "left").select("row", "bytes", "spans").mapInArrow(remove, schema)


def removed_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.length)
    return found.select("row.doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
