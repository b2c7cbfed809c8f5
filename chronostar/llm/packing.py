"""Packing of tokenized documents into training sequences along a space-filling curve.

A document is a point in few dimensions: the mean of pseudo-random vectors of
its words.  Sorting the points by their place on a Hilbert curve puts documents
that share words next to each other, and sequences are filled along the curve,
cutting a document where a sequence is full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar.llm.tables import Words, filled, stored, text_slices, white_space_words

DIMENSIONS = 4
BITS = 8
END_ID = 2
# Stands between words that are encoded together; its id marks where each ends.
MARK = "<|endoftext|>"
# Words whose ids a worker remembers; most words of a text have occurred before.
REMEMBERED = 1 << 20


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows) below ``2**bits``."""
    x = points.astype(np.int64).copy()
    n = x.shape[1]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(n):
            inside = (x[:, i] & bit) > 0
            swap = np.where(inside, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(inside, low, swap)
            x[:, i] ^= swap
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[:, -1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[:, i] >> level & 1)
    return key


def word_vectors(words: pa.Array) -> np.ndarray:
    """A fixed pseudo-random vector of +1 and -1 for each word."""
    data = words.cast(pa.large_binary())
    sizes = pc.binary_length(data).to_numpy(zero_copy_only=False)
    raw = np.frombuffer(b"".join(data.to_pylist()), np.uint8).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    place = (np.arange(len(raw)) - np.repeat(starts, sizes)).astype(np.uint64)
    mixed = (raw + np.uint64(1)) * (place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xBF58476D1CE4E5B9))
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed ^ mixed >> np.uint64(31), dtype=np.uint64)])
    code = (total[starts + sizes] - total[starts]) * np.uint64(0x94D049BB133111EB)
    code ^= code >> np.uint64(29)
    return np.stack([(code >> np.uint64(7 * i + 3) & np.uint64(1)).astype(np.float32) * 2 - 1 for i in range(DIMENSIONS)], axis=1)


def curve_keys(words: Words) -> np.ndarray:
    vectors = np.concatenate([word_vectors(words.distinct), np.ones((len(words.distinct), 1), np.float32)], axis=1)
    sums = words.sums(vectors)
    mean = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
    return hilbert_key(np.clip((np.tanh(2 * mean) + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1))


class WordTokens:
    """Ids of single words by a tokenizer that never joins characters across white space."""

    def __init__(self, tokenizer_json: str, kind: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.mark = self.tokenizer.token_to_id(MARK)
        # Whether case and a mark after a word make no difference to this tokenizer.
        small, large, comma, stop = (x.ids for x in self.tokenizer.encode_batch_fast(["word", "WoRd", "WORD,", "word."], add_special_tokens=False))
        ends = [self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in ",."]
        self.alike = small == large and [comma, stop] == [small + end for end in ends]
        self.kind = kind
        self.known, self.coded = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def many(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word; words are encoded 500 at a time, with marks between."""
        groups = [words[i : i + 500] for i in range(0, len(words), 500)]
        out: list[np.ndarray] = []
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast([MARK.join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(coded.ids, np.int64)
            cuts = np.flatnonzero(ids == self.mark)
            if self.mark is not None and len(cuts) == len(group) - 1:
                edges = [0, *(cuts + 1).tolist(), len(ids) + 1]
                out += [ids[a : b - 1] for a, b in zip(edges, edges[1:])]
            else:
                out += [np.array(x.ids, np.int64) for x in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
        return out

    def remembered(self, words: pa.Array) -> pa.Array:
        """Ids of different words as bytes; only words not seen before are encoded."""
        at = pc.index_in(words, self.known)
        new = words.filter(at.is_null())
        coded = pa.array([x.astype(self.kind).tobytes() for x in self.many(new.to_pylist())], pa.large_binary())
        places = at.fill_null(0).to_numpy().astype(np.int64)
        places[at.is_null().to_numpy(zero_copy_only=False)] = np.arange(len(new)) + len(self.known)
        every = pa.concat_arrays([self.coded, coded])
        out = every.take(pa.array(places))
        if len(every) <= REMEMBERED:
            self.known, self.coded = pa.concat_arrays([self.known, new]), every
        else:
            self.known, self.coded = words, out
        return out

    def blobs(self, words: pa.Array) -> pa.Array:
        """Ids of each word as bytes.  Words that differ in the case of ASCII letters
        or in a comma or full stop after a letter share the work.  A capital dotted I is
        no such letter: small, it ends in a dot of its own that takes the mark with it."""
        if not self.alike:
            return self.remembered(words)
        special = pc.match_substring(words, "<|")
        plain = pc.if_else(special, words, pc.ascii_lower(words))
        tails = []
        for tail in (",", "."):
            cut = pc.and_(pc.invert(special), pc.match_substring_regex(plain, rf"[^\PL\x{{130}}][{tail}]$"))
            tails.append(cut)
        stems = pc.if_else(pc.or_(*tails), pc.utf8_slice_codeunits(plain, 0, -1), plain).dictionary_encode()
        marks = self.remembered(pa.array([",", "."], pa.large_string()))
        ends = [pc.if_else(cut, mark, pa.scalar(b"", pa.large_binary())) for cut, mark in zip(tails, marks)]
        return pc.binary_join_element_wise(self.remembered(stems.dictionary).take(stems.indices), *ends, pa.scalar(b"", pa.large_binary()))


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str, kind: str) -> WordTokens:
    """The tokenizer that a worker keeps from one task to the next."""
    return WordTokens(tokenizer_json, kind)


def tokenize(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``place`` (on the curve) and ``ids`` (little-endian, 16 or
    32 bits by the vocabulary's size) of every row, with ``END_ID`` at the end.

    A null text counts as empty and has the end id only.
    """
    width = id_width(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_json, width)
        end = pa.scalar(np.array([END_ID], width).tobytes(), pa.large_binary())
        for batch in text_slices(batches, "text"):
            words = white_space_words(filled(batch["text"]))
            ids = pc.binary_join_element_wise(words.per_text(tokens.blobs(words.distinct)), end, pa.scalar(b"", pa.large_binary()))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(curve_keys(words)), ids.cast(pa.binary())], ["doc_id", "place", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(encode, f"doc_id {kind}, place long, ids binary")


def id_width(tokenizer_json: str) -> str:
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"


def pack(docs: DataFrame, tokenizer_json: str, sequence_tokens: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fill sequences of ``sequence_tokens`` ids with the documents along the curve.

    One row per piece of a document: ``doc_id``, ``start`` (its document's ids
    before it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Every id of every row lies
    in exactly one piece.  Only the last sequence of each partition can be
    short.  Null texts count as empty; repeated rows are packed as often as
    they occur; rows at one place of the curve are spread by their id.
    """
    spark = docs.sparkSession
    width = id_width(tokenizer_json)
    tokens = stored(tokenize(docs, tokenizer_json, id_column, text_column), "tokens")
    along = tokens.withColumn("spread", F.xxhash64("doc_id"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = along.repartitionByRange(parts, "place", "spread").sortWithinPartitions("place", "spread").select("doc_id", "ids", F.spark_partition_id().alias("part"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, offset = -1, sequence_tokens
        for batch in text_slices(batches, "ids"):
            rows: dict[str, list] = {name: [] for name in ("of", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
            for of, (raw, part) in enumerate(zip(batch["ids"].to_pylist(), batch["part"].to_pylist())):
                ids, start = np.frombuffer(raw, width).astype("<u4"), 0
                while start < len(ids):
                    if offset == sequence_tokens:
                        sequence, offset = (part << 40 if sequence < 0 else sequence + 1), 0
                    length = min(sequence_tokens - offset, len(ids) - start)
                    for name, value in zip(rows, (of, start, length, ids[start : start + length].tobytes(), len(ids), sequence, offset)):
                        rows[name].append(value)
                    start, offset = start + length, offset + length
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows.pop("of"), pa.int64())), *(pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in rows.items())], ["doc_id", *rows])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(fill, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The 49k word tokenizer in the folder ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a
    checksum of its ids in their place."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack(docs, default_tokenizer()).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
