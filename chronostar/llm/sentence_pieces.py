"""SentencePiece BPE encoding by a table of prefixes, and decoding.

In byte-pair encoding every prefix of a string ends in one certain token, and a
row of tokens is the encoding exactly when each neighbouring pair is.  So one
pass over the vocabulary matches that end at each position, with a test of
whether a match can follow the last token before it, fills a table from which
the ids are read backwards.  No merge queue is run.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar.llm.tables import Words, filled, text_slices

SPACE = "\u2581"
NEVER = 1 << 40
LOWEST = (1 << 16) - 1
# Letters and other characters alternate; where no piece holds both, they are encoded apart.
PARTS = re.compile(f"^{SPACE}*[^\\W\\d_²³¹]+|[^\\W\\d_²³¹]+|[\\W\\d_²³¹]+")
# Parts of words whose ids a worker remembers between batches.
KNOWN_PARTS = 600_000


class PieceTable:
    """The vocabulary of a SentencePiece BPE model with byte fallback.

    ``ranks`` orders merges (lowest first), ``halves`` holds for each piece the
    two pieces it is last merged from, ``made`` when that happens.
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        size = sp.get_piece_size()
        self.texts = [sp.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(self.texts[i][3:5], 16): i for i in range(size) if sp.is_byte(i)}
        self.hidden = {i for i in range(size) if sp.is_control(i)}
        self.unknown = sp.unk_id()
        own = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        self.ids = {self.texts[i]: i for i in own}
        self.ranks = {i: 0 if len(self.texts[i]) == 1 else min(int(-sp.get_score(i)) + 1, LOWEST) for i in own}
        self.made = {i: 0 for i in own if len(self.texts[i]) == 1}
        self.halves: dict[int, tuple[int, int]] = {}
        for i in sorted(own, key=lambda i: len(self.texts[i])):
            text = self.texts[i]
            for cut in range(1, len(text)):
                left, right = self.ids.get(text[:cut]), self.ids.get(text[cut:])
                if left in self.made and right in self.made and self.can_follow(left, right, i):
                    self.halves[i] = left, right
                    self.made[i] = self.moment(left, right, i)
                    break
        apart = all(len(PARTS.findall(text)) == 1 for text in self.ids)
        self.parts = PARTS.findall if apart else lambda word: [word]
        self.automaton: ahocorasick.Automaton | None = None
        self.follows: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def moment(self, left: int, right: int, whole: int) -> int:
        """When the merge of two pieces happens: at its rank, or as soon as both
        exist if that is later; the rank decides between merges of one moment."""
        return max(self.ranks[whole], self.made[left] >> 16, self.made[right] >> 16) << 16 | self.ranks[whole]

    def can_follow(self, left: int, right: int, target: int = -1) -> bool:
        """Whether merging the text of both pieces leaves exactly these two.

        Goes back through the merges that made them, latest first, and looks
        for a merge across their border that would have come earlier.
        ``target``, the piece made of both, does not count.
        """
        made, halves, ids, texts = self.made, self.halves, self.ids, self.texts
        left_until = right_until = NEVER
        while True:
            across = ids.get(texts[left] + texts[right])
            if across is not None and across != target:
                moment = self.moment(left, right, across)
                if moment < left_until and moment <= right_until:
                    return False
            if left in halves and (right not in halves or made[left] > made[right]):
                left_until, left = made[left], halves[left][1]
            elif right in halves:
                right_until, right = made[right], halves[right][0]
            else:
                return True

    def matcher(self) -> ahocorasick.Automaton:
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for text, i in self.ids.items():
                self.automaton.add_word(text, (len(text), i))
            self.automaton.make_automaton()
        return self.automaton

    def encode(self, text: str) -> list[int]:
        """Ids of a text in which spaces are already written as ``SPACE``."""
        follows, last = self.follows, [-1] * (len(text) + 1)
        for at, (size, piece) in self.matcher().iter(text):
            at += 1
            if last[at] >= 0:
                continue
            before = last[at - size]
            if at > size and before >= 0:
                pair = before << 32 | piece
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self.can_follow(before, piece)
                if not fits:
                    continue
            elif at > size and text[at - size - 1] in self.ids:
                continue
            last[at] = piece
        out, at = [], len(text)
        while at:
            piece = last[at]
            if piece >= 0:
                out.append(piece)
                at -= len(self.texts[piece])
            else:
                at -= 1
                out += [self.byte_ids[b] for b in reversed(text[at].encode())]
        return out[::-1]

    def word_ids(self, word: str) -> bytes:
        """Ids of a word as little-endian 32-bit integers."""
        return b"".join([self.part_ids(part) for part in self.parts(word)])

    def part_ids(self, part: str) -> bytes:
        found = self.known.get(part)
        if found is None:
            if len(self.known) >= KNOWN_PARTS:
                self.known.clear()
            found = self.known[part] = np.array(self.encode(part), "<u4").tobytes()
        return found

    def __getstate__(self):
        return self.__dict__ | {"automaton": None, "follows": {}, "known": {}}


def spaced_words(texts: pa.Array) -> Words:
    """Words without the space before each; a further leading space stays as ``SPACE``.

    No piece holds a space after another character, so words are encoded alone.
    """
    odd = pc.or_(pc.match_substring_regex(texts, f"^ |  |{SPACE}"), pc.equal(texts, ""))
    lists = pc.split_pattern(texts, " ")
    if pc.any(odd).as_py():
        runs = [[run[1:] for run in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))] if text else [] for text in texts.filter(odd).to_pylist()]
        places = np.where(odd.to_numpy(zero_copy_only=False), len(texts) + np.cumsum(odd.to_numpy(zero_copy_only=False)) - 1, np.arange(len(texts)))
        lists = pa.concat_arrays([lists, pa.array(runs, lists.type)]).take(pa.array(places))
    return Words(lists)


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``ids``, the SentencePiece ids of
    the whole text as little-endian 32-bit integers, with begin and end ids.

    A null text counts as empty: it has the begin and end ids only.  Repeated
    rows stay repeated; other columns are not returned.
    """
    table = PieceTable(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = [pa.scalar(np.array([i], "<u4").tobytes(), pa.large_binary()) for i in (table.begin, table.end)]
        for batch in text_slices(batches, "text"):
            words = spaced_words(filled(batch["text"]))
            ids = pa.array([table.word_ids(SPACE + word) for word in words.distinct.to_pylist()], pa.large_binary())
            whole = pc.binary_join_element_wise(around[0], words.per_text(ids), around[1], pa.scalar(b"", pa.large_binary()))
            yield pa.RecordBatch.from_arrays([batch["id"], whole.cast(pa.binary())], ["id", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(encode, f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def decode_texts(encoded: DataFrame, model: bytes, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """One row per row of ``encoded``: its id and ``text``, the decoded ids.

    Begin and end ids give no text, the space put before a text is taken off,
    and bytes that are no UTF-8 become U+FFFD.  Null ids give a null text.
    """
    table = PieceTable(model)
    texts = [b"" if i in table.hidden else " \u2047 ".encode() if i == table.unknown else text.replace(SPACE, " ").encode() for i, text in enumerate(table.texts)]
    for byte, i in table.byte_ids.items():
        texts[i] = bytes([byte])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(texts, pa.large_binary())
        for batch in text_slices(batches, "ids"):
            column = batch["ids"].cast(pa.large_binary())
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy() // 4
            ids = np.frombuffer(b"".join(x for x in column.to_pylist() if x), "<u4")
            lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)])), pieces.take(pa.array(ids)))
            whole = pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))
            whole = pc.if_else(pc.is_null(column), pa.scalar(None, pa.large_binary()), pc.if_else(pc.starts_with(whole, b" "), pc.binary_slice(whole, 1, 1 << 30), whole))
            try:
                text = whole.cast(pa.string())
            except pa.ArrowInvalid:
                text = pa.array([None if x is None else x.decode(errors="replace") for x in whole.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["id"], text], ["id", "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    narrow = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return narrow.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_column)


def encoding_digests(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every
    document, to compare encodings between releases of a corpus.

    ``model_path`` defaults to the 32k model in the folder ``TOKENIZER_DIR``.
    """
    model = Path(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    encoded = encode_texts(docs, model)
    decoded = decode_texts(encoded.withColumn("key", F.struct("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"))), model, "key")
    return decoded.select("key.*", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
