"""Language identification with a small bidirectional gated recurrent network.

The network reads the bytes of one word forwards and backwards and gives every
byte a probability for each language; a document's probabilities are the mean
over all its bytes, numbers left out.  A word's bytes are labelled alike wherever it stands, so
each distinct word of a batch is run once and weighted by its occurrences.
Weights are found by backpropagation through time on a bounded sample.

The network also learns made-up words that are in no language, so that texts in
languages it never saw, codes and symbols get low probabilities for all it knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar.llm.tables import filled, text_slices, white_space_words

# Longer words are read in runs of this many bytes.
WORD_BYTES = 24
UNDETERMINED = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Direction:
    """Gated recurrent units reading in one direction.

    ``byte`` holds each byte's input to the update gate, reset gate and
    candidate (a one-hot input times its weights, with the biases).
    """

    byte: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator, units: int) -> Direction:
        near = lambda *shape: rng.normal(0, units**-0.5, shape).astype(np.float32)
        return cls(near(256, 3 * units), near(units, 2 * units), near(units, units))

    def run(self, words: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte (length, words, units), and what training needs."""
        n = self.candidate.shape[0]
        state, states, trace = np.zeros((words.shape[0], n), np.float32), [], []
        for column in words.T:
            given = self.byte[column]
            gates = sigmoid(given[:, : 2 * n] + state @ self.gates)
            update, reset = gates[:, :n], gates[:, n:]
            fresh = np.tanh(given[:, 2 * n :] + (reset * state) @ self.candidate)
            trace.append((column, state, update, reset, fresh))
            state = state + update * (fresh - state)
            states.append(state)
        return np.stack(states), trace

    def gradients(self, trace: list, wanted: np.ndarray) -> Direction:
        """Backpropagation through time; ``wanted``: gradients of the states."""
        n = self.candidate.shape[0]
        g = Direction(np.zeros_like(self.byte), np.zeros_like(self.gates), np.zeros_like(self.candidate))
        carried = np.zeros_like(wanted[0])
        for (column, before, update, reset, fresh), own in zip(reversed(trace), wanted[::-1]):
            carried = carried + own
            into_fresh = carried * update * (1 - fresh**2)
            into_kept = into_fresh @ self.candidate.T
            into_gates = np.concatenate([carried * (fresh - before) * update * (1 - update), into_kept * before * reset * (1 - reset)], axis=1)
            np.add.at(g.byte, column, np.concatenate([into_gates, into_fresh], axis=1))
            g.gates += before.T @ into_gates
            g.candidate += (reset * before).T @ into_fresh
            carried = carried * (1 - update) + into_kept * reset + into_gates @ self.gates.T
        return g


class ByteTagger:
    """Labels every byte of a word with the probabilities of each language and, last,
    of none of them."""

    def __init__(self, languages: list[str], units: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Direction.new(rng, units), Direction.new(rng, units)
        self.out = np.zeros((2 * units + 1, len(languages) + 1), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [x for d in (self.forward, self.backward) for x in (d.byte, d.gates, d.candidate)] + [self.out]

    def label(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Probabilities (length, words, languages and none) of words of equal length."""
        ahead, trace = self.forward.run(words)
        back, trace_back = self.backward.run(words[:, ::-1])
        states = np.concatenate([ahead, back[::-1], np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
        scores = states @ self.out
        odds = np.exp(scores - scores.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True), states, (trace, trace_back)

    def gradients(self, words: np.ndarray, languages: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, in the order of ``parameters``."""
        odds, states, (trace, trace_back) = self.label(words)
        odds[:, np.arange(len(words)), languages] -= 1
        wrong = odds / np.float32(words.size)
        into = wrong @ self.out.T
        n = self.forward.candidate.shape[0]
        a = self.forward.gradients(trace, into[:, :, :n])
        b = self.backward.gradients(trace_back, into[::-1, :, n : 2 * n])
        return [a.byte, a.gates, a.candidate, b.byte, b.gates, b.candidate, np.einsum("twu,twl->ul", states, wrong)]

    def fit(self, words: list[bytes], languages: np.ndarray, steps: int = 1500, batch: int = 256, rate: float = 0.01, seed: int = 7) -> None:
        """Adam steps on batches of words of one length, drawn by their number."""
        rng = np.random.default_rng(seed)
        sizes = np.array([len(w) for w in words])
        places = {n: np.flatnonzero(sizes == n) for n in np.unique(sizes)}
        tables = {n: np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(-1, n) for n, at in places.items()}
        lengths = np.array(list(places))
        weights = np.array([len(places[n]) * n for n in lengths], float)
        mean = [np.zeros_like(p) for p in self.parameters()]
        square = [np.zeros_like(p) for p in self.parameters()]
        for step in range(1, steps + 1):
            n = rng.choice(lengths, p=weights / weights.sum())
            pick = rng.integers(len(places[n]), size=batch)
            pace = rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for p, g, m, s in zip(self.parameters(), self.gradients(tables[n][pick], languages[places[n][pick]]), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= (pace * m / (np.sqrt(s) + 1e-8)).astype(np.float32)

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """For each word the summed probabilities of its bytes, then its length."""
        out = np.zeros((len(words), len(self.languages) + 2), np.float32)
        runs = [(i, w[a : a + WORD_BYTES]) for i, w in enumerate(words) for a in range(0, len(w), WORD_BYTES)]
        if not runs:
            return out
        of = np.array([i for i, _ in runs])
        sizes = np.array([len(r) for _, r in runs])
        for n in np.unique(sizes):
            at = np.flatnonzero(sizes == n)
            for part in np.array_split(at, len(at) // 8192 + 1):
                table = np.frombuffer(b"".join(runs[i][1] for i in part), np.uint8).reshape(-1, n)
                np.add.at(out, of[part], np.column_stack([self.label(table)[0].sum(axis=0), np.full(len(part), n)]))
        return out


def labelled_sample(docs: DataFrame, documents: int, id_column: str, text_column: str, language_column: str) -> DataFrame:
    """``language``, ``text`` and ``code`` of about so many documents of each language,
    or of all that it has: the first by a hash of id and text."""
    labelled = docs.select(F.col(language_column).alias("language"), F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("code")).where("text is not null and language is not null")
    counts = labelled.groupBy("language").agg(F.approx_count_distinct("code").alias("n"))
    chosen = F.pmod("code", F.greatest("n", F.lit(1))) < documents
    return labelled.join(F.broadcast(counts), "language").where(chosen).drop("n").dropDuplicates(["code"])


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", sample_documents: int = 500, sample_words: int = 40) -> ByteTagger | None:
    """Fit a tagger on about ``sample_documents`` labelled documents of each language
    and at most ``sample_words`` words of each, chosen by hashes from the whole text.

    Every language counts alike, however many documents it has.  Returns None
    when no document has both a text and a language.
    """
    sample = labelled_sample(docs, sample_documents, id_column, text_column, language_column)
    words = F.filter(F.split("text", r"\s+"), lambda w: w.rlike(r"\p{L}"))
    dealt = F.array_sort(F.transform(words, lambda w, i: F.struct(F.xxhash64("code", i).alias("order"), F.substring(w, 1, WORD_BYTES).alias("word"))))
    rows = [r for r in sample.select("language", F.slice(dealt, 1, sample_words)["word"].alias("words")).collect() if r.words]
    rows.sort(key=lambda r: (r.language, r.words))
    if not rows:
        return None
    languages = sorted({r.language for r in rows})
    rng = np.random.default_rng(7)
    by: dict[str, list[bytes]] = {x: [] for x in languages}
    for r in rows:
        by[r.language] += [w.encode()[:WORD_BYTES] for w in r.words]
    each = min(max(map(len, by.values())), 20_000)
    chosen = [[by[x][i] for i in rng.integers(len(by[x]), size=each)] for x in languages]
    # Words of no language: any bytes, and the bytes of real words in another order.
    real = [chosen[x][i] for i, x in enumerate(rng.integers(len(languages), size=each))]
    chosen.append([rng.bytes(len(w)) if i % 2 else rng.permutation(np.frombuffer(w, np.uint8)).tobytes() for i, w in enumerate(real)])
    tagger = ByteTagger(languages)
    tagger.fit([w for part in chosen for w in part], np.repeat(np.arange(len(chosen)), each))
    return tagger


def least_known_score(docs: DataFrame, tagger: ByteTagger, text_column: str = "text", language_column: str = "lang") -> float:
    """A score that clean texts of every learned language reach and others do not.

    It is a third of what 99 in 100 documents reach in the language that scores
    lowest, which leaves room for numbers, names and quotes.  Every labelled document
    counts; scores are compared by ten-thousandths, so that a language has few of them
    however many documents it has.
    """
    labelled = docs.select(F.struct(F.col(language_column).alias("language")).alias("of"), F.col(text_column).alias("text")).where("text is not null and of.language is not null")
    found = identify(labelled, tagger, "of").where("lang_pred = of.language")
    counts = found.groupBy("of.language", F.round("score", 4).alias("score")).agg(F.count("*").alias("n"))
    scores = counts.groupBy("language").agg(F.percentile("score", F.lit(0.01), F.col("n")).alias("score")).agg(F.min("score")).first()
    return (scores[0] or 0.0) / 3


def labelled_texts(texts: pa.Array, tagger: ByteTagger | None) -> tuple[pa.Array, pa.Array]:
    """Language and score of each text."""
    known = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if tagger is None:
        return pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))
    words = white_space_words(texts)
    # Numbers are in every language and do not count.
    number = pc.and_not(pc.match_substring_regex(words.distinct, r"\pN"), pc.match_substring_regex(words.distinct, r"\pL")).to_numpy(zero_copy_only=False)
    sums = words.sums(tagger.word_sums(words.distinct.cast(pa.large_binary()).to_pylist()) * ~number[:, None])
    odds = sums[:, :-2] / np.maximum(sums[:, -1:], 1)
    names = np.where(known, np.array(tagger.languages, object)[odds.argmax(axis=1)], UNDETERMINED)
    return pa.array(names, pa.string()), pa.array(np.where(known, np.clip(odds.max(axis=1), 0, 1), 0))


def identify(docs: DataFrame, tagger: ByteTagger | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` and ``score`` (0 to 1).

    ``lang_pred`` is the language with the highest mean probability over all
    bytes of the whole text but its numbers, and ``score`` that mean.  A text that is null or
    has no letter, and any text without a tagger, gets ``und`` and 0.  Other
    columns are neither read nor returned; repeated rows stay repeated.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["id"], *labelled_texts(filled(batch["text"]), tagger)], ["id", "lang_pred", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def with_language(docs: DataFrame, tagger: ByteTagger | None, least_score: float = 0.0, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose language can be told
    with at least ``least_score``; texts that ``identify`` calls ``und`` go."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            names, scores = labelled_texts(filled(batch[text_column]), tagger)
            yield batch.filter(pc.and_(pc.not_equal(names, UNDETERMINED), pc.greater_equal(scores, least_score)))

    return docs.mapInArrow(keep, docs.schema)


def held_out_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, by a tagger that never saw a quarter
    of them, so that its accuracy can be read from the rows marked ``held_out``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    tagger = train(docs.where(~held_out))
    return identify(docs, tagger).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
