"""URL filtering by rules on hosts and paths, looked up in a sorted array of digests.

Rules are written once as files that tasks map into memory: their 64-bit digests
in rising order and, in the same order, their texts.  A URL is looked up under
every part of its host that a rule can name, and only where the rules know that
host also under the beginnings of its path.  Lookups are binary searches over all
URLs of a batch at once; a digest that is found counts only if the stored text is
the same.  A task holds one batch of URLs; the rules stay on disk however many
there are.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar.llm.tables import shared_folder
from chronostar.llm.warc import opened

ALLOW, BLOCK = "allow", "block"
# First character of a stored text: a rule that allows or blocks, or a host that rules name.
MARKS = {ALLOW: "+", BLOCK: "-"}
HOST = "."
# Between host and path of a stored rule; hosts and paths that hold it are never confused.
BETWEEN = "\t"
# Seed of Spark's xxhash64.
SEED = 42
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Which parts of the crawl to keep: English pages of one site, no Spanish or French ones of another domain.
CRAWL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, ASCII letters
    in lower case; empty without ``://`` and for null."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), LETTERS, LETTERS.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


@dataclass(frozen=True)
class RuleFiles:
    """Where the rules lie, and how long their hosts and paths are."""

    files: tuple[str, ...]
    path_lengths: tuple[int, ...]
    longest_host: int


def write_rules(rules: DataFrame) -> RuleFiles:
    """Write ``rules`` (``host``, ``path``, ``verdict``) to the shared folder.

    A rule is for its host and all subdomains, and for paths that start with its
    own.  A rule given both ways blocks.  Null paths count as empty; rules without a
    host or with another verdict than allow or block are left out.
    """
    usable = rules.where(F.col("host").isNotNull() & F.col("verdict").isin(*MARKS))
    once = usable.groupBy(F.translate("host", LETTERS, LETTERS.lower()).alias("host"), F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict"))
    mark = F.when(F.col("verdict") == BLOCK, MARKS[BLOCK]).otherwise(MARKS[ALLOW])
    texts = once.select(mark.alias("mark"), F.concat("host", F.lit(BETWEEN), "path").alias("text"), F.length("host").alias("host_length"), F.length("path").alias("path_length"))
    hosts = once.select("host").distinct().select(F.lit(HOST), "host", F.length("host"), F.lit(None).cast("int"))
    entries = texts.union(hosts).withColumn("digest", F.xxhash64("text"))
    folder = shared_folder(rules.sparkSession, "url-rules")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each attempt writes files of its own; only those of the one that ends are named.
        files, written, lengths, longest = None, 0, set(), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if files is None:
                system, place = opened(f"{folder}/{uuid.uuid4().hex}")
                system.create_dir(os.path.dirname(place), recursive=True)
                files = [system.open_output_stream(f"{place}.{kind}") for kind in ("digests", "ends", "texts")]
            stored = pc.binary_join_element_wise(batch["mark"], batch["text"], "").cast(pa.binary())
            ends = written + np.cumsum(pc.binary_length(stored).to_numpy(), dtype=np.int64)
            written = int(ends[-1])
            for file, data in zip(files, (batch["digest"].to_numpy().tobytes(), ends.tobytes(), b"".join(stored.to_pylist()))):
                file.write(data)
            lengths.update(pc.unique(batch["path_length"].drop_null()).to_pylist())
            longest = max(longest, pc.max(batch["host_length"]).as_py())
        if files is not None:
            for file in files:
                file.close()
            yield pa.RecordBatch.from_pydict({"file": [os.path.basename(place)], "lengths": pa.array([sorted(lengths)], pa.list_(pa.int32())), "longest": pa.array([longest], pa.int32())})

    ordered = entries.repartitionByRange("digest").sortWithinPartitions("digest")
    found = ordered.mapInArrow(write, "file string, lengths array<int>, longest int").collect()
    if opened(folder)[0].type_name != "local":
        # A remote folder can't be mapped into memory: every executor takes a copy.
        for row in found:
            for kind in ("digests", "ends", "texts"):
                rules.sparkSession.sparkContext.addFile(f"{folder}/{row.file}.{kind}")
    return RuleFiles(tuple(f"{folder}/{row.file}" for row in found), tuple(sorted({n for row in found for n in row.lengths})), max((row.longest for row in found), default=0))


class Lookup:
    """The rule files mapped into a task's memory."""

    def __init__(self, rules: RuleFiles):
        self.parts = []
        for file in rules.files:
            system, place = opened(file)
            if system.type_name != "local":
                place = f"{SparkFiles.getRootDirectory()}/{os.path.basename(file)}"
            self.parts.append(tuple(np.memmap(f"{place}.{kind}", of, "r") for kind, of in (("digests", np.int64), ("ends", np.int64), ("texts", np.uint8))))

    def marks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The mark stored with each text (empty if it isn't stored) and the texts."""
        coded = texts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        keys = [text.encode() for text in distinct]
        digests = np.array([xxhash.xxh64_intdigest(key, SEED) for key in keys], np.uint64).view(np.int64)
        found = np.full(len(keys), "", "U1")
        for stored, ends, letters in self.parts:
            first, last = np.searchsorted(stored, digests), np.searchsorted(stored, digests, "right")
            for i in np.flatnonzero(last > first):
                for at in range(first[i], last[i]):
                    entry = letters[ends[at - 1] if at else 0 : ends[at]].tobytes()
                    if entry[1:] == keys[i]:
                        found[i] = chr(entry[0])
        codes = coded.indices.to_numpy()
        return found[codes], np.array(distinct, object)[codes]


def judged(lookup: Lookup, rules: RuleFiles, hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The longest rule for each host and path, as text and mark; None and empty without one."""
    rule, mark, size = np.full(len(hosts), None, object), np.full(len(hosts), "", "U1"), np.full(len(hosts), -1)
    # One character more than the longest host in a rule: what is cut off can't be part of a match.
    tails = pc.utf8_slice_codeunits(hosts, -rules.longest_host - 1)
    rows, lengths = np.arange(len(hosts)), pc.utf8_length(paths).to_numpy()
    while len(rows):
        known = np.flatnonzero(lookup.marks(tails)[0] == HOST)
        for length in rules.path_lengths:
            able = known[lengths[rows[known]] >= length]
            if len(able):
                tail = tails.take(pa.array(able))
                start = pc.utf8_slice_codeunits(paths.take(pa.array(rows[able])), 0, length)
                marks, texts = lookup.marks(pc.binary_join_element_wise(tail, start, pa.scalar(BETWEEN, tail.type)))
                total = pc.utf8_length(tail).to_numpy() + length
                # Of equally long rules the one with the longer host, met first, stays.
                better = (marks != "") & (total > size[rows[able]])
                at = rows[able[better]]
                rule[at], mark[at], size[at] = texts[better], marks[better], total[better]
        below = np.flatnonzero(pc.match_substring(tails, ".").to_numpy(zero_copy_only=False))
        tails, rows = pc.replace_substring_regex(tails.take(pa.array(below)), r"^[^.]*\.", ""), rows[below]
    return rule, mark


def judge_urls(pages: DataFrame, rules: RuleFiles, otherwise: str = ALLOW, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per row of ``pages``: its id, the URL's ``host`` and ``path``, the
    longest ``rule`` that fits (null if none does) and the ``verdict``, the rule's or
    else ``otherwise``.

    Null URLs and those without ``://`` have an empty host and path.  Rows that repeat
    are judged each; without rules all get ``otherwise``.  Other columns are not read.
    """
    kind = pages.schema[id_column].dataType.simpleString()
    url = F.col(url_column)
    parts = pages.select(F.col(id_column).alias("id"), F.coalesce(url_host(url), F.lit("")).alias("host"), F.coalesce(url_path(url), F.lit("")).alias("path"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(rules)
        for batch in batches:
            rule, mark = judged(lookup, rules, batch["host"].cast(pa.large_string()), batch["path"].cast(pa.large_string()))
            verdict = np.where(mark == MARKS[ALLOW], ALLOW, np.where(mark == MARKS[BLOCK], BLOCK, otherwise))
            written = pa.array([None if r is None else r.replace(BETWEEN, "", 1) for r in rule], pa.string())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["host"], batch["path"], written, pa.array(verdict.tolist(), pa.string())], ["id", "host", "path", "rule", "verdict"])

    return parts.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_column)


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every crawled page's URL judged by the rules of the crawl."""
    rules = write_rules(spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string"))
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), rules)
