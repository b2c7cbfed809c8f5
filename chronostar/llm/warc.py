"""Web archives (WARC) as a Spark data source, and their writing.

``spark.read.format("warc").load(folder)`` reads ``.warc`` and ``.warc.gz`` files.
Files are dealt to tasks by size.  Conditions on the record type and on other
header columns are checked as soon as a record's header is parsed; the block of
a record that fails them, and of every record when the option ``payload`` is
``false``, is skipped without being decoded.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from chronostar.llm.tables import shared_folder

SCHEMA = "record_id string, record_type string, target_uri string, date string, content_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
HEADERS = {
    "record_id": b"warc-record-id",
    "record_type": b"warc-type",
    "target_uri": b"warc-target-uri",
    "date": b"warc-date",
    "content_type": b"content-type",
    "refers_to": b"warc-refers-to",
    "payload_digest": b"warc-payload-digest",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES = 128 << 20
CHUNK = 1 << 20


def opened(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path in it, of a URI or a plain path."""
    return pafs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


class Stream:
    """Bytes of an archive, plain or of gzip members, with reading by line, by
    length and skipping."""

    def __init__(self, source: BinaryIO):
        self.source, self.held, self.at, self.inflate = source, b"", 0, None
        first = source.read(CHUNK)
        self.zipped = first[:2] == b"\x1f\x8b"
        self.raw = first

    def more(self) -> bool:
        raw = self.raw or self.source.read(CHUNK)
        self.raw = b""
        if self.zipped:
            found = b""
            while raw and not found:
                self.inflate = self.inflate or zlib.decompressobj(31)
                found = self.inflate.decompress(raw, 4 * CHUNK)
                raw = self.inflate.unconsumed_tail or self.inflate.unused_data
                if self.inflate.eof:
                    self.inflate = None
                raw = raw or (b"" if found else self.source.read(CHUNK))
            self.raw = raw
        else:
            found = raw
        self.held, self.at = self.held[self.at :] + found, 0
        return bool(found)

    def line(self) -> bytes:
        while (end := self.held.find(b"\n", self.at)) < 0:
            if not self.more():
                end = len(self.held) - 1
                break
        found, self.at = self.held[self.at : end + 1], end + 1
        return found

    def take(self, size: int, keep: bool = True) -> bytes:
        parts = []
        while size:
            if self.at == len(self.held) and not self.more():
                raise ValueError("the archive ends inside a record")
            part = self.held[self.at : self.at + size]
            self.at += len(part)
            size -= len(part)
            if keep:
                parts.append(part)
        return b"".join(parts)


def header_lines(lines: Iterator[bytes]) -> dict[bytes, bytes]:
    found: dict[bytes, bytes] = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.partition(b":")
        found[name.strip().lower()] = value.strip()
    return found


def hex_digest(value: str | None) -> str | None:
    """A digest such as ``sha1:`` with base 32 as bare lower-case hexadecimals."""
    if value is None:
        return None
    kind, _, digits = value.rpartition(":")
    if kind == "sha1" and len(digits) == 32:
        return base64.b32decode(digits.upper()).hex()
    return digits.lower()


def records(source: BinaryIO, wanted: dict[str, set], payload: bool) -> Iterator[tuple]:
    """Records whose header columns have a value in ``wanted``, as rows of ``SCHEMA``."""
    stream = Stream(source)
    while line := stream.line():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts at {line[:40]!r}")
        head = header_lines(iter(stream.line, b""))
        size = int(head[b"content-length"])
        row = {name: head[key].decode("utf-8", "replace") if key in head else None for name, key in HEADERS.items()}
        row["payload_digest"] = hex_digest(row["payload_digest"])
        if any(row[name] not in values for name, values in wanted.items()):
            stream.take(size, keep=False)
            continue
        of_http = (row["content_type"] or "").startswith("application/http")
        body, length = None, size
        if of_http:
            before = [b""]
            while before[-1].strip() or len(before) == 1:
                before.append(stream.line())
            read = sum(map(len, before))
            http = header_lines(iter(before[2:]))
            length = int(http.get(b"content-length", size - read))
            size -= read
        block = stream.take(size, keep=payload)
        if payload and row["record_type"] != "revisit":
            body, length = block, len(block)
        yield (*row.values(), length, body)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) else None
            if name in HEADERS and isinstance(f, (EqualTo, In)):
                values = set(f.value if isinstance(f, In) else [f.value])
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Files in groups of about ``PARTITION_BYTES``, the largest first."""
        system, path = opened(self.path)
        info = system.get_file_info(path)
        found = [info] if info.is_file else system.get_file_info(pafs.FileSelector(path, recursive=True))
        found = sorted((f for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz"))), key=lambda f: (-f.size, f.path))
        groups: list[list[str]] = []
        room = 0
        for f in found:
            if f.size > room:
                groups.append([])
                room = PARTITION_BYTES
            groups[-1].append(f.path)
            room -= f.size
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[tuple]:
        system, _ = opened(self.path)
        for path in partition.paths if partition else []:
            with system.open_input_stream(path, compression=None) as source:
                yield from records(source, self.wanted, self.payload)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives below ``path``; see the module for what is skipped.

    ``payload`` is null for revisits and when it is not asked for;
    ``payload_bytes`` is the full payload's length even then, where the archive
    gives it.  A folder without archives has no records.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def record_bytes(record_id: str, uri: str | None, digest: str, payload: bytes, size: int, refers_to: str | None) -> bytes:
    """One gzip member with a response, or with a revisit that leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (b"" if refers_to else payload)
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if uri is not None:
        lines.append("WARC-Target-URI: " + "".join(uri.splitlines()))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines += [f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + pack.flush()


def write_warc(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``payload``).

    Among rows with equal payloads of at least ``least_bytes``, that with the
    largest id is a response and the others are revisits that refer to it; of
    rows that repeat id and payload, all count as the largest.  Null payloads
    are empty.  Each task writes one file, under a name of its own until it is
    whole, so a task that runs twice leaves one archive.
    """
    rows = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    large = F.length("payload") >= least_bytes
    copies = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select(F.col("digest").alias("same"), "first")
    rows = rows.join(copies, (F.col("digest") == F.col("same")) & large, "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    ready = rows.select("page_id", "url", "digest", F.length("payload").cast("long").alias("size"), F.when(refers.isNull(), F.col("payload")).alias("payload"), refers.alias("refers"), F.spark_partition_id().alias("part"))
    system, folder = opened(path)
    system.create_dir(folder, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        system, folder = opened(path)
        out = name = draft = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name = f"{folder}/records-{row['part']:06d}.warc.gz"
                    draft = f"{name}.{TaskContext.get().taskAttemptId()}.draft"
                    out = system.open_output_stream(draft, compression=None)
                known = lambda i: None if i is None else f"urn:page:{i}"
                out.write(record_bytes(known(row["page_id"]) or "urn:page:", row["url"], row["digest"], row["payload"], row["size"], known(row["refers"])))
        if out is not None:
            out.close()
            system.move(draft, name)
            yield pa.RecordBatch.from_pydict({"file": [name]})

    ready.mapInArrow(write, "file string").agg(F.count("*")).collect()


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all crawled pages, storing equal ones once, and list each record as
    the archives give it back; digests of stored payloads are taken anew."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    folder = shared_folder(spark, "archive")
    write_warc(pages.select("page_id", "url", F.encode("html", "utf-8").alias("payload")), folder)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1)
    number = lambda column: F.when(page(column) != "", page(column).cast("long"))
    digest = F.when(F.col("payload").isNotNull(), F.sha1("payload")).otherwise(F.col("payload_digest"))
    return read_warc(spark, folder).select(number("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))
