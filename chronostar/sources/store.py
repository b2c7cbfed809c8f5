"""Parquet storage with all-or-nothing publication.

Plain Parquet folders have no transactions: overwriting a folder that the
same plan reads loses data, and a reader can see a half-written folder.  A
``SnapshotStore`` therefore never rewrites anything in place:

* every write goes to a fresh snapshot folder ``<root>/snapshots/<id>/<table>``;
* a snapshot becomes visible only when one row naming it is appended to the
  publication log ``<root>/_published``.  The log is itself a Parquet
  folder; each append is a single new file committed by Spark's output
  committer, so it appears whole or not at all;
* readers resolve the latest logged snapshot and read its tables.

Several tables written into one snapshot are published together by the
one log row.  A store has one writer at a time (one build, reload or stream
per warehouse); readers are unrestricted.  An interrupted run leaves an unpublished snapshot folder that
no reader ever resolves; the next run simply writes a new one.  Superseded
snapshots stay until an operator's retention job removes them.  Only when rows
have to be erased does the store remove snapshots itself, and only those that it
wrote in the same run; it lists the others.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType(), False),
        T.StructField("published_ns", T.LongType(), False),
        T.StructField("tables", T.ArrayType(T.StringType()), False),
    ]
)


def _read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet folder at ``path`` read with ``schema``, or ``None`` if it does not exist.

    With a declared schema a missing path fails while the relation is
    resolved, before any job runs, so probing costs a file listing only.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


class SnapshotStore:
    """A folder of tables published together as immutable snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: set[str] = set()

    # ------------------------------------------------------------ layout
    @property
    def log_path(self) -> str:
        return f"{self.root}/_published"

    def table_path(self, snapshot_id: str, table: str) -> str:
        return f"{self.root}/snapshots/{snapshot_id}/{table}"

    @staticmethod
    def new_snapshot_id() -> str:
        """Time-ordered, unique id of a snapshot being written."""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    # ------------------------------------------------------------ writes
    def write(self, snapshot_id: str, table: str, df: DataFrame, partition_by: tuple[str, ...] = (), **options: str) -> str:
        """Write ``df`` as ``table`` of an unpublished snapshot; fails if it exists."""
        path = self.table_path(snapshot_id, table)
        self.written.add(snapshot_id)
        writer = df.write.mode("errorifexists")
        for key, value in options.items():
            writer = writer.option(key, value)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, snapshot_id: str, tables: list[str]) -> None:
        """Make a snapshot the current one by appending one row to the log."""
        row = [(snapshot_id, time.time_ns(), list(tables))]
        self.spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def erase_superseded(self) -> list[str]:
        """Remove the snapshots that the current one no longer needs, as far as this
        object wrote them; returns the folders of all others, for an operator to remove.

        Whoever still reads a removed snapshot gets an error.
        """
        current = self.latest()
        if current is None:
            return []
        needed = {current["snapshot_id"], *(e.rsplit("@", 1)[1] for e in current["tables"] if "@" in e)}
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/snapshots")
        system = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        left = []
        for status in system.listStatus(folder):
            snapshot_id = status.getPath().getName()
            if snapshot_id in self.written and snapshot_id not in needed:
                system.delete(status.getPath(), True)
            elif snapshot_id not in needed:
                left.append(f"{self.root}/snapshots/{snapshot_id}")
        return sorted(left)

    # ------------------------------------------------------------- reads
    def log(self) -> DataFrame | None:
        return _read_if_present(self.spark, self.log_path, _LOG_SCHEMA)

    def latest(self) -> Row | None:
        """The log row of the latest publication: ``snapshot_id`` and ``tables``."""
        log = self.log()
        if log is None:
            return None
        latest = log.orderBy(F.desc("published_ns"), F.desc("snapshot_id")).limit(1).collect()
        return latest[0] if latest else None

    def current(self) -> str | None:
        """Id of the latest published snapshot, or ``None`` before the first publication."""
        row = self.latest()
        return row["snapshot_id"] if row else None

    def current_tables(self) -> list[str]:
        """Tables (and marks) published with the latest snapshot."""
        row = self.latest()
        return list(row["tables"]) if row else []

    def read(self, table: str, schema: T.StructType | None = None, snapshot_id: str | None = None) -> DataFrame | None:
        """The table of the given or current snapshot; ``None`` if never published."""
        sid = snapshot_id or self.current()
        if sid is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_path(sid, table))

    def count_rows(self, table: str, schema: T.StructType, where: str | None = None) -> DataFrame:
        """One row, ``n``: rows of the current table matching ``where``; 0 if never published."""
        df = self.read_or_empty(table, schema)
        if where:
            df = df.where(where)
        return df.agg(F.count(F.lit(1)).alias("n"))

    def read_or_empty(self, table: str, schema: T.StructType) -> DataFrame:
        df = self.read(table, schema)
        return df if df is not None else self.spark.createDataFrame([], schema)
