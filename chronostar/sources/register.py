"""Readers for the register sources, always with a declared schema.

Declaring the schema avoids a schema-inference pass over the files and makes a
drifting source fail loudly instead of silently changing types.  Column pruning
and filters still reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from chronostar import contract as C

STOCK = "etab_stock"
HISTORY = "etab_history"
RELOCATIONS = "relocation_updates"
UPDATES = "period_updates"
PROBES = "activity_probes"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_stock(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(C.STOCK_SCHEMA).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(C.HISTORY_SCHEMA).parquet(path)


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(C.UPDATES_SCHEMA).parquet(path)


def read_probes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(C.PROBES_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Register:
    """Lazy handles on the four register tables.

    By default the tables are ``<name>.parquet`` in ``source_dir``; any of
    them can be given its own path (a file, a folder or a glob), for example
    the national monthly files under their published names.
    """

    spark: SparkSession
    source_dir: str = ""
    paths: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_paths(cls, spark: SparkSession, stock: str, history: str, updates: str | None = None, probes: str | None = None) -> Register:
        given = {STOCK: stock, HISTORY: history, UPDATES: updates, PROBES: probes}
        return cls(spark, "", {k: v for k, v in given.items() if v})

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if not self.source_dir:
            raise ValueError(f"no path for table {name}")
        return table_path(self.source_dir, name)

    @property
    def stock(self) -> DataFrame:
        return read_stock(self.spark, self.path(STOCK))

    @property
    def history(self) -> DataFrame:
        return read_history(self.spark, self.path(HISTORY))

    @property
    def updates(self) -> DataFrame:
        return read_updates(self.spark, self.path(UPDATES))

    @property
    def updates_path(self) -> str:
        return self.path(UPDATES)

    @property
    def probes(self) -> DataFrame:
        return read_probes(self.spark, self.path(PROBES))
