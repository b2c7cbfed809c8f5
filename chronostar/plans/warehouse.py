"""The staged warehouse build: acquire, version, check, publish.

A warehouse lives under one root folder:

* ``<root>/staging`` - staged periods, Parquet partitioned by department
  prefix, published as snapshots;
* ``<root>/star`` - the fact and four dimensions, written into one snapshot
  and published together only after every quality rule counts zero; reloads and
  the update stream add batches of changed establishments to it;
* ``<root>/extract`` - filtered copies of the sources.

Each stage can run on its own and be re-run: nothing is rewritten in place,
so a stopped run leaves the last published tables readable and its partial
output unreachable.  Versions are written once into the snapshot being
built (a working table that also cuts the lineage) and the fact and
dimensions are derived from that copy instead of recomputing versioning
once per table.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronostar import contract as C
from chronostar.functions.naming import camel_case_columns
from chronostar.functions.scope import Scope, in_scope, parse_scope
from chronostar.operators.counts import side_by_side
from chronostar.operators.merge import insert_if_absent, likely_in, matching, not_in
from chronostar.plans import acquire as A
from chronostar.plans import checks as Q
from chronostar.plans import versioning as V
from chronostar.sources.store import SnapshotStore

STAGING = "staging"
RICH_VERSIONS = "_rich_versions"
QUARANTINE = "update_quarantine"
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("siret", T.StringType()),
        T.StructField("dateDebut", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)
DELIVERED = "delivered_periods"
CHANGES = "version_changes"
CHANGES_SCHEMA = T.StructType([*C.FACT_SCHEMA.fields[:2], T.StructField("change", T.StringType()), *C.FACT_SCHEMA.fields[2:]])
RELOADS = "reload_reports"
RELOADS_SCHEMA = "release string, delivered long, quarantined long, touched long, added long, removed long, changed long, fact_rows long, violations long"
ACTIVE_COUNTS = "active_by_department"
ACTIVE_COUNTS_SCHEMA = "code_departement string, nb_actifs long"
# What a reload stores of the establishments it touched: their ids and old versions.
REPLACED = "_replaced_sirets"
REPLACED_SCHEMA = "siret string"
BEFORE = "_replaced_versions"
# Reloads since the fact was written whole.  It is written anew after so many, or
# when they touched as many establishments as this share of its rows.
BATCH = "reload_batch"
MOST_BATCHES = 16
REWRITE_SHARE = 0.1
CURRENT_VIEW, ACTIVE_VIEW = "v_etablissement_courant", "v_etablissement_actif"
ROWS_MARK = "rows="
BATCH_MARK = "stream="
DEPT_MARK = "dept="
SCOPE_MARK = "scope="
# Folder name Spark gives the partition of NULL values.
HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"
DIM_TABLES = (C.DIM_DATE, C.DIM_COMMUNE, C.DIM_ACTIVITE, C.DIM_TRANCHE)

# Parquet writer settings of exported tables.
EXPORT_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "100000"}


def _dept_of_file(path: str) -> str | None:
    """Department of a staging file, from its ``dept=`` partition folder."""
    for part in path.split("/"):
        if part.startswith(C.STAGING_PARTITION + "="):
            value = unquote(part[len(C.STAGING_PARTITION) + 1:])
            return None if value == HIVE_NULL else value
    raise ValueError(f"not a staging partition file: {path}")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a table's columns to its contract schema, in order."""
    schema = C.STAR_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class BuildReport:
    """What a build or versioning run did."""

    snapshot_id: str
    published: bool
    gate: list[tuple[str, int, bool]]
    staged_rows: int = 0
    fact_rows: int = 0
    seconds: dict[str, float] = field(default_factory=dict)


class Warehouse:
    """Staging, star and extracts under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging = SnapshotStore(spark, f"{self.root}/staging")
        self.star = SnapshotStore(spark, f"{self.root}/star")
        self.extract = SnapshotStore(spark, f"{self.root}/extract")

    # ------------------------------------------------------------ staging
    # Staging is published as a map from department to the snapshot holding
    # that department's current rows, one "dept=<code>@<snapshot>" entry per
    # department in the log row (an empty code stands for NULL communes).
    # A scoped load writes only its own rows and re-points its departments;
    # the others keep pointing at the folders of earlier loads.

    def _staging_map(self) -> dict[str | None, str]:
        out: dict[str | None, str] = {}
        for entry in self.staging.current_tables():
            if entry.startswith(DEPT_MARK):
                code, sid = entry[len(DEPT_MARK):].split("@", 1)
                out[code or None] = sid
        return out

    def staged(self, scope: Scope = None) -> DataFrame:
        """Published staging rows of the scope's departments (all without a scope).

        Only the folders of the requested departments are listed and read.
        """
        codes = set(parse_scope(scope))
        mapping = {d: sid for d, sid in self._staging_map().items() if not codes or d in codes}
        by_snapshot: dict[str, list[str]] = {}
        for dept, sid in mapping.items():
            by_snapshot.setdefault(sid, []).append(dept)
        parts = []
        for sid, depts in sorted(by_snapshot.items()):
            base = self.staging.table_path(sid, STAGING)
            paths = [f"{base}/{C.STAGING_PARTITION}={d if d is not None else HIVE_NULL}" for d in sorted(depts, key=lambda x: x or "")]
            parts.append(self.spark.read.schema(C.STAGING_SCHEMA).option("basePath", base).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], C.STAGING_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def replace_staging_scope(self, new_rows: DataFrame, scope: Scope = None) -> str:
        """Replace the scope's staged rows by ``new_rows``; other departments stay.

        Without a scope every staged row is replaced.  Only the new rows are
        written; a scope department with no new rows ends empty because it
        is dropped from the published department map.
        """
        sid = self.staging.new_snapshot_id()
        return self._stage(sid, A.with_partition(new_rows).withColumn(C.STAGING_LOAD, F.lit(sid)), parse_scope(scope))

    def _stage(self, sid: str, rows: DataFrame, codes: tuple[str, ...]) -> str:
        rows = rows.select(*[f.name for f in C.STAGING_SCHEMA.fields])
        # Rebalancing on the department gives each task one department's rows,
        # so each partition folder gets few files; adaptive execution splits a
        # heavy department over several tasks and merges small ones, without
        # the extra pass over the join that range partitioning would sample.
        rows = rows.hint("rebalance", C.STAGING_PARTITION).sortWithinPartitions(C.STAGING_PARTITION, "siret", "dateDebut")
        path = self.staging.write(sid, STAGING, rows, partition_by=(C.STAGING_PARTITION,))
        written = self.spark.read.schema(C.STAGING_SCHEMA).parquet(path).inputFiles()
        new_depts = {_dept_of_file(f) for f in written}
        if codes:
            unknown = new_depts - set(codes)
            if unknown:
                raise ValueError(f"rows outside the scope {codes}: departments {sorted(map(str, unknown))}")
            mapping = {d: s for d, s in self._staging_map().items() if d not in codes}
        else:
            mapping = {}
        mapping.update({d: sid for d in new_depts})
        self.staging.publish(sid, [f"{DEPT_MARK}{d or ''}@{s}" for d, s in sorted(mapping.items(), key=lambda kv: kv[0] or "")])
        return sid

    def acquire(self, stock: DataFrame, history: DataFrame, scope: Scope = None) -> str:
        """Acquisition stage: stage publishable, in-scope periods, replacing that scope."""
        return self.replace_staging_scope(A.enrich_history(stock, history, scope), scope)

    # ---------------------------------------------------------------- star
    # A full build writes the fact whole.  A reload writes only the versions of the
    # establishments it touched and the list of these; readers take such a batch
    # instead of what was stored before.  The log row names every table that lies in
    # an earlier snapshot, as "<table>@<snapshot>", batches oldest first.

    def _places(self, table: str) -> list[str]:
        """Snapshots that hold parts of a table, oldest first."""
        return [e.rsplit("@", 1)[1] for e in self.star.current_tables() if e.startswith(f"{table}@")]

    def _marks(self, *names: str) -> list[str]:
        """Entries of the current log row that start with one of the names."""
        return [e for e in self.star.current_tables() if ("@" in e or "=" in e) and e.startswith(names)]

    def star_tables(self, snapshot_id: str | None = None) -> Q.StarTables | None:
        """The published star, or the tables of a snapshot that was written whole."""
        sid = snapshot_id or self.star.current()
        if sid is None:
            return None
        dimensions = [self.star.read(table, C.STAR_SCHEMAS[table], sid) for table in DIM_TABLES]
        return Q.StarTables(self.star.read(C.FACT, C.FACT_SCHEMA, sid) if snapshot_id else self.fact(), *dimensions)

    def scope(self) -> tuple[str, ...]:
        """Departments that the published star covers; empty when it covers all."""
        marks = [e[len(SCOPE_MARK):] for e in self.star.current_tables() if e.startswith(SCOPE_MARK)]
        return tuple(marks[0].split(",")) if marks else ()

    @staticmethod
    def _scope_entry(codes: tuple[str, ...]) -> list[str]:
        return [SCOPE_MARK + ",".join(codes)] if codes else []

    def fact(self, of: DataFrame | None = None) -> DataFrame | None:
        """The published fact, with the batches of all reloads since it was written whole.

        With establishments given (``of``), their versions and few others.
        """
        near = lambda df: df if of is None else likely_in(df, of, "siret")
        current = self.star.latest()
        if current is None:
            return None
        places = {name: [e.rsplit("@", 1)[1] for e in current["tables"] if e.startswith(f"{name}@")] for name in (C.FACT, BATCH)}
        whole = near(self.star.read(C.FACT, C.FACT_SCHEMA, (places[C.FACT] or [current["snapshot_id"]])[0]))
        if not places[BATCH]:
            return whole
        read = lambda table, schema: reduce(
            DataFrame.unionByName, [self.star.read(table, schema, sid).withColumn("batch", F.lit(i)) for i, sid in enumerate(places[BATCH])]
        )
        latest = read(REPLACED, REPLACED_SCHEMA).groupBy("siret").agg(F.max("batch").alias("batch"))
        versions = near(read(RICH_VERSIONS, C.FACT_SCHEMA)).join(latest, ["siret", "batch"], "left_semi")
        return whole.join(latest, "siret", "left_anti").unionByName(versions.drop("batch"))

    def register_views(self) -> None:
        """Offer the published star's current and active versions as temporary views."""
        fact = self.fact()
        fact.where("is_current").createOrReplaceTempView(CURRENT_VIEW)
        fact.where("is_current AND etat = 'A'").createOrReplaceTempView(ACTIVE_VIEW)

    def _write_star(self, sid: str, tables: dict[str, DataFrame], incremental: bool = False) -> None:
        """Write star tables; they are independent jobs, so they run concurrently.

        A full build's fact comes straight from the materialised versions, so
        it is range-partitioned on siret (files hold siret ranges and row-group
        statistics can skip).  An incremental fact is a merge of the stored
        fact with new versions; range partitioning would evaluate that merge
        a second time to sample it, so it is only rebalanced on siret.
        """
        jobs = [(name, conform(df, name)) for name, df in tables.items() if name != C.FACT]
        if C.FACT in tables:
            fact = conform(tables[C.FACT], C.FACT)
            fact = fact.hint("rebalance", "siret") if incremental else fact.repartitionByRange("siret")
            jobs.insert(0, (C.FACT, fact.sortWithinPartitions("siret", "valid_from")))
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            for done in [pool.submit(self.star.write, sid, name, df) for name, df in jobs]:
                done.result()

    # Delivered and rejected rows are kept for as long as the star they went into.

    def _kept_rows(self, table: str, schema: T.StructType) -> DataFrame:
        paths = [self.star.table_path(sid, table) for sid in self._places(table)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _check(self, star: Q.StarTables) -> list[tuple[str, int, bool]]:
        return [(r["rule"], r["violations"], r["passed"]) for r in Q.quality_gate(star).collect()]

    def _publish_if_sound(self, sid: str, gate: list[tuple[str, int, bool]], marks: list[str]) -> bool:
        ok = all(passed for _, _, passed in gate)
        if ok:
            self.star.publish(sid, [*C.STAR_TABLES, *marks])
        return ok

    def _versions_into(self, sid: str, staged: DataFrame, run_date: date) -> DataFrame:
        """Version staged rows once into the snapshot's working table and read them back."""
        rich = V.rich_versions_from_staging(staged, run_date)
        self.star.write(sid, RICH_VERSIONS, rich)
        return self.star.read(RICH_VERSIONS, snapshot_id=sid)

    def build(self, stock: DataFrame, history: DataFrame, scope: Scope = None, run_date: date = C.RELEASE_DATE) -> BuildReport:
        """Full build for a scope: stage, version, check, and publish the five tables together.

        The star is rebuilt from the scope's staging only, so no row of
        another scope or an earlier run stays in it.
        """
        clock = time.perf_counter()
        self.acquire(stock, history, scope)
        staged = self.staged(scope)
        seconds = {"acquisition": time.perf_counter() - clock}
        clock = time.perf_counter()
        sid = self.star.new_snapshot_id()
        # All staged rows are of one load, so its id need not be carried along.
        rich = self._versions_into(sid, staged.drop(C.STAGING_LOAD), run_date)
        tables = {
            C.FACT: V.to_fact(rich),
            C.DIM_DATE: V.dim_date(self.spark, run_date),
            C.DIM_COMMUNE: V.dim_commune(rich),
            C.DIM_ACTIVITE: V.dim_activite(rich),
            C.DIM_TRANCHE: V.dim_tranche_effectifs(rich),
        }
        self._write_star(sid, tables)
        seconds["versioning"] = time.perf_counter() - clock
        clock = time.perf_counter()
        gate = self._check(self.star_tables(sid))
        ok = self._publish_if_sound(sid, gate, self._scope_entry(parse_scope(scope)))
        seconds["quality_gate"] = time.perf_counter() - clock
        seconds["total"] = sum(seconds.values())
        return BuildReport(
            sid, ok, gate, staged_rows=staged.count(), fact_rows=self.star.read(C.FACT, snapshot_id=sid).count(), seconds=seconds
        )

    def version_staging(self, run_date: date = C.RELEASE_DATE, scope: Scope = None) -> BuildReport:
        """Versioning stage on the current staging, merged into the current star.

        Every siret present in staging gets exactly its recomputed versions;
        other sirets keep their stored rows.  Dimension rows are added only for
        new keys, stored keys keep their label.  A star that covers some
        departments covers those versioned here as well from then on.  Versioning a
        scope writes and checks only the establishments staged for it.
        """
        from chronostar.plans import updates as U
        from chronostar.plans.star import Star

        staged = self.staged(scope)
        covered = parse_scope(scope)
        if parse_scope(scope):
            # An establishment that a later load put into another department is versioned there.
            latest = likely_in(self.staged(), staged, "siret").groupBy("siret").agg(F.max(C.STAGING_LOAD).alias("latest"))
            staged = staged.join(latest, "siret").where(F.col(C.STAGING_LOAD) == F.col("latest")).drop("latest")
        sid = self.star.new_snapshot_id()
        rich = self._versions_into(sid, staged, run_date)
        old = self.star_tables()
        if old is not None:
            added = covered or tuple(sorted(d for d in self._staging_map() if d))
            covered = tuple(dict.fromkeys(self.scope() + added)) if self.scope() else ()
        new = {
            C.FACT: V.to_fact(rich),
            C.DIM_DATE: V.dim_date(self.spark, run_date),
            C.DIM_COMMUNE: V.dim_commune(rich),
            C.DIM_ACTIVITE: V.dim_activite(rich),
            C.DIM_TRANCHE: V.dim_tranche_effectifs(rich),
        }
        if old is not None and parse_scope(scope):
            self.star.write(sid, REPLACED, staged.select("siret").distinct())
            fresh = Star.from_versions(rich)
            self._write_star(sid, U.grown_dimensions(old, fresh) | {C.DIM_DATE: insert_if_absent(old.dim_date, new[C.DIM_DATE], ["date_id"])})
            gate = self._check(Q.StarTables(fresh.fact, *(self.star.read(name, C.STAR_SCHEMAS[name], sid) for name in DIM_TABLES)))
            whole = self._marks(f"{C.FACT}@") or [f"{C.FACT}@{self.star.current()}"]
            lasting = [*whole, *self._marks(BATCH, DELIVERED, QUARANTINE, RELOADS, BATCH_MARK), f"{BATCH}@{sid}"]
            ok = self._publish_if_sound(sid, gate, [*lasting, *self._scope_entry(covered)])
            if ok and len(self._places(BATCH)) > MOST_BATCHES:
                self.rewrite_fact()
            return BuildReport(sid, ok, gate, staged_rows=staged.count(), fact_rows=self.fact().count())
        if old is not None:
            new = {
                C.FACT: not_in(old.fact, staged, ["siret"]).unionByName(new[C.FACT]),
                C.DIM_DATE: insert_if_absent(old.dim_date, new[C.DIM_DATE], ["date_id"]),
                C.DIM_COMMUNE: insert_if_absent(old.dim_commune, new[C.DIM_COMMUNE], ["code_commune"]),
                C.DIM_ACTIVITE: insert_if_absent(old.dim_activite, new[C.DIM_ACTIVITE], ["code_ape"]),
                C.DIM_TRANCHE: insert_if_absent(old.dim_tranche_effectifs, new[C.DIM_TRANCHE], ["code_tranche"]),
            }
        self._write_star(sid, new, incremental=old is not None)
        gate = self._check(self.star_tables(sid))
        ok = self._publish_if_sound(sid, gate, [*self._marks(DELIVERED, QUARANTINE, RELOADS, BATCH_MARK), *self._scope_entry(covered)])
        return BuildReport(sid, ok, gate, staged_rows=staged.count(), fact_rows=self.star.read(C.FACT, snapshot_id=sid).count())

    def publish_star(self, tables: dict[str, DataFrame]) -> BuildReport:
        """Write and gate an externally computed star (fact and four dimensions)."""
        sid = self.star.new_snapshot_id()
        self._write_star(sid, tables, incremental=True)
        gate = self._check(self.star_tables(sid))
        ok = self._publish_if_sound(sid, gate, [])
        return BuildReport(sid, ok, gate, fact_rows=self.star.read(C.FACT, snapshot_id=sid).count())

    # ------------------------------------------------------------- reloads
    def apply_updates(
        self,
        stock: DataFrame,
        history: DataFrame,
        updates: DataFrame,
        run_date: date = C.UPDATES_RUN_DATE,
        scope: Scope = None,
        release: str = "",
        batch: str | None = None,
    ) -> BuildReport:
        """Monthly reload into the current star.

        Malformed delivered rows are set aside with their reason; every touched
        siret gets the versions of its history and of all rows delivered since
        the build, so the order of reloads does not matter; dimensions grow by new
        keys only; dim_date is extended to the new run date.  Only what concerns
        touched sirets is written and checked, and published if no rule is broken.

        A star of some departments (``scope``, by default what it covers) holds the
        establishments that are there at present: those that moved in come with all
        their versions, those that moved out leave with theirs.  ``release`` names the
        reload in ``reload_reports``; ``batch`` is the place of a stream, kept in the log.
        """
        from chronostar.plans import updates as U

        sid = self._snapshot_of_changes()
        self._written(sid, QUARANTINE, U.update_quarantine(updates, run_date))
        delivered = self._kept_rows(DELIVERED, C.UPDATES_SCHEMA).unionByName(self._written(sid, DELIVERED, U.applicable_deliveries(updates)))
        touched = self._written(sid, REPLACED, U.touched_sirets(updates))
        stock, history = likely_in(stock, touched, "siret"), likely_in(history, touched, "siret")
        rich = U.updated_rich_versions(stock, history, matching(delivered, touched, ["siret"]), run_date, parse_scope(scope) or self.scope())
        counts = updates.agg(F.count("*").alias("delivered"), F.count_if(U.quarantine_reason(run_date).isin(U.BAD_SIRET_REASON, U.NULL_START_REASON)).alias("quarantined")).first()
        return self._publish_changes(sid, touched, rich, run_date, (release, *counts), (DELIVERED, QUARANTINE), batch)

    def revert_deliveries(
        self,
        stock: DataFrame,
        history: DataFrame,
        since: datetime,
        until: datetime,
        run_date: date = C.UPDATES_RUN_DATE,
        built_on: date = C.RELEASE_DATE,
    ) -> BuildReport:
        """Take what was delivered from ``since`` to before ``until`` back out of the star.

        The rows leave the stored deliveries and the quarantine, and the establishments
        they had touched get the versions of their history and of all other deliveries;
        those without any other have the versions of the build on ``built_on`` again.
        Reverting twice changes nothing more, and the rows can be delivered anew.
        """
        from chronostar.plans import updates as U

        sid = self._snapshot_of_changes()
        faulty = lambda column: F.coalesce((F.col(column) >= F.lit(since)) & (F.col(column) < F.lit(until)), F.lit(False))
        at = "dateDernierTraitementEtablissement"
        every, aside = self._kept_rows(DELIVERED, C.UPDATES_SCHEMA), self._kept_rows(QUARANTINE, QUARANTINE_SCHEMA)
        touched = self._written(sid, REPLACED, every.where(faulty(at)).select("siret").distinct())
        self._written(sid, QUARANTINE, aside.where(~faulty("delivered_at")))
        others = matching(self._written(sid, DELIVERED, every.where(~faulty(at))), touched, ["siret"])
        stock, history = likely_in(stock, touched, "siret"), likely_in(history, touched, "siret")
        untouched = matching(history, not_in(touched, others, ["siret"]), ["siret"])
        rich = U.updated_rich_versions(stock, history, others, run_date, self.scope()).unionByName(V.rich_versions(stock, untouched, self.scope(), built_on))
        return self._publish_changes(sid, touched, rich, run_date, (f"without {since:%Y-%m-%d %H:%M} to {until:%Y-%m-%d %H:%M}", 0, 0), ())

    def _written(self, sid: str, table: str, df: DataFrame) -> DataFrame:
        """A table of an unpublished snapshot, written and read back."""
        self.star.write(sid, table, df)
        return self.star.read(table, df.schema, sid)

    def _snapshot_of_changes(self) -> str:
        if self.star.current() is None:
            raise RuntimeError("no published star to update; build the warehouse first")
        return self.star.new_snapshot_id()

    def _publish_changes(
        self, sid: str, touched: DataFrame, rich: DataFrame, run_date: date, counts: tuple[str, int, int], growing: tuple[str, ...], batch: str | None = None
    ) -> BuildReport:
        """Give the touched establishments the versions in ``rich``, with what changed by
        it, and publish that if no rule is broken.

        ``counts`` opens the line in ``reload_reports``; the tables in ``growing`` keep
        their earlier parts, of other deliveries and quarantine only this snapshot counts.
        """
        from chronostar.plans import updates as U
        from chronostar.plans.releases import version_changes
        from chronostar.plans.star import Star

        old = self.star_tables()
        fresh = Star.from_versions(self._written(sid, RICH_VERSIONS, rich))
        before = self._written(sid, BEFORE, matching(self.fact(touched), touched, ["siret"]))
        dimensions = U.grown_dimensions(old, fresh) | {C.DIM_DATE: insert_if_absent(old.dim_date, V.dim_date(self.spark, run_date), ["date_id"])}
        self._write_star(sid, dimensions)
        changes = self._written(sid, CHANGES, version_changes(before, fresh.fact))
        self._written(sid, ACTIVE_COUNTS, U.moved_counts(self.active_counts(), before, fresh.fact))
        gate = self._check(Q.StarTables(fresh.fact, *(self.star.read(name, C.STAR_SCHEMAS[name], sid) for name in DIM_TABLES)))

        known = self._marks(ROWS_MARK)
        rows = (int(known[0][len(ROWS_MARK):]) if known else old.fact.count()) + fresh.fact.count() - before.count()
        changed = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
        report = (*counts, touched.count(), *(changed.get(c, 0) for c in ("added", "removed", "changed")), rows, sum(n for _, n, _ in gate))
        self._written(sid, RELOADS, self.spark.createDataFrame([report], RELOADS_SCHEMA))

        whole = self._marks(f"{C.FACT}@") or [f"{C.FACT}@{self.star.current()}"]
        streams = [m for m in self._marks(BATCH_MARK) if batch is None or m.partition("@")[2] != batch.partition("@")[2]]
        lasting = [*whole, *self._marks(BATCH, *growing, RELOADS, SCOPE_MARK), *streams, f"{ROWS_MARK}{rows}"]
        new = [f"{table}@{sid}" for table in (BATCH, DELIVERED, QUARANTINE, RELOADS, CHANGES, ACTIVE_COUNTS)]
        ok = self._publish_if_sound(sid, gate, [*lasting, *new, *([BATCH_MARK + batch] if batch else [])])
        if ok:
            paths = [self.star.table_path(place, REPLACED) for place in self._places(BATCH)]
            if len(paths) > MOST_BATCHES or self.spark.read.schema(REPLACED_SCHEMA).parquet(*paths).count() > rows * REWRITE_SHARE:
                self.rewrite_fact()
        return BuildReport(sid, ok, gate, fact_rows=rows)

    def rewrite_fact(self) -> str:
        """Write the fact whole, with the batches of all reloads merged in, so that
        reading it needs no merge; its rows stay the same."""
        star = self.star_tables()
        sid = self.star.new_snapshot_id()
        self._write_star(sid, {name: star.table(name) for name in C.STAR_TABLES}, incremental=True)
        self.star.publish(sid, [*C.STAR_TABLES, *self._marks(DELIVERED, QUARANTINE, RELOADS, CHANGES, ACTIVE_COUNTS, SCOPE_MARK, BATCH_MARK, ROWS_MARK)])
        return sid

    def withdraw(self, establishments: DataFrame) -> list[str]:
        """Erase every row of the given establishments (``siret``) from all stored tables.

        The tables are written anew without them.  Earlier copies are removed as far
        as this run wrote them; the folders of the others are returned, to be removed by
        an operator.  Repeating it changes nothing.
        """
        work = self.star.new_snapshot_id()
        self.star.write(work, REPLACED, establishments.select("siret").distinct())
        gone = self.star.read(REPLACED, REPLACED_SCHEMA, work)
        without = lambda df: df.join(gone, "siret", "left_anti")
        star = self.star_tables()
        if star is not None:
            sid = self.star.new_snapshot_id()
            tables = {name: star.table(name) for name in DIM_TABLES} | {C.FACT: without(star.fact)}
            self._write_star(sid, tables, incremental=True)
            kept = [(DELIVERED, C.UPDATES_SCHEMA), (QUARANTINE, QUARANTINE_SCHEMA), (CHANGES, CHANGES_SCHEMA), (RELOADS, RELOADS_SCHEMA)]
            for table, schema in kept:
                rows = self._kept_rows(table, schema)
                self.star.write(sid, table, rows if table == RELOADS else without(rows))
            self.star.publish(sid, [*C.STAR_TABLES, *(f"{table}@{sid}" for table, _ in kept), *self._marks(SCOPE_MARK, BATCH_MARK)])
        if self.staging.current() is not None:
            self._stage(self.staging.new_snapshot_id(), without(self.staged()), ())
        if self.extract.current() is not None:
            sid = self.extract.new_snapshot_id()
            for table in ("stock", "history"):
                self.extract.write(sid, table, without(self.extract.read(table)))
            self.extract.publish(sid, ["stock", "history"])
        return [folder for store in (self.star, self.staging, self.extract) for folder in store.erase_superseded()]

    def quarantine(self) -> DataFrame:
        """Delivered rows set aside by all reloads since the build."""
        return self._kept_rows(QUARANTINE, QUARANTINE_SCHEMA)

    def changes(self) -> DataFrame:
        """Versions that the latest reload added, changed or removed."""
        return self._kept_rows(CHANGES, CHANGES_SCHEMA)

    def reload_reports(self) -> DataFrame:
        """What each reload since the build delivered, set aside, touched and changed."""
        return self._kept_rows(RELOADS, RELOADS_SCHEMA)

    def active_counts(self) -> DataFrame:
        """Active establishments per department, kept up to date by reloads."""
        from chronostar.plans.updates import active_by_department

        return self._kept_rows(ACTIVE_COUNTS, ACTIVE_COUNTS_SCHEMA) if self._places(ACTIVE_COUNTS) else active_by_department(self.fact())

    # ------------------------------------------------------------- counts
    def load_counters(self) -> DataFrame:
        """Staged rows and fact rows currently published; a missing table counts 0."""
        staged = self.staged().agg(F.count(F.lit(1)).alias("staged_rows"))
        fact = self.fact()
        fact = self.spark.createDataFrame([], C.FACT_SCHEMA) if fact is None else fact
        fact = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
        return side_by_side(staged, fact)

    # ------------------------------------------------------------ extracts
    def load_filtered_snapshot(self, stock: DataFrame, history: DataFrame, scope: Scope) -> str:
        """Copy the scope's publishable stock rows and their periods; replaces earlier copies."""
        stock_copy = stock.where(
            (F.col("statutDiffusionEtablissement") == F.lit(C.PUBLISHABLE))
            & in_scope("codeCommuneEtablissement", scope)
        )
        sid = self.extract.new_snapshot_id()
        self.extract.write(sid, "stock", stock_copy)
        written = self.extract.read("stock", C.STOCK_SCHEMA, sid)
        self.extract.write(sid, "history", history.join(written.select("siret"), "siret", "left_semi"))
        self.extract.publish(sid, ["stock", "history"])
        return sid


def export_warehouse(wh: Warehouse, folder: str) -> dict[str, str]:
    """Export staging and the five star tables; returns the folder of each.

    A later export to the same ``folder`` goes beside the earlier one and takes its
    place: ``SnapshotStore(spark, folder)`` reads the latest complete one.
    """
    exports = SnapshotStore(wh.spark, folder)
    export = exports.new_snapshot_id()
    tables = {STAGING: wh.staged().select(*C.STAGING_COLUMNS)} | {name: wh.star_tables().table(name) for name in C.STAR_TABLES}
    paths = {name: exports.table_path(export, name) for name in tables}
    for name, df in tables.items():
        export_table_parquet(df, paths[name])
    exports.publish(export, list(tables))
    return paths


def export_table_parquet(df: DataFrame, path: str) -> None:
    """Write a table with camelCase names, ZSTD compression and 100,000-row groups."""
    writer = camel_case_columns(df).write.mode("errorifexists")
    for key, value in EXPORT_OPTIONS.items():
        writer = writer.option(key, value)
    writer.parquet(path)
