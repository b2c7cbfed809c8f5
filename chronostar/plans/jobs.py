"""Jobs that write: each runs against a fresh warehouse under the session's
shared checkpoint folder and returns what it reads back.

They are the runnable form of the storage operations (staging loads,
builds, reloads, extracts, exports) and of the checks that need a built
star as input.  Every job takes ``(spark, source_dir)`` and optional
parameters with the documented defaults.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar import contract as C
from chronostar.functions.scope import Scope, parse_scope
from chronostar.operators.merge import replace_by_key
from chronostar.operators.scd2 import valid_on
from chronostar.plans import analyses as A
from chronostar.plans import checks as Q
from chronostar.plans import profiling as P
from chronostar.plans import versioning as V
from chronostar.plans.updates import UPDATED_CTE, restricted_sirets
from chronostar.plans.warehouse import Warehouse, export_table_parquet, export_warehouse
from chronostar.session import scratch_path
from chronostar.sources.register import RELOCATIONS, UPDATES, Register, read_updates
from chronostar.sources.store import SnapshotStore


def new_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """An empty warehouse in a never-used folder of the shared checkpoint location."""
    return Warehouse(spark, scratch_path(spark, purpose))


def built_warehouse(spark: SparkSession, source_dir: str, scope: Scope = None, run_date: date = C.RELEASE_DATE) -> Warehouse:
    reg = Register(spark, source_dir)
    wh = new_warehouse(spark)
    report = wh.build(reg.stock, reg.history, scope, run_date)
    if not report.published:
        raise RuntimeError(f"quality gate failed: {report.gate}")
    return wh


# ---------------------------------------------------------------- staging

def acquire_staging_job(spark: SparkSession, source_dir: str, scope: Scope = "69") -> DataFrame:
    """Stage the scope into an empty warehouse and return the staged rows."""
    reg = Register(spark, source_dir)
    wh = new_warehouse(spark)
    wh.acquire(reg.stock, reg.history, scope)
    return wh.staged().select(*C.STAGING_COLUMNS)


def replace_staging_scope_job(spark: SparkSession, source_dir: str, loads: tuple = ("01", "69", "69")) -> DataFrame:
    """Load several scopes one after the other; each load replaces its own scope."""
    reg = Register(spark, source_dir)
    wh = new_warehouse(spark)
    for scope in loads:
        wh.acquire(reg.stock, reg.history, scope)
    return wh.staged().select(*C.STAGING_COLUMNS)


def load_filtered_snapshot_job(spark: SparkSession, source_dir: str, scope: Scope = "69") -> DataFrame:
    """Copy the scope's publishable stock and its periods; return the stock copy."""
    reg = Register(spark, source_dir)
    wh = new_warehouse(spark, "extract")
    wh.load_filtered_snapshot(reg.stock, reg.history, scope)
    return wh.extract.read("stock", C.STOCK_SCHEMA)


def quarantine_bad_periods_job(spark: SparkSession, source_dir: str, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """Write the history rows versioning would reject to a quarantine table."""
    store = SnapshotStore(spark, scratch_path(spark, "quarantine"))
    sid = store.new_snapshot_id()
    store.write(sid, "quarantine", P.quarantine_bad_periods(Register(spark, source_dir).history, run_date))
    store.publish(sid, ["quarantine"])
    return store.read("quarantine")


# ------------------------------------------------------------------- star

def build_warehouse_job(spark: SparkSession, source_dir: str, scope: Scope = "ara", run_date: date = C.RELEASE_DATE) -> DataFrame:
    """Full build for a scope; returns the published fact."""
    return built_warehouse(spark, source_dir, scope, run_date).fact()


def version_staging_job(spark: SparkSession, source_dir: str, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """Stage everything, then run the versioning stage into an empty star."""
    reg = Register(spark, source_dir)
    wh = new_warehouse(spark)
    wh.acquire(reg.stock, reg.history, None)
    report = wh.version_staging(run_date)
    if not report.published:
        raise RuntimeError(f"quality gate failed: {report.gate}")
    return wh.fact()


def apply_history_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the July star, reload the update feed into it, return the published fact."""
    return monthly_reloads(spark, source_dir, releases=(UPDATES,)).fact()


def reloaded(wh: Warehouse, reg: Register, updates: DataFrame, release: str = "") -> Warehouse:
    report = wh.apply_updates(reg.stock, reg.history, updates, release=release)
    if not report.published:
        raise RuntimeError(f"quality gate failed: {report.gate}")
    return wh


def monthly_reloads(spark: SparkSession, source_dir: str, scope: Scope = None, releases: tuple[str, ...] = (UPDATES, RELOCATIONS)) -> Warehouse:
    """A warehouse built for a scope, with further releases reloaded one after the other."""
    reg = Register(spark, source_dir)
    wh = built_warehouse(spark, source_dir, scope)
    for release in releases:
        reloaded(wh, reg, read_updates(spark, reg.path(release)), release)
    return wh


def monthly_reloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each monthly reload of the national warehouse delivered, set aside, touched and changed."""
    return monthly_reloads(spark, source_dir).reload_reports()


def scoped_history_updates_job(spark: SparkSession, source_dir: str, scope: Scope = "69") -> DataFrame:
    """Fact of one department's warehouse after two reloads: establishments that moved in
    came with all their versions, those that moved out are gone."""
    return monthly_reloads(spark, source_dir, scope).fact()


def withdraw_restricted_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact of the updated warehouse once every trace of the establishments that the
    register has since restricted is erased."""
    wh = monthly_reloads(spark, source_dir, releases=(UPDATES,))
    wh.withdraw(restricted_sirets(Register(spark, source_dir).updates))
    return wh.fact()


def revert_deliveries_job(
    spark: SparkSession, source_dir: str, since: datetime = datetime(2026, 8, 10, tzinfo=timezone.utc), until: datetime = datetime(2026, 8, 17, tzinfo=timezone.utc)
) -> DataFrame:
    """Fact of the updated warehouse once a faulty week of deliveries is taken back out."""
    reg = Register(spark, source_dir)
    wh = monthly_reloads(spark, source_dir, releases=(UPDATES,))
    report = wh.revert_deliveries(reg.stock, reg.history, since, until)
    if not report.published:
        raise RuntimeError(f"quality gate failed: {report.gate}")
    return wh.fact()


def extend_scope_job(spark: SparkSession, source_dir: str, first: str = "69", region: str = "ARA") -> DataFrame:
    """Fact of one department's warehouse grown to its region, department by department."""
    reg = Register(spark, source_dir)
    wh = built_warehouse(spark, source_dir, first)
    for department in parse_scope(region):
        if department != first:
            wh.acquire(reg.stock, reg.history, department)
            report = wh.version_staging(scope=department)
            if not report.published:
                raise RuntimeError(f"quality gate failed: {report.gate}")
    return wh.fact()


def reload_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions that reloading the update feed into the July star added, changed or removed."""
    return monthly_reloads(spark, source_dir, releases=(UPDATES,)).changes()


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar published with a full build: one row per day up to the run date."""
    return built_warehouse(spark, source_dir).star_tables().dim_date


def territory_report(star: Q.StarTables, days: tuple[date, ...] = (C.SNAPSHOT_PAST_DATE, C.RELEASE_DATE)) -> DataFrame:
    """Current state and yearly dynamics of a published star, one row per question and item.

    Counts establishments active on each day, active ones per sector, commune name
    and headcount band, and creations and closures per year.

    Each version names the items it counts for, so the fact is read once for all
    questions on state and once for all on dynamics; labels are joined to the counts.
    """
    item = lambda question, value: F.struct(F.lit(question).alias("question"), value.cast("string").alias("item"))
    listed = lambda items: F.explode(F.array_compact(F.array(*(F.when(condition, item(question, value)) for question, condition, value in items))))
    active, now = F.col("etat") == F.lit("A"), F.col("is_current")
    codes = (("sector", "code_ape"), ("commune", "code_commune"), ("band", "code_tranche"))
    on_days = [("active_on", active & valid_on(day), F.lit(day.isoformat())) for day in days]
    state = star.fact.select(listed([*on_days, *((question, active & now, F.col(code)) for question, code in codes)]).alias("at"))
    years = range(C.FIRST_REPORT_YEAR, C.LAST_REPORT_YEAR + 1)
    events = A.version_events(star.fact).where(F.col("annee").between(years[0], years[-1]))
    dynamics = events.select(listed([("creations", F.col("is_creation"), F.col("annee")), ("closures", F.col("is_closure"), F.col("annee"))]).alias("at"))
    asked = [("active_on", day.isoformat()) for day in days] + [(question, str(year)) for question in ("creations", "closures") for year in years]
    none = star.fact.sparkSession.createDataFrame(asked, "question string, item string").withColumn("n", F.lit(0))
    counts = state.union(dynamics).select("at.*", F.lit(1).alias("n")).union(none).groupBy("question", "item").agg(F.sum("n").alias("n"))
    labels = star.dim_commune.select(F.lit("commune").alias("question"), F.col("code_commune").alias("item"), F.col("libelle_commune").alias("label"))
    labels = labels.union(star.dim_tranche_effectifs.select(F.lit("band"), "code_tranche", "libelle"))
    named = counts.join(labels, ["question", "item"], "left").select("question", F.coalesce("label", "item").alias("item"), "n")
    return named.groupBy("question", "item").agg(F.sum("n").alias("n"))


def territory_report_job(spark: SparkSession, source_dir: str, scope: Scope = "69") -> DataFrame:
    """Answers about one department, read from its published star alone, which also
    offers its current and active versions as views."""
    wh = built_warehouse(spark, source_dir, scope)
    wh.register_views()
    return territory_report(wh.star_tables())


def export_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export every stored table; returns each table's exported rows and column names."""
    paths = export_warehouse(built_warehouse(spark, source_dir), scratch_path(spark, "export"))
    listed = []
    for name, path in paths.items():
        exported = spark.read.parquet(path)
        columns = ",".join(sorted(exported.columns))
        listed.append(exported.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows", F.lit(columns).alias("column_names")))
    return reduce(DataFrame.unionByName, listed)


def load_counters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows and fact rows after a full build with no scope."""
    return built_warehouse(spark, source_dir).load_counters()


def export_table_parquet_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the built fact with camelCase names and read the export back."""
    wh = built_warehouse(spark, source_dir)
    path = scratch_path(spark, "export")
    export_table_parquet(wh.fact(), path)
    return spark.read.parquet(path)


def merge_dimension_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append to the scope-69 commune dimension only the communes it lacks."""
    reg = Register(spark, source_dir)
    stored = V.dim_commune(V.rich_versions(reg.stock, reg.history, "69"))
    batch = V.dim_commune(V.rich_versions(reg.stock, reg.history, None))
    path = scratch_path(spark, "dim_commune")
    stored.write.parquet(path)
    current = spark.read.schema(C.DIM_COMMUNE_SCHEMA).parquet(path)
    # Only new keys are appended; stored rows are never rewritten.
    batch.join(current.select("code_commune"), "code_commune", "left_anti").write.mode("append").parquet(path)
    return spark.read.schema(C.DIM_COMMUNE_SCHEMA).parquet(path)


def replace_entity_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace, in a stored fact, the versions of every siret of a recomputed batch."""
    reg = Register(spark, source_dir)
    stored_path = scratch_path(spark, "fact")
    V.scd2_versions(reg.stock, reg.history, None, date(2020, 1, 1)).write.parquet(stored_path)
    stored = spark.read.schema(C.FACT_SCHEMA).parquet(stored_path)
    batch = V.scd2_versions(reg.stock, reg.history, "69", C.RELEASE_DATE)
    out_path = scratch_path(spark, "fact")
    replace_by_key(stored, batch, ["siret"]).write.parquet(out_path)
    return spark.read.schema(C.FACT_SCHEMA).parquet(out_path)


# ----------------------------------------------------------------- checks

def _star(spark: SparkSession, source_dir: str) -> Q.StarTables:
    return built_warehouse(spark, source_dir).star_tables()


def duplicate_version_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys occurring more than once in the built fact or a dimension."""
    return Q.duplicate_version_keys(_star(spark, source_dir))


def one_current_version_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Establishments of the built fact without exactly one current version."""
    return Q.one_current_version(_star(spark, source_dir).fact)


def orphan_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact-to-dimension link of the built star, values missing from the dimension."""
    return Q.orphan_keys(_star(spark, source_dir))


def row_constraints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the built star breaking each column rule."""
    return Q.row_constraints(_star(spark, source_dir))


def interval_continuity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps and overlaps between consecutive versions of the built fact."""
    return Q.interval_continuity(_star(spark, source_dir).fact)


def quality_gate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five warehouse rules on the built star, with violations and pass flag."""
    return Q.quality_gate(_star(spark, source_dir))


def privacy_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restricted establishments or personal columns found in built staging or fact."""
    wh = built_warehouse(spark, source_dir)
    return Q.privacy_audit(wh.staged(), wh.fact(), Register(spark, source_dir).stock)


# ---------------------------------------------- expected results as DuckDB SQL

ACQUIRE_STAGING_SQL = """
SELECT h.siret, h.dateDebut, h.dateFin, h.etatAdministratifEtablissement,
       h.activitePrincipaleEtablissement, h.nomenclatureActivitePrincipaleEtablissement,
       s.codeCommuneEtablissement, s.libelleCommuneEtablissement, s.trancheEffectifsEtablissement
FROM etab_history h JOIN etab_stock s ON h.siret = s.siret
WHERE s.statutDiffusionEtablissement = 'O' AND LEFT(s.codeCommuneEtablissement, 2) = '69'"""

REPLACE_STAGING_SCOPE_SQL = ACQUIRE_STAGING_SQL.replace("= '69'", "IN ('01', '69')")

LOAD_FILTERED_SNAPSHOT_SQL = """
SELECT * FROM etab_stock
WHERE statutDiffusionEtablissement = 'O' AND LEFT(codeCommuneEtablissement, 2) = '69'"""

QUARANTINE_BAD_PERIODS_SQL = """
WITH checked AS (
    SELECT siret, dateDebut,
           CASE WHEN siret IS NULL THEN 'null_siret'
                WHEN NOT regexp_full_match(siret, '[0-9]{14}') THEN 'bad_siret'
                WHEN dateDebut IS NULL THEN 'null_start'
                WHEN dateDebut < DATE '1900-01-01' THEN 'start_before_1900'
                WHEN dateDebut > DATE '2026-07-01' THEN 'start_after_run_date' END AS reason
    FROM etab_history
)
SELECT siret, dateDebut, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT siret, dateDebut, 'duplicate_start' AS reason FROM (
    SELECT siret, dateDebut, ROW_NUMBER() OVER (PARTITION BY siret, dateDebut) AS rn
    FROM checked WHERE reason IS NULL)
WHERE rn > 1"""

BUILD_WAREHOUSE_SQL = V.versions_cte(C.REGIONS["ARA"]) + "\nSELECT * FROM versions"

# All delivered rows; an establishment is where its latest delivery says, else the stock.
SCOPED_HISTORY_UPDATES_SQL = (
    UPDATED_CTE.replace("FROM period_updates", "FROM (SELECT * FROM period_updates UNION ALL SELECT * FROM relocation_updates)")
    + """,
present AS (
    SELECT siret, codeCommuneEtablissement AS commune FROM etab_stock WHERE siret NOT IN (SELECT siret FROM touched)
    UNION ALL
    SELECT siret, commune FROM (
        SELECT siret, codeCommuneEtablissement AS commune, ROW_NUMBER() OVER (PARTITION BY siret
            ORDER BY dateDernierTraitementEtablissement DESC, codeCommuneEtablissement DESC NULLS LAST) AS rn
        FROM valid_upd) WHERE rn = 1
)
SELECT * FROM updated WHERE siret IN (SELECT siret FROM present WHERE commune LIKE '69%')"""
)

WITHDRAW_RESTRICTED_SQL = UPDATED_CTE + """
SELECT * FROM updated WHERE siret NOT IN (
    SELECT siret FROM (
        SELECT siret, statutDiffusionEtablissement AS status,
               RANK() OVER (PARTITION BY siret ORDER BY dateDernierTraitementEtablissement DESC) AS rk
        FROM period_updates WHERE regexp_full_match(siret, '[0-9]{14}'))
    WHERE rk = 1 AND status IS DISTINCT FROM 'O')"""

REVERT_DELIVERIES_SQL = UPDATED_CTE.replace(
    "FROM period_updates",
    """FROM (SELECT * FROM period_updates WHERE dateDernierTraitementEtablissement < TIMESTAMP '2026-08-10'
          OR dateDernierTraitementEtablissement >= TIMESTAMP '2026-08-17')""",
) + "\nSELECT * FROM updated"

EXTEND_SCOPE_SQL = BUILD_WAREHOUSE_SQL

VERSION_STAGING_SQL = V.SCD2_VERSIONS_SQL

LOAD_COUNTERS_SQL = V.VERSIONS_CTE + """
SELECT (SELECT COUNT(*) FROM etab_history h JOIN etab_stock s ON h.siret = s.siret
        WHERE s.statutDiffusionEtablissement = 'O') AS staged_rows,
       (SELECT COUNT(*) FROM versions) AS fact_rows"""

EXPORT_TABLE_PARQUET_SQL = V.VERSIONS_CTE + """
SELECT siret, valid_from AS validFrom, valid_to AS validTo, is_current AS isCurrent, etat,
       code_ape AS codeApe, code_commune AS codeCommune, code_tranche AS codeTranche
FROM versions"""

DUPLICATE_VERSION_KEYS_SQL = V.VERSIONS_CTE + """
SELECT 'fait_etablissement_version' AS table_name, siret || '|' || strftime(valid_from, '%Y-%m-%d') AS key_value,
       COUNT(*) AS n FROM versions GROUP BY siret, valid_from HAVING COUNT(*) > 1"""

ONE_CURRENT_VERSION_SQL = V.VERSIONS_CTE + """
SELECT siret, COUNT(*) FILTER (WHERE is_current) AS n_current FROM versions GROUP BY siret
HAVING COUNT(*) FILTER (WHERE is_current) <> 1"""

ORPHAN_KEYS_SQL = """
SELECT * FROM (VALUES ('valid_from', 0), ('valid_to', 0), ('code_commune', 0), ('code_ape', 0),
                      ('code_tranche', 0)) AS t(link, violations)"""

ROW_CONSTRAINTS_SQL = """
SELECT * FROM (VALUES ('fact_null', 0), ('fact_too_long', 0), ('fact_bad_etat', 0), ('fact_bad_interval', 0),
                      ('date_bad_parts', 0), ('dim_null', 0), ('dim_too_long', 0)) AS t(rule, violations)"""

INTERVAL_CONTINUITY_SQL = V.VERSIONS_CTE + """,
nx AS (SELECT siret, valid_from, valid_to,
              LEAD(valid_from) OVER (PARTITION BY siret ORDER BY valid_from) AS next_valid_from FROM versions)
SELECT * FROM nx WHERE next_valid_from IS NOT NULL AND valid_to IS DISTINCT FROM next_valid_from"""

QUALITY_GATE_SQL = """
SELECT * FROM (VALUES ('duplicate_keys', 0, TRUE), ('one_current_version', 0, TRUE), ('orphan_keys', 0, TRUE),
                      ('row_constraints', 0, TRUE), ('interval_continuity', 0, TRUE)) AS t(rule, violations, passed)"""

PRIVACY_AUDIT_SQL = """
SELECT * FROM (VALUES ('staging_restricted', 0), ('fact_restricted', 0), ('staging_personal_columns', 0))
    AS t(check_name, violations)"""

# Stored versions of 2020 with no scope, then the scope-69 versions of 2026
# replacing every siret they contain.
REPLACE_ENTITY_VERSIONS_SQL = (
    V.versions_cte((), "2020-01-01", "_stored")
    + V.versions_cte(("69",), "2026-07-01", "_batch", first=False)
    + """
SELECT * FROM versions_stored WHERE siret NOT IN (SELECT siret FROM versions_batch)
UNION ALL
SELECT * FROM versions_batch"""
)

MERGE_DIMENSION_ROWS_SQL = (
    V.versions_cte(("69",), "2026-07-01", "_stored")
    + V.versions_cte((), "2026-07-01", "_batch", first=False)
    + """
SELECT * FROM dim_commune_stored
UNION ALL
SELECT * FROM dim_commune_batch WHERE code_commune NOT IN (SELECT code_commune FROM dim_commune_stored)"""
)
