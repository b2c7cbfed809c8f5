"""From register periods to type-2 versions and the four dimensions.

Pipeline (every step a lazy DataFrame transformation)::

    history --valid starts--> normalise --one row per (siret, start)--+
                                                                      +-- join on siret --> change points --> intervals
    stock --publishable, in scope--> commune, band -------------------+

The per-(siret, start) reduction runs *before* the join: it only reads
history columns, collapses repeats map-side and spreads a heavy siret over
many tasks.  After it, a siret holds at most one row per day between
1900-01-01 and the run date, which bounds every per-siret window.  The join
hash-partitions both sides on ``siret`` and the windows reuse that
partitioning, so versioning costs two shuffles of the periods in total.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronostar import contract as C
from chronostar.functions import normalize as N
from chronostar.functions.scope import Scope, in_scope
from chronostar.operators import scd2

TRACKED = ("etat", "code_ape")
# Choice among periods sharing a siret and start: greatest state, then
# activity, then recorded end (NULL lowest), then edition.
START_PREFERENCE = ("etat", "code_ape", "date_fin", "libelle_ape")


# ------------------------------------------------------------------ stock

def publishable_stock(stock: DataFrame, scope: Scope = None) -> DataFrame:
    """Stock rows with diffusion status exactly ``O`` inside the scope."""
    return stock.where((F.col("statutDiffusionEtablissement") == F.lit(C.PUBLISHABLE)) & in_scope("codeCommuneEtablissement", scope))


def stock_attributes(stock: DataFrame, scope: Scope = None) -> DataFrame:
    """Per publishable siret, the present-day commune and band stamped on its versions."""
    return publishable_stock(stock, scope).select(
        "siret",
        N.code_commune("codeCommuneEtablissement").alias("code_commune"),
        N.code_tranche("trancheEffectifsEtablissement").alias("code_tranche"),
        N.libelle_commune("libelleCommuneEtablissement").alias("libelle_commune"),
        N.code_departement("codeCommuneEtablissement").alias("code_departement"),
    )


# ---------------------------------------------------------------- periods

def valid_periods(history: DataFrame, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """History rows usable for versioning: known siret, start within 1900-01-01..run_date."""
    return history.where(F.col("siret").isNotNull() & N.start_in_bounds("dateDebut", run_date))


def normalized_history(history: DataFrame, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """Valid history periods with state, activity and edition defaults applied."""
    return valid_periods(history, run_date).select(
        "siret",
        F.col("dateDebut").alias("date_debut"),
        N.etat("etatAdministratifEtablissement").alias("etat"),
        N.code_ape("activitePrincipaleEtablissement").alias("code_ape"),
        N.nomenclature("nomenclatureActivitePrincipaleEtablissement").alias("libelle_ape"),
        F.col("dateFin").alias("date_fin"),
    )


def one_period_per_start(periods: DataFrame, preference=START_PREFERENCE) -> DataFrame:
    """One period per (siret, date_debut); the order of the input does not matter."""
    return scd2.one_row_per(periods, ("siret", "date_debut"), preference)


def kept_periods(stock: DataFrame, history: DataFrame, scope: Scope = None, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """Periods that versioning keeps: publishable, in scope, valid and one per start.

    Columns: siret, date_debut, etat, code_ape, libelle_ape, date_fin,
    code_commune, code_tranche, libelle_commune, code_departement.
    """
    periods = one_period_per_start(normalized_history(history, run_date))
    return periods.join(stock_attributes(stock, scope), "siret", "inner")


def versions_from_periods(periods: DataFrame, tracked: tuple[str, ...] = TRACKED) -> DataFrame:
    """Versions of kept periods, with every attribute of the opening period.

    ``tracked`` lists the period columns whose change opens a version
    (state and activity by default).
    """
    return scd2.versions(periods, ("siret",), "date_debut", tracked)


def rich_versions(
    stock: DataFrame, history: DataFrame, scope: Scope = None, run_date: date = C.RELEASE_DATE, tracked: tuple[str, ...] = TRACKED
) -> DataFrame:
    """Versions plus the labels the dimensions are built from."""
    return versions_from_periods(kept_periods(stock, history, scope, run_date), tracked)


def to_fact(versions: DataFrame) -> DataFrame:
    """Project rich versions onto the fact columns, in contract order."""
    return versions.select(*C.FACT_COLUMNS)


def scd2_versions(
    stock: DataFrame, history: DataFrame, scope: Scope = None, run_date: date = C.RELEASE_DATE, tracked: tuple[str, ...] = TRACKED
) -> DataFrame:
    """The fact: one row per version of each publishable establishment."""
    return to_fact(rich_versions(stock, history, scope, run_date, tracked))


def scd2_versions_ending_at_next_period(
    stock: DataFrame, history: DataFrame, scope: Scope = None, run_date: date = C.RELEASE_DATE
) -> DataFrame:
    """Versions whose end is the next kept period's start instead of the next change."""
    periods = kept_periods(stock, history, scope, run_date)
    return scd2.versions_ending_at_next_row(periods, ("siret",), "date_debut", TRACKED).select(*C.FACT_COLUMNS)


def change_points(stock: DataFrame, history: DataFrame, scope: Scope = None, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """Kept periods that open a version: siret, date_debut, etat, code_ape."""
    periods = kept_periods(stock, history, scope, run_date)
    return scd2.change_points(periods, ("siret",), "date_debut", TRACKED).select("siret", "date_debut", "etat", "code_ape")


def period_intervals(stock: DataFrame, history: DataFrame, scope: Scope = None, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """Each kept period, ended by the next kept start, against the register's recorded end."""
    periods = kept_periods(stock, history, scope, run_date)
    closed = scd2.close_intervals(periods, ("siret",), "date_debut", valid_from="date_debut", valid_to="next_start", is_current="is_last")
    consistent = (F.col("date_fin").isNull() & F.col("is_last")) | F.coalesce(F.date_add("date_fin", 1) == F.col("next_start"), F.lit(False))
    return closed.select(
        "siret", "date_debut", "next_start", "is_last", F.col("date_fin").alias("source_fin"), consistent.alias("consistent")
    )


# ------------------------------------------------------------- staging path

def normalize_staged(staged: DataFrame) -> DataFrame:
    """Cast, rename and default staged rows into the versioning shape.

    One row per staged row, no date filter.  Adds the band label and the
    department of the raw commune code.
    """
    return staged.select(
        F.col("siret").cast("string").alias("siret"),
        F.col("dateDebut").cast("date").alias("date_debut"),
        N.etat("etatAdministratifEtablissement").alias("etat"),
        N.code_ape("activitePrincipaleEtablissement").alias("code_ape"),
        N.code_commune("codeCommuneEtablissement").alias("code_commune"),
        N.nomenclature("nomenclatureActivitePrincipaleEtablissement").alias("libelle_ape"),
        N.code_tranche("trancheEffectifsEtablissement").alias("code_tranche"),
        N.band_label(N.code_tranche("trancheEffectifsEtablissement")).alias("effectif_libelle"),
        N.libelle_commune("libelleCommuneEtablissement").alias("libelle_commune"),
        N.code_departement("codeCommuneEtablissement").alias("code_departement"),
    )


def rich_versions_from_staging(staged: DataFrame, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """Versions computed from staged rows, which already carry commune and band.

    When rows carry the id of the load that staged them, only each siret's
    latest load is versioned: an establishment that moved to another
    department still has rows from its old department's earlier load.
    Among rows sharing a start the latest load wins; the remaining rows of
    older loads are dropped with a window over the siret, which is bounded
    once rows are unique per start and runs in the same exchange as the
    versioning windows.
    """
    has_load = C.STAGING_LOAD in staged.columns
    load = [F.col(C.STAGING_LOAD)] if has_load else []
    periods = (
        staged.where(F.col("siret").isNotNull() & N.start_in_bounds("dateDebut", run_date))
        .select(
            "siret",
            F.col("dateDebut").alias("date_debut"),
            N.etat("etatAdministratifEtablissement").alias("etat"),
            N.code_ape("activitePrincipaleEtablissement").alias("code_ape"),
            N.nomenclature("nomenclatureActivitePrincipaleEtablissement").alias("libelle_ape"),
            F.col("dateFin").alias("date_fin"),
            N.code_commune("codeCommuneEtablissement").alias("code_commune"),
            N.code_tranche("trancheEffectifsEtablissement").alias("code_tranche"),
            N.libelle_commune("libelleCommuneEtablissement").alias("libelle_commune"),
            N.code_departement("codeCommuneEtablissement").alias("code_departement"),
            *load,
        )
    )
    if not has_load:
        return versions_from_periods(one_period_per_start(periods))
    kept = one_period_per_start(periods, (C.STAGING_LOAD, *START_PREFERENCE))
    latest = F.max(C.STAGING_LOAD).over(Window.partitionBy("siret"))
    kept = kept.withColumn("__latest", latest).where(F.col(C.STAGING_LOAD) == F.col("__latest")).drop("__latest", C.STAGING_LOAD)
    return versions_from_periods(kept)


# -------------------------------------------------------------- dimensions

def dim_commune(versions: DataFrame) -> DataFrame:
    """Every commune code of the versions, its smallest name and department.

    Aggregated with partial aggregation, so a commune holding a large share
    of the versions is combined map-side.
    """
    return versions.groupBy("code_commune").agg(
        F.min("libelle_commune").alias("libelle_commune"), F.min("code_departement").alias("code_departement")
    )


def dim_activite(versions: DataFrame) -> DataFrame:
    """Every activity code of the versions with its smallest edition name."""
    return versions.groupBy("code_ape").agg(F.min("libelle_ape").alias("nomenclature"))


def dim_tranche_effectifs(versions: DataFrame) -> DataFrame:
    """Every band code of the versions with its label."""
    return versions.select("code_tranche").distinct().select("code_tranche", N.band_label("code_tranche").alias("libelle"))


def dim_date(spark, run_date: date = C.RELEASE_DATE, first: date = C.MIN_START) -> DataFrame:
    """One row per day from ``first`` to ``run_date`` with year, quarter and month.

    Built from ``spark.range`` over day offsets so the rows are generated in
    parallel on the executors rather than exploded from one array.
    """
    days = (run_date - first).days + 1
    return spark.range(0, days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_id")).select(
        "date_id",
        F.year("date_id").alias("annee"),
        F.quarter("date_id").alias("trimestre"),
        F.month("date_id").alias("mois"),
    )


# ---------------------------------------------- expected results as DuckDB SQL

# DuckDB text of the versions, written independently of the DataFrame code
# above; tests compare the two.  It ends in an open WITH list so that a query
# can append its own steps; ``suffix`` renames every step so that two
# variants can share one statement.
_VERSIONS_TEMPLATE = """
WITH stock_attr{s} AS (
    SELECT siret,
           COALESCE(codeCommuneEtablissement, '99999') AS code_commune,
           COALESCE(trancheEffectifsEtablissement, '99') AS code_tranche,
           COALESCE(UPPER(libelleCommuneEtablissement), 'Inconnu / Non renseigné') AS libelle_commune,
           COALESCE(LEFT(codeCommuneEtablissement, 2), '99') AS code_departement
    FROM etab_stock
    WHERE statutDiffusionEtablissement = 'O'{scope}
),
norm{s} AS (
    SELECT siret,
           dateDebut AS date_debut,
           CASE WHEN etatAdministratifEtablissement = 'F' THEN 'F' ELSE 'A' END AS etat,
           COALESCE(activitePrincipaleEtablissement, '00000') AS code_ape,
           COALESCE(nomenclatureActivitePrincipaleEtablissement, 'Inconnu') AS libelle_ape,
           dateFin AS date_fin
    FROM etab_history
    WHERE siret IS NOT NULL
      AND dateDebut BETWEEN DATE '1900-01-01' AND DATE '{run_date}'
),
one_per_start{s} AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY siret, date_debut
            ORDER BY etat DESC, code_ape DESC, date_fin DESC NULLS LAST, libelle_ape DESC) AS rn
        FROM norm{s})
    WHERE rn = 1
),
kept{s} AS (
    SELECT p.*, s.code_commune, s.code_tranche, s.libelle_commune, s.code_departement
    FROM one_per_start{s} p JOIN stock_attr{s} s ON p.siret = s.siret
),
marked{s} AS (
    SELECT *,
           LAG(etat) OVER (PARTITION BY siret ORDER BY date_debut) AS prev_etat,
           LAG(code_ape) OVER (PARTITION BY siret ORDER BY date_debut) AS prev_ape,
           ROW_NUMBER() OVER (PARTITION BY siret ORDER BY date_debut) AS pos
    FROM kept{s}
),
opening{s} AS (
    SELECT * FROM marked{s} WHERE pos = 1 OR etat <> prev_etat OR code_ape <> prev_ape
),
rich_versions{s} AS (
    SELECT siret,
           date_debut AS valid_from,
           LEAD(date_debut) OVER (PARTITION BY siret ORDER BY date_debut) AS valid_to,
           etat, code_ape, code_commune, code_tranche,
           libelle_ape, libelle_commune, code_departement
    FROM opening{s}
),
versions{s} AS (
    SELECT siret, valid_from, valid_to, valid_to IS NULL AS is_current,
           etat, code_ape, code_commune, code_tranche
    FROM rich_versions{s}
),
dim_commune{s} AS (
    SELECT code_commune, MIN(libelle_commune) AS libelle_commune, MIN(code_departement) AS code_departement
    FROM rich_versions{s} GROUP BY code_commune
),
dim_activite{s} AS (
    SELECT code_ape, MIN(libelle_ape) AS nomenclature FROM rich_versions{s} GROUP BY code_ape
),
dim_tranche_effectifs{s} AS (
    SELECT DISTINCT code_tranche,
           CASE code_tranche
               WHEN 'NN' THEN 'non renseigné' WHEN '00' THEN '0 salarié' WHEN '01' THEN '1-2'
               WHEN '02' THEN '3-5' WHEN '03' THEN '6-9' WHEN '11' THEN '10-19'
               WHEN '12' THEN '20-49' WHEN '21' THEN '50-99' WHEN '22' THEN '100-199'
               WHEN '31' THEN '200-249' WHEN '32' THEN '250-499' WHEN '41' THEN '500-999'
               WHEN '42' THEN '1000-1999' WHEN '51' THEN '2000-4999' WHEN '52' THEN '5000-9999'
               WHEN '53' THEN '10000+' ELSE 'Inconnu / Non renseigné' END AS libelle
    FROM rich_versions{s}
)"""


def versions_cte(scope: tuple[str, ...] = (), run_date: str = "2026-07-01", suffix: str = "", first: bool = True) -> str:
    """DuckDB SQL steps computing the versions for a scope and run date."""
    scope_sql = ""
    if scope:
        codes = ", ".join(f"'{c}'" for c in scope)
        scope_sql = f"\n      AND LEFT(codeCommuneEtablissement, 2) IN ({codes})"
    text = _VERSIONS_TEMPLATE.format(s=suffix, scope=scope_sql, run_date=run_date)
    return text if first else text.replace("\nWITH ", ",\n", 1)


VERSIONS_CTE = versions_cte()

SCD2_VERSIONS_SQL = VERSIONS_CTE + "\nSELECT * FROM versions"
DIM_COMMUNE_SQL = VERSIONS_CTE + "\nSELECT * FROM dim_commune"
DIM_ACTIVITE_SQL = VERSIONS_CTE + "\nSELECT * FROM dim_activite"
DIM_TRANCHE_EFFECTIFS_SQL = VERSIONS_CTE + "\nSELECT * FROM dim_tranche_effectifs"


# ------------------------------------------------------------------- jobs

def _sources(spark, source_dir):
    from chronostar.sources.register import Register

    reg = Register(spark, source_dir)
    return reg.stock, reg.history


def scd2_versions_job(spark, source_dir: str, scope: Scope = None, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """Versions of every publishable establishment of the register in ``source_dir``."""
    return scd2_versions(*_sources(spark, source_dir), scope, run_date)


def scd2_versions_as_coded_job(spark, source_dir: str) -> DataFrame:
    """Versions whose end is the next kept period instead of the next change (for comparison)."""
    return scd2_versions_ending_at_next_period(*_sources(spark, source_dir))


def change_points_job(spark, source_dir: str) -> DataFrame:
    """Kept periods that open a version (first period, or state or activity changed)."""
    return change_points(*_sources(spark, source_dir))


def period_intervals_job(spark, source_dir: str) -> DataFrame:
    """Each kept period ended by the next kept start, against the recorded end."""
    return period_intervals(*_sources(spark, source_dir))


def valid_periods_job(spark, source_dir: str, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """History rows with a known siret and a start from 1900-01-01 to the run date."""
    history = _sources(spark, source_dir)[1]
    return valid_periods(history, run_date).select(
        "siret", "dateDebut", "etatAdministratifEtablissement", "activitePrincipaleEtablissement"
    )


def dim_commune_job(spark, source_dir: str) -> DataFrame:
    """Commune dimension of the versions: one name and the department per code."""
    return dim_commune(rich_versions(*_sources(spark, source_dir)))


def dim_activite_job(spark, source_dir: str) -> DataFrame:
    """Activity dimension of the versions: the edition name per code."""
    return dim_activite(rich_versions(*_sources(spark, source_dir)))


def dim_tranche_effectifs_job(spark, source_dir: str) -> DataFrame:
    """Headcount-band dimension of the versions with labels."""
    return dim_tranche_effectifs(rich_versions(*_sources(spark, source_dir)))


CHANGE_POINTS_SQL = VERSIONS_CTE + "\nSELECT siret, date_debut, etat, code_ape FROM opening"

SCD2_VERSIONS_AS_CODED_SQL = VERSIONS_CTE + """,
ended AS (SELECT *, LEAD(date_debut) OVER (PARTITION BY siret ORDER BY date_debut) AS next_start FROM marked)
SELECT siret, date_debut AS valid_from, next_start AS valid_to, next_start IS NULL AS is_current,
       etat, code_ape, code_commune, code_tranche
FROM ended WHERE pos = 1 OR etat <> prev_etat OR code_ape <> prev_ape"""

PERIOD_INTERVALS_SQL = VERSIONS_CTE + """,
ended AS (SELECT *, LEAD(date_debut) OVER (PARTITION BY siret ORDER BY date_debut) AS next_start FROM kept)
SELECT siret, date_debut, next_start, next_start IS NULL AS is_last, date_fin AS source_fin,
       COALESCE((date_fin IS NULL AND next_start IS NULL) OR date_fin + 1 = next_start, FALSE) AS consistent
FROM ended"""

VALID_PERIODS_SQL = """
SELECT siret, dateDebut, etatAdministratifEtablissement, activitePrincipaleEtablissement
FROM etab_history
WHERE siret IS NOT NULL AND dateDebut BETWEEN DATE '1900-01-01' AND DATE '2026-07-01'"""
