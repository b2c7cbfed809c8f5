"""Acquisition: scope and privacy filters on the stock, and the staged periods.

Staging is the history joined to the publishable, in-scope stock, keeping
only the columns versioning needs plus the stock's commune and band.  The
scope predicate is an OR of ``startswith`` on the commune code, which the
Parquet reader receives as pushed filters.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar import contract as C
from chronostar.functions import normalize as N
from chronostar.functions.naming import camel_case_columns
from chronostar.functions.scope import Scope, in_scope, parse_scope
from chronostar.operators.merge import likely_in
from chronostar.operators.ranking import first_n_keys
from chronostar.plans import versioning as V
from chronostar.sources.register import Register


def scope_filter_stock(stock: DataFrame, scope: Scope) -> DataFrame:
    """Stock rows whose commune code starts with a scope department."""
    return stock.where(in_scope("codeCommuneEtablissement", scope))


def publishable_stock(stock: DataFrame) -> DataFrame:
    """Stock rows that may be published, without name, sign or address columns."""
    return V.publishable_stock(stock).select(
        "siret", "codeCommuneEtablissement", "libelleCommuneEtablissement",
        "trancheEffectifsEtablissement", "etatAdministratifEtablissement",
    )


def enrich_history(stock: DataFrame, history: DataFrame, scope: Scope = None) -> DataFrame:
    """Periods of publishable, in-scope establishments with their commune and band.

    One row per history row, repeats kept; periods without a qualifying stock
    row are dropped by the inner join.  With a scope, the periods of most other
    establishments are dropped before the join shuffles them.
    """
    attrs = V.publishable_stock(stock, scope).select("siret", *C.STAGING_STOCK_COLUMNS)
    periods = history.select(*C.STAGING_HISTORY_COLUMNS)
    if parse_scope(scope):
        periods = likely_in(periods, attrs, "siret")
    return periods.join(attrs, "siret", "inner").select(*C.STAGING_COLUMNS)


def with_partition(staged: DataFrame) -> DataFrame:
    """Add the staging partition column: the raw commune code's first two characters."""
    return staged.withColumn(C.STAGING_PARTITION, F.substring("codeCommuneEtablissement", 1, 2))


def first_n_entities(staged: DataFrame, n: int = 20) -> DataFrame:
    """All staged rows of the ``n`` smallest sirets, to seed a small test copy.

    The chosen keys are at most ``n`` rows, a bound fixed by the caller, so
    they are broadcast: the rows are then selected without shuffling the
    staged periods, and finding the keys reads only the siret columns.
    """
    return staged.join(F.broadcast(first_n_keys(staged, "siret", n)), "siret", "left_semi")


def single_period_entities(staged: DataFrame, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """Sirets with exactly one staged row starting before ``run_date``; repeats count."""
    return (
        staged.where(F.col("dateDebut") < F.lit(run_date))
        .groupBy("siret")
        .agg(F.count(F.lit(1)).alias("n"), F.min("dateDebut").alias("date_initiale"))
        .where(F.col("n") == 1)
        .select("siret", "date_initiale")
    )


def clean_stock_columns(stock: DataFrame) -> DataFrame:
    """Tidy raw stock columns; NULL stays NULL in every column.

    Dates that are not valid calendar dates become NULL (``try_cast``); the
    commune is left-padded with zeros only when shorter than five characters,
    because ``lpad`` would also truncate longer values.
    """
    commune = F.col("codeCommuneEtablissement")
    return stock.select(
        F.col("siret").cast("string").alias("siret"),
        F.col("dateCreationEtablissement").try_cast("date").alias("date_creation"),
        F.substring("etatAdministratifEtablissement", 1, 2).alias("etat"),
        F.when(F.length(commune) < 5, F.lpad(commune, 5, "0")).otherwise(commune).alias("code_commune"),
    )


def decode_size_band(stock: DataFrame) -> DataFrame:
    """Band codes of the stock (NULL as ``99``) with label and row count."""
    code = N.code_tranche("trancheEffectifsEtablissement")
    return (
        stock.groupBy(code.alias("code_tranche"))
        .agg(F.count(F.lit(1)).alias("n_stock"))
        .select("code_tranche", N.band_label("code_tranche").alias("libelle"), "n_stock")
    )


# ------------------------------------------------------------------- jobs

def scope_filter_stock_job(spark: SparkSession, source_dir: str, scope: Scope = ("2A", "69", "97")) -> DataFrame:
    """Stock rows (siret, commune) in departments 2A, 69 and 97."""
    return scope_filter_stock(Register(spark, source_dir).stock, scope).select("siret", "codeCommuneEtablissement")


def publishable_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows with diffusion status exactly O, without personal columns."""
    return publishable_stock(Register(spark, source_dir).stock)


def enrich_history_job(spark: SparkSession, source_dir: str, scope: Scope = "ARA") -> DataFrame:
    """Periods of publishable establishments of region ARA with their commune and band."""
    reg = Register(spark, source_dir)
    return enrich_history(reg.stock, reg.history, scope)


def staged_rows(spark: SparkSession, source_dir: str, scope: Scope = None) -> DataFrame:
    reg = Register(spark, source_dir)
    return enrich_history(reg.stock, reg.history, scope)


def first_n_entities_job(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """All staged rows of the 20 smallest sirets."""
    return first_n_entities(staged_rows(spark, source_dir), n)


def single_period_entities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sirets with exactly one period starting before the run date."""
    return single_period_entities(staged_rows(spark, source_dir))


def normalize_periods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows cast, renamed and defaulted into the versioning shape, with band label and department."""
    return V.normalize_staged(staged_rows(spark, source_dir))


def camel_case_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised periods with camelCase column names."""
    return camel_case_columns(V.normalize_staged(staged_rows(spark, source_dir)))


def clean_stock_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock ids, creation date, state and commune tidied; NULL stays NULL."""
    return clean_stock_columns(Register(spark, source_dir).stock)


def decode_size_band_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Band codes of the stock with label and row count."""
    return decode_size_band(Register(spark, source_dir).stock)


# ---------------------------------------------- expected results as DuckDB SQL

_STAGED_ALL = """
WITH staged AS (
    SELECT h.siret, h.dateDebut, h.dateFin, h.etatAdministratifEtablissement,
           h.activitePrincipaleEtablissement, h.nomenclatureActivitePrincipaleEtablissement,
           s.codeCommuneEtablissement, s.libelleCommuneEtablissement, s.trancheEffectifsEtablissement
    FROM etab_history h JOIN etab_stock s ON h.siret = s.siret
    WHERE s.statutDiffusionEtablissement = 'O'
)"""

SCOPE_FILTER_STOCK_SQL = """
SELECT siret, codeCommuneEtablissement FROM etab_stock
WHERE LEFT(codeCommuneEtablissement, 2) IN ('2A', '69', '97')"""

PUBLISHABLE_STOCK_SQL = """
SELECT siret, codeCommuneEtablissement, libelleCommuneEtablissement,
       trancheEffectifsEtablissement, etatAdministratifEtablissement
FROM etab_stock WHERE statutDiffusionEtablissement = 'O'"""

ENRICH_HISTORY_SQL = _STAGED_ALL + """
SELECT * FROM staged
WHERE LEFT(codeCommuneEtablissement, 2) IN ('01','03','07','15','26','38','42','43','63','69','73','74')"""

FIRST_N_ENTITIES_SQL = _STAGED_ALL + """
SELECT * FROM staged WHERE siret IN (SELECT DISTINCT siret FROM staged ORDER BY siret LIMIT 20)"""

SINGLE_PERIOD_ENTITIES_SQL = _STAGED_ALL + """
SELECT siret, MIN(dateDebut) AS date_initiale FROM staged
WHERE dateDebut < DATE '2026-07-01' GROUP BY siret HAVING COUNT(*) = 1"""

NORMALIZE_PERIODS_SQL = _STAGED_ALL + """
SELECT siret, dateDebut AS date_debut,
       CASE WHEN etatAdministratifEtablissement = 'F' THEN 'F' ELSE 'A' END AS etat,
       COALESCE(activitePrincipaleEtablissement, '00000') AS code_ape,
       COALESCE(codeCommuneEtablissement, '99999') AS code_commune,
       COALESCE(nomenclatureActivitePrincipaleEtablissement, 'Inconnu') AS libelle_ape,
       COALESCE(trancheEffectifsEtablissement, '99') AS code_tranche,
       CASE COALESCE(trancheEffectifsEtablissement, '99')
           WHEN 'NN' THEN 'non renseigné' WHEN '00' THEN '0 salarié' WHEN '01' THEN '1-2'
           WHEN '02' THEN '3-5' WHEN '03' THEN '6-9' WHEN '11' THEN '10-19'
           WHEN '12' THEN '20-49' WHEN '21' THEN '50-99' WHEN '22' THEN '100-199'
           WHEN '31' THEN '200-249' WHEN '32' THEN '250-499' WHEN '41' THEN '500-999'
           WHEN '42' THEN '1000-1999' WHEN '51' THEN '2000-4999' WHEN '52' THEN '5000-9999'
           WHEN '53' THEN '10000+' ELSE 'Inconnu / Non renseigné' END AS effectif_libelle,
       COALESCE(UPPER(libelleCommuneEtablissement), 'Inconnu / Non renseigné') AS libelle_commune,
       COALESCE(LEFT(codeCommuneEtablissement, 2), '99') AS code_departement
FROM staged"""

CAMEL_CASE_COLUMNS_SQL = """
SELECT siret, date_debut AS dateDebut, etat, code_ape AS codeApe, code_commune AS codeCommune,
       libelle_ape AS libelleApe, code_tranche AS codeTranche, effectif_libelle AS effectifLibelle,
       libelle_commune AS libelleCommune, code_departement AS codeDepartement
FROM (""" + NORMALIZE_PERIODS_SQL + ")"

CLEAN_STOCK_COLUMNS_SQL = """
SELECT siret, dateCreationEtablissement AS date_creation,
       LEFT(etatAdministratifEtablissement, 2) AS etat,
       CASE WHEN LENGTH(codeCommuneEtablissement) < 5 THEN LPAD(codeCommuneEtablissement, 5, '0')
            ELSE codeCommuneEtablissement END AS code_commune
FROM etab_stock"""

DECODE_SIZE_BAND_SQL = """
SELECT code_tranche,
       CASE code_tranche
           WHEN 'NN' THEN 'non renseigné' WHEN '00' THEN '0 salarié' WHEN '01' THEN '1-2'
           WHEN '02' THEN '3-5' WHEN '03' THEN '6-9' WHEN '11' THEN '10-19'
           WHEN '12' THEN '20-49' WHEN '21' THEN '50-99' WHEN '22' THEN '100-199'
           WHEN '31' THEN '200-249' WHEN '32' THEN '250-499' WHEN '41' THEN '500-999'
           WHEN '42' THEN '1000-1999' WHEN '51' THEN '2000-4999' WHEN '52' THEN '5000-9999'
           WHEN '53' THEN '10000+' ELSE 'Inconnu / Non renseigné' END AS libelle,
       COUNT(*) AS n_stock
FROM (SELECT COALESCE(trancheEffectifsEtablissement, '99') AS code_tranche FROM etab_stock)
GROUP BY code_tranche"""
