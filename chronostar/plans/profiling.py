"""Feasibility profiling and consistency checks of the raw sources.

Everything here reads the register as delivered, before any versioning:
volumes in a scope, placeholder values, implausible dates, conflicting
labels and disagreements between the stock and the history.  Counts that
belong together are computed in one aggregate over one scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar import contract as C
from chronostar.functions import normalize as N
from chronostar.functions.scope import Scope, in_scope
from chronostar.operators import scd2
from chronostar.operators.counts import side_by_side
from chronostar.sources.register import Register

# Bounds of the implausible-date profile.
ABERRANT_START_BEFORE = date(1900, 1, 1)
ABERRANT_END_AFTER = date(2100, 1, 1)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _aberrant() -> Column:
    return (F.col("dateDebut") < F.lit(ABERRANT_START_BEFORE)) | (F.col("dateFin") > F.lit(ABERRANT_END_AFTER))


def aberrant_dates(history: DataFrame) -> DataFrame:
    """Every period starting before 1900 or ending after 2100; NULL never qualifies."""
    return history.where(_aberrant()).select("siret", "dateDebut", "dateFin")


def sentinel_counts(stock: DataFrame, history: DataFrame) -> DataFrame:
    """Rows holding a register placeholder: ``NN`` bands and ``[ND]`` names."""
    nn = stock.agg(_count_if(F.col("trancheEffectifsEtablissement") == F.lit(C.NOT_REPORTED_BAND)).alias("n")).select(
        F.lit("etab_stock").alias("table_name"), F.lit("trancheEffectifsEtablissement").alias("column_name"),
        F.lit(C.NOT_REPORTED_BAND).alias("value"), "n",
    )
    nd = history.agg(_count_if(F.col("denominationUsuelleEtablissement") == F.lit(C.NOT_PUBLISHED)).alias("n")).select(
        F.lit("etab_history").alias("table_name"), F.lit("denominationUsuelleEtablissement").alias("column_name"),
        F.lit(C.NOT_PUBLISHED).alias("value"), "n",
    )
    return nn.unionByName(nd)


def _stock_counts(stock: DataFrame, scope: Scope) -> DataFrame:
    """Stock volumes and placeholder bands, all in one scan."""
    publishable = (F.col("statutDiffusionEtablissement") == F.lit(C.PUBLISHABLE)) & in_scope("codeCommuneEtablissement", scope)
    return stock.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(publishable).alias("publishable"),
        _count_if(publishable & (F.col("etatAdministratifEtablissement") == F.lit("A"))).alias("publishable_active"),
        _count_if(F.col("trancheEffectifsEtablissement") == F.lit(C.NOT_REPORTED_BAND)).alias("nn_bands"),
    )


def stock_volumetry(stock: DataFrame, scope: Scope) -> DataFrame:
    """Stock rows overall, publishable in scope, and publishable and active in scope."""
    return _stock_counts(stock, scope).drop("nn_bands")


def _periods_per_siret(history: DataFrame) -> DataFrame:
    # Pre-aggregating per siret turns a heavy establishment into one row
    # before any join.
    return history.groupBy("siret").agg(F.count(F.lit(1)).alias("n"))


def _period_counts(stock: DataFrame, history: DataFrame, scope: Scope) -> DataFrame:
    """Periods overall and of in-scope establishments, from one scan of the history."""
    in_scope_sirets = (
        stock.where(in_scope("codeCommuneEtablissement", scope))
        .select("siret", F.lit(True).alias("in_scope"))
    )
    per_siret = _periods_per_siret(history)
    return per_siret.join(in_scope_sirets, "siret", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("periods"),
        F.coalesce(F.sum(F.when(F.col("in_scope"), F.col("n"))), F.lit(0)).cast("long").alias("periods_in_scope"),
    )


def period_volumetry(stock: DataFrame, history: DataFrame, scope: Scope) -> DataFrame:
    """History periods overall and of establishments in scope, any diffusion status."""
    return _period_counts(stock, history, scope)


def source_profiling(stock: DataFrame, history: DataFrame, scope: Scope) -> DataFrame:
    """One-row feasibility profile of both sources."""
    s = _stock_counts(stock, scope).withColumnRenamed("total", "stock_rows").withColumnRenamed(
        "publishable", "publishable_in_scope").withColumnRenamed("publishable_active", "active_publishable_in_scope")
    h = history.agg(
        _count_if(F.col("denominationUsuelleEtablissement") == F.lit(C.NOT_PUBLISHED)).alias("nd_names"),
        _count_if(_aberrant()).alias("aberrant_periods"),
    )
    p = _period_counts(stock, history, scope)
    return side_by_side(s, p, h).select(
        "stock_rows", "publishable_in_scope", "active_publishable_in_scope", "periods", "periods_in_scope",
        "nn_bands", "nd_names", "aberrant_periods",
    )


def volumetry_by_department(stock: DataFrame, history: DataFrame) -> DataFrame:
    """Per department of the stock: rows, publishable, active publishable, and their periods."""
    st = stock.select(
        "siret",
        F.substring("codeCommuneEtablissement", 1, 2).alias("code_departement"),
        (F.col("statutDiffusionEtablissement") == F.lit(C.PUBLISHABLE)).alias("pub"),
        (F.col("etatAdministratifEtablissement") == F.lit("A")).alias("act"),
    )
    with_periods = st.join(_periods_per_siret(history), "siret", "left")
    return with_periods.groupBy("code_departement").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        _count_if(F.col("pub")).alias("publishable"),
        _count_if(F.col("pub") & F.col("act")).alias("active_publishable"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("periods"),
    )


def latest_period_per_entity(history: DataFrame) -> DataFrame:
    """The most recent dated period of each siret, no date bounds, as a grouped max."""
    dated = history.where(F.col("dateDebut").isNotNull()).select(
        "siret", "dateDebut", "dateFin", "etatAdministratifEtablissement", "activitePrincipaleEtablissement"
    )
    return scd2.one_row_per(
        dated, ("siret",), ("dateDebut", "etatAdministratifEtablissement", "activitePrincipaleEtablissement", "dateFin")
    ).select("siret", "dateDebut", "dateFin", "etatAdministratifEtablissement", "activitePrincipaleEtablissement")


def history_stock_reconciliation(stock: DataFrame, history: DataFrame) -> DataFrame:
    """Sirets whose stock row disagrees with the latest history period."""
    latest = latest_period_per_entity(history)
    s = stock.select(
        "siret",
        F.col("etatAdministratifEtablissement").alias("stock_etat"),
        F.col("activitePrincipaleEtablissement").alias("stock_code"),
        F.col("dateDebut").alias("stock_debut"),
    )
    h = latest.select(
        "siret",
        F.col("etatAdministratifEtablissement").alias("history_etat"),
        F.col("activitePrincipaleEtablissement").alias("history_code"),
        F.col("dateDebut").alias("history_debut"),
    )
    differs = (
        ~F.col("stock_etat").eqNullSafe(F.col("history_etat"))
        | ~F.col("stock_code").eqNullSafe(F.col("history_code"))
        | ~F.col("stock_debut").eqNullSafe(F.col("history_debut"))
    )
    return s.join(h, "siret", "inner").where(differs).select(
        "siret", "stock_etat", "history_etat", "stock_code", "history_code", "stock_debut", "history_debut"
    )


def duplicate_start_periods(history: DataFrame) -> DataFrame:
    """(siret, start) pairs held by several rows, with how many (state, activity) values compete."""
    return (
        history.where(F.col("dateDebut").isNotNull())
        .groupBy("siret", "dateDebut")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct("etatAdministratifEtablissement", "activitePrincipaleEtablissement")).alias("n_variants"),
        )
        .where(F.col("n_rows") > 1)
    )


def orphan_periods(stock: DataFrame, history: DataFrame) -> DataFrame:
    """History sirets with no stock row, and their number of periods."""
    return (
        _periods_per_siret(history)
        .join(stock.select("siret"), "siret", "left_anti")
        .select("siret", F.col("n").alias("n_periods"))
    )


def commune_label_conflicts(stock: DataFrame) -> DataFrame:
    """Commune codes given more than one name; NULL counts as a name."""
    return (
        stock.where(F.col("codeCommuneEtablissement").isNotNull())
        .groupBy("codeCommuneEtablissement")
        .agg(
            F.countDistinct(F.struct("libelleCommuneEtablissement")).alias("n_labels"),
            F.countDistinct(F.struct(F.upper("libelleCommuneEtablissement"))).alias("n_labels_upper"),
        )
        .where(F.col("n_labels") > 1)
    )


def activity_edition_conflicts(history: DataFrame) -> DataFrame:
    """Activity codes seen under more than one classification edition.

    The set of editions per code is collected after map-side de-duplication,
    so its size is the number of distinct edition names, not of rows.
    """
    return (
        history.where(F.col("activitePrincipaleEtablissement").isNotNull())
        .groupBy("activitePrincipaleEtablissement")
        .agg(
            F.sort_array(F.collect_set("nomenclatureActivitePrincipaleEtablissement")).alias("editions"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.size("editions") > 1)
    )


def approx_entities_per_sector(history: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct sirets per raw activity code.

    Each code gets a theta sketch of at most ``2**log_entries`` sirets: exact
    up to about that many, within about 1% beyond, and of bounded size however
    many rows a code holds.
    """
    coded = history.where(F.col("activitePrincipaleEtablissement").isNotNull() & F.col("siret").isNotNull())
    return coded.groupBy("activitePrincipaleEtablissement").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("siret", log_entries)).cast("double").alias("approx_sirets")
    )


def quarantine_bad_periods(history: DataFrame, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """Every history row versioning would reject, with the first failing check.

    Repeated starts: each (siret, start) keeps one row and every further row
    is listed as ``duplicate_start``.  As such rows are listed by siret and
    start alone, they are counted and written out that often, in runs, so
    that a start shared by very many rows is never held as a whole.
    """
    reason = (
        F.when(F.col("siret").isNull(), F.lit("null_siret"))
        .when(~N.is_valid_siret("siret"), F.lit("bad_siret"))
        .when(F.col("dateDebut").isNull(), F.lit("null_start"))
        .when(F.col("dateDebut") < F.lit(C.MIN_START), F.lit("start_before_1900"))
        .when(F.col("dateDebut") > F.lit(run_date), F.lit("start_after_run_date"))
    )
    rows = history.select("siret", "dateDebut", reason.alias("reason"))
    failed = rows.where(F.col("reason").isNotNull()).select("siret", "dateDebut", "reason")
    passing = rows.where(F.col("reason").isNull())
    first, run = F.lit(1).cast("long"), F.lit(10_000).cast("long")
    further = passing.groupBy("siret", "dateDebut").agg((F.count(F.lit(1)) - 1).alias("further")).where("further > 0")
    runs = further.withColumn("at", F.explode(F.sequence(first, F.col("further"), run)))
    each = runs.withColumn("nth", F.explode(F.sequence(F.col("at"), F.least(F.col("at") + run - 1, F.col("further")))))
    extra = each.select("siret", "dateDebut", F.lit("duplicate_start").alias("reason"))
    return failed.unionByName(extra)


# ------------------------------------------------------------------- jobs

def aberrant_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """History periods starting before 1900 or ending after 2100."""
    return aberrant_dates(Register(spark, source_dir).history)


def sentinel_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows holding the NN band or the [ND] name placeholder."""
    reg = Register(spark, source_dir)
    return sentinel_counts(reg.stock, reg.history)


def stock_volumetry_job(spark: SparkSession, source_dir: str, scope: Scope = "69") -> DataFrame:
    """Stock rows overall, publishable in department 69, and also active."""
    return stock_volumetry(Register(spark, source_dir).stock, scope)


def period_volumetry_job(spark: SparkSession, source_dir: str, scope: Scope = "69") -> DataFrame:
    """History periods overall and of establishments in department 69."""
    reg = Register(spark, source_dir)
    return period_volumetry(reg.stock, reg.history, scope)


def source_profiling_job(spark: SparkSession, source_dir: str, scope: Scope = "ARA") -> DataFrame:
    """One-row feasibility profile of both sources for region ARA."""
    reg = Register(spark, source_dir)
    return source_profiling(reg.stock, reg.history, scope)


def volumetry_by_department_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock rows, publishable and active establishments, and periods per department."""
    reg = Register(spark, source_dir)
    return volumetry_by_department(reg.stock, reg.history)


def latest_period_per_entity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent dated history period of each siret."""
    return latest_period_per_entity(Register(spark, source_dir).history)


def history_stock_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sirets whose stock row disagrees with their latest history period."""
    reg = Register(spark, source_dir)
    return history_stock_reconciliation(reg.stock, reg.history)


def duplicate_start_periods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Siret and start pairs held by several history rows."""
    return duplicate_start_periods(Register(spark, source_dir).history)


def orphan_periods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """History sirets with no stock row, with their number of periods."""
    reg = Register(spark, source_dir)
    return orphan_periods(reg.stock, reg.history)


def commune_label_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commune codes the stock gives more than one name."""
    return commune_label_conflicts(Register(spark, source_dir).stock)


def activity_edition_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity codes seen under more than one classification edition."""
    return activity_edition_conflicts(Register(spark, source_dir).history)


def approx_entities_per_sector_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct sirets per raw activity code, within 5%."""
    return approx_entities_per_sector(Register(spark, source_dir).history)


# ---------------------------------------------- expected results as DuckDB SQL

_ARA = "('01','03','07','15','26','38','42','43','63','69','73','74')"

ABERRANT_DATES_SQL = """
SELECT siret, dateDebut, dateFin FROM etab_history
WHERE dateDebut < DATE '1900-01-01' OR dateFin > DATE '2100-01-01'"""

SENTINEL_COUNTS_SQL = """
SELECT 'etab_stock' AS table_name, 'trancheEffectifsEtablissement' AS column_name, 'NN' AS value,
       COUNT(*) FILTER (WHERE trancheEffectifsEtablissement = 'NN') AS n FROM etab_stock
UNION ALL
SELECT 'etab_history', 'denominationUsuelleEtablissement', '[ND]',
       COUNT(*) FILTER (WHERE denominationUsuelleEtablissement = '[ND]') FROM etab_history"""

STOCK_VOLUMETRY_SQL = """
SELECT COUNT(*) AS total,
       COUNT(*) FILTER (WHERE statutDiffusionEtablissement = 'O' AND LEFT(codeCommuneEtablissement, 2) = '69') AS publishable,
       COUNT(*) FILTER (WHERE statutDiffusionEtablissement = 'O' AND LEFT(codeCommuneEtablissement, 2) = '69'
                        AND etatAdministratifEtablissement = 'A') AS publishable_active
FROM etab_stock"""

PERIOD_VOLUMETRY_SQL = """
SELECT (SELECT COUNT(*) FROM etab_history) AS periods,
       (SELECT COUNT(*) FROM etab_history h WHERE h.siret IN
           (SELECT siret FROM etab_stock WHERE LEFT(codeCommuneEtablissement, 2) = '69')) AS periods_in_scope"""

SOURCE_PROFILING_SQL = f"""
SELECT (SELECT COUNT(*) FROM etab_stock) AS stock_rows,
       (SELECT COUNT(*) FROM etab_stock WHERE statutDiffusionEtablissement = 'O'
           AND LEFT(codeCommuneEtablissement, 2) IN {_ARA}) AS publishable_in_scope,
       (SELECT COUNT(*) FROM etab_stock WHERE statutDiffusionEtablissement = 'O'
           AND LEFT(codeCommuneEtablissement, 2) IN {_ARA} AND etatAdministratifEtablissement = 'A') AS active_publishable_in_scope,
       (SELECT COUNT(*) FROM etab_history) AS periods,
       (SELECT COUNT(*) FROM etab_history WHERE siret IN
           (SELECT siret FROM etab_stock WHERE LEFT(codeCommuneEtablissement, 2) IN {_ARA})) AS periods_in_scope,
       (SELECT COUNT(*) FROM etab_stock WHERE trancheEffectifsEtablissement = 'NN') AS nn_bands,
       (SELECT COUNT(*) FROM etab_history WHERE denominationUsuelleEtablissement = '[ND]') AS nd_names,
       (SELECT COUNT(*) FROM etab_history WHERE dateDebut < DATE '1900-01-01' OR dateFin > DATE '2100-01-01') AS aberrant_periods"""

VOLUMETRY_BY_DEPARTMENT_SQL = """
WITH s AS (SELECT siret, LEFT(codeCommuneEtablissement, 2) AS code_departement,
                  statutDiffusionEtablissement = 'O' AS pub, etatAdministratifEtablissement = 'A' AS act
           FROM etab_stock),
p AS (SELECT siret, COUNT(*) AS n FROM etab_history GROUP BY siret)
SELECT code_departement, COUNT(*) AS stock_rows, COUNT(*) FILTER (WHERE pub) AS publishable,
       COUNT(*) FILTER (WHERE pub AND act) AS active_publishable, CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS periods
FROM s LEFT JOIN p USING (siret) GROUP BY code_departement"""

LATEST_PERIOD_PER_ENTITY_SQL = """
SELECT siret, dateDebut, dateFin, etatAdministratifEtablissement, activitePrincipaleEtablissement FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY siret ORDER BY dateDebut DESC,
        etatAdministratifEtablissement DESC NULLS LAST, activitePrincipaleEtablissement DESC NULLS LAST,
        dateFin DESC NULLS LAST) AS rn
    FROM etab_history WHERE dateDebut IS NOT NULL)
WHERE rn = 1"""

HISTORY_STOCK_RECONCILIATION_SQL = """
WITH latest AS (""" + LATEST_PERIOD_PER_ENTITY_SQL + """)
SELECT s.siret, s.etatAdministratifEtablissement AS stock_etat, l.etatAdministratifEtablissement AS history_etat,
       s.activitePrincipaleEtablissement AS stock_code, l.activitePrincipaleEtablissement AS history_code,
       s.dateDebut AS stock_debut, l.dateDebut AS history_debut
FROM etab_stock s JOIN latest l ON s.siret = l.siret
WHERE s.etatAdministratifEtablissement IS DISTINCT FROM l.etatAdministratifEtablissement
   OR s.activitePrincipaleEtablissement IS DISTINCT FROM l.activitePrincipaleEtablissement
   OR s.dateDebut IS DISTINCT FROM l.dateDebut"""

DUPLICATE_START_PERIODS_SQL = """
SELECT siret, dateDebut, COUNT(*) AS n_rows,
       COUNT(DISTINCT (etatAdministratifEtablissement, activitePrincipaleEtablissement)) AS n_variants
FROM etab_history WHERE dateDebut IS NOT NULL
GROUP BY siret, dateDebut HAVING COUNT(*) > 1"""

ORPHAN_PERIODS_SQL = """
SELECT siret, COUNT(*) AS n_periods FROM etab_history
WHERE siret NOT IN (SELECT siret FROM etab_stock) GROUP BY siret"""

COMMUNE_LABEL_CONFLICTS_SQL = """
SELECT codeCommuneEtablissement,
       COUNT(DISTINCT ROW(libelleCommuneEtablissement)) AS n_labels,
       COUNT(DISTINCT ROW(UPPER(libelleCommuneEtablissement))) AS n_labels_upper
FROM etab_stock WHERE codeCommuneEtablissement IS NOT NULL
GROUP BY codeCommuneEtablissement HAVING COUNT(DISTINCT ROW(libelleCommuneEtablissement)) > 1"""

ACTIVITY_EDITION_CONFLICTS_SQL = """
SELECT activitePrincipaleEtablissement,
       list_sort(list_distinct(list(nomenclatureActivitePrincipaleEtablissement))) AS editions,
       COUNT(*) AS n_rows
FROM etab_history WHERE activitePrincipaleEtablissement IS NOT NULL
GROUP BY activitePrincipaleEtablissement
HAVING COUNT(DISTINCT nomenclatureActivitePrincipaleEtablissement) > 1"""
