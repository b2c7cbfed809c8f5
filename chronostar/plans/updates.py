"""Monthly reloads: merge periods delivered by later releases into the versions.

A delivered row is applicable when its siret is exactly 14 ASCII digits and
its start is known; other rows are quarantined with a reason.  An applicable
row replaces every history row of the same siret and start; among delivered
rows sharing both, the latest delivery wins, then the greatest (state,
activity), then the greatest (status, commune, band) as delivered.  History rows take their publishability, commune and band from
the stock; delivered rows from their own columns.  Every siret touched by an
applicable row gets the versions a full rebuild on the merged periods would
give; all other sirets keep their stored versions.  A warehouse of some
departments holds the establishments that are there at present, as their latest
delivery says: who moves in brings all versions, who moves out takes them along.

Scale notes: only the touched sirets are re-versioned.  Their history is
selected with a semi-join on siret, replacement is an anti-join on the
unique (siret, start) key, and the fact is merged with an anti-join on
siret, so the cost grows with the size of the delivery and the fact, never
with a product of the two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar import contract as C
from chronostar.functions import normalize as N
from chronostar.functions.scope import Scope, in_scope, parse_scope
from chronostar.operators import scd2
from chronostar.operators.merge import insert_if_absent, matching
from chronostar.plans import versioning as V
from chronostar.plans.checks import StarTables
from chronostar.plans.star import Star
from chronostar.sources.register import Register

# Reasons of the update quarantine, in the order they are checked.
BAD_SIRET_REASON = "bad_siret"
NULL_START_REASON = "null_start"
OUT_OF_RANGE_REASON = "start_out_of_range"


def quarantine_reason(run_date: date) -> F.Column:
    """First failing check of a delivered row, NULL when it passes."""
    return (
        F.when(~N.is_valid_siret("siret"), F.lit(BAD_SIRET_REASON))
        .when(F.col("dateDebut").isNull(), F.lit(NULL_START_REASON))
        .when(~N.start_in_bounds("dateDebut", run_date), F.lit(OUT_OF_RANGE_REASON))
    )


def update_quarantine(updates: DataFrame, run_date: date = C.UPDATES_RUN_DATE) -> DataFrame:
    """Every delivered row that cannot be applied, repeats listed, with its reason.

    Restricted rows are not quarantined: they are applicable and filtered
    out of the versions by the privacy rule.
    """
    return (
        updates.select("siret", "dateDebut", F.col("dateDernierTraitementEtablissement").alias("delivered_at"), quarantine_reason(run_date).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def applicable_deliveries(updates: DataFrame) -> DataFrame:
    """Delivered rows with a well-formed siret and a known start."""
    return updates.where(N.is_valid_siret("siret") & F.col("dateDebut").isNotNull())


def present_in_scope(deliveries: DataFrame, scope: Scope) -> DataFrame:
    """Sirets of applicable deliveries whose latest one lies in the scope; of several at
    one time, that with the greatest commune code counts."""
    places = deliveries.select("siret", "dateDernierTraitementEtablissement", "codeCommuneEtablissement")
    latest = scd2.one_row_per(places, ("siret",), ("dateDernierTraitementEtablissement", "codeCommuneEtablissement"))
    return latest.where(in_scope("codeCommuneEtablissement", scope)).select("siret")


def normalized_deliveries(deliveries: DataFrame, *others: str) -> DataFrame:
    """Delivered rows in the versioning shape, with ``others`` of their columns."""
    return deliveries.select(
        *others,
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
        (F.col("statutDiffusionEtablissement") == F.lit(C.PUBLISHABLE)).alias("publishable"),
        F.col("dateDernierTraitementEtablissement").alias("delivered_at"),
        F.struct("statutDiffusionEtablissement", "codeCommuneEtablissement", "trancheEffectifsEtablissement").alias("as_delivered"),
    )


def winning_deliveries(rows: DataFrame, *keys: str) -> DataFrame:
    """One delivered period per siret and start (and ``keys``): the latest delivery."""
    return scd2.one_row_per(rows, (*keys, "siret", "date_debut"), ("delivered_at", "etat", "code_ape", "as_delivered")).drop("as_delivered", "delivered_at")


def touched_sirets(updates: DataFrame) -> DataFrame:
    return applicable_deliveries(updates).select("siret").distinct()


def merged_periods(
    stock: DataFrame, history: DataFrame, updates: DataFrame, run_date: date = C.UPDATES_RUN_DATE, scope: Scope = None
) -> DataFrame:
    """Kept periods of the touched sirets that are in scope, after merging the deliveries."""
    deliveries = applicable_deliveries(updates)
    if parse_scope(scope):
        deliveries = matching(deliveries, present_in_scope(deliveries, scope), ["siret"])
    delivered = winning_deliveries(normalized_deliveries(deliveries))
    touched = deliveries.select("siret").distinct()
    hist = V.normalized_history(matching(history, touched, ["siret"]), run_date)
    hist = hist.join(delivered.select("siret", "date_debut"), ["siret", "date_debut"], "left_anti")
    hist = V.one_period_per_start(hist).join(V.stock_attributes(stock), "siret", "inner")
    fresh = delivered.where(F.col("publishable") & N.start_in_bounds("date_debut", run_date)).drop("publishable")
    return hist.unionByName(fresh)


def updated_rich_versions(
    stock: DataFrame, history: DataFrame, updates: DataFrame, run_date: date = C.UPDATES_RUN_DATE, scope: Scope = None
) -> DataFrame:
    """Versions of the touched sirets rebuilt on the merged periods."""
    return V.versions_from_periods(merged_periods(stock, history, updates, run_date, scope))


def apply_history_updates(
    stored_fact: DataFrame,
    stock: DataFrame,
    history: DataFrame,
    updates: DataFrame,
    run_date: date = C.UPDATES_RUN_DATE,
    scope: Scope = None,
) -> DataFrame:
    """The whole fact after the reload: touched sirets replaced, others kept.

    With a scope, ``stored_fact`` covers it and so does the result.
    """
    fresh = V.to_fact(updated_rich_versions(stock, history, updates, run_date, scope))
    kept = stored_fact.join(touched_sirets(updates), "siret", "left_anti")
    return kept.unionByName(fresh)


def late_corrections(history: DataFrame, updates: DataFrame, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """Delivered periods that start on or before the siret's latest known start."""
    delivered = applicable_deliveries(updates).select("siret", "dateDebut").distinct()
    known = (
        history.where(N.start_in_bounds("dateDebut", run_date))
        .groupBy("siret")
        .agg(F.max("dateDebut").alias("last_known"))
    )
    starts = history.where(F.col("dateDebut").isNotNull()).select("siret", "dateDebut").distinct().withColumn("replaces", F.lit(True))
    return (
        delivered.join(known, "siret", "inner")
        .where(F.col("dateDebut") <= F.col("last_known"))
        .join(starts, ["siret", "dateDebut"], "left")
        .select("siret", "dateDebut", "last_known", F.coalesce("replaces", F.lit(False)).alias("replaces"))
    )


def new_entities_in_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Delivered sirets the history has never seen, compared exactly."""
    per_siret = (
        updates.where(F.col("siret").isNotNull())
        .groupBy("siret")
        .agg(F.min("dateDernierTraitementEtablissement").alias("first_delivery"), F.count(F.lit(1)).alias("n_rows"))
    )
    return per_siret.join(history.select("siret").distinct(), "siret", "left_anti")


def facts_of_batch_entities(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Versions of the sirets named in a batch, each version once."""
    return matching(fact, batch.where(F.col("siret").isNotNull()), ["siret"])


def grown_dimensions(stored: StarTables, fresh: Star) -> dict[str, DataFrame]:
    """Dimensions after a reload: stored rows, and those of new keys in ``fresh``."""
    return {
        C.DIM_COMMUNE: insert_if_absent(stored.dim_commune, fresh.dim_commune, ["code_commune"]),
        C.DIM_ACTIVITE: insert_if_absent(stored.dim_activite, fresh.dim_activite, ["code_ape"]),
        C.DIM_TRANCHE: insert_if_absent(stored.dim_tranche_effectifs, fresh.dim_tranche_effectifs, ["code_tranche"]),
    }


# ------------------------------------------------------------------- jobs

def active_by_department(fact: DataFrame) -> DataFrame:
    """Current active versions per department (first two characters of the commune)."""
    return (
        fact.where(F.col("is_current") & (F.col("etat") == F.lit("A")))
        .groupBy(F.substring("code_commune", 1, 2).alias("code_departement"))
        .agg(F.count(F.lit(1)).alias("nb_actifs"))
    )


def moved_counts(counts: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Active establishments per department once the versions ``before`` of some
    establishments have given way to those ``after``."""
    left = active_by_department(before).select("code_departement", (-F.col("nb_actifs")).alias("nb_actifs"))
    every = counts.unionByName(left).unionByName(active_by_department(after))
    return every.groupBy("code_departement").agg(F.sum("nb_actifs").alias("nb_actifs")).where("nb_actifs <> 0")


def restricted_sirets(updates: DataFrame) -> DataFrame:
    """Establishments that may no longer be published: the latest delivered row with
    their siret, whether it can be applied or not, has a status other than ``O``.
    Of rows delivered at one time a restricted one counts."""
    restricted = ~F.col("statutDiffusionEtablissement").eqNullSafe(F.lit(C.PUBLISHABLE))
    rows = updates.where(N.is_valid_siret("siret"))
    latest = rows.groupBy("siret").agg(F.max(F.struct("dateDernierTraitementEtablissement", restricted.alias("restricted"))).alias("latest"))
    return latest.where("latest.restricted").select("siret")


def apply_history_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact after merging ``period_updates`` into the July release (lazy, no writes)."""
    reg = Register(spark, source_dir)
    stored = V.scd2_versions(reg.stock, reg.history)
    return apply_history_updates(stored, reg.stock, reg.history, reg.updates)


def late_corrections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered periods that rewrite an establishment's past."""
    reg = Register(spark, source_dir)
    return late_corrections(reg.history, reg.updates)


def new_entities_in_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sirets the history has never seen."""
    reg = Register(spark, source_dir)
    return new_entities_in_updates(reg.history, reg.updates)


def facts_of_batch_entities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of the establishments named in the update feed."""
    reg = Register(spark, source_dir)
    return facts_of_batch_entities(V.scd2_versions(reg.stock, reg.history), reg.updates)


def update_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows that cannot be applied, with the reason."""
    return update_quarantine(Register(spark, source_dir).updates)


# ---------------------------------------------- expected results as DuckDB SQL

LATE_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT siret, dateDebut FROM period_updates
           WHERE regexp_full_match(siret, '[0-9]{14}') AND dateDebut IS NOT NULL),
k AS (SELECT siret, MAX(dateDebut) AS last_known FROM etab_history
      WHERE dateDebut BETWEEN DATE '1900-01-01' AND DATE '2026-07-01' GROUP BY siret)
SELECT d.siret, d.dateDebut, k.last_known,
       EXISTS (SELECT 1 FROM etab_history h WHERE h.siret = d.siret AND h.dateDebut = d.dateDebut) AS replaces
FROM d JOIN k USING (siret) WHERE d.dateDebut <= k.last_known"""

NEW_ENTITIES_IN_UPDATES_SQL = """
SELECT siret, MIN(dateDernierTraitementEtablissement) AS first_delivery, COUNT(*) AS n_rows
FROM period_updates
WHERE siret IS NOT NULL AND siret NOT IN (SELECT siret FROM etab_history WHERE siret IS NOT NULL)
GROUP BY siret"""

FACTS_OF_BATCH_ENTITIES_SQL = V.VERSIONS_CTE + """
SELECT * FROM versions WHERE siret IN (SELECT siret FROM period_updates WHERE siret IS NOT NULL)"""

UPDATE_QUARANTINE_SQL = """
SELECT siret, dateDebut, dateDernierTraitementEtablissement AS delivered_at,
       CASE WHEN siret IS NULL OR NOT regexp_full_match(siret, '[0-9]{14}') THEN 'bad_siret'
            WHEN dateDebut IS NULL THEN 'null_start'
            ELSE 'start_out_of_range' END AS reason
FROM period_updates
WHERE siret IS NULL OR NOT regexp_full_match(siret, '[0-9]{14}') OR dateDebut IS NULL
   OR dateDebut < DATE '1900-01-01' OR dateDebut > DATE '2026-10-31'"""

# The merged fact, written independently: history rows of touched sirets
# not replaced by a delivery, plus the winning deliveries, versioned per row.
UPDATED_CTE = V.VERSIONS_CTE + """,
valid_upd AS (
    SELECT * FROM period_updates
    WHERE regexp_full_match(siret, '[0-9]{14}') AND dateDebut IS NOT NULL
),
touched AS (SELECT DISTINCT siret FROM valid_upd),
upd_norm AS (
    SELECT siret, dateDebut AS date_debut,
           CASE WHEN etatAdministratifEtablissement = 'F' THEN 'F' ELSE 'A' END AS etat,
           COALESCE(activitePrincipaleEtablissement, '00000') AS code_ape,
           COALESCE(nomenclatureActivitePrincipaleEtablissement, 'Inconnu') AS libelle_ape,
           dateFin AS date_fin,
           COALESCE(codeCommuneEtablissement, '99999') AS code_commune,
           COALESCE(trancheEffectifsEtablissement, '99') AS code_tranche,
           statutDiffusionEtablissement = 'O' AS publishable,
           dateDernierTraitementEtablissement AS delivered_at,
           statutDiffusionEtablissement AS raw_status, codeCommuneEtablissement AS raw_commune,
           trancheEffectifsEtablissement AS raw_band
    FROM valid_upd
),
upd_one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY siret, date_debut
            ORDER BY delivered_at DESC, etat DESC, code_ape DESC, raw_status DESC NULLS LAST,
                     raw_commune DESC NULLS LAST, raw_band DESC NULLS LAST) AS rn
        FROM upd_norm) WHERE rn = 1
),
hist_norm AS (
    SELECT n.* FROM (
        SELECT siret, dateDebut AS date_debut,
               CASE WHEN etatAdministratifEtablissement = 'F' THEN 'F' ELSE 'A' END AS etat,
               COALESCE(activitePrincipaleEtablissement, '00000') AS code_ape,
               COALESCE(nomenclatureActivitePrincipaleEtablissement, 'Inconnu') AS libelle_ape,
               dateFin AS date_fin
        FROM etab_history
        WHERE siret IS NOT NULL AND dateDebut BETWEEN DATE '1900-01-01' AND DATE '2026-10-31') n
    WHERE n.siret IN (SELECT siret FROM touched)
      AND NOT EXISTS (SELECT 1 FROM upd_one u WHERE u.siret = n.siret AND u.date_debut = n.date_debut)
),
hist_one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY siret, date_debut
            ORDER BY etat DESC, code_ape DESC, date_fin DESC NULLS LAST, libelle_ape DESC) AS rn
        FROM hist_norm) WHERE rn = 1
),
merged AS (
    SELECT h.siret, h.date_debut, h.etat, h.code_ape, s.code_commune, s.code_tranche
    FROM hist_one h JOIN stock_attr s ON h.siret = s.siret
    UNION ALL
    SELECT siret, date_debut, etat, code_ape, code_commune, code_tranche FROM upd_one
    WHERE publishable AND date_debut BETWEEN DATE '1900-01-01' AND DATE '2026-10-31'
),
m_marked AS (
    SELECT *, LAG(etat) OVER (PARTITION BY siret ORDER BY date_debut) AS pe,
              LAG(code_ape) OVER (PARTITION BY siret ORDER BY date_debut) AS pa,
              ROW_NUMBER() OVER (PARTITION BY siret ORDER BY date_debut) AS pos
    FROM merged
),
m_open AS (SELECT * FROM m_marked WHERE pos = 1 OR etat <> pe OR code_ape <> pa),
fresh AS (
    SELECT siret, date_debut AS valid_from,
           LEAD(date_debut) OVER (PARTITION BY siret ORDER BY date_debut) AS valid_to,
           etat, code_ape, code_commune, code_tranche
    FROM m_open
),
updated AS (
    SELECT siret, valid_from, valid_to, is_current, etat, code_ape, code_commune, code_tranche
    FROM versions WHERE siret NOT IN (SELECT siret FROM touched)
    UNION ALL
    SELECT siret, valid_from, valid_to, valid_to IS NULL AS is_current, etat, code_ape, code_commune, code_tranche
    FROM fresh
)"""

APPLY_HISTORY_UPDATES_SQL = UPDATED_CTE + "\nSELECT * FROM updated"


# ------------------------------------------------------- delivery profiling

def commune_moves(stock: DataFrame, updates: DataFrame) -> DataFrame:
    """Establishments whose latest delivered commune differs from the stock's.

    Versions carry the stock's present-day commune; this measures how many
    establishments the update feed already places elsewhere.  The latest
    applicable delivery of each siret wins (latest delivery time, then
    latest start); codes are compared exactly, NULL equal only to NULL.
    """
    latest = scd2.one_row_per(
        applicable_deliveries(updates).select(
            "siret",
            F.col("dateDernierTraitementEtablissement").alias("delivered_at"),
            "dateDebut",
            F.col("codeCommuneEtablissement").alias("delivered_commune"),
        ),
        ("siret",),
        ("delivered_at", "dateDebut", "delivered_commune"),
    )
    return (
        latest.join(stock.select("siret", F.col("codeCommuneEtablissement").alias("stock_commune")), "siret", "inner")
        .where(~F.col("stock_commune").eqNullSafe(F.col("delivered_commune")))
        .select("siret", "stock_commune", "delivered_commune", "delivered_at")
    )


def commune_moves_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Establishments whose latest delivered commune differs from the stock's."""
    reg = Register(spark, source_dir)
    return commune_moves(reg.stock, reg.updates)


COMMUNE_MOVES_SQL = """
WITH latest AS (
    SELECT siret, dateDernierTraitementEtablissement AS delivered_at, codeCommuneEtablissement AS delivered_commune
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY siret ORDER BY dateDernierTraitementEtablissement DESC,
                 dateDebut DESC, codeCommuneEtablissement DESC NULLS LAST) AS rn
          FROM period_updates
          WHERE regexp_full_match(siret, '[0-9]{14}') AND dateDebut IS NOT NULL)
    WHERE rn = 1
)
SELECT l.siret, s.codeCommuneEtablissement AS stock_commune, l.delivered_commune, l.delivered_at
FROM latest l JOIN etab_stock s ON l.siret = s.siret
WHERE s.codeCommuneEtablissement IS DISTINCT FROM l.delivered_commune"""


def delivery_lag(updates: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per delivery day (UTC), how far back the delivered periods start.

    Counts applicable rows (repeats included), those starting more than
    ``late_after_days`` days before their delivery day, and the largest and
    mean lag in days; a period delivered before it starts has a negative lag.
    """
    # Counted from the instant, so that the session's time zone does not matter.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("dateDernierTraitementEtablissement") / 86_400).cast("int"))
    lag = F.datediff(day, F.col("dateDebut"))
    return (
        applicable_deliveries(updates)
        .select(day.alias("delivery_day"), lag.alias("lag"))
        .groupBy("delivery_day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("lag") > late_after_days, F.lit(1))).alias("n_late"),
            F.max("lag").cast("long").alias("max_lag_days"),
            F.avg("lag").alias("mean_lag_days"),
        )
    )


def delivery_lag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery day, how far back the delivered periods start."""
    return delivery_lag(Register(spark, source_dir).updates)


DELIVERY_LAG_SQL = """
SELECT CAST(dateDernierTraitementEtablissement AS DATE) AS delivery_day,
       COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE CAST(dateDernierTraitementEtablissement AS DATE) - dateDebut > 30) AS n_late,
       CAST(MAX(CAST(dateDernierTraitementEtablissement AS DATE) - dateDebut) AS BIGINT) AS max_lag_days,
       AVG(CAST(dateDernierTraitementEtablissement AS DATE) - dateDebut) AS mean_lag_days
FROM period_updates
WHERE regexp_full_match(siret, '[0-9]{14}') AND dateDebut IS NOT NULL
GROUP BY 1"""
