"""What changes from one release of the register to the next.

The register keeps an establishment's periods but not its earlier communes and
headcount bands, it renames activities when the classification changes edition,
and each monthly reload changes the published versions.  These jobs follow all
three.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronostar import contract as C
from chronostar.functions import normalize as N
from chronostar.operators import scd2
from chronostar.plans import updates as U
from chronostar.plans import versioning as V
from chronostar.session import scratch_path
from chronostar.sources.register import RELOCATIONS, Register, read_updates, table_path

CURRENT_EDITION = "NAFRev2"
OLDER_EDITIONS = ("NAF1993", "NAFRev1")


# ------------------------------------------------- communes and headcount bands

def commune_band_history(stock: DataFrame, *deliveries: DataFrame) -> DataFrame:
    """Versions of each establishment's commune and headcount band, by when the
    register showed them.

    Every publishable row of the stock and of the deliveries is an observation at
    its processing time.  Delivered rows need a well-formed siret; rows without a
    siret or a time are left out.  Of several observations at one instant the
    greatest commune, then band, counts.  A pair that comes back opens a new version.
    """
    seen = reduce(
        DataFrame.unionByName,
        [
            rows.where((F.col("statutDiffusionEtablissement") == F.lit(C.PUBLISHABLE)) & usable & F.col("dateDernierTraitementEtablissement").isNotNull())
            .select("siret", F.col("dateDernierTraitementEtablissement").alias("seen_at"), "codeCommuneEtablissement", "trancheEffectifsEtablissement")
            for rows, usable in [(stock, F.col("siret").isNotNull()), *((d, N.is_valid_siret("siret")) for d in deliveries)]
        ],
    )
    one = scd2.one_row_per(seen, ("siret", "seen_at"), ("codeCommuneEtablissement", "trancheEffectifsEtablissement"))
    named = one.select(
        "siret",
        "seen_at",
        N.code_commune("codeCommuneEtablissement").alias("code_commune"),
        N.code_tranche("trancheEffectifsEtablissement").alias("code_tranche"),
    )
    found = scd2.versions(named, ("siret",), "seen_at", ("code_commune", "code_tranche"), valid_from="seen_from", valid_to="seen_to")
    return found.select("siret", "seen_from", "seen_to", "is_current", "code_commune", "code_tranche")


# --------------------------------------------------------- activity editions

def periods_with_edition(stock: DataFrame, history: DataFrame, run_date: date = C.RELEASE_DATE) -> DataFrame:
    """The periods that versioning keeps, with the edition of their activity code.

    Rows that tie for a period can name several editions or none; the smallest
    one named counts.
    """
    rows = V.valid_periods(history, run_date).select(
        "siret",
        F.col("dateDebut").alias("date_debut"),
        N.etat("etatAdministratifEtablissement").alias("etat"),
        N.code_ape("activitePrincipaleEtablissement").alias("code_ape"),
        F.col("nomenclatureActivitePrincipaleEtablissement").alias("edition"),
    )
    tied = rows.groupBy("siret", "date_debut", "etat", "code_ape").agg(F.min("edition").alias("edition"))
    kept = scd2.one_row_per(tied, ("siret", "date_debut"), ("etat", "code_ape"))
    return kept.join(V.publishable_stock(stock).select("siret"), "siret", "inner")


def activity_successors(periods: DataFrame) -> DataFrame:
    """For each code of an older edition, the current code that most often follows it
    when an establishment is recoded; ties go to the smaller code."""
    before = F.lag(F.struct("edition", "code_ape")).over(Window.partitionBy("siret").orderBy("date_debut"))
    recoded = periods.withColumn("before", before).where(
        F.col("before.edition").isin(*OLDER_EDITIONS)
        & (F.col("edition") == F.lit(CURRENT_EDITION))
        & (F.col("before.code_ape") != F.lit(C.DEFAULT_CODE_APE))
        & (F.col("code_ape") != F.lit(C.DEFAULT_CODE_APE))
    )
    counts = recoded.groupBy(F.col("before.edition").alias("edition"), F.col("before.code_ape").alias("code_ape"), F.col("code_ape").alias("successor")).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("fewer"), "successor"))
    return counts.groupBy("edition", "code_ape").agg(best["successor"].alias("successor"))


def recoded_versions(periods: DataFrame, successors: DataFrame) -> DataFrame:
    """Every version with its activity expressed in the current edition, NULL where
    the code has no known successor or no edition."""
    opened = scd2.change_points(periods, ("siret",), "date_debut", V.TRACKED)
    current = F.when(F.col("edition") == F.lit(CURRENT_EDITION), F.col("code_ape")).otherwise(F.col("successor"))
    return opened.join(successors, ["edition", "code_ape"], "left").select(
        "siret", F.col("date_debut").alias("valid_from"), "code_ape", "edition", current.alias("code_rev2")
    )


# ------------------------------------------------------------------- reloads

def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to delete, replace and insert to turn one fact into another.

    One row per (siret, valid_from) that only one of them holds (``removed``,
    ``added``) or that differs (``changed``), with the new values, or the old ones
    of a removed version.
    """
    others = [c for c in C.FACT_COLUMNS if c not in C.FACT_KEY]
    old = before.select(*C.FACT_KEY, F.struct(*others).alias("old"))
    new = after.select(*C.FACT_KEY, F.struct(*others).alias("new"))
    change = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).when(~F.col("old").eqNullSafe(F.col("new")), F.lit("changed"))
    both = old.join(new, list(C.FACT_KEY), "full").withColumn("change", change).where("change is not null")
    return both.withColumn("row", F.coalesce("new", "old")).select(*C.FACT_KEY, "change", "row.*")


def release_balance(fact: DataFrame, fresh: DataFrame, touched: DataFrame) -> DataFrame:
    """Per department, active establishments before and after a reload and every reason
    for the difference, each change counted once.

    ``fact`` is from before; ``touched`` names the establishments of the reload and
    ``fresh`` holds their versions after it, so that nothing else is versioned again.
    """
    now = lambda versions, name: versions.where("is_current").select("siret", F.struct((F.col("etat") == F.lit("A")).alias("active"), F.substring("code_commune", 1, 2).alias("place")).alias(name))
    both = now(fact, "old").join(touched.select("siret", F.lit(True).alias("touched")), "siret", "left").join(now(fresh, "new"), "siret", "full")
    old, new = F.col("old"), F.col("new")
    both = both.select("old", F.when(F.col("touched") | old.isNull(), new).otherwise(old).alias("new")).where("old.active or new.active")
    moved = old["place"] != new["place"]
    left = F.when(new.isNull(), "withdrawn").when(~new["active"], "closed").when(moved, "moved_out")
    came = F.when(old.isNull(), "added").when(~old["active"], "reopened").when(moved, "moved_in")
    entry = lambda side, total, why: F.when(side["active"], F.struct(side["place"].alias("code_departement"), F.lit(total).alias("total"), why.alias("why")))
    entries = both.select(F.explode(F.array_compact(F.array(entry(old, "active_before", left), entry(new, "active_after", came)))).alias("entry")).select("entry.*")
    total = lambda name: F.count_if(F.col("total") == name).alias(name)
    reasons = [F.count_if(F.col("why") == name).alias(name) for name in ("added", "reopened", "moved_in", "moved_out", "closed", "withdrawn")]
    return entries.groupBy("code_departement").agg(total("active_before"), *reasons, total("active_after"))


# ---------------------------------------------------------------------- jobs

def release_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each department's active establishments moved from July to after two monthly reloads."""
    reg = Register(spark, source_dir)
    delivered = reg.updates.unionByName(read_updates(spark, reg.path(RELOCATIONS)))
    fresh = V.to_fact(U.updated_rich_versions(reg.stock, reg.history, delivered))
    return release_balance(V.scd2_versions(reg.stock, reg.history), fresh, U.touched_sirets(delivered))


def commune_band_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commune and headcount band of each establishment over successive releases."""
    reg = Register(spark, source_dir)
    return commune_band_history(reg.stock, reg.updates, read_updates(spark, table_path(source_dir, RELOCATIONS)))


def recode_retired_activities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version's activity in the current edition, by a stored table of successors."""
    reg = Register(spark, source_dir)
    periods = periods_with_edition(reg.stock, reg.history)
    path = scratch_path(spark, "activity-successors")
    successors = activity_successors(periods)
    successors.write.parquet(path)
    return recoded_versions(periods, spark.read.schema(successors.schema).parquet(path))


# ---------------------------------------------- expected results as DuckDB SQL

RELEASE_BALANCE_SQL = U.UPDATED_CTE.replace("FROM period_updates", "FROM (SELECT * FROM period_updates UNION ALL SELECT * FROM relocation_updates)") + """,
o AS (SELECT siret, etat, LEFT(code_commune, 2) AS d FROM versions WHERE is_current),
n AS (SELECT siret, etat, LEFT(code_commune, 2) AS d FROM updated WHERE is_current),
lost AS (SELECT o.d, COUNT(*) AS active_before, COUNT(*) FILTER (n.etat = 'A' AND o.d <> n.d) AS moved_out,
                COUNT(*) FILTER (n.etat = 'F') AS closed, COUNT(*) FILTER (n.siret IS NULL) AS withdrawn
         FROM o LEFT JOIN n USING (siret) WHERE o.etat = 'A' GROUP BY ALL),
won AS (SELECT n.d, COUNT(*) AS active_after, COUNT(*) FILTER (o.siret IS NULL) AS added,
               COUNT(*) FILTER (o.etat = 'F') AS reopened, COUNT(*) FILTER (o.etat = 'A' AND o.d <> n.d) AS moved_in
        FROM n LEFT JOIN o USING (siret) WHERE n.etat = 'A' GROUP BY ALL)
SELECT d AS code_departement, COALESCE(active_before, 0) AS active_before, COALESCE(added, 0) AS added, COALESCE(reopened, 0) AS reopened,
       COALESCE(moved_in, 0) AS moved_in, COALESCE(moved_out, 0) AS moved_out, COALESCE(closed, 0) AS closed,
       COALESCE(withdrawn, 0) AS withdrawn, COALESCE(active_after, 0) AS active_after
FROM lost FULL JOIN won USING (d)"""
