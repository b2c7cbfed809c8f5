"""Business questions answered on the star.

Each analysis is a function of the fact (and, for labels, optionally the
dimensions) returning a DataFrame; each ``*_job(spark, source_dir)``
computes the versions from the register tables in ``source_dir`` and runs it
with the documented defaults.

Scale notes: every count is a grouped aggregate with map-side partial
aggregation, so a commune or activity code holding a large share of the
versions is combined before the shuffle.  When the input is the versions
themselves, which carry each version's labels, a code's label is the
smallest over its versions and is aggregated in the same pass as the
counts: versioning runs once and no join is needed.  With stored
dimensions, labels are joined *after* aggregating, one row per code on each
side, so no hot key ever meets a join.  Per-siret windows run over
versions, which are bounded per siret by the number of days in the
versioned range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronostar import contract as C
from chronostar.functions import normalize as N
from chronostar.operators import scd2
from chronostar.operators.ranking import top_and_bottom_k, top_k, top_k_per_group
from chronostar.plans.star import register_star
from chronostar.plans.versioning import VERSIONS_CTE
from chronostar.sources.register import Register


def _active_now() -> Column:
    return F.col("is_current") & (F.col("etat") == F.lit("A"))


def _active_on(d) -> Column:
    return scd2.valid_on(d) & (F.col("etat") == F.lit("A"))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _years(spark: SparkSession, first: int, last: int) -> DataFrame:
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("annee"))


# ----------------------------------------------------------- current state

def current_versions(fact: DataFrame) -> DataFrame:
    """The open version of every establishment, active or closed."""
    return fact.where(F.col("is_current"))


def active_versions(fact: DataFrame) -> DataFrame:
    """Open versions in state ``A``."""
    return fact.where(_active_now())


def versions_as_of(fact: DataFrame, d: date) -> DataFrame:
    """Versions valid on ``d``; at most one per siret."""
    return fact.where(scd2.valid_on(d))


def active_count(fact: DataFrame) -> DataFrame:
    return fact.agg(_count_if(_active_now()).alias("nb_actifs"))


def active_count_at(fact: DataFrame, d: date) -> DataFrame:
    return fact.agg(_count_if(_active_on(d)).alias("n"))


def _with_nomenclature(fact: DataFrame, dim_activite: DataFrame | None, *aggs: Column) -> DataFrame:
    """Per activity code, ``aggs`` plus the code's edition name.

    With a dimension the name is joined after aggregating (one row per code
    on each side).  Without one, the versions must carry ``libelle_ape``, the
    edition of each version's opening period; the dimension's value is the
    smallest of them, so it is computed in the same pass as the counts.
    """
    if dim_activite is None:
        return fact.groupBy("code_ape").agg(*aggs, F.min("libelle_ape").alias("nomenclature"))
    return fact.groupBy("code_ape").agg(*aggs).join(dim_activite, "code_ape", "left")


def top_sectors(fact: DataFrame, dim_activite: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The ``k`` activity codes with most active establishments, ties to the smaller code."""
    counts = _with_nomenclature(fact, dim_activite, _count_if(_active_now()).alias("nb_etablissements"))
    best = top_k(counts.where(F.col("nb_etablissements") > 0), [F.desc("nb_etablissements"), F.asc("code_ape")], k)
    return best.select("code_ape", "nomenclature", "nb_etablissements")


def top_communes(fact: DataFrame, dim_commune: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The ``k`` commune *names* with most active establishments; namesakes merge.

    Without a dimension the versions must carry ``libelle_commune``; the
    commune's name is the smallest over all its versions, found in the same
    pass as the counts.
    """
    if dim_commune is None:
        per_code = fact.groupBy("code_commune").agg(
            _count_if(_active_now()).alias("n"), F.min("libelle_commune").alias("libelle_commune")
        ).where(F.col("n") > 0)
    else:
        per_code = (
            active_versions(fact).groupBy("code_commune").agg(F.count(F.lit(1)).alias("n"))
            .join(dim_commune.select("code_commune", "libelle_commune"), "code_commune", "inner")
        )
    per_name = per_code.groupBy("libelle_commune").agg(F.sum("n").cast("long").alias("nb_etablissements"))
    return top_k(per_name, [F.desc("nb_etablissements"), F.asc("libelle_commune")], k)


def size_band_distribution(fact: DataFrame, dim_tranche: DataFrame | None = None) -> DataFrame:
    """Active establishments per band; the label is a function of the code, so
    without a dimension it is decoded directly."""
    counts = active_versions(fact).groupBy("code_tranche").agg(F.count(F.lit(1)).alias("n"))
    if dim_tranche is None:
        return counts.select("code_tranche", N.band_label("code_tranche").alias("libelle"), "n")
    return counts.join(dim_tranche, "code_tranche", "left").select("code_tranche", "libelle", "n")


def employment_estimate(fact: DataFrame) -> DataFrame:
    """Jobs in active establishments from band bounds; unknown bands counted apart."""
    low = N.band_bound("code_tranche", 0)
    high = N.band_bound("code_tranche", 1)
    return active_versions(fact).agg(
        F.coalesce(F.sum(low), F.lit(0)).cast("long").alias("low"),
        F.coalesce(F.sum(high), F.lit(0)).cast("long").alias("high"),
        _count_if(low.isNull()).alias("n_unknown"),
    )


def fact_with_dimensions(fact: DataFrame, dim_commune: DataFrame, dim_activite: DataFrame, dim_tranche: DataFrame) -> DataFrame:
    """Current versions with their labels.

    The dimensions hold one row per code; no hint is given, so the planner
    broadcasts them when their measured size is under the broadcast
    threshold and falls back to a shuffled join (with adaptive skew
    splitting of a heavy commune) beyond it.
    """
    cur = current_versions(fact).select("siret", "etat", "code_ape", "code_commune", "code_tranche")
    return (
        cur.join(dim_activite, "code_ape", "left")
        .join(dim_commune, "code_commune", "left")
        .join(dim_tranche, "code_tranche", "left")
        .select(
            "siret", "etat", "code_ape", "nomenclature", "code_commune", "libelle_commune",
            "code_departement", "code_tranche", "libelle",
        )
    )


# ------------------------------------------------------------ a past date

def sector_evolution(
    fact: DataFrame, dim_activite: DataFrame | None = None, past: date = C.SNAPSHOT_PAST_DATE, include_vanished: bool = False
) -> DataFrame:
    """Active establishments per activity on ``past`` and now, with the change.

    By default only activities active now are listed; ``include_vanished``
    also lists those that fell to zero.
    """
    counts = _with_nomenclature(
        fact, dim_activite, _count_if(_active_on(past)).alias("nb_2020"), _count_if(_active_now()).alias("nb_current")
    )
    keep = F.col("nb_current") > 0
    if include_vanished:
        keep = keep | (F.col("nb_2020") > 0)
    return (
        counts.where(keep)
        .select("code_ape", "nomenclature", "nb_2020", "nb_current", (F.col("nb_current") - F.col("nb_2020")).alias("evolution"))
    )


def _departments(df: DataFrame, dim_commune: DataFrame | None) -> DataFrame:
    """Attach each row's department.

    A commune's department is the first two characters of its raw code, so
    every version of one commune carries the same ``code_departement``;
    versions that carry it need no join.  Otherwise it comes from the
    commune dimension, joined after aggregating.
    """
    if dim_commune is None:
        return df
    return df.join(dim_commune.select("code_commune", "code_departement"), "code_commune", "inner")


def sector_evolution_extremes(fact: DataFrame, dim_activite: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The ``k`` activities that gained most since the past date and the ``k`` that lost most."""
    return top_and_bottom_k(sector_evolution(fact, dim_activite), "evolution", "code_ape", k).select(
        "side", "code_ape", "nomenclature", "nb_2020", "nb_current", "evolution"
    )


def compare_snapshot_counts(fact: DataFrame, dim_commune: DataFrame | None = None, past: date = C.SNAPSHOT_PAST_DATE) -> DataFrame:
    """Active establishments per department on ``past`` against now."""
    keys = ["code_commune"] + (["code_departement"] if dim_commune is None else [])
    per_commune = fact.groupBy(*keys).agg(
        _count_if(_active_on(past)).alias("p"), _count_if(_active_now()).alias("c")
    )
    per_dept = (
        _departments(per_commune, dim_commune)
        .groupBy("code_departement")
        .agg(F.sum("p").cast("long").alias("nb_past"), F.sum("c").cast("long").alias("nb_current"))
    )
    return per_dept.where(F.col("nb_current") > 0).select(
        "code_departement", "nb_past", "nb_current", (F.col("nb_current") - F.col("nb_past")).alias("delta")
    )


def state_changes_between_dates(fact: DataFrame, d1: date = C.SNAPSHOT_PAST_DATE, d2: date = C.RELEASE_DATE) -> DataFrame:
    """Sirets whose (state, activity) on ``d1`` differs from ``d2``.

    One grouped aggregate per siret picks the version valid on each date (at
    most one each), so no self-join is needed.
    """
    pair = F.struct("etat", "code_ape")
    both = (
        fact.where(scd2.valid_on(d1) | scd2.valid_on(d2))
        .groupBy("siret")
        .agg(
            F.max(F.when(scd2.valid_on(d1), pair)).alias("b"),
            F.max(F.when(scd2.valid_on(d2), pair)).alias("a"),
        )
    )
    return both.where(~F.col("b").eqNullSafe(F.col("a"))).select(
        "siret",
        F.col("b.etat").alias("etat_before"),
        F.col("b.code_ape").alias("code_ape_before"),
        F.col("a.etat").alias("etat_after"),
        F.col("a.code_ape").alias("code_ape_after"),
    )


def activity_at(fact: DataFrame, probes: DataFrame) -> DataFrame:
    """Answer each probe with the activity and state valid on its date."""
    answers = scd2.as_of_lookup(probes, fact, "siret", "probe_date", ("code_ape", "etat"))
    return probes.select("probe_id", "siret", "probe_date").join(answers, ["siret", "probe_date"], "left").select(
        "probe_id", "siret", "probe_date", "code_ape", "etat"
    )


def yearly_active_series(fact: DataFrame, first: int = C.FIRST_REPORT_YEAR, last: int = C.LAST_REPORT_YEAR) -> DataFrame:
    """Active establishments on January 1 of each year.

    Each active version is expanded to the (at most ``last - first + 1``)
    report years whose January 1 it covers, then counted per year.
    """
    spark = fact.sparkSession
    y_from = F.year("valid_from") + F.when(
        (F.month("valid_from") == 1) & (F.dayofmonth("valid_from") == 1), F.lit(0)
    ).otherwise(F.lit(1))
    y_to = F.when(F.col("valid_to").isNull(), F.lit(last)).otherwise(F.year(F.date_sub("valid_to", 1)))
    lo = F.greatest(y_from, F.lit(first))
    hi = F.least(y_to, F.lit(last))
    expanded = (
        fact.where(F.col("etat") == F.lit("A"))
        .select(lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
        .select(F.explode(F.sequence("lo", "hi")).alias("annee"))
    )
    counts = expanded.groupBy("annee").agg(F.count(F.lit(1)).alias("n"))
    return _years(spark, first, last).join(counts, "annee", "left").select("annee", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


# ---------------------------------------------------------------- dynamics

def version_events(fact: DataFrame) -> DataFrame:
    """Creations and closures of each siret, one window pass.

    A creation is a siret's first version; a closure is an ``F`` version whose
    previous version is ``A``, and takes the activity of the version it ends.
    """
    w = Window.partitionBy("siret").orderBy("valid_from")
    extra = ["code_departement"] if "code_departement" in fact.columns else []
    return (
        fact.select(
            "siret", "valid_from", "etat", "code_ape", "code_commune", *extra,
            F.lag("etat").over(w).alias("prev_etat"),
            F.lag("code_ape").over(w).alias("prev_ape"),
            F.lag("valid_from").over(w).alias("prev_from"),
        )
        .select(
            "siret", "code_commune", *extra,
            F.year("valid_from").alias("annee"),
            F.col("prev_from").isNull().alias("is_creation"),
            ((F.col("etat") == F.lit("F")) & (F.col("prev_etat") == F.lit("A"))).alias("is_closure"),
            F.col("code_ape").alias("creation_ape"),
            F.col("prev_ape").alias("closure_ape"),
        )
        .where(F.col("is_creation") | F.col("is_closure"))
    )


def _per_year(events: DataFrame, flag: str, first: int, last: int) -> DataFrame:
    counts = (
        events.where(F.col(flag) & F.col("annee").between(first, last))
        .groupBy("annee")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _years(events.sparkSession, first, last).join(counts, "annee", "left").select(
        "annee", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def creations_per_year(fact: DataFrame, first: int = C.FIRST_REPORT_YEAR, last: int = C.LAST_REPORT_YEAR) -> DataFrame:
    """Creations by year of first version; the range applies after finding first versions."""
    return _per_year(version_events(fact), "is_creation", first, last)


def closures_per_year(fact: DataFrame, first: int = C.FIRST_REPORT_YEAR, last: int = C.LAST_REPORT_YEAR) -> DataFrame:
    return _per_year(version_events(fact), "is_closure", first, last)


def net_creations(fact: DataFrame, first: int = C.FIRST_REPORT_YEAR, last: int = C.LAST_REPORT_YEAR) -> DataFrame:
    """Creations minus closures per year and activity code."""
    ev = version_events(fact).where(F.col("annee").between(first, last))
    # Each version yields at most a creation and a closure, each with its own
    # activity code; exploding both in one pass avoids evaluating the
    # versions twice.
    event = F.array_compact(
        F.array(
            F.when(F.col("is_creation"), F.struct(F.col("creation_ape").alias("code_ape"), F.lit(1).alias("c"), F.lit(0).alias("k"))),
            F.when(F.col("is_closure"), F.struct(F.col("closure_ape").alias("code_ape"), F.lit(0).alias("c"), F.lit(1).alias("k"))),
        )
    )
    rows = ev.select("annee", F.explode(event).alias("e")).select("annee", "e.code_ape", "e.c", "e.k")
    return rows.groupBy("annee", "code_ape").agg(
        F.sum("c").cast("long").alias("creations"), F.sum("k").cast("long").alias("closures")
    ).select("annee", "code_ape", "creations", "closures", (F.col("creations") - F.col("closures")).alias("net"))


def department_yearly_dynamics(
    fact: DataFrame, dim_commune: DataFrame | None = None, first: int = C.FIRST_REPORT_YEAR, last: int = C.LAST_REPORT_YEAR
) -> DataFrame:
    """Creations and closures per department and year."""
    ev = version_events(fact).where(F.col("annee").between(first, last))
    keys = ["code_commune", "annee"] + (["code_departement"] if dim_commune is None else [])
    per_commune = ev.groupBy(*keys).agg(
        _count_if(F.col("is_creation")).alias("c"), _count_if(F.col("is_closure")).alias("k")
    )
    return (
        _departments(per_commune, dim_commune)
        .groupBy("code_departement", "annee")
        .agg(F.sum("c").cast("long").alias("creations"), F.sum("k").cast("long").alias("closures"))
        .select("code_departement", "annee", "creations", "closures", (F.col("creations") - F.col("closures")).alias("net"))
    )


def activity_transition_matrix(fact: DataFrame) -> DataFrame:
    """Counts of activity moves between consecutive versions of one siret."""
    w = Window.partitionBy("siret").orderBy("valid_from")
    moves = fact.select(F.lag("code_ape").over(w).alias("from_code"), F.col("code_ape").alias("to_code"))
    return (
        moves.where(F.col("from_code").isNotNull() & (F.col("from_code") != F.col("to_code")))
        .groupBy("from_code", "to_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_sectors_per_department(fact: DataFrame, dim_commune: DataFrame | None = None, k: int = 5) -> DataFrame:
    keys = ["code_commune", "code_ape"] + (["code_departement"] if dim_commune is None else [])
    per = active_versions(fact).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    per_dept = (
        _departments(per, dim_commune)
        .groupBy("code_departement", "code_ape")
        .agg(F.sum("n").cast("long").alias("nb_etablissements"))
    )
    ranked = top_k_per_group(per_dept, ["code_departement"], [F.desc("nb_etablissements"), F.asc("code_ape")], k)
    return ranked.select("code_departement", "rank", "code_ape", "nb_etablissements")


# ------------------------------------------------------------- versions

def versions_per_siret(fact: DataFrame) -> DataFrame:
    return fact.groupBy("siret").agg(F.count(F.lit(1)).alias("nb_versions"))


def most_versioned(fact: DataFrame, k: int = 10) -> DataFrame:
    return top_k(versions_per_siret(fact), [F.desc("nb_versions"), F.asc("siret")], k)


def version_count_histogram(fact: DataFrame) -> DataFrame:
    return versions_per_siret(fact).groupBy("nb_versions").agg(F.count(F.lit(1)).alias("n_sirets"))


def version_counters(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("siret").alias("sirets"),
        _count_if(F.col("is_current")).alias("courantes"),
    )


def activity_changers(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("siret")
        .agg(F.countDistinct("code_ape").alias("n_codes"))
        .where(F.col("n_codes") > 1)
    )


def entity_timeline(fact: DataFrame, siret: str | DataFrame | None = None) -> DataFrame:
    """All versions of one siret, oldest first.

    ``siret`` may be a value, a one-column DataFrame naming the siret, or
    ``None`` for the siret with the most versions (ties to the smaller one);
    the choice stays inside the plan as a semi-join, never through the driver.
    """
    if siret is None:
        siret = most_versioned(fact, 1).select("siret")
    if isinstance(siret, DataFrame):
        chosen = fact.join(siret.select("siret"), "siret", "left_semi")
    else:
        chosen = fact.where(F.col("siret") == F.lit(siret))
    return chosen.select("siret", "valid_from", "valid_to", "is_current", "etat", "code_ape").orderBy("valid_from")


def null_profile(fact: DataFrame) -> DataFrame:
    """Total rows and NULL count of each fact column, in one scan."""
    cols = list(fact.columns)
    counts = fact.agg(
        F.count(F.lit(1)).alias("__total"),
        *[_count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
    ).alias("s")
    return counts.select(F.col("__total").alias("total_rows"), stacked).select(
        F.col("s.column_name").alias("column_name"), "total_rows", F.col("s.null_count").alias("null_count")
    )


def retired_activity_codes(fact: DataFrame, dim_activite: DataFrame | None, stock: DataFrame) -> DataFrame:
    """Dimension codes that no current stock row uses any more, with their version count."""
    in_use = stock.select(F.col("activitePrincipaleEtablissement").alias("code_ape")).where(F.col("code_ape").isNotNull()).distinct()
    if dim_activite is None:
        per_code = _with_nomenclature(fact, None, F.count(F.lit(1)).alias("n_versions"))
    else:
        counts = fact.groupBy("code_ape").agg(F.count(F.lit(1)).alias("n_versions"))
        per_code = dim_activite.join(counts, "code_ape", "left")
    return per_code.join(in_use, "code_ape", "left_anti").select(
        "code_ape", "nomenclature", F.coalesce("n_versions", F.lit(0)).cast("long").alias("n_versions")
    )


# ------------------------------------------------------------------- jobs

def active_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of establishments active now."""
    return active_count(register_star(spark, source_dir).fact)


def active_count_at_job(spark: SparkSession, source_dir: str, d: date = C.SNAPSHOT_PAST_DATE) -> DataFrame:
    """Number of establishments active on ``d``."""
    return active_count_at(register_star(spark, source_dir).fact, d)


def current_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every establishment, active or closed."""
    return current_versions(register_star(spark, source_dir).fact)


def active_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current versions of active establishments."""
    return active_versions(register_star(spark, source_dir).fact)


def versions_as_of_job(spark: SparkSession, source_dir: str, d: date = C.SNAPSHOT_PAST_DATE) -> DataFrame:
    """The versions valid on 2020-01-01."""
    return versions_as_of(register_star(spark, source_dir).fact, d)


def top_sectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 activity codes; edition names are aggregated in the same pass."""
    return top_sectors(register_star(spark, source_dir).rich)


def top_communes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 commune names with the most active establishments."""
    return top_communes(register_star(spark, source_dir).rich)


def size_band_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active establishments per headcount band with its label."""
    return size_band_distribution(register_star(spark, source_dir).fact)


def employment_estimate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low and high job estimates of active establishments from their bands."""
    return employment_estimate(register_star(spark, source_dir).fact)


def fact_with_dimensions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current versions with commune, activity and band labels."""
    st = register_star(spark, source_dir, materialize=True)
    return fact_with_dimensions(st.fact, st.dim_commune, st.dim_activite, st.dim_tranche_effectifs)


def sector_evolution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active establishments per activity on 2020-01-01 and now, with the change."""
    return sector_evolution(register_star(spark, source_dir).rich)


def sector_evolution_extremes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top and bottom 10 activities by change since 2020-01-01.

    Both sides read the versions, so they are checkpointed once.
    """
    return sector_evolution_extremes(register_star(spark, source_dir, materialize=True).rich)


def compare_snapshot_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active establishments per department on 2020-01-01 and now, with the difference."""
    return compare_snapshot_counts(register_star(spark, source_dir).rich)


def state_changes_between_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Establishments whose state or activity differs between 2020-01-01 and 2026-07-01."""
    return state_changes_between_dates(register_star(spark, source_dir).fact)


def activity_at_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer every probe of ``activity_probes``."""
    return activity_at(register_star(spark, source_dir).fact, Register(spark, source_dir).probes)


def yearly_active_series_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active establishments on January 1 of each year 2015 to 2026."""
    return yearly_active_series(register_star(spark, source_dir).fact)


def creations_per_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Establishments created per year by their first version, 2015 to 2026."""
    return creations_per_year(register_star(spark, source_dir).fact)


def closures_per_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transitions from active to closed per year, 2015 to 2026."""
    return closures_per_year(register_star(spark, source_dir).fact)


def net_creations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creations minus closures per year and activity code, 2015 to 2026."""
    return net_creations(register_star(spark, source_dir).fact)


def department_yearly_dynamics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creations and closures per department and year, 2015 to 2026."""
    return department_yearly_dynamics(register_star(spark, source_dir).rich)


def activity_transition_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of moves from one activity code to another between consecutive versions."""
    return activity_transition_matrix(register_star(spark, source_dir).fact)


def top_sectors_per_department_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 activity codes with the most active establishments in each department."""
    return top_sectors_per_department(register_star(spark, source_dir).rich)


def most_versioned_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 establishments with the most versions."""
    return most_versioned(register_star(spark, source_dir).fact)


def version_count_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many establishments have 1, 2, 3 ... versions."""
    return version_count_histogram(register_star(spark, source_dir).fact)


def version_counters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions, distinct establishments and current versions of the fact."""
    return version_counters(register_star(spark, source_dir).fact)


def activity_changers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Establishments whose versions carry more than one activity code."""
    return activity_changers(register_star(spark, source_dir).fact)


def entity_timeline_job(spark: SparkSession, source_dir: str, siret: str | None = None) -> DataFrame:
    """Timeline of ``siret``, by default the most versioned establishment.

    Choosing the default reads the versions twice, so they are checkpointed.
    """
    return entity_timeline(register_star(spark, source_dir, materialize=siret is None).fact, siret)


def null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total rows and NULL count of each fact column."""
    return null_profile(register_star(spark, source_dir).fact)


def retired_activity_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension activity codes no current stock row uses any more."""
    return retired_activity_codes(register_star(spark, source_dir).rich, None, Register(spark, source_dir).stock)


# ---------------------------------------------- expected results as DuckDB SQL
# DuckDB texts for the defaults of the jobs above, on top of VERSIONS_CTE.

ACTIVE_COUNT_SQL = VERSIONS_CTE + """
SELECT COUNT(*) FILTER (WHERE is_current AND etat = 'A') AS nb_actifs FROM versions"""

ACTIVE_COUNT_AT_SQL = VERSIONS_CTE + """
SELECT COUNT(*) FILTER (WHERE valid_from <= DATE '2020-01-01'
                          AND (valid_to IS NULL OR valid_to > DATE '2020-01-01') AND etat = 'A') AS n
FROM versions"""

CURRENT_VERSIONS_SQL = VERSIONS_CTE + "\nSELECT * FROM versions WHERE is_current"

ACTIVE_VERSIONS_SQL = VERSIONS_CTE + "\nSELECT * FROM versions WHERE is_current AND etat = 'A'"

VERSIONS_AS_OF_SQL = VERSIONS_CTE + """
SELECT * FROM versions
WHERE valid_from <= DATE '2020-01-01' AND (valid_to IS NULL OR valid_to > DATE '2020-01-01')"""

TOP_SECTORS_SQL = VERSIONS_CTE + """,
counts AS (SELECT code_ape, COUNT(*) AS nb_etablissements FROM versions
           WHERE is_current AND etat = 'A' GROUP BY code_ape)
SELECT c.code_ape, a.nomenclature, c.nb_etablissements
FROM counts c LEFT JOIN dim_activite a USING (code_ape)
ORDER BY c.nb_etablissements DESC, c.code_ape LIMIT 10"""

TOP_COMMUNES_SQL = VERSIONS_CTE + """
SELECT d.libelle_commune, COUNT(*) AS nb_etablissements
FROM versions v JOIN dim_commune d USING (code_commune)
WHERE v.is_current AND v.etat = 'A'
GROUP BY d.libelle_commune
ORDER BY nb_etablissements DESC, d.libelle_commune LIMIT 10"""

SIZE_BAND_DISTRIBUTION_SQL = VERSIONS_CTE + """
SELECT v.code_tranche, t.libelle, COUNT(*) AS n
FROM versions v LEFT JOIN dim_tranche_effectifs t USING (code_tranche)
WHERE v.is_current AND v.etat = 'A'
GROUP BY v.code_tranche, t.libelle"""

EMPLOYMENT_ESTIMATE_SQL = VERSIONS_CTE + """,
b AS (SELECT * FROM (VALUES ('00', 0, 0), ('01', 1, 2), ('02', 3, 5), ('03', 6, 9), ('11', 10, 19),
        ('12', 20, 49), ('21', 50, 99), ('22', 100, 199), ('31', 200, 249), ('32', 250, 499),
        ('41', 500, 999), ('42', 1000, 1999), ('51', 2000, 4999), ('52', 5000, 9999),
        ('53', 10000, 10000)) AS t(code_tranche, lo, hi))
SELECT CAST(COALESCE(SUM(b.lo), 0) AS BIGINT) AS low, CAST(COALESCE(SUM(b.hi), 0) AS BIGINT) AS high,
       COUNT(*) FILTER (WHERE b.lo IS NULL) AS n_unknown
FROM versions v LEFT JOIN b USING (code_tranche)
WHERE v.is_current AND v.etat = 'A'"""

FACT_WITH_DIMENSIONS_SQL = VERSIONS_CTE + """
SELECT v.siret, v.etat, v.code_ape, a.nomenclature, v.code_commune, c.libelle_commune,
       c.code_departement, v.code_tranche, t.libelle
FROM versions v
LEFT JOIN dim_activite a USING (code_ape)
LEFT JOIN dim_commune c USING (code_commune)
LEFT JOIN dim_tranche_effectifs t USING (code_tranche)
WHERE v.is_current"""

SECTOR_EVOLUTION_SQL = VERSIONS_CTE + """,
c AS (SELECT code_ape,
             COUNT(*) FILTER (WHERE valid_from <= DATE '2020-01-01'
                 AND (valid_to IS NULL OR valid_to > DATE '2020-01-01') AND etat = 'A') AS nb_2020,
             COUNT(*) FILTER (WHERE is_current AND etat = 'A') AS nb_current
      FROM versions GROUP BY code_ape)
SELECT c.code_ape, a.nomenclature, c.nb_2020, c.nb_current, c.nb_current - c.nb_2020 AS evolution
FROM c LEFT JOIN dim_activite a USING (code_ape) WHERE c.nb_current > 0"""

SECTOR_EVOLUTION_EXTREMES_SQL = VERSIONS_CTE + """,
c AS (SELECT code_ape,
             COUNT(*) FILTER (WHERE valid_from <= DATE '2020-01-01'
                 AND (valid_to IS NULL OR valid_to > DATE '2020-01-01') AND etat = 'A') AS nb_2020,
             COUNT(*) FILTER (WHERE is_current AND etat = 'A') AS nb_current
      FROM versions GROUP BY code_ape),
evo AS (SELECT c.code_ape, a.nomenclature, c.nb_2020, c.nb_current, c.nb_current - c.nb_2020 AS evolution
        FROM c LEFT JOIN dim_activite a USING (code_ape) WHERE c.nb_current > 0)
SELECT * FROM (SELECT 'top' AS side, * FROM evo ORDER BY evolution DESC, code_ape LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'bottom' AS side, * FROM evo ORDER BY evolution, code_ape LIMIT 10)"""

COMPARE_SNAPSHOT_COUNTS_SQL = VERSIONS_CTE + """,
c AS (SELECT d.code_departement,
             COUNT(*) FILTER (WHERE valid_from <= DATE '2020-01-01'
                 AND (valid_to IS NULL OR valid_to > DATE '2020-01-01') AND etat = 'A') AS nb_past,
             COUNT(*) FILTER (WHERE is_current AND etat = 'A') AS nb_current
      FROM versions v JOIN dim_commune d USING (code_commune) GROUP BY d.code_departement)
SELECT code_departement, nb_past, nb_current, nb_current - nb_past AS delta FROM c WHERE nb_current > 0"""

STATE_CHANGES_BETWEEN_DATES_SQL = VERSIONS_CTE + """,
b AS (SELECT siret, etat, code_ape FROM versions
      WHERE valid_from <= DATE '2020-01-01' AND (valid_to IS NULL OR valid_to > DATE '2020-01-01')),
a AS (SELECT siret, etat, code_ape FROM versions
      WHERE valid_from <= DATE '2026-07-01' AND (valid_to IS NULL OR valid_to > DATE '2026-07-01'))
SELECT COALESCE(b.siret, a.siret) AS siret, b.etat AS etat_before, b.code_ape AS code_ape_before,
       a.etat AS etat_after, a.code_ape AS code_ape_after
FROM b FULL OUTER JOIN a ON a.siret = b.siret
WHERE b.etat IS DISTINCT FROM a.etat OR b.code_ape IS DISTINCT FROM a.code_ape"""

ACTIVITY_AT_SQL = VERSIONS_CTE + """
SELECT p.probe_id, p.siret, p.probe_date, v.code_ape, v.etat
FROM activity_probes p
LEFT JOIN versions v ON v.siret = p.siret AND v.valid_from <= p.probe_date
     AND (v.valid_to IS NULL OR v.valid_to > p.probe_date)"""

YEARLY_ACTIVE_SERIES_SQL = VERSIONS_CTE + """,
y AS (SELECT CAST(range AS INTEGER) AS annee FROM range(2015, 2027))
SELECT y.annee, COUNT(v.siret) AS n
FROM y LEFT JOIN versions v
  ON v.etat = 'A' AND v.valid_from <= make_date(y.annee, 1, 1)
 AND (v.valid_to IS NULL OR v.valid_to > make_date(y.annee, 1, 1))
GROUP BY y.annee"""

_EVENTS_CTE = VERSIONS_CTE + """,
ev AS (SELECT v.*,
              LAG(etat) OVER (PARTITION BY siret ORDER BY valid_from) AS prev_etat,
              LAG(code_ape) OVER (PARTITION BY siret ORDER BY valid_from) AS prev_ape,
              ROW_NUMBER() OVER (PARTITION BY siret ORDER BY valid_from) AS pos,
              CAST(YEAR(valid_from) AS INTEGER) AS annee
       FROM versions v),
y AS (SELECT CAST(range AS INTEGER) AS annee FROM range(2015, 2027))"""

CREATIONS_PER_YEAR_SQL = _EVENTS_CTE + """
SELECT y.annee, COUNT(ev.siret) AS n FROM y LEFT JOIN ev ON ev.annee = y.annee AND ev.pos = 1 GROUP BY y.annee"""

CLOSURES_PER_YEAR_SQL = _EVENTS_CTE + """
SELECT y.annee, COUNT(ev.siret) AS n FROM y
LEFT JOIN ev ON ev.annee = y.annee AND ev.etat = 'F' AND ev.prev_etat = 'A' GROUP BY y.annee"""

NET_CREATIONS_SQL = _EVENTS_CTE + """,
e AS (SELECT annee, code_ape, 1 AS c, 0 AS k FROM ev WHERE pos = 1
      UNION ALL
      SELECT annee, prev_ape AS code_ape, 0 AS c, 1 AS k FROM ev WHERE etat = 'F' AND prev_etat = 'A')
SELECT annee, code_ape, CAST(SUM(c) AS BIGINT) AS creations, CAST(SUM(k) AS BIGINT) AS closures,
       CAST(SUM(c) - SUM(k) AS BIGINT) AS net
FROM e WHERE annee BETWEEN 2015 AND 2026 GROUP BY annee, code_ape"""

DEPARTMENT_YEARLY_DYNAMICS_SQL = _EVENTS_CTE + """,
e AS (SELECT code_commune, annee, 1 AS c, 0 AS k FROM ev WHERE pos = 1
      UNION ALL
      SELECT code_commune, annee, 0 AS c, 1 AS k FROM ev WHERE etat = 'F' AND prev_etat = 'A')
SELECT d.code_departement, e.annee, CAST(SUM(c) AS BIGINT) AS creations, CAST(SUM(k) AS BIGINT) AS closures,
       CAST(SUM(c) - SUM(k) AS BIGINT) AS net
FROM e JOIN dim_commune d USING (code_commune)
WHERE e.annee BETWEEN 2015 AND 2026 GROUP BY d.code_departement, e.annee"""

ACTIVITY_TRANSITION_MATRIX_SQL = _EVENTS_CTE + """
SELECT prev_ape AS from_code, code_ape AS to_code, COUNT(*) AS n
FROM ev WHERE prev_ape IS NOT NULL AND prev_ape <> code_ape GROUP BY prev_ape, code_ape"""

TOP_SECTORS_PER_DEPARTMENT_SQL = VERSIONS_CTE + """,
c AS (SELECT d.code_departement, v.code_ape, COUNT(*) AS nb_etablissements
      FROM versions v JOIN dim_commune d USING (code_commune)
      WHERE v.is_current AND v.etat = 'A' GROUP BY d.code_departement, v.code_ape),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY code_departement
                ORDER BY nb_etablissements DESC, code_ape) AS INTEGER) AS rank FROM c)
SELECT code_departement, rank, code_ape, nb_etablissements FROM r WHERE rank <= 5"""

MOST_VERSIONED_SQL = VERSIONS_CTE + """
SELECT siret, COUNT(*) AS nb_versions FROM versions GROUP BY siret
ORDER BY nb_versions DESC, siret LIMIT 10"""

VERSION_COUNT_HISTOGRAM_SQL = VERSIONS_CTE + """
SELECT nb_versions, COUNT(*) AS n_sirets
FROM (SELECT siret, COUNT(*) AS nb_versions FROM versions GROUP BY siret) GROUP BY nb_versions"""

VERSION_COUNTERS_SQL = VERSIONS_CTE + """
SELECT COUNT(*) AS versions, COUNT(DISTINCT siret) AS sirets,
       COUNT(*) FILTER (WHERE is_current) AS courantes FROM versions"""

ACTIVITY_CHANGERS_SQL = VERSIONS_CTE + """
SELECT siret, COUNT(DISTINCT code_ape) AS n_codes FROM versions GROUP BY siret
HAVING COUNT(DISTINCT code_ape) > 1"""

ENTITY_TIMELINE_SQL = VERSIONS_CTE + """,
target AS (SELECT siret FROM versions GROUP BY siret ORDER BY COUNT(*) DESC, siret LIMIT 1)
SELECT siret, valid_from, valid_to, is_current, etat, code_ape
FROM versions WHERE siret IN (SELECT siret FROM target) ORDER BY valid_from"""

NULL_PROFILE_SQL = VERSIONS_CTE + """
SELECT column_name, total_rows, null_count FROM (
    SELECT 'siret' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE siret IS NULL) AS null_count FROM versions
    UNION ALL SELECT 'valid_from', COUNT(*), COUNT(*) FILTER (WHERE valid_from IS NULL) FROM versions
    UNION ALL SELECT 'valid_to', COUNT(*), COUNT(*) FILTER (WHERE valid_to IS NULL) FROM versions
    UNION ALL SELECT 'is_current', COUNT(*), COUNT(*) FILTER (WHERE is_current IS NULL) FROM versions
    UNION ALL SELECT 'etat', COUNT(*), COUNT(*) FILTER (WHERE etat IS NULL) FROM versions
    UNION ALL SELECT 'code_ape', COUNT(*), COUNT(*) FILTER (WHERE code_ape IS NULL) FROM versions
    UNION ALL SELECT 'code_commune', COUNT(*), COUNT(*) FILTER (WHERE code_commune IS NULL) FROM versions
    UNION ALL SELECT 'code_tranche', COUNT(*), COUNT(*) FILTER (WHERE code_tranche IS NULL) FROM versions)"""

RETIRED_ACTIVITY_CODES_SQL = VERSIONS_CTE + """
SELECT a.code_ape, a.nomenclature, (SELECT COUNT(*) FROM versions v WHERE v.code_ape = a.code_ape) AS n_versions
FROM dim_activite a
WHERE a.code_ape NOT IN (SELECT activitePrincipaleEtablissement FROM etab_stock
                         WHERE activitePrincipaleEtablissement IS NOT NULL)"""


# ------------------------------------------------------------- survival

SURVIVAL_HORIZONS = (1, 3, 5)


def survival_by_creation_year(
    fact: DataFrame,
    run_date: date = C.RELEASE_DATE,
    horizons: tuple[int, ...] = SURVIVAL_HORIZONS,
    first: int = C.FIRST_REPORT_YEAR,
    last: int = C.LAST_REPORT_YEAR,
) -> DataFrame:
    """Establishments created each year and how many are active ``h`` years later.

    A creation is a siret's first version.  For each horizon ``h`` whose date
    (creation plus ``h`` years) is on or before ``run_date``, the
    establishment is eligible, and survives when the version valid on that
    date is active.  Each siret asks at most ``len(horizons)`` questions,
    answered by the as-of lookup (a union and one running window per siret).
    """
    firsts = (
        fact.groupBy("siret").agg(F.min("valid_from").alias("created"))
        .where(F.year("created").between(first, last))
    )
    asks = (
        firsts.select("siret", "created", F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"))
        .withColumn("probe_date", F.add_months("created", F.col("horizon") * 12))
        .where(F.col("probe_date") <= F.lit(run_date))
    )
    answers = scd2.as_of_lookup(asks, fact, "siret", "probe_date", ("etat",))
    return (
        asks.join(answers, ["siret", "probe_date"], "left")
        .groupBy(F.year("created").alias("annee"), F.col("horizon").cast("int").alias("horizon"))
        .agg(F.count(F.lit(1)).alias("n_eligible"), _count_if(F.col("etat") == F.lit("A")).alias("n_active"))
    )


def survival_by_creation_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survival at 1, 3 and 5 years of establishments created 2015 to 2026.

    The versions feed both the creation dates and the as-of answers, so they
    are checkpointed once.
    """
    return survival_by_creation_year(register_star(spark, source_dir, materialize=True).fact)


# ------------------------------------------------------- version lifetimes

def version_duration_by_sector(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long closed versions last per activity code, in days.

    Quartiles are approximate (``percentile_approx``): each partial sketch
    has a fixed size, so a code holding a large share of the versions costs
    no more memory than a small one; the rank error is at most
    ``1 / accuracy``.  Open versions have no duration and are left out.
    """
    days = F.datediff("valid_to", "valid_from")
    return (
        fact.where(F.col("valid_to").isNotNull())
        .groupBy("code_ape")
        .agg(
            F.count(F.lit(1)).alias("n_closed"),
            F.percentile_approx(days, [0.25, 0.5, 0.75], accuracy).alias("q"),
            F.avg(days).alias("mean_days"),
        )
        .select(
            "code_ape", "n_closed",
            F.col("q")[0].alias("p25_days"), F.col("q")[1].alias("median_days"), F.col("q")[2].alias("p75_days"),
            "mean_days",
        )
    )


def version_duration_by_sector_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed version lengths per activity code: count, quartiles and mean in days."""
    return version_duration_by_sector(register_star(spark, source_dir).fact)


SURVIVAL_BY_CREATION_YEAR_SQL = VERSIONS_CTE + """,
firsts AS (SELECT siret, MIN(valid_from) AS created FROM versions GROUP BY siret
           HAVING YEAR(MIN(valid_from)) BETWEEN 2015 AND 2026),
asks AS (SELECT f.siret, f.created, h.horizon,
                CAST(f.created + to_years(h.horizon) AS DATE) AS probe_date
         FROM firsts f, (VALUES (1), (3), (5)) AS h(horizon)),
eligible AS (SELECT * FROM asks WHERE probe_date <= DATE '2026-07-01')
SELECT CAST(YEAR(e.created) AS INTEGER) AS annee, CAST(e.horizon AS INTEGER) AS horizon,
       COUNT(*) AS n_eligible, COUNT(*) FILTER (WHERE v.etat = 'A') AS n_active
FROM eligible e LEFT JOIN versions v
  ON v.siret = e.siret AND v.valid_from <= e.probe_date AND (v.valid_to IS NULL OR v.valid_to > e.probe_date)
GROUP BY 1, 2"""
