"""What was known when: versions with the releases of the register that showed them.

Versions have two time axes.  ``valid_from`` and ``valid_to`` say when a state of an
establishment held, ``known_from`` and ``known_to`` which releases said so.  A late
correction closes what earlier releases knew and opens what later ones know, so every
earlier report can be produced again.

Only establishments with deliveries are versioned more than once, and only for the
releases that brought them something new.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronostar import contract as C
from chronostar.functions import normalize as N
from chronostar.operators import scd2
from chronostar.operators.merge import matching, not_in
from chronostar.plans import updates as U
from chronostar.plans import versioning as V
from chronostar.sources.register import RELOCATIONS, Register, read_updates

RELEASES = (C.RELEASE_DATE, date(2026, 8, 1), date(2026, 9, 1), date(2026, 10, 1), date(2026, 11, 1))
VERSION = ("siret", "valid_from", "valid_to", "etat", "code_ape")


def first_release(delivered_at: str, releases: tuple[date, ...]) -> Column:
    """The first release after a delivery (midnight UTC), NULL when there is none."""
    days = [(datetime(day.year, day.month, day.day, tzinfo=timezone.utc), day) for day in releases[1:]]
    return F.coalesce(*(F.when(F.col(delivered_at) < F.lit(moment), F.lit(day)) for moment, day in days))


def periods(history: DataFrame, run_date: date) -> DataFrame:
    """State and activity from each start on.  They are what periods of one start are
    chosen by first, so that no other column has to be carried through the sorts."""
    return V.one_period_per_start(V.normalized_history(history, run_date).select("siret", "date_debut", *V.TRACKED), V.TRACKED)


def bitemporal_versions(
    stock: DataFrame, history: DataFrame, *deliveries: DataFrame, releases: tuple[date, ...] = RELEASES, run_date: date = C.UPDATES_RUN_DATE
) -> DataFrame:
    """Every version that a release showed, with the first such release (``known_from``)
    and the first later one that no longer did (``known_to``, NULL if all do).

    The first release knows stock and history; each later one also what was delivered
    before its day.  A version that comes back opens a new row.
    """
    arrived = U.applicable_deliveries(reduce(DataFrame.unionByName, deliveries))
    arrived = arrived.withColumn("arrived", first_release("dateDernierTraitementEtablissement", releases)).where("arrived is not null")
    touched = arrived.select("siret").distinct()

    # Releases at which the knowledge about an establishment changed.
    moments = arrived.select("siret", F.col("arrived").alias("known_from")).union(touched.select("siret", F.lit(releases[0]))).distinct()
    moments = moments.withColumn("known_to", F.lead("known_from").over(Window.partitionBy("siret").orderBy("known_from")))

    seen = U.normalized_deliveries(arrived, "arrived").join(moments.drop("known_to"), "siret").where("arrived <= known_from")
    seen = seen.select("known_from", "siret", "date_debut", *V.TRACKED, "publishable", "delivered_at", "as_delivered")
    fresh = U.winning_deliveries(seen, "known_from")
    listed = V.publishable_stock(stock).select("siret")
    old = periods(matching(history, touched, ["siret"]), run_date).join(listed, "siret")
    old = old.join(moments.drop("known_to"), "siret").join(fresh.select("known_from", "siret", "date_debut"), ["known_from", "siret", "date_debut"], "left_anti")
    usable = fresh.where(F.col("publishable") & N.start_in_bounds("date_debut", run_date)).select(old.columns)
    changing = scd2.versions(old.unionByName(usable), ("siret", "known_from"), "date_debut", V.TRACKED).join(moments, ["siret", "known_from"])

    # Join the spans of releases that follow each other and show the same version.
    by_version = Window.partitionBy(*VERSION).orderBy("known_from")
    opens = ~F.lag("known_to").over(by_version).eqNullSafe(F.col("known_from"))
    spans = changing.withColumn("span", F.sum(opens.cast("int")).over(by_version)).groupBy(*VERSION, "span")
    changing = spans.agg(F.min("known_from").alias("known_from"), F.max_by("known_to", "known_from").alias("known_to"))
    lasting = V.versions_from_periods(periods(not_in(history, touched, ["siret"]), run_date).join(listed, "siret"))
    lasting = lasting.withColumns({"known_from": F.lit(releases[0]), "known_to": F.lit(None).cast("date")})
    columns = ["siret", "valid_from", "known_from", "valid_to", "known_to", "etat", "code_ape"]
    return changing.select(columns).union(lasting.select(columns))


def as_known_at(versions: DataFrame, release: date) -> DataFrame:
    """The versions that a release showed."""
    return versions.where(scd2.valid_on(release, "known_from", "known_to")).select(*VERSION)


def bitemporal_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version with the monthly releases that showed it."""
    reg = Register(spark, source_dir)
    return bitemporal_versions(reg.stock, reg.history, reg.updates, read_updates(spark, reg.path(RELOCATIONS)))
