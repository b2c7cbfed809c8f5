"""Who stayed, left and arrived between any two years, from stored summaries.

A summary is a theta sketch of the establishments active in one department on one
January 1.  Sketches can be intersected and subtracted, so every pair of years is
answered from a few kilobytes each, without the fact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar import contract as C
from chronostar.operators import scd2
from chronostar.plans import versioning as V
from chronostar.session import scratch_path
from chronostar.sources.register import Register
from chronostar.sources.store import SnapshotStore

SUMMARIES = "yearly_summaries"
# A sketch is exact up to about 2**14 establishments and within about 1% beyond.
LOG_ENTRIES = 14


def yearly_summaries(fact: DataFrame, first: int = C.FIRST_REPORT_YEAR, last: int = C.LAST_REPORT_YEAR) -> DataFrame:
    """``code_departement``, ``year`` and ``active``, the sketch of establishments active
    on January 1; every department of the fact has every year.

    All years of a department are summed up in one pass, before anything is shuffled.
    """
    active = lambda year: F.when((F.col("etat") == "A") & scd2.valid_on(date(year, 1, 1)), F.col("siret"))
    years = range(first, last + 1)
    wide = fact.groupBy(F.substring("code_commune", 1, 2).alias("code_departement")).agg(*(F.theta_sketch_agg(active(year), LOG_ENTRIES).alias(f"y{year}") for year in years))
    return wide.select("code_departement", F.explode(F.array(*(F.struct(F.lit(year).alias("year"), F.col(f"y{year}").alias("active")) for year in years))).alias("summary")).select("code_departement", "summary.*")


def turnover_between_years(summaries: DataFrame) -> DataFrame:
    """Establishments active in both of two years, only in the earlier and only in the
    later one, for every department and pair of years."""
    side = lambda name: summaries.select("code_departement", F.col("year").alias(f"{name}_year"), F.col("active").alias(f"{name}_active"))
    pairs = side("from").join(side("to"), "code_departement").where("from_year < to_year")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return pairs.select(
        "code_departement", "from_year", "to_year",
        size(F.theta_intersection("from_active", "to_active")).alias("stayed"),
        size(F.theta_difference("from_active", "to_active")).alias("departed"),
        size(F.theta_difference("to_active", "from_active")).alias("arrived"),
    )


def turnover_between_years_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover per department and pair of years, read from the summaries stored for them."""
    reg = Register(spark, source_dir)
    store = SnapshotStore(spark, scratch_path(spark, "turnover"))
    snapshot = store.new_snapshot_id()
    store.write(snapshot, SUMMARIES, yearly_summaries(V.scd2_versions(reg.stock, reg.history)))
    store.publish(snapshot, [SUMMARIES])
    return turnover_between_years(store.read(SUMMARIES))


# Exact counts; the summaries may differ from them by 5% of all three together.
EXACT_TURNOVER_SQL = V.VERSIONS_CTE + """,
years AS (SELECT UNNEST(RANGE(2015, 2027))::INT AS year),
act AS (SELECT DISTINCT LEFT(code_commune, 2) AS d, siret, year FROM versions, years
        WHERE etat = 'A' AND valid_from <= MAKE_DATE(year, 1, 1) AND (valid_to IS NULL OR valid_to > MAKE_DATE(year, 1, 1))),
grid AS (SELECT d, f.year AS f, t.year AS t FROM (SELECT DISTINCT LEFT(code_commune, 2) AS d FROM versions), years f, years t WHERE f.year < t.year),
sizes AS (SELECT d, year, COUNT(*) AS n FROM act GROUP BY ALL),
both_years AS (SELECT a.d, a.year AS f, b.year AS t, COUNT(*) AS n FROM act a JOIN act b ON a.d = b.d AND a.siret = b.siret AND a.year < b.year GROUP BY ALL)
SELECT g.d AS code_departement, g.f AS from_year, g.t AS to_year, COALESCE(s.n, 0) AS stayed,
       COALESCE(x.n, 0) - COALESCE(s.n, 0) AS departed, COALESCE(y.n, 0) - COALESCE(s.n, 0) AS arrived
FROM grid g LEFT JOIN both_years s ON g.d = s.d AND g.f = s.f AND g.t = s.t
LEFT JOIN sizes x ON g.d = x.d AND g.f = x.year LEFT JOIN sizes y ON g.d = y.d AND g.t = y.year"""
