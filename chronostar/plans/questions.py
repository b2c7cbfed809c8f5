"""Questions that a published star answers by itself, versioning nothing again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronostar.plans import analyses as A
from chronostar.plans.checks import StarTables
from chronostar.plans.jobs import territory_report

QUESTIONS = {
    "territory-report": territory_report,
    "active-count": lambda star: A.active_count(star.fact),
    "top-sectors": lambda star: A.top_sectors(star.fact, star.dim_activite),
    "top-communes": lambda star: A.top_communes(star.fact, star.dim_commune),
    "size-bands": lambda star: A.size_band_distribution(star.fact, star.dim_tranche_effectifs),
    "employment": lambda star: A.employment_estimate(star.fact),
    "sector-evolution": lambda star: A.sector_evolution(star.fact, star.dim_activite),
    "most-versioned": lambda star: A.most_versioned(star.fact),
    "creations": lambda star: A.creations_per_year(star.fact),
    "closures": lambda star: A.closures_per_year(star.fact),
    "net-creations": lambda star: A.net_creations(star.fact),
    "version-counters": lambda star: A.version_counters(star.fact),
}


def timeline(star: StarTables, siret: str) -> DataFrame:
    """One establishment's versions, oldest first.

    The comparison with a plain value reaches the files, which are sorted by siret, so
    most of them are skipped.
    """
    return star.fact.where(F.col("siret") == siret).orderBy("valid_from")
