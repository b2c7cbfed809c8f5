"""The star: the version fact and its dimensions, computed from the sources."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chronostar import contract as C
from chronostar.functions.scope import Scope
from chronostar.plans import versioning as V
from chronostar.sources.register import Register


@dataclass(frozen=True)
class Star:
    """Lazy fact and dimensions that share one versioning plan."""

    rich: DataFrame
    fact: DataFrame
    dim_commune: DataFrame
    dim_activite: DataFrame
    dim_tranche_effectifs: DataFrame

    @classmethod
    def from_versions(cls, rich: DataFrame) -> Star:
        return cls(
            rich=rich,
            fact=V.to_fact(rich),
            dim_commune=V.dim_commune(rich),
            dim_activite=V.dim_activite(rich),
            dim_tranche_effectifs=V.dim_tranche_effectifs(rich),
        )


def star_from_sources(stock: DataFrame, history: DataFrame, scope: Scope = None, run_date: date = C.RELEASE_DATE) -> Star:
    return Star.from_versions(V.rich_versions(stock, history, scope, run_date))


def register_star(
    spark: SparkSession, source_dir: str, scope: Scope = None, run_date: date = C.RELEASE_DATE, materialize: bool = False
) -> Star:
    """The star of the register tables found in ``source_dir``.

    With ``materialize`` the versions are computed once and checkpointed to
    the session's shared checkpoint folder; use it when a query reads both
    the fact and a dimension, whose plans would otherwise each recompute the
    versioning (their column pruning differs, so Spark cannot reuse one
    exchange for both).
    """
    from chronostar.session import ensure_checkpoint_dir

    reg = Register(spark, source_dir)
    rich = V.rich_versions(reg.stock, reg.history, scope, run_date)
    if materialize:
        ensure_checkpoint_dir(spark)
        rich = rich.checkpoint(eager=True)
    return Star.from_versions(rich)
