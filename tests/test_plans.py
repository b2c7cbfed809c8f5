"""Physical plan shape: pushed filters, shared exchanges, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

from chronostar.plans import analyses as A
from chronostar.plans import versioning as V
from chronostar.sources.register import Register


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _plan(df) -> str:
    return _explain(df, "simple")


def _formatted(df) -> str:
    return _explain(df, "formatted")


def test_scope_and_privacy_filters_reach_the_stock_scan(spark, sf_small):
    reg = Register(spark, sf_small)
    plan = _formatted(V.scd2_versions(reg.stock, reg.history, "ARA"))
    assert "StringStartsWith(codeCommuneEtablissement,69)" in plan
    assert "EqualTo(statutDiffusionEtablissement,O)" in plan


def test_history_scan_reads_only_the_needed_columns(spark, sf_small):
    reg = Register(spark, sf_small)
    plan = _formatted(V.scd2_versions(reg.stock, reg.history))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    history_schema = [s for s in schemas if "dateDebut" in s and "statutDiffusion" not in s][0]
    assert "enseigne1Etablissement" not in history_schema and "denominationUsuelle" not in history_schema
    assert len(history_schema.split(",")) == 6


def test_versioning_windows_share_one_exchange_on_siret(spark, sf_small):
    reg = Register(spark, sf_small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(V.scd2_versions(reg.stock, reg.history))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    siret_only = re.findall(r"Exchange hashpartitioning\(siret#\d+, \d+\)", plan)
    # one per join side; both windows reuse the join's partitioning
    assert len(siret_only) == 2, plan
    assert plan.count("Window [") == 2, plan


def test_no_python_evaluation_in_the_query_plans(spark, sf_small):
    reg = Register(spark, sf_small)
    star = V.rich_versions(reg.stock, reg.history)
    fact = V.to_fact(star)
    for df in (fact, A.activity_at(fact, reg.probes), A.top_sectors(fact, V.dim_activite(star)), A.yearly_active_series(fact)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_does_not_sort_everything(spark, sf_small):
    reg = Register(spark, sf_small)
    plan = _plan(A.most_versioned(V.scd2_versions(reg.stock, reg.history)))
    assert "TakeOrderedAndProject" in plan


def test_labelled_analyses_version_once(spark, sf_small):
    reg = Register(spark, sf_small)
    rich = V.rich_versions(reg.stock, reg.history)
    for df in (A.top_sectors(rich), A.sector_evolution(rich), A.top_communes(rich), A.compare_snapshot_counts(rich)):
        plan = _plan(df)
        assert plan.count("lag(") == 1, plan


def test_single_pass_labels_equal_the_dimension_joins(spark, sf_small):
    reg = Register(spark, sf_small)
    rich = V.rich_versions(reg.stock, reg.history)
    fact = V.to_fact(rich)
    dc, da, dt = V.dim_commune(rich), V.dim_activite(rich), V.dim_tranche_effectifs(rich)
    pairs = [
        (A.top_sectors(rich), A.top_sectors(fact, da)),
        (A.top_communes(rich), A.top_communes(fact, dc)),
        (A.size_band_distribution(fact), A.size_band_distribution(fact, dt)),
        (A.sector_evolution(rich), A.sector_evolution(fact, da)),
        (A.compare_snapshot_counts(rich), A.compare_snapshot_counts(fact, dc)),
        (A.department_yearly_dynamics(rich), A.department_yearly_dynamics(fact, dc)),
        (A.top_sectors_per_department(rich), A.top_sectors_per_department(fact, dc)),
        (A.retired_activity_codes(rich, None, reg.stock), A.retired_activity_codes(fact, da, reg.stock)),
    ]
    for single, joined in pairs:
        assert sorted(map(tuple, single.collect())) == sorted(map(tuple, joined.collect()))


def test_a_heavy_siret_in_the_acquisition_join_is_split(spark):
    """One establishment holding most raw periods: adaptive execution splits its join partition."""
    from datetime import date, timedelta

    from builders import history_rows, period, stock_rows

    from chronostar.plans import acquire as AQ

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        heavy = "30000000000001"
        others = [f"3000000000{i:04d}" for i in range(2, 200)]
        rows = [period(heavy, date(1990, 1, 1) + timedelta(days=i % 9000)) for i in range(20000)]
        rows += [period(o, date(2000, 1, 1)) for o in others]
        stock = stock_rows(spark, [{"siret": x} for x in [heavy, *others]])
        staged = AQ.enrich_history(stock, history_rows(spark, rows).repartition(8), None).hint("rebalance", "siret")
        assert len(staged.collect()) == len(rows)
        assert "SortMergeJoin(skew=true)" in _plan(staged)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_one_row_per_start_shuffles_on_siret_and_start(spark, sf_small):
    reg = Register(spark, sf_small)
    plan = _plan(V.kept_periods(reg.stock, reg.history))
    assert re.search(r"Exchange hashpartitioning\(siret#\d+, date_debut#\d+", plan), plan
