"""Staging scope replacement, snapshot publication, merges and export."""

from __future__ import annotations

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from builders import history_rows, period, stock_rows

from chronostar import contract as C
from chronostar.functions.naming import snake_to_camel
from chronostar.functions.scope import parse_scope
from chronostar.operators.merge import insert_if_absent, replace_by_key
from chronostar.plans import jobs
from chronostar.plans.warehouse import Warehouse, export_table_parquet
from chronostar.session import scratch_path


def _register(spark):
    stock = stock_rows(
        spark,
        [
            {"siret": "10000000000001", "codeCommuneEtablissement": "01001"},
            {"siret": "10000000000002", "codeCommuneEtablissement": "69123"},
            {"siret": "10000000000003", "codeCommuneEtablissement": None},
        ],
    )
    history = history_rows(
        spark,
        [period("10000000000001", date(2020, 1, 1)), period("10000000000002", date(2020, 1, 1)), period("10000000000003", date(2020, 1, 1))],
    )
    return stock, history


def test_scope_codes_are_parsed_and_checked():
    assert parse_scope(None) == ()
    assert parse_scope("69") == ("69",)
    assert parse_scope("ara")[0] == "01" and len(parse_scope("ARA")) == 12
    assert parse_scope(["2A", "69", "69"]) == ("2A", "69")
    with pytest.raises(ValueError):
        parse_scope("971")


def test_staging_replaces_only_the_loaded_scope_and_keeps_codes_as_text(spark):
    stock, history = _register(spark)
    wh = Warehouse(spark, scratch_path(spark, "t-staging"))
    wh.acquire(stock, history, "01")
    wh.acquire(stock, history, "69")
    wh.acquire(stock, history, "69")
    rows = sorted((r.siret, r.dept) for r in wh.staged().collect())
    assert rows == [("10000000000001", "01"), ("10000000000002", "69")]
    empty_69 = history.where("siret <> '10000000000002'")
    wh.acquire(stock, empty_69, "69")
    assert sorted((r.siret, r.dept) for r in wh.staged().collect()) == [("10000000000001", "01")]
    wh.acquire(stock, history, None)
    assert sorted(r.dept or "" for r in wh.staged().collect()) == ["", "01", "69"]


def test_unpublished_snapshot_is_invisible(spark):
    stock, history = _register(spark)
    wh = Warehouse(spark, scratch_path(spark, "t-publish"))
    assert wh.fact() is None
    report = wh.build(stock, history, "01")
    assert report.published and wh.star.current() == report.snapshot_id
    sid = wh.star.new_snapshot_id()
    wh.star.write(sid, C.FACT, wh.fact().limit(0))
    assert wh.star.current() == report.snapshot_id
    assert [r.siret for r in wh.fact().collect()] == ["10000000000001"]


def test_failed_gate_keeps_the_previous_star(spark):
    stock, history = _register(spark)
    wh = Warehouse(spark, scratch_path(spark, "t-gate"))
    first = wh.build(stock, history, None)
    tables = wh.star_tables()
    broken = {
        C.FACT: tables.fact.unionByName(tables.fact),
        C.DIM_DATE: tables.dim_date,
        C.DIM_COMMUNE: tables.dim_commune,
        C.DIM_ACTIVITE: tables.dim_activite,
        C.DIM_TRANCHE: tables.dim_tranche_effectifs,
    }
    report = wh.publish_star(broken)
    assert not report.published
    assert wh.star.current() == first.snapshot_id


def test_versioning_stage_twice_changes_nothing(spark):
    stock, history = _register(spark)
    wh = Warehouse(spark, scratch_path(spark, "t-version"))
    wh.acquire(stock, history, None)
    wh.version_staging()
    first = sorted(map(tuple, wh.fact().collect()))
    wh.version_staging()
    assert sorted(map(tuple, wh.fact().collect())) == first


def test_keyed_merges(spark):
    stored = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    batch = spark.createDataFrame([("a", 9), ("c", 4)], "k string, v int")
    once = replace_by_key(stored, batch, ["k"])
    assert sorted(map(tuple, once.collect())) == [("a", 9), ("b", 3), ("c", 4)]
    assert sorted(map(tuple, replace_by_key(once, batch, ["k"]).collect())) == sorted(map(tuple, once.collect()))
    merged = insert_if_absent(stored.where("v <> 2"), batch, ["k"])
    assert sorted(map(tuple, merged.collect())) == [("a", 1), ("b", 3), ("c", 4)]


def test_camel_case_names():
    assert snake_to_camel("code_departement") == "codeDepartement"
    assert snake_to_camel("valid_from") == "validFrom"
    assert snake_to_camel("siret") == "siret"
    assert snake_to_camel("is_CURRENT_x") == "isCurrentX"


def test_export_writes_zstd_with_bounded_row_groups(spark):
    df = spark.range(0, 250_000).selectExpr("id AS row_id", "CAST(id % 7 AS STRING) AS code_value").coalesce(1)
    path = scratch_path(spark, "t-export")
    export_table_parquet(df, path)
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]
    meta = pq.ParquetFile(files[0]).metadata
    assert meta.num_rows == 250_000
    assert max(meta.row_group(i).num_rows for i in range(meta.num_row_groups)) <= 100_000
    assert meta.row_group(0).column(0).compression == "ZSTD"
    assert spark.read.parquet(path).columns == ["rowId", "codeValue"]


def test_restricted_rows_never_reach_staging(spark, sf_small):
    wh = jobs.built_warehouse(spark, sf_small)
    assert not set(wh.staged().columns) & set(C.PERSONAL_COLUMNS)
    from chronostar.plans.checks import privacy_audit
    from chronostar.sources.register import Register

    assert {r.violations for r in privacy_audit(wh.staged(), wh.fact(), Register(spark, sf_small).stock).collect()} == {0}


def test_count_rows_is_zero_before_publication_and_filters_after(spark):
    from chronostar.sources.store import SnapshotStore

    store = SnapshotStore(spark, scratch_path(spark, "t-count"))
    schema = "k string, v int"
    from pyspark.sql import types as T

    st = T._parse_datatype_string(schema)
    assert store.count_rows("t", st).collect()[0].n == 0
    sid = store.new_snapshot_id()
    store.write(sid, "t", spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], schema))
    assert store.count_rows("t", st).collect()[0].n == 0
    store.publish(sid, ["t"])
    assert store.count_rows("t", st).collect()[0].n == 3
    assert store.count_rows("t", st, "v >= 2").collect()[0].n == 2


def test_command_line_builds_reloads_and_exports(spark, sf_small):
    from chronostar.__main__ import main

    root = scratch_path(spark, "t-cli")
    built = main(["build", sf_small, root, "--scope", "ara"], spark=spark)
    assert built["published"] and set(built["seconds"]) == {"acquisition", "versioning", "quality_gate", "total"}
    reloaded = main(["reload", sf_small, root], spark=spark)
    assert reloaded["published"]
    out = scratch_path(spark, "t-cli-export")
    main(["export", root, "dim_commune", out], spark=spark)
    assert spark.read.parquet(out).columns == ["codeCommune", "libelleCommune", "codeDepartement"]


def test_incremental_loads_equal_a_full_rebuild(spark, sf_small):
    """Staging scope 01 then scope 69, each followed by the versioning stage,
    gives the versions a full build of both departments gives."""
    from chronostar.plans import versioning as V
    from chronostar.sources.register import Register

    reg = Register(spark, sf_small)
    wh = Warehouse(spark, scratch_path(spark, "t-incremental"))
    for scope in ("01", "69"):
        wh.acquire(reg.stock, reg.history, scope)
        assert wh.version_staging(scope=scope).published
    expected = V.scd2_versions(reg.stock, reg.history, ["01", "69"])
    assert sorted(map(tuple, wh.fact().collect())) == sorted(map(tuple, expected.collect()))


def test_side_by_side_combines_one_row_counts(spark):
    from chronostar.operators.counts import side_by_side

    a = spark.range(5).agg({"id": "count"}).withColumnRenamed("count(id)", "a")
    b = spark.range(3).selectExpr("count(*) AS b", "sum(id) AS c")
    row = side_by_side(a, b).collect()
    assert [tuple(r) for r in row] == [(5, 3, 3)]
    assert side_by_side(a, b).columns == ["a", "b", "c"]


def test_an_establishment_that_moved_is_versioned_from_its_latest_load(spark):
    from chronostar.plans import versioning as V

    moved = "10000000000009"
    history = history_rows(spark, [period(moved, date(2019, 1, 1), ape="10.10Z"), period(moved, date(2021, 1, 1), ape="20.20Z")])
    before = stock_rows(spark, [{"siret": moved, "codeCommuneEtablissement": "01001"}])
    after = stock_rows(spark, [{"siret": moved, "codeCommuneEtablissement": "69123"}])
    wh = Warehouse(spark, scratch_path(spark, "t-moved"))
    wh.acquire(before, history, "01")
    wh.acquire(after, history, "69")
    assert sorted(r.dept for r in wh.staged().collect()) == ["01", "01", "69", "69"]
    assert wh.version_staging().published
    got = sorted((r.valid_from, r.code_commune) for r in wh.fact().collect())
    assert got == [(date(2019, 1, 1), "69123"), (date(2021, 1, 1), "69123")]
    assert sorted(map(tuple, wh.fact().collect())) == sorted(map(tuple, V.scd2_versions(after, history).collect()))


def test_register_reads_tables_from_explicit_paths(spark, sf_small):
    from chronostar.sources.register import Register

    by_dir = Register(spark, sf_small)
    by_path = Register.from_paths(spark, stock=f"{sf_small}/etab_stock.parquet", history=f"{sf_small}/etab_history.parquet")
    assert by_path.stock.count() == by_dir.stock.count()
    assert by_path.history.columns == by_dir.history.columns
    with pytest.raises(ValueError):
        by_path.probes


def test_scoped_reload_keeps_the_warehouse_in_its_scope(spark, sf_small):
    from chronostar.plans import updates as U
    from chronostar.plans import versioning as V
    from chronostar.sources.register import Register

    reg = Register(spark, sf_small)
    wh = Warehouse(spark, scratch_path(spark, "t-scoped-reload"))
    assert wh.build(reg.stock, reg.history, "69").published
    assert wh.apply_updates(reg.stock, reg.history, reg.updates, scope="69").published
    expected = U.apply_history_updates(V.scd2_versions(reg.stock, reg.history, "69"), reg.stock, reg.history, reg.updates, scope="69")
    assert sorted(map(tuple, wh.fact().collect())) == sorted(map(tuple, expected.collect()))


def test_command_line_scope_argument():
    from chronostar.__main__ import _scope

    assert _scope(None) is None
    assert _scope("") is None
    assert _scope("69") == "69"
    assert _scope("ara") == "ara"
    assert _scope("01, 69") == ["01", "69"]
