"""Reloads as batches beside the fact, moves between departments and erasure, on rows
made up for the test."""

from __future__ import annotations

import os
from datetime import date, datetime

import pyarrow.dataset as ds
import pytest
from builders import history_rows, period, stock_rows

from chronostar import contract as C
from chronostar.plans import checks as Q
from chronostar.plans import warehouse as W
from chronostar.plans.updates import restricted_sirets
from chronostar.session import scratch_path

RUN = date(2026, 10, 31)
STAYS, MOVES_OUT, MOVES_IN, MOVES_BACK, RETIRED, NEW = (f"3000000000000{i}" for i in range(6))
HERE, THERE = "69123", "75056"


def delivered(spark, *rows):
    """Delivered periods: siret, start, activity, commune, delivery day and status."""
    full = []
    for siret, start, ape, commune, day, status in rows:
        row = period(siret, start, "A", ape) | {"codeCommuneEtablissement": commune, "libelleCommuneEtablissement": "VILLE", "trancheEffectifsEtablissement": "NN", "statutDiffusionEtablissement": status, "dateDernierTraitementEtablissement": datetime(2026, *day)}
        full.append(tuple(row.get(f.name) for f in C.UPDATES_SCHEMA.fields))
    return spark.createDataFrame(full, C.UPDATES_SCHEMA)


@pytest.fixture(scope="module")
def sources(spark):
    communes = {STAYS: HERE, MOVES_OUT: HERE, MOVES_IN: THERE, MOVES_BACK: HERE, RETIRED: HERE}
    stock = stock_rows(spark, [{"siret": s, "codeCommuneEtablissement": c} for s, c in communes.items()])
    history = history_rows(spark, [period(s, date(2015, 1, 1), "A", "10.10Z") for s in communes])
    return stock, history


def rows(wh):
    return sorted((r.siret, r.valid_from, r.valid_to, r.code_ape, r.code_commune) for r in wh.fact().collect())


@pytest.fixture(scope="module")
def releases(spark):
    august = delivered(
        spark,
        (MOVES_OUT, date(2026, 8, 1), "20.20Z", THERE, (8, 5), "O"),
        (MOVES_IN, date(2026, 8, 1), "20.20Z", THERE, (8, 5), "O"),
        (MOVES_BACK, date(2026, 8, 1), "20.20Z", THERE, (8, 5), "O"),
        (None, date(2026, 8, 1), "20.20Z", HERE, (8, 5), "O"),
    )
    october = delivered(
        spark,
        (MOVES_IN, date(2026, 10, 1), "30.30Z", HERE, (10, 5), "O"),
        (MOVES_BACK, date(2026, 10, 1), "20.20Z", HERE, (10, 5), "O"),
        (NEW, date(2026, 9, 1), "30.30Z", HERE, (10, 5), "O"),
        (NEW, None, "30.30Z", HERE, (10, 5), "O"),
    )
    return august, october


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_establishments_move_with_all_their_versions(spark, sources, releases, order):
    wh = W.Warehouse(spark, scratch_path(spark, "t-moves"))
    wh.build(*sources, "69")
    for i in order:
        assert wh.apply_updates(*sources, releases[i], RUN, release=str(i)).published
    first, august, october = date(2015, 1, 1), date(2026, 8, 1), date(2026, 10, 1)
    assert rows(wh) == [
        (STAYS, first, None, "10.10Z", HERE),
        (MOVES_IN, first, august, "10.10Z", THERE),
        (MOVES_IN, august, october, "20.20Z", THERE),
        (MOVES_IN, october, None, "30.30Z", HERE),
        (MOVES_BACK, first, august, "10.10Z", HERE),
        (MOVES_BACK, august, None, "20.20Z", THERE),
        (RETIRED, first, None, "10.10Z", HERE),
        (NEW, date(2026, 9, 1), None, "30.30Z", HERE),
    ]
    assert wh.scope() == ("69",) and wh.quarantine().count() == 2
    reports = {r.release: r for r in wh.reload_reports().collect()}
    assert [(reports[r].delivered, reports[r].quarantined, reports[r].touched, reports[r].violations) for r in "01"] == [(4, 1, 3, 0), (4, 1, 3, 0)]
    assert reports[str(order[1])].fact_rows == 8 == wh.fact().count()


def test_a_reload_writes_what_it_touches_until_the_fact_is_written_anew(spark, sources, monkeypatch):
    monkeypatch.setattr(W, "REWRITE_SHARE", 10)
    monkeypatch.setattr(W, "MOST_BATCHES", 3)
    wh = W.Warehouse(spark, scratch_path(spark, "t-batches"))
    wh.build(*sources)
    for month in (7, 8, 9, 10):
        before = rows(wh)
        batch = delivered(spark, (STAYS, date(2026, month, 2), f"{month}0.10Z", HERE, (month, 5), "O"))
        assert wh.apply_updates(*sources, batch, RUN).published
        folder = wh.star.table_path(wh.star.current(), "")
        if month < 10:
            assert not os.path.exists(folder + C.FACT)
            written = wh.star.read(W.RICH_VERSIONS).select("siret").distinct().collect()
            assert [r.siret for r in written] == [STAYS]
        assert [r for r in rows(wh) if r[0] != STAYS] == [r for r in before if r[0] != STAYS]
        assert len(rows(wh)) == len(before) + 1
    assert os.path.exists(folder + C.FACT) and not wh._places(W.BATCH)
    merged = rows(wh)
    wh.rewrite_fact()
    assert rows(wh) == merged and sorted(map(tuple, wh.active_counts().collect())) == [("69", 4), ("75", 1)]


def test_a_fault_in_what_a_reload_touches_keeps_the_star(spark, sources, monkeypatch):
    from chronostar.plans import updates as U

    wh = W.Warehouse(spark, scratch_path(spark, "t-fault"))
    wh.build(*sources)
    before, sound = rows(wh), U.updated_rich_versions
    monkeypatch.setattr(U, "updated_rich_versions", lambda *a: sound(*a).unionByName(sound(*a)))
    checked = []
    gate = Q.quality_gate
    monkeypatch.setattr(Q, "quality_gate", lambda star: checked.append(star.fact) or gate(star))
    report = wh.apply_updates(*sources, delivered(spark, (STAYS, date(2026, 8, 1), "20.20Z", HERE, (8, 5), "O")), RUN)
    assert not report.published and "duplicate_keys" in [rule for rule, _, passed in report.gate if not passed]
    assert {r.siret for r in checked[0].collect()} == {STAYS} and rows(wh) == before


def test_withdrawn_establishments_leave_no_trace(spark, sources):
    wh = W.Warehouse(spark, scratch_path(spark, "t-withdraw"))
    wh.build(*sources)
    wh.load_filtered_snapshot(*sources, None)
    feed = delivered(
        spark,
        (RETIRED, date(2026, 8, 1), "20.20Z", HERE, (8, 5), "O"),
        (RETIRED, None, "20.20Z", HERE, (8, 6), "P"),
        (MOVES_IN, date(2026, 8, 1), "20.20Z", HERE, (8, 5), "P"),
        (MOVES_IN, date(2026, 8, 2), "20.20Z", HERE, (8, 6), "O"),
        (MOVES_OUT, date(2026, 8, 2), "20.20Z", HERE, (8, 6), "O"),
        (MOVES_OUT, date(2026, 8, 3), "20.20Z", HERE, (8, 6), None),
    )
    assert wh.apply_updates(*sources, feed, RUN).published
    gone = {RETIRED, MOVES_OUT}
    assert {r.siret for r in restricted_sirets(feed).collect()} == gone
    before = rows(wh)
    for _ in range(2):
        assert wh.withdraw(restricted_sirets(feed)) == []
        assert rows(wh) == [r for r in before if r[0] not in gone]
    files = [os.path.join(folder, name) for folder, _, names in os.walk(wh.root) for name in names if name.endswith(".parquet")]
    held = set()
    for file in files:
        table = ds.dataset(file).to_table()
        held |= set(table["siret"].to_pylist()) if "siret" in table.column_names else set()
    assert held and not held & gone
    later = W.Warehouse(spark, wh.root)
    left = later.withdraw(restricted_sirets(feed))
    assert left and all(os.path.isdir(folder) for folder in left)


def test_a_second_export_takes_the_place_of_the_first(spark, sources):
    wh = W.Warehouse(spark, scratch_path(spark, "t-export"))
    wh.build(*sources, "69")
    folder = scratch_path(spark, "t-exported")
    first = W.export_warehouse(wh, folder)
    wh.build(*sources)
    second = W.export_warehouse(wh, folder)
    assert spark.read.parquet(first[C.FACT]).count() == 4 and spark.read.parquet(second[C.FACT]).count() == 5
    assert W.SnapshotStore(spark, folder).read(C.FACT).columns[:2] == ["siret", "validFrom"]
    assert W.SnapshotStore(spark, folder).read(C.FACT).count() == 5
    wh.register_views()
    assert spark.table(W.CURRENT_VIEW).count() == spark.table(W.ACTIVE_VIEW).count() == 5
