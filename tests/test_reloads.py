"""Reload scenarios on a small warehouse built from rows made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from builders import history_rows, period, stock_rows
from pyspark.errors import AnalysisException

from chronostar import contract as C
from chronostar.functions.normalize import is_valid_siret
from chronostar.plans import analyses as A
from chronostar.plans.checks import quality_gate
from chronostar.plans.profiling import quarantine_bad_periods
from chronostar.plans.warehouse import Warehouse
from chronostar.session import scratch_path

RUN = date(2026, 7, 1)
SIRETS = [f"2000000000{i:04d}" for i in range(20)]


def _counters(wh):
    r = A.version_counters(wh.fact()).collect()[0]
    return r.versions, r.sirets, r.courantes


def _load(wh, stock, periods):
    """Stage everything, then run the versioning stage into the warehouse's star."""
    history = history_rows(wh.spark, periods)
    wh.acquire(stock, history, None)
    report = wh.version_staging(RUN)
    assert report.published, report.gate
    return history


def _base(spark):
    stock = stock_rows(spark, [{"siret": s} for s in SIRETS])
    periods = [period(s, date(2015, 1, 1) + timedelta(days=i), "A", "10.10Z") for i, s in enumerate(SIRETS)]
    return stock, periods


def test_second_period_on_the_run_date_opens_an_adjoining_version(spark):
    stock, periods = _base(spark)
    wh = Warehouse(spark, scratch_path(spark, "t-reload-g2"))
    _load(wh, stock, periods)
    _load(wh, stock, periods + [period(SIRETS[0], RUN, "A", "9999Z")])
    rows = wh.fact().where(f"siret = '{SIRETS[0]}'").orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.is_current, r.code_ape) for r in rows] == [
        (date(2015, 1, 1), RUN, False, "10.10Z"),
        (RUN, None, True, "9999Z"),
    ]


def test_new_establishment_grows_every_counter_by_one(spark):
    stock, periods = _base(spark)
    wh = Warehouse(spark, scratch_path(spark, "t-reload-g3"))
    _load(wh, stock, periods)
    assert _counters(wh) == (20, 20, 20)
    new = "20000000009999"
    stock2 = stock_rows(spark, [{"siret": s} for s in SIRETS + [new]])
    _load(wh, stock2, periods + [period(new, date(2026, 1, 1), "A", "47.11C")])
    assert _counters(wh) == (21, 21, 21)
    row = wh.fact().where(f"siret = '{new}'").collect()[0]
    assert row.is_current and row.valid_to is None


def test_changed_period_a_day_later_adds_one_version(spark):
    stock, periods = _base(spark)
    wh = Warehouse(spark, scratch_path(spark, "t-reload-g4"))
    _load(wh, stock, periods)
    changed = period(SIRETS[3], date(2015, 1, 5), "A", "56.10A")
    _load(wh, stock, periods + [changed])
    assert _counters(wh) == (21, 20, 20)
    assert wh.fact().where(f"siret = '{SIRETS[3]}' AND is_current").collect()[0].code_ape == "56.10A"


def test_reloading_the_same_input_changes_nothing(spark):
    stock, periods = _base(spark)
    wh = Warehouse(spark, scratch_path(spark, "t-reload-g5"))
    _load(wh, stock, periods)
    first = sorted(map(tuple, wh.fact().collect()))
    _load(wh, stock, periods)
    assert sorted(map(tuple, wh.fact().collect())) == first
    assert _counters(wh) == (20, 20, 20)
    assert all(r.passed for r in quality_gate(wh.star_tables()).collect())


def _delivered(spark, siret, start, ape, day):
    """One delivered period, made up for the test."""
    row = period(siret, start, "A", ape) | {"codeCommuneEtablissement": "69123", "libelleCommuneEtablissement": "VILLE TEST", "trancheEffectifsEtablissement": "NN", "statutDiffusionEtablissement": "O", "dateDernierTraitementEtablissement": datetime(2026, *day)}
    return spark.createDataFrame([tuple(row.get(f.name) for f in C.UPDATES_SCHEMA.fields)], C.UPDATES_SCHEMA)


def test_a_second_reload_keeps_what_the_first_delivered(spark):
    stock, periods = _base(spark)
    history = history_rows(spark, periods)
    august = _delivered(spark, SIRETS[0], date(2026, 8, 1), "20.20Z", (8, 5))
    september = _delivered(spark, SIRETS[0], date(2026, 9, 1), "30.30Z", (9, 5))
    for order in ([august, september], [september, august]):
        wh = Warehouse(spark, scratch_path(spark, "t-two-reloads"))
        wh.build(stock, history)
        for delivery in order:
            assert wh.apply_updates(stock, history, delivery, date(2026, 10, 1)).published
        codes = [r.code_ape for r in wh.fact().where(f"siret = '{SIRETS[0]}'").orderBy("valid_from").collect()]
        assert codes == ["10.10Z", "20.20Z", "30.30Z"]
    assert wh.quarantine().count() == 0
    wh.build(stock, history)
    assert wh.quarantine().count() == 0


def test_a_faulty_delivery_is_taken_back(spark):
    stock, periods = _base(spark)
    history = history_rows(spark, periods)
    wh = Warehouse(spark, scratch_path(spark, "t-revert"))
    wh.build(stock, history)
    start, new = date(2026, 8, 1), "20000000009999"
    # The second row replaces the first; the third and fourth are their establishments' only ones.
    good = _delivered(spark, SIRETS[0], start, "20.20Z", (8, 5))
    faulty = _delivered(spark, SIRETS[0], start, "30.30Z", (8, 12)).union(_delivered(spark, SIRETS[1], start, "30.30Z", (8, 12)))
    faulty = faulty.union(_delivered(spark, new, start, "30.30Z", (8, 16))).union(_delivered(spark, "1", start, "30.30Z", (8, 12)))
    later = _delivered(spark, SIRETS[0], date(2026, 9, 1), "40.40Z", (8, 17))
    codes = lambda siret: [r.code_ape for r in wh.fact().where(f"siret = '{siret}'").orderBy("valid_from").collect()]
    week = datetime(2026, 8, 10, tzinfo=timezone.utc), datetime(2026, 8, 17, tzinfo=timezone.utc)
    for delivery in (good, faulty, later):
        assert wh.apply_updates(stock, history, delivery, date(2026, 10, 1)).published
    full = sorted(map(tuple, wh.fact().collect()))
    assert codes(SIRETS[0]) == ["10.10Z", "30.30Z", "40.40Z"] and codes(new) == ["30.30Z"] and wh.quarantine().count() == 1
    for _ in range(2):
        assert wh.revert_deliveries(stock, history, *week, date(2026, 10, 1)).published
        assert codes(SIRETS[0]) == ["10.10Z", "20.20Z", "40.40Z"]
        assert codes(SIRETS[1]) == ["10.10Z"] and codes(new) == []
        assert wh.quarantine().count() == 0 and _counters(wh) == (22, 20, 20)
    assert wh.apply_updates(stock, history, faulty, date(2026, 10, 1)).published
    assert sorted(map(tuple, wh.fact().collect())) == full


def test_a_reload_stays_in_the_departments_the_star_covers(spark):
    stock = stock_rows(spark, [{"siret": SIRETS[0]}, {"siret": SIRETS[1], "codeCommuneEtablissement": "01004"}])
    history = history_rows(spark, [period(s, date(2015, 1, 1), "A", "10.10Z") for s in SIRETS[:2]])
    wh = Warehouse(spark, scratch_path(spark, "t-covered"))
    wh.build(stock, history, "01")
    assert wh.scope() == ("01",)
    elsewhere = _delivered(spark, SIRETS[0], date(2026, 8, 1), "20.20Z", (8, 5))
    for _ in range(2):
        assert wh.apply_updates(stock, history, elsewhere, date(2026, 10, 1)).published
        assert [r.siret for r in wh.fact().collect()] == [SIRETS[1]]
    wh.acquire(stock, history, "69")
    assert wh.version_staging(RUN, "69").published
    assert wh.scope() == ("01", "69")
    wh.build(stock, history)
    assert wh.scope() == ()


def test_further_rows_of_one_start_are_each_listed(spark):
    rows = history_rows(spark, [period(SIRETS[0], date(2015, 1, 1))]).crossJoin(spark.range(10_003)).drop("id")
    rows = rows.unionByName(history_rows(spark, [period(SIRETS[1], date(2015, 1, 1))] * 2 + [period(SIRETS[2], date(2015, 1, 1))]))
    found = quarantine_bad_periods(rows, RUN).groupBy("siret", "reason").count().collect()
    assert {tuple(r) for r in found} == {(SIRETS[0], "duplicate_start", 10_002), (SIRETS[1], "duplicate_start", 1)}


def test_versioning_drops_an_establishment_left_without_valid_periods(spark):
    stock, periods = _base(spark)
    wh = Warehouse(spark, scratch_path(spark, "t-emptied"))
    _load(wh, stock, periods)
    _load(wh, stock, [period(SIRETS[0], date(1850, 1, 1), "A", "10.10Z"), *periods[1:]])
    assert wh.fact().where(f"siret = '{SIRETS[0]}'").count() == 0
    assert _counters(wh) == (19, 19, 19)


def test_siret_with_a_line_break_is_not_valid(spark):
    rows = spark.createDataFrame([("12345678901234",), ("12345678901234\n",), (None,)], "siret string")
    assert [r[0] for r in rows.select(is_valid_siret("siret")).collect()] == [True, False, False]


def test_versioning_a_department_leaves_the_stored_fact_alone(spark):
    stock = stock_rows(spark, [{"siret": SIRETS[0]}, {"siret": SIRETS[1], "codeCommuneEtablissement": "01004"}])
    history = history_rows(spark, [period(s, date(2015, 1, 1), "A", "10.10Z") for s in SIRETS[:2]])
    wh = Warehouse(spark, scratch_path(spark, "t-extended"))
    wh.build(stock, history, "69")
    for _ in range(2):
        wh.acquire(stock, history, "01")
        report = wh.version_staging(RUN, "01")
        assert report.published and report.fact_rows == 2
        assert [r.siret for r in wh.star.read("_rich_versions", snapshot_id=report.snapshot_id).collect()] == [SIRETS[1]]
        with pytest.raises(AnalysisException):
            wh.star.read(C.FACT, snapshot_id=report.snapshot_id)
        assert sorted(r.siret for r in wh.fact().collect()) == SIRETS[:2]
    assert wh.star_tables().dim_commune.count() == 2


def test_a_reload_reads_the_versions_of_its_establishments_only(spark):
    stock = stock_rows(spark, [{"siret": s} for s in SIRETS[:3]])
    history = history_rows(spark, [period(s, date(2015, 1, 1), "A", "10.10Z") for s in SIRETS[:3]])
    wh = Warehouse(spark, scratch_path(spark, "t-near"))
    wh.build(stock, history)
    assert wh.apply_updates(stock, history, _delivered(spark, SIRETS[0], date(2026, 8, 1), "20.20Z", (8, 5)), date(2026, 10, 1)).published
    assert wh.fact().count() == 4
    near = wh.fact(spark.createDataFrame([(SIRETS[0],)], "siret string"))
    assert sorted(r.code_ape for r in near.collect()) == ["10.10Z", "20.20Z"]
