"""Worked versioning cases on tables built in the test."""

from __future__ import annotations

from datetime import date

from builders import history_rows, period, stock_rows

from chronostar.plans import analyses as A
from chronostar.plans import versioning as V

S1 = "10000000000001"
S2 = "10000000000002"
S3 = "10000000000003"


def _versions(spark, stock, history, scope=None, run_date=date(2026, 7, 1)):
    rows = V.scd2_versions(stock_rows(spark, stock), history_rows(spark, history), scope, run_date).orderBy("siret", "valid_from").collect()
    return [(r.siret, r.valid_from, r.valid_to, r.is_current, r.etat, r.code_ape) for r in rows]


def test_documented_example_gives_three_versions(spark):
    history = [
        period(S1, date(2017, 1, 20), "A", "70.22Z", date(2017, 4, 23)),
        period(S1, date(2017, 4, 24), "A", "70.22Z", date(2017, 6, 5), denominationUsuelleEtablissement="X"),
        period(S1, date(2017, 6, 6), "A", "68.31Z", date(2024, 3, 4)),
        period(S1, date(2024, 3, 5), "F", "68.31Z", None),
    ]
    assert _versions(spark, [{"siret": S1}], history) == [
        (S1, date(2017, 1, 20), date(2017, 6, 6), False, "A", "70.22Z"),
        (S1, date(2017, 6, 6), date(2024, 3, 5), False, "A", "68.31Z"),
        (S1, date(2024, 3, 5), None, True, "F", "68.31Z"),
    ]


def test_versions_ending_at_next_period_leave_the_documented_gap(spark):
    history = [
        period(S1, date(2017, 1, 20), "A", "70.22Z"),
        period(S1, date(2017, 4, 24), "A", "70.22Z"),
        period(S1, date(2017, 6, 6), "A", "68.31Z"),
    ]
    rows = V.scd2_versions_ending_at_next_period(stock_rows(spark, [{"siret": S1}]), history_rows(spark, history)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to) for r in rows] == [(date(2017, 1, 20), date(2017, 4, 24)), (date(2017, 6, 6), None)]


def test_last_period_repeating_the_previous_stays_current(spark):
    history = [period(S1, date(2020, 1, 1), "A", "10.10Z"), period(S1, date(2021, 1, 1), "A", "10.10Z")]
    assert _versions(spark, [{"siret": S1}], history) == [(S1, date(2020, 1, 1), None, True, "A", "10.10Z")]


def test_change_and_change_back_gives_three_versions(spark):
    history = [period(S1, date(2020, 1, 1), ape="X"), period(S1, date(2021, 1, 1), ape="Y"), period(S1, date(2022, 1, 1), ape="X")]
    assert [v[5] for v in _versions(spark, [{"siret": S1}], history)] == ["X", "Y", "X"]


def test_start_bounds_keep_1900_and_run_date_only(spark):
    run = date(2026, 7, 1)
    history = [
        period(S1, None, ape="N"),
        period(S1, date(1899, 12, 31), ape="B"),
        period(S1, date(1900, 1, 1), ape="C"),
        period(S1, run, ape="D"),
        period(S1, date(2026, 7, 2), ape="E"),
    ]
    assert [(v[1], v[5]) for v in _versions(spark, [{"siret": S1}], history, run_date=run)] == [(date(1900, 1, 1), "C"), (run, "D")]


def test_null_attributes_take_defaults(spark):
    stock = [{"siret": S1, "codeCommuneEtablissement": None, "libelleCommuneEtablissement": None, "trancheEffectifsEtablissement": None}]
    history = [period(S1, date(2020, 1, 1), etat=None, ape=None, edition=None)]
    star_rows = V.rich_versions(stock_rows(spark, stock), history_rows(spark, history)).collect()
    r = star_rows[0]
    assert (r.etat, r.code_ape, r.code_commune, r.code_tranche, r.code_departement, r.libelle_ape) == ("A", "00000", "99999", "99", "99", "Inconnu")
    assert r.libelle_commune == "Inconnu / Non renseigné"


def test_lower_case_closed_state_counts_as_active(spark):
    history = [period(S1, date(2020, 1, 1), etat="f"), period(S1, date(2021, 1, 1), etat="F")]
    assert [v[4] for v in _versions(spark, [{"siret": S1}], history)] == ["A", "F"]


def test_restricted_null_status_and_unknown_sirets_are_not_versioned(spark):
    stock = [{"siret": S1, "statutDiffusionEtablissement": "P"}, {"siret": S2, "statutDiffusionEtablissement": None}]
    history = [period(S1, date(2020, 1, 1)), period(S2, date(2020, 1, 1)), period(S3, date(2020, 1, 1))]
    assert _versions(spark, stock, history) == []


def test_scope_keeps_departments_by_prefix_and_never_null_communes(spark):
    stock = [
        {"siret": S1, "codeCommuneEtablissement": "69123"},
        {"siret": S2, "codeCommuneEtablissement": None},
        {"siret": S3, "codeCommuneEtablissement": "1053"},
    ]
    history = [period(S1, date(2020, 1, 1)), period(S2, date(2020, 1, 1)), period(S3, date(2020, 1, 1))]
    assert [v[0] for v in _versions(spark, stock, history, scope=["69", "01"])] == [S1]
    assert {v[0] for v in _versions(spark, stock, history, scope="ARA")} == {S1}


def test_as_of_on_a_change_day_gives_the_newer_version(spark):
    history = [period(S1, date(2019, 1, 1), ape="OLD"), period(S1, date(2020, 1, 1), ape="NEW")]
    fact = V.scd2_versions(stock_rows(spark, [{"siret": S1}]), history_rows(spark, history))
    assert [r.code_ape for r in A.versions_as_of(fact, date(2020, 1, 1)).collect()] == ["NEW"]
    probes = spark.createDataFrame(
        [(1, S1, date(2020, 1, 1)), (2, S1, date(2019, 12, 31)), (3, S1, date(1950, 1, 1)), (4, S1, None), (5, S2, date(2020, 1, 1)), (6, S1, date(2020, 1, 1))],
        "probe_id long, siret string, probe_date date",
    )
    got = {r.probe_id: r.code_ape for r in A.activity_at(fact, probes).collect()}
    assert got == {1: "NEW", 2: "OLD", 3: None, 4: None, 5: None, 6: "NEW"}


def test_same_start_and_edition_conflicts_do_not_depend_on_input_order(spark):
    rows = [
        period(S1, date(2020, 1, 1), "A", "10.10Z", edition="NAFRev2"),
        period(S1, date(2020, 1, 1), "F", "10.10Z", edition="NAFRev2"),
        period(S1, date(2021, 1, 1), "A", "20.20Z", edition="NAFRev1"),
        period(S2, date(2005, 1, 1), "A", "20.20Z", edition="NAF1993"),
    ]
    stock = stock_rows(spark, [{"siret": S1}, {"siret": S2}])
    results = []
    for order in (rows, list(reversed(rows))):
        rich = V.rich_versions(stock, history_rows(spark, order).repartition(3))
        results.append((sorted(map(tuple, V.to_fact(rich).collect())), sorted(map(tuple, V.dim_activite(rich).collect()))))
    assert results[0] == results[1]
    versions, dims = results[0]
    assert [(v[1], v[4]) for v in versions if v[0] == S1] == [(date(2020, 1, 1), "F"), (date(2021, 1, 1), "A")]
    assert dict(dims)["20.20Z"] == "NAF1993"


def test_sector_vanished_since_the_past_date_is_optional(spark):
    history = [period(S1, date(2019, 1, 1), "A", "GONE"), period(S1, date(2021, 1, 1), "F", "GONE"), period(S2, date(2019, 1, 1), "A", "LIVE")]
    stock = stock_rows(spark, [{"siret": S1}, {"siret": S2}])
    star = V.rich_versions(stock, history_rows(spark, history))
    fact, dim = V.to_fact(star), V.dim_activite(star)
    assert [r.code_ape for r in A.sector_evolution(fact, dim).collect()] == ["LIVE"]
    assert sorted(r.code_ape for r in A.sector_evolution(fact, dim, include_vanished=True).collect()) == ["GONE", "LIVE"]


def test_closures_count_each_active_to_closed_transition(spark):
    history = [
        period(S1, date(2016, 1, 1), "A"), period(S1, date(2017, 1, 1), "F"),
        period(S1, date(2018, 1, 1), "A"), period(S1, date(2019, 1, 1), "F"),
        period(S2, date(2016, 5, 1), "F"),
    ]
    fact = V.scd2_versions(stock_rows(spark, [{"siret": S1}, {"siret": S2}]), history_rows(spark, history))
    closures = {r.annee: r.n for r in A.closures_per_year(fact).collect()}
    creations = {r.annee: r.n for r in A.creations_per_year(fact).collect()}
    assert closures[2017] == 1 and closures[2019] == 1 and closures[2016] == 0 and sum(closures.values()) == 2
    assert creations[2016] == 2 and sum(creations.values()) == 2
    assert len(closures) == 12


def test_yearly_series_counts_versions_valid_on_january_first(spark):
    history = [period(S1, date(2015, 1, 1), "A"), period(S1, date(2017, 1, 1), "F"), period(S2, date(2016, 6, 1), "A")]
    fact = V.scd2_versions(stock_rows(spark, [{"siret": S1}, {"siret": S2}]), history_rows(spark, history))
    series = {r.annee: r.n for r in A.yearly_active_series(fact).collect()}
    assert series[2015] == 1 and series[2016] == 1 and series[2017] == 1 and series[2026] == 1


def test_tracked_columns_are_a_parameter(spark):
    history = [period(S1, date(2020, 1, 1), "A", "X"), period(S1, date(2021, 1, 1), "A", "Y"), period(S1, date(2022, 1, 1), "F", "Y")]
    stock = stock_rows(spark, [{"siret": S1}])
    by_state = V.scd2_versions(stock, history_rows(spark, history), tracked=("etat",)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.etat, r.code_ape) for r in by_state] == [(date(2020, 1, 1), "A", "X"), (date(2022, 1, 1), "F", "Y")]


def test_calendar_has_one_row_per_day_to_the_run_date(spark):
    cal = V.dim_date(spark, date(2026, 7, 1))
    row = cal.selectExpr("count(*) AS n", "min(date_id) AS lo", "max(date_id) AS hi", "min(trimestre) AS q0", "max(trimestre) AS q1", "max(mois) AS m1").collect()[0]
    assert (row.n, row.lo, row.hi, row.q0, row.q1, row.m1) == (46203, date(1900, 1, 1), date(2026, 7, 1), 1, 4, 12)
    assert cal.select("date_id").distinct().count() == 46203
