"""Each warehouse rule counts its own planted fault, and nothing on a good star."""

from __future__ import annotations

from datetime import date

from chronostar import contract as C
from chronostar.plans import checks as Q
from chronostar.plans import versioning as V

GOOD = [
    ("10000000000001", date(2020, 1, 1), date(2021, 1, 1), False, "A", "10.10Z", "69123", "NN"),
    ("10000000000001", date(2021, 1, 1), None, True, "F", "10.10Z", "69123", "NN"),
    ("10000000000002", date(2020, 1, 1), None, True, "A", "20.20Z", "01001", None),
]


def _star(spark, fact_rows, commune=None, activite=None, tranche=None):
    fact = spark.createDataFrame(fact_rows, C.FACT_SCHEMA.asNullable() if hasattr(C.FACT_SCHEMA, "asNullable") else _nullable(C.FACT_SCHEMA))
    commune = commune if commune is not None else [("69123", "LYON TEST", "69"), ("01001", "BOURG TEST", "01")]
    activite = activite if activite is not None else [("10.10Z", "NAFRev2"), ("20.20Z", "NAFRev2")]
    tranche = tranche if tranche is not None else [("NN", "non renseigné")]
    dims = (
        spark.createDataFrame(commune, _nullable(C.DIM_COMMUNE_SCHEMA)),
        spark.createDataFrame(activite, _nullable(C.DIM_ACTIVITE_SCHEMA)),
        spark.createDataFrame(tranche, _nullable(C.DIM_TRANCHE_SCHEMA)),
    )
    return Q.StarTables(fact, V.dim_date(spark, date(2026, 7, 1)), *dims)


def _nullable(schema):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def _gate(star):
    return {r.rule: r.violations for r in Q.quality_gate(star).collect()}


def test_good_star_passes_every_rule(spark):
    assert set(_gate(_star(spark, GOOD)).values()) == {0}


def test_duplicate_key_is_counted(spark):
    star = _star(spark, GOOD + [GOOD[2]])
    dups = Q.duplicate_version_keys(star).collect()
    assert [(r.table_name, r.key_value, r.n) for r in dups] == [(C.FACT, "10000000000002|2020-01-01", 2)]
    assert _gate(star)["duplicate_keys"] == 2


def test_orphan_code_is_counted_per_link(spark):
    star = _star(spark, GOOD, activite=[("10.10Z", "NAFRev2")])
    got = {r.link: r.violations for r in Q.orphan_keys(star).collect()}
    assert got == {"valid_from": 0, "valid_to": 0, "code_commune": 0, "code_ape": 1, "code_tranche": 0}


def test_bad_state_and_bad_interval_are_counted(spark):
    rows = GOOD + [("10000000000003", date(2020, 1, 1), date(2019, 1, 1), False, "X", "10.10Z", "69123", "NN")]
    got = {r.rule: r.violations for r in Q.row_constraints(_star(spark, rows)).collect()}
    assert got["fact_bad_etat"] == 1 and got["fact_bad_interval"] == 1 and got["fact_null"] == 0


def test_too_long_and_null_dimension_values_are_counted(spark):
    star = _star(spark, GOOD, commune=[("69123", None, "69"), ("01001", "B" * 101, "01")])
    got = {r.rule: r.violations for r in Q.row_constraints(star).collect()}
    assert got["dim_null"] == 1 and got["dim_too_long"] == 1


def test_gap_overlap_and_current_counts_are_found(spark):
    rows = [
        ("10000000000001", date(2020, 1, 1), date(2020, 6, 1), False, "A", "10.10Z", "69123", "NN"),
        ("10000000000001", date(2020, 7, 1), None, True, "F", "10.10Z", "69123", "NN"),
        ("10000000000002", date(2020, 1, 1), date(2021, 6, 1), False, "A", "20.20Z", "01001", "NN"),
        ("10000000000002", date(2021, 1, 1), date(2022, 1, 1), False, "F", "20.20Z", "01001", "NN"),
        ("10000000000003", date(2020, 1, 1), None, True, "A", "20.20Z", "01001", "NN"),
        ("10000000000003", date(2021, 1, 1), None, True, "F", "20.20Z", "01001", "NN"),
    ]
    star = _star(spark, rows)
    gaps = sorted((r.siret, r.valid_to, r.next_valid_from) for r in Q.interval_continuity(star.fact).collect())
    assert gaps == [
        ("10000000000001", date(2020, 6, 1), date(2020, 7, 1)),
        ("10000000000002", date(2021, 6, 1), date(2021, 1, 1)),
        ("10000000000003", None, date(2021, 1, 1)),
    ]
    current = sorted((r.siret, r.n_current) for r in Q.one_current_version(star.fact).collect())
    assert current == [("10000000000002", 0), ("10000000000003", 2)]
    gate = _gate(star)
    assert gate["interval_continuity"] == 3 and gate["one_current_version"] == 2


def test_privacy_audit_counts_restricted_rows_and_personal_columns(spark):
    from builders import stock_rows

    stock = stock_rows(spark, [{"siret": "10000000000001"}, {"siret": "10000000000002", "statutDiffusionEtablissement": "P"}])
    staging = spark.createDataFrame(
        [("10000000000001", "x"), ("10000000000002", "y"), ("10000000000002", "z")], "siret string, enseigne1Etablissement string"
    )
    fact = spark.createDataFrame([("10000000000002",)], "siret string")
    got = {r.check_name: r.violations for r in Q.privacy_audit(staging, fact, stock).collect()}
    assert got == {"staging_restricted": 2, "fact_restricted": 1, "staging_personal_columns": 1}
