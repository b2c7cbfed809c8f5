"""Versions on two time axes, and test copies of the sources."""

from __future__ import annotations

from datetime import date, datetime

from builders import history_rows, period, stock_rows
from pyspark.sql import functions as F
from test_batches import HERE, delivered

from chronostar.plans import extracts
from chronostar.plans import knowledge as K
from chronostar.plans import updates as U
from chronostar.plans import versioning as V
from chronostar.sources.register import RELOCATIONS, Register, read_updates

LATE = "40000000000001"


def test_a_late_correction_leaves_earlier_answers(spark):
    # Made up: an activity is corrected in August, and in October corrected back.
    stock = stock_rows(spark, [{"siret": LATE}])
    history = history_rows(spark, [period(LATE, date(2015, 1, 1), "A", "10.10Z")])
    feed = delivered(spark, (LATE, date(2015, 1, 1), "20.20Z", HERE, (7, 31), "O"), (LATE, date(2015, 1, 1), "10.10Z", HERE, (9, 1), "O"), (LATE, date(2020, 1, 1), "30.30Z", HERE, (11, 1), "O"))
    found = K.bitemporal_versions(stock, history, feed).orderBy("known_from").collect()
    assert [(r.known_from, r.known_to, r.code_ape) for r in found] == [
        (date(2026, 7, 1), date(2026, 8, 1), "10.10Z"),
        (date(2026, 8, 1), date(2026, 10, 1), "20.20Z"),
        (date(2026, 10, 1), None, "10.10Z"),
    ]


def test_each_release_is_the_fact_of_what_it_knew(spark, odd_dir):
    reg = Register(spark, odd_dir)
    feed = reg.updates.unionByName(read_updates(spark, reg.path(RELOCATIONS)))
    every = K.bitemporal_versions_job(spark, odd_dir).cache()
    assert every.groupBy("siret", "valid_from", "known_from").count().where("count > 1").count() == 0
    before = V.scd2_versions(reg.stock, reg.history, None, date(2026, 10, 31))
    for release in (K.RELEASES[0], K.RELEASES[2], K.RELEASES[4]):
        known = feed.where(F.col("dateDernierTraitementEtablissement") < F.lit(datetime(release.year, release.month, release.day))) if release > K.RELEASES[0] else feed.limit(0)
        want = U.apply_history_updates(before, reg.stock, reg.history, known).select(*K.VERSION)
        assert sorted(map(str, K.as_known_at(every, release).collect())) == sorted(map(str, want.collect()))


def test_a_larger_copy_keeps_what_a_smaller_one_chose(spark, sf_small):
    stock = Register(spark, sf_small).stock
    small, large = ({tuple(r) for r in extracts.chosen_establishments(stock, n).collect()} for n in (2, 5))
    assert small < large and {d for _, d in small} == {d for _, d in large}


def test_only_columns_that_versions_are_told_by_go_through_the_sorts(spark, sf_small):
    from chronostar.plans.knowledge import bitemporal_versions_job

    plan = bitemporal_versions_job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "AS date_debut" in plan
    assert not [name for name in ("AS date_fin", "AS libelle_ape", "AS libelle_commune", "AS code_departement") if name in plan]
