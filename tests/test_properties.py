"""Versioning agrees with a brute-force reading of the rules on random inputs."""

from __future__ import annotations

import random
from datetime import date, timedelta

from builders import history_rows, period, stock_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chronostar.plans import versioning as V

SIRETS = ["10000000000001", "10000000000002", "10000000000003"]
RUN = date(2026, 7, 1)

periods_strategy = st.lists(
    st.tuples(
        st.sampled_from(SIRETS),
        st.one_of(st.none(), st.integers(min_value=-400, max_value=400).map(lambda d: date(2025, 1, 1) + timedelta(days=d * 3))),
        st.sampled_from(["A", "F", "f", None]),
        st.sampled_from(["10.10Z", "20.20Z", None]),
    ),
    min_size=0,
    max_size=25,
)


def brute_force(rows):
    """Versions by the written rules, one siret at a time, in plain Python."""
    out = []
    for siret in SIRETS:
        kept = {}
        for s, d, etat, ape in rows:
            if s != siret or d is None or not (date(1900, 1, 1) <= d <= RUN):
                continue
            key = ("F" if etat == "F" else "A", ape if ape is not None else "00000")
            kept[d] = max(kept.get(d, key), key)
        days = sorted(kept)
        opening = [d for i, d in enumerate(days) if i == 0 or kept[d] != kept[days[i - 1]]]
        for i, d in enumerate(opening):
            end = opening[i + 1] if i + 1 < len(opening) else None
            out.append((siret, d, end, end is None, *kept[d]))
    return sorted(out, key=lambda r: (r[0], r[1]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=periods_strategy, seed=st.integers(0, 1000))
def test_versions_match_brute_force_in_any_order(spark, rows, seed):
    stock = stock_rows(spark, [{"siret": s} for s in SIRETS])
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    history = history_rows(spark, [period(s, d, e, a) for s, d, e, a in shuffled])
    got = sorted(
        ((r.siret, r.valid_from, r.valid_to, r.is_current, r.etat, r.code_ape) for r in V.scd2_versions(stock, history, None, RUN).collect()),
        key=lambda r: (r[0], r[1]),
    )
    assert got == brute_force(rows)


probe_strategy = st.lists(
    st.tuples(
        st.sampled_from(SIRETS + ["19999999999999"]),
        st.one_of(st.none(), st.integers(min_value=-500, max_value=500).map(lambda d: date(2025, 1, 1) + timedelta(days=d * 3))),
    ),
    min_size=1,
    max_size=15,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=periods_strategy, probes=probe_strategy)
def test_activity_on_a_date_agrees_with_the_covering_version(spark, rows, probes):
    from chronostar.plans import analyses as A

    stock = stock_rows(spark, [{"siret": s} for s in SIRETS])
    history = history_rows(spark, [period(s, d, e, a) for s, d, e, a in rows])
    fact = V.scd2_versions(stock, history, None, RUN)
    probe_df = spark.createDataFrame([(i, s, d) for i, (s, d) in enumerate(probes)], "probe_id long, siret string, probe_date date")
    got = {r.probe_id: (r.code_ape, r.etat) for r in A.activity_at(fact, probe_df).collect()}
    versions = brute_force(rows)
    for i, (s, d) in enumerate(probes):
        covering = [v for v in versions if v[0] == s and d is not None and v[1] <= d and (v[2] is None or v[2] > d)]
        assert len(covering) <= 1
        expected = (covering[0][5], covering[0][4]) if covering else (None, None)
        assert got[i] == expected, (s, d)


def test_rows_that_cannot_match_are_dropped_before_a_join(spark):
    from chronostar.operators.merge import likely_in

    rows = spark.range(200_000).selectExpr("cast(id as string) siret").union(spark.createDataFrame([(None,)], "siret string"))
    batch = spark.range(0, 200_000, 100).selectExpr("cast(id as string) siret")
    found = likely_in(rows, batch, "siret")
    assert found.join(batch, "siret", "left_semi").count() == 2000
    assert found.count() < 2100
    assert likely_in(rows, batch.where("false"), "siret").count() == 0
