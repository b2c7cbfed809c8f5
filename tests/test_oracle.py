"""Every query with an expected-result SQL text gives the same rows in DuckDB.

The SQL texts are written independently of the DataFrame code; DuckDB runs
them over the same Parquet tables.  Lazy queries are checked on the small
scale and on the odd tables (nulls, repeats, repeated keys); queries that
write a warehouse are checked on the small scale.
"""

from __future__ import annotations

import pytest
from compare import assert_same, duckdb_rows, spark_rows

from chronostar.plans import acquire, analyses, jobs, legal_units, profiling, releases, turnover, updates, versioning


def _pairs(module):
    out = []
    for name in dir(module):
        if name.endswith("_job"):
            sql = getattr(module, name[:-4].upper() + "_SQL", None)
            if sql is not None:
                out.append(pytest.param(module, name[:-4], id=f"{module.__name__.rsplit('.', 1)[1]}.{name[:-4]}"))
    return out


LAZY = _pairs(analyses) + _pairs(acquire) + _pairs(versioning) + _pairs(profiling) + _pairs(updates) + _pairs(releases) + _pairs(legal_units)


@pytest.mark.parametrize("module,name", LAZY)
def test_lazy_query_matches_sql(spark, sf_small, odd_dir, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    for folder in (sf_small, odd_dir):
        assert_same(getattr(module, name + "_job")(spark, folder), folder, sql)


def test_merged_fact_of_the_warehouse_reload_matches_sql(spark, sf_small):
    assert_same(jobs.apply_history_updates_job(spark, sf_small), sf_small, updates.APPLY_HISTORY_UPDATES_SQL)


def test_approximate_distinct_sirets_within_five_percent(spark, sf_mid):
    from pyspark.sql import functions as F

    from chronostar.sources.register import Register

    history = Register(spark, sf_mid).history
    approx = profiling.approx_entities_per_sector(history)
    exact = (
        history.where(F.col("activitePrincipaleEtablissement").isNotNull())
        .groupBy("activitePrincipaleEtablissement")
        .agg(F.countDistinct("siret").alias("exact"))
    )
    rows = approx.join(exact, "activitePrincipaleEtablissement", "full").collect()
    assert rows
    for r in rows:
        assert r["approx_sirets"] is not None and r["exact"] is not None
        assert abs(r["approx_sirets"] - r["exact"]) <= 0.05 * r["exact"], r


def test_turnover_from_summaries_is_near_the_exact_one(spark, sf_mid, monkeypatch):
    exact = {row[:3]: row[3:] for row in duckdb_rows(sf_mid, turnover.EXACT_TURNOVER_SQL)[1]}
    for entries in (turnover.LOG_ENTRIES, 7):
        monkeypatch.setattr(turnover, "LOG_ENTRIES", entries)
        found = {row[:3]: row[3:] for row in spark_rows(turnover.turnover_between_years_job(spark, sf_mid))[1]}
        if entries == 7:  # small sketches, so that departments outgrow them
            assert found.keys() == exact.keys() and found != exact
            assert all(abs(a - b) <= 0.4 * sum(exact[key]) for key in exact for a, b in zip(found[key], exact[key]))
        else:
            assert found == exact


def test_version_duration_quartiles_hold_their_rank_bound(spark, sf_mid):
    """Each approximate quartile is a real duration whose rank is within 1/accuracy of the target."""
    from collections import defaultdict

    from chronostar.plans.star import register_star

    fact = register_star(spark, sf_mid).fact
    got = {r.code_ape: r for r in analyses.version_duration_by_sector(fact).collect()}
    durations = defaultdict(list)
    for r in fact.where("valid_to IS NOT NULL").select("code_ape", "valid_from", "valid_to").collect():
        durations[r.code_ape].append((r.valid_to - r.valid_from).days)
    assert set(got) == set(durations)
    for code, values in durations.items():
        row = got[code]
        n = len(values)
        assert row.n_closed == n
        assert abs(row.mean_days - sum(values) / n) < 1e-6
        for q, v in ((0.25, row.p25_days), (0.5, row.median_days), (0.75, row.p75_days)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            slack = n / 10000 + 1
            assert below <= q * n + slack and at_most >= q * n - slack, (code, q, v)
