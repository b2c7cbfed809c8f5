"""Changes between releases, on rows made up for the test with the results written out."""

from __future__ import annotations

from datetime import date, datetime

from builders import history_rows, period, stock_rows

from chronostar import contract as C
from chronostar.plans import releases as R

ONE, TWO, THREE = "30000000000001", "30000000000002", "30000000000003"


def delivered(spark, rows):
    """Delivered rows of (siret, day of August 2026, commune, band, status)."""
    full = [
        period(siret, date(2026, 8, 1)) | {"dateDernierTraitementEtablissement": datetime(2026, 8, day), "codeCommuneEtablissement": commune, "trancheEffectifsEtablissement": band, "statutDiffusionEtablissement": status}
        for siret, day, commune, band, status in rows
    ]
    return spark.createDataFrame([tuple(r.get(f.name) for f in C.UPDATES_SCHEMA.fields) for r in full], C.UPDATES_SCHEMA)


def test_communes_and_bands_by_when_they_were_seen(spark):
    stock = stock_rows(spark, [{"siret": ONE}, {"siret": TWO, "statutDiffusionEtablissement": "P"}, {"siret": THREE, "codeCommuneEtablissement": None, "trancheEffectifsEtablissement": None}])
    feed = delivered(spark, [
        (ONE, 2, "69123", "NN", "O"),  # as before
        (ONE, 4, None, "11", "O"),  # loses to the next one
        (ONE, 4, "01004", None, "O"),
        (ONE, 5, "38185", "NN", "P"),  # restricted
        (ONE, 6, "69123", "NN", "O"),  # back again
        (ONE, 6, "69123", "NN", "O"),
        (ONE[:13], 7, "69123", "NN", "O"),
        (None, 7, "69123", "NN", "O"),
    ])
    start, moved, back = datetime(2026, 6, 30), datetime(2026, 8, 4), datetime(2026, 8, 6)
    for deliveries in ([feed], [feed, feed]):
        found = R.commune_band_history(stock, *deliveries).orderBy("siret", "seen_from").collect()
        assert [tuple(r) for r in found] == [
            (ONE, start, moved, False, "69123", "NN"),
            (ONE, moved, back, False, "01004", "99"),
            (ONE, back, None, True, "69123", "NN"),
            (THREE, start, None, True, "99999", "99"),
        ]


def test_older_activity_codes_get_their_most_frequent_successor(spark):
    sirets = [f"4000000000{i:04d}" for i in range(6)]
    follows = ["20.20B", "20.20B", "20.20C", "20.20C", "20.20A"]
    rows = [period(s, date(2000, 1, 1), ape="741J", edition="NAFRev1") for s in sirets]
    rows += [period(s, date(2008, 1, 1), ape=code) for s, code in zip(sirets, follows)]
    rows += [
        period(sirets[0], date(2000, 1, 1), ape="741J", edition=None),  # ties with the first row
        period(sirets[5], date(2001, 1, 1), ape="999Z", edition="NAF1993"),
        period(sirets[5], date(2009, 1, 1), ape=None),  # no code: not a recoding
        period(sirets[5], date(2010, 1, 1), ape="741J", edition=None),
    ]
    periods = R.periods_with_edition(stock_rows(spark, [{"siret": s} for s in sirets]), history_rows(spark, rows))
    successors = R.activity_successors(periods)
    assert [tuple(r) for r in successors.collect()] == [("NAFRev1", "741J", "20.20B")]
    found = {(r.siret, r.valid_from.year): (r.code_ape, r.edition, r.code_rev2) for r in R.recoded_versions(periods, successors).collect()}
    assert len(found) == 14
    assert all(found[s, 2000] == ("741J", "NAFRev1", "20.20B") for s in sirets)
    assert [found[s, 2008] for s in sirets[:5]] == [(code, "NAFRev2", code) for code in follows]
    assert found[sirets[5], 2001] == ("999Z", "NAF1993", None)
    assert found[sirets[5], 2009] == ("00000", "NAFRev2", "00000")
    assert found[sirets[5], 2010] == ("741J", None, None)


def test_changes_turn_the_old_fact_into_the_new_one(spark):
    first, second = date(2020, 1, 1), date(2021, 1, 1)
    same = (TWO, first, None, True, "A", "10.10Z", "69123", None)
    old = [(ONE, first, None, True, "A", "10.10Z", "69123", "NN"), same, (THREE, first, None, True, "F", "10.10Z", "69123", "NN")]
    new = [(ONE, first, second, False, "A", "10.10Z", "69123", "NN"), (ONE, second, None, True, "F", "10.10Z", "69123", "NN"), same]
    found = R.version_changes(*(spark.createDataFrame(rows, C.FACT_SCHEMA) for rows in (old, new))).orderBy("siret", "valid_from").collect()
    assert [tuple(r) for r in found] == [(*new[0][:2], "changed", *new[0][2:]), (*new[1][:2], "added", *new[1][2:]), (*old[2][:2], "removed", *old[2][2:])]
