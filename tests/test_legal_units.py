"""Legal units over time, on establishments made up for the test with the results written out."""

from __future__ import annotations

from datetime import date

from builders import history_rows, period, stock_rows

from chronostar.plans import legal_units as L
from chronostar.plans import versioning as V

UNIT, OTHER = "600000000", "700000000"


def sources(spark, spans):
    """Establishments of (siret, opened, closed); the unit is the siret's first nine digits."""
    rows = [period(siret, opened) for siret, opened, _ in spans] + [period(siret, closed, "F") for siret, _, closed in spans if closed]
    stock = stock_rows(spark, [{"siret": siret} for siret, _, _ in spans])
    return V.scd2_versions(stock, history_rows(spark, rows)), stock


def test_presence_goes_on_when_one_opens_as_another_closes(spark):
    a, b, c = (f"{UNIT}0000{i}" for i in (1, 2, 3))
    fact, stock = sources(spark, [
        (a, date(2001, 1, 1), date(2002, 1, 1)),
        (b, date(2002, 1, 1), date(2003, 1, 1)),
        (c, date(2003, 1, 2), None),
        (f"{OTHER}00001", date(2001, 1, 1), date(2005, 1, 1)),
        (f"{OTHER}00002", date(2002, 1, 1), date(2003, 1, 1)),
    ])
    found = L.legal_unit_presence(fact, stock).orderBy("siren", "present_from").collect()
    assert [tuple(r) for r in found] == [
        (UNIT, date(2001, 1, 1), date(2003, 1, 1), 2, 1),
        (UNIT, date(2003, 1, 2), None, 1, 1),
        (OTHER, date(2001, 1, 1), date(2005, 1, 1), 2, 2),
    ]


def test_moves_are_followed_back_to_the_first(spark):
    chain = [(f"{UNIT}{i:05d}", date(2000 + i, 1, 1), date(2000 + i, 12, 1)) for i in range(1, 7)]
    late = (f"{UNIT}00010", date(2008, 1, 1), None)  # more than a year after the last closure
    tied = [(f"{OTHER}{i:05d}", date(2001, 1, 1), date(2002, 1, 1)) for i in (2, 1)]
    heirs = [(f"{OTHER}{i:05d}", date(2002, 1, 1), None) for i in (4, 3)]
    found = {r.siret: (r.origin_siret, r.generation, r.since) for r in L.transfer_lineage(*sources(spark, [*chain, late, *tied, *heirs])).collect()}
    first = chain[0]
    assert [found[siret] for siret, _, _ in chain] == [(first[0], i, first[1]) for i in range(6)]
    assert found[late[0]] == (late[0], 0, late[1])
    assert found[heirs[1][0]] == (tied[1][0], 1, date(2001, 1, 1))
    assert all(found[siret] == (siret, 0, opened) for siret, opened, _ in (tied[0], tied[1], heirs[0]))


def test_units_without_versions(spark):
    fact, stock = sources(spark, [(f"{UNIT}00001", date(2001, 1, 1), None)])
    none = fact.where("siret is null")
    assert L.legal_unit_presence(none, stock).count() == 0
    assert L.transfer_lineage(none, stock).count() == 0
