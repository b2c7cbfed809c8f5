"""Small register tables built inside tests.

Establishment ids, names and places here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

from chronostar import contract as C


def stock_rows(spark, rows: list[dict]):
    """A stock table; unspecified columns are NULL, status defaults to publishable."""
    defaults = {
        "statutDiffusionEtablissement": "O",
        "codeCommuneEtablissement": "69123",
        "libelleCommuneEtablissement": "VILLE TEST",
        "trancheEffectifsEtablissement": "NN",
        "etatAdministratifEtablissement": "A",
        "etablissementSiege": True,
        "dateDernierTraitementEtablissement": datetime(2026, 6, 30),
    }
    full = []
    for r in rows:
        d = dict(defaults)
        d.update(r)
        d.setdefault("siren", d["siret"][:9] if d.get("siret") else None)
        d.setdefault("nic", d["siret"][9:] if d.get("siret") else None)
        full.append(tuple(d.get(f.name) for f in C.STOCK_SCHEMA.fields))
    return spark.createDataFrame(full, C.STOCK_SCHEMA)


def history_rows(spark, rows: list[dict]):
    """A history table; unspecified columns are NULL, change flags false."""
    full = []
    for r in rows:
        d = {f.name: False for f in C.HISTORY_SCHEMA.fields if f.name.startswith("changement")}
        d.update(r)
        full.append(tuple(d.get(f.name) for f in C.HISTORY_SCHEMA.fields))
    return spark.createDataFrame(full, C.HISTORY_SCHEMA)


def period(siret: str, start: date | None, etat: str | None = "A", ape: str | None = "70.22Z", fin: date | None = None, edition: str | None = "NAFRev2", **extra):
    row = {
        "siret": siret,
        "dateDebut": start,
        "dateFin": fin,
        "etatAdministratifEtablissement": etat,
        "activitePrincipaleEtablissement": ape,
        "nomenclatureActivitePrincipaleEtablissement": edition,
    }
    row.update(extra)
    return row
