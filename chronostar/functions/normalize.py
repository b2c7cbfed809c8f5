"""Column rules that turn raw register values into warehouse values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronostar import contract as C


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def etat(column: str | Column) -> Column:
    """``F`` only for a raw state exactly ``F``; anything else, NULL too, is active."""
    return F.when(_col(column) == F.lit("F"), F.lit("F")).otherwise(F.lit(C.DEFAULT_ETAT))


def code_ape(column: str | Column) -> Column:
    return F.coalesce(_col(column), F.lit(C.DEFAULT_CODE_APE))


def code_commune(column: str | Column) -> Column:
    return F.coalesce(_col(column), F.lit(C.DEFAULT_CODE_COMMUNE))


def nomenclature(column: str | Column) -> Column:
    return F.coalesce(_col(column), F.lit(C.DEFAULT_NOMENCLATURE))


def code_tranche(column: str | Column) -> Column:
    return F.coalesce(_col(column), F.lit(C.DEFAULT_CODE_TRANCHE))


def libelle_commune(column: str | Column) -> Column:
    """Upper-cased commune name, blanks kept; the unknown label when NULL."""
    return F.coalesce(F.upper(_col(column)), F.lit(C.UNKNOWN_LABEL))


def code_departement(column: str | Column) -> Column:
    """First two characters of the raw commune code, ``99`` when NULL."""
    return F.coalesce(F.substring(_col(column), 1, 2), F.lit(C.DEFAULT_DEPARTEMENT))


def band_label(column: str | Column) -> Column:
    """Label of a headcount band code; one fallback label for any other code."""
    col = _col(column)
    expr = None
    for code, label in C.BAND_LABELS.items():
        expr = (F.when if expr is None else expr.when)(col == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(C.UNKNOWN_LABEL))


def band_bound(column: str | Column, which: int) -> Column:
    """Lower (``which=0``) or upper (``which=1``) headcount of a band; NULL if unknown."""
    col = _col(column)
    expr = None
    for code, bounds in C.BAND_BOUNDS.items():
        expr = (F.when if expr is None else expr.when)(col == F.lit(code), F.lit(bounds[which]).cast("long"))
    return expr.otherwise(F.lit(None).cast("long"))


def is_valid_siret(column: str | Column) -> Column:
    """Exactly 14 ASCII digits; NULL is not valid."""
    col = _col(column)
    return F.coalesce(col.rlike(r"^[0-9]{14}\z"), F.lit(False))


def start_in_bounds(column: str | Column, run_date) -> Column:
    """A start date from 1900-01-01 to the run date, both included; NULL fails."""
    col = _col(column)
    return F.coalesce(col.between(F.lit(C.MIN_START), F.lit(run_date)), F.lit(False))
