"""Geographic scope: which departments a load or a count covers.

A scope is nothing (everything), one two-character department code, a list of
codes, or a region name such as ``"ARA"`` in any case.  An establishment is in
scope when its commune code starts with one of the codes; a NULL commune is in
no scope.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronostar.contract import REGIONS

Scope = str | Iterable[str] | None


def parse_scope(scope: Scope) -> tuple[str, ...]:
    """Return the department codes of a scope; an empty tuple means no scope.

    Codes must be two characters: a longer code such as ``971`` would silently
    match nothing when compared with a two-character prefix, so it is rejected.
    """
    if scope is None:
        return ()
    items = [scope] if isinstance(scope, str) else list(scope)
    codes: list[str] = []
    for item in items:
        if not isinstance(item, str):
            raise TypeError(f"department code must be a string, got {item!r}")
        region = REGIONS.get(item.upper())
        if region is not None:
            codes.extend(region)
            continue
        if len(item) != 2:
            raise ValueError(f"department code must be 2 characters: {item!r}")
        codes.append(item)
    return tuple(dict.fromkeys(codes))


def in_scope(column: str | Column, scope: Scope) -> Column:
    """Predicate: the commune code starts with one of the scope's departments.

    Written as an OR of ``startswith`` so that Parquet receives it as pushed
    string-prefix filters; an empty scope keeps every row, NULL included.
    """
    codes = parse_scope(scope)
    col = F.col(column) if isinstance(column, str) else column
    if not codes:
        return F.lit(True)
    return reduce(lambda a, b: a | b, [col.startswith(code) for code in codes])


def department_of(column: str | Column) -> Column:
    """First two characters of a commune code; NULL stays NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return F.substring(col, 1, 2)
