"""Warehouse invariants, counted as violations before a star is published.

Parquet tables enforce no key, foreign-key or CHECK constraint, so every
rule of the warehouse contract is a query that counts the rows breaking it.
A correct star gives zero everywhere.

Scale notes: key checks are grouped aggregates; foreign-key checks first
reduce the fact to one row per code (map-side partial aggregation) and only
then compare with the dimension, so a heavy commune or activity never meets
a join as a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronostar import contract as C
from chronostar.operators.counts import side_by_side


@dataclass(frozen=True)
class StarTables:
    """The five published tables, plus staging when it is audited."""

    fact: DataFrame
    dim_date: DataFrame
    dim_commune: DataFrame
    dim_activite: DataFrame
    dim_tranche_effectifs: DataFrame

    def table(self, name: str) -> DataFrame:
        return {
            C.FACT: self.fact,
            C.DIM_DATE: self.dim_date,
            C.DIM_COMMUNE: self.dim_commune,
            C.DIM_ACTIVITE: self.dim_activite,
            C.DIM_TRANCHE: self.dim_tranche_effectifs,
        }[name]


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _key_text(table: str) -> Column:
    if table == C.FACT:
        return F.concat_ws("|", F.col("siret"), F.date_format("valid_from", "yyyy-MM-dd"))
    if table == C.DIM_DATE:
        return F.date_format("date_id", "yyyy-MM-dd")
    return F.col(C.STAR_KEYS[table][0]).cast("string")


def duplicate_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row, with their row count ``n``."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def duplicate_version_keys(star: StarTables) -> DataFrame:
    """Keys occurring more than once in the fact or a dimension."""
    parts = []
    for table in C.STAR_TABLES:
        dups = duplicate_keys(star.table(table), C.STAR_KEYS[table])
        parts.append(dups.select(F.lit(table).alias("table_name"), _key_text(table).alias("key_value"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def one_current_version(fact: DataFrame) -> DataFrame:
    """Sirets whose number of current versions is not exactly one."""
    return (
        fact.groupBy("siret")
        .agg(_count_if(F.col("is_current")).alias("n_current"))
        .where(F.col("n_current") != 1)
    )


def orphan_keys(star: StarTables) -> DataFrame:
    """Per fact-to-dimension link, fact rows whose non-NULL value is missing from the dimension."""
    links = [
        ("valid_from", star.dim_date, "date_id"),
        ("valid_to", star.dim_date, "date_id"),
        ("code_commune", star.dim_commune, "code_commune"),
        ("code_ape", star.dim_activite, "code_ape"),
        ("code_tranche", star.dim_tranche_effectifs, "code_tranche"),
    ]
    parts = []
    for column, dim, key in links:
        per_value = star.fact.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("n"))
        missing = per_value.join(dim.select(F.col(key).alias("__v")), "__v", "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(F.lit(column).alias("link"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _too_long(table: str) -> Column:
    conds = [F.length(F.col(c)) > F.lit(n) for c, n in C.MAX_LENGTHS[table].items()]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def _any_null(columns) -> Column:
    out = None
    for c in columns:
        out = F.col(c).isNull() if out is None else out | F.col(c).isNull()
    return out


def row_constraints(star: StarTables) -> DataFrame:
    """Rows breaking each column rule of the warehouse contract."""
    fact = star.fact
    fact_counts = fact.agg(
        _count_if(_any_null([c for c in C.FACT_COLUMNS if c not in ("valid_to", "code_tranche")])).alias("fact_null"),
        _count_if(_too_long(C.FACT)).alias("fact_too_long"),
        _count_if(~F.coalesce(F.col("etat").isin("A", "F"), F.lit(False))).alias("fact_bad_etat"),
        _count_if(F.col("valid_to").isNotNull() & ~F.coalesce(F.col("valid_to") > F.col("valid_from"), F.lit(False))).alias("fact_bad_interval"),
    )
    d = star.dim_date
    date_counts = d.agg(
        _count_if(
            _any_null(["date_id", "annee", "trimestre", "mois"])
            | ~F.coalesce(F.col("trimestre").between(1, 4), F.lit(False))
            | ~F.coalesce(F.col("mois").between(1, 12), F.lit(False))
        ).alias("date_bad_parts")
    )
    dims = []
    for table in (C.DIM_COMMUNE, C.DIM_ACTIVITE, C.DIM_TRANCHE):
        df = star.table(table)
        dims.append(df.agg(_count_if(_any_null(df.columns)).alias("dim_null"), _count_if(_too_long(table)).alias("dim_too_long")))
    dim_counts = dims[0].unionByName(dims[1]).unionByName(dims[2]).agg(
        F.sum("dim_null").cast("long").alias("dim_null"), F.sum("dim_too_long").cast("long").alias("dim_too_long")
    )
    wide = side_by_side(fact_counts, date_counts, dim_counts)
    rules = ["fact_null", "fact_too_long", "fact_bad_etat", "fact_bad_interval", "date_bad_parts", "dim_null", "dim_too_long"]
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules])).alias("s")
    ).select("s.rule", "s.violations")


def interval_continuity(fact: DataFrame) -> DataFrame:
    """Consecutive versions of a siret that leave a gap or overlap, or follow an open one."""
    w = Window.partitionBy("siret").orderBy("valid_from")
    return (
        fact.select("siret", "valid_from", "valid_to", F.lead("valid_from").over(w).alias("next_valid_from"))
        .where(F.col("next_valid_from").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("next_valid_from")))
    )


def _fact_rule_counts(fact: DataFrame) -> DataFrame:
    """Fact-side counts of four rules in one window pass over the fact.

    Sorting each siret's rows by ``valid_from`` puts rows with the same key
    next to each other, so a row belongs to a duplicated key exactly when
    its neighbour has the same ``valid_from``.
    """
    w = Window.partitionBy("siret").orderBy("valid_from")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = fact.select(
        F.col("valid_from"),
        F.col("valid_to"),
        F.lag("valid_from").over(w).alias("prev_from"),
        F.lead("valid_from").over(w).alias("next_from"),
        F.row_number().over(w).alias("pos"),
        _count_if(F.col("is_current")).over(whole).alias("n_current"),
        _any_null([c for c in C.FACT_COLUMNS if c not in ("valid_to", "code_tranche")]).alias("bad_null"),
        _too_long(C.FACT).alias("bad_long"),
        (~F.coalesce(F.col("etat").isin("A", "F"), F.lit(False))).alias("bad_etat"),
        (F.col("valid_to").isNotNull() & ~F.coalesce(F.col("valid_to") > F.col("valid_from"), F.lit(False))).alias("bad_interval"),
    )
    return marked.agg(
        _count_if((F.col("valid_from") == F.col("prev_from")) | (F.col("valid_from") == F.col("next_from"))).alias("fact_dups"),
        _count_if((F.col("pos") == 1) & (F.col("n_current") != 1)).alias("one_current_version"),
        _count_if(F.col("next_from").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("next_from"))).alias("interval_continuity"),
        (_count_if(F.col("bad_null")) + _count_if(F.col("bad_long")) + _count_if(F.col("bad_etat")) + _count_if(F.col("bad_interval"))).alias("fact_rules"),
    )


def _orphan_total(star: StarTables) -> DataFrame:
    """All five foreign-key links in one pre-aggregate and one anti-join."""
    links = ["valid_from", "valid_to", "code_commune", "code_ape", "code_tranche"]
    values = star.fact.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("link"), F.col(c).cast("string").alias("value")) for c in links])).alias("l")
    ).select("l.link", "l.value").where(F.col("value").isNotNull())
    per_value = values.groupBy("link", "value").agg(F.count(F.lit(1)).alias("n"))
    keys = (
        star.dim_date.select(F.lit("valid_from").alias("link"), F.col("date_id").cast("string").alias("value"))
        .unionByName(star.dim_date.select(F.lit("valid_to").alias("link"), F.col("date_id").cast("string").alias("value")))
        .unionByName(star.dim_commune.select(F.lit("code_commune").alias("link"), F.col("code_commune").alias("value")))
        .unionByName(star.dim_activite.select(F.lit("code_ape").alias("link"), F.col("code_ape").alias("value")))
        .unionByName(star.dim_tranche_effectifs.select(F.lit("code_tranche").alias("link"), F.col("code_tranche").alias("value")))
    )
    return per_value.join(keys, ["link", "value"], "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_keys"))


def _dimension_rule_counts(star: StarTables) -> DataFrame:
    """Duplicate keys and row rules of the four dimensions (small tables)."""
    dup_parts = []
    for table in (C.DIM_DATE, C.DIM_COMMUNE, C.DIM_ACTIVITE, C.DIM_TRANCHE):
        dup_parts.append(star.table(table).select(F.lit(table).alias("t"), _key_text(table).alias("k")))
    keys = dup_parts[0]
    for p in dup_parts[1:]:
        keys = keys.unionByName(p)
    dups = keys.groupBy("t", "k").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("dim_dups")
    )
    rules = row_constraints(StarTables(star.fact.limit(0), star.dim_date, star.dim_commune, star.dim_activite, star.dim_tranche_effectifs))
    return side_by_side(dups, rules.agg(F.sum("violations").cast("long").alias("dim_rules")))


def quality_gate(star: StarTables) -> DataFrame:
    """Five rules with their violation count and whether each passes.

    The counts equal those of the individual checks above, but the fact is
    read in two passes only (one window pass on siret for duplicate keys,
    current versions, continuity and row rules; one pre-aggregate for the
    five foreign-key links), and one action evaluates every rule.
    """
    fact = _fact_rule_counts(star.fact)
    wide = side_by_side(fact, _orphan_total(star), _dimension_rule_counts(star))
    rules = [
        ("duplicate_keys", F.col("fact_dups") + F.col("dim_dups")),
        ("one_current_version", F.col("one_current_version")),
        ("orphan_keys", F.col("orphan_keys")),
        ("row_constraints", F.col("fact_rules") + F.col("dim_rules")),
        ("interval_continuity", F.col("interval_continuity")),
    ]
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), expr.cast("long").alias("violations")) for name, expr in rules])).alias("r")
    ).select("r.rule", "r.violations", (F.col("r.violations") == 0).alias("passed"))


def privacy_audit(staging: DataFrame, fact: DataFrame, stock: DataFrame) -> DataFrame:
    """Restricted establishments or personal columns that reached staging or the fact."""
    allowed = stock.where(F.col("statutDiffusionEtablissement") == F.lit(C.PUBLISHABLE)).select("siret")
    staged_per_siret = staging.groupBy("siret").agg(F.count(F.lit(1)).alias("n"))
    staging_restricted = staged_per_siret.join(allowed, "siret", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")
    ).select(F.lit("staging_restricted").alias("check_name"), "violations")
    fact_restricted = fact.select("siret").distinct().join(allowed, "siret", "left_anti").agg(
        F.count(F.lit(1)).alias("violations")
    ).select(F.lit("fact_restricted").alias("check_name"), "violations")
    n_personal = sum(1 for c in staging.columns if c in C.PERSONAL_COLUMNS)
    personal = fact.sparkSession.range(1).select(
        F.lit("staging_personal_columns").alias("check_name"), F.lit(n_personal).cast("long").alias("violations")
    )
    return staging_restricted.unionByName(fact_restricted).unionByName(personal)
