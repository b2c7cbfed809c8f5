"""Legal units over time: when they were in business, and which of their
establishments carry on an earlier one.

A legal unit can own a large share of all establishments.  Its history is therefore
reduced to one row per day on which something opened or closed before it is put in
order, so what one task sorts is bounded by the calendar and not by the unit's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronostar.plans import versioning as V
from chronostar.session import scratch_path
from chronostar.sources.register import Register

# Longest gap between a closure and the opening that carries it on.
MOVE_DAYS = 365


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def legal_unit_presence(fact: DataFrame, stock: DataFrame) -> DataFrame:
    """Unbroken spans in which a legal unit had an active establishment.

    One row per ``siren`` and span: ``present_from``, ``present_to`` (the first day
    after it, NULL if it lasts), the distinct establishments active in it and the most
    on one day.  A span goes on when one establishment closes on the day another opens.
    """
    active = fact.where("etat = 'A'").select("siret", "valid_from", "valid_to").join(stock.select("siret", "siren"), "siret")
    active = _written(active.select("siren", "siret", "valid_from", "valid_to"), "active-versions")
    change = F.explode(F.array(F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("n")), F.struct(F.col("valid_to").alias("day"), F.lit(-1).alias("n"))))
    days = active.select("siren", change.alias("change")).where("change.day is not null").groupBy("siren", "change.day").agg(F.sum("change.n").alias("moved"))
    so_far = Window.partitionBy("siren").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = days.withColumn("n", F.sum("moved").over(so_far))
    opened = F.when((F.col("n") > 0) & (F.col("n") == F.col("moved")), F.col("day"))
    spans = counted.withColumn("present_from", F.last(opened, ignorenulls=True).over(so_far))
    whole = spans.groupBy("siren", "present_from").agg(F.min(F.when(F.col("n") == 0, F.col("day"))).alias("present_to"), F.max("n").alias("peak"))
    openings = active.select("siren", "siret", F.col("valid_from").alias("day")).join(spans.select("siren", "day", "present_from"), ["siren", "day"])
    members = openings.groupBy("siren", "present_from").agg(F.countDistinct("siret").alias("n_establishments"))
    return whole.join(members, ["siren", "present_from"]).select("siren", "present_from", "present_to", "n_establishments", "peak")


def lifetimes(fact: DataFrame, stock: DataFrame) -> DataFrame:
    """``siret``, ``siren``, the day an establishment ``opened`` and the day it
    ``closed`` for good, NULL for one that is active or was never seen active."""
    before = F.lag("etat").over(Window.partitionBy("siret").orderBy("valid_from"))
    ends = F.when((F.col("etat") == "F") & (before == "A"), F.col("valid_from"))
    whole = fact.select("siret", "valid_from", "etat", "is_current", ends.alias("ends")).groupBy("siret").agg(
        F.min("valid_from").alias("opened"), F.max("ends").alias("last_end"), F.bool_or(F.col("is_current") & (F.col("etat") == "F")).alias("is_closed")
    )
    return whole.join(stock.select("siret", "siren"), "siret").select("siret", "siren", "opened", F.when(F.col("is_closed"), F.col("last_end")).alias("closed"))


def continuations(lives: DataFrame, days: int = MOVE_DAYS) -> DataFrame:
    """Pairs of a ``siret`` and the ``origin`` it carries on: of one legal unit, the
    next to open at most ``days`` after a closure, and the last that closed before.

    On one day the smallest siret counts.  An opening carries on the last closure if no
    other establishment opened since.
    """
    event = lambda day, opens, closes: F.struct(F.col(day).alias("day"), opens.alias("opens"), closes.alias("closes"))
    none = F.lit(None).cast("string")
    events = lives.select("siren", F.explode(F.array(event("opened", F.col("siret"), none), event("closed", none, F.col("siret")))).alias("event")).where("event.day is not null")
    by_day = events.groupBy("siren", "event.day").agg(F.min("event.opens").alias("opens"), F.min("event.closes").alias("closes"))
    ordered = Window.partitionBy("siren").orderBy("day")
    closure = F.last(F.when(F.col("closes").isNotNull(), F.struct("day", "closes")), ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    opening = F.last(F.when(F.col("opens").isNotNull(), F.col("day")), ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    met = by_day.select("day", "opens", closure.alias("closure"), opening.alias("opened_before")).where("opens is not null and closure is not null")
    near = (F.date_diff("day", "closure.day") <= days) & (F.col("opened_before").isNull() | (F.col("opened_before") < F.col("closure.day")))
    return met.where(near).select(F.col("opens").alias("siret"), F.col("closure.closes").alias("origin"))


def transfer_lineage(fact: DataFrame, stock: DataFrame, days: int = MOVE_DAYS) -> DataFrame:
    """For every establishment the first one of the moves that led to it
    (``origin_siret``), how many moves those were (``generation``) and when it opened.

    Links are followed in steps that double in length, each written to shared storage,
    so a chain of a thousand moves takes ten joins.
    """
    lives = _written(lifetimes(fact, stock), "lifetimes")
    chains = _written(continuations(lives, days).withColumns({"generation": F.lit(1), "goes_on": F.lit(True)}), "moves")
    while not chains.where("goes_on").isEmpty():
        further = chains.select(F.col("siret").alias("origin"), F.col("origin").alias("before"), F.col("generation").alias("more"))
        longer = chains.join(further, "origin", "left")
        chains = _written(
            longer.select("siret", F.coalesce("before", "origin").alias("origin"), (F.col("generation") + F.coalesce("more", F.lit(0))).alias("generation"), F.col("before").isNotNull().alias("goes_on")), "moves"
        )
    every = lives.select("siret").join(chains.drop("goes_on"), "siret", "left").select("siret", F.coalesce("origin", "siret").alias("origin_siret"), F.coalesce("generation", F.lit(0)).alias("generation"))
    return every.join(lives.select(F.col("siret").alias("origin_siret"), F.col("opened").alias("since")), "origin_siret").select("siret", "origin_siret", "generation", "since")


# ---------------------------------------------------------------------- jobs

def legal_unit_presence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each legal unit of the register was in business, and with how many establishments."""
    reg = Register(spark, source_dir)
    return legal_unit_presence(V.scd2_versions(reg.stock, reg.history), reg.stock)


def transfer_lineage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which establishments are new and which carry on one that moved."""
    reg = Register(spark, source_dir)
    return transfer_lineage(V.scd2_versions(reg.stock, reg.history), reg.stock)


# ---------------------------------------------- expected results as DuckDB SQL

# Spans by merging overlapping versions, the peak by counting at every opening.
LEGAL_UNIT_PRESENCE_SQL = V.VERSIONS_CTE + """,
act AS (SELECT s.siren, v.siret, v.valid_from AS a, COALESCE(v.valid_to, DATE '9999-12-31') AS b
        FROM versions v JOIN etab_stock s USING (siret) WHERE v.etat = 'A'),
reach AS (SELECT *, MAX(b) OVER (PARTITION BY siren ORDER BY a, b, siret ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far FROM act),
runs AS (SELECT *, SUM(CASE WHEN so_far >= a THEN 0 ELSE 1 END) OVER (PARTITION BY siren ORDER BY a, b, siret) AS run FROM reach),
loads AS (SELECT x.siren, x.run, x.siret, x.a, COUNT(*) AS n FROM runs x JOIN act y ON x.siren = y.siren AND y.a <= x.a AND x.a < y.b GROUP BY ALL),
peaks AS (SELECT siren, run, MAX(n) AS peak FROM loads GROUP BY ALL)
SELECT siren, MIN(a) AS present_from, NULLIF(MAX(b), DATE '9999-12-31') AS present_to, COUNT(DISTINCT siret) AS n_establishments, ANY_VALUE(peak) AS peak
FROM runs JOIN peaks USING (siren, run) GROUP BY siren, run"""

# All pairs within a legal unit, ranked from both sides; chains by recursion.
TRANSFER_LINEAGE_SQL = V.VERSIONS_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """,
steps AS (SELECT *, LAG(etat) OVER (PARTITION BY siret ORDER BY valid_from) AS was FROM versions),
lives AS (SELECT siret, siren, MIN(valid_from) AS opened,
                 CASE WHEN MAX(CASE WHEN is_current THEN etat END) = 'F' THEN MAX(CASE WHEN etat = 'F' AND was = 'A' THEN valid_from END) END AS closed
          FROM steps JOIN (SELECT siret, siren FROM etab_stock) USING (siret) GROUP BY siret, siren),
pairs AS (SELECT a.siret AS a, b.siret AS b,
                 ROW_NUMBER() OVER (PARTITION BY a.siret ORDER BY b.opened, b.siret) AS next_of_a,
                 ROW_NUMBER() OVER (PARTITION BY b.siret ORDER BY a.closed DESC, a.siret) AS last_of_b
          FROM lives a JOIN lives b ON a.siren = b.siren AND b.opened - a.closed BETWEEN 0 AND 365),
moves AS (SELECT a, b FROM pairs WHERE next_of_a = 1 AND last_of_b = 1),
lineage AS (
    SELECT siret, siret AS origin_siret, 0 AS generation, opened AS since FROM lives WHERE siret NOT IN (SELECT b FROM moves)
    UNION ALL
    SELECT m.b, l.origin_siret, l.generation + 1, l.since FROM lineage l JOIN moves m ON m.a = l.siret
)
SELECT * FROM lineage"""
