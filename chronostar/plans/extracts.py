"""Small copies of the register for tests, which agree with themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronostar import contract as C
from chronostar.operators.merge import matching
from chronostar.sources.register import HISTORY, RELOCATIONS, STOCK, UPDATES, Register, read_updates
from chronostar.session import scratch_path


def chosen_establishments(stock: DataFrame, n: int = 20) -> DataFrame:
    """``n`` publishable establishments of every department (``siret``, ``code_departement``).

    Those with the smallest digest of their siret are taken: spread over all kinds of
    establishments, the same on every run, and kept when ``n`` grows.
    """
    department = F.coalesce(F.substring("codeCommuneEtablissement", 1, 2), F.lit(C.DEFAULT_DEPARTEMENT))
    rows = stock.where(F.col("statutDiffusionEtablissement") == C.PUBLISHABLE).select("siret", department.alias("code_departement"))
    place = F.row_number().over(Window.partitionBy("code_departement").orderBy(F.sha2("siret", 256)))
    return rows.withColumn("place", place).where(F.col("place") <= n).drop("place")


def write_test_copy(chosen: DataFrame, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the rows of the chosen establishments from every table below ``folder``, named
    as the sources are, and read them back.  Restricted deliveries are left out."""
    copies = {}
    for name, rows in tables.items():
        if name not in (STOCK, HISTORY):
            rows = rows.where(F.col("statutDiffusionEtablissement") == C.PUBLISHABLE)
        path = f"{folder}/{name}.parquet"
        matching(rows, chosen, ["siret"]).write.parquet(path)
        copies[name] = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return copies


def representative_test_copy_job(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """Write a test copy of all sources and count its rows per establishment."""
    reg = Register(spark, source_dir)
    folder = scratch_path(spark, "test-copy")
    chosen_establishments(reg.stock, n).write.parquet(f"{folder}/chosen")
    found = spark.read.schema("siret string, code_departement string").parquet(f"{folder}/chosen")
    tables = {STOCK: reg.stock, HISTORY: reg.history, UPDATES: reg.updates, RELOCATIONS: read_updates(spark, reg.path(RELOCATIONS))}
    copies = write_test_copy(found, tables, folder)
    for name, count in ((HISTORY, "n_history"), (UPDATES, "n_period_updates"), (RELOCATIONS, "n_relocation_updates")):
        found = found.join(copies[name].groupBy("siret").agg(F.count("*").alias(count)), "siret", "left").fillna(0, [count])
    return found


REPRESENTATIVE_TEST_COPY_SQL = """
WITH chosen AS (
    SELECT siret, code_departement FROM (
        SELECT siret, COALESCE(LEFT(codeCommuneEtablissement, 2), '99') AS code_departement,
               ROW_NUMBER() OVER (PARTITION BY COALESCE(LEFT(codeCommuneEtablissement, 2), '99') ORDER BY sha256(siret)) AS place
        FROM etab_stock WHERE statutDiffusionEtablissement = 'O') WHERE place <= 20)
SELECT siret, code_departement,
       (SELECT COUNT(*) FROM etab_history h WHERE h.siret = c.siret) AS n_history,
       (SELECT COUNT(*) FROM period_updates u WHERE u.siret = c.siret AND statutDiffusionEtablissement = 'O') AS n_period_updates,
       (SELECT COUNT(*) FROM relocation_updates r WHERE r.siret = c.siret AND statutDiffusionEtablissement = 'O') AS n_relocation_updates
FROM chosen c"""
