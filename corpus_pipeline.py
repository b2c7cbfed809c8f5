"""From crawled documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
source folder.  ``run`` writes every stage's result to shared storage and reads
it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronostar.llm import language_id, near_documents, packing, pseudonyms, repeats
from chronostar.llm.tables import stored


# Text handed to a Python worker at once.  Executors hold several such batches, beside
# what the workers make of them.
BATCH_BYTES = 4 << 20


def in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in, and
    those without letters.  Where nothing is labelled, all with letters stay."""
    in_small_batches(spark)
    tagger = language_id.train(docs)
    if tagger is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language_id.with_language(docs, tagger, language_id.least_known_score(docs, tagger))


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest id.

    Documents are told apart by id and text: one that came twice stays once, and
    texts that share an id are judged each for itself.
    """
    in_small_batches(spark)
    own = next(name for n in count() if (name := f"document_{n}") not in docs.columns)
    keyed = docs.withColumn(own, F.xxhash64("doc_id", "text"))
    groups = near_documents.near_documents(keyed.select(own, "text"), id_column=own).select(F.col("doc_id").alias(own), "class_id").distinct()
    ids = keyed.groupBy(own).agg(F.min("doc_id").alias("doc_id"))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", own))
    kept = groups.join(ids, own).groupBy("class_id").agg(smallest.alias("kept")).select(f"kept.{own}")
    return keyed.dropDuplicates([own]).join(kept.hint("shuffle_hash"), own, "left_semi").select(docs.columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut strings of 100 bytes and more that occur earlier.  What is left of a
    character cut in two goes as well."""
    in_small_batches(spark)
    found = repeats.without_repeats(docs, whole_characters=True)
    out = found.select("row.*", F.col("kept").cast("string").alias("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns) if "n_chars" in docs.columns else out.select(docs.columns)


def private_values_replaced(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms of the same format."""
    return docs.withColumn("text", pseudonyms.pseudonymize(F.col("text"), pseudonyms.session_key(spark)))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids in sequences of 4096, similar documents side by side."""
    in_small_batches(spark)
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", no_repeated_passages),
    ("personal data", private_values_replaced),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
