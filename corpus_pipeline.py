"""Prepare a training corpus from ``documents`` in five stages.

Each stage takes all documents that the one before kept, as a DataFrame read back from Parquet, and returns
documents with the same columns; the last one returns them as often as the mix takes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake.llm import decontaminate, jobs, language, mixing, near_duplicates, personal_data
from minequake.session import scratch_path, ship_package
from minequake.tables import load


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a determinable language: null texts and texts without letters."""
    ship_package(spark)
    model = language.learn_languages(docs)
    found = language.identify_language(docs, model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near duplicates, once if it is repeated."""
    ship_package(spark)
    kept = (near_duplicates.near_duplicate_classes(docs).where("stays")
            .select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct())
    keyed = docs.withColumn("key", near_duplicates.text_key("text"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "key"]).select(docs.columns)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    ship_package(spark)
    return decontaminate.drop_test_passages(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring ``n_chars`` up to date."""
    ship_package(spark)
    masked = personal_data.mask_personal_data(docs, personal_data.learn_spans(docs))
    return (masked.withColumn("text", F.col("masked"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights; ``copy`` counts from 1.

    Ids may be missing or repeated: rows are told apart by all their columns, and equal rows share their copies.
    """
    ship_package(spark)
    columns = [F.md5("text").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    keyed = docs.withColumn("row_key", F.struct(*columns))
    sizes = keyed.select(F.col("row_key").alias("doc_id"), "source", F.regexp_count("text", F.lit(jobs.TOKEN)).alias("size"))
    taken = mixing.mix_sources(sizes, jobs.source_weights(docs)).where("taken > 0")
    copies = (taken.groupBy(F.col("doc_id").alias("row_key"), (F.col("taken") / F.col("size")).cast("int").alias("copies"))
              .agg(F.count("*").cast("int").alias("rows")))
    return (keyed.dropDuplicates(["row_key"]).join(copies, "row_key")
            .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_test_passages),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below the checkpoint folder and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
