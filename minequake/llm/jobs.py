"""Corpus jobs ``(spark, root)`` over the tables of a folder.

Every job runs one operator on all rows and whole texts of its table and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minequake.llm import (decontaminate, language, mixing, near_duplicates, personal_data, quality, repeats,
                           resampling, rules, token_counts, topk, urls)
from minequake.session import ship_package
from minequake.tables import load

#: Address rules of the URL filter: a host with its subdomains, and the start of the path.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]
#: Site names with one of these words put their pages on the block list.
LISTED_SITES = "spam|pills|casino|bets|adult|ads-track"
TOKEN = r"[^\x20\x09-\x0D]+"


def _fold(rows: int) -> Column:
    """A number below ``rows`` from the id alone, to hold rows out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % rows, F.lit(0))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Size and hash of each document without the 50-byte strings that earlier documents have."""
    ship_package(spark)
    return repeats.remove_repeats(load(spark, root, "documents"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 in turn for the sources in code-point order, null last. There is one row per source."""
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    turn = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), ((order - 1) % 3 + 1).cast("int"))
    return docs.groupBy("source").agg(F.lit(1)).select("source", turn.alias("weight"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    ship_package(spark)
    docs = load(spark, root, "documents")
    sizes = docs.select("doc_id", "source", F.regexp_count("text", F.lit(TOKEN)).alias("size"))
    return mixing.mix_sources(sizes, source_weights(docs))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind, a hash of the pattern matches, and all spans."""
    ship_package(spark)
    docs = load(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page: by address rules, else by the block list of pages on listed sites."""
    pages = load(spark, root, "pages").select("page_id", "url")
    listed = pages.where(urls.url_host("url").rlike(LISTED_SITES)).select("url")
    return urls.filter_urls(pages, URL_RULES, listed).select("page_id", "host", "path", "rule", "verdict")


def test_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, also an edited one."""
    ship_package(spark)
    return decontaminate.find_test_passages(load(spark, root, "documents"), load(spark, root, "benchmark"))


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all other ones."""
    ship_package(spark)
    vectors = topk.integer_vectors(load(spark, root, "embeddings"))
    return topk.top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def document_tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Tokens per document under the pieces of a sentence-piece model, ``piece_bpe_32k.model`` of the folder
    that ``TOKENIZER_DIR`` names unless another file is given."""
    ship_package(spark)
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = load(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, token_counts.read_pieces(model_file), byte_fallback=True).drop("text")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out of training."""
    ship_package(spark)
    docs = load(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(_fold(3) != 1))
    return (language.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out of training."""
    ship_package(spark)
    docs = load(spark, root, "documents").select("doc_id", "text")
    labels = load(spark, root, "labels").select("doc_id", "quality").where(_fold(5) != 0)
    model = quality.learn_quality(docs, docs.join(labels, "doc_id"))
    return (quality.score_quality(docs, model)
            .select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document and its number of verified links."""
    ship_package(spark)
    return near_duplicates.near_duplicate_classes(load(spark, root, "documents")).drop("text_key", "stays")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Plain counts of every document and whether it is kept, judged by how like it is to texts labelled good."""
    ship_package(spark)
    docs = load(spark, root, "documents").select("doc_id", "text")
    good = load(spark, root, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    return rules.apply_rules(docs, rules.learn_gains(docs, rules.trusted_texts(docs, good))).drop("text")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents drawn by how like they are to the benchmark's texts, with weights, scores and ranks."""
    ship_package(spark)
    return resampling.resample(load(spark, root, "documents"), load(spark, root, "benchmark"))
