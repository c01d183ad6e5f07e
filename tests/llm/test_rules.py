"""Quality rules against plain expressions, and on held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from minequake.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_expressions(spark):
    rng = random.Random(4)
    parts = ["a", "b", "é", " ", " ", "\n", "\n", "\t", "#", "<b>", "\r", "\x0b", "\x1f", "\xa0", "one two three", "word " * 6]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(500)] + [None, "", "a b c d e " * 3, "x" * 300000, "y z\n" * 40000]
    rows = spark.createDataFrame([(t, 1, "clash") for t in texts], "text string, n_words int, kept string")
    for gains in (rules.learn_gains(rows, rows.limit(0)), rules.learn_gains(rows, rows)):
        found = rules.apply_rules(rows, gains).collect()
        assert [tuple(r[c] for c in rules._COUNTS) for r in found] == [plain_counts(r["text"]) for r in found]
        assert Counter(r["text"] for r in found) == Counter(texts)
        for r in found:
            failed = r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"]
            assert r["base_failed"] == failed and r["kept"] == (not failed)
    assert rules.apply_rules(rows.limit(0), gains).collect() == []


def test_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    labelled = docs.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    gains = rules.learn_gains(docs, labelled.where(~held & (F.col("quality") == 1)))
    kept = {r["quality"]: r["share"] for r in rules.apply_rules(labelled.where(held & (F.size(F.split("text", r"\s+")) > 20)), gains)
            .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.25


def test_trusted_texts_are_bounded(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    ids = docs.where("doc_id % 2 = 0").select("doc_id").union(docs.select("doc_id").where("doc_id < 9")).union(spark.sql("select null"))
    assert rules.trusted_texts(docs, ids).count() == 1504
    few = rules.trusted_texts(docs, ids, most=200)
    assert 150 < few.count() <= 200 and few.join(ids, "doc_id", "left_anti").count() == 0
