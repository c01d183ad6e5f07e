"""Language, quality, personal data, token counts, mixing and URL filters on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from minequake.llm import jobs, language, mixing, personal_data, quality, token_counts, urls


def test_languages_of_held_out_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    model = language.learn_languages(docs.where(part != 1))
    found = language.identify_language(docs.where(part == 1).withColumn("score", F.lit("clash")), model)
    right = found.where("lang = lang_pred").count() / found.where("lang is not null").count()
    assert right > 0.98


def test_texts_without_letters_have_no_language(spark):
    rows = [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"), ("12 % !", "fr"), ("", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.learn_languages(docs.where("text like '%a%'"))
    assert [r["lang_pred"] for r in language.identify_language(docs, model).collect()] == ["en", "fr", "und", "und", "und"]
    nothing = language.learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_language_sample_keeps_its_size_when_one_text_repeats(spark):
    docs = spark.range(30_000).selectExpr("id doc_id", "if(id % 10 > 0, 'the same text again', concat('text ', id)) text", "'en' lang")
    drawn = language._sample(docs, 2000)
    assert 1700 < drawn.count() < 2300
    assert 100 < drawn.where("text <> 'the same text again'").count() < 300


def test_more_languages_than_one_mask_holds(spark):
    rows = [(chr(0x4E00 + 40 * i) * 9 + chr(0x4E01 + 40 * i) * 9, f"l{i:03}") for i in range(130)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = language.identify_language(docs, language.learn_languages(docs))
    assert found.where("lang <> lang_pred").count() == 0


def test_quality_of_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = docs.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    part = F.crc32(F.col("doc_id").cast("string")) % 5
    model = quality.learn_quality(docs, labels.where(part != 0))
    rows = quality.score_quality(labels.where(part == 0), model).select("quality", "score").toPandas()
    good, bad = rows[rows.quality == 1].score, rows[rows.quality == 0].score
    assert (good >= 0.3).mean() > 0.97 and (bad < 0.3).mean() > 0.75
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    scores = [r["score"] for r in quality.score_quality(odd, model).collect()]
    assert scores[0] == scores[1] and 0 <= scores[0] <= 1


def test_repeated_texts_do_not_crowd_the_sample_of_labels(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(quality, "fit_network", lambda x, y: fitted.append(y))
    rows = [(i, [None, "the same text", f"text number {i}"][i % 3], i % 3 == 0) for i in range(900)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality boolean")
    quality.learn_quality(labelled, labelled, max_labels=200)
    assert 150 < len(fitted[0]) <= 200 and 0.2 < fitted[0].mean() < 0.5
    quality.learn_quality(labelled, labelled.withColumn("doc_id", F.lit(1)), max_labels=200)
    assert len(fitted[1]) <= 200


PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "card": 13 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append((kind, *m.span()))
    return out


def test_pattern_spans_match_plain_expressions():
    rng = random.Random(8)
    # Made-up addresses and numbers.
    parts = ["a.b", "@", "x-y.org", ".", "+", "1", "25", "300", "007", " ", "-", "(0)", "é", "4111111111111111", "4111 1111 1111 1111", "192.0.2.7"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_credentials_are_added_and_masked(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = personal_data.learn_spans(docs)
    # Made-up personal data and a made-up token.
    text = 'Write to ann@example.com, token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" or call +1 (202) 555-0100 today.'
    rows = spark.createDataFrame([(text,), (None,), ("",), ("Nothing here, chapter 12.",)], "text string")
    found = personal_data.find_personal_data(rows, model).collect()
    assert [s["kind"] for s in found[0]["spans"]] == ["email", "phone", "secret"]
    assert [len(r["spans"]) for r in found[1:]] == [0, 0, 0]
    masked = [r["masked"] for r in personal_data.mask_personal_data(rows, model).collect()]
    assert masked == ['Write to [email], token = "[secret]" or call [phone] today.', None, "", "Nothing here, chapter 12."]


def test_token_counts_match_a_unigram_tokenizer():
    rng = random.Random(1)
    for _ in range(150):
        pieces = {"".join(rng.choice("▁abc"[k > 0:]) for k in range(rng.randint(1, 4))) for _ in range(12)} | {"▁"}
        scored = [(p, float(-rng.randint(1, 6))) for p in sorted(pieces)]
        least = min(s for _, s in scored)
        tokenizer = Tokenizer(models.Unigram([("<unk>", least), *scored], 0, False))
        counter = token_counts.UnigramCounter(scored)
        texts = ["".join(rng.choice("abcd ") for _ in range(rng.randint(0, 15))) for _ in range(20)]
        want = [len(tokenizer.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for t in texts]
        assert counter.count(texts) == want


def test_token_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(None, 1), ("", 2), ("ab ab", 3), ("é", 4)], "text string, n_tokens int")
    pieces = [("▁", -1.0), ("ab", -1.0), ("▁ab", -1.5)]
    assert [r["n_tokens"] for r in token_counts.count_tokens(docs, pieces, byte_fallback=True).collect()] == [0, 0, 2, 3]


def test_a_budget_is_met_exactly():
    rng = np.random.default_rng(6)
    for _ in range(50):
        sizes = np.unique(rng.integers(1, 400, 30))
        counts = rng.integers(1, 50, len(sizes))
        budget = int(rng.integers(0, (sizes * counts).sum()))
        take = mixing.fit_budget(sizes, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert 0 <= budget - (take * sizes).sum() <= (0 if sizes[0] == 1 and counts[0] > 5 else 3)


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, 0, *range(1, 60)])) for i in range(900)]
    rows += [(1000 + i, "c", 5) for i in range(10)] + [rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs, jobs.source_weights(docs))
    once, again = sorted(map(tuple, mixed.collect())), sorted(map(tuple, mixing.mix_sources(docs, jobs.source_weights(docs)).collect()))
    assert once == again and len(once) == len(rows)
    assert all(taken in (0, size, 2 * size) for _, size, _, _, taken in once)
    by_source = {}
    for _, _, source_size, target, taken in once:
        by_source.setdefault((source_size, target), []).append(taken)
    total = sum(size for _, size, *_ in once)
    assert abs(sum(target for _, target in by_source) - 1.5 * total) < 1e-6
    assert all(target <= 2 * size and abs(sum(taken) - target) <= 1 for (size, target), taken in by_source.items())
    assert (50, 100.0) in by_source


def test_url_rules_and_block_list(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    pages = ["http://EXAMPLE.com/en/1?q", "https://www.example.com/en/", "http://a.com", "http://badexample.com/en/", "no address", None,
             "http://bad.org/x/#top", "http://bad.org/y", "ftp://bad.org/x"]
    listed = spark.createDataFrame([("https://BAD.org/x?id=1",), (None,), ("http://bad.org/x/",)], "url string")
    found = urls.filter_urls(spark.createDataFrame([(i, u) for i, u in enumerate(pages)], "rule int, url string"), rules, listed, words=4)
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert got == {
        pages[0]: ("example.com", "/en/1", "example.com/en/", "block"), pages[1]: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        pages[2]: ("a.com", "", None, "allow"), pages[3]: ("badexample.com", "/en/", "com/", "allow"), pages[4]: ("", "", None, "allow"),
        None: ("", "", None, "allow"), pages[6]: ("bad.org", "/x/", None, "block"), pages[7]: ("bad.org", "/y", None, "allow"),
        pages[8]: ("bad.org", "/x", None, "block")}


def test_pipeline_keeps_columns_and_clean_documents(spark, sf01):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf01}/documents.parquet").limit(150)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf01).checkpoint()
        assert kept.columns == docs.columns
        assert kept.count() > 0.85 * docs.count(), name
        docs = kept
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert mixed.join(docs, "doc_id", "left_anti").count() == 0 and mixed.count() > 0


def test_stages_handle_missing_and_repeated_ids(spark, sf01):
    import corpus_pipeline

    schema = "doc_id long, text string, lang string, source string, n_chars int"
    item = spark.read.parquet(f"{sf01}/benchmark.parquet").where("length(text) > 40").first()["text"]
    rows = [(i, t, None, None, None) for i, t in [(None, item), (None, "clean"), (1, item), (1, "also clean"), (2, None), (2, None)]]
    kept = corpus_pipeline.drop_test_passages(spark, spark.createDataFrame(rows, schema), sf01).collect()
    assert sorted(map(tuple, kept), key=str) == sorted((r for r in rows if r[1] != item), key=str)

    rows = [(i % 7 or None, f"word{i % 40} " * (i % 5 + 1), None, "ab"[i % 2] if i % 3 else None, i % 2 or None) for i in range(600)]
    mixed = list(map(tuple, corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, schema), sf01).collect()))
    there, first, second = Counter(rows), Counter(r[:-1] for r in mixed if r[-1] == 1), Counter(r[:-1] for r in mixed if r[-1] == 2)
    assert {r[-1] for r in mixed} == {1, 2} and first <= there and second <= first
    assert any(r[0] is None for r in mixed)
    words = sum(len(r[1].split()) for r in rows)
    assert abs(sum(len(r[1].split()) for r in mixed) - 1.5 * words) <= 3
