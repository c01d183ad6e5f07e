"""Importance resampling and radix ranks against direct computations on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from minequake.llm import radix, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_draw(docs, target, percent=25):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    raw, good = (Counter(b for text in texts for b in features(text)[1]) for texts in ([t for _, t in docs], target))
    s, t = sum(raw.values()), sum(good.values())
    out, long_enough = [], []
    for doc_id, text in docs:
        n, buckets = features(text)
        gains = [math.floor(1000 * math.log((good[b] + 1) * (s + 10000) / ((raw[b] + 1) * (t + 10000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((doc_id, len(buckets), weight, score))
        if n >= 20:
            long_enough.append(out[-1])
    long_enough.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = Counter()
    drawn = [(*r, i + 1) for i, r in enumerate(long_enough[:percent * len(long_enough) // 100])]
    ranks.update(out)
    ranks.subtract(r[:4] for r in drawn)
    return sorted([*drawn, *((*r, None) for r in ranks.elements())], key=str)


def test_draw_of_made_up_documents(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta,", "GAMMA", "über", "x" * 70, "don't", "42", "\x7f", "ñandú", "\n", "--"]
    docs = [(rng.randint(-1 << 62, 1 << 62), " ".join(rng.choices(words, k=rng.choice([0, 5, 25, 60])))) for _ in range(300)]
    docs += [docs[0], docs[1], (None, docs[2][1]), (None, None), (5, ""), (6, "word" * 50000), (7, "a b " * 9000)]
    target = ["alpha beta gamma alpha beta", "42 42 42", None]
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, rank string, __at int")
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_draw(docs, target)


def test_draw_from_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two " * 20), (2, None)], "doc_id long, text string")
    assert resampling.resample(docs.limit(0), docs).collect() == []
    rows = resampling.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted((r["doc_id"], r["rank"]) for r in rows if r["rank"]) == [(1, 1)]


@pytest.mark.parametrize("spread", [3, 1 << 20, (1 << 63) - 1])
def test_radix_ranks_over_many_blocks(spark, monkeypatch, spread):
    monkeypatch.setattr(radix, "BLOCK_BITS", 4)
    rng = random.Random(spread)
    rows = [(rng.choice([None, rng.randint(-spread, spread)]), rng.randint(0, 5), i) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, score long, row int").repartition(7)
    got = radix.radix_ranks(table, [("score", True), ("id", False)]).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 401))
    assert Counter(r["row"] for r in got) == Counter(range(400))
    assert [(r["score"], r["id"]) for r in got] == [(s, i) for i, s, _ in sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or 0))]
