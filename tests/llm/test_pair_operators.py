"""Repeat removal, near duplicates, test passages and top-k search against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from minequake.llm import decontaminate, near_duplicates, repeats, topk
from minequake.llm import text as T


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


def kept_bytes(rows):
    """Each document without bytes of 50-byte strings that a smaller id also has."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in texts:
        for p in range(len(b) - 49):
            first[b[p:p + 50]] = min(first.get(b[p:p + 50], i), i)
    out = []
    for i, b in texts:
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        left = bytes(c for c, g in zip(b, gone) if not g)
        out.append((i, len(b), sum(gone), runs, hashlib.sha256(left).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("shard, bucket", [(1 << 24, 1 << 19), (3000, 900)])
def test_repeats_match_brute_force(spark, monkeypatch, shard, bucket):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket)
    rng = random.Random(3)
    shared = ["".join(rng.choice("ab é") for _ in range(n)) for n in (10, 49, 50, 51, 200, 60)]
    rows = [(rng.randint(0, 50), "".join(rng.choice(shared + words(rng, 9)) for _ in range(rng.randint(0, 9)))) for _ in range(60)]
    rows += [(90, None), (91, ""), rows[5], (92, "a" * 300), (93, "a" * 200 + "b")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == kept_bytes(rows)


def test_whole_copies_are_found_without_their_bytes():
    rng = random.Random(8)
    text = " ".join(words(rng, 200))
    shards = [pa.table({"doc_id": [i], "text": [f"{text}{i}" + "".join(words(rng, 30))], "shard": [i]}) for i in range(4)]
    told = pa.concat_tables([repeats._names((pa.scalar(i),), t, 1) for i, t in enumerate(shards)])
    answers = pa.Table.from_batches(repeats._answers(iter(told.to_batches())))
    sent = [repeats._transforms(t, answers.slice(i, 1), 1) for i, t in enumerate(shards)]
    assert sum(len(x) for t in sent for x in t.column("symbols").to_pylist()) < 500
    found = pa.Table.from_batches(repeats._merge(iter(pa.concat_tables(sent).to_batches())))
    assert sorted(found.column("shard").to_pylist()) == [1, 2, 3]
    for row, start, end in zip(*(found.column(c).to_pylist() for c in ("row", "start", "end"))):
        assert [np.frombuffer(x, np.int64).tolist() for x in (row, start, end)] == [[0], [0], [len(text)]]


def test_repeats_of_an_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string, shard int")).count() == 0


def test_transform_is_the_sorted_order_of_suffixes():
    strings = [b"banana", b"ananas", b"", b"banana"]
    symbols = np.frombuffer(b"".join(s + b"\0" for s in strings), np.uint8)
    suffixes = sorted((s[i:] + b"\0", k, s[i - 1] if i else 0) for k, s in enumerate(strings) for i in range(len(s) + 1))
    assert repeats.transform(symbols).tolist() == [before for *_, before in suffixes]


def test_buckets_are_transformed_apart():
    rng = random.Random(5)
    parts = []
    for _ in range(6):
        strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 90))) + b"\0" for _ in range(rng.randint(1, 9))]
        parts.append(np.frombuffer(b"".join(strings * 2), np.uint8))
    bucket = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    together = repeats.transform(np.concatenate(parts), bucket)
    assert together.tolist() == np.concatenate([repeats.transform(p) for p in parts]).tolist()


def brute_classes(rows, least=0.8):
    texts = sorted({t or "" for _, t in rows})
    grams = [near_duplicates._labelled(pa.array([t]))[0] for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(grams):
        for j in range(i):
            if len(a) and len(grams[j]) and near_duplicates.ordered_similarity(a, grams[j], least):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    of = {t: root[i] for i, t in enumerate(texts)}
    ids = {}
    for i, t in rows:
        ids[of[t or ""]] = min(ids.get(of[t or ""], i), i)
    return sorted((i, ids[of[t or ""]]) for i, t in rows)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for base in (words(rng, n) for n in (3, 5, 40, 80, 120)):
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = words(rng, 1)[0]
            rows.append((len(rows), " ".join(copy)))
    rows += [(100, None), (101, ""), (102, "..."), (7, rows[7][1]), (103, " ".join(words(rng, 3000)))]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["class_id"]) for r in got) == brute_classes(rows)
    classes = {r["class_id"] for r in got}
    assert {r["doc_id"] for r in got if r["stays"]} == classes


def test_one_common_sketch_is_enough(spark):
    rng = random.Random(11)
    texts = []
    while len(texts) < 6:
        longer = words(rng, 9)
        pair = [" ".join(longer), " ".join(longer[:-1])]
        _, (one, other) = near_duplicates.sketch(*T.tokens(*T.utf8(pa.array(pair), lower=True)))
        if (one == other).sum() == 1:
            texts += pair
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["class_id"]) for r in got) == [(i, i - i % 2) for i in range(6)]


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_connected_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(100 + i, 101 + i) for i in range(20)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in got} == {n: r for n, r in root.items() if any(n in x for x in links if x[0] != x[1])}


def test_alignment_matches_a_plain_one():
    rng = np.random.default_rng(2)
    for _ in range(30):
        item, passage = rng.integers(2, 6, 7).astype(np.uint64), rng.integers(2, 6, 15).astype(np.uint64)
        table = np.zeros((8, 16), int)
        for i in range(1, 8):
            for j in range(1, 16):
                step = decontaminate.MATCH if item[i - 1] == passage[j - 1] else decontaminate.MISMATCH
                table[i, j] = max(0, table[i - 1, j - 1] + step, table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert decontaminate.align(item[None], passage[None])[0][0] == table.max()


def test_exact_and_edited_passages_are_found(spark):
    rng = random.Random(9)
    items = [(i, " ".join(words(rng, 30))) for i in range(5)] + [(7, None), (8, ""), (None, "x y z")]
    edited = items[1][1].split()
    edited[4], edited[15] = "new", "other"
    del edited[22]
    noise = " ".join(words(rng, 200))
    docs = [(0, noise), (1, f"{noise} {items[0][1].upper()}. {noise}"), (2, f"{noise} {' '.join(edited)}"), (3, None), (4, "")]
    found = decontaminate.find_test_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): r["score"] == 1 for r in found} == {(1, 0): True, (2, 1): False}
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_test_passages(spark.createDataFrame(docs, "doc_id long, text string"), none).count() == 0


@pytest.mark.parametrize("every", [4, 5, 6])
def test_passages_with_many_changed_words_are_found(spark, every):
    rng = random.Random(every)
    items = [(i, " ".join(words(rng, 40))) for i in range(20)]
    # Made-up copies with every few words replaced; the start of the first item is in many other documents.
    docs = [(i, " ".join("new" if n % every == every - 1 else w for n, w in enumerate(t.split()))) for i, t in items]
    docs += [(100 + i, " ".join(items[0][1].split()[:12] + words(rng, 20))) for i in range(50)]
    found = decontaminate.find_test_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(20)]


@pytest.mark.parametrize("block", [7, 1000])
def test_top_inner_products_match_brute_force(spark, block):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(80)] + [(200, [0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), 5, block).collect()
    for query, q in rows:
        if query % 20 == 0:
            scores = sorted((-int(np.dot(q, v)), i) for i, v in rows if i != query)[:5]
            assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query) == [
                (n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_vectors_with_holes_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    got = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [(r["vec_id"], r["vector"]) for r in got] == [(1, [512, -2])]


def test_related_texts_cost_few_comparisons(spark, monkeypatch):
    rng = random.Random(9)
    base, rows = words(rng, 90), []
    for i in range(500):
        text = list(base)
        # Made-up edits close together, so some texts are alike and most are not.
        at = rng.randrange(70)
        for _ in range(3):
            text[at + rng.randrange(20)] = words(rng, 1)[0]
        rows.append((i, " ".join(text)))
    compared = []
    verify = near_duplicates._verify
    monkeypatch.setattr(near_duplicates, "_verify", lambda docs, pairs, least: compared.append(pairs.count()) or verify(docs, pairs, least))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got, want = {r["doc_id"]: r["class_id"] for r in found}, dict(brute_classes(rows))
    linked = [i for i in want if want[i] != i]
    assert len(linked) > 40 and sum(got[i] != i for i in linked) >= 0.9 * len(linked)
    assert all(want[i] == want[got[i]] for i in got)
    assert sum(compared) < 50 * len(rows)
