"""Near-duplicate texts by order-sensitive min-hashing, verified by alignment.

A text is its sequence of five-word shingles, in which repeated shingles are told apart. Each of
several random orders picks the smallest shingles of a text and joins them in the order in which the text has
them. Two texts that agree in one of these sketches are candidates; aligning their shingles in order decides.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minequake.llm import text as T
from minequake.llm.bloom import mark_possible
from minequake.session import scratch_path

SHINGLE_WORDS = 5
SKETCHES, PICKED = 16, 3
#: For groups of related texts: sketches that join more shingles, so texts that are not alike rarely agree in one.
FINE_SKETCHES, FINE_PICKED = 64, 12
#: Texts with fewer shingles are compared on their rarest shingles instead.
SHORT = 36
BLOCK_TEXTS = 500
_PLACE_BITS = np.uint64(26)


def sketch(words: np.ndarray, first: np.ndarray, sketches: int = SKETCHES, size: int = PICKED) -> tuple[np.ndarray, np.ndarray]:
    """Number of shingles of each row and its order-sensitive hashes, each of ``size`` shingles."""
    grams, gram_first = T.shingles(words, first, SHINGLE_WORDS)
    n = np.diff(gram_first)
    out = np.zeros((len(n), sketches), np.uint64)
    some = np.flatnonzero(n)
    if not len(some):
        return n, out
    grams = T.label_occurrences(grams, gram_first)
    starts = gram_first[:-1][some]
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    place = np.arange(len(grams), dtype=np.uint64) & low
    nothing = np.uint64(0xFFFFFFFFFFFFFFFF)
    for s in range(sketches):
        ranked = (grams ^ T.mix(np.array([s + 1], np.uint64))) * np.uint64(0x9FB21C651E98DF25)
        ranked = ((ranked ^ (ranked >> np.uint64(29))) & ~low) | place
        picked = np.full((len(some), size), len(grams), np.int64)
        for i in range(size):
            least = np.minimum.reduceat(ranked, starts)
            left = least != nothing
            at = (starts + ((least - starts.astype(np.uint64)) & low).astype(np.int64))[left]
            picked[left, i] = at
            ranked[at] = nothing
        picked.sort(axis=1)
        joined = np.full(len(some), np.uint64(s + 1))
        padded = np.append(grams, np.uint64(0))
        for column in picked.T:
            joined = T.mix(joined * np.uint64(0x9E3779B97F4A7C15) + padded[column])
        out[some, s] = joined
    return n, out


def ordered_similarity(one: np.ndarray, other: np.ndarray, least: float) -> float:
    """Shingles that two texts share in the same order, over all their shingles; 0 if below ``least``.

    Both are distinct labelled shingles. Texts this alike cannot drift apart by more than the shingles that one
    of them may lack, so only pairs within that band are aligned.
    """
    _, i, j = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    total = len(one) + len(other)
    band = total * (1 - least) / (1 + least)
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    if (np.diff(j) > 0).all():
        common = len(j)
    else:
        tails: list[int] = []  # the smallest end of an increasing run of each length
        for value in j.tolist():
            at = bisect_left(tails, value)
            tails[at:at + 1] = [value]
        common = len(tails)
    share = common / max(total - common, 1)
    return share if share >= least else 0.0


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the checkpoint folder: lost executors cost no earlier step, and small tables few tasks."""
    path = scratch_path(df.sparkSession, "near-duplicates")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(column: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(column), F.lit(""))))


def _texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``key`` and ``text`` of the given keys. A Bloom filter spares most other texts the shuffle."""
    possible = mark_possible(docs, "key", keys, "possible").where("possible")
    return possible.join(keys, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))


def _labelled(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    grams, first = T.shingles(*T.tokens(*T.utf8(column, lower=True)), SHINGLE_WORDS)
    return T.label_occurrences(grams, first), first


def _verify(docs: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The rows of ``pairs`` (keys ``a`` and ``b``) whose texts are alike.

    Keys are dealt into blocks, and each pair of blocks gets every text it needs once, not once per pair.
    """
    keys = _written(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    blocks = max(1, keys.count() // BLOCK_TEXTS)
    block = [F.pmod(F.xxhash64(c), F.lit(blocks)) for c in ("a", "b")]
    pairs = pairs.withColumn("block", F.struct(block[0].alias("i"), block[1].alias("j")))
    needed = pairs.select("block", F.explode(F.array("a", "b")).alias("key")).distinct()

    def check(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        place = {key: i for i, key in enumerate(texts.column("key").to_pylist())}
        grams = []
        for batch in texts.to_batches():
            for part in T.slices(batch):
                labelled, first = _labelled(part.column("text"))
                grams += np.split(labelled, first[1:-1])
        good = [ordered_similarity(grams[place[a]], grams[place[b]], least) > 0
                for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist())]
        return pairs.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    texts = needed.join(_texts(docs, keys), "key").select(F.col("block.i").alias("i"), F.col("block.j").alias("j"), "key", "text")
    pairs = pairs.select(F.col("block.i").alias("i"), F.col("block.j").alias("j"), "a", "b")
    return texts.groupBy("i", "j").cogroup(pairs.groupBy("i", "j")).applyInArrow(check, "a binary, b binary")


def _share_rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """All pairs of rows (``key``, ``own``, ``text``) with different ``own`` whose shingles may be alike.

    With its shingles sorted from rare to frequent, a text as similar as ``least`` to another shares one of its first
    few shingles with it, early enough that what follows can still reach the similarity. Texts that differ from all
    others have rare shingles of their own there, so even a large group of related texts makes few pairs.
    """
    def explode(batches):
        for batch in batches:
            for part in T.slices(batch):
                grams, first = _labelled(part.column("text"))
                n = np.diff(first)
                row = pa.array(T.rows_of(first))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(row), pa.array(np.repeat(n, n).astype(np.int32)), pa.array(grams.astype(np.int64))],
                    ["key", "n", "gram"])

    grams = texts.select("key", "text").mapInArrow(explode, "key binary, n int, gram long")
    ranked = (grams.join(grams.groupBy("gram").count(), "gram")
              .withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("count", "gram")) - 1))
    overlap = least / (1 + least)
    probe = _written(ranked.where((F.col("count") > 1) & (F.col("place") <= F.col("n") * (1 - least)))
                     .join(texts.select("key", "own"), "key").select("gram", "key", "own", "n", "place"))
    index = probe.where(F.col("place") <= F.col("n") * (1 - 2 * overlap))
    other = probe.select("gram", *(F.col(c).alias(f"{c}2") for c in ("key", "own", "n", "place")))
    smaller = F.struct("n", "key") < F.struct("n2", "key2")
    rest = F.least(F.col("n") - F.col("place"), F.col("n2") - F.col("place2"))
    return (index.join(other, "gram").where(smaller & (F.col("own") != F.col("own2")) & (F.col("n") >= F.col("n2") * least)
                                            & (rest >= (F.col("n") + F.col("n2")) * overlap - 1e-6))
            .select(F.least("key", "key2").alias("a"), F.greatest("key", "key2").alias("b")).distinct())


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _nearby_root(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least neighbour of its least neighbour. Nodes with one root are connected, but
    connected nodes may have several roots."""
    least = _both_ways(links).groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("b"))
    return least.select(F.col("a").alias("node"), "b").join(least.select(F.col("a").alias("b"), F.col("b").alias("root")), "b").drop("b")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node of ``links`` (``a``, ``b``).

    Nodes hook onto their least neighbour in turns, first the larger neighbours and then the smaller ones, until
    every node is either a root or linked to one root only. Every turn is written to the checkpoint folder.
    """
    links = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
        unsettled = (ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
                     .where(F.col("up") + F.col("down") > 1))
        if not unsettled.agg(F.count("*")).first()[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        both = _both_ways(links)
        roots = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(roots, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = _written(large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                       F.col("m").alias("b")).where("a <> b").distinct())


def _sketched(texts: DataFrame, ids: str, sketches: int = SKETCHES, size: int = PICKED) -> DataFrame:
    """The columns ``ids`` of every row with its number of shingles ``n`` and its ``sketches``."""
    names = [f.split()[0] for f in ids.split(", ")]

    def run(batches):
        for batch in batches:
            for part in T.slices(batch):
                n, hashes = sketch(*T.tokens(*T.utf8(part.column("text"), lower=True)), sketches, size)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(n),
                                                  pa.array(list(hashes.astype(np.int64)), pa.list_(pa.int64()))], [*names, "n", "sketches"])

    return texts.select(*names, "text").mapInArrow(run, f"{ids}, n long, sketches array<long>")


def _groups(nodes: DataFrame) -> DataFrame:
    """``sketch``, ``key`` and ``n`` of the nodes that share a sketch with another one."""
    members = nodes.select(F.explode("sketches").alias("sketch"), "key", "n")
    shared = members.groupBy("sketch").count().where("count > 1").select("sketch")
    return members.join(shared, "sketch", "left_semi")


def _owned(members: DataFrame, links: DataFrame | None, roots: DataFrame | None) -> DataFrame:
    """The members with the root of their class so far (``own``) and their number of links."""
    members = members.select("sketch", "key", "n")
    if links is None:
        return members.withColumn("own", F.col("key")).withColumn("links", F.lit(0))
    counts = links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("links"))
    return (members.join(roots.withColumnRenamed("node", "key"), "key", "left").join(counts, "key", "left")
            .select("sketch", "key", "n", F.coalesce("root", "key").alias("own"), F.coalesce("links", F.lit(0)).alias("links")))


def _link_groups(docs: DataFrame, members: DataFrame, links: DataFrame | None, least: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare all members of each sketch with one text that a hash picks, then with the one that has most links.

    Returns the members with their classes, all links so far, and the roots of the classes. A group costs two comparisons
    per text at most, however large it is.
    """
    for turn in range(2):
        picked = members.groupBy("sketch").agg(
            F.max(F.struct("links", F.xxhash64("sketch", "key").alias("h"), "key", "n", "own")).alias("picked"))
        alike = (F.col("own") != F.col("picked.own")) & (F.least("n", "picked.n") >= F.greatest("n", "picked.n") * least)
        pairs = _written(members.join(picked, "sketch").where(alike)
                         .select(F.least("key", "picked.key").alias("a"), F.greatest("key", "picked.key").alias("b")).distinct())
        found = _verify(docs, pairs, least)
        links = _written(found if links is None else links.unionByName(found).distinct())
        roots = connected(links) if turn else _nearby_root(links)
        members = _written(_owned(members, links, roots))
    return members, links, roots


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The class of every row of ``docs`` (``doc_id``, ``text``) among near-duplicate texts.

    Two texts are linked if the five-word shingles they share in order are at least ``least`` of all their
    shingles; classes are the connected texts. Returns ``doc_id``, ``class_id`` (the least ``doc_id`` of the class, null
    only if all are null), ``n_links`` (the verified links of the row's text), ``text_key`` (the text's MD5 hash) and ``stays``, true for
    the rows of one text and the least id in each class. Equal texts are always one class,
    also null and empty ones, which count as equal; texts of fewer than five words are one shingle.

    Equal texts are one node from the start. In each group of equal sketches, all texts are compared with one or two
    texts only. Groups that still hold several classes are made of related texts, many of them not alike; these are grouped
    again by finer sketches, in which such texts rarely agree, and short ones are joined on their rarest shingles. So a
    large group costs a bounded number of comparisons per text, and no group is cut.
    """
    docs = docs.select("doc_id", "text", text_key("text").alias("key"))
    rows = _written(_sketched(docs, "doc_id long, key binary"))
    nodes = rows.groupBy("key").agg(F.min("doc_id").alias("least_id"), F.first("n").alias("n"), F.first("sketches").alias("sketches"))
    members, links, roots = _link_groups(docs, _written(_owned(_groups(nodes.where("n > 0")), None, None)), None, least)

    mixed = members.groupBy("sketch").agg(F.min("own").alias("x"), F.max("own").alias("y")).where("x <> y").select("sketch")
    apart = _written(members.join(mixed, "sketch", "left_semi").select("key", "own", "n").distinct())
    short = apart.where(F.col("n") <= SHORT / least).select("key", "own")
    more = _written(_share_rare_shingles(_texts(docs, short.select("key")).join(short, "key"), least))
    links = _written(links.unionByName(_verify(docs, more, least)).distinct())
    long = _texts(docs, apart.where(F.col("n") >= SHORT).select("key"))
    fine = _groups(_sketched(long, "key binary", FINE_SKETCHES, FINE_PICKED))
    _, links, roots = _link_groups(docs, _written(_owned(fine, links, connected(links))), links, least)

    roots = roots.withColumnRenamed("node", "key")
    counts = links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("n_links"))
    classes = (nodes.select("key", "least_id").join(roots, "key", "left").join(counts, "key", "left")
               .select("key", "least_id", F.coalesce("root", "key").alias("root"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
    kept = classes.groupBy("root").agg(F.min(F.struct(F.col("least_id").isNull().alias("no_id"), "least_id", "key")).alias("kept"))
    classes = classes.join(kept, "root").select(
        "key", F.col("kept.least_id").alias("class_id"), "n_links", (F.col("key") == F.col("kept.key")).alias("kept"))
    stays = F.col("kept") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    return (rows.select("doc_id", "key").join(classes, "key")
            .select("doc_id", "class_id", "n_links", F.col("key").alias("text_key"), stays.alias("stays")))
