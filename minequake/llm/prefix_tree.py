"""A tree of the beginnings that conversations share, built by peeling off last turns.

The longest conversations come first. At each depth, the nodes left from the depth below and the conversations that
end here are grouped by all turns they have left; every group is a node. Then each node loses its last turn
and joins the next depth, carrying what its subtree adds up to. Turns below the deepest
beginning that two different conversations share are peeled off in one step.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minequake.session import written

#: Ids of one node are joined to text in runs whose ids share all but the last bits, so a run is bounded.
_ID_BITS = 14
_SUMS = ["n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens"]


def turn_keys(turns: DataFrame) -> DataFrame:
    """The turns of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) by number and hash, without texts.

    ``pos`` counts a conversation's turns from 1, by ``turn`` (null first), then role and text; ``a`` and ``b``
    together identify role and text, and ``size`` is the text's UTF-8 length. A null role or text reads as empty.
    Repeated rows are turns of their own; rows without a ``conv_id`` belong to no conversation and are left out.
    """
    clean = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return clean.select("conv_id", F.row_number().over(order).alias("pos"), F.xxhash64(F.lit(1), "role", "text").alias("a"),
                        F.xxhash64(F.lit(2), "role", "text").alias("b"), F.octet_length("text").cast("long").alias("size"))


def _paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation: ``path`` has, per depth from 1, the key of all turns so far and their bytes."""
    order = Window.partitionBy("conv_id").orderBy("pos")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = turns.withColumn("depth", F.row_number().over(order))
    steps = steps.select("conv_id", F.struct("depth", *(F.bit_xor(F.xxhash64("depth", c)).over(so_far).alias(c) for c in "ab"),
                                             F.sum("size").over(so_far).alias("bytes")).alias("step"))
    ids = members.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(steps.schema["step"].dataType).alias("step"))
    return (steps.unionByName(ids.where("conv_id is not null")).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("step")).alias("path")))


def _root() -> Column:
    zero = F.lit(0).cast("long")
    return F.struct(F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("bytes"))


def _end() -> Column:
    """Depth, key and bytes of all turns in ``path``; those of the root if it is empty."""
    return F.coalesce(F.get("path", F.size("path") - 1), _root())


def _before() -> Column:
    """The same without the last turn."""
    return F.coalesce(F.get("path", F.size("path") - 2), _root())


def _peel_alone(alike: DataFrame, meeting: int) -> tuple[DataFrame, DataFrame]:
    """The nodes deeper than ``meeting``, each passed by equal conversations only, and what is left of those."""
    deep = alike.where(F.size("path") > meeting).withColumn("end", _end())
    steps = F.arrays_zip(F.col("path").alias("end"), F.concat(F.array(_root()), F.slice("path", 1, F.size("path") - 1)).alias("before"))
    nodes = (deep.select("n_convs", "conv_id", F.col("end").alias("last"), F.explode(steps).alias("step"))
             .where(F.col("step.end.depth") > meeting)
             .select("step.end", "step.before", "n_convs", "conv_id", (F.col("step.end.depth") < F.col("last.depth")).cast("long").alias("n_children"),
                     F.lit(1).cast("long").alias("n_leaves"),
                     ((F.col("n_convs") - 1) * (F.col("last.bytes") - F.col("step.before.bytes"))).alias("saved_tokens")))
    met = F.slice("path", 1, meeting)
    above = F.coalesce(F.get("path", F.lit(meeting - 1)), _root())["bytes"]
    one = F.lit(1).cast("long")
    left = deep.select(met.alias("path"), "n_convs", "conv_id", one.alias("n_children"), one.alias("n_leaves"),
                       ((F.col("n_convs") - 1) * (F.col("end.bytes") - above)).alias("saved_tokens"))
    return nodes, left


def _hashed_ends(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    A hash takes its bytes in order, so one task reads all ids of a node, but as a stream of joined runs.
    """
    runs = (paths.select(_end().alias("end"), "conv_id", F.shiftright("conv_id", _ID_BITS).alias("run"))
            .groupBy("end.depth", "end.a", "end.b", "run")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")))

    def digest(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for *found, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "a", "b", "ids"))):
                if found == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = found, hashlib.sha256(ids.encode())
            yield _nodes(done)
        if key:
            yield _nodes([(*key, state.hexdigest())])

    def _nodes(rows):
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                          ["depth", "a", "b", "ends_sha256"])

    return (runs.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "run")
            .select("depth", "a", "b", "ids").mapInArrow(digest, "depth int, a long, b long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations whose ``turn_keys`` are ``turns``.

    ``members`` may name, in ``conv_id``, conversations without turns; they end at the root. A node has the smallest
    id of its conversations (``conv_id``), its ``depth`` in turns, the id of its parent, its numbers of
    conversations, children and leaves below it, ``saved_tokens``, the text bytes that its subtree stores once
    instead of once per conversation, and the hash of the ids that end at it. Without conversations there is no node.
    """
    paths = written(_paths(turns, turns.limit(0) if members is None else members), "prefix-tree")
    alike = written(paths.groupBy(_end().alias("end")).agg(
        F.first("path").alias("path"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).drop("end"), "prefix-tree")
    meeting = (alike.select(F.explode("path").alias("step")).groupBy("step.depth", "step.a", "step.b").count()
               .where("count > 1").agg(F.max("depth")).first()[0]) or 0

    nodes, left = _peel_alone(alike, meeting)
    zero = F.lit(0).cast("long")
    for depth in range(meeting, -1, -1):
        ended = alike.where(F.size("path") == depth).select(
            "path", "n_convs", "conv_id", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens"))
        level = left.unionByName(ended).groupBy(_end().alias("end")).agg(
            F.first("path").alias("path"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
            F.sum("n_children").alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_tokens"))
        last_text = F.col("end.bytes") - _before()["bytes"]
        level = written(level.withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * last_text), "prefix-tree")
        nodes = nodes.unionByName(level.select("end", _before().alias("before"), *_SUMS))
        left = level.select(F.slice("path", 1, max(depth - 1, 0)).alias("path"), "n_convs", "conv_id",
                            F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")

    nodes = written(nodes.select("end.depth", "end.a", "end.b", "before", *_SUMS), "prefix-tree")
    parents = nodes.select(F.struct("depth", "a", "b").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("depth") > 0, F.struct("before.depth", "before.a", "before.b"))
    none = F.lit(hashlib.sha256().hexdigest())
    return (nodes.join(_hashed_ends(paths), ["depth", "a", "b"], "left").withColumn("parent", parent).join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")))
