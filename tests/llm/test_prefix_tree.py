"""The tree of shared beginnings against a direct computation on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from minequake.llm.prefix_tree import prefix_tree, turn_keys

SCHEMA = "conv_id long, turn long, role string, text string, a string"


def plain_tree(rows, members=()):
    turns = defaultdict(list, {c: [] for c in members})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(found)) for c, found in turns.items()}
    nodes = {p[:d] for p in paths.values() for d in range(len(p) + 1)}
    below = {n: [m for m in nodes if m[:len(n)] == n] for n in nodes}
    holds = {n: sorted(c for c, p in paths.items() if p[:len(n)] == n) for n in nodes}
    out = []
    for n in nodes:
        ends = ",".join(str(c) for c in sorted(c for c, p in paths.items() if p == n))
        out.append((holds[n][0], len(n), holds[n[:-1]][0] if n else None, len(holds[n]),
                    sum(len(m) == len(n) + 1 for m in below[n]), sum(len(below[m]) == 1 for m in below[n]),
                    sum((len(holds[m]) - 1) * len(m[-1][1].encode()) for m in below[n] if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_tree_of_made_up_conversations(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 3, 5, 14])):
            rows.append((conv * 9000, rng.choice([None, turn, turn]), rng.choice(["user", None]), rng.choice(["é", "ab", "ab", None]), "clash"))
    # Long conversations that part at the last turn, repeated turns, and rows of no conversation.
    rows += [(c, t, "user", f"turn {t}" if t < 11 else f"end {c}", "x") for c in (7, 8) for t in range(12)]
    rows += [rows[0], rows[0], (None, 0, "user", "nobody", "x")]
    members = spark.createDataFrame([(0,), (7,), (3,), (4,), (None,)], "conv_id long")
    got = prefix_tree(turn_keys(spark.createDataFrame(rows, SCHEMA)), members)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_tree(rows, (0, 7, 3, 4))


def test_conversations_that_never_meet_and_empty_tables(spark):
    rows = [(1, 0, "user", "a", ""), (1, 1, "user", "b", ""), (2, 0, "user", "c", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, prefix_tree(turn_keys(turns)).collect()), key=str) == plain_tree(rows)
    assert prefix_tree(turn_keys(turns.limit(0))).collect() == []
    only_members = prefix_tree(turn_keys(turns.limit(0)), spark.createDataFrame([(5,), (6,)], "conv_id long"))
    assert sorted(map(tuple, only_members.collect()), key=str) == plain_tree([], (5, 6))
