"""The tree of shared beginnings against a plain version, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from fwlens.llm.prefix_tree import shared_beginnings
from fwlens.llm.slots import SlotTable

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path int"


def made_up_turns() -> list[tuple]:
    """Chat turns invented for the test; a third of all conversations are alike."""
    rng = random.Random(4)
    rows = []
    for conv in range(90):
        said = ["hello", "hi", "", None] if conv % 3 == 0 else [rng.choice(["hello", "yes", "é", None]) for _ in range(rng.randint(1, 9))]
        rows += [(conv, turn or None, rng.choice(["user", None]) if turn == 3 else "user", text, "x", 1) for turn, text in enumerate(said)]
    return [*rows, rows[0], rows[0], (None, 1, "user", "no conversation", "x", 1)]


def plain(rows: list[tuple], silent: list[int]) -> set[tuple]:
    turns = defaultdict(list, {conv: [] for conv in silent})
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            turns[conv].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, own in turns.items():
        ends[tuple(own)].append(conv)
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(len(m) > len(n) and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        above = min(members[node[:-1]]) if node else None
        found.add((min(convs), len(node), above, len(convs), len(children), len(leaves), saved, digest))
    return found


@pytest.mark.parametrize("shard_size", [7, 60, 500_000])
def test_nodes_equal_plain_version_however_they_are_sharded(spark, shard_size):
    rows, silent = made_up_turns(), [3, 1000, 1001]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    everyone = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    found = shared_beginnings(turns, everyone, shard_size).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"
    ).collect()
    expected = plain(rows, silent)
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)


def test_no_conversations_make_no_tree(spark):
    assert shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_distinct_and_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**64, (5000, 2), np.uint64)
    keys[:2500, 0] = 7  # half of one number alike
    table = SlotTable(keys)
    assert sorted(table.slots(keys)) == list(range(5000))
    with pytest.raises(KeyError):
        table.slots(np.array([[1, 2]], np.uint64))
    assert len(SlotTable(keys[:0]).slots(keys[:0])) == 0
