"""The tree of shared beginnings of conversations.

A node is a distinct sequence of first turns; the root has none. It tells how
many conversations begin that way, how they go on, and how many bytes of text
need not be read again if the shared beginning is processed once.

Each conversation becomes a path of digests, one for each of its beginnings.
Sorted by path, conversations that share a beginning are neighbours, so ranges
of paths make good shards even where a third of all conversations begin alike.
A shard lists its distinct digests, gives each a slot by minimal perfect
hashing, and adds up counts in flat arrays from the deepest nodes to the root.
Nodes whose conversations lie in several shards are added up at the end. To
count each node once, a shard also sees the last path before and the first one
after its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fwlens.llm.slots import SlotTable
from fwlens.llm.storage import settled, text_of
from fwlens.operators.lookup_join import join_lookup

ROOT = bytes(16)
NODES = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
)
NO_ID = np.iinfo(np.int64).max


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, ``path`` (16 bytes for each beginning, the root first) and ``sizes`` (bytes of each last text).

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``,
    null first, and equal ones by a hash of their content. A null role or text
    is an empty one; rows without a conv_id are left out. ``conversations``
    adds the conv_ids of conversations without any turn. One conversation's
    digests, 24 bytes a turn, must fit in a task's memory; its texts need not.
    """
    role, text = text_of("role"), text_of("text")
    content = F.md5(F.concat_ws(":", F.length(role), role, text))
    step = F.struct("turn", F.unhex(content).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.union(conversations.select("conv_id", F.lit(None).cast(steps.schema["step"].dataType)))
    ordered = steps.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column("digests").to_pylist()
            paths = []
            for own in digests:
                path = [ROOT]
                for digest in own:
                    path.append(hashlib.blake2b(path[-1] + digest, digest_size=16).digest())
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(paths, pa.binary()), batch.column("sizes")], ["conv_id", "path", "sizes"]
            )

    sizes = F.concat(F.array(F.lit(0).cast("long")), "steps.size")
    return ordered.select("conv_id", F.col("steps.digest").alias("digests"), sizes.alias("sizes")).mapInArrow(
        chained, "conv_id long, path binary, sizes array<long>"
    )


def shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard, with the sums over its own conversations.

    ``rows`` has distinct paths with n_convs and the smallest conv_id. A row
    with no conversations is a neighbour from the next shard on either side.
    """
    rows = rows.sort_by("path").combine_chunks()
    keys = np.frombuffer(b"".join(rows.column("path").to_pylist()), np.uint64).reshape(-1, 2)
    sizes = rows.column("sizes").combine_chunks()
    length = np.diff(sizes.offsets.to_numpy())
    sizes = sizes.flatten().to_numpy()
    first = np.cumsum(length) - length
    last = first + length - 1
    owner = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(keys)) - first[owner]

    # A node is new where the path before does not share it.
    above = np.maximum(owner - 1, 0)
    before = first[above] + np.minimum(depth, length[above] - 1)
    new = (owner == 0) | (depth >= length[above]) | (keys[before] != keys).any(axis=1)
    table = SlotTable(keys[new])
    slot = table.slots(keys[new])
    size, level, fresh = (np.zeros(len(slot), np.int64) for _ in range(3))
    size[slot], level[slot] = sizes[new], depth[new]
    n_convs = rows.column("n_convs").to_numpy()
    fresh[slot] = n_convs[owner[new]] > 0
    parent = np.full(len(slot), -1)
    below = level[slot] > 0
    parent[slot[below]] = table.slots(keys[np.flatnonzero(new)[below] - 1])

    convs, leaves, children, saved = (np.zeros(len(slot), np.int64) for _ in range(4))
    smallest = np.full(len(slot), NO_ID)
    end = table.slots(keys[last])
    goes_on = np.zeros(len(length), bool)
    goes_on[:-1] = (length[1:] > length[:-1]) & (
        keys[np.minimum(first[1:] + length[:-1] - 1, len(keys) - 1)] == keys[last[:-1]]
    ).all(axis=1)
    own = n_convs > 0
    convs[end[own]], smallest[end[own]] = n_convs[own], rows.column("conv_id").to_numpy()[own]
    leaves[end[own]] = ~goes_on[own]

    order = np.argsort(-level, kind="stable")
    cuts = np.flatnonzero(np.diff(level[order], prepend=-1, append=-1))
    for start, stop in pairwise(cuts.tolist()):
        nodes = order[start:stop]
        saved[nodes] += (convs[nodes] - fresh[nodes]) * size[nodes]
        above = parent[nodes]
        if above[0] >= 0:
            np.minimum.at(smallest, above, smallest[nodes])
            for total, part in ((convs, convs), (leaves, leaves), (saved, saved), (children, fresh)):
                np.add.at(total, above, part[nodes])

    used = np.flatnonzero(convs)
    name = lambda slots: [table.keys[slot].tobytes() for slot in slots]
    return pa.table({
        "node": pa.array(name(used), pa.binary()),
        "parent": pa.array([None if p < 0 else table.keys[p].tobytes() for p in parent[used]], pa.binary()),
        "depth": level[used], "conv_id": smallest[used], "n_convs": convs[used], "n_children": children[used],
        "n_leaves": leaves[used], "saved_bytes": saved[used],
    })


def prefix_tree(paths: DataFrame, shard_size: int = 500_000) -> DataFrame:
    """One row per node of the tree over ``paths`` (as from ``conversation_paths``).

    ``node`` and ``parent`` are digests (the root's parent is null), ``depth``
    the number of turns, and ``conv_id`` the smallest of the ``n_convs``
    conversations that begin this way; ``parent_conv_id`` is the parent's.
    ``n_children`` counts the ways to go on by one turn and ``n_leaves`` the
    nodes below, or this one, that nothing follows. ``saved_bytes`` adds up,
    over the node and all below it, the bytes of the last text times the
    conversations beyond the first. Without conversations there is no node.
    A shard has about ``shard_size`` digests.
    """
    distinct = settled(
        paths.groupBy("path", "sizes").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "distinct-paths"
    )
    nodes = distinct.agg(F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()[0]
    shards = settled(
        distinct.repartitionByRange(int(nodes // shard_size + 1), "path").withColumn("shard", F.spark_partition_id()),
        "path-shards",
    )
    # One row for each shard, so a single task can order them.
    edge = F.struct("path", "sizes")
    edges = shards.groupBy("shard").agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
    in_order = W.orderBy("shard")
    beside = edges.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    neighbours = beside.select("shard", F.explode(F.array("before", "after")).alias("edge")).where(F.col("edge").isNotNull()).select(
        "edge.path", "edge.sizes", F.lit(0).cast("long").alias("n_convs"), F.lit(None).cast("long").alias("conv_id"), "shard"
    )
    parts = shards.select(neighbours.columns).union(neighbours).groupBy("shard").applyInArrow(shard_nodes, NODES)
    whole = settled(
        parts.groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")),
        ),
        "tree-nodes",
    )
    parents = whole.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return join_lookup(whole, parents, "parent", spread="node")


def end_digests(paths: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` for every node at which conversations end.

    The digest is that of their conv_ids in ascending order, in decimal and
    joined by commas. Such a digest has to be computed in order, so one task
    reads a node's conv_ids, however many, one batch after the other.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            starts = [i for i in range(len(nodes)) if i == 0 or nodes[i] != nodes[i - 1]]
            done = []
            for start, stop in pairwise([*starts, len(nodes)]):
                text = ",".join(map(str, ids[start:stop])).encode()
                if nodes[start] == node:
                    digest.update(b"," + text)
                    continue
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = nodes[start], hashlib.sha256(text)
            yield as_batch(done)
        if digest is not None:
            yield as_batch([(node, digest.hexdigest())])

    def as_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        nodes, digests = zip(*rows, strict=True) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])

    ends = paths.select(F.substring("path", -16, 16).alias("node"), "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digested, "node binary, ends_sha256 string")


def shared_beginnings(
    turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = 500_000
) -> DataFrame:
    """``prefix_tree`` of the conversations in ``turns``, with ``ends_sha256`` of those that end at each node."""
    paths = settled(conversation_paths(turns, conversations), "conversation-paths")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return prefix_tree(paths, shard_size).join(end_digests(paths), "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", nothing)
    )
