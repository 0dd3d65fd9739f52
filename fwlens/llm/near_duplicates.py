"""Near-duplicate texts: a join on the Jaccard similarity of their five-word shingles.

A forest of sorted prefix tries over MinHash signatures proposes texts that
may be alike. Long common prefixes find only the closest texts, so the prefix
is shortened until a pair at the wanted similarity is found with the target
recall. Texts that share a trie node form candidate groups, and every pair
within a group is then compared exactly. Large groups are compared block by
block, each pair of blocks in a task of its own; no pair is ever written out.
Copies of a text are represented by one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwlens.llm.fingerprints import BASE, mixed, shingles
from fwlens.llm.groups import connected
from fwlens.llm.storage import settled

TREES, DEEPEST = 20, 8
TEXTS_AT_ONCE = 500
BLOCK = 500
COLUMNS_AT_ONCE = 4096
FACTORS = np.random.default_rng(5).integers(0, 2**63, (TREES, DEEPEST), np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(similarity: float, recall: float) -> int:
    """The longest common prefix with which a pair at ``similarity`` meets in some trie often enough."""
    for depth in range(DEEPEST, 1, -1):
        if 1 - (1 - similarity**depth) ** TREES >= recall:
            return depth
    return 1


def trie_nodes(texts: list[bytes], depth: int) -> np.ndarray:
    """For each text with words, its node at ``depth`` in every trie."""
    values, bounds = shingles(texts)
    nodes = np.empty((len(texts), TREES), np.uint64)
    for tree in range(TREES):
        node = np.full(len(texts), tree, np.uint64)
        for factor in FACTORS[tree, :depth]:
            node = mixed(node * np.uint64(BASE) + np.minimum.reduceat(values * factor, bounds[:-1]))
        nodes[:, tree] = node
    return nodes


def shared_counts(owner: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """How many distinct values each two of ``texts`` share; ``owner`` has no repeated (owner, value)."""
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    several = count[column] > 1
    owner, column = owner[several], (np.cumsum(count > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((texts, texts), np.float64)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        some = slice(*np.searchsorted(column, [at, at + COLUMNS_AT_ONCE]))
        has = np.zeros((texts, COLUMNS_AT_ONCE), np.float32)
        has[owner[some], column[some] - at] = 1
        shared += has @ has.T
    return shared


def alike(texts: list[bytes], similarity: float) -> np.ndarray:
    """Which texts have shingle sets with at least this Jaccard similarity, as a symmetric matrix."""
    values, bounds = shingles(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    owner, values = owner[new], values[new]
    sizes = np.bincount(owner, minlength=len(texts))
    shared = shared_counts(owner, values, len(texts))
    links = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
    np.fill_diagonal(links, False)
    return links


def smallest_linked(links: np.ndarray) -> np.ndarray:
    """For each text, the first one of its connected group."""
    roots = np.arange(len(links))
    while True:
        near = np.minimum(roots, np.where(links, roots, len(links)).min(axis=1, initial=len(links)))
        near = near[near]
        if (near == roots).all():
            return roots
        roots = near


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``docs`` (doc_id, text) with ``text_key``, ``root``, ``class_id`` and ``n_links``.

    ``root`` is the smallest text_key of all texts that links connect, and
    null for a null key. It tells groups apart also where doc_ids are null or
    repeated. ``class_id`` is the smallest doc_id of all documents that links connect;
    ``n_links`` counts the other documents at ``similarity`` or more, copies
    of the text included. A text of one to four words has one shingle of all
    its words. A null text, or one without words, is like no other: its class
    is itself, and its key is null. Every row is returned, also repeated ones,
    which are copies of each other. A null doc_id names a class only if all
    others in it are null too.
    """
    depth = prefix_length(similarity, recall)
    keyed = docs.select("doc_id", "text", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.xxhash64("text")).alias("text_key"))
    worded = keyed.where(F.col("text_key").isNotNull())

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                nodes = trie_nodes(some.column(1).cast(pa.binary()).to_pylist(), depth)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(some.column(0).to_numpy(), TREES)), pa.array(nodes.ravel().view(np.int64))],
                    ["text_key", "trie_node"],
                )

    met = settled(worded.select("text_key", "text").mapInArrow(sketch, "text_key long, trie_node long"), "trie-nodes")
    several = met.groupBy("trie_node").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a < b")
    groups = connected(met.join(several.select("trie_node", "a"), "trie_node").select("a", F.col("text_key").alias("b")))

    texts = worded.groupBy("text_key").agg(
        F.any_value("text").alias("text"), F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    small = F.lit(groups.count() // BLOCK + 1)
    place = F.pmod(F.xxhash64("text_key", F.lit("block")), F.col("blocks"))
    compared = (
        texts.join(groups.withColumnRenamed("node", "text_key"), "text_key")
        .join(blocks, "root")
        .withColumn("block", place)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            F.when(F.col("blocks") == 1, F.pmod("root", small)).otherwise(F.col("root")).alias("bin"),
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "root", "block", "text_key", "copies", F.encode("text", "UTF-8").alias("data"),
        )
    )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("root", "ascending"), ("text_key", "ascending")])
        root, keys, block, copies = (rows.column(c).to_numpy() for c in ("root", "text_key", "block", "copies"))
        data = rows.column("data").to_pylist()
        cuts = [0, *(np.flatnonzero(np.diff(root)) + 1).tolist(), len(root)]
        links, first = np.zeros(len(root), np.int64), keys.copy()
        across = rows.column("low")[0].as_py() != rows.column("high")[0].as_py()
        for start, end in zip(cuts, cuts[1:], strict=False):
            own = slice(start, end)
            pairs = alike(data[own], similarity)
            if across:  # pairs within a block are another task's
                pairs &= block[own, None] != block[own]
            links[own] = pairs @ copies[own]
            first[own] = keys[own][smallest_linked(pairs)]
        return pa.table({"text_key": keys, "links": links, "first": first})

    found = settled(
        compared.groupBy("bin", "low", "high").applyInArrow(compare, "text_key long, links long, first long"), "alike"
    )
    classes = connected(found.where("text_key != first").select(F.col("text_key").alias("a"), F.col("first").alias("b")))
    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    copies = worded.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    members = settled(
        copies.join(links, "text_key", "left").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
        .select("text_key", "first_id", F.coalesce("root", "text_key").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "text-classes",
    )
    named = members.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return keyed.join(members.join(named, "root").select("text_key", "root", "class_id", "n_links"), "text_key", "left").select(
        "doc_id", "text", "text_key", "root",
        F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Of rows that share this doc_id and belong to the same group, one stays.
    Documents without words all stay.
    """
    classes = near_duplicates(docs, similarity)
    keep = settled(
        classes.where(F.col("text_key").isNotNull() & F.col("doc_id").eqNullSafe(F.col("class_id")))
        .groupBy("root").agg(F.min("text_key").alias("_key"), F.any_value("class_id").alias("_id")).select("_id", "_key"),
        "kept-texts",
    )
    key = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.xxhash64("text"))
    keyed = docs.withColumn("_text_key", key)
    same = (keyed["_text_key"] == keep["_key"]) & keyed["doc_id"].eqNullSafe(keep["_id"])
    kept = keyed.join(keep, same, "left_semi").dropDuplicates(["_text_key", "doc_id"])
    return kept.union(keyed.where(F.col("_text_key").isNull())).drop("_text_key")
