"""Groups of near-duplicate texts, found with odd sketches.

A text is the set of its two-word shingles. Samples of that set (MinHash) are
folded into a short bit map: each sample turns one bit over, so samples that
two texts share cancel out in the difference of their maps. The number of bits
that differ tells high similarities apart precisely, at a few machine words a
text. Texts that agree in a band of samples are compared by these maps. Those
that may be similar enough are then compared by their whole sets.

Only groups are wanted, so no task ever sends out all pairs: a text of a large
group is linked with one other text, and pairs already connected are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwlens.llm.fingerprints import BASE, WHITE_SPACE, joined, mixed, of_spans, portions, running_sums
from fwlens.llm.groups import connected
from fwlens.llm.storage import settled, text_of
from fwlens.operators.lookup_join import FREQUENT, join_lookup

#: Bands of samples; texts at 0.8 agree in no band with chance (1 - 0.8**4)**24, about 3 in a million.
BANDS, ROWS = 24, 4
SAMPLES = 192
BITS = 512
#: Texts whose maps suggest less than this are not similar enough: five deviations below 0.8.
SUGGESTED = 0.62
BYTES_AT_ONCE = 1_000_000
#: Texts of a bucket whose maps are compared at once, and shingles of a group whose sets are.
MAPS_PER_BLOCK, SHINGLES_PER_BLOCK = 4096, 500_000
FACTORS = np.random.default_rng(13).integers(0, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct two-word shingles of each text as sorted fingerprints, and each text's bounds among them.

    Letters A-Z count as a-z. A text of one word has that word as its only shingle.
    """
    data, bounds = joined([text + b" " for text in texts])
    data = LOWER[data]
    space = np.concatenate([[True], WHITE_SPACE[data]])
    begins, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    words = of_spans(running_sums(data), begins, ends)
    owner = np.searchsorted(bounds, begins, "right") - 1
    paired = owner[1:] == owner[:-1]
    alone = np.bincount(owner, minlength=len(texts))[owner] == 1
    values = np.concatenate([mixed(words[:-1][paired] * np.uint64(BASE) + words[1:][paired]), mixed(words[alone])])
    owner = np.concatenate([owner[:-1][paired], owner[alone]])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def sketches(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sets that are not empty: a key for each band, and the odd sketch as bits in 64-bit numbers."""
    sets = len(bounds) - 1
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], sets, axis=0)
    odd = np.zeros((sets, BITS), bool)
    every = np.arange(sets)
    for sample, factor in enumerate(FACTORS):
        least = mixed(np.minimum.reduceat(values * factor, bounds[:-1]) + np.uint64(sample))
        odd[every, (least % np.uint64(BITS)).astype(np.int64)] ^= True
        if sample < BANDS * ROWS:
            keys[:, sample // ROWS] = mixed(keys[:, sample // ROWS] * np.uint64(BASE) + least)
    return keys, np.packbits(odd, axis=1).view(np.uint64)


def suggested_similarity(differing: np.ndarray) -> np.ndarray:
    """The similarity that a number of differing bits stands for."""
    share = np.minimum(2 * differing / BITS, 0.999)
    return 1 + BITS / (4 * SAMPLES) * np.log1p(-share)


def most_differing(similarity: float) -> int:
    """How many bits differ at most where the maps suggest at least this similarity."""
    return int(np.flatnonzero(suggested_similarity(np.arange(BITS + 1)) >= similarity)[-1])


def map_links(maps: np.ndarray, limit: int) -> np.ndarray:
    """For each text, the first text that maps differing in at most ``limit`` bits connect it with.

    A text is taken from those not reached yet, and then each reached one is
    compared with all that are still left, so similar texts leave quickly.
    """
    first = np.arange(len(maps))
    left = np.arange(len(maps))
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        while reached and len(left):
            near = np.bitwise_count(maps[left] ^ maps[reached.pop()]).sum(axis=1) <= limit
            first[left[near]] = start
            reached.extend(left[near].tolist())
            left = left[~near]
    return first


def set_links(values: np.ndarray, bounds: np.ndarray, maps: np.ndarray, percent: int, limit: int) -> np.ndarray:
    """For each set, the first set that links of at least ``percent`` similarity connect it with.

    Each set reached is compared with those left whose maps don't rule it out.
    """
    sizes = np.diff(bounds)
    first, left = np.arange(len(sizes)), np.arange(len(sizes))
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        while reached and len(left):
            one = reached.pop()
            own = values[bounds[one] : bounds[one + 1]]
            possible = np.bitwise_count(maps[left] ^ maps[one]).sum(axis=1) <= limit
            possible &= 100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one])
            near = np.zeros(len(left), bool)
            others = left[possible]
            if len(others):
                held = np.concatenate([values[bounds[o] : bounds[o + 1]] for o in others])
                place = np.minimum(np.searchsorted(own, held), len(own) - 1)
                shared = np.add.reduceat(own[place] == held, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
                near[possible] = 100 * shared >= percent * (sizes[others] + sizes[one] - shared)
            first[left[near]] = start
            reached.extend(left[near].tolist())
            left = left[~near]
    return first


def in_blocks(rows: DataFrame, group: str, per_bin: int) -> DataFrame:
    """``rows`` (id, ``blocks`` of their group), each once for every two blocks that it must be compared in.

    These are ``low`` and ``high`` of a ``bin``. Groups of one block share bins
    of about ``per_bin`` rows, so that small ones don't each need a task's attention.
    """
    bins = F.lit(rows.count() // per_bin + 1)
    one = F.col("blocks") == 1
    return (
        rows.withColumn("own", F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where(one | (F.col("own") != F.col("other")))
        .withColumn("bin", F.when(one, F.pmod(F.xxhash64(group), bins)).otherwise(F.col(group)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("own", "other", "blocks")
    )


def runs(group: np.ndarray) -> Iterator[slice]:
    """The runs of equal values in a sorted array that have more than one."""
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    for start, stop in pairwise(cuts):
        if stop - start > 1:
            yield slice(start, stop)


def maps_of(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column("map").to_pylist()), np.uint64).reshape(len(rows), -1)


def links_between(ids: np.ndarray, firsts: list[tuple[slice, np.ndarray]]) -> pa.Table:
    """Links of each text with the first one of its run that it is connected with."""
    a = [ids[run] for run, _ in firsts]
    b = [ids[run][first] for run, first in firsts]
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
    return pa.table({"a": a[a != b], "b": b[a != b]})


def compare_maps(rows: pa.Table) -> pa.Table:
    """Links between texts of a bucket whose maps suggest enough similarity."""
    rows = rows.sort_by([("bucket", "ascending"), ("id", "ascending")])
    maps, limit = maps_of(rows), most_differing(SUGGESTED)
    found = [(run, map_links(maps[run], limit)) for run in runs(rows.column("bucket").to_numpy())]
    return links_between(rows.column("id").to_numpy(), found)


def read_sets(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key, bands and map of every text; the last three are null without words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for some in portions(texts, BYTES_AT_ONCE):
                if texts[some]:
                    values, bounds = word_pairs(texts[some])
                    sizes = np.diff(bounds)
                    full = np.flatnonzero(sizes)
                    starts = np.append(bounds[:-1][full], len(values))
                    keys, maps, names = [None] * len(sizes), [None] * len(sizes), [None] * len(sizes)
                    if len(full):
                        band_keys, odd = sketches(values, starts)
                        sums = [np.add.reduceat(mixed(values + np.uint64(salt)), starts[:-1]) for salt in (1, 2)]
                        name = np.stack(sums, axis=1)
                        for i, text in enumerate(full.tolist()):
                            keys[text], maps[text], names[text] = band_keys[i].view(np.int64), odd[i].tobytes(), name[i].tobytes()
                    columns = [
                        batch.column("doc_id")[some.start : some.stop], batch.column("text_key")[some.start : some.stop],
                        pa.array(sizes), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(maps, pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "set_key", "bands", "map"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), text_of("text").alias("text")).mapInArrow(
        read, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>, map binary"
    )


def suggested_groups(sets: DataFrame) -> DataFrame:
    """``id`` and ``root`` of the sets (id, bands, map) that maps connect with others."""
    banded = sets.select("id", F.explode("bands").alias("bucket"))
    sums = F.sum(F.xxhash64("id").cast("decimal(20,0)"))
    shared = settled(
        banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("least"), sums.alias("members")).where("n > 1")
        # Similar texts meet in many bands; one bucket of the same texts is enough.
        .groupBy("n", "least", "members").agg(F.min("bucket").alias("bucket")),
        "shared-buckets",
    )
    total = shared.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = [row["bucket"] for row in shared.where(F.col("n") * FREQUENT > total).select("bucket").collect()]
    blocks = shared.select("bucket", F.ceil(F.col("n") / MAPS_PER_BLOCK).alias("blocks"))
    inside = settled(
        join_lookup(banded, blocks, "bucket", "id", frequent, "inner").join(sets.select("id", "map"), "id"), "bucket-members"
    )
    links = in_blocks(inside, "bucket", 20_000).groupBy("bin", "low", "high").applyInArrow(compare_maps, "a long, b long")
    return connected(settled(links, "suggested-links")).withColumnRenamed("node", "id")


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Two texts are linked if their sets of two-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more. ``component_id`` is the smallest
    doc_id that links lead to, and ``kept`` marks the document that has it. A
    text without words, or null, is linked with nothing. So is a row without a
    doc_id: its component is null, and it is kept. Texts that share a doc_id
    are one document and belong together. Other columns are not returned. A
    task needs about 50 times the memory of the longest text.
    """
    texts = settled(read_sets(docs), "text-sets")
    named = texts.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    sets = settled(
        named.groupBy("set_key").agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"), F.any_value(F.struct("n_shingles", "bands", "map")).alias("set")
        ).select("set_key", F.col("first.doc_id").alias("id"), "first.text_key", "set.*"),
        "distinct-sets",
    )
    groups = suggested_groups(sets)
    blocks = groups.join(sets.select("id", "n_shingles"), "id").groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / SHINGLES_PER_BLOCK).alias("blocks")
    )
    members = settled(
        join_lookup(groups, blocks, "root", "id").join(sets.select("id", "text_key", "map"), "id"), "suggested-groups"
    )
    limit = most_differing(SUGGESTED)

    def compare_sets(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("root", "ascending"), ("id", "ascending")])
        values, bounds = word_pairs(rows.column("text").to_pylist())
        maps = maps_of(rows)
        found = []
        for run in runs(rows.column("root").to_numpy()):
            found.append((run, set_links(values, bounds[run.start : run.stop + 1], maps[run], percent, limit)))
        return links_between(rows.column("id").to_numpy(), found)

    whole = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_key"), F.encode("text", "UTF-8").alias("text"))
    links = in_blocks(members, "root", 2000).join(whole, ["id", "text_key"]).groupBy("bin", "low", "high").applyInArrow(
        compare_sets, "a long, b long"
    )
    components = connected(settled(links, "text-links")).select(F.col("node").alias("id"), F.col("root").alias("component_id"))
    component_of = sets.join(components, "id", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    joined_rows = join_lookup(texts.select("doc_id", "n_shingles", "set_key"), component_of, "set_key", "doc_id")
    return joined_rows.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
