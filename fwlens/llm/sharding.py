"""A uniform random shuffle of a whole table into shards of exact sizes.

How many rows each partition sends to each block of each shard is drawn
first, from the distribution that a truly random order has (multivariate
hypergeometric). Every partition then deals its rows to the blocks in a random
order, the rows are exchanged, and each block orders what it got at random
again. Sizes are exact, places follow from the block's known start, and no
global sort or count is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fwlens.session import checkpoint_root

PARTITION_BITS = 33


def split_counts(rng: np.random.Generator, counts: np.ndarray, size: int) -> np.ndarray:
    """How many of each colour a random subset of exactly ``size`` balls holds.

    Each ball is taken with probability size / total, and then the few too
    many (or too few) are put back (or taken) at random. This is exact and
    works for any number of balls.
    """
    total = int(counts.sum())
    if size in (0, total):
        return counts * (size > 0)
    taken = rng.binomial(counts, size / total)
    excess = int(taken.sum()) - size
    pool = taken if excess > 0 else counts - taken
    balls = rng.choice(int(pool.sum()), abs(excess), replace=False, shuffle=False)
    moved = np.bincount(np.searchsorted(np.cumsum(pool), balls, side="right"), minlength=len(counts))
    return taken - moved if excess > 0 else taken + moved


def row_of_matrix(starts: np.ndarray, capacities: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """How many rows ``partition`` sends to each block.

    ``starts`` are the partitions' running row counts. Halving the range of
    partitions down to the wanted one, with a generator seeded by the range,
    gives every task its own row of one and the same random matrix.
    """
    low, high = 0, len(starts) - 1
    while high - low > 1:
        middle = (low + high) // 2
        left = split_counts(np.random.default_rng([seed, low, high]), capacities, int(starts[middle] - starts[low]))
        if partition < middle:
            capacities, high = left, middle
        else:
            capacities, low = capacities - left, middle
    return capacities


def shuffled_into_shards(docs: DataFrame, shards: int = 8, seed: int = 0, rows_per_block: int = 16_384) -> DataFrame:
    """``docs`` in uniformly random order, with ``shard`` (int) and ``slot`` (long, from 0 in each shard).

    Shard sizes differ by one row at most. Rows are never compared, so nulls
    and repeated rows are like any other; columns named shard or slot are
    replaced. The rows are checkpointed first: the draw needs the same
    partitions in every attempt.
    """
    checkpoint_root(docs.sparkSession)
    fixed = docs.checkpoint()
    sizes = {p: n for p, n in fixed.groupBy(F.spark_partition_id()).count().collect()}
    starts = np.concatenate([[0], np.cumsum([sizes.get(p, 0) for p in range(max(sizes, default=0) + 1)])])
    total = int(starts[-1])
    blocks = max(1, -(-total // (shards * rows_per_block)))
    of_shard = [total // shards + (s < total % shards) for s in range(shards)]
    capacities = np.array([n // blocks + (b < n % blocks) for n in of_shard for b in range(blocks)], np.int64)

    @F.pandas_udf("long")
    def block_of(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        partition, dealt = -1, None
        for batch in ids:
            places = batch.to_numpy()
            if len(places) and places[0] >> PARTITION_BITS != partition:
                partition = int(places[0] >> PARTITION_BITS)
                dealt = np.repeat(np.arange(len(capacities)), row_of_matrix(starts, capacities, partition, seed))
                np.random.default_rng([seed, partition]).shuffle(dealt)
            yield pd.Series(dealt[places & ((1 << PARTITION_BITS) - 1)] if len(places) else [], dtype="int64")

    shard, block = F.expr(f"_block div {blocks}"), F.col("_block") % blocks
    rows = F.lit(total // shards) + (shard < total % shards).cast("long")
    start = block * F.floor(rows / blocks) + F.least(block, rows % blocks)
    order = W.partitionBy("_block").orderBy(F.xxhash64(F.lit(seed), "_place"), "_place")
    return (
        fixed.withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_block", block_of("_place"))
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", start + F.row_number().over(order) - 1)
        .drop("_place", "_block")
    )
