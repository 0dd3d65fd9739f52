"""Exact best inner products by reading sorted lists from the top, without random access.

Each dimension's values form a sorted list. A query reads every list from the
end that its sign favours. A value it has not read yet is bounded by the last
value read, so each vector has a lower and an upper bound on its score. A
vector is out once the k-th best lower bound passes its upper bound. The
scores of those left are then resolved exactly. For one reading depth the
bounds of all vectors and queries are matrix products, because a value not yet
read is simply replaced by the last one read (or the list's worst). If many
vectors are left, the lists are read deeper.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: The shares of each list that are read, one after the other, until few vectors are left for a query.
DEPTHS = (0.5, 0.8, 0.9, 0.95, 0.98, 1.0)
#: So many times the wanted number of vectors are few enough to resolve their scores one by one.
FEW = 4
#: Queries that are compared with a block of vectors at once.
QUERIES_AT_ONCE = 512
PAIRS_AT_ONCE = 100_000


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) for every component; null if any component is null, infinite or not a number."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def exact_kind(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest number type that holds every possible score exactly."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def still_possible(q: np.ndarray, x: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Which (query, vector) pairs can be among the query's ``k`` best after reading part of each list.

    Lists are read deeper until ``FEW`` times ``k`` vectors a query are left on
    average. At full depth the bounds are the scores themselves.
    """
    n, left = len(x), ~own
    if n <= FEW * k:
        return left
    lists = np.sort(x, axis=0)
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    for depth in DEPTHS:
        read = max(k, int(depth * n))
        last_high, last_low = lists[-read], lists[read - 1]
        read_high, read_low = x >= last_high, x <= last_low
        upper = up @ np.where(read_high, x, last_high).T + down @ np.where(read_low, x, last_low).T
        lower = up @ np.where(read_high, x, lists[0]).T + down @ np.where(read_low, x, lists[-1]).T
        lower[own] = lower.min()
        left = (upper >= np.partition(lower, n - k, axis=1)[:, n - k, None]) & ~own
        if left.sum() <= FEW * k * len(q):
            break
    return left


def best_of(
    queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of each query's ``k`` best vectors; ties go to the earlier vector.

    ``own`` is True for the pairs that take no part.
    """
    kind = exact_kind(queries, vectors)
    q, x = queries.astype(kind), vectors.astype(kind)
    who, which = np.nonzero(still_possible(q, x, own, k))
    score = np.concatenate([np.zeros(0, kind), *(
        np.einsum("ij,ij->i", q[who[at : at + PAIRS_AT_ONCE]], x[which[at : at + PAIRS_AT_ONCE]])
        for at in range(0, len(who), PAIRS_AT_ONCE)
    )])
    order = np.lexsort((which, -score, who))
    who, which, score = who[order], which[order], score[order]
    place = np.arange(len(who)) - np.searchsorted(who, who)
    return who[place < k], which[place < k], score[place < k].astype(np.int64)


def best_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 20, vectors_per_block: int = 8192, queries_per_block: int = 4096
) -> DataFrame:
    """Each query's ``k`` best rows: query_id, rank (from 1), vec_id and score (long).

    ``vectors`` has vec_id and a column ``vector`` of whole numbers. A query
    is compared with every row of the same length except those with its own
    vec_id; rows with a null id or vector take no part. Equal scores rank by
    vec_id; a row that is repeated counts as often as it occurs. With fewer
    than ``k`` partners, all are returned. Every block of queries meets every
    block of vectors in a task of its own, which sends on ``k`` rows a query.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select(
        "vec_id", "vector", F.size("vector").alias("width"), is_query.alias("asks")
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // vectors_per_block) or 1, -(-asking // queries_per_block) or 1
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("asks").select("vec_id", "vector", "width", place(query_blocks).alias("i"), every(blocks).alias("j"))
    others = rows.select("vec_id", "vector", "width", every(query_blocks).alias("i"), place(blocks).alias("j"))

    def compare(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(asked) and len(block):
            block = block.sort_values("vec_id", kind="stable")
            ids, x = block["vec_id"].to_numpy(), np.stack(block["vector"].to_list())
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                some = asked.iloc[at : at + QUERIES_AT_ONCE]
                query_ids = some["vec_id"].to_numpy()
                own = query_ids[:, None] == ids
                who, which, score = best_of(np.stack(some["vector"].to_list()), x, own, k)
                found.append(pd.DataFrame({"query_id": query_ids[who], "vec_id": ids[which], "score": score}))
        return pd.concat(found)

    pair = ["width", "i", "j"]
    near = queries.groupBy(pair).cogroup(others.groupBy(pair)).applyInPandas(
        compare, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
