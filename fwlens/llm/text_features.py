"""Short byte strings that tell classes of texts apart, for small linear classifiers.

A text's features are the distinct five-byte strings it holds in lower case.
A bounded sample of texts is brought to the driver to choose the most telling
ones and to fit a classifier; scoring looks them up in every text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwlens.llm.fingerprints import joined, mixed
from fwlens.llm.storage import text_of

GRAM = 5
BITS = 20
TEXTS_AT_ONCE = 500
#: The least likelihood ratio of a feature: at 20, about one in 100,000 meaningless ones passes.
CERTAIN = 20


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The feature at every byte of the texts, each followed by a space, and where each text starts."""
    data, bounds = joined([f" {text.lower()} ".encode() for text in texts])
    wide = np.concatenate([data, np.zeros(GRAM, np.uint8)]).astype(np.uint64)
    value = np.zeros(len(data), np.uint64)
    for step in range(GRAM):
        value |= wide[step : step + len(data)] << np.uint64(8 * step)
    return (mixed(value) >> np.uint64(64 - BITS)).astype(np.int64), bounds


def sampled_features(docs: DataFrame, groups: Mapping[str, DataFrame], most: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The group name and the distinct features of at most ``most`` documents for each group.

    ``groups`` has frames of doc_id. Which documents are taken depends on the
    hash of doc_id only, so a repeated call takes the same.
    """
    chosen = None
    for name, ids in groups.items():
        some = ids.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        some = some.withColumn("_group", F.lit(name))
        chosen = some if chosen is None else chosen.union(some)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for text in batch.column(1).to_pylist():
                values.append(np.unique(grams([text])[0]).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary())], ["name", "features"])

    # At most ``most`` ids for each group are broadcast.
    rows = docs.select("doc_id", text_of("text").alias("text")).join(F.broadcast(chosen), "doc_id")
    found = rows.select("_group", "text").mapInArrow(features, "name string, features binary").toArrow()
    names = np.array(found.column("name").to_pylist(), object)
    return names, [np.frombuffer(f, np.int32) for f in found.column("features").to_pylist()]


def telling(features: list[np.ndarray], member: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` features that members hold more often than the others, by a likelihood-ratio test."""
    count = lambda rows: np.bincount(np.concatenate([np.zeros(0, np.int32), *rows]), minlength=1 << BITS)
    held = [count([f for f, m in zip(features, member, strict=True) if m == side]) for side in (True, False)]
    size = [max(1, int(member.sum())), max(1, int((~member).sum()))]
    common = sum(held) / sum(size)
    ratio = np.zeros(1 << BITS)
    with np.errstate(divide="ignore", invalid="ignore"):
        for k, n in zip(held, size, strict=True):
            ratio += 2 * (np.nan_to_num(k * np.log(k / n / common)) + np.nan_to_num((n - k) * np.log((1 - k / n) / (1 - common))))
    ratio[held[0] / size[0] <= held[1] / size[1]] = 0
    best = np.argsort(-ratio, kind="stable")[:most]
    return np.sort(best[ratio[best] > CERTAIN])


def table_of(features: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """1 where a text (row) holds a chosen feature (column)."""
    has = np.zeros((len(features), len(chosen)), np.float32)
    for row, own in enumerate(features):
        has[row, np.searchsorted(chosen, own[np.isin(own, chosen)])] = 1
    return has


def linear_scores(texts: list[str], chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each text, the sum of ``weights`` (a row for each chosen feature) over the features it holds."""
    column = np.full(1 << BITS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    scores = np.zeros((len(texts), weights.shape[1]))
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        values, bounds = grams(texts[at : at + TEXTS_AT_ONCE])
        found = column[values]
        places = np.flatnonzero(found >= 0)
        owner = np.searchsorted(bounds, places, side="right") - 1
        held = np.unique(owner * max(1, len(chosen)) + found[places])
        owner, feature = np.divmod(held, max(1, len(chosen)))
        for k in range(weights.shape[1]):
            scores[at : at + TEXTS_AT_ONCE, k] = np.bincount(owner, weights[feature, k], len(bounds) - 1)
    return scores


def descend(gradient, shape: tuple[int, ...], steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Parameters after ``steps`` of gradient descent with momentum and scaled steps (Adam), from zero."""
    x, mean, square = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return x
