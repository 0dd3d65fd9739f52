"""Toxicity scores learned from confirmed toxic texts and texts without labels.

Most texts were never reviewed, and some of them are toxic. Treating them as
harmless would teach the classifier to overlook those. Instead, the loss on
unlabelled texts is corrected by the share of toxic ones among them: what the
toxic texts would add to the loss as negatives is subtracted, and the rest,
which is the loss on harmless texts, is never let below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwlens.llm.text_features import descend, linear_scores, sampled_features, table_of, telling
from fwlens.llm.storage import text_of

FEATURES = 1000
SHRINK = 1e-4
#: Totals are counted in steps of this size, up to the widest on either side of 0.
STEP, WIDEST = 0.02, 60.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights, with the constant last, that minimise the non-negative risk; rows are texts, columns features."""
    one = lambda x: np.hstack([x, np.ones((len(x), 1), x.dtype)])
    toxic, unlabelled = one(toxic), one(unlabelled)

    def gradient(w: np.ndarray) -> np.ndarray:
        p, u = toxic @ w, unlabelled @ w
        as_toxic = -prior * (1 - sigmoid(p)) @ toxic / len(toxic)
        as_harmless = sigmoid(u) @ unlabelled / len(unlabelled) - prior * sigmoid(p) @ toxic / len(toxic)
        harmless_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        return (as_toxic + as_harmless if harmless_risk >= 0 else -as_harmless) + SHRINK * w

    return descend(gradient, (toxic.shape[1],))


def dividing_total(counts: np.ndarray, prior: float) -> float:
    """Where totals divide best if about a share ``prior`` of them is toxic: where fewest lie nearby.

    ``counts`` has the totals in each step of ``STEP`` from -``WIDEST`` to ``WIDEST``.
    """
    reached = np.cumsum(counts) / max(1, counts.sum())
    low, high = (int(np.searchsorted(reached, 1 - share * prior)) for share in (1.2, 0.85))
    high = min(max(high, low + 1), len(counts) - 1)
    reach = max(1, (high - low) // 4)
    near = np.convolve(counts, np.bartlett(2 * reach + 3), "same")[low : high + 1]
    fewest = np.flatnonzero(near <= near.min() + 1e-9)
    return (low + fewest[len(fewest) // 2] + 0.5) * STEP - WIDEST


def histogram(docs: DataFrame, chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How many of ``docs`` have a total in each step, counted where the texts are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(int(2 * WIDEST / STEP), np.int64)
        for batch in batches:
            totals = linear_scores(batch["text"].to_list(), chosen, weights[:-1, None])[:, 0] + weights[-1]
            steps = np.clip((totals + WIDEST) / STEP, 0, len(counts) - 1).astype(np.int64)
            counts += np.bincount(steps, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"step": used, "n": counts[used]})

    found = docs.select(text_of("text").alias("text")).mapInPandas(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n"))
    counts = np.zeros(int(2 * WIDEST / STEP), np.int64)
    for step, n in found.collect():
        counts[step] = n
    return counts


def learn(docs: DataFrame, labels: DataFrame, may_learn: Column, most: int = 3000) -> tuple[np.ndarray, np.ndarray]:
    """Chosen features and their weights, with the constant last.

    ``labels`` has doc_id and toxic (1 or 0), ``docs`` doc_id and text; only
    rows with ``may_learn``, a condition on doc_id, are used. The labels give
    the toxic texts and the share of toxic ones; the other texts are taken
    from all documents, whatever their label. At most ``most`` texts of either
    kind are read to fit the weights; where scores divide depends on all
    documents with ``may_learn``. Without toxic texts every document scores 0.
    """
    known = labels.where(may_learn).agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not known[1]:
        return np.zeros(0, np.int64), np.array([-50.0])
    prior = min(0.9, known[1] / known[0])
    names, features = sampled_features(
        docs, {"toxic": labels.where(may_learn & (F.col("toxic") == 1)), "any": docs.where(may_learn)}, most
    )
    toxic = names == "toxic"
    chosen = telling(features, toxic, FEATURES)
    has = table_of(features, chosen)
    if not toxic.any() or toxic.all():
        return np.zeros(0, np.int64), np.array([-50.0])
    weights = fit(has[toxic], has[~toxic], prior)
    weights[-1] -= dividing_total(histogram(docs.where(may_learn), chosen, weights), prior)
    return chosen, weights


def with_scores(docs: DataFrame, chosen: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 (higher: more likely toxic); a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            total = linear_scores(batch.to_list(), chosen, weights[:-1, None])[:, 0] + weights[-1]
            yield pd.Series(sigmoid(total))

    return docs.withColumn("score", score.asNondeterministic()(text_of("text")))
