"""Mixing documents so that token totals of domains match target weights.

A document belongs to several domains in part: a classifier, fitted on a
labelled table, gives its share in each. Every document gets a rate, the
expected number of times it is used. The rates are the nonnegative ones,
close to 1, whose expected token totals fit the targets best in the sense of
least squares. They are found by projected gradient steps: each step sums up
the domains' excess over all documents, lowers or raises every rate by the
document's share in it, and cuts rates off at 0. As the steps are the same few
numbers for all documents, a document's rate follows from its shares alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwlens.llm.storage import settled, text_of
from fwlens.llm.text_features import descend, linear_scores, sampled_features, table_of, telling

FEATURES = 300
#: How much large weights cost, divided by the number of texts to learn from.
SHRINK = 10.0
STEPS, CLOSE = 30, 1e-3


def shares(scores: np.ndarray) -> np.ndarray:
    """Scores of each domain turned into shares that add up to 1."""
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


class DomainClassifier:
    """Predicts each text's shares in the domains from the byte strings it holds."""

    def __init__(self, docs: DataFrame, labelled: DataFrame, domains: Sequence[str], most: int = 2000):
        """``labelled`` has doc_id and domain; at most ``most`` texts of each domain are read to fit.

        Domains without labelled texts get almost no share; without any, all get the same.
        """
        self.domains = list(domains)
        counts = dict(labelled.groupBy("domain").count().collect())
        names, features = sampled_features(
            docs, {d: labelled.where(F.col("domain") == d) for d in self.domains}, most
        )
        self.features = np.unique(np.concatenate([np.zeros(0, np.int64), *(
            telling(features, names == d, FEATURES) for d in self.domains if (names == d).any() and len(set(names)) > 1
        )]))
        held = table_of(features, self.features)
        held = np.hstack([held, np.ones((len(held), 1), np.float32)])
        member = np.array([names == d for d in self.domains], np.float64).T.reshape(len(names), len(self.domains))
        # Sampled texts stand for all labelled ones of their domain.
        weight = member @ np.array([counts.get(d, 0) / max(1, n) for d, n in zip(self.domains, member.sum(axis=0), strict=True)])
        weight /= max(1e-9, weight.sum())
        self.weights = descend(
            lambda w: held.T @ (weight[:, None] * (shares(held @ w) - member)) + SHRINK / max(1, len(names)) * np.vstack([w[:-1], 0 * w[-1:]]),
            (len(self.features) + 1, len(self.domains)),
        )

    def shares_of(self, text: Column) -> Column:
        """An array with the text's share in each domain."""
        features, weights = self.features, self.weights

        @F.pandas_udf("array<double>")
        def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield pd.Series(list(shares(linear_scores(batch.to_list(), features, weights[:-1]) + weights[-1])))

        return predicted.asNondeterministic()(text_of(text))


def rate_after(steps: Sequence[Sequence[float]], part: Column) -> Column:
    """A document's rate after these steps: it starts at 1 and never falls below 0."""
    rate = F.lit(1.0)
    for step in steps:
        change = reduce(lambda total, k: total + part[k] * F.lit(float(step[k])), range(len(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - change)
    return rate


def fitted_steps(supply: DataFrame, targets: Sequence[float]) -> list[np.ndarray]:
    """The projected gradient steps after which the expected totals are closest to ``targets``.

    ``supply`` has n_tokens and ``part``, an array of shares. Each step
    weighs the domains' excesses by how much the domains overlap in documents
    that are still in use. Where no rate is cut off at 0, one step fits. A step
    that made things worse is replaced by a shorter one, weighed by the
    overlap in all documents, which never does.
    """
    size = range(len(targets))
    tokens = F.col("n_tokens").cast("double")
    part = F.col("part")
    sums = lambda values: F.array(*(F.coalesce(F.sum(v), F.lit(0.0)) for v in values))
    inverse = lambda overlap: np.linalg.pinv(np.reshape(overlap, (len(targets), len(targets))), rcond=1e-9, hermitian=True)
    steps: list[np.ndarray] = []
    best, safe, kept, short = np.inf, None, None, False
    for _ in range(STEPS):
        rated = supply.select("part", tokens.alias("n_tokens"), rate_after(steps, part).alias("rate"))
        used = F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0.0)
        totals, overlap = rated.agg(
            sums(F.col("n_tokens") * F.col("rate") * part[k] for k in size),
            sums(used * part[i] * part[k] for i in size for k in size),
        ).first()
        excess = np.array(totals) - targets
        off = float(np.abs(excess).sum()) / max(1.0, float(np.sum(targets)))
        safe = inverse(overlap) if safe is None else safe
        loss = float(excess @ safe @ excess)
        if loss < best:
            best, kept, short = loss, excess, False
            if off < CLOSE:
                return steps
            steps.append(inverse(overlap) @ excess)
        else:
            steps.pop()
            if short:
                return steps
            short = True
            steps.append(safe @ kept)
    return steps[:-1]


def mixed_documents(
    docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], keep_whole: str | None = None
) -> DataFrame:
    """``docs`` with ``n_tokens``, ``part`` (a map from domain to share) and ``rate``.

    ``labelled`` has doc_id and domain for some documents; ``weights`` gives
    each domain's target share of all tokens. The total stays as it is, or is
    chosen such that the domain ``keep_whole`` keeps its tokens. Tokens are
    words, so a null or empty text has none; it gets a rate like any other.
    Columns of the three names are replaced, and no row is dropped.
    """
    domains = list(weights)
    model = DomainClassifier(docs, labelled, domains)
    words = F.size(F.filter(F.split(text_of("text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")
    parts = docs.withColumn("n_tokens", words).withColumn("part", model.shares_of(F.col("text")))
    supply = settled(parts.select("n_tokens", "part"), "domain-shares")
    goal = np.array([weights[d] for d in domains], float) / sum(weights.values())
    have = supply.agg(*(F.coalesce(F.sum(F.col("n_tokens") * F.col("part")[k]), F.lit(0.0)) for k in range(len(domains)))).first()
    total = sum(have) if keep_whole is None else have[domains.index(keep_whole)] / goal[domains.index(keep_whole)]
    steps = fitted_steps(supply, total * goal)
    return parts.withColumn("rate", rate_after(steps, F.col("part"))).withColumn(
        "part", F.map_from_arrays(F.array(*map(F.lit, domains)), "part")
    )


def drawn(rated: DataFrame, always: str | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``rated``, each repeated ``rate`` times on average, without the columns of the mix.

    The whole part of the rate is certain, and the rest is a chance drawn from
    a hash of doc_id and text, so a repeated call draws the same. Documents
    that belong mostly to the domain ``always`` are used once at least.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    times = F.floor(F.col("rate") + chance).cast("int")
    if always is not None:
        times = F.when(F.col("part")[always] >= 0.5, F.greatest(times, F.lit(1))).otherwise(times)
    return rated.withColumn("_times", F.explode(F.array_repeat(F.lit(0), times))).drop("_times", "n_tokens", "part", "rate")
