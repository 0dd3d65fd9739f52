"""Quality rules whose cutoffs are chosen with a bound on wrongly rejected documents.

Fixed base rules reject very short texts and texts that mostly repeat
themselves. Further rules compare a measure of the text (symbols per word,
capitals, repeated lines, repeated phrases) with a cutoff. The cutoffs come
from labelled documents: for each stratum (a language, say), all rules are
tightened together, from the mildest cutoffs to the strictest, and the last
ones are kept with which the share of good documents that any rule rejects is
provably small, by an exact binomial test. Trying them in a fixed order costs
no extra confidence; the strata share the allowed error equally (Bonferroni),
except those with too few labelled good documents to pass any test. In these,
the rules reject nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwlens.llm.storage import settled, text_of

Cutoff = TypeVar("Cutoff")

SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = " \t\n\r\v\f"
PHRASE = 3

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long"
)

#: For each rule, the cutoffs to try, mildest first. A document is rejected above the cutoff.
RULES: Mapping[str, Sequence[float]] = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1),
    "capital_share": (0.8, 0.6, 0.5, 0.4, 0.3, 0.2),
    "repeated_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3),
    "repeated_phrase_share": (0.5, 0.45, 0.4, 0.35, 0.3),
}
#: The cutoffs of all rules at each step; a rule with fewer cutoffs stays at its strictest.
STEPS = [
    tuple(cutoffs[min(step, len(cutoffs) - 1)] for cutoffs in RULES.values())
    for step in range(max(map(len, RULES.values())))
]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text holds at least twice."""
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    if len(words) <= PHRASE or len(index) == len(words):
        return 0
    names = ids
    for step in range(1, PHRASE):
        # Pairs of (name of a shorter window, next word) get consecutive names of their own.
        names = np.unique(names[:-1] * len(index) + ids[step:], return_inverse=True)[1]
    repeated = np.bincount(names)[names] > 1
    covered = np.zeros(len(words), bool)
    for step in range(PHRASE):
        covered[step : step + len(repeated)] |= repeated
    return int(covered.sum())


def measure(text: str) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(data) - len(data.translate(None, CAPITALS)),
    )


def measures(text: Column) -> Column:
    """A struct of the text's measures; a null text is measured as an empty one."""

    @F.pandas_udf(MEASURES)
    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in MEASURES.split(", ")]
        for batch in texts:
            yield pd.DataFrame([measure(text) for text in batch], columns=names, dtype="int64")

    return measured.asNondeterministic()(text_of(text))


def base_failed(m: Column) -> Column:
    """Fewer than 50 words, or over half of the words in repeated phrases."""
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def rule_values(m: Column) -> dict[str, Column]:
    """What each rule compares with its cutoff; 0 for a text without words."""
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    return {
        "symbols_per_word": share(m.n_symbols, m.n_words),
        "capital_share": share(m.n_capitals, m.word_chars),
        "repeated_line_share": share(m.n_dup_lines, m.n_lines),
        "repeated_phrase_share": share(m.n_repeat_words, m.n_words),
    }


def chance_of_so_few(errors: int, trials: int, rate: float) -> float:
    """P(X <= errors) for X binomial with ``trials`` and ``rate``: the exact lower tail."""
    if errors >= trials:
        return 1.0
    k = np.arange(1, errors + 1, dtype=float)
    steps = np.log((trials - k + 1) / k) + np.log(rate / (1 - rate))
    logs = trials * np.log1p(-rate) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(min(1.0, np.exp(np.logaddexp.reduce(logs))))


def strictest_cutoff(
    cutoffs: Sequence[Cutoff], errors: Sequence[int], trials: int, rate: float, error: float
) -> Cutoff | None:
    """The last cutoff, from the mildest on, whose true rate of false rejections is below ``rate``.

    ``errors`` counts the rejected good documents for each cutoff. The first
    cutoff that fails its test ends the search, which keeps the chance of any
    wrong choice at ``error``. None if not even the mildest passes.
    """
    chosen = None
    for cutoff, wrong in zip(cutoffs, errors, strict=True):
        if wrong >= rate * trials or chance_of_so_few(int(wrong), int(trials), rate) > error:
            break
        chosen = cutoff
    return chosen


def choose_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.02,
    error: float = 0.05,
) -> DataFrame:
    """One row per stratum with labelled good documents: ``stratum`` and a cutoff per rule.

    ``docs`` has doc_id, text and the stratum column; ``labels`` has doc_id
    and quality (1: good). At most ``max_false_rejection`` of a stratum's good
    documents are rejected by all rules together, with confidence 1 -
    ``error`` for all strata at once. The cutoffs are null where too few good
    documents are labelled to show this. Documents with the null stratum form a
    stratum. A doc_id labelled several times is good only if all its labels
    say so. Without labelled good documents the result is empty.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    measured = docs.select("doc_id", F.col(stratum).alias("stratum"), measures(F.col("text")).alias("m"))
    values = measured.where(~base_failed(F.col("m"))).select("doc_id", "stratum", *(
        value.alias(rule) for rule, value in rule_values(F.col("m")).items()
    ))
    counts = settled(
        values.join(good, "doc_id").groupBy("stratum").agg(F.count("*").alias("trials"), F.array(*(
            F.count_if(reduce(or_, (F.col(rule) > cutoff for rule, cutoff in zip(RULES, step, strict=True))))
            for step in STEPS
        )).alias("rejected")),
        "quality-counts",
    )
    # With fewer good documents, not even a step that rejects none of them passes a test.
    fewest = math.log(error) / math.log1p(-max_false_rejection)
    tests = max(1, counts.where(F.col("trials") >= fewest).count())

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            steps = [
                strictest_cutoff(STEPS, wrong, n, max_false_rejection, error / tests) or (None,) * len(RULES)
                for wrong, n in zip(rows["rejected"], rows["trials"], strict=True)
            ]
            cutoffs = pd.DataFrame(steps, rows.index, list(RULES), "float64")
            yield pd.concat([rows["stratum"], cutoffs], axis=1)

    schema = f"stratum {values.schema['stratum'].dataType.simpleString()}, " + ", ".join(f"{r} double" for r in RULES)
    return settled(counts.mapInPandas(chosen, schema), "quality-cutoffs")


def judge(docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``docs`` with the column ``quality``: the text's measures, ``base_failed`` and ``kept``.

    Every row stays. A null or empty text has no words, so it fails the base
    rules. A column named quality is replaced.
    """
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), F.struct(*RULES).alias("_limits"))
    measured = docs.withColumn("quality", measures(F.col("text")))
    joined = measured.join(limits, measured[stratum].eqNullSafe(limits["_stratum"]), "left")
    m = F.col("quality")
    broken = F.lit(False)
    for rule, value in rule_values(m).items():
        broken = broken | F.coalesce(value > F.col(f"_limits.{rule}"), F.lit(False))
    failed = base_failed(m)
    return joined.withColumn(
        "quality", m.withField("base_failed", failed).withField("kept", ~failed & ~broken)
    ).drop("_stratum", "_limits")


def rated_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``judge`` with cutoffs chosen from ``labels``."""
    return judge(docs, choose_cutoffs(docs, labels, stratum), stratum)
