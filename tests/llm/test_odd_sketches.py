"""Near-duplicate groups against a plain comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from fwlens.llm import odd_sketches
from fwlens.llm.odd_sketches import near_duplicate_groups, sketches, suggested_similarity, word_pairs

SCHEMA = "doc_id long, text string, id string, bucket int, map string"


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdeghiklmnoprst", k=rng.randint(2, 7))) for _ in range(words)]


def made_up_texts() -> list[str | None]:
    """Families of edited copies around the limit, chains of small edits, exact copies, and odd texts."""
    rng = random.Random(8)
    texts: list[str | None] = []
    for _ in range(12):
        words = prose(rng, rng.randint(30, 200))
        texts.append(" ".join(words))
        for _ in range(6):
            changed = list(words)
            for place in rng.sample(range(len(words)), rng.randint(1, max(1, len(words) // 12))):
                changed[place] = "changed"
            texts.append("  ".join(changed).title() if rng.random() < 0.5 else "\n".join(changed))
    chain = prose(rng, 60)
    for place in range(0, 60, 5):
        chain[place] = "new"
        texts.append(" ".join(chain))
    return [*texts, texts[0], texts[0], None, "", " \t ", "word", "Word", "word word", "word word word", "x" * 100_000, "Été a", "été a"]


def shingle_set(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(zip(words, words[1:], strict=False)) if len(words) > 1 else frozenset(map(tuple, [words] if words else []))


def plain_groups(texts: list[str | None]) -> list[tuple]:
    sets = list(map(shingle_set, texts))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


@pytest.mark.parametrize("blocks", [(4096, 500_000), (5, 1000)])
def test_groups_equal_plain_version_also_in_blocks(spark, monkeypatch, blocks):
    monkeypatch.setattr(odd_sketches, "MAPS_PER_BLOCK", blocks[0])
    monkeypatch.setattr(odd_sketches, "SHINGLES_PER_BLOCK", blocks[1])
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "x", 1, "y") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == plain_groups(texts)


def test_rows_without_an_id_and_repeated_ids_stay(spark):
    rows = [(None, "a b c"), (None, None), (3, "a b c"), (3, "d e f"), (4, "d e f"), (4, "d e f")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (3, 3, True), (3, 3, True), (4, 3, False), (4, 3, False),
    ]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_maps_tell_high_similarities_apart():
    rng = random.Random(1)
    words = prose(rng, 1200)
    texts = [" ".join(words), " ".join(words[:1100]), " ".join(words[:960]), " ".join(words[:400])]
    _, maps = sketches(*word_pairs([text.encode() for text in texts]))
    found = suggested_similarity(np.bitwise_count(maps ^ maps[0]).sum(axis=1))
    assert found[0] == 1
    assert found[1:3] == pytest.approx([1100 / 1200, 0.8], abs=0.12)
    assert found[3] < odd_sketches.SUGGESTED
