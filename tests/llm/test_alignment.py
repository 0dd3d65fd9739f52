"""Token alignment against a plain version that compares every token of one tokenizer with every one of the other."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fwlens.llm.alignment import linked_tokens
from fwlens.llm.tokens import letter_bytes

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, row string, n_a int"


def spans(ids: list[int], data: list[bytes]) -> list[tuple[int, int, int]]:
    """Each token's start, end and id."""
    found, at = [], 0
    for i, part in zip(ids, data, strict=True):
        found.append((at, at + len(part), i))
        at += len(part)
    return found


def plain_links(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    of = letter_bytes()
    made, held = [], Counter()
    for text in texts:
        ids_a, ids_b = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
        in_a = spans(ids_a, [bytes(of[c] for c in a.id_to_token(i)) for i in ids_a])
        pieces = [b.id_to_piece(i) for i in ids_b]
        data_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in zip(ids_b, pieces, strict=True)]
        in_b = spans(ids_b, data_b)
        if not text or b"".join(data_b) != f" {text}".encode():
            in_a = in_b = []
        links = [(x, y) for s, e, x in in_a for t, f, y in in_b if max(s, t) < min(e, f)]
        cuts = sorted({e for _, e, _ in in_a} & {e for _, e, _ in in_b})
        inside = lambda tokens, start, end: ",".join(str(i) for s, e, i in tokens if start <= s and e <= end)
        groups = [f"{inside(in_a, s, e)}|{inside(in_b, s, e)}" for s, e in zip([0, *cuts], cuts, strict=False)]
        held.update(set(links))
        made.append((len(in_a), len(in_b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = {x: max(n for (y, _), n in held.items() if y == x) for x, _ in held}
    return [
        (i, n_a, n_b, groups, len(links), digest, sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links))
        for i, (n_a, n_b, groups, links, digest) in enumerate(made)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    letters = [*"aabcdeegst    \n\t.,'", "\u00e9", "\u6f22", "the ", "ing ", "\U0001f600"]
    made = ["".join(rng.choices(letters, k=rng.randint(1, 120))) for _ in range(40)]
    odd = [None, "", " ", "\u2581", "a\u2581b", "<|endoftext|> <s>", "\x00", "<0x41>", "aaaaaaa" * 5, " the end", " the end"]
    return made + odd


def test_links_equal_plain_version(spark, texts):
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    found = linked_tokens(docs, *FILES).collect()
    assert sorted(map(tuple, found)) == plain_links(texts)


def test_no_documents_have_no_links(spark):
    assert linked_tokens(spark.createDataFrame([], SCHEMA), *FILES).count() == 0


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(None, "one text"), (1, "one text"), (1, "one text")], "doc_id long, text string")
    found = linked_tokens(docs, *FILES).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 1]
    assert {r.count_sum for r in found} == {3 * found[0].n_links}
