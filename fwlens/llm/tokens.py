"""Token ids of whole texts, by a byte-level BPE file."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import tiktoken

#: How byte-level BPE divides a text before it joins bytes within each part.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
BLANK = r"[^\S\x1c-\x1f]"
#: A long run of blanks up to the last one, at which a new part starts.
LONG_RUN = re.compile(rf"{BLANK}{{1000,}}(?={BLANK}(?!{BLANK}))")


def letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; all other bytes got,
    in order, the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


@cache
def token_bytes(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of ordinary tokens by their bytes, and those of special tokens by their text."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    joined = (merge.replace(" ", "") if isinstance(merge, str) else "".join(merge) for merge in merges)
    if any(vocabulary[token] != 256 + order for order, token in enumerate(joined)):
        raise ValueError("the merges are not in the order of their tokens' ids")
    of = letter_bytes()
    return {bytes(of[c] for c in token): i for token, i in vocabulary.items() if token not in special}, special


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The worker process's encoder for a tokenizer file."""
    ordinary, special = token_bytes(path)
    return tiktoken.Encoding(path, pat_str=PARTS, mergeable_ranks=ordinary, special_tokens=special)


def encode(path: str, texts: Sequence[str], special: bool = True) -> list[bytes]:
    """Each text's token ids as the bytes of little-endian unsigned 32-bit numbers.

    They are those of ``tokenizers``' ``encode`` without added special tokens.
    A special token's name in a text is that token, or plain text without ``special``.
    """
    coder, allowed = encoding(path), "all" if special else set()
    ids = lambda text: coder.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()).astype("<u4").tobytes()
    found = []
    for text in texts:
        try:
            found.append(ids(text))
        except ValueError:  # a run of blanks is too long for the encoder's pattern
            cuts = [0, *(run.end() for run in LONG_RUN.finditer(text)), len(text)]
            found.append(b"".join(ids(text[start:end]) for start, end in pairwise(cuts)))
    return found
