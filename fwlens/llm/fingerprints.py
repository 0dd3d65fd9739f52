"""64-bit fingerprints of byte strings, for all windows or words of many texts at once.

A string b_0 .. b_n has the fingerprint sum(code(b_k) * BASE**k) modulo 2**64,
mixed at the end. With running sums, any substring's fingerprint is one
subtraction and one product, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(2024).integers(1, 2**64, 256, np.uint64)
SHINGLE = 5
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))

_powers = np.ones((2, 1), np.uint64)


def powers(size: int) -> np.ndarray:
    """BASE**k, and its inverse, for every k below ``size`` at least."""
    global _powers
    if _powers.shape[1] < size:
        factors = np.ones((2, 1 << (size - 1).bit_length()), np.uint64)
        factors[0, 1:], factors[1, 1:] = BASE, pow(BASE, -1, 2**64)
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a number over the whole number, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * powers(len(data) + 1)[0, : len(data)], out=sums[1:])
    return sums


def of_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of data[start:end] for the running sums of data."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1, starts])


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, and where each starts (with the end as last)."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(text) for text in texts], out=bounds[1:])
    return np.frombuffer(b"".join(texts), np.uint8), bounds


def portions(texts: list[str] | list[bytes], most: int) -> Iterator[slice]:
    """Runs of texts with about ``most`` characters (or bytes) together, or a single longer one."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    yield slice(start, len(texts))


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every five successive words of each text, and each text's bounds among them.

    A text of one to four words has a single shingle of all its words; one
    without words has none.
    """
    data, bounds = joined(texts)
    space = np.concatenate([[True], WHITE_SPACE[data], [True]])
    word = ~space
    begins, ends = np.flatnonzero(word[1:] & space[:-1]), np.flatnonzero(word[:-1] & space[1:])
    # A word that touches the next text's first word ends where its text ends.
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    cuts = np.unique(inner[word[inner] & word[inner + 1]]) if len(inner) else inner
    begins, ends = np.sort(np.concatenate([begins, cuts])), np.sort(np.concatenate([ends, cuts]))
    words = of_spans(running_sums(data), begins, ends)
    first = np.searchsorted(begins, bounds)
    counts = np.diff(first)
    made = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    out = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(made, out=out[1:])
    starts = np.arange(out[-1]) - np.repeat(out[:-1] - first[:-1], made)
    left = np.repeat(np.minimum(counts, SHINGLE), made)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    total = np.zeros(len(starts), np.uint64)
    for step in range(SHINGLE):
        total = total * np.uint64(BASE) + np.where(step < left, padded[starts + step], np.uint64(0))
    return mixed(total), out
