"""Removing every passage that occurs more than once anywhere in the corpus.

Which 200-byte strings start at two places? Sorting all suffixes would tell,
but a corpus has as many suffixes as bytes. A difference cover thins them out:
of every 133 successive positions only 12 are sampled, chosen so that for any
two positions some common shift leads to sampled ones. Two equal 200-byte
strings therefore always hold two equal 68-byte strings at sampled positions.

1. The strings at sampled positions get names (fingerprints); equal names next
   to each other in sorted order show which recur.
2. Only positions within reach of a recurring name are left. Their whole
   200-byte strings get names in turn, and equal neighbours are the repeats.

The first names only narrow down the places, so cheap fingerprints do. The second
ones decide what is removed. They are hashed with a random key of each run, as
different strings with equal fingerprints can be made up on purpose.

No deeper recursion is needed, as matches count from a fixed length on. Texts
are handled in chunks of a few megabytes. Names travel to buckets by value,
packed into one row for each chunk and bucket, and the recurring ones travel
back.
"""

from __future__ import annotations

import secrets

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwlens.llm.fingerprints import joined, mixed, of_spans, running_sums
from fwlens.llm.storage import text_of

#: Every number modulo PERIOD is a difference of two of these.
COVER, PERIOD = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121), 133
CHUNK_BYTES = 4_000_000
NAMES_PER_BUCKET = 1_000_000
#: Places that are named at once, few enough for the processor's cache.
NAMED_AT_ONCE = 1 << 15


def difference_cover(values: tuple[int, ...], period: int) -> bool:
    return {(a - b) % period for a in values for b in values} == set(range(period))


def with_room(bounds: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Those of the sorted ``places`` from which ``length`` bytes fit into the same text."""
    ends = bounds[np.searchsorted(bounds, places, side="right")] if len(places) else places
    return places[places + length <= ends]


def sampled(size: int) -> np.ndarray:
    places = (np.arange(0, size, PERIOD)[:, None] + np.array(COVER)).ravel()
    return places[places < size]


def among(names: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which names are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(names), bool)
    rough = np.zeros(1 << 20, bool)
    rough[known >> np.uint64(44)] = True
    hit = rough[names >> np.uint64(44)]
    some = names[hit]
    hit[hit] = known[np.minimum(np.searchsorted(known, some), len(known) - 1)] == some
    return hit


def written(names: np.ndarray) -> bytes:
    """Sorted names as bytes that compress well: their differences, all first bytes first, then all second ones."""
    return np.diff(names, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def read(data: bytes) -> np.ndarray:
    """The names behind ``written``."""
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def keyed_names(data: np.ndarray, length: int, key: int) -> np.ndarray:
    """The name of the ``length`` bytes (8 or more) from each place on, as far as there is room.

    Eight bytes are their own name. Two neighbouring strings' names make the
    name of both together, and so on; the last two may overlap.
    """
    size = max(len(data) - length + 1, 0)
    found, secret = np.empty(size, np.uint64), np.uint64(key)
    for start in range(0, size, NAMED_AT_ONCE):
        names = data[start : start + NAMED_AT_ONCE + length - 1].astype(np.uint64)
        for width in (1, 2, 4):
            names = names[:-width] | names[width:] << np.uint64(8 * width)
        width = 8
        while width < length:
            step = min(width, length - width)
            names = mixed(mixed(names[:-step] ^ secret) + names[step:])
            width += step
        found[start : start + NAMED_AT_ONCE] = names
    return found


class Chunk:
    """The texts of one chunk, side by side."""

    def __init__(self, texts: list[bytes], length: int, key: int):
        self.data, self.bounds = joined(texts)
        self.length, self.key = length, key

    def short_names(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled places, and the names of the strings that start there."""
        short = self.length - PERIOD + 1
        places = with_room(self.bounds, sampled(len(self.data)), short)
        return places, of_spans(running_sums(self.data), places, places + short)

    def near(self, places: np.ndarray) -> np.ndarray:
        """All places whose full-length string holds the short one at one of ``places``."""
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, np.maximum(places - PERIOD + 1, 0), 1)
        np.add.at(change, places + 1, -1)
        return with_room(self.bounds, np.flatnonzero(np.cumsum(change[:-1])), self.length)

    def names(self, places: np.ndarray) -> np.ndarray:
        return keyed_names(self.data, self.length, self.key)[places] if len(places) else np.zeros(0, np.uint64)

    def covered(self, places: np.ndarray) -> np.ndarray:
        """True for each byte that a full-length string at one of ``places`` covers."""
        change = np.zeros(len(self.data) + 1, np.int32)
        change[places] += 1
        change[places + self.length] -= 1
        return np.cumsum(change[:-1]) > 0


def sent(chunk: int, names: np.ndarray, buckets: int) -> pa.Table:
    """A chunk's distinct names, one row for each bucket; a name that the chunk has twice is sent twice."""
    names, counts = np.unique(names, return_counts=True)
    names = np.repeat(names, np.minimum(counts, 2))
    bucket = ((names >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)  # rises with the name
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    return pa.table({
        "bucket": pa.array(full, pa.int64()),
        "chunk": pa.array(np.full(len(full), chunk), pa.int64()),
        "names": pa.array([written(names[cuts[b] : cuts[b + 1]]) for b in full], pa.binary()),
    })


def recurring(rows: pa.Table) -> pa.Table:
    """For each chunk of a bucket, those of its names that occur at two places or more."""
    lists = [read(names) for names in rows.column("names").to_pylist()]
    names = np.sort(np.concatenate(lists))
    twice = np.unique(names[1:][names[1:] == names[:-1]])
    found = [written(np.unique(own[among(own, twice)])) for own in lists]
    back = pa.table({"chunk": rows.column("chunk"), "names": pa.array(found, pa.binary())})
    return back.filter(pa.array([bool(f) for f in found], pa.bool_()))


def known_names(rows: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *map(read, rows.column("names").to_pylist())]))


def texts_of(rows: pa.Table) -> list[bytes]:
    return rows.column("data").to_pylist()


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each document's bytes without those in a ``length``-byte string that also starts elsewhere.

    Returns doc_id, n_bytes, ``removed`` (array of start and end in bytes) and
    ``kept`` (binary: what is left, joined; a cut may split a character).
    Strings are judged on the whole input, also within one document, and never
    run across documents. A null text is an empty one. Rows are told apart by
    their place, so doc_id may be null or repeated; a repeated row repeats its
    text. ``length`` must be above 133.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be above {PERIOD}")
    data, secret = F.encode(text_of("text"), "UTF-8"), secrets.randbits(64)
    total = docs.agg(F.sum(F.octet_length(text_of("text")))).first()[0] or 0
    chunks = total // CHUNK_BYTES + 1
    buckets = total * len(COVER) // PERIOD // NAMES_PER_BUCKET + 1
    pieces = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"), "doc_id", data.alias("data")
    ).groupBy("chunk")

    def short_names(key: tuple, rows: pa.Table) -> pa.Table:
        return sent(key[0].as_py(), Chunk(texts_of(rows), length, secret).short_names()[1], buckets)

    def full_names(key: tuple, rows: pa.Table, back: pa.Table) -> pa.Table:
        chunk = Chunk(texts_of(rows), length, secret)
        places, names = chunk.short_names()
        return sent(key[0].as_py(), chunk.names(chunk.near(places[among(names, known_names(back))])), buckets)

    def cut(rows: pa.Table, back: pa.Table) -> pa.Table:
        texts = texts_of(rows)
        chunk = Chunk(texts, length, secret)
        places = with_room(chunk.bounds, np.arange(len(chunk.data)), length)
        gone = chunk.covered(places[among(chunk.names(places), known_names(back))])
        removed, kept = [], []
        for text, start, end in zip(texts, chunk.bounds[:-1], chunk.bounds[1:], strict=True):
            mask = gone[start:end]
            edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist() if mask.any() else []
            removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            kept.append(chunk.data[start:end][~mask].tobytes() if edges else text)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({
            "doc_id": rows.column("doc_id"), "n_bytes": pa.array(np.diff(chunk.bounds), pa.int64()),
            "removed": pa.array(removed, span), "kept": pa.array(kept, pa.binary()),
        })

    names = "bucket long, chunk long, names binary"
    back = "chunk long, names binary"
    short = pieces.applyInArrow(short_names, names).groupBy("bucket").applyInArrow(recurring, back)
    full = pieces.cogroup(short.groupBy("chunk")).applyInArrow(full_names, names)
    repeats = full.groupBy("bucket").applyInArrow(recurring, back)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return pieces.cogroup(repeats.groupBy("chunk")).applyInArrow(
        cut, f"doc_id {kind}, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
