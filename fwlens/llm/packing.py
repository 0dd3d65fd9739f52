"""Packing documents into training sequences with the least possible slack.

Documents are cut into whole windows; what remains of each is shorter than a
window. To fill a window, the longest remainder goes first, and a subset-sum
search over bit sets finds the remainders that bring the window closest to its
capacity. The search works on how many remainders of each length there are, so
one result fills as many windows as those counts allow.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwlens.llm.storage import text_of
from fwlens.llm.tokens import encode

END_OF_TEXT = (1).to_bytes(4, "little")
TEXTS_AT_ONCE = 500
#: Remainders that are gathered before windows are filled, and those held back for later choice.
POOL, HELD_BACK = 50_000, 5_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def best_filling(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths, with how many of each, that fill a window closest to ``capacity``.

    ``counts[n]`` is how many pieces of length n there are. The longest piece
    is always used, so that long ones don't pile up at the end.
    """
    longest = int(np.flatnonzero(counts)[-1])
    room = capacity - longest
    chosen = {longest: 1}
    reachable, steps = 1, []  # bit n of reachable: some of the pieces seen so far add up to n
    for length in map(int, np.flatnonzero(counts[: room + 1])[::-1]):
        left, copies = min(int(counts[length]) - (length == longest), room // length), 1
        while left > 0 and not reachable >> room & 1:
            copies = min(copies, left)
            steps.append((length, copies, reachable))
            reachable |= (reachable << length * copies) & ((2 << room) - 1)
            left, copies = left - copies, 2 * copies
    total = reachable.bit_length() - 1
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def fillings(counts: np.ndarray, capacity: int, keep: int = 0) -> Iterator[tuple[dict[int, int], int]]:
    """Fillings, each with the number of windows it is used for, until at most ``keep`` pieces are left."""
    counts = counts.copy()
    left = int(counts.sum())
    while left > keep:
        chosen = best_filling(counts, capacity)
        times = min(int(counts[length]) // n for length, n in chosen.items())
        for length, n in chosen.items():
            counts[length] -= n * times
            left -= n * times
        yield chosen, times


def packed(docs: DataFrame, tokenizer: str, window: int = 2048, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in which sequence.

    A document's tokens are those of its text (null: none) and an end token.
    Every partition fills sequences of its own, so nothing is exchanged and a
    repeated task gives the same rows again. ``ids_crc32`` is the checksum of
    the piece's ids as unsigned 32-bit numbers; ``with_ids`` adds the ids
    themselves in that form as the column ``ids``. ``tokenizer`` is the path
    of a byte-level BPE file that all workers reach. Other columns are not
    returned; repeated rows are packed like any other.
    """
    schema = PIECES + (", ids binary" if with_ids else "")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        pool: dict[int, list[tuple]] = defaultdict(list)
        waiting = 0
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)
            rows.clear()
            return batch

        def fill(keep: int) -> None:
            nonlocal sequence, waiting
            counts = np.zeros(window + 1, np.int64)
            for length, pieces in pool.items():
                counts[length] = len(pieces)
            for chosen, times in fillings(counts, window, keep):
                for _ in range(times):
                    offset = 0
                    for length, n in chosen.items():
                        for _ in range(n):
                            piece, ids = pool[length].pop()
                            rows.append((*piece, sequence, offset, *ids))
                            offset += length
                            waiting -= 1
                    sequence += 1

        names = [field.split()[0] for field in schema.split(", ")]
        kinds = [pa.int64()] * 7 + [pa.binary()] * with_ids
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids_of = encode(tokenizer, some.column(1).to_pylist())
                for doc_id, ids in zip(some.column(0).to_pylist(), ids_of, strict=True):
                    ids += END_OF_TEXT
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        data = ids[4 * start : 4 * (start + window)]
                        length = len(data) // 4
                        piece = (doc_id, start, length, zlib.crc32(data), total)
                        if length == window:
                            rows.append((*piece, sequence, 0, *[data] * with_ids))
                            sequence += 1
                        else:
                            pool[length].append((piece, [data] * with_ids))
                            waiting += 1
                if waiting > POOL:
                    fill(HELD_BACK)
                if rows:
                    yield flush()
        fill(0)
        if rows:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), text_of("text").alias("text")).mapInArrow(pack, schema)
