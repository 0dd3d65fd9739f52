"""Aligning the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE file, B a SentencePiece model. Both cut the
same bytes, so tokens correspond where their byte ranges overlap. The shortest
ranges at whose end both have a cut are groups. Most groups are one token of A
and the token of B with the same bytes. An array over A's vocabulary, computed
once, gives that token of B, so these links are counted in arrays of that
length. Only the other links are exchanged as pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwlens.llm.fingerprints import portions
from fwlens.llm.storage import settled, text_of
from fwlens.llm.tokens import encode, token_bytes
from fwlens.operators.lookup_join import join_lookup

#: Texts are aligned together up to this many bytes; the arrays for them need about 100 times that.
BYTES_AT_ONCE = 1_000_000
ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>"
)


class TokenAligner:
    """Both tokenizers in a worker process, with the bytes of their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self.path_a, self.b = path_a, sentencepiece.SentencePieceProcessor(model_file=path_b)
        ordinary, _ = token_bytes(path_a)
        pieces = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.size_a, self.size_b = max(ordinary.values()) + 1, len(pieces)
        id_b = {data: i for i, data in reversed(list(enumerate(self.bytes_b)))}
        self.length_a, self.same = np.zeros(self.size_a, np.int64), np.full(self.size_a, -1)
        for data, i in ordinary.items():
            self.length_a[i], self.same[i] = len(data), id_b.get(data, -1)
        self.length_b = np.array([len(data) for data in self.bytes_b])
        # Every id of A, then of B, with the marks that follow it within a group and at its end.
        written = [f"{i}{mark}" for marks in ((",", "|"), (",", ";")) for i in range(max(self.size_a, self.size_b)) for mark in marks]
        self.written = np.array(written, object)

    def ids(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of A and B for each text; none if it is empty or the tokens do not spell a space and the text."""
        none = np.zeros(0, np.int64)
        of_a = encode(self.path_a, [f" {text}" for text in texts], special=False)
        for text, a, b in zip(texts, of_a, self.b.encode(texts, num_threads=1), strict=True):
            spelt = b"".join(map(self.bytes_b.__getitem__, b)) == f" {text}".encode()
            yield (np.frombuffer(a, "<u4").astype(np.int64), np.array(b, np.int64)) if text and spelt else (none, none)

    def align(self, texts: list[str]) -> list[tuple]:
        """For each text: tokens of A, of B, groups, links, the groups' digest, and its distinct links with their numbers.

        Links of same-bytes tokens are given by A's id; others by A's id times the size of B's vocabulary plus B's id.
        """
        of_a, of_b = zip(*self.ids(texts), strict=True)
        a, b = np.concatenate(of_a), np.concatenate(of_b)
        n_a, n_b = (np.cumsum([0, *map(len, ids)]) for ids in (of_a, of_b))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        cut_a, cut_b = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
        cut_a[ends_a], cut_b[ends_b] = True, True
        # Between two cuts of either kind lie one token of A and one of B: a link.
        links = np.flatnonzero(cut_a | cut_b)
        last_a, last_b = cut_a[links], cut_b[links]
        link_a, link_b = a[np.cumsum(last_a) - last_a], b[np.cumsum(last_b) - last_b]
        text_ends = np.concatenate([[0], ends_a])[n_a]
        n_links = np.searchsorted(links, text_ends, "right")
        groups = np.flatnonzero(cut_a & cut_b)
        n_groups = np.searchsorted(groups, text_ends, "right")

        in_a, in_b = (np.searchsorted(ends, groups, "right") for ends in (ends_a, ends_b))
        place_a = np.arange(len(a)) + np.repeat(np.concatenate([[0], in_b])[: len(groups)], np.diff(in_a, prepend=0))
        place_b = np.arange(len(b)) + np.repeat(in_a, np.diff(in_b, prepend=0))
        mark = np.zeros(len(a) + len(b), np.int64)
        mark[place_a], mark[place_b] = 2 * a, 2 * (b + max(self.size_a, self.size_b))
        mark[place_a[in_a - 1]] += 1
        mark[place_b[in_b - 1]] += 1
        written = self.written[mark].tolist()

        text_of_link = np.repeat(np.arange(len(texts)), np.diff(n_links))
        same = self.same[link_a] == link_b
        top = self.size_a * self.size_b
        distinct = [
            np.unique(text_of_link[chosen] * top + code[chosen], return_counts=True)
            for chosen, code in ((same, link_a), (~same, link_a * self.size_b + link_b))
        ]
        bounds = [np.searchsorted(keys, np.arange(len(texts) + 1) * top) for keys, _ in distinct]
        found = []
        for i in range(len(texts)):
            start, end = n_a[i] + n_b[i], n_a[i + 1] + n_b[i + 1]
            listed = "".join(written[start:end])[:-1]
            own = [(keys[cut[i] : cut[i + 1]] - i * top, times[cut[i] : cut[i + 1]]) for (keys, times), cut in zip(distinct, bounds, strict=True)]
            found.append((
                n_a[i + 1] - n_a[i], n_b[i + 1] - n_b[i], n_groups[i + 1] - n_groups[i], n_links[i + 1] - n_links[i],
                hashlib.sha256(listed.encode()).hexdigest() if listed else "", *own[0], *own[1],
            ))
        return found


@cache
def aligner(path_a: str, path_b: str) -> TokenAligner:
    """The worker process's aligner for two tokenizer files."""
    return TokenAligner(path_a, path_b)


def aligned_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Every document's alignment by itself; ``row`` numbers the rows of ``docs`` (doc_id, text)."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = zip(*(field.split() for field in ALIGNED.split(", ")), strict=True)
        kind = {
            "long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()),
        }
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for some in portions(texts, BYTES_AT_ONCE):
                if texts[some]:
                    found = zip(*aligner(path_a, path_b).align(texts[some]), strict=True)
                    rows = np.arange(row, row + len(texts[some]))
                    row += len(rows)
                    columns = [rows, ids[some.start : some.stop], *found]
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind[k]) for c, k in zip(columns, kinds, strict=True)], list(names))

    return docs.select(F.col("doc_id").cast("long"), text_of("text").alias("text")).mapInArrow(align, ALIGNED)


def by_token(counts: DataFrame, size: int) -> np.ndarray:
    """``n`` of each token of A as an array; ``counts`` has one row a token, so no more than the vocabulary."""
    table = counts.select("a", "n").toArrow()
    values = np.zeros(size, np.int64)
    values[table.column("a").to_numpy()] = table.column("n").to_numpy()
    return values


def linked_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of both tokenizers correspond in each document, and how usual that is in all documents.

    One row per row of ``docs`` (doc_id, text): tokens (``n_a``, ``n_b``),
    ``n_groups``, ``n_links``, ``groups_sha256`` (of the groups' ids, as
    ``a1,a2|b1;a3|b2``), ``n_best`` and ``count_sum``. A pair's count is the
    number of documents with such a link. ``count_sum`` adds it up over the
    document's links, and ``n_best`` counts links that no other partner of the
    same token of A exceeds. A null or empty text, or one that B does not
    reproduce, has zeros and the digest ''. Rows with equal doc_ids count as
    several documents. Other columns are not returned.
    """
    size_a, size_b = (len(v) for v in vocabulary_lengths(path_a, path_b))
    texts = settled(aligned_texts(docs, path_a, path_b), "aligned-texts")

    def count_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size_a, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size_a)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["a", "n"])

    same = by_token(
        texts.select("same").mapInArrow(count_same, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")), size_a
    )
    pairs = texts.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.pair_times").alias("times")
    )
    totals = settled(pairs.groupBy("pair").agg(F.count("*").alias("n")), "pair-counts").withColumn(
        "a", F.floor(F.col("pair") / size_b)
    )
    best = np.maximum(same, by_token(totals.groupBy("a").agg(F.max("n").alias("n")), size_a))

    # One row for each token of A at most, so its size is bounded.
    highest = docs.sparkSession.createDataFrame(pa.table({"a": np.arange(size_a), "highest": best}))
    rated = totals.join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("int").alias("is_best"))
    irregular = join_lookup(pairs, rated, "pair", spread="row").groupBy("row").agg(
        F.sum(F.col("times") * F.col("is_best")).alias("best"), F.sum(F.col("times") * F.col("n")).alias("total")
    )

    def rate_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = batch.column("same"), batch.column("same_times").flatten().to_numpy().astype(np.int64)
            ends = np.cumsum([0, *ids.value_lengths().to_pylist()])
            ids = ids.flatten().to_numpy()
            for name, value in (("n_best", times * (same[ids] == best[ids])), ("count_sum", times * same[ids])):
                batch = batch.append_column(name, pa.array(np.diff(np.concatenate([[0], np.cumsum(value)])[ends])))
            yield batch.drop_columns(["same", "same_times"])

    columns = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    regular = texts.select(*columns, "same", "same_times").mapInArrow(
        rate_same, ALIGNED.split(", same ")[0] + ", n_best long, count_sum long"
    )
    added = lambda column, more: (F.col(column) + F.coalesce(F.col(more), F.lit(0))).alias(column)
    return regular.join(irregular, "row", "left").select(*columns[1:], added("n_best", "best"), added("count_sum", "total"))


def vocabulary_lengths(path_a: str, path_b: str) -> tuple[np.ndarray, np.ndarray]:
    """The byte lengths of all tokens of A and of B."""
    both = aligner(path_a, path_b)
    return both.length_a, both.length_b
