"""Corpus jobs as functions of ``(spark, tables_dir)``, each over a whole table.

``tables_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding) as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fwlens.llm import (
    alignment, mixing, near_duplicates, odd_sketches, packing, quality, repeats, secrets, sharding, token_counts, top_k,
    toxicity,
)
from fwlens.llm.storage import read_table, text_of
from fwlens.session import work_dir

#: Target shares of all tokens, by what reviewers say of a text.
WEIGHTS = {"good": 0.93, "poor": 0.02, "toxic": 0.05}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file (byte-level BPE if not named) in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the measures behind each verdict."""
    rated = quality.rated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return rated.select("doc_id", *(F.col(f"quality.{name}") for name in names))


def reviewed_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain of each reviewed document: toxic, poor or good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain")).dropna()


def mixture_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that poor and toxic text make up a small, fixed share of all tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labelled = reviewed_domains(read_table(spark, tables_dir, "labels"))
    return mixing.mixed_documents(docs, labelled, WEIGHTS, keep_whole="good").select(
        "doc_id", "n_tokens", *(F.col("part")[domain].alias(f"{domain}_part") for domain in WEIGHTS), "rate"
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.packed(read_table(spark, tables_dir, "documents"), tokenizer_file())


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of passwords, keys and tokens in each document, with counts by kind."""
    found = secrets.find_in_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("secrets", lambda s: s.kind != "literal")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def listed(spans: Column) -> Column:
    """kind:start:end of each finding, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def shard_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a random order over 8 shards whose row counts differ by one at most."""
    dealt = sharding.shuffled_into_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return dealt.select(
        "doc_id", (F.octet_length(text_of("text")) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text_of("text"), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that also occur elsewhere."""
    cut = repeats.without_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates, and how many documents it is directly alike."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "n_links")


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, after loading all documents into a new store."""
    store = token_counts.TokenTotals(spark, work_dir(spark, "token-totals"))
    store.commit(0, token_counts.counted(read_table(spark, tables_dir, "documents"), tokenizer_file(), "byte_bpe_50k"))
    return store.totals()


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, from a classifier that never sees a fifth of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.learn(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return toxicity.with_scores(docs, *model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def best_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    whole = vectors.select("vec_id", top_k.whole_numbers(F.col("embedding")).alias("vector"))
    return top_k.best_inner_products(whole, F.col("vec_id") % 20 == 0)


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model correspond in each document."""
    docs = read_table(spark, tables_dir, "documents")
    return alignment.linked_tokens(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest doc_id that each document is connected with by similar pairs of words."""
    return odd_sketches.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
