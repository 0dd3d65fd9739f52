"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fwlens.llm import mixing, near_duplicates, packing, quality, secrets
from fwlens.llm.queries import WEIGHTS, reviewed_domains, tokenizer_file
from fwlens.llm.storage import read_table, settled


def renamed(docs: DataFrame, before: str, after: str, names: tuple[str, ...]) -> DataFrame:
    """``docs`` with those of the columns ``names`` that it has renamed from one prefix to another."""
    return docs.withColumnsRenamed({before + name: after + name for name in names if before + name in docs.columns})


def good_enough(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    A document without words, or with a null text, does not. Repeated rows are
    judged alike. All columns stay as they are.
    """
    own = renamed(docs, "", "_own_", ("quality",))
    rated = quality.rated_documents(own, read_table(spark, tables_dir, "labels"))
    return renamed(rated.where("quality.kept").drop("quality"), "_own_", "", ("quality",)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates, of repeated rows too; documents without words all stay."""
    return near_duplicates.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens in their texts replaced by a mark; null texts stay null."""
    return secrets.redacted(docs)


def well_mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that toxic texts make up a small, fixed share of all tokens and good ones stay.

    Documents with a null or empty text have no tokens and are drawn like
    others. Equal rows are drawn alike. All columns stay as they are.
    """
    weights = {domain: weight for domain, weight in WEIGHTS.items() if domain != "poor"}  # the quality rules' task
    labelled = reviewed_domains(read_table(spark, tables_dir, "labels")).where("domain != 'poor'")
    own = renamed(docs, "", "_own_", ("n_tokens", "part", "rate"))
    drawn = mixing.drawn(mixing.mixed_documents(own, labelled, weights, keep_whole="good"), always="good")
    return renamed(drawn, "_own_", "", ("n_tokens", "part", "rate")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids, placed in sequences of 2048 tokens."""
    return packing.packed(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality rules", good_enough),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mixing", well_mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
