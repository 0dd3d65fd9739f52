"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A store holds two tables, both divided by batch. ``entries`` has what each
batch did to single documents: a row with sign -1 takes back a document's last
known count, one with +1 adds the new count. ``changes`` has the sums of these
rows by source, language and tokenizer. Totals are the sums over all batches,
so nothing is ever counted anew. A batch that is committed again replaces its
own rows and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fwlens.llm.storage import text_of
from fwlens.llm.tokens import encode

GROUP = ["source", "lang", "tokenizer"]
ENTRIES = "doc_id long, source string, lang string, tokenizer string, n_tokens long, sign int, batch long"
CHANGES = "source string, lang string, tokenizer string, n_docs long, n_tokens long, batch long"

COLUMNS = [field.split()[0] for field in ENTRIES.split(", ")[:-1]]


def counted(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """doc_id, source, lang, ``tokenizer`` (the version's name) and n_tokens; a null text has none."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([len(ids) // 4 for ids in encode(tokenizer, batch.to_list())], dtype="int64")

    return docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
        F.lit(version).alias("tokenizer"), count(text_of("text")).alias("n_tokens"),
    )


class TokenTotals:
    """A store of token counts in the folder ``path``, which all executors reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        for name, schema in (("entries", ENTRIES), ("changes", CHANGES)):
            spark.createDataFrame([], schema).write.mode("append").partitionBy("batch").parquet(f"{self.path}/{name}")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _replace(self, name: str, rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}/batch={batch}")

    def commit(self, batch: int, new: DataFrame | None = None, deleted: DataFrame | None = None) -> None:
        """Apply one batch: documents that are new or counted again (as from ``counted``), and ids to delete.

        Batches are numbered in order; only the latest may be committed again,
        after a failure or by mistake, as later ones build on it. A document
        is known by doc_id and tokenizer; rows with a null id are always new
        ones. An id that comes several times in one batch counts as often as
        it comes. Deleting an unknown id does nothing.
        """
        touched = [frame.select("doc_id") for frame in (new, deleted) if frame is not None]
        ids = reduce(DataFrame.union, touched, self.spark.createDataFrame([], "doc_id long")).distinct()
        last = F.max("batch").over(W.partitionBy("doc_id", "tokenizer"))
        known = (
            self._read("entries", ENTRIES).where((F.col("batch") < batch) & F.col("doc_id").isNotNull())
            .join(ids, "doc_id", "left_semi").withColumn("last", last).where("batch = last and sign = 1").select(*COLUMNS)
        )
        rows = self.spark.createDataFrame([], ENTRIES).select(*COLUMNS)
        taken_back = [] if deleted is None else [known.join(deleted.select("doc_id"), "doc_id", "left_semi")]
        if new is not None:
            rows = new.withColumn("sign", F.lit(1)).select(*COLUMNS)
            taken_back.append(known.join(new, ["doc_id", "tokenizer"], "left_semi"))
            if deleted is not None:
                taken_back[0] = taken_back[0].join(new, ["doc_id", "tokenizer"], "left_anti")
        for old in taken_back:
            rows = rows.unionByName(old.withColumn("sign", F.lit(-1)))
        self._replace("entries", rows, batch)
        written = self._read("entries", ENTRIES).where(F.col("batch") == batch)
        self._replace("changes", written.groupBy(GROUP).agg(
            F.sum("sign").cast("long").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")
        ), batch)

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, n_docs and n_tokens of all documents that are there now."""
        sums = self._read("changes", CHANGES).groupBy(GROUP).agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )
        return sums.where((F.col("n_docs") != 0) | (F.col("n_tokens") != 0))
