"""Joining many rows with a lookup table although a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one in so many rows, so there are fewer frequent keys than this.
FREQUENT = 1000
#: Over how many join keys a frequent key's rows are spread.
PARTS = 256


def frequent_keys(rows: DataFrame, key: str) -> list:
    """The keys that hold more than one in ``FREQUENT`` of all rows; fewer than ``FREQUENT`` of them."""
    counts = rows.groupBy(key).agg(F.count("*").alias("n")).persist()
    try:
        total = counts.agg(F.sum("n")).first()[0] or 0
        return [row[key] for row in counts.where(F.col(key).isNotNull() & (F.col("n") * FREQUENT > total)).collect()]
    finally:
        counts.unpersist()


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread: str, frequent: list | None = None, how: str = "left"
) -> DataFrame:
    """All ``rows`` with the columns of ``lookup``, null where it lacks the key (or without these rows, if ``how`` is inner).

    ``lookup`` has each ``key`` once. The rows of a frequent key, and those
    without a key, are spread over many tasks by ``spread``, a column that
    differs among them; the key's row in ``lookup`` is repeated for each part.
    ``frequent`` gives these keys if they are known. Columns of both tables
    apart from the key must differ in name.
    """
    frequent = frequent_keys(rows, key) if frequent is None else frequent
    part = F.pmod(F.xxhash64(spread), F.lit(PARTS)).cast("int")
    is_frequent = F.col(key).isin(frequent) if frequent else F.lit(False)
    spread_rows = rows.withColumn("_part", F.when(F.col(key).isNull() | is_frequent, part).otherwise(0))
    parts = F.when(is_frequent, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return spread_rows.join(lookup.withColumn("_part", F.explode(parts)), [key, "_part"], how).drop("_part")
