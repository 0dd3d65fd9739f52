"""Joining with a lookup table where few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from fwlens.operators.lookup_join import frequent_keys, join_lookup


def skewed(spark):
    """3,000 rows: a third of key a, a third without key, and the rest nearly distinct."""
    key = F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, F.concat(F.lit("k"), (F.col("id") % 997).cast("string")))
    return spark.range(3000).select("id", key.alias("source"))


def test_every_row_is_joined_once(spark):
    rows = skewed(spark)
    lookup = spark.createDataFrame([("a", 1), ("k1", 2), ("unused", 3)], "source string, value int")
    joined = join_lookup(rows, lookup, "source", spread="id")
    expected = rows.join(lookup, "source", "left")
    assert joined.columns == ["source", "id", "value"]
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, expected.select(joined.columns).collect()), key=repr)


def test_only_frequent_keys_are_spread(spark):
    assert frequent_keys(skewed(spark).where("source = 'a' or id % 100 < 2"), "source")[0] == "a"
    assert frequent_keys(skewed(spark).limit(0), "source") == []


def test_no_task_gets_all_rows_of_a_frequent_key(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lookup = spark.createDataFrame([("a", 1)], "source string, value int")
        joined = join_lookup(skewed(spark), lookup, "source", spread="id")
        largest = joined.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert largest < 1000
