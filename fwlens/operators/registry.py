"""Resolve source addresses to country labels from recorded registry answers.

The registry holds one answer per network (``a.b.c.d/len``), and networks
nest. A source takes the answer of the most specific network containing it.
Spark has no interval join, and a range condition would plan as a nested
loop. So the nested networks are first cut into ranges that do not overlap,
each with the answer that holds there. Addresses and ranges then meet in one
sorted pass over each /16 block: every address takes the last range that
starts at or before it. There are far fewer networks than addresses, and an
address is one row however deep the networks nest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from fwlens.functions.labels import UNKNOWN, clean_code, error_label, needs_lookup
from fwlens.functions.text import strip_ws

#: Addresses in a /16 network, the blocks in which addresses and networks are compared.
BLOCK = 65536


def validate_country_codes(country_codes: DataFrame) -> DataFrame:
    """Code list rows that are malformed, repeated or nameless, with the first problem."""
    code = F.upper(strip_ws(F.col("alpha2")))
    same_code = Window.partitionBy(code)
    problem = (
        F.when(~F.coalesce(code.rlike(r"^[A-Z]{2}\z"), F.lit(False)), "bad_code")
        .when(F.count("*").over(same_code) > 1, "duplicate_code")
        .when(F.col("name").isNull() | (strip_ws(F.col("name")) == ""), "no_name")
    )
    return country_codes.select("alpha2", "name", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def clean_country_codes(country_codes: DataFrame) -> DataFrame:
    """Valid, unique codes with names: ``code, name``.

    Codes are exactly two letters A-Z and unique, so this table can never
    exceed 26 x 26 = 676 rows; that bound is what makes broadcasting it safe.
    """
    problems = validate_country_codes(country_codes).select("alpha2")
    return country_codes.join(problems, "alpha2", "left_anti").select(
        F.upper(strip_ws(F.col("alpha2"))).alias("code"), "name"
    )


def error_labels(registry: DataFrame) -> DataFrame:
    """The short country label of each failed registry answer."""
    return registry.where(F.col("error").isNotNull()).select(
        "cidr", error_label(F.col("error")).alias("label")
    )


def code_to_name(registry: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Each registry answer's code, the code's country name, and the label to store."""
    with_code = registry.select("cidr", clean_code(F.col("asn_country_code")).alias("code")).where(
        F.col("code").isNotNull()
    )
    names = F.broadcast(clean_country_codes(country_codes))
    return with_code.join(names, "code", "left").select(
        "cidr", "code", "name", F.coalesce(F.col("name"), F.col("code")).alias("label")
    )


def country_label(match: DataFrame, country_codes: DataFrame) -> DataFrame:
    """The label a registry match stores as country: error label, ``unknown`` or name/code."""
    names = F.broadcast(clean_country_codes(country_codes))
    coded = match.withColumn("code", clean_code(F.col("asn_country_code")))
    label = (
        F.when(F.col("matched") & F.col("error").isNotNull(), error_label(F.col("error")))
        .when(~F.col("matched") | F.col("code").isNull(), F.lit(UNKNOWN))
        .otherwise(F.coalesce(F.col("name"), F.col("code")))
    )
    return coded.join(names, "code", "left").select("source", label.alias("country"))
