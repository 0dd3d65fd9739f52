"""The source table: one row per source address with its country label or status.

Packets are many and sources are few, and one scanner address can account
for a large share of all packets. Every operator here therefore reduces the
packets to distinct sources (or per-source counts) with a partial
aggregation *before* joining the lookup table, so the hot address becomes a
single row per map task instead of a skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwlens.functions.ipv4 import is_valid_ipv4
from fwlens.functions.labels import UNKNOWN, needs_lookup
from fwlens.operators.lookup_join import join_lookup


def distinct_sources(packets: DataFrame) -> DataFrame:
    """Distinct packet sources, compared as exact strings."""
    return packets.select("source").distinct()


def new_sources(packets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct packet sources with no row in the lookup table."""
    return distinct_sources(packets).join(lookup.select("source"), "source", "left_anti")


def new_rows(packets: DataFrame, lookup: DataFrame) -> DataFrame:
    """A lookup row without a country for each new source."""
    return new_sources(packets, lookup).select("source", F.lit(None).cast("string").alias("country"))


def register_sources(lookup: DataFrame, packets: DataFrame) -> DataFrame:
    """Every lookup row unchanged plus a NULL-country row for each new source.

    Running it again on its own output adds nothing.
    """
    return lookup.select("source", "country").unionByName(new_rows(packets, lookup))


def pending_lookups(lookup: DataFrame) -> DataFrame:
    """Rows never looked up, or whose last lookup failed with a retryable HTTP error."""
    return lookup.where(needs_lookup(F.col("country"))).select("source", "country")


def pending_count(registered: DataFrame) -> DataFrame:
    """One row: lookup rows without a country, earlier backlog included."""
    return registered.agg(F.count_if(F.col("country").isNull()).alias("pending"))


def run_summary(packets: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row: packets, distinct sources among them, and sources without a country once all are registered.

    Packets and lookup rows meet in one aggregation per source, so each
    input is read once and no join is needed.
    """
    none = F.lit(0).cast("long")
    per_source = packets.groupBy("source").agg(F.count("*").alias("packets"))
    rows = per_source.select("source", "packets", none.alias("known"), none.alias("open")).unionByName(
        lookup.select(
            "source", none.alias("packets"), F.lit(1).cast("long").alias("known"),
            F.col("country").isNull().cast("long").alias("open"),
        )
    )
    totals = rows.groupBy("source").agg(*[F.sum(c).alias(c) for c in ("packets", "known", "open")])
    pending = F.when(F.col("known") == 0, F.lit(1)).otherwise(F.col("open"))
    return totals.agg(
        F.coalesce(F.sum("packets"), none).alias("entries"),
        F.count_if(F.col("packets") > 0).alias("unique_sources"),
        F.coalesce(F.sum(pending), none).alias("pending"),
    )


def batch_run_summary(packets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per export: packets, distinct sources, and sources the lookup table did not know."""
    per_source = packets.groupBy("batch_id", "source").agg(F.count("*").alias("packets"))
    known = lookup.select("source", F.lit(True).alias("known"))
    return (
        per_source.join(known, "source", "left")
        .groupBy("batch_id")
        .agg(
            F.sum("packets").cast("long").alias("entries"),
            F.count("*").alias("unique_sources"),
            F.count_if(F.col("known").isNull()).alias("new_sources"),
        )
    )


def with_country(packets: DataFrame, lookup: DataFrame, spread: str) -> DataFrame:
    """Each packet with the country of its source's lookup row (NULL when absent).

    Sources with many packets are found by counting, and their packets are
    spread over many tasks by ``spread``, a column that differs among them.
    ``packets`` are read twice, so they should be stored ones.
    """
    return join_lookup(packets, lookup.select("source", "country"), "source", spread)


def source_countries(packets: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Packets per ``(*keys, source)`` with the source's country label."""
    per_source = packets.groupBy(*keys, "source").agg(F.count("*").alias("packets"))
    return per_source.join(lookup.select("source", "country"), "source", "left")


def lookup_status_counts(lookup: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Lookup rows per status that their country label encodes.

    Rows are counted per label first, so the join with the country names
    sees one row per distinct label, however many sources share one.
    """
    names = country_codes.select(F.col("name").alias("country"), F.lit(True).alias("is_name")).distinct()
    per_label = lookup.groupBy("country").agg(F.count("*").alias("rows"))
    c = F.col("country")
    status = (
        F.when(c.isNull(), "pending")
        .when(F.col("is_name"), "resolved")
        .when(F.length(c) == 2, "code_only")
        .when(c == UNKNOWN, "unknown")
        .when(c == "", "empty")
        .when(c.ilike("%http%"), "retry_error")
        .otherwise("other")
    )
    return (
        per_label.join(names, "country", "left")
        .groupBy(status.alias("status"))
        .agg(F.sum("rows").cast("long").alias("rows"))
    )


def lookup_coverage(activity: DataFrame, lookup: DataFrame) -> DataFrame:
    """Activity sources without a lookup row, with their packets and first and last date."""
    per_source = activity.groupBy("source").agg(
        F.count("*").alias("packets"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    return per_source.join(lookup.select("source"), "source", "left_anti")


def invalid_source_addresses(packets: DataFrame) -> DataFrame:
    """Packet sources that are not valid dotted IPv4 addresses, with their packets."""
    return (
        packets.groupBy("source")
        .agg(F.count("*").alias("packets"))
        .where(~is_valid_ipv4(F.col("source")))
    )
