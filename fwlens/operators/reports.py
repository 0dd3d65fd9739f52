"""Chart reports: label -> hits tables, for one export, for every export, or for all history.

Every report is a partial-then-final aggregation followed by either a
global top-k (``TakeOrderedAndProject``, which keeps only k rows per task)
or, per export, a ``row_number`` filter that Spark turns into a map-side
window group limit before the shuffle. Ties order by the key ascending
(NULL last), so results never depend on partitioning.

Two families differ on purpose, as the charts always did: per-export
reports compare labels exactly and count packets; historical reports
compare policies and host names without case or surrounding spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fwlens.functions.labels import unresolved_in_batch, unresolved_in_history
from fwlens.functions.text import strip_ws
from fwlens.operators.lookup import source_countries
from fwlens.schemas import DEFAULT_POLICY


def top_k(counts: DataFrame, order: Sequence[Column], k: int | None, by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows of ``counts`` in ``order`` (per ``by`` group when given).

    ``k=None`` keeps every row, sorted.
    """
    if not by:
        ordered = counts.orderBy(*order)
        return ordered if k is None else ordered.limit(k)
    if k is None:
        return counts.orderBy(*by, *order)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return counts.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


def _hits_desc() -> Column:
    return F.col("hits").desc()


def _packets(rows: DataFrame) -> Column:
    """The number of packets in a group of ``rows``, each of which may stand for several."""
    return F.sum("packets") if "packets" in rows.columns else F.count("*")


def top_ports(activity: DataFrame, k: int | None = 15, by: Sequence[str] = ()) -> DataFrame:
    """Destination ports by packets; ports without a value are left out."""
    counts = (
        activity.where(F.col("dpt").isNotNull())
        .groupBy(*by, "dpt")
        .agg(_packets(activity).alias("hits"))
    )
    return top_k(counts, [_hits_desc(), F.col("dpt").asc()], k, by)


def top_hostnames(packets: DataFrame, k: int | None = 15, by: Sequence[str] = ()) -> DataFrame:
    """Host names by packets, exactly as parsed (case, Unicode and ``''`` distinct)."""
    counts = (
        packets.where(F.col("hostname").isNotNull())
        .groupBy(*by, "hostname")
        .agg(F.count("*").alias("hits"))
    )
    return top_k(counts, [_hits_desc(), F.col("hostname").asc()], k, by)


def policy_usage(packets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Packets per firewall rule, compared exactly, the default rule included."""
    counts = packets.groupBy(*by, "policy").agg(F.count("*").alias("hits"))
    return top_k(counts, [F.col("policy").asc()], None, by)


def country_hits(packets: DataFrame, lookup: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Packets per country label; sources are counted first, then labelled.

    Counting per source before the lookup join turns a scanner that sends a
    third of all packets into a single row, so the join never sees the skew.
    """
    labelled = source_countries(packets, lookup, *by)
    return labelled.groupBy(*by, "country").agg(F.sum("packets").cast("long").alias("hits"))


def top_countries(packets: DataFrame, lookup: DataFrame, k: int | None = 15, by: Sequence[str] = ()) -> DataFrame:
    """Country labels by packets; NULL (no lookup row or no country yet) is a group."""
    counts = country_hits(packets, lookup, by)
    return top_k(counts, [_hits_desc(), F.col("country").asc_nulls_last()], k, by)


def unresolved_countries(packets: DataFrame, lookup: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Packets per unresolved label (bare code, ``HTTP...`` failure, ``''``, ``unknown``)."""
    counts = country_hits(packets, lookup, by).where(unresolved_in_batch(F.col("country")))
    return top_k(counts, [_hits_desc(), F.col("country").asc()], None, by)


def unresolved_sources(packets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sources behind unresolved labels, with the label and their packets."""
    labelled = source_countries(packets, lookup)
    return labelled.where(unresolved_in_batch(F.col("country"))).select(
        "source", "country", F.col("packets").cast("long").alias("packets")
    )


def hist_top_countries(lookup: DataFrame, k: int | None = 30) -> DataFrame:
    """Country labels by number of lookup rows (sources, not packets); NULL is a group."""
    counts = lookup.groupBy("country").agg(F.count("*").alias("hits"))
    return top_k(counts, [_hits_desc(), F.col("country").asc_nulls_last()], k)


def hist_unresolved_countries(lookup: DataFrame) -> DataFrame:
    """Lookup rows per unresolved label, labels kept as written."""
    counts = (
        lookup.where(unresolved_in_history(F.col("country")))
        .groupBy("country")
        .agg(F.count("*").alias("hits"))
    )
    return top_k(counts, [_hits_desc(), F.col("country").asc()], None)


def hist_top_hostnames(activity: DataFrame, k: int | None = 15) -> DataFrame:
    """Host names by rows, grouped without case; shown by the smallest spelling."""
    name = strip_ws(F.col("hostname"))
    counts = (
        activity.withColumn("name", name)
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy("name")
        .agg(_packets(activity).alias("hits"))
        .groupBy(F.lower("name").alias("group"))
        .agg(F.min("name").alias("hostname"), F.sum("hits").alias("hits"))
    )
    ranked = top_k(counts, [_hits_desc(), F.col("group").asc()], k)
    return ranked.select("hostname", "hits")


def hist_policy_usage(activity: DataFrame, default_policy: str = DEFAULT_POLICY) -> DataFrame:
    """Rows per rule, compared trimmed and without case, the default rule left out."""
    name = strip_ws(F.col("policy"))
    counts = (
        activity.withColumn("name", name)
        .where(F.lower("name") != F.lower(strip_ws(F.lit(default_policy))))
        .groupBy("name")
        .agg(_packets(activity).alias("hits"))
        .groupBy(F.lower("name").alias("group"))
        .agg(F.min("name").alias("policy"), F.sum("hits").alias("hits"))
    )
    return top_k(counts, [F.col("group").asc()], None).select("policy", "hits")


def hist_date_range(activity: DataFrame) -> DataFrame:
    """One row with the first and last event date; NULLs when there is no activity."""
    return activity.agg(F.min("event_date").alias("start_date"), F.max("event_date").alias("end_date"))


def approx_unique_sources(packets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per export, a HyperLogLog++ estimate of distinct sources.

    The sketch is merged map-side, so the shuffle carries one small register
    array per export per task regardless of how many sources there are. At
    ``rsd=0.01`` an estimate is within 5% of the truth with overwhelming odds.
    """
    return packets.groupBy("batch_id").agg(
        F.approx_count_distinct("source", rsd).cast("double").alias("approx_sources")
    )


def approx_port_heavy_hitters(activity: DataFrame, share: float = 0.01) -> DataFrame:
    """Ports carrying at least ``share`` of all rows that have a port.

    Ports are a small key space, so a partial count per port is itself a
    sketch of bounded size: the shuffle moves at most one row per port per
    task, and the counts come out exact, which is within any error bound.
    The total is summed over those counts (one row per port, 65,536 at most).
    """
    counts = activity.where(F.col("dpt").isNotNull()).groupBy("dpt").agg(F.count("*").alias("approx_hits"))
    total = F.sum("approx_hits").over(Window.partitionBy())
    return counts.withColumn("total", total).where(F.col("approx_hits") >= F.col("total") * F.lit(share)).drop("total")


def port_trends(activity: DataFrame, days: int = 7) -> DataFrame:
    """Per port: hits and share in the last ``days`` days and before them, and the ratio of the shares.

    The period ends with the latest date of all activity, rows without a
    port included. Packets are counted per port and day once, and the rest
    works on those counts.
    """
    daily = activity.groupBy("dpt", "event_date").agg(F.count("*").alias("hits")).checkpoint()
    last = daily.agg(F.max("event_date")).first()[0]
    recent = F.col("event_date") > F.date_sub(F.lit(last).cast("date"), days)
    none = F.lit(0).cast("long")
    hits = daily.where(F.col("dpt").isNotNull()).groupBy("dpt").agg(
        F.sum(F.when(recent, F.col("hits")).otherwise(none)).alias("recent_hits"),
        F.sum(F.when(recent, none).otherwise(F.col("hits"))).alias("earlier_hits"),
    )
    every_port = Window.partitionBy()  # one row per port, 65,536 at most
    shares = hits.select(
        "*",
        F.try_divide("recent_hits", F.sum("recent_hits").over(every_port)).alias("recent_share"),
        F.try_divide("earlier_hits", F.sum("earlier_hits").over(every_port)).alias("earlier_share"),
    )
    return shares.withColumn("lift", F.try_divide("recent_share", "earlier_share"))


def top_sources(activity: DataFrame, lookup: DataFrame, k: int | None = 15) -> DataFrame:
    """The busiest sources: packets, distinct ports, first and last date, country label.

    Distinct ports are counted through ``(source, dpt)`` groups, so a scanner
    that hits every port still contributes at most one row per port per
    task before the per-source step.
    """
    per_source = activity.groupBy("source").agg(
        F.count("*").alias("packets"),
        F.count_distinct("dpt").alias("ports"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    ranked = top_k(per_source, [F.col("packets").desc(), F.col("source").asc()], k)
    return (
        ranked.join(lookup.select("source", "country"), "source", "left")
        .select("source", "packets", "ports", "first_date", "last_date", "country")
        .orderBy(F.col("packets").desc(), F.col("source").asc())
    )


def daily_activity(activity: DataFrame) -> DataFrame:
    """Packets and distinct sources per export and event date, in date order."""
    counts = activity.groupBy("batch_id", "event_date").agg(
        F.count("*").alias("packets"), F.count_distinct("source").alias("sources")
    )
    return counts.orderBy("batch_id", "event_date")
