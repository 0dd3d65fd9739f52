"""Source addresses as networks: the shortest exact blocklist, how well one would have worked, and activity per registry network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fwlens.functions import ipv4
from fwlens.functions.text import strip_ws
from fwlens.operators.registry import registry_match

# Networks that are never routed publicly, as (first address, prefix length).
PRIVATE_NETWORKS = [("10.0.0.0", 8), ("172.16.0.0", 12), ("192.168.0.0", 16)]


def _is_private(ip: Column) -> Column:
    found = F.lit(False)
    for first, length in PRIVATE_NETWORKS:
        bits = F.lit(length)
        found = found | (ipv4.prefix_of(ip, bits) == ipv4.prefix_of(ipv4.ipv4_to_long(F.lit(first)), bits))
    return found


def _largest_blocks(numbers: DataFrame) -> DataFrame:
    """Join 16-bit numbers ``n`` of each ``high`` into the largest aligned blocks without a gap.

    Returns ``high, n`` (first number of the block), ``bits`` (the block has
    2^bits numbers) and the summed ``packets``. A ``high`` has at most 65,536
    numbers, so no window grows with the data.
    """
    run = F.col("n") - F.row_number().over(Window.partitionBy("high").orderBy("n"))
    in_run = Window.partitionBy("high", "run")
    runs = numbers.withColumn("run", run).select(
        "high", "n", "packets", F.min("n").over(in_run).alias("first"), F.max("n").over(in_run).alias("last")
    )

    def start(bits: int) -> Column:
        return F.col("n") - F.col("n") % F.lit(1 << bits)

    fits = [
        F.when((start(b) >= F.col("first")) & (start(b) + F.lit((1 << b) - 1) <= F.col("last")), F.lit(b))
        for b in range(17)
    ]
    sized = runs.withColumn("bits", F.greatest(*fits))
    size = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits"))
    return sized.groupBy("high", "bits", (F.col("n") - F.col("n") % size).alias("n")).agg(
        F.sum("packets").alias("packets")
    )


def smallest_cover(addresses: DataFrame) -> DataFrame:
    """The fewest networks that hold exactly the given addresses: ``cidr, packets``.

    ``addresses`` has distinct numbers ``ip`` with their ``packets``. Blocks
    are joined within each /16 first; whole /16 networks, of which there are
    65,536 at most, are joined in a second step.
    """
    low = _largest_blocks(
        addresses.select((F.col("ip") / 65536).cast("long").alias("high"), (F.col("ip") % 65536).alias("n"), "packets")
    )
    whole = low.where(F.col("bits") == 16).select(F.lit(0).cast("long").alias("high"), F.col("high").alias("n"), "packets")
    parts = low.where(F.col("bits") < 16).select(
        (F.col("high") * 65536 + F.col("n")).alias("ip"), (F.lit(32) - F.col("bits")).alias("length"), "packets"
    )
    joined = _largest_blocks(whole).select(
        (F.col("n") * 65536).alias("ip"), (F.lit(16) - F.col("bits")).alias("length"), "packets"
    )
    octets = [F.call_function("shiftright", F.col("ip"), F.lit(s)).bitwiseAND(F.lit(255)) for s in (24, 16, 8, 0)]
    cidr = F.concat(F.concat_ws(".", *[o.cast("string") for o in octets]), F.lit("/"), F.col("length").cast("string"))
    return parts.unionByName(joined).select(cidr.alias("cidr"), "packets")


def caught_by(policy: str) -> Column:
    """Whether the rule ``policy`` (any case, trimmed) caught a packet."""
    return F.lower(strip_ws(F.col("policy"))) == F.lit(policy.strip().lower())


def blocklist(activity: DataFrame, policy: str) -> DataFrame:
    """The smallest cover of the valid public sources that ``policy`` (any case, trimmed) caught."""
    hits = (
        activity.where(caught_by(policy))
        .groupBy("source")
        .agg(F.count("*").alias("packets"))
        .select(ipv4.ipv4_to_long(F.col("source")).alias("ip"), "packets")
        .where(F.col("ip").isNotNull())
    )
    public = hits.where(~_is_private(F.col("ip")))
    return smallest_cover(public.groupBy("ip").agg(F.sum("packets").alias("packets")))


def blocklist_backtest(activity: DataFrame, policy: str, keep_days: list[int]) -> DataFrame:
    """What a blocklist of recent sources would have stopped on each day with hits, per number of days entries stay.

    Hits are the packets from valid public sources that ``policy`` caught. On
    any day, the list holds the addresses with a hit on one of the
    ``keep_days`` days before. ``other_packets`` counts the day's packets from
    listed addresses that the policy let pass. Packets without a date are left out.

    Packets are counted per address and day first, so no address fills a
    task. Each day with hits then keeps its address listed for some further
    days. Adding up where these spans begin and end gives the length of the
    list on every day, without building any list.
    """
    day, previous = F.col("event_date"), F.col("previous")
    hit = F.coalesce(caught_by(policy), F.lit(False))
    daily = (
        activity.select("event_date", ipv4.ipv4_to_long(F.col("source")).alias("ip"), hit.alias("hit"))
        .where(F.col("ip").isNotNull() & day.isNotNull() & ~_is_private(F.col("ip")))
        .groupBy("ip", "event_date")
        .agg(F.count_if("hit").alias("hits"), F.count_if(~F.col("hit")).alias("others"))
    )
    earlier = Window.partitionBy("ip").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    seen = daily.withColumn("previous", F.max(F.when(F.col("hits") > 0, day)).over(earlier))

    def change(date: Column, keep: int, listed: int, **counts: Column) -> Column:
        fields = [counts.get(name, F.lit(0).cast("long")).alias(name) for name in ("hits", "blocked", "others")]
        return F.struct(date.alias("event_date"), F.lit(keep).alias("keep_days"), F.lit(listed).alias("listed"), *fields)

    changes = []
    for keep in keep_days:
        is_listed = F.coalesce(F.date_diff(day, previous) <= keep, F.lit(False)).cast("long")
        changes.append(change(day, keep, 0, hits=F.col("hits"), blocked=F.col("hits") * is_listed, others=F.col("others") * is_listed))
        # What the previous day with hits keeps listed anyway is not counted again.
        begin = F.date_add(F.greatest(day, F.date_add(previous, keep)), 1)
        changes += [F.when(F.col("hits") > 0, change(begin, keep, 1)), F.when(F.col("hits") > 0, change(F.date_add(day, keep + 1), keep, -1))]
    totals = (
        seen.select(F.inline(F.filter(F.array(*changes), lambda c: c.isNotNull())))
        .groupBy("event_date", "keep_days")
        .agg(*[F.sum(name).alias(name) for name in ("listed", "hits", "blocked", "others")])
    )
    so_far = Window.partitionBy("keep_days").orderBy("event_date")  # one row per calendar day
    return totals.withColumn("listed", F.sum("listed").over(so_far)).where("hits > 0").select(
        "event_date", "keep_days", "listed", "hits", "blocked", F.col("others").alias("other_packets"),
        (F.col("blocked") / F.col("hits")).alias("blocked_share"),
    )


def abuse_report(activity: DataFrame, registry: DataFrame) -> DataFrame:
    """Packets, sources and dates per registry network; one row of NULLs for sources without a network.

    Packets are counted per source once and kept, so a hot scanner is one
    row by the time sources are matched.
    """
    per_source = activity.groupBy("source").agg(
        F.count("*").alias("packets"), F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date")
    ).checkpoint()
    networks = per_source.join(registry_match(per_source, registry).select("source", "cidr"), "source")
    totals = networks.groupBy("cidr").agg(
        F.sum("packets").alias("packets"), F.count("*").alias("sources"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    )
    return totals.join(registry.select("cidr", "asn", "asn_registry"), "cidr", "left").select(
        "cidr", "asn", "asn_registry", "packets", "sources", "first_date", "last_date"
    )
