"""When sources scanned: sessions split where a source paused, and alerts on many ports within a short time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fwlens.functions.clock import day_and_time_of, micros_of


def scan_sessions(packets: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per source and session; a pause longer than the gap starts a new session.

    ``packets`` has ``source, event_date, event_time, dpt, device``. Packets
    within one slot of the gap's length always share a session, so they are
    counted per slot, device and port first. Only slots, a few per source and
    hour, are put in order: a scanner that sends a third of all packets
    never fills one task.
    """
    gap = gap_minutes * 60_000_000
    at = F.col("at")
    visits = (
        packets.select("source", "device", "dpt", micros_of(F.col("event_date"), F.col("event_time")).alias("at"))
        .groupBy("source", F.floor(at / F.lit(gap)).alias("slot"), "device", "dpt")
        .agg(F.count("*").alias("packets"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))
        .checkpoint()
    )
    slots = visits.groupBy("source", "slot").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    in_order = Window.partitionBy("source").orderBy("slot")
    paused = F.coalesce(F.col("first_at") - F.lag("last_at").over(in_order) > F.lit(gap), F.lit(True))
    numbered = slots.withColumn("starts", paused.cast("int")).select(
        "source", "slot", F.sum("starts").over(in_order).alias("session")
    )
    found = visits.join(numbered, ["source", "slot"]).groupBy("source", "session").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("packets").alias("packets"),
        F.count_distinct("device").alias("firewalls"),
        F.count_distinct("dpt").alias("ports"),
    )
    first_date, first_time = day_and_time_of(F.col("first_at"))
    last_date, last_time = day_and_time_of(F.col("last_at"))
    return found.select(
        "source",
        first_date.alias("first_date"), first_time.alias("first_time"),
        last_date.alias("last_date"), last_time.alias("last_time"),
        "packets", "firewalls", "ports",
    )


def scan_alerts(packets: DataFrame, window_minutes: int = 60, min_ports: int = 5) -> DataFrame:
    """The first packet of each source and day by which it had probed ``min_ports`` ports within the window.

    ``packets`` has ``source, event_date, event_time, dpt``; those without a
    port don't count. The window ends with the packet itself and includes
    both ends. ``ports`` is the number of ports in it.

    Time is cut into slots as long as the window, which must divide a day. At
    any moment, the ports in the window are those already seen in this slot
    and those whose last packet in the slot before is recent enough. So the
    first and last packet per source, slot and port say everything, and a
    slot has no more rows than there are ports, however busy the source.
    """
    if 24 * 60 % window_minutes:
        raise ValueError("window_minutes must divide a day")
    window = window_minutes * 60_000_000
    slot, at = F.col("slot"), F.col("at")
    visits = (
        packets.where(F.col("dpt").isNotNull())
        .select("source", "dpt", micros_of(F.col("event_date"), F.col("event_time")).alias("at"))
        .groupBy("source", "dpt", F.floor(at / F.lit(window)).alias("slot"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    # Each slot also gets the ports of the one before, with the moment they leave the window.
    carried = F.struct((slot + 1).alias("slot"), F.lit(None).cast("long").alias("first"), (F.col("last") + window + 1).alias("until"))
    own = F.struct(slot.alias("slot"), F.col("first").alias("first"), F.lit(None).cast("long").alias("until"))
    ports = (
        visits.select("source", "dpt", F.inline(F.array(own, carried)))
        .groupBy("source", "slot", "dpt")
        .agg(F.max("first").alias("first"), F.max("until").alias("until"))
    )

    def change(moment: Column, by: int, probed: bool) -> Column:
        return F.struct(moment.alias("at"), F.lit(by).alias("by"), F.lit(probed).alias("probed"))

    first, until = F.col("first"), F.col("until")
    changes = F.array(
        F.when(first.isNotNull(), change(first, 1, True)),
        F.when(until.isNotNull(), change(slot * window, 1, False)),
        F.when(until.isNotNull(), change(F.least(until, first), -1, False)),  # a port seen again counts once
    )
    so_far = Window.partitionBy("source", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    date, time = day_and_time_of(at)
    return (
        ports.select("source", "slot", F.inline(F.filter(changes, lambda c: c.isNotNull())))
        .withColumn("ports", F.sum("by").over(so_far))
        .where(F.col("probed") & (F.col("ports") >= min_ports))
        .groupBy("source", date.alias("event_date"))
        .agg(F.min_by(F.struct(time.alias("alert_time"), "ports"), at).alias("alert"))
        .select("source", "event_date", "alert.alert_time", "alert.ports")
    )
