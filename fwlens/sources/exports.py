"""Choosing which delivered export lines count.

A router's daily export may be delivered more than once, late, or out of
order. For each export (identified by its file name) only the latest
delivery counts: greatest ``delivered_at``, ties broken by greatest
``delivery_id``. The collector sometimes stores a line twice under the same
``(delivery_id, line_no)``; such copies are identical and count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwlens.functions.text import csv_fields, drop_one_trailing_cr, is_blank

LINE_KEY = ["delivery_id", "line_no"]


def latest_deliveries(manifest: DataFrame) -> DataFrame:
    """One row per export: ``export_name, delivery_id, delivered_at, deliveries``.

    A single aggregation on ``export_name``; its partial aggregation keeps
    the shuffle at one row per export per map task.
    """
    latest = F.max(F.struct("delivered_at", "delivery_id"))
    return manifest.groupBy("export_name").agg(
        latest.getField("delivery_id").alias("delivery_id"),
        latest.getField("delivered_at").alias("delivered_at"),
        F.count("*").alias("deliveries"),
    )


@dataclass(frozen=True)
class ChosenExport:
    """One export and the delivery whose lines count for it."""

    export_name: str
    delivery_id: int | None


def newest_export(manifest: DataFrame) -> ChosenExport | None:
    """The export whose latest delivery is the newest of all, and that delivery.

    The result is a single row, fetched so that later scans can filter on a
    literal ``delivery_id`` that Parquet row-group statistics can prune.
    """
    row = manifest.agg(
        F.max(F.struct("delivered_at", "delivery_id", "export_name")).alias("m")
    ).first()
    if row is None or row["m"] is None:
        return None
    return ChosenExport(row["m"]["export_name"], row["m"]["delivery_id"])


def choose_export(manifest: DataFrame, batch: str | None) -> ChosenExport | None:
    """Resolve an export name (default: the newest export) to its latest delivery."""
    if batch is None:
        return newest_export(manifest)
    row = (
        latest_deliveries(manifest.where(F.col("export_name") == F.lit(batch)))
        .select("delivery_id")
        .first()
    )
    return ChosenExport(batch, None if row is None else row["delivery_id"])


def chosen_lines(
    lines: DataFrame,
    manifest: DataFrame,
    only: ChosenExport | None = None,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Raw lines of each export's latest delivery, tagged with ``export_name``.

    With ``only``, the lines are restricted to that export's delivery by a
    literal filter that is pushed down to the scan. With ``deliveries``
    (``export_name, delivery_id``), only those deliveries are read, as an
    incremental load does. Copies are not yet removed.
    """
    chosen = latest_deliveries(manifest).select("delivery_id", "export_name")
    if deliveries is not None:
        chosen = deliveries.select("delivery_id", "export_name")
    if only is not None:
        lines = lines.where(F.col("delivery_id") == F.lit(only.delivery_id))
        chosen = chosen.where(F.col("export_name") == F.lit(only.export_name))
    return lines.join(chosen, "delivery_id")


def with_fields(chosen: DataFrame) -> DataFrame:
    """Add the CSV view of each line: ``blank``, ``n_fields`` and fields 1 to 4.

    One trailing carriage return is dropped first. Fields are exactly as
    written, NULL when the line has fewer fields.
    """
    line = drop_one_trailing_cr(F.col("line"))
    fields = csv_fields(F.col("line"))
    return (
        chosen.withColumn("line", line)
        .withColumn("blank", is_blank(F.col("line")))
        .withColumn("fields", fields)
        .select(
            *[c for c in chosen.columns if c != "line"],
            "blank",
            F.size("fields").cast("int").alias("n_fields"),
            F.get("fields", 0).alias("dow"),
            F.get("fields", 1).alias("odate"),
            F.get("fields", 2).alias("message"),
            F.get("fields", 3).alias("extra"),
        )
    )


def scan_export_lines(lines: DataFrame, manifest: DataFrame, only: ChosenExport | None = None) -> DataFrame:
    """Non-blank lines of each export's latest delivery, split into CSV fields, copies removed.

    Copies share their key and text, so a hash ``distinct`` over the row
    removes them, partially on the map side.
    """
    return (
        with_fields(chosen_lines(lines, manifest, only))
        .where(~F.col("blank"))
        .select("delivery_id", "line_no", "export_name", "dow", "odate", "message", "extra", "n_fields")
        .distinct()
    )


def delivery_line_counts(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per export: its latest delivery, number of deliveries and distinct line numbers."""
    counts = lines.groupBy("delivery_id").agg(F.count_distinct("line_no").alias("lines"))
    return (
        latest_deliveries(manifest)
        .join(counts, "delivery_id", "left")
        .select(
            "export_name",
            "delivery_id",
            "deliveries",
            F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        )
    )


def manifest_reconcile(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Deliveries listed without lines, and lines whose delivery is not listed.

    Every delivery counts here, not only the latest one.
    """
    per_delivery = lines.groupBy("delivery_id").agg(F.count("*").alias("lines"))
    no_lines = manifest.join(per_delivery, "delivery_id", "left_anti").select(
        "delivery_id",
        "export_name",
        F.lit("no_lines").alias("problem"),
        F.lit(0).cast("long").alias("lines"),
    )
    unknown = per_delivery.join(manifest, "delivery_id", "left_anti").select(
        "delivery_id",
        F.lit(None).cast("string").alias("export_name"),
        F.lit("unknown_delivery").alias("problem"),
        F.col("lines").cast("long").alias("lines"),
    )
    return no_lines.unionByName(unknown)
