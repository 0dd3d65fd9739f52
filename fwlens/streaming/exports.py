"""Structured Streaming ingest of export lines.

Export lines arrive as files in a landing folder (any number of lines of any
deliveries per file; the collector writes each delivered file as it comes).
The manifest that says which delivery of an export counts may arrive before
or after the lines, so the stream decides nothing by it for good:

* each micro-batch is parsed by the same classifier as the batch jobs and
  stored whole, as its own partition (``epoch=<id>``). A micro-batch replayed
  after a failure rewrites exactly its partition, so restarts never lose or
  duplicate rows;
* then the store's activity and rejects tables are brought up to date: lines
  that continue an export are added to it, and an export with another latest
  delivery, or with lines out of order, is loaded again from the parsed lines.
  Stored reports and batch runs therefore see streamed packets like any others;
* :func:`load_streamed` does that last step on its own, for a manifest row
  that arrives when no more lines do.

Source registration runs as its own stream. Each micro-batch records the
sources it saw per delivery; which of them are new follows from the manifest
and the lookup table when the registered table is read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fwlens import schemas
from fwlens.operators import lookup, parse, reports, sessions
from fwlens.plans.run import arrived_lines, export_packets, load_exports, stored_repeated_keys
from fwlens.sources.exports import LINE_KEY, latest_deliveries
from fwlens.sources.store import Store, path_exists, write_table

ManifestSource = Callable[[], DataFrame]
#: After so many additions to an export, it is loaded as a whole again.
MERGE_AFTER = 20


def read_line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the line files of a landing folder (oldest first) with an explicit schema."""
    return (
        spark.readStream.schema(schemas.EXPORT_LINES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _replace_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write ``df`` as the partition of one micro-batch, in place of what an earlier try left there."""
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def _run(
    spark: SparkSession, landing: str, files_per_trigger: int, checkpoint: str, each: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    return (
        read_line_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .start()
    )


# ---- packets and rejected lines ---------------------------------------------

def ingest_batch(lines: DataFrame, store: Store, epoch_id: int) -> None:
    """Store one micro-batch: its parsed lines, and how many and which lines of each delivery it held."""
    unnamed = lines.withColumn("export_name", F.lit(None).cast("string"))
    repeated = stored_repeated_keys(store, lines)
    _replace_epoch(parse.classify(unnamed, repeated=repeated).drop("batch_id"), f"{store.root}/streamed_lines", epoch_id)
    counts = lines.groupBy("delivery_id").agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")
    )
    _replace_epoch(counts, f"{store.root}/streamed_counts", epoch_id)


def lines_to_load(counts: DataFrame, todo: DataFrame, loaded: DataFrame) -> DataFrame:
    """Which micro-batches hold the lines to load of each export in ``todo``: ``export_name, delivery_id, epoch, adds``.

    If all lines that came since the export was loaded follow those that it
    has, only these are needed, and ``adds`` is true. Otherwise the export is
    loaded as a whole. So it is after ``MERGE_AFTER`` additions, which puts its
    small files together. ``counts`` has the lines of each delivery and
    micro-batch, ``loaded`` is :meth:`BatchTables.loaded`.
    """
    before = loaded.select(F.col("batch_id").alias("export_name"), "delivery_id", F.col("n_lines").alias("n_loaded"), "loads")
    parts = counts.join(todo.select("export_name", "delivery_id"), "delivery_id").join(
        before, ["export_name", "delivery_id"], "left"
    )
    export = Window.partitionBy("export_name", "delivery_id")
    is_new = F.coalesce(F.sum("n_lines").over(export.orderBy("epoch")) > F.col("n_loaded"), F.lit(True))
    new, old = F.col("is_new"), ~F.col("is_new")
    continues = (
        (F.min(F.when(new, F.col("first_line"))).over(export) > F.max(F.when(old, F.col("last_line"))).over(export))
        & (F.sum(F.when(old, F.col("n_lines"))).over(export) == F.col("n_loaded"))
        & (F.col("loads") <= MERGE_AFTER)
    )
    return (
        parts.withColumn("is_new", is_new)
        .withColumn("adds", F.coalesce(continues, F.lit(False)))
        .where(new | ~F.col("adds"))
        .select("export_name", "delivery_id", "epoch", "adds")
    )


def load_streamed(store: Store, manifest: DataFrame) -> None:
    """Bring the activity and rejects tables up to date with all streamed lines under ``manifest``.

    Only the folders of the micro-batches that :func:`lines_to_load` names are opened.
    """
    spark = store.spark
    if not path_exists(spark, f"{store.root}/streamed_counts"):
        return
    counts = spark.read.schema(
        "delivery_id bigint, n_lines bigint, first_line bigint, last_line bigint, epoch bigint"
    ).parquet(f"{store.root}/streamed_counts")
    loaded = store.batches.loaded()

    @cache
    def parts_to_load(todo: DataFrame) -> DataFrame:
        """:func:`lines_to_load`, stored, so that it is worked out only once."""
        parts, path = lines_to_load(counts, todo, loaded), f"{store.root}/parts_to_load"
        write_table(parts, path)
        return spark.read.schema(parts.schema).parquet(path)

    def classified_lines(todo: DataFrame) -> DataFrame:
        wanted = parts_to_load(todo)
        folder = f"{store.root}/streamed_lines"
        parts = wanted.withColumn("parts", F.count("*").over(Window.partitionBy("delivery_id")))
        epochs = parts.groupBy("epoch").agg(F.max("parts").alias("parts")).collect()
        folders = [f"{folder}/epoch={row.epoch}" for row in epochs]
        # Without lines to load, any micro-batch tells the columns.
        parsed = spark.read.option("basePath", folder).parquet(*(folders or [folder]))
        exports = wanted.select("epoch", "delivery_id", F.col("export_name").alias("batch_id"))
        # A short row for each export. With few columns, Spark may take the lines for the smaller side and send these.
        rows = parsed.join(F.broadcast(exports), ["epoch", "delivery_id"]).drop("epoch")
        # Each micro-batch holds a line once, but copies may have come in different ones.
        return rows.distinct() if any(row.parts > 1 for row in epochs) else rows

    per_delivery = counts.groupBy("delivery_id").agg(F.sum("n_lines").alias("n_lines"))
    load_exports(
        store, arrived_lines(manifest, per_delivery), classified_lines,
        grown=lambda todo: parts_to_load(todo).where("adds").select("export_name").distinct(),
        stored=True,
    )


def start_ingest(
    spark: SparkSession,
    landing: str,
    manifest: ManifestSource,
    store: Store,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the ingest stream into ``store``; ``manifest()`` is called once per micro-batch.

    ``manifest`` should read the delivery manifest anew on each call (for
    example ``lambda: tables.fresh("export_files")``), so deliveries listed
    after the stream started are seen.
    """
    def each(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(batch, store, epoch_id)
        load_streamed(store, manifest())

    return _run(spark, landing, files_per_trigger, checkpoint, each)


def streamed_port_counts(store: Store) -> DataFrame:
    """Packets per destination port over the exports ingested so far, each by its latest delivery."""
    return reports.top_ports(export_packets(store), k=None)


# ---- alerts on scans ----------------------------------------------------------

def raise_alerts(store: Store, epoch_id: int) -> None:
    """Write the alerts of the sources and days that one micro-batch brought news of, after it was loaded.

    They take in the packets of all firewalls so far, but only of each source's
    days in the micro-batch and the ones before. Its lines were parsed when it was stored.
    A later delivery may withdraw an alert; :func:`scan_alerts` has those that stand.
    """
    parsed = store.spark.read.parquet(f"{store.root}/streamed_lines/epoch={epoch_id}")
    seen = parse.packets_with_keys(parsed).select("source", "event_date").distinct().persist()
    try:
        days = F.explode(F.array("event_date", F.date_sub("event_date", 1))).alias("event_date")
        packets = export_packets(store).join(seen.select("source", days), ["source", "event_date"], "left_semi")
        alerts = sessions.scan_alerts(packets).join(seen, ["source", "event_date"], "left_semi")
        _replace_epoch(alerts, f"{store.root}/raised_alerts", epoch_id)
    finally:
        seen.unpersist()


def start_alerts(
    spark: SparkSession,
    landing: str,
    manifest: ManifestSource,
    store: Store,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Like :func:`start_ingest`, and write new alerts to the store's ``raised_alerts`` after each micro-batch."""
    def each(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(batch, store, epoch_id)
        load_streamed(store, manifest())
        raise_alerts(store, epoch_id)

    return _run(spark, landing, files_per_trigger, checkpoint, each)


def scan_alerts(store: Store) -> DataFrame:
    """The alerts that stand, over the exports ingested so far, each by its latest delivery."""
    return sessions.scan_alerts(export_packets(store))


# ---- source registration ----------------------------------------------------

def register_batch(lines: DataFrame, seen: str, epoch_id: int) -> None:
    """Store the packet sources of one micro-batch with the deliveries they came in."""
    unnamed = lines.withColumn("export_name", F.lit(None).cast("string"))
    packets = parse.packets_with_keys(parse.classify(unnamed, ["source"]))
    _replace_epoch(packets.select(LINE_KEY[0], "source").distinct(), seen, epoch_id)


def start_registration(
    spark: SparkSession, landing: str, seen: str, checkpoint: str, files_per_trigger: int = 1
) -> StreamingQuery:
    """Start the source-registration stream, recording the sources it sees under ``seen``."""
    return _run(
        spark, landing, files_per_trigger, checkpoint,
        lambda batch, epoch_id: register_batch(batch, seen, epoch_id),
    )


def registered_lookup(spark: SparkSession, seen: str, manifest: DataFrame, known: DataFrame) -> DataFrame:
    """The lookup table ``known`` plus every new source of the latest deliveries, without a country."""
    if not path_exists(spark, seen):
        return known.select("source", "country")
    sources = spark.read.schema("delivery_id bigint, source string, epoch bigint").parquet(seen)
    counted = sources.join(latest_deliveries(manifest).select("delivery_id"), "delivery_id", "left_semi")
    return lookup.register_sources(known, counted)
