"""The end-to-end incremental run.

Order: parse all exports -> load activity (and rejects) -> register new
sources in the lookup table -> resolve pending sources -> write the ten
reports and the run summary.

The run is incremental: only exports whose latest delivery changed since
the last run are parsed, and everything after the load reads the stored
activity table (one or two columns of it), never the raw text again.

Restart safety comes from determinism plus replace-style writes:

* packet ids are line numbers, so a recomputed batch is byte-for-byte the
  same, and loading replaces whole batches;
* every lookup step writes its changes as a new version, and a run always starts
  from the newest version *not written by itself* (runs are identified by a
  fingerprint of the deliveries they load), so a rerun after a crash, or
  after success, recomputes exactly what one clean run produces;
* reports and the summary replace their tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fwlens.operators import legacy, lookup, parse, registry
from fwlens.operators.summaries import daily_counts, source_sketches
from fwlens.plans.reports import ReportInputs, save_reports
from fwlens.schemas import LEGACY_BATCH
from fwlens.sources.export_files import read_export_files
from fwlens.sources.exports import LINE_KEY, latest_deliveries, newest_export
from fwlens.sources.store import Store, write_table
from fwlens.sources.tables import FirewallTables


def run_fingerprint(manifest: DataFrame) -> str:
    """Identify a run by the set of deliveries it loads (order-independent)."""
    row = latest_deliveries(manifest).agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("export_name", "delivery_id")).alias("h"),
    ).first()
    n, h = row["n"], row["h"] or 0
    return f"{n:x}h{h & 0xFFFFFFFFFFFFFFFF:016x}"


def arrived_lines(manifest: DataFrame, counts: DataFrame) -> DataFrame:
    """``export_name, delivery_id, n_lines``: each export's latest delivery and how much of it is there.

    ``counts`` has the lines that arrived so far, as ``delivery_id, n_lines``.
    """
    return (
        latest_deliveries(manifest)
        .join(counts, "delivery_id", "left")
        .select("export_name", "delivery_id", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))
    )


def exports_to_load(store: Store, arrived: DataFrame) -> DataFrame:
    """Those of the ``arrived`` deliveries that are not loaded yet, or not with all lines they have now."""
    return arrived.join(store.loaded_deliveries(), ["export_name", "delivery_id", "n_lines"], "left_anti")


def batch_rows(classified: DataFrame) -> dict[str, DataFrame]:
    """What the store keeps of classified lines, by table."""
    packets = parse.packets_of(classified)
    return {
        "activity": packets, "rejects": parse.rejects_of(classified),
        "daily_counts": daily_counts(packets), "source_sketches": source_sketches(packets),
    }


def load_exports(
    store: Store,
    arrived: DataFrame,
    classified_lines: Callable[[DataFrame], DataFrame],
    grown: Callable[[DataFrame], DataFrame] | None = None,
    stored: bool = False,
) -> None:
    """Bring the activity and rejects tables up to date with the ``arrived`` deliveries.

    Only exports whose latest delivery, or its number of lines, differs from
    what they were last loaded from are read: ``classified_lines`` gets those
    (``export_name, delivery_id, n_lines``) and returns their classified lines. Their
    packets, rejected lines and summaries replace what the store holds of these
    exports, or are added to it for those that ``grown`` returns of them
    (``export_name``). What each export was loaded from is recorded in the same
    step, so a stop at any point neither loses nor repeats rows. Classified
    lines are kept while the tables are written, unless they are ``stored`` already.
    """
    # Counted before parsing: lines that arrive meanwhile make the next run load the export again.
    arriving = f"{store.root}/arriving"
    write_table(arrived, arriving)
    todo = exports_to_load(store, store.spark.read.parquet(arriving)).persist()
    try:
        if todo.isEmpty():
            return
        batches = todo.withColumn("adds", F.lit(False))
        if grown is not None:
            batches = todo.join(grown(todo).select("export_name", F.lit(True).alias("adds")), "export_name", "left").fillna(False, "adds")
        classified = classified_lines(todo)
        if not stored:
            classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store.batches.replace(batch_rows(classified), batches.withColumnRenamed("export_name", "batch_id"))
        finally:
            if not stored:
                classified.unpersist()
    finally:
        todo.unpersist()


def stored_repeated_keys(store: Store, lines: DataFrame) -> DataFrame:
    """:func:`parse.repeated_keys`, stored first, so that Spark knows how few they are and can send them to all tasks."""
    keys, path = parse.repeated_keys(lines), f"{store.root}/repeated_keys"
    write_table(keys, path)
    return store.spark.read.schema(keys.schema).parquet(path)


def load_activity(store: Store, tables: FirewallTables, include_legacy: bool = True) -> None:
    """Load what changed into the store, which may be new.

    The legacy history is imported once, as batch ``legacy``; exports load
    as :func:`load_exports` describes.
    """
    if include_legacy and not store.batches.has("activity", LEGACY_BATCH):
        history = legacy.import_legacy_activity(tables.history)
        batch = store.spark.createDataFrame([(LEGACY_BATCH,)], "batch_id string")
        store.batches.replace({"activity": history, "daily_counts": daily_counts(history)}, batch)
    counts = tables.lines.groupBy("delivery_id").agg(F.count("*").alias("n_lines"))

    def classified_lines(todo: DataFrame) -> DataFrame:
        repeated = stored_repeated_keys(store, tables.lines.join(todo.select("delivery_id"), "delivery_id", "left_semi"))
        return parse.classify_lines(tables.lines, tables.manifest, deliveries=todo, repeated=repeated)

    load_exports(store, arrived_lines(tables.manifest, counts), classified_lines)


def import_export_files(store: Store, folder: str, manifest: DataFrame) -> DataFrame:
    """Load a folder of delivered files (see :func:`read_export_files`); return the packets with their line keys.

    Of each export in ``manifest``, only the latest delivery counts. Its packets and
    rejected lines replace what the store holds of the export.
    """
    lines = read_export_files(store.spark, folder)
    counts = lines.groupBy("delivery_id").agg(F.count("*").alias("n_lines"))
    # Every line of a file has a number of its own, so there are no copies.
    none = store.spark.createDataFrame([], lines.select(*LINE_KEY).schema)
    load_exports(
        store, arrived_lines(manifest, counts),
        lambda todo: parse.classify_lines(lines, manifest, deliveries=todo, repeated=none),
    )
    loaded = store.loaded_deliveries().select(F.col("export_name").alias("batch_id"), "delivery_id")
    # A packet's id is its line number.
    return export_packets(store).join(loaded, "batch_id").withColumnRenamed("id", "line_no")


def compact_activity(store: Store, keep_days: int = 90) -> DataFrame:
    """Drop packets more than ``keep_days`` days older than the latest; return the daily counts that stand for them.

    The historical reports read the counts, so they stay the same. Only
    batches with old packets are written anew. A second call changes nothing,
    and so does one that is stopped. An export loaded again brings its packets back.
    """
    counts = store.daily_counts()
    latest = counts.agg(F.max("event_date")).first()[0]
    old = F.coalesce(F.col("event_date") < F.date_sub(F.lit(latest).cast("date"), keep_days), F.lit(False))
    packets = store.activity()
    affected = packets.where(old).select("batch_id").distinct()
    if not affected.isEmpty():
        store.batches.replace({"activity": packets.where(~old).join(affected, "batch_id", "left_semi")}, affected)
    return counts.where(old).groupBy(*[c for c in counts.columns if c != "hits"]).agg(F.sum("hits").alias("hits")).select(counts.columns)


def export_packets(store: Store) -> DataFrame:
    """Stored packets of every export (the legacy history left out)."""
    return store.activity().where(F.col("batch_id") != F.lit(LEGACY_BATCH))


def packets_loaded_since(store: Store, covered: DataFrame | None) -> DataFrame:
    """Packets of the exports that were loaded from other deliveries, or with other lines, than ``covered`` lists."""
    packets = export_packets(store)
    if covered is None:
        return packets
    changed = store.loaded_deliveries().where("n_lines > 0").join(
        covered, ["export_name", "delivery_id", "n_lines"], "left_anti"
    )
    return packets.join(changed.select(F.col("export_name").alias("batch_id")), "batch_id", "left_semi")


def refresh_lookup(store: Store, tables: FirewallTables, run_id: str) -> tuple[DataFrame, DataFrame]:
    """Register new sources and resolve pending ones; return the lookup table after each of these steps.

    Only exports that the version it starts from does not cover are read for
    new sources, and only new or changed rows are written. The first run
    copies the given table. What a run covers is recorded after its sources
    are registered, so a stop in between makes the next run read more, never less.
    """
    versions = store.lookup
    base_path = versions.latest(not_from_run=run_id)
    if base_path is None:
        registered = lookup.register_sources(tables.lookup, packets_loaded_since(store, None))
        registered_path = versions.write(registered, run_id, "registered")
    else:
        packets = packets_loaded_since(store, store.covered_deliveries(versions.run_of(base_path)))
        added = lookup.new_rows(packets, versions.read(base_path))
        registered_path = versions.write_changes(added, base_path, run_id, "registered")
    write_table(store.loaded_deliveries(), store.covered_path(run_id))
    registered = versions.read(registered_path)
    changed = registry.refreshed_rows(registered, tables.registry, tables.country_codes)
    return registered, versions.read(versions.write_changes(changed, registered_path, run_id, "refreshed"))


@dataclass
class RunResult:
    lookup: DataFrame
    activity: DataFrame
    reports: DataFrame
    summary: DataFrame


def incremental_run(tables: FirewallTables, store_root: str, run_id: str | None = None) -> RunResult:
    """Run every stage against the store at ``store_root`` and return what it holds afterwards."""
    spark = tables.spark
    store = Store(spark, store_root)
    run_id = run_id or run_fingerprint(tables.manifest)

    load_activity(store, tables)
    registered, final = refresh_lookup(store, tables, run_id)
    write_table(lookup.run_summary(export_packets(store), registered), store.run_summary_path)

    activity = store.activity()
    newest = newest_export(tables.manifest)
    latest_name = None if newest is None else newest.export_name
    latest_packets = activity.where(F.col("batch_id") == F.lit(latest_name))
    saved = save_reports(store, ReportInputs(latest_packets, latest_name, activity, final, store.daily_counts()))
    summary = spark.read.parquet(store.run_summary_path)
    return RunResult(final, activity, saved, summary)
