"""Every job of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as
``<name>.parquet``: ``fw_export_lines``, ``export_files``,
``fw_activity_history``, ``source_lookup``, ``ip_registry`` and
``country_codes``. Each function builds one lazy DataFrame; the few that
write (loading, snapshots, reports) do so under a fresh folder inside the
session's shared checkpoint folder and return what they read back.

Per-export reports default to the newest export: the one whose latest
delivery has the greatest ``delivered_at`` (then ``delivery_id``).
"""

from __future__ import annotations

import secrets

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from fwlens import schemas
from fwlens.operators import legacy, lookup, networks, parse, pseudonyms, registry, reports, sessions
from fwlens.plans import reports as chart_reports
from fwlens.plans import run as full_run
from fwlens.session import checkpoint_root, work_dir
from fwlens.sources import exports
from fwlens.sources.store import LookupSnapshots, Store, write_table
from fwlens.sources.tables import FirewallTables

BATCH = ["batch_id"]


def _tables(spark: SparkSession, tables_dir: str) -> FirewallTables:
    return FirewallTables(spark, tables_dir)


def _classified(t: FirewallTables, *columns: str) -> DataFrame:
    """Classified lines of every export with the named columns only; the fewer, the less is shuffled."""
    return parse.classify_lines(t.lines, t.manifest, columns=columns)


def _packets(t: FirewallTables, *columns: str) -> DataFrame:
    """Packets of every export with the named columns."""
    return parse.packets_of(_classified(t, *columns))


def _batch_packets(t: FirewallTables, batch: str | None, *columns: str) -> DataFrame:
    """Packets of one export (``batch``, or the newest) with the named columns."""
    chosen = exports.choose_export(t.manifest, batch) or exports.ChosenExport("", None)
    return parse.packets_of(parse.classify_lines(t.lines, t.manifest, only=chosen, columns=columns))


def _all_activity(t: FirewallTables, *columns: str) -> DataFrame:
    """Legacy history and every export's packets with the named columns."""
    history = legacy.import_legacy_activity(t.history)
    return history.select(*columns).unionByName(_packets(t, *columns).select(*columns))


# ---- scanning and parsing -------------------------------------------------

def scan_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export's latest-delivery lines split into CSV fields, with overflow detection."""
    t = _tables(spark, tables_dir)
    return exports.scan_export_lines(t.lines, t.manifest)


def latest_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: the delivery that counts, how often it was delivered, and its lines."""
    t = _tables(spark, tables_dir)
    return exports.delivery_line_counts(t.lines, t.manifest)


def manifest_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries without lines and lines without a listed delivery."""
    t = _tables(spark, tables_dir)
    return exports.manifest_reconcile(t.lines, t.manifest)


def _field_query(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return parse.field_view(exports.scan_export_lines(t.lines, t.manifest), *names)


def parse_event_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and 24-hour time of every line with at least three fields."""
    return _field_query(spark, tables_dir, "event_date", "event_time")


def parse_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firewall rule of every line with at least three fields."""
    return _field_query(spark, tables_dir, "policy")


def parse_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protocol token of every line with at least three fields."""
    return _field_query(spark, tables_dir, "protocol")


def parse_source_hostname(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source address and reverse name of every line with at least three fields."""
    return _field_query(spark, tables_dir, "source", "hostname")


def parse_dest_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination port of every line with at least three fields."""
    return _field_query(spark, tables_dir, "dpt")


def parse_df_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Don't-fragment flag of every line with at least three fields."""
    return _field_query(spark, tables_dir, "do_not_fragment")


def period_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display period label of every export name."""
    t = _tables(spark, tables_dir)
    names = t.manifest.select("export_name").distinct()
    return names.select("export_name", chart_reports.period_label(F.col("export_name")).alias("period"))


def parse_exports(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Typed packet rows of every export's latest delivery.

    Rejected lines are written with their reason to a side table next to the
    packets; the packets are returned as read back.
    """
    store = Store(spark, store_root or work_dir(spark, "parse_exports"))
    full_run.load_activity(store, _tables(spark, tables_dir), include_legacy=False)
    return store.activity()


def rejected_lines(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Lines that fail a parser check, with the first reason, written to the rejects table alone."""
    store = Store(spark, store_root or work_dir(spark, "rejected_lines"))
    t = _tables(spark, tables_dir)
    exported = t.manifest.select(F.col("export_name").alias("batch_id"))
    store.batches.replace({"rejects": parse.rejects_of(_classified(t, *parse.REJECT_FIELDS))}, exported)
    return store.rejects()


def drop_ipv6(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines dropped for an IPv6 source."""
    return parse.ipv6_of(_classified(_tables(spark, tables_dir), "batch_id", "source"))


def line_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export, lines by outcome; they balance exactly."""
    t = _tables(spark, tables_dir)
    return parse.line_accounting(_classified(t, "batch_id"), exports.latest_deliveries(t.manifest))


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity key of every packet next to its source line."""
    return parse.row_ids(_classified(_tables(spark, tables_dir), "batch_id"))


def import_legacy_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older job's packet history in the activity schema, parsing artifacts undone."""
    return legacy.import_legacy_activity(_tables(spark, tables_dir).history)


# ---- sources and countries ------------------------------------------------

def distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sources of every export's packets."""
    return lookup.distinct_sources(_packets(_tables(spark, tables_dir), "source"))


def new_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packet sources the lookup table does not know yet."""
    t = _tables(spark, tables_dir)
    return lookup.new_sources(_packets(t, "source"), t.lookup)


def pending_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows never looked up, or failed with a retryable HTTP error."""
    return lookup.pending_lookups(_tables(spark, tables_dir).lookup)


def pending_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows without a country after registering new sources."""
    t = _tables(spark, tables_dir)
    return lookup.pending_count(lookup.register_sources(t.lookup, _packets(t, "source")))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packets, distinct sources and sources still without a country."""
    t = _tables(spark, tables_dir)
    return lookup.run_summary(_packets(t, "source"), t.lookup)


def batch_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: packets, distinct sources and sources new to the lookup table."""
    t = _tables(spark, tables_dir)
    return lookup.batch_run_summary(_packets(t, "batch_id", "source"), t.lookup)


def error_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short country label of each failed registry answer."""
    return registry.error_labels(_tables(spark, tables_dir).registry)


def code_to_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registry answer's code, its country name and the label to store."""
    t = _tables(spark, tables_dir)
    return registry.code_to_name(t.registry, t.country_codes)


def validate_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code list rows that are malformed, repeated or nameless."""
    return registry.validate_country_codes(_tables(spark, tables_dir).country_codes)


def lookup_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows per status their country label encodes."""
    t = _tables(spark, tables_dir)
    return lookup.lookup_status_counts(t.lookup, t.country_codes)


def lookup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sources with no lookup row, with packets and dates."""
    t = _tables(spark, tables_dir)
    return lookup.lookup_coverage(_all_activity(t, "source", "event_date"), t.lookup)


def invalid_source_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packet sources that are not valid dotted IPv4 addresses."""
    return lookup.invalid_source_addresses(_packets(_tables(spark, tables_dir), "source"))


def activity_with_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every packet with its source's country label."""
    t = _tables(spark, tables_dir)
    keyed = parse.packets_with_keys(_classified(t, "batch_id", "source")).select("delivery_id", "line_no", "batch_id", "source")
    stored = f"{work_dir(spark, 'activity_with_country')}/packets"
    keyed.write.parquet(stored)
    return lookup.with_country(spark.read.schema(keyed.schema).parquet(stored), t.lookup, "line_no").select("delivery_id", "line_no", "batch_id", "source", "country")


def unresolved_sources(spark: SparkSession, tables_dir: str, batch: str | None = None) -> DataFrame:
    """Sources behind one export's unresolved labels, with their packets."""
    t = _tables(spark, tables_dir)
    return reports.unresolved_sources(_batch_packets(t, batch, "source"), t.lookup)


# ---- reports for one export -----------------------------------------------

def latest_top_ports(spark: SparkSession, tables_dir: str, batch: str | None = None, k: int = 15) -> DataFrame:
    """Destination ports hit most in one export (default: the newest)."""
    return reports.top_ports(_batch_packets(_tables(spark, tables_dir), batch, "dpt"), k)


def latest_top_hostnames(spark: SparkSession, tables_dir: str, batch: str | None = None, k: int = 15) -> DataFrame:
    """Host names seen most in one export, compared exactly."""
    return reports.top_hostnames(_batch_packets(_tables(spark, tables_dir), batch, "hostname"), k)


def latest_policy_usage(spark: SparkSession, tables_dir: str, batch: str | None = None) -> DataFrame:
    """Packets per firewall rule in one export, the default rule included."""
    return reports.policy_usage(_batch_packets(_tables(spark, tables_dir), batch, "policy"))


def latest_top_countries(spark: SparkSession, tables_dir: str, batch: str | None = None, k: int = 15) -> DataFrame:
    """Country labels with the most packets in one export."""
    t = _tables(spark, tables_dir)
    return reports.top_countries(_batch_packets(t, batch, "source"), t.lookup, k)


def latest_unresolved_countries(spark: SparkSession, tables_dir: str, batch: str | None = None) -> DataFrame:
    """Packets per unresolved label in one export."""
    t = _tables(spark, tables_dir)
    return reports.unresolved_countries(_batch_packets(t, batch, "source"), t.lookup)


# ---- reports for every export in one job ----------------------------------

def batch_top_ports(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Top destination ports of every export, in one job."""
    return reports.top_ports(_packets(_tables(spark, tables_dir), "batch_id", "dpt"), k, BATCH).select("batch_id", "dpt", "hits")


def batch_top_hostnames(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Top host names of every export, in one job."""
    return reports.top_hostnames(_packets(_tables(spark, tables_dir), "batch_id", "hostname"), k, BATCH).select("batch_id", "hostname", "hits")


def batch_policy_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule usage of every export, in one job."""
    return reports.policy_usage(_packets(_tables(spark, tables_dir), "batch_id", "policy"), BATCH).select("batch_id", "policy", "hits")


def batch_top_countries(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Top country labels by packets of every export, in one job."""
    t = _tables(spark, tables_dir)
    return reports.top_countries(_packets(t, "batch_id", "source"), t.lookup, k, BATCH).select("batch_id", "country", "hits")


def batch_unresolved_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved labels by packets of every export, in one job."""
    t = _tables(spark, tables_dir)
    return reports.unresolved_countries(_packets(t, "batch_id", "source"), t.lookup, BATCH).select("batch_id", "country", "hits")


def approx_unique_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sources of every export."""
    return reports.approx_unique_sources(_packets(_tables(spark, tables_dir), "batch_id", "source"))


# ---- historical reports ---------------------------------------------------

def hist_top_countries(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """Country labels held by the most lookup sources."""
    return reports.hist_top_countries(_tables(spark, tables_dir).lookup, k)


def hist_top_countries_14(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading 14 rows of the historical country report, as the chart shows them."""
    return reports.hist_top_countries(_tables(spark, tables_dir).lookup, 14)


def hist_unresolved_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup sources per unresolved label."""
    return reports.hist_unresolved_countries(_tables(spark, tables_dir).lookup)


def hist_top_ports(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Destination ports hit most across all activity."""
    return reports.top_ports(_all_activity(_tables(spark, tables_dir), "dpt"), k)


def hist_top_hostnames(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Host names seen most across all activity, ignoring case."""
    return reports.hist_top_hostnames(_all_activity(_tables(spark, tables_dir), "hostname"), k)


def hist_policy_usage(spark: SparkSession, tables_dir: str, default_policy: str = schemas.DEFAULT_POLICY) -> DataFrame:
    """Rule usage across all activity, the default drop rule left out."""
    return reports.hist_policy_usage(_all_activity(_tables(spark, tables_dir), "policy"), default_policy)


def hist_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date of all activity."""
    return reports.hist_date_range(_all_activity(_tables(spark, tables_dir), "event_date"))


def approx_port_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Ports carrying at least ``share`` of all activity that has a port."""
    return reports.approx_port_heavy_hitters(_all_activity(_tables(spark, tables_dir), "dpt"), share)


def top_sources(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The sources with the most packets across all activity, for follow-up on scanners."""
    t = _tables(spark, tables_dir)
    return reports.top_sources(_all_activity(t, "source", "dpt", "event_date"), t.lookup, k)


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packets and distinct sources per export and day across all activity."""
    return reports.daily_activity(_all_activity(_tables(spark, tables_dir), "batch_id", "event_date", "source"))


def port_trends(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Each port's share of the latest ``days`` days' packets against all earlier ones, to spot new targets."""
    checkpoint_root(spark)
    return reports.port_trends(_all_activity(_tables(spark, tables_dir), "dpt", "event_date"), days)


# ---- following up on scanners ----------------------------------------------

def scan_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each source's scan sessions across all firewalls: how long, how widely and at how many ports it probed."""
    t = _tables(spark, tables_dir)
    checkpoint_root(spark)
    packets = parse.packets_with_keys(_classified(t, "source", "event_date", "event_time", "dpt"))
    return sessions.scan_sessions(packets.join(t.manifest.select("delivery_id", "device"), "delivery_id"), gap_minutes)


def build_blocklist(spark: SparkSession, tables_dir: str, policy: str = schemas.DEFAULT_POLICY) -> DataFrame:
    """The fewest networks that hold exactly the public sources that a drop rule caught, for a router's blocklist."""
    return networks.blocklist(_all_activity(_tables(spark, tables_dir), "policy", "source"), policy)


def blocklist_backtest(
    spark: SparkSession, tables_dir: str, policy: str = schemas.DEFAULT_POLICY, keep_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """What a blocklist of recent sources would have stopped each day, by how long entries stay on it."""
    activity = _all_activity(_tables(spark, tables_dir), "policy", "source", "event_date")
    return networks.blocklist_backtest(activity, policy, list(keep_days))


def anonymise_activity(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """All packets, fit to publish: pseudonyms instead of addresses, which still show shared networks.

    The same ``secret`` gives the same pseudonyms in every run; without one, each call draws its own.
    """
    activity = _all_activity(_tables(spark, tables_dir), *pseudonyms.PUBLISHED)
    return pseudonyms.anonymise(activity, secret or secrets.token_hex(32))


def abuse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry networks that all packets came from, with their announcing systems, for abuse complaints."""
    t = _tables(spark, tables_dir)
    checkpoint_root(spark)
    return networks.abuse_report(_all_activity(t, "source", "event_date"), t.registry)


# ---- reports after a full run's lookup refresh -----------------------------


# ---- jobs that write ------------------------------------------------------

def load_activity(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load legacy history and every export into a (new) store; return the activity table."""
    t = _tables(spark, tables_dir)
    store = Store(spark, store_root or work_dir(spark, "load_activity"))
    full_run.load_activity(store, t)
    return store.activity()


def reload_export(spark: SparkSession, tables_dir: str, batch: str | None = None, store_root: str | None = None) -> DataFrame:
    """Load everything, then load one export again; return the whole activity table."""
    t = _tables(spark, tables_dir)
    store = Store(spark, store_root or work_dir(spark, "reload_export"))
    full_run.load_activity(store, t)
    chosen = exports.choose_export(t.manifest, batch)
    if chosen is not None:
        again = parse.classify_lines(t.lines, t.manifest, only=chosen)
        loaded = store.batches.loaded().where(F.col("batch_id") == F.lit(chosen.export_name))
        store.batches.replace(full_run.batch_rows(again), loaded)
    return store.activity()


def compact_activity(spark: SparkSession, tables_dir: str, keep_days: int = 90, store_root: str | None = None) -> DataFrame:
    """Load all activity, then replace packets older than ``keep_days`` days by daily counts, which are returned."""
    store = Store(spark, store_root or work_dir(spark, "compact_activity"))
    full_run.load_activity(store, _tables(spark, tables_dir))
    return full_run.compact_activity(store, keep_days).select("batch_id", "event_date", "field", "value", "hits")


def register_sources(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Register new packet sources; the result is written as a complete lookup snapshot."""
    t = _tables(spark, tables_dir)
    snapshots = LookupSnapshots(spark, f"{store_root or work_dir(spark, 'register_sources')}/lookup")
    path = snapshots.write(lookup.register_sources(t.lookup, _packets(t, "source")), "manual", "registered")
    return snapshots.read(path)


def save_reports(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The ten chart reports on the given tables, each saved as its own table.

    The columns that several reports read are kept (memory, then disk)
    while they are written and released afterwards.
    """
    t = _tables(spark, tables_dir)
    store = Store(spark, store_root or work_dir(spark, "save_reports"))
    newest = exports.newest_export(t.manifest)
    activity = _all_activity(t, "dpt", "hostname", "policy", "event_date").persist(StorageLevel.MEMORY_AND_DISK)
    latest = _batch_packets(t, None, "dpt", "hostname", "policy", "source").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inputs = chart_reports.ReportInputs(
            latest_packets=latest,
            latest_name=None if newest is None else newest.export_name,
            activity=activity,
            lookup=t.lookup,
        )
        return chart_reports.save_reports(store, inputs)
    finally:
        activity.unpersist()
        latest.unpersist()


def incremental_run(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The end-to-end run on a (new) store; returns the final lookup table."""
    t = _tables(spark, tables_dir)
    return full_run.incremental_run(t, store_root or work_dir(spark, "incremental_run")).lookup


def repair_history(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The stored packet history without the days that were loaded a second time.

    Both kinds of rows are written to ``history`` in one pass, those set aside
    under ``repeated=true``; the others are returned as read back.
    """
    path = f"{store_root or work_dir(spark, 'repair_history')}/history"
    legacy.mark_repeated_loads(_tables(spark, tables_dir).history).write.mode("overwrite").partitionBy("repeated").parquet(path)
    marked = spark.read.schema(StructType([*schemas.LEGACY_ACTIVITY.fields, StructField("repeated", BooleanType())])).parquet(path)
    return marked.where("NOT repeated").drop("repeated")
