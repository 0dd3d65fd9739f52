"""Stored tables and the incremental run: reloads, empty redeliveries, reruns (made-up inputs)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fwlens import schemas
from fwlens.operators import lookup, registry
from fwlens.plans import run as full_run
from fwlens.sources.store import LookupSnapshots, Store
from fwlens.sources.tables import FirewallTables
from helpers import write_tables

LINE = "Friday, March 1, 2024 1:02:03.4 PM [R]IN=eth0 OUT= SRC={src} DST=192.0.2.1 PROTO=TCP SPT=1 DPT={port}"
T0 = dt.datetime(2024, 3, 2, 4, 0, 0)


def manifest_row(delivery_id, name, hours):
    return (delivery_id, "fw-test", name, T0 + dt.timedelta(hours=hours), dt.date(2024, 3, 1), dt.date(2024, 3, 2))


def make_inputs(spark, folder, with_redelivery: bool):
    lines = [(1, 1, LINE.format(src="10.0.0.1", port=22)), (1, 2, LINE.format(src="10.0.0.2", port=80)),
             (1, 2, LINE.format(src="10.0.0.2", port=80)), (2, 1, LINE.format(src="10.0.0.3", port=443))]
    manifest = [manifest_row(1, "a.csv", 0), manifest_row(2, "b.csv", 1)]
    if with_redelivery:
        manifest.append(manifest_row(3, "a.csv", 5))  # a.csv delivered again, with no lines
    return write_tables(
        spark, folder, fw_export_lines=lines, export_files=manifest,
        source_lookup=[("10.0.0.1", "Land AA"), ("10.0.0.9", None)],
        ip_registry=[("10.0.0.0/8", 1, "r", "AB", None)],
        country_codes=[("AA", "Land AA"), ("AB", "Land AB")],
    )


def batch_counts(df):
    return {r["batch_id"]: r["count"] for r in df.groupBy("batch_id").count().collect()}


def test_reload_replaces_batch_and_empty_redelivery_clears_it(spark, tmp_path):
    first = make_inputs(spark, str(tmp_path / "in1"), with_redelivery=False)
    store = Store(spark, str(tmp_path / "store"))
    t1 = FirewallTables(spark, first)
    full_run.load_activity(store, t1)
    assert batch_counts(store.activity()) == {"a.csv": 2, "b.csv": 1}
    loads = lambda: sorted(map(tuple, store.batches.current().where("batch_id = 'b.csv'").collect()))
    before = loads()
    full_run.load_activity(store, t1)
    once = sorted(store.activity().collect())
    assert batch_counts(store.activity()) == {"a.csv": 2, "b.csv": 1}
    # Nothing changed, so nothing was parsed or rewritten.
    assert loads() == before
    second = make_inputs(spark, str(tmp_path / "in2"), with_redelivery=True)
    t2 = FirewallTables(spark, second)
    full_run.load_activity(store, t2)
    assert batch_counts(store.activity()) == {"b.csv": 1}
    assert loads() == before
    assert sorted(r for r in once if r["batch_id"] == "b.csv") == sorted(store.activity().collect())


def test_lines_that_arrive_after_a_load_are_loaded_next_time(spark, tmp_path):
    folder = make_inputs(spark, str(tmp_path / "all"), with_redelivery=False)
    lines = FirewallTables(spark, folder).lines
    store = Store(spark, str(tmp_path / "store"))
    for step, (there, expected) in enumerate([
        ("delivery_id = 2", {"b.csv": 1}),
        ("delivery_id = 2 or line_no = 1", {"a.csv": 1, "b.csv": 1}),
        ("true", {"a.csv": 2, "b.csv": 1}),
    ]):
        part = make_inputs(spark, str(tmp_path / f"in{step}"), with_redelivery=False)
        lines.where(there).write.mode("overwrite").parquet(f"{part}/fw_export_lines.parquet")
        full_run.load_activity(store, FirewallTables(spark, part))
        assert batch_counts(store.activity()) == expected


def test_lookup_snapshots_never_reuse_numbers(spark, tmp_path):
    snaps = LookupSnapshots(spark, str(tmp_path / "lookup"))
    df = spark.createDataFrame([("1.1.1.1", None)], "source string, country string")
    first = snaps.write(df, "r1", "registered")
    os.makedirs(str(tmp_path / "lookup" / "v00000002_r1_refreshed"))  # an interrupted write: no _SUCCESS
    third = snaps.write(df, "r2", "registered")
    assert first.endswith("v00000001_r1_registered") and third.endswith("v00000003_r2_registered")
    assert snaps.latest(not_from_run="r2").endswith("v00000001_r1_registered")


def test_lookup_changes_are_laid_over_the_version_they_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fwlens.sources.store.MERGE_AFTER", 2)
    snaps = LookupSnapshots(spark, str(tmp_path / "lookup"))

    def rows(**countries):
        return spark.createDataFrame([(k, v) for k, v in countries.items()], "source string, country string")

    def read(path):
        return {r.source: r.country for r in snaps.read(path).collect()}

    first = snaps.write(rows(a="X", b=None), "r1", "registered")
    second = snaps.write_changes(rows(b="Y", c="Z"), first, "r1", "refreshed")
    other = snaps.write_changes(rows(d=None), first, "r2", "registered")
    third = snaps.write_changes(rows(c=None), second, "r3", "registered")
    assert read(first) == {"a": "X", "b": None}
    assert read(second) == {"a": "X", "b": "Y", "c": "Z"}
    assert read(other) == {"a": "X", "b": None, "d": None}
    assert read(third) == {"a": "X", "b": "Y", "c": None}
    # The third change in a row is merged into a complete table.
    merged = snaps.write_changes(rows(a="W"), third, "r4", "registered")
    assert "_on" not in merged and spark.read.parquet(merged).count() == 3
    assert read(merged) == {"a": "W", "b": "Y", "c": None} and snaps.latest() == merged


def test_incremental_run_is_repeatable_and_survives_a_stop(spark, tmp_path):
    folder = make_inputs(spark, str(tmp_path / "in"), with_redelivery=False)
    tables = FirewallTables(spark, folder)
    clean = full_run.incremental_run(tables, str(tmp_path / "clean"))
    expected_lookup = sorted(clean.lookup.collect())
    expected_reports = sorted(clean.reports.collect())
    expected_summary = clean.summary.collect()
    expected_activity = sorted(clean.activity.collect())
    assert dict(expected_lookup) == {"10.0.0.1": "Land AA", "10.0.0.2": "Land AB", "10.0.0.3": "Land AB", "10.0.0.9": "Land AB"}
    assert [tuple(r) for r in expected_summary] == [(3, 3, 3)]

    again = full_run.incremental_run(tables, str(tmp_path / "clean"))
    assert sorted(again.lookup.collect()) == expected_lookup
    assert sorted(again.reports.collect()) == expected_reports
    assert again.summary.collect() == expected_summary

    # A run stopped right after registering sources, then run again.
    store = Store(spark, str(tmp_path / "stopped"))
    run_id = full_run.run_fingerprint(tables.manifest)
    full_run.load_activity(store, tables)
    store.lookup.write(lookup.register_sources(tables.lookup, full_run.export_packets(store)), run_id, "registered")
    resumed = full_run.incremental_run(tables, str(tmp_path / "stopped"))
    assert sorted(resumed.lookup.collect()) == expected_lookup
    assert sorted(resumed.reports.collect()) == expected_reports
    assert resumed.summary.collect() == expected_summary
    assert sorted(resumed.activity.collect()) == expected_activity


def test_a_later_run_reads_only_new_exports_for_registration(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    folder = make_inputs(spark, str(tmp_path / "in1"), with_redelivery=False)
    tables = FirewallTables(spark, folder)
    full_run.incremental_run(tables, store.root)
    first = full_run.run_fingerprint(tables.manifest)

    later = write_tables(
        spark, str(tmp_path / "in2"),
        fw_export_lines=[*map(tuple, tables.lines.collect()), (4, 1, LINE.format(src="10.0.0.4", port=25))],
        export_files=[*map(tuple, tables.manifest.collect()), manifest_row(4, "c.csv", 6)],
    )
    more = FirewallTables(spark, later)
    full_run.load_activity(store, more)
    # The run stopped here; the next one still finds what was loaded but not registered.
    fresh = full_run.packets_loaded_since(store, store.covered_deliveries(first))
    assert [(r.batch_id, r.source) for r in fresh.collect()] == [("c.csv", "10.0.0.4")]
    for _ in range(2):
        found = full_run.incremental_run(more, store.root).lookup
        assert sorted(r.source for r in found.collect()) == ["10.0.0.1", "10.0.0.2", "10.0.0.3", "10.0.0.4", "10.0.0.9"]
        # Only the new source was written, when it was registered and when it was resolved.
        assert [r.source for r in spark.read.parquet(store.lookup.latest()).collect()] == ["10.0.0.4"]


def test_line_accounting_balances(spark, sf0001):
    from fwlens.plans import queries as q
    for r in q.line_accounting(spark, sf0001).collect():
        assert r["lines"] == r["bad_csv"] + r["bad_date"] + r["bad_time"] + r["no_policy"] + r["no_source"] + r["ipv6"] + r["packets"]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from fwlens.plans import queries as q
    before = sorted(q.batch_top_hostnames(spark, sf0001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(q.batch_top_hostnames(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_batches_with_special_characters_are_replaced_and_emptied(spark, tmp_path):
    from fwlens.schemas import ACTIVITY

    store = Store(spark, str(tmp_path / "t"))
    odd_name = "fw 01:a=b%c/d.csv"
    row = (1, "Friday", dt.date(2024, 3, 1), "01:00:00.000000", "P", "TCP", "1.1.1.1", 22, False, None)
    names = lambda *batches: spark.createDataFrame([(b,) for b in batches], "batch_id string")
    assert store.activity().count() == 0
    store.batches.replace({"activity": spark.createDataFrame([row + (odd_name,), row + ("plain.csv",)], ACTIVITY)}, names(odd_name, "plain.csv"))
    assert sorted(r["batch_id"] for r in store.activity().collect()) == sorted([odd_name, "plain.csv"])
    store.batches.replace({"activity": spark.createDataFrame([], ACTIVITY)}, names(odd_name))
    assert [r["batch_id"] for r in store.activity().collect()] == ["plain.csv"]
    assert store.batches.has("activity", odd_name) and not store.batches.has("activity", "other")


def test_a_load_that_stops_halfway_changes_nothing(spark, tmp_path, monkeypatch):
    tables = FirewallTables(spark, make_inputs(spark, str(tmp_path / "in1"), with_redelivery=False))
    store = Store(spark, str(tmp_path / "store"))
    full_run.load_activity(store, tables)
    everything = lambda: [sorted(map(repr, read().collect())) for read in (store.activity, store.rejects, store.daily_counts, store.source_sketches)]
    before = everything()
    changed = FirewallTables(spark, make_inputs(spark, str(tmp_path / "in2"), with_redelivery=True))

    def stopped(classified):
        rows = full_run_rows(classified)
        return {**rows, "daily_counts": rows["daily_counts"].withColumn("hits", F.raise_error(F.lit("stopped")).cast("long"))}

    full_run_rows = full_run.batch_rows
    monkeypatch.setattr(full_run, "batch_rows", stopped)
    lines = tables.lines.where("delivery_id = 2").withColumn("delivery_id", F.lit(3).cast("long"))
    changed.lines.union(lines).write.parquet(str(tmp_path / "in3" / "fw_export_lines.parquet"))
    changed._cache["fw_export_lines"] = spark.read.parquet(str(tmp_path / "in3" / "fw_export_lines.parquet"))
    with pytest.raises(Exception, match="stopped"):
        full_run.load_activity(store, changed)
    assert everything() == before
    monkeypatch.undo()
    full_run.load_activity(store, changed)
    assert batch_counts(store.activity()) == {"a.csv": 1, "b.csv": 1}


def test_files_of_a_load_follow_from_its_size_not_from_the_number_of_exports(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    batches = spark.range(300).select(F.format_string("export-%d.csv", "id").alias("batch_id"))
    rejects = batches.select("batch_id", *(F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.REJECTS if f.name != "batch_id"))
    store.batches.replace({"rejects": rejects}, batches)
    assert store.rejects().count() == 300
    assert len(store.rejects().inputFiles()) <= 8
