"""Laws that hold on the real test tables at the smallest scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from fwlens.operators import reports
from fwlens.plans import queries as q
from fwlens.plans import run as full_run
from fwlens.sources.tables import FirewallTables


def test_lookup_after_a_run_is_unique_and_covers_all_activity(spark, sf0001, scratch):
    tables = FirewallTables(spark, sf0001)
    result = full_run.incremental_run(tables, f"{scratch}/store")
    lk = result.lookup
    assert lk.count() == lk.select("source").distinct().count()
    export_sources = result.activity.where(F.col("batch_id") != "legacy").select("source").distinct()
    assert export_sources.join(lk, "source", "left_anti").count() == 0
    assert lk.where(F.col("country").isNull()).count() == 0


def test_unlimited_country_reports_sum_to_their_inputs(spark, sf0001):
    tables = FirewallTables(spark, sf0001)
    packets = q.parse_exports(spark, sf0001)
    per_batch = {r["batch_id"]: r["count"] for r in packets.groupBy("batch_id").count().collect()}
    sums = reports.top_countries(packets, tables.lookup, None, ["batch_id"]).groupBy("batch_id").agg(F.sum("hits").alias("s"))
    assert {r["batch_id"]: r["s"] for r in sums.collect()} == per_batch
    hist = reports.hist_top_countries(tables.lookup, None).agg(F.sum("hits")).first()[0]
    assert hist == tables.lookup.count()


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(q.parse_exports(spark, sf0001).collect())
        newest_utc = q.latest_top_ports(spark, sf0001).collect()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = sorted(q.parse_exports(spark, sf0001).collect())
        newest_other = q.latest_top_ports(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert utc == other
    assert newest_utc == newest_other


def test_one_export_at_a_time_equals_all_exports_at_once(spark, sf0001):
    all_at_once = {(r["batch_id"], r["dpt"], r["hits"]) for r in q.batch_top_ports(spark, sf0001).collect()}
    names = [r["export_name"] for r in FirewallTables(spark, sf0001).manifest.select("export_name").distinct().collect()]
    one_by_one = set()
    for name in names:
        one_by_one |= {(name, r["dpt"], r["hits"]) for r in q.latest_top_ports(spark, sf0001, batch=name).collect()}
    assert one_by_one == all_at_once


def test_approximate_distinct_sources_within_five_percent(spark, sf001):
    exact = {r["batch_id"]: r["n"] for r in q.parse_exports(spark, sf001).groupBy("batch_id").agg(
        F.count_distinct("source").alias("n")).collect()}
    approx = {r["batch_id"]: r["approx_sources"] for r in q.approx_unique_sources(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for batch, n in exact.items():
        assert abs(approx[batch] - n) <= 0.05 * n


def test_heavy_hitter_ports_meet_their_bounds(spark, sf001):
    activity = q.load_activity(spark, sf001).where(F.col("dpt").isNotNull())
    n = activity.count()
    exact = {r["dpt"]: r["count"] for r in activity.groupBy("dpt").count().collect()}
    reported = {r["dpt"]: r["approx_hits"] for r in q.approx_port_heavy_hitters(spark, sf001).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= reported.keys()
    assert all(exact[p] >= 0.005 * n for p in reported)
    assert all(abs(reported[p] - exact[p]) <= 0.001 * n for p in reported)
