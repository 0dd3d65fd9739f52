"""Physical-plan checks: the plans stay JVM-side, prune, push down, and join on equality."""

from __future__ import annotations

import pytest

from fwlens.plans import queries as q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "invalid_source_addresses", "hist_top_hostnames", "batch_top_countries",
    "line_accounting", "lookup_coverage",
])
def test_no_python_evaluation(spark, sf0001, name):
    plan = plan_of(getattr(q, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(q.hist_top_ports(spark, sf0001))


def test_one_export_reports_push_the_delivery_filter_to_the_scan(spark, sf0001):
    scans = [line for line in plan_of(q.latest_top_ports(spark, sf0001)).splitlines() if "fw_export_lines" in line]
    assert scans and all("PushedFilters: [IsNotNull(delivery_id), EqualTo(delivery_id," in line for line in scans)


def test_history_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(q.hist_top_ports(spark, sf0001))
    legacy_scans = [line for line in plan.splitlines() if "fw_activity_history" in line]
    assert legacy_scans
    for line in legacy_scans:
        assert "hostname" not in line.split("ReadSchema")[-1]


def test_a_port_report_shuffles_no_other_fields(spark, sf0001):
    keys = [line for line in plan_of(q.hist_top_ports(spark, sf0001)).splitlines() if "HashAggregate(keys=[delivery_id" in line]
    assert keys
    for line in keys:
        assert not any(name in line for name in ("hostname", "policy", "message"))
