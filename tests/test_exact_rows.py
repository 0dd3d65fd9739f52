"""Exact rows of the jobs over packets and countries, on one small folder of made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from fwlens.plans import queries as q
from helpers import write_tables

LINE = "Friday, March 1, 2024 1:02:03.4 PM [{policy}]IN=eth0 OUT= SRC={src} ({host}) DST=192.0.2.1 PROTO=TCP SPT=1 DPT={port}"
DAY, BEFORE = dt.date(2024, 3, 1), dt.date(2024, 2, 1)


def line(src: str, host: str = "h.example", port: int = 22, policy: str = "R") -> str:
    return LINE.format(src=src, host=host, port=port, policy=policy)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Two exports: ``a.x.csv``, delivered twice, and the newest, ``b``; ``c.csv`` has no lines."""

    def delivery(number: int, name: str, hour: int) -> tuple:
        return (number, "fw-test", name, dt.datetime(2024, 3, 2, hour), DAY, DAY + dt.timedelta(1))

    a = [line("10.0.0.1", "One.example"), line("10.0.0.1", "one.example", 80), line("10.0.0.2", policy="S"), "", "junk"]
    b = [line("10.0.0.3", port=443), line("10.0.0.3", port=443), line("10.0.0.300", port=25), line("10.0.0.5", policy="r")]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("exact")),
        fw_export_lines=[
            (1, 1, line("10.9.9.9")),
            *((2, n, text) for n, text in enumerate(a, 1)), (2, 1, a[0]),
            *((3, n, text) for n, text in enumerate(b, 1)),
            (77, 1, "x"), (77, 1, "x"),
        ],
        export_files=[delivery(1, "a.x.csv", 1), delivery(2, "a.x.csv", 2), delivery(4, "c.csv", 3), delivery(3, "b", 4)],
        fw_activity_history=[(1, "Thursday", BEFORE, "01:00:00.000000", "R", "TCP", "10.0.0.7", 22, False, None)],
        source_lookup=[
            ("10.0.0.1", "Land AA"), ("10.0.0.2", None), ("10.0.0.3", "ZZ"), ("10.0.0.5", "HTTP lookup failed for "),
            ("10.1.0.1", "unknown"), ("10.1.0.2", ""), ("10.1.0.3", "timed out"), ("10.1.0.4", "Land AA"),
        ],
        ip_registry=[
            ("10.0.0.0/24", 1, "r", " aa", None), ("10.1.0.0/24", 2, "r", "ZZ", None), ("10.2.0.0/24", 3, "r", " ", None),
            ("10.3.0.0/24", 4, "r", None, "failed"),
        ],
        country_codes=[("AA", "Land AA"), ("AB", "Land AB")],
    )


EXPECTED = {
    "latest_deliveries": (
        ("export_name", "delivery_id", "deliveries", "lines"), [("a.x.csv", 2, 2, 5), ("b", 3, 1, 4), ("c.csv", 4, 1, 0)]),
    "manifest_reconcile": (
        ("delivery_id", "export_name", "problem", "lines"), [(4, "c.csv", "no_lines", 0), (77, None, "unknown_delivery", 2)]),
    "period_label": (("export_name", "period"), [("a.x.csv", "a"), ("b", "b"), ("c.csv", "c")]),
    "assign_row_ids": (
        ("batch_id", "delivery_id", "line_no"),
        [("a.x.csv", 2, 1), ("a.x.csv", 2, 2), ("a.x.csv", 2, 3), ("b", 3, 1), ("b", 3, 2), ("b", 3, 3), ("b", 3, 4)]),
    "pending_lookups": (("source", "country"), [("10.0.0.2", None), ("10.0.0.5", "HTTP lookup failed for ")]),
    "batch_run_summary": (
        ("batch_id", "entries", "unique_sources", "new_sources"), [("a.x.csv", 3, 2, 0), ("b", 4, 3, 1)]),
    "code_to_name": (
        ("cidr", "code", "name", "label"),
        [("10.0.0.0/24", "AA", "Land AA", "Land AA"), ("10.1.0.0/24", "ZZ", None, "ZZ")]),
    "lookup_status_counts": (
        ("status", "rows"),
        [("code_only", 1), ("empty", 1), ("other", 1), ("pending", 1), ("resolved", 2), ("retry_error", 1), ("unknown", 1)]),
    "lookup_coverage": (
        ("source", "packets", "first_date", "last_date"),
        [("10.0.0.300", 1, DAY, DAY), ("10.0.0.7", 1, BEFORE, BEFORE)]),
    "invalid_source_addresses": (("source", "packets"), [("10.0.0.300", 1)]),
    "activity_with_country": (
        ("delivery_id", "line_no", "batch_id", "source", "country"),
        [(2, 1, "a.x.csv", "10.0.0.1", "Land AA"), (2, 2, "a.x.csv", "10.0.0.1", "Land AA"),
         (2, 3, "a.x.csv", "10.0.0.2", None), (3, 1, "b", "10.0.0.3", "ZZ"), (3, 2, "b", "10.0.0.3", "ZZ"),
         (3, 3, "b", "10.0.0.300", None), (3, 4, "b", "10.0.0.5", "HTTP lookup failed for ")]),
    "unresolved_sources": (
        ("source", "country", "packets"), [("10.0.0.3", "ZZ", 2), ("10.0.0.5", "HTTP lookup failed for ", 1)]),
    "batch_top_hostnames": (
        ("batch_id", "hostname", "hits"),
        [("a.x.csv", "One.example", 1), ("a.x.csv", "h.example", 1), ("a.x.csv", "one.example", 1), ("b", "h.example", 4)]),
    "batch_policy_usage": (
        ("batch_id", "policy", "hits"), [("a.x.csv", "R", 2), ("a.x.csv", "S", 1), ("b", "R", 3), ("b", "r", 1)]),
    "batch_top_countries": (
        ("batch_id", "country", "hits"),
        [("a.x.csv", "Land AA", 2), ("a.x.csv", None, 1), ("b", "HTTP lookup failed for ", 1), ("b", "ZZ", 2), ("b", None, 1)]),
    "batch_unresolved_countries": (
        ("batch_id", "country", "hits"), [("b", "HTTP lookup failed for ", 1), ("b", "ZZ", 2)]),
    "reload_export": (
        ("batch_id", "source", "dpt"),
        [("a.x.csv", "10.0.0.1", 22), ("a.x.csv", "10.0.0.1", 80), ("a.x.csv", "10.0.0.2", 22), ("b", "10.0.0.3", 443),
         ("b", "10.0.0.3", 443), ("b", "10.0.0.300", 25), ("b", "10.0.0.5", 22), ("legacy", "10.0.0.7", 22)]),
    "top_sources": (
        ("source", "packets", "ports", "first_date", "last_date", "country"),
        [("10.0.0.1", 2, 2, DAY, DAY, "Land AA"), ("10.0.0.2", 1, 1, DAY, DAY, None), ("10.0.0.3", 2, 1, DAY, DAY, "ZZ"),
         ("10.0.0.300", 1, 1, DAY, DAY, None), ("10.0.0.5", 1, 1, DAY, DAY, "HTTP lookup failed for "),
         ("10.0.0.7", 1, 1, BEFORE, BEFORE, None)]),
    "daily_activity": (
        ("batch_id", "event_date", "packets", "sources"),
        [("a.x.csv", DAY, 3, 2), ("b", DAY, 4, 3), ("legacy", BEFORE, 1, 1)]),
}


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [(value is None, str(value)) for value in row])


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_are_exact(spark, tables, name):
    columns, rows = EXPECTED[name]
    assert ordered(getattr(q, name)(spark, tables).select(*columns).collect()) == ordered(rows)


def test_saved_reports_are_exact(spark, tables):
    saved: dict[str, list] = {}
    for r in q.save_reports(spark, tables).collect():
        saved.setdefault(f"{r.report} {r.period}", []).append((r.label, r.hits))
    span = "2024-02-01 - 2024-03-01"
    assert {name: ordered(rows) for name, rows in saved.items()} == {name: ordered(rows) for name, rows in {
        "top_ports b": [("443", 2), ("22", 1), ("25", 1)],
        "top_hostnames b": [("h.example", 4)],
        "fw_policy_usage b": [("R", 3), ("r", 1)],
        "top_countries b": [("ZZ", 2), ("HTTP lookup failed for ", 1), (None, 1)],
        "no_countries b": [("ZZ", 2), ("HTTP lookup failed for ", 1)],
        f"top_countries_historical {span}": [
            ("Land AA", 2), ("", 1), ("HTTP lookup failed for ", 1), ("ZZ", 1), ("timed out", 1), ("unknown", 1), (None, 1)],
        f"no_countries_historical {span}": [("", 1), ("HTTP lookup failed for ", 1), ("ZZ", 1), ("unknown", 1)],
        f"top_ports_historical {span}": [("22", 4), ("443", 2), ("25", 1), ("80", 1)],
        f"top_hostnames_historical {span}": [("One.example", 2), ("h.example", 5)],
        f"fw_policy_usage_historical {span}": [("R", 7), ("S", 1)],
    }.items()}
