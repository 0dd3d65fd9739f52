"""Lookup, registry and report rules on small tables written for these tests (made-up values)."""

from __future__ import annotations

import datetime as dt

from fwlens.operators import legacy, lookup, registry, reports
from fwlens.schemas import COUNTRY_CODES, IP_REGISTRY, LEGACY_ACTIVITY, LOOKUP


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def packets_frame(spark, rows):
    """rows: (batch_id, source, dpt, hostname, policy)."""
    return spark.createDataFrame(rows, "batch_id string, source string, dpt int, hostname string, policy string")


CODES = [("AA", "Land AA"), ("AB", "Land AB"), ("AD", "Land d'AD")]


def test_registration_keeps_rows_and_counts_backlog(spark):
    lk = frame(spark, LOOKUP, [("1.1.1.1", "Land AA"), ("2.2.2.2", None), ("3.3.3.3", None)])
    pk = packets_frame(spark, [("b", "1.1.1.1", 1, None, "p"), ("b", "4.4.4.4", 1, None, "p"), ("b", "4.4.4.4", 2, None, "p")])
    registered = lookup.register_sources(lk, pk)
    assert sorted(registered.collect()) == sorted([("1.1.1.1", "Land AA"), ("2.2.2.2", None), ("3.3.3.3", None), ("4.4.4.4", None)])
    assert lookup.pending_count(registered).first()["pending"] == 3
    again = lookup.register_sources(registered, pk)
    assert sorted(again.collect()) == sorted(registered.collect())


def test_unresolved_predicates_differ_between_latest_and_history(spark):
    lk = frame(spark, LOOKUP, [("1.1.1.1", "bad HTTP reply"), ("2.2.2.2", "HTTP lookup failed for"), ("3.3.3.3", "Unknown")])
    pk = packets_frame(spark, [("b", s, 1, None, "p") for s in ["1.1.1.1", "2.2.2.2", "3.3.3.3"]])
    latest = {r["country"] for r in reports.unresolved_countries(pk, lk).collect()}
    hist = {r["country"] for r in reports.hist_unresolved_countries(lk).collect()}
    assert latest == {"HTTP lookup failed for"}
    assert hist == {"bad HTTP reply", "HTTP lookup failed for", "Unknown"}


def test_packets_versus_sources_and_missing_rows(spark):
    lk = frame(spark, LOOKUP, [("1.1.1.1", "Land AA"), ("2.2.2.2", None)])
    pk = packets_frame(spark, [("b", "1.1.1.1", 1, None, "p")] * 3 + [("b", "9.9.9.9", 1, None, "p"), ("b", "2.2.2.2", 1, None, "p")])
    latest = [tuple(r) for r in reports.top_countries(pk, lk).collect()]
    assert latest == [("Land AA", 3), (None, 2)]
    assert [tuple(r) for r in reports.hist_top_countries(lk).collect()] == [("Land AA", 1), (None, 1)]
    assert reports.unresolved_countries(pk, lk).count() == 0


def test_hostname_case_and_blank(spark):
    pk = packets_frame(spark, [
        ("b", "1.1.1.1", 1, "A.example.net", "p"), ("b", "1.1.1.1", 1, "a.example.net", "p"),
        ("b", "1.1.1.1", 1, "", "p"), ("b", "1.1.1.1", 1, None, "p"), ("b", "1.1.1.1", 1, " a.example.net ", "p"),
    ])
    latest = {r["hostname"]: r["hits"] for r in reports.top_hostnames(pk).collect()}
    assert latest == {"A.example.net": 1, "a.example.net": 1, "": 1, " a.example.net ": 1}
    hist = [tuple(r) for r in reports.hist_top_hostnames(pk).collect()]
    assert hist == [("A.example.net", 3)]


def test_ties_and_slices(spark):
    pk = packets_frame(spark, [("b", "1.1.1.1", 10, None, "p"), ("b", "1.1.1.1", 9, None, "p")])
    assert [tuple(r) for r in reports.top_ports(pk, 1).collect()] == [(9, 1)]
    lk = frame(spark, LOOKUP, [(f"10.0.0.{i}", f"C{i % 40:02d}x") for i in range(200)])
    full = [tuple(r) for r in reports.hist_top_countries(lk, 30).collect()]
    assert [tuple(r) for r in reports.hist_top_countries(lk, 14).collect()] == full[:14]


def test_policy_reports(spark):
    pk = packets_frame(spark, [
        ("b", "1", 1, None, "WAN_LOCAL-default-D"), ("b", "1", 1, None, "wan_local-default-d "),
        ("b", "1", 1, None, "Rule-1"), ("b", "1", 1, None, "rule-1 "),
    ])
    latest = [tuple(r) for r in reports.policy_usage(pk).collect()]
    assert latest == [("Rule-1", 1), ("WAN_LOCAL-default-D", 1), ("rule-1 ", 1), ("wan_local-default-d ", 1)]
    assert [tuple(r) for r in reports.hist_policy_usage(pk).collect()] == [("Rule-1", 2)]
    only_default = packets_frame(spark, [("b", "1", 1, None, "WAN_LOCAL-default-D")])
    assert reports.hist_policy_usage(only_default).count() == 0


def test_empty_activity_gives_empty_reports_and_null_range(spark):
    pk = packets_frame(spark, [])
    assert reports.top_ports(pk).count() == 0
    row = reports.hist_date_range(spark.createDataFrame([], "event_date date")).first()
    assert row["start_date"] is None and row["end_date"] is None


def test_legacy_import_undoes_old_parser_artifacts(spark):
    d = dt.date(2024, 3, 1)
    hist = frame(spark, LEGACY_ACTIVITY, [
        (1, "Friday", d, "01:00:00.000000", "P", "TCP ", "1.1.1.1", 24, False, "h.example "),
        (2, "Friday", d, "01:00:00.000000", "P", "ICMP ", "1.1.1.1", 24, False, " "),
        (3, "Friday", d, "01:00:00.000000", "P", "47 LEN=40 TOS=0x00 ", "1.1.1.1", 24, True, None),
        (4, "Friday", d, "01:00:00.000000", "P", "ICMP ", "1.1.1.1", 11211, False, None),
        (5, "Friday", d, "01:00:00.000000", "P", "  ", "1.1.1.1", 24, False, None),
    ])
    rows = {r["id"]: r for r in legacy.import_legacy_activity(hist).collect()}
    assert (rows[1].protocol, rows[1].dpt, rows[1].hostname) == ("TCP", 24, "h.example")
    assert (rows[2].protocol, rows[2].dpt, rows[2].hostname) == ("ICMP", None, "")
    assert (rows[3].protocol, rows[3].dpt, rows[3].do_not_fragment) == ("47", None, True)
    assert rows[4].dpt == 11211
    assert rows[5].protocol is None and rows[5].dpt is None
    assert {r.batch_id for r in rows.values()} == {"legacy"}
