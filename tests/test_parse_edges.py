"""Parser edge cases, on lines written for these tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fwlens.functions import clock, packet
from fwlens.operators import parse
from fwlens.plans import queries as q
from helpers import lines_table, write_tables

# Made-up export lines covering the parser's edge cases.
EDGE_LINES = [
    "Saturday, November 25, 2023 10:15:30.123 PM [WAN_LOCAL-default-D]IN=eth0 OUT= SRC=198.51.100.7 (scan.example.net) DST=192.0.2.1 DF PROTO=TCP SPT=40000 DPT=22 WINDOW=1024 SYN",
    "Saturday, November 25, 2023 12:00:01.5 AM [WAN_IN-20-D]IN=eth0 OUT= SRC=203.0.113.9 DST=192.0.2.1 PROTO=UDP SPT=5353 DPT=53 LEN=20",
    "Saturday, November 25, 2023 12:30:00.000001 PM [WAN_IN-20-D]IN=eth0 OUT= SRC=203.0.113.9 DST=192.0.2.1 PROTO=ICMP TYPE=8 CODE=0",
    "Saturday, November 25, 2023 1:02:03.004 AM [WAN_IN-20-D]IN=eth0 OUT= SRC=203.0.113.10 DST=192.0.2.1 PROTO=ICMP TYPE=3 CODE=3 [SRC=192.0.2.1 DST=203.0.113.10 PROTO=UDP SPT=999 DPT=123 LEN=8 ]",
    "Saturday, November 25, 2023 1:02:03.004 AM [WAN_IN-20-D]IN=eth0 OUT= SRC=2001:db8::1 DST=2001:db8::2 PROTO=TCP SPT=1 DPT=443 WINDOW=1 SYN",
    "Saturday, November 25, 2023 1:02:03.004 AM [WAN_IN-20-D]IN=eth0 OUT= SRC=203.0.113.11 (PDF.example.net) DST=192.0.2.1 PROTO=UDP SPT=1 DPT=5060",
    "Saturday, November 25, 2023 1:02:03.004 AM [WAN_IN-20-D]IN=eth0 OUT= SRC=203.0.113.12 () DST=192.0.2.1 PROTO=47 LEN=4",
    "Saturday, November 25, 2023 1:02:03 AM [WAN_IN-20-D]IN=eth0 OUT= SRC=203.0.113.13 DST=192.0.2.1 PROTO=UDP SPT=1 DPT=53 LEN=20",
    "Saturday, November 25, 2023 1:02:03.004 AM [WAN_IN-20-D]link up",
    "garbage line",
    "Sat, Nov 5, 2023 01:02:03.004 am [A]IN=eth0 OUT= SRC=203.0.113.14 DST=192.0.2.1 PROTO=UDP SPT=1 DPT=53 LEN=20",
    "Saturday, November 25, 2023 1:02:03.004 AM [A]IN=eth0 OUT= SRC=203.0.113.15 DST=192.0.2.1, PROTO=UDP SPT=1 DPT=53 LEN=20",
    "Friday, February 30, 2024 1:02:03.004 AM [A]IN=eth0 OUT= SRC=203.0.113.16 DST=192.0.2.1 PROTO=UDP DPT=53",
    "Friday, March 1, 2024 13:02:03.004 AM [A]IN=eth0 OUT= SRC=203.0.113.17 DST=192.0.2.1 PROTO=UDP DPT=53",
    "Friday, March 1, 2024 1:02:03.1234567 AM [A]IN=eth0 OUT= SRC=203.0.113.18 DST=192.0.2.1 PROTO=UDP DPT=53",
    "Friday, March 1, 2024 1:02:03.4 AM []IN=eth0 OUT= SRC=203.0.113.19 DST=192.0.2.1 PROTO=UDP DPT=53",
    "Friday, mar 1, 2024 1:02:03.4 pm [B]IN=eth0 OUT= SRC= DST=192.0.2.1 PROTO=UDP DPT=53",
    "Friday, March 1, 2024 1:02:03.4 PM [B]IN=eth0 OUT= SRC=203.0.113.20 (  Mixed.Example.NET  ) DST=192.0.2.1 PROTO= DPT=99999999999 DF\r",
    '"Friday","March 1"," 2024 1:02:03.4 PM [C]IN=eth0 OUT= SRC=203.0.113.21 DST=192.0.2.1, PROTO=TCP DPT=80"',
    "   \t ",
    "",
    "Friday, March 1, 2024 1:02:03.4 PM [D]IN=eth0 OUT= SRC=203.0.113.22 DST=192.0.2.1 PROTO=TCP DPT=8080 ADF\r\r",
]


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    return write_tables(spark, folder, fw_export_lines=lines_table(*EDGE_LINES))


def by_line(df):
    return {r["line_no"]: r for r in df.collect()}


def test_outcomes(spark, edge_dir):
    rejects = {r["line_no"]: r["reject_reason"] for r in q.rejected_lines(spark, edge_dir).collect()}
    ipv6 = {r["line_no"] for r in q.drop_ipv6(spark, edge_dir).collect()}
    assert rejects == {
        8: "bad_time", 9: "no_source", 10: "bad_csv", 12: "bad_csv", 13: "bad_date",
        14: "bad_time", 15: "bad_time", 16: "no_policy", 17: "no_source",
    }
    assert ipv6 == {5}
    accounting = q.line_accounting(spark, edge_dir).collect()[0]
    assert accounting["blank_lines"] == 2
    assert accounting["lines"] == len(EDGE_LINES) - 2
    assert accounting["packets"] == len(EDGE_LINES) - 2 - len(rejects) - len(ipv6)


def test_fields(spark, edge_dir):
    rows = {r["id"]: r for r in q.parse_exports(spark, edge_dir).collect()}
    one = rows[1]
    assert (one.event_date, one.event_time, one.protocol, one.dpt, one.do_not_fragment, one.hostname) == (
        dt.date(2023, 11, 25), "22:15:30.123000", "TCP", 22, True, "scan.example.net")
    assert rows[2].event_time == "00:00:01.500000" and rows[2].hostname is None and not rows[2].do_not_fragment
    assert rows[3].event_time == "12:30:00.000001" and rows[3].protocol == "ICMP" and rows[3].dpt is None
    assert rows[4].source == "203.0.113.10" and rows[4].protocol == "ICMP" and rows[4].dpt == 123
    assert rows[6].do_not_fragment is False and rows[6].dpt == 5060 and rows[6].hostname == "PDF.example.net"
    assert rows[7].hostname == "" and rows[7].protocol == "47" and rows[7].dpt is None
    assert rows[11].event_date == dt.date(2023, 11, 5) and rows[11].event_time == "01:02:03.004000"
    assert rows[11].dow == "Sat"
    assert rows[18].hostname == "Mixed.Example.NET" and rows[18].protocol is None
    assert rows[18].dpt is None and rows[18].do_not_fragment is True
    assert rows[22].do_not_fragment is False and rows[22].dpt == 8080


def test_quoted_csv_field_keeps_its_commas(spark, edge_dir):
    scanned = by_line(q.scan_export_lines(spark, edge_dir))
    quoted = scanned[19]
    assert quoted.n_fields == 3
    assert quoted.dow == "Friday" and quoted.odate == "March 1"
    assert quoted.message.endswith("DST=192.0.2.1, PROTO=TCP DPT=80")
    assert scanned[12].n_fields == 4 and scanned[12].extra == " PROTO=UDP SPT=1 DPT=53 LEN=20"
    assert 20 not in scanned and 21 not in scanned


def test_one_trailing_carriage_return_is_removed(spark, edge_dir):
    scanned = by_line(q.scan_export_lines(spark, edge_dir))
    assert scanned[18].message.endswith("DF")
    assert scanned[22].message.endswith("ADF\r")


def test_per_field_queries_cover_lines_with_three_or_more_fields(spark, edge_dir):
    ports = by_line(q.parse_dest_port(spark, edge_dir))
    assert 10 not in ports
    assert ports[12].dpt is None  # the port sits in field 4, after the stray comma
    assert ports[19].dpt == 80
    assert ports[3].dpt is None
    times = by_line(q.parse_event_datetime(spark, edge_dir))
    assert times[13].event_date is None and times[14].event_time is None
    assert times[17].event_date == dt.date(2024, 3, 1) and times[17].event_time == "13:02:03.400000"


def test_copies_are_removed_alike_when_their_keys_are_known(spark):
    rows = [(1, no, line) for no, line in enumerate(EDGE_LINES, 1)] + [(1, 1, EDGE_LINES[0])] * 3 + [(1, 9, EDGE_LINES[8])]
    lines = spark.createDataFrame(rows, "delivery_id bigint, line_no bigint, line string").repartition(3)
    chosen = lines.withColumn("export_name", F.lit("a"))
    known = parse.classify(chosen, repeated=parse.repeated_keys(lines))
    assert known.count() == len(EDGE_LINES)
    assert sorted(map(str, known.collect())) == sorted(map(str, parse.classify(chosen).collect()))


def test_each_field_searches_the_message_once(spark):
    messages = spark.createDataFrame([("2024 1:02:03.4 PM [A]IN=eth0 SRC=203.0.113.1 PROTO=UDP DPT=53",)], "message string")
    for field in (packet.policy, packet.protocol, packet.dest_port):
        plan = messages.select(field(F.col("message")).alias("found"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract") == 1


@pytest.mark.parametrize(("opening", "time"), [
    ("2024 12:59:59.9 am", "00:59:59.900000"), ("\t2024\t01:00:00.123456\tPM [A]", "13:00:00.123456"),
    ("2024 0:00:00.1 AM", None), ("2024 13:00:00.1 AM", None), ("2024 1:60:00.1 AM", None), ("2024 1:00:60.1 AM", None),
    ("2024 1:00:00 AM", None), ("20241:00:00.1 AM", None), ("", None),
])
def test_clock(spark, opening, time):
    assert spark.createDataFrame([(opening,)], "message string").select(clock.event_time(F.col("message"))).first()[0] == time


@pytest.mark.parametrize(("text", "found"), [
    ("DF", True), ("A DF\tB", True), ("PDF DFX DF", True), ("PDF", False), ("DFX", False), ("A DF,", False), ("(DF)", False), ("df", False),
])
def test_dont_fragment(spark, text, found):
    assert spark.createDataFrame([(text,)], "message string").select(packet.dont_fragment(F.col("message"))).first()[0] == found
