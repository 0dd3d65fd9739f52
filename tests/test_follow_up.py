"""Blocklists, scan sessions, pseudonyms and the history repair, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random

from fwlens.operators import legacy, networks, pseudonyms, sessions
from fwlens.plans import queries as q
from fwlens.schemas import LEGACY_ACTIVITY

DAY = dt.date(2024, 3, 1)


def test_smallest_cover_joins_whole_networks_only(spark):
    first = 203 * 2**24 + 113 * 2**8  # 203.0.113.0
    numbers = [first + n for n in (0, 1, 2, 3, 5, 6, 7)]
    cover = networks.smallest_cover(spark.createDataFrame([(n, 2) for n in numbers], "ip bigint, packets bigint"))
    assert sorted(tuple(r) for r in cover.collect()) == [
        ("203.0.113.0/30", 8), ("203.0.113.5/32", 2), ("203.0.113.6/31", 4)]


def test_smallest_cover_joins_across_16_bit_blocks(spark):
    every = spark.range(2**17).selectExpr(f"id + {198 * 2**24 + 18 * 2**16} AS ip", "1L AS packets")
    assert [tuple(r) for r in networks.smallest_cover(every).collect()] == [("198.18.0.0/15", 2**17)]


def test_backtest_lists_an_address_until_its_days_run_out(spark):
    def packet(day, source, policy="drop"):
        return (DAY + dt.timedelta(day), source, policy)

    packets = [packet(0, "192.0.2.1"), packet(1, "192.0.2.2"), packet(1, "192.0.2.001"), packet(1, "10.0.0.1"),
               packet(3, "192.0.2.2"), packet(3, "192.0.2.1", " Pass"), packet(3, "192.0.2.1", None), packet(4, "192.0.2.9", "pass")]
    activity = spark.createDataFrame(packets, "event_date date, source string, policy string")
    rows = networks.blocklist_backtest(activity, "Drop", [1, 2]).orderBy("event_date", "keep_days").collect()
    assert [((r[0] - DAY).days, *r[1:]) for r in rows] == [
        (0, 1, 0, 1, 0, 0, 0.0), (0, 2, 0, 1, 0, 0, 0.0),
        (1, 1, 1, 2, 1, 0, 0.5), (1, 2, 1, 2, 1, 0, 0.5),
        (3, 1, 0, 1, 0, 0, 0.0), (3, 2, 2, 1, 1, 2, 1.0)]


def test_pseudonyms_share_exactly_the_bits_that_addresses_share(spark):
    draw = random.Random(3)
    numbers = [draw.getrandbits(32) for _ in range(40)]
    numbers += [n ^ (1 << bit) for n in numbers[:3] for bit in range(32)]
    sources = [str(ipaddress.ip_address(n)) for n in numbers]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate([*sources, "1.2.3.256", None, "001.2.3.4", "1.2.3.4"])], "i int, source string")

    def names(secret):
        return [r.source for r in pseudonyms.with_pseudonyms(rows, secret).orderBy("i").collect()]

    found = names("a secret made up for this test")
    assert found == names("a secret made up for this test") and found[-4:-2] == [None, None] and found[-2] == found[-1]
    hidden = [int(ipaddress.ip_address(s)) for s in found[:-4]]
    for a, x in zip(numbers, hidden):
        for b, y in zip(numbers, hidden):
            assert (a ^ b).bit_length() == (x ^ y).bit_length()
    assert sum(a != b for a, b in zip(found, names("another"))) > 100


def test_anonymised_activity_keeps_every_packet(spark, sf0001, scratch):
    shared = [c for c in pseudonyms.PUBLISHED if c != "source"]
    packets = q.load_activity(spark, sf0001, store_root=scratch)
    found = q.anonymise_activity(spark, sf0001, secret="made up for this test")
    assert found.columns == pseudonyms.PUBLISHED
    assert sorted(map(repr, found.select(*shared).collect())) == sorted(map(repr, packets.select(*shared).collect()))
    assert not {r.source for r in found.limit(50).collect()} & {None, ""}


def test_sessions_split_after_a_pause_longer_than_the_gap(spark):
    times = [(DAY, "23:50:00.000000", 22, "a"), (DAY + dt.timedelta(1), "00:20:00.000000", 22, "b"),
             (DAY + dt.timedelta(1), "00:50:00.000001", None, "a")]
    packets = spark.createDataFrame(
        [("192.0.2.1", *t) for t in times], "source string, event_date date, event_time string, dpt int, device string")
    assert sorted(tuple(r) for r in sessions.scan_sessions(packets).collect()) == [
        ("192.0.2.1", DAY, "23:50:00.000000", DAY + dt.timedelta(1), "00:20:00.000000", 2, 2, 1),
        ("192.0.2.1", DAY + dt.timedelta(1), "00:50:00.000001", DAY + dt.timedelta(1), "00:50:00.000001", 1, 1, 0)]


def test_alerts_equal_a_plain_count_of_ports_in_the_last_hour(spark):
    draw = random.Random(7)
    start = dt.datetime(2024, 3, 1, 20)
    packets = [(draw.choice("abc"), start + dt.timedelta(minutes=10 * draw.randrange(60), microseconds=draw.randrange(2)),
                draw.choice([None, *range(9)])) for _ in range(250)]
    packets += [("edge", start + dt.timedelta(minutes=m), port) for m, port in [(0, 1), (1, 2), (2, 3), (30, 4), (60, 5), (61, 5)]]
    packets += [("late", start + dt.timedelta(minutes=m, microseconds=m), port) for m, port in [(0, 1), (1, 2), (2, 3), (30, 4), (60, 5)]]
    expected = {}
    for source, at, port in sorted(packets, key=lambda p: p[1]):
        ports = {q for s, t, q in packets if s == source and q is not None and at - dt.timedelta(hours=1) <= t <= at}
        if port is not None and len(ports) >= 5:
            expected.setdefault((source, at.date()), (f"{at:%H:%M:%S.%f}", len(ports)))
    assert ("edge", DAY) in expected and ("late", DAY) not in expected and len(expected) > 4
    rows = spark.createDataFrame([(s, t.date(), f"{t:%H:%M:%S.%f}", p) for s, t, p in packets],
                                 "source string, event_date date, event_time string, dpt int")
    assert {(r[0], r[1]): (r[2], r[3]) for r in sessions.scan_alerts(rows).collect()} == expected


def test_only_a_second_load_of_the_same_rows_is_repeated(spark):
    def row(i, protocol, hostname):
        return (i, "Friday", DAY, "01:00:00.000000", "R", protocol, "192.0.2.1", 22, False, hostname)

    first = [row(1, "TCP", None), row(2, "TCP", None), row(3, "UDP", "x")]
    again = [row(11, "UDP", "x"), row(12, "TCP", None), row(13, "TCP", None)]
    other = [row(21, None, "TCP"), row(22, "TCP", None), row(23, "UDP", "x")]
    history = spark.createDataFrame(first + again + other, LEGACY_ACTIVITY)
    for block_rows in (2, 1000):  # loads that cross blocks of ids, and loads within one
        marked = legacy.mark_repeated_loads(history, block_rows)
        assert sorted(r.id for r in marked.where("repeated").collect()) == [11, 12, 13]
        assert marked.count() == 9
