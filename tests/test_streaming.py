"""Streaming ingest and registration with a manifest that grows between restarts (made-up lines)."""

from __future__ import annotations

import datetime as dt

from fwlens.schemas import EXPORT_FILES, EXPORT_LINES, LOOKUP
from fwlens.sources.store import Store
from fwlens.streaming import exports as stream

LINE = "Friday, March 1, 2024 1:02:03.4 PM [R]IN=eth0 OUT= SRC={src} DST=192.0.2.1 PROTO=TCP SPT=1 DPT={port}"
T0 = dt.datetime(2024, 3, 2, 4, 0, 0)


def delivery(d, name, hours):
    return (d, "fw-test", name, T0 + dt.timedelta(hours=hours), dt.date(2024, 3, 1), dt.date(2024, 3, 2))


LINES = {
    1: [(1, 1, LINE.format(src="10.0.0.1", port=22)), (1, 1, LINE.format(src="10.0.0.1", port=22)),
        (1, 2, "garbage line")],
    2: [(2, 1, LINE.format(src="10.0.0.2", port=80)), (2, 2, LINE.format(src="10.0.0.3", port=80))],
    3: [(3, 1, LINE.format(src="10.0.0.4", port=443))],
}
MANIFESTS = [
    [delivery(1, "a.csv", 0), delivery(2, "b.csv", 1)],
    [delivery(1, "a.csv", 0), delivery(2, "b.csv", 1), delivery(3, "a.csv", 5), delivery(4, "b.csv", 6)],
]


def run_two_phases(spark, root, start):
    """Phase 1: deliveries 1 and 2 under the first manifest. Phase 2: delivery 3 lands,
    and the manifest adds a redelivery of a.csv (3) and an empty redelivery of b.csv (4)."""
    state = {"manifest": MANIFESTS[0]}

    def manifest():
        return spark.createDataFrame(state["manifest"], EXPORT_FILES)

    for phase, ids in enumerate([[1, 2], [3]]):
        state["manifest"] = MANIFESTS[phase]
        for d in ids:
            spark.createDataFrame(LINES[d], EXPORT_LINES).coalesce(1).write.parquet(f"{root}/landing/d{d}")
        query = start(f"{root}/landing/*", manifest)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return spark.createDataFrame(MANIFESTS[1], EXPORT_FILES)


def packets(store):
    return sorted((r.batch_id, r.source, r.dpt) for r in store.activity().collect())


def test_later_deliveries_replace_earlier_rows_across_restarts(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    run_two_phases(
        spark, str(tmp_path),
        lambda landing, manifest: stream.start_ingest(spark, landing, manifest, store, str(tmp_path / "ckpt")))
    assert packets(store) == [("a.csv", "10.0.0.4", 443)]
    assert store.rejects().count() == 0
    assert [tuple(r) for r in stream.streamed_port_counts(store).collect()] == [(443, 1)]


def test_a_manifest_row_may_arrive_after_its_lines(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    stream.ingest_batch(spark.createDataFrame(LINES[1] + LINES[2], EXPORT_LINES), store, 0)
    stream.load_streamed(store, spark.createDataFrame(MANIFESTS[0][1:], EXPORT_FILES))
    assert packets(store) == [("b.csv", "10.0.0.2", 80), ("b.csv", "10.0.0.3", 80)]
    stream.load_streamed(store, spark.createDataFrame(MANIFESTS[0], EXPORT_FILES))
    assert packets(store) == [("a.csv", "10.0.0.1", 22), ("b.csv", "10.0.0.2", 80), ("b.csv", "10.0.0.3", 80)]
    assert [r.reject_reason for r in store.rejects().collect()] == ["bad_csv"]


def test_copies_of_a_line_in_two_micro_batches_count_once(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    manifest = spark.createDataFrame(MANIFESTS[0], EXPORT_FILES)
    for epoch, rows in enumerate([LINES[1], LINES[1][:1]]):
        stream.ingest_batch(spark.createDataFrame(rows, EXPORT_LINES), store, epoch)
        stream.load_streamed(store, manifest)
    assert packets(store) == [("a.csv", "10.0.0.1", 22)]
    assert [tuple(r) for r in stream.streamed_port_counts(store).collect()] == [(22, 1)]


def test_lines_that_continue_an_export_are_added_and_others_load_it_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream, "MERGE_AFTER", 2)
    store = Store(spark, str(tmp_path / "store"))
    manifest = spark.createDataFrame(MANIFESTS[0][:1], EXPORT_FILES)

    def arrive(epoch, *numbers):
        lines = [(1, n, LINE.format(src=f"10.0.0.{n}", port=n)) for n in numbers] + [(1, numbers[0], LINE.format(src=f"10.0.0.{numbers[0]}", port=numbers[0]))]
        stream.ingest_batch(spark.createDataFrame(lines, EXPORT_LINES), store, epoch)
        for _ in range(2):  # loading twice changes nothing
            stream.load_streamed(store, manifest)
        current = store.batches.current().where("table = 'activity'")
        assert {r.n_lines for r in store.batches.loaded().collect()} == {sum(r.n_lines for r in spark.read.parquet(f"{store.root}/streamed_counts").collect())}
        return {r.load for r in current.collect()}

    first = arrive(0, 10, 11)
    second = arrive(1, 12, 13)
    assert len(second) == 2 and first < second  # what was loaded stays in place
    assert packets(store) == [("a.csv", f"10.0.0.{n}", n) for n in (10, 11, 12, 13)]
    out_of_order = arrive(2, 5, 12)
    assert len(out_of_order) == 1 and not out_of_order & second
    assert sorted(port for *_, port in packets(store)) == [5, 10, 11, 12, 13]
    assert [len(arrive(epoch, 17 + epoch)) for epoch in (3, 4, 5)] == [2, 3, 1]  # put together after two additions
    assert sorted(port for *_, port in packets(store)) == [5, 10, 11, 12, 13, 20, 21, 22]
    assert store.daily_counts().where("field = 'dpt'").groupBy().sum("hits").first()[0] == 8
    assert store.source_sketches().count() == 1


def test_registration_adds_each_new_source_of_a_latest_delivery_once(spark, tmp_path):
    known = spark.createDataFrame([("10.0.0.1", "Land AA")], LOOKUP)
    seen = str(tmp_path / "seen")
    final = run_two_phases(
        spark, str(tmp_path),
        lambda landing, manifest: stream.start_registration(spark, landing, seen, str(tmp_path / "ckpt")))
    first = spark.createDataFrame(MANIFESTS[0], EXPORT_FILES)

    def registered(manifest):
        return sorted(tuple(r) for r in stream.registered_lookup(spark, seen, manifest, known).collect())

    assert registered(final) == [("10.0.0.1", "Land AA"), ("10.0.0.4", None)]
    assert registered(first) == [("10.0.0.1", "Land AA"), ("10.0.0.2", None), ("10.0.0.3", None)]


def test_a_replayed_micro_batch_changes_nothing(spark, tmp_path):
    store, seen = Store(spark, str(tmp_path / "store")), str(tmp_path / "seen")
    manifest = spark.createDataFrame(MANIFESTS[0], EXPORT_FILES)
    batch = spark.createDataFrame(LINES[1] + LINES[2], EXPORT_LINES)
    for _ in range(2):  # the same epoch processed twice, as after a failure
        stream.ingest_batch(batch, store, 0)
        stream.load_streamed(store, manifest)
        stream.register_batch(batch, seen, 0)
    assert [source for _, source, _ in packets(store)] == ["10.0.0.1", "10.0.0.2", "10.0.0.3"]
    registered = stream.registered_lookup(spark, seen, manifest, spark.createDataFrame([], LOOKUP))
    assert sorted(r.source for r in registered.collect()) == ["10.0.0.1", "10.0.0.2", "10.0.0.3"]


def test_alerts_are_written_while_lines_arrive_and_withdrawn_by_a_later_delivery(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    manifest = [delivery(1, "a.csv", 0), delivery(2, "b.csv", 1)]

    def ports(d, *found):
        return [(d, i, LINE.format(src="10.0.0.7", port=port)) for i, port in enumerate(found, 1)]

    steps = [ports(1, 21, 22, 23), ports(2, 23, 80, 443), ports(3, 25)]
    standing = []
    for lines in steps:
        if lines[0][0] == 3:
            manifest.append(delivery(3, "a.csv", 5))
        spark.createDataFrame(lines, EXPORT_LINES).coalesce(1).write.parquet(str(tmp_path / f"landing/d{lines[0][0]}"))
        query = stream.start_alerts(
            spark, str(tmp_path / "landing/*"), lambda: spark.createDataFrame(manifest, EXPORT_FILES), store, str(tmp_path / "ckpt"))
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        standing.append([(r.source, r.ports) for r in stream.scan_alerts(store).collect()])
    assert standing == [[], [("10.0.0.7", 5)], []]
    raised = spark.read.parquet(f"{store.root}/raised_alerts").collect()
    assert [(r.source, r.ports, r.epoch) for r in raised] == [("10.0.0.7", 5, 1)]


def test_parsed_lines_are_not_sent_around_to_find_their_export(spark, tmp_path, monkeypatch):
    plans, load_exports = [], stream.load_exports

    def load(store, arrived, classified_lines, **options):
        def classified(todo):
            rows = classified_lines(todo)
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return rows
        load_exports(store, arrived, classified, **options)

    monkeypatch.setattr(stream, "load_exports", load)
    store = Store(spark, str(tmp_path / "store"))
    stream.ingest_batch(spark.createDataFrame(LINES[1] + LINES[2], EXPORT_LINES), store, 0)
    stream.load_streamed(store, spark.createDataFrame(MANIFESTS[0], EXPORT_FILES))
    assert packets(store) == [("a.csv", "10.0.0.1", 22), ("b.csv", "10.0.0.2", 80), ("b.csv", "10.0.0.3", 80)]
    joins = [line for line in plans[0].splitlines() if "Join" in line]
    # The lines are on the left.
    assert "BroadcastHashJoin" in joins[0] and "BuildRight" in joins[0]
