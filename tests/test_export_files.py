"""Line numbers of export files, however the files are split; file contents are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from fwlens import schemas
from fwlens.plans.run import import_export_files
from fwlens.sources.store import Store

LINE = "Friday, March 1, 2024 1:02:03.4 PM [R]IN=eth0 OUT= SRC=10.0.0.{n} DST=192.0.2.1 PROTO=TCP SPT=1 DPT={n}"


def deliver(folder, deliveries: dict[int, str]) -> str:
    for delivery, text in deliveries.items():
        os.makedirs(folder / f"delivery_id={delivery}")
        (folder / f"delivery_id={delivery}" / "log, new.csv").write_text(text, encoding="utf-8", newline="")
    return str(folder)


def made_up_files() -> dict[int, str]:
    rng = random.Random(1)
    pieces = ["", " ", "a,b", "\r", "x\ry", 'an "open quote', "\u00e9" * 40, "z" * 3000, "same", "same"]
    long = "\n".join(rng.choices(pieces, k=900))
    return {1: long, 2: long + "\n", 3: "", 4: "\n\n\n", 7: "no newline"}


def test_import_takes_latest_deliveries_and_sets_bad_lines_aside(spark, tmp_path):
    folder = deliver(tmp_path / "in", {
        1: LINE.format(n=1), 2: "\n".join([LINE.format(n=2), "", "junk", LINE.format(n=3) + "\r"]), 3: LINE.format(n=4),
    })
    day = dt.datetime(2024, 3, 2)
    rows = [(d, "fw", name, day + dt.timedelta(hours=d), day.date(), day.date()) for d, name in ((1, "a"), (2, "a"), (3, "b"), (4, "c"))]
    store = Store(spark, str(tmp_path / "store"))
    packets = import_export_files(store, folder, spark.createDataFrame(rows, schemas.EXPORT_FILES))
    assert sorted((r.batch_id, r.delivery_id, r.line_no, r.dpt) for r in packets.collect()) == [("a", 2, 1, 2), ("a", 2, 4, 3), ("b", 3, 1, 4)]
    assert [(r.batch_id, r.line_no, r.reject_reason) for r in store.rejects().collect()] == [("a", 3, "bad_csv")]
