"""Comparison helpers for query results."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["fw_export_lines", "export_files", "fw_activity_history", "source_lookup", "ip_registry", "country_codes"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def multiset(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((v is None, repr(type(v)), repr(v)) for v in r))


def write_tables(spark, folder: str, **tables) -> str:
    """Write small input tables (lists of tuples) under ``folder`` with the library's schemas.

    Tables not given are written empty, so every query can read the folder.
    """
    import datetime as dt

    from fwlens.sources.tables import TABLE_SCHEMAS

    defaults = {"export_files": None}
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        if name == "export_files" and name not in tables and "fw_export_lines" in tables:
            ids = sorted({r[0] for r in tables["fw_export_lines"]})
            base = dt.datetime(2024, 7, 2, 4, 0, 0)
            rows = [
                (d, "fw-test", f"export-{d}.csv", base + dt.timedelta(hours=d), dt.date(2024, 7, 1), dt.date(2024, 7, 2))
                for d in ids
            ]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    del defaults
    return folder


def lines_table(*lines: str, delivery_id: int = 1) -> list[tuple]:
    return [(delivery_id, i, text) for i, text in enumerate(lines, 1)]
