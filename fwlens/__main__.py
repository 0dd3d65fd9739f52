"""Command line: ``python -m fwlens <command> --tables DIR [--store DIR]``.

Commands:

* ``run`` - the incremental run (parse, load, register, resolve, reports);
  prints the run summary.
* ``import --files DIR`` - load a folder of delivered export files into the
  store; prints the packets of each export.
* ``report NAME`` - compute one job by name (see ``fwlens.plans.queries``)
  and print its rows.

Submit with ``spark-submit -m fwlens ...`` or run locally with ``python -m``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fwlens.plans import queries
from fwlens.plans.run import import_export_files, incremental_run
from fwlens.sources.store import Store
from fwlens.sources.tables import FirewallTables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fwlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="incremental run into a store folder")
    run.add_argument("--tables", required=True, help="folder of input tables (<name>.parquet)")
    run.add_argument("--store", required=True, help="folder of the stored tables")
    files = sub.add_parser("import", help="load delivered export files into a store folder")
    files.add_argument("--files", required=True, help="folder of files, as delivery_id=<number>/<name>")
    files.add_argument("--tables", required=True, help="folder of input tables, of which export_files is read")
    files.add_argument("--store", required=True, help="folder of the stored tables")
    rep = sub.add_parser("report", help="compute one job and print its rows")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"fwlens-{args.command}").getOrCreate()
    if args.command == "run":
        result = incremental_run(FirewallTables(spark, args.tables), args.store)
        result.summary.show(truncate=False)
    elif args.command == "import":
        packets = import_export_files(Store(spark, args.store), args.files, FirewallTables(spark, args.tables).manifest)
        packets.groupBy("batch_id", "delivery_id").count().orderBy("batch_id").show(truncate=False)
    else:
        job = getattr(queries, args.name)
        job(spark, args.tables).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
