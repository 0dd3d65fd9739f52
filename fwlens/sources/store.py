"""Stored tables: activity and rejects by batch, lookup snapshots, and reports.

Layout under one store folder::

    activity/load=<id>/...           packets, sorted by export (and 'legacy')
    rejects/...                      lines set aside by the parser, likewise
    daily_counts/..., source_sketches/...      small summaries of each export, likewise
    current_loads/v00000001/         which loads of each batch count, and what they were made from; newest wins
    lookup/v00000001_<run>_<step>/   a complete lookup table
    lookup/v00000002_<run>_<step>_on00000001/   the rows that differ from version 1
    lookup_covers/<run>/             the deliveries whose sources a run's snapshots hold
    reports/<name>/                  one table per chart report
    run_summary/                     counts of the last run

Reloading an export writes its rows anew and then switches to them in all
tables at once. Lines that come later can be added as a further load. Parquet has no ``UPDATE`` and a table cannot be overwritten
while it is read, so each change of the lookup table is a new numbered version.
It holds only the changed rows and names the version that it changes. A reader
takes the newest version whose write committed (``_SUCCESS``), and a failed run
leaves the previous one in place. Nothing here deletes files itself.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fwlens import schemas

_SNAPSHOT = re.compile(r"^v(\d{8})_([A-Za-z0-9]+)_([a-z]+?)(?:_on(\d{8}))?$")
#: After so many versions that hold only changes, the next one is complete again.
MERGE_AFTER = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


@dataclass
class BatchTables:
    """Tables divided into batches, whose batches are replaced together.

    Each load writes its rows to folders of its own. They count as soon as the
    next list of current loads is written, so readers see either all tables
    before a load or all after it, and a load that stops halfway changes
    nothing. A batch without rows is simply listed with a load that has none.
    Rows that a later load replaced stay on disk until someone removes them.
    """

    spark: SparkSession
    root: str
    schemas: dict[str, StructType]

    @property
    def _lists(self) -> str:
        return f"{self.root}/current_loads"

    def current(self) -> DataFrame:
        """``table, batch_id, load, delivery_id, n_lines``: where each batch of each table is stored now.

        The last two say which delivery the batch came from and how many of
        its lines were there, this load's included; they are null if unknown.
        """
        schema = "table string, batch_id string, load string, delivery_id bigint, n_lines bigint"
        for name in sorted(list_dir_names(self.spark, self._lists), reverse=True):
            if path_exists(self.spark, f"{self._lists}/{name}/_SUCCESS"):
                return self.spark.read.schema(schema).parquet(f"{self._lists}/{name}")
        return self.spark.createDataFrame([], schema)

    def read(self, name: str) -> DataFrame:
        """The current rows of a table; empty before its first load.

        The list of loads has one short row per batch. Spark sends it to every
        task if it is small enough, and skips the folders that it doesn't name.
        """
        schema, path = self.schemas[name], f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType([*schema.fields, StructField("load", StringType())])).parquet(path)
        listed = self.current().where(F.col("table") == name).select("load", "batch_id")
        return rows.join(listed, ["load", "batch_id"], "left_semi").select(*schema.fieldNames())

    def has(self, name: str, batch_id: str) -> bool:
        """Whether a batch was loaded, be it without rows."""
        return not self.current().where((F.col("table") == name) & (F.col("batch_id") == batch_id)).isEmpty()

    def loaded(self) -> DataFrame:
        """``batch_id, delivery_id, n_lines, loads``: the delivery each batch came from, its lines then, and in how many loads."""
        return self.current().where(F.col("delivery_id").isNotNull()).groupBy("batch_id", "delivery_id").agg(
            F.max("n_lines").alias("n_lines"), F.count_distinct("load").alias("loads")
        )

    def replace(self, rows: Mapping[str, DataFrame], loaded: DataFrame) -> None:
        """Replace the batches that ``loaded`` lists (``batch_id``) in each table of ``rows``; leave all others.

        ``loaded`` may say what a batch was made from (``delivery_id,
        n_lines``), which is recorded in the same step. Where it has a true
        ``adds``, the rows are added to those that the batch has already.

        Rows of other batches must not be given. They are rebalanced on
        ``batch_id`` and sorted by it, so readers of one batch skip most of the
        rest. The number of files follows from the size of the rows, not from
        the number of batches. Of two loads that end at the same time, one fails.
        """
        load = uuid.uuid4().hex
        for name, own in rows.items():
            together = own.select(*self.schemas[name].fieldNames()).hint("rebalance", "batch_id")
            together.sortWithinPartitions("batch_id").write.parquet(f"{self.root}/{name}/load={load}")
        current = self.current()
        unknown = {"delivery_id": F.lit(None).cast("long"), "n_lines": F.lit(None).cast("long"), "adds": F.lit(False)}
        new = (
            loaded.withColumns({name: value for name, value in unknown.items() if name not in loaded.columns})
            .select("batch_id", *unknown).distinct()
            .withColumns({"table": F.explode(F.array(*map(F.lit, rows))), "load": F.lit(load)})
        )
        kept = current.join(new.where(~F.col("adds")), ["table", "batch_id"], "left_anti")
        number = max((int(name[1:]) for name in list_dir_names(self.spark, self._lists)), default=0) + 1
        kept.unionByName(new.drop("adds")).coalesce(1).write.mode("errorifexists").parquet(f"{self._lists}/v{number:08d}")


@dataclass
class LookupSnapshots:
    """Numbered versions of the lookup table under one folder, complete ones and changes to earlier ones."""

    spark: SparkSession
    path: str

    def _versions(self) -> dict[int, str]:
        """Folder names by number, in order, those of interrupted writes included."""
        names = list_dir_names(self.spark, self.path)
        return {int(m.group(1)): m.group(0) for m in map(_SNAPSHOT.match, sorted(names)) if m}

    def _committed(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")

    def latest(self, not_from_run: str | None = None) -> str | None:
        """Path of the newest committed version (optionally one not written by ``not_from_run``)."""
        for name in reversed(self._versions().values()):
            if self.run_of(name) != not_from_run and self._committed(name):
                return f"{self.path}/{name}"
        return None

    @staticmethod
    def run_of(snapshot_path: str) -> str:
        """The run that wrote the version."""
        return _SNAPSHOT.match(snapshot_path.rsplit("/", 1)[-1]).group(2)

    def _layers(self, snapshot_path: str) -> list[str]:
        """The version's own folder, those it builds on, and last the complete one."""
        versions = self._versions()
        names = [snapshot_path.rsplit("/", 1)[-1]]
        while (base := _SNAPSHOT.match(names[-1]).group(4)) is not None:
            names.append(versions[int(base)])
        return names

    def read(self, snapshot_path: str) -> DataFrame:
        """The whole lookup table as of a version.

        The newest change of each source is found first. Few sources change
        between two complete versions, so Spark can send these to all tasks
        and need not shuffle the complete table.
        """
        *changed, complete = self._layers(snapshot_path)
        rows = self.spark.read.schema(schemas.LOOKUP).parquet(f"{self.path}/{complete}")
        if not changed:
            return rows
        log = self.spark.read.schema(schemas.LOOKUP).parquet(*[f"{self.path}/{name}" for name in changed])
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/v(\d{8})_[^/]*/[^/]*$", 1)
        newest = log.groupBy("source").agg(F.max_by(F.struct("country"), number).alias("row")).select("source", "row.country")
        return rows.join(newest, "source", "left_anti").unionByName(newest)

    def read_latest(self) -> DataFrame | None:
        latest = self.latest()
        return None if latest is None else self.read(latest)

    def write(self, lookup: DataFrame, run_id: str, step: str) -> str:
        """Write ``lookup`` as the next, complete version and return its path."""
        return self._write(lookup, f"{run_id}_{step}")

    def write_changes(self, changes: DataFrame, base_path: str, run_id: str, step: str) -> str:
        """Write the version that differs from ``base_path`` in the rows ``changes``, and return its path.

        ``changes`` has new sources and known ones with another country, each
        once. Now and then the version is written as a complete table, so that
        reading never has to put together more than ``MERGE_AFTER`` changes.
        """
        layers = self._layers(base_path)
        written = self._write(changes, f"{run_id}_{step}_on{_SNAPSHOT.match(layers[0]).group(1)}")
        return written if len(layers) <= MERGE_AFTER else self.write(self.read(written), run_id, step)

    def _write(self, rows: DataFrame, label: str) -> str:
        """Write the next version.

        The number is one past every folder present, committed or not, so an
        interrupted write is never reused and never overwritten.
        """
        target = f"{self.path}/v{max(self._versions(), default=0) + 1:08d}_{label}"
        rows.select("source", "country").write.mode("errorifexists").parquet(target)
        return target


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole (small) result table."""
    df.write.mode("overwrite").parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table that an existing relational database keeps (for example the older job's)."""
    return spark.read.jdbc(url=url, table=table, properties=properties or {})


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Copy a table into a relational database over JDBC (batched inserts per partition)."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


@dataclass
class Store:
    """The stored tables of one deployment, under ``root``."""

    spark: SparkSession
    root: str

    @property
    def batches(self) -> BatchTables:
        """The tables that every load of an export replaces together."""
        return BatchTables(self.spark, self.root, {
            "activity": schemas.ACTIVITY, "rejects": schemas.REJECTS,
            "daily_counts": schemas.DAILY_COUNTS, "source_sketches": schemas.SOURCE_SKETCHES,
        })

    def activity(self) -> DataFrame:
        """All packets, those of the older job included."""
        return self.batches.read("activity")

    def rejects(self) -> DataFrame:
        """Lines that the parser set aside."""
        return self.batches.read("rejects")

    def daily_counts(self) -> DataFrame:
        """Packets by day and port, host name or policy, for all activity ever loaded.

        An export to which lines were added may have several rows for a value, to be added up.
        """
        return self.batches.read("daily_counts")

    def source_sketches(self) -> DataFrame:
        """A small summary of each export's distinct sources."""
        return self.batches.read("source_sketches").groupBy("batch_id").agg(F.hll_union_agg("sketch").alias("sketch"))

    @property
    def lookup(self) -> LookupSnapshots:
        return LookupSnapshots(self.spark, f"{self.root}/lookup")

    def covered_path(self, run_id: str) -> str:
        return f"{self.root}/lookup_covers/{run_id}"

    def loaded_deliveries(self) -> DataFrame:
        """``export_name, delivery_id, n_lines``: the delivery each export was last loaded from, and its lines then."""
        return self.batches.loaded().select(F.col("batch_id").alias("export_name"), "delivery_id", "n_lines")

    def covered_deliveries(self, run_id: str) -> DataFrame | None:
        """Like :meth:`loaded_deliveries`, as it was when the run registered the sources of all these exports."""
        path = self.covered_path(run_id)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            return None
        return self.spark.read.schema("export_name string, delivery_id bigint, n_lines bigint").parquet(path)

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    @property
    def run_summary_path(self) -> str:
        return f"{self.root}/run_summary"

    def read_reports(self, names: list[str]) -> DataFrame:
        frames = [
            self.spark.read.schema(schemas.REPORT_ROWS).parquet(self.report_path(n)) for n in names
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
