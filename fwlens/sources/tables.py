"""Readers for the input tables, each with an explicit schema.

``FirewallTables`` bundles the six inputs found in one folder of Parquet
tables (``<folder>/<name>.parquet``). Each table is read lazily, only when a
job first uses it, and with the schema from :mod:`fwlens.schemas`, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fwlens import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "fw_export_lines": schemas.EXPORT_LINES,
    "export_files": schemas.EXPORT_FILES,
    "fw_activity_history": schemas.LEGACY_ACTIVITY,
    "source_lookup": schemas.LOOKUP,
    "ip_registry": schemas.IP_REGISTRY,
    "country_codes": schemas.COUNTRY_CODES,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


@dataclass
class FirewallTables:
    """The input tables of one deployment, read from ``folder``."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def fresh(self, name: str) -> DataFrame:
        """Read ``name`` again, listing its files anew (for a table that grows, like the manifest)."""
        return read_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])
        return self._cache[name]

    @property
    def lines(self) -> DataFrame:
        return self.table("fw_export_lines")

    @property
    def manifest(self) -> DataFrame:
        return self.table("export_files")

    @property
    def history(self) -> DataFrame:
        return self.table("fw_activity_history")

    @property
    def lookup(self) -> DataFrame:
        return self.table("source_lookup")

    @property
    def registry(self) -> DataFrame:
        return self.table("ip_registry")

    @property
    def country_codes(self) -> DataFrame:
        return self.table("country_codes")
