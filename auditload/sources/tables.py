"""Reading the tables a run works on.

A table is named either by a catalog identifier (``db.table`` or
``catalog.schema.table``) or by a path to Parquet data.  The operators take
DataFrames, so reading is kept apart from the logic and Catalyst can push
filters and column pruning into whichever scan is used.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The tables of one audited-load deployment, by their file names in a folder.
TABLE_NAMES = (
    "job_registry",
    "audit_ledger",
    "source_rows",
    "target_rows",
    "batch_results",
    "item_failures",
    "ledger_feed",
)


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a table by catalog name, or Parquet data by path (anything with a '/' or ':')."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def qualified(name: str, database: str | None) -> str:
    """A table name with the database prefixed only when the name is bare (has no dot)."""
    if database is None or "." in name or "/" in name:
        return name
    return f"{database}.{name}"


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class TableFolder:
    """The audited-load tables stored as Parquet in one folder; each is read once per instance."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    @functools.cached_property
    def registry(self) -> DataFrame:
        return self.read("job_registry")

    @functools.cached_property
    def ledger(self) -> DataFrame:
        return self.read("audit_ledger")

    @functools.cached_property
    def sources(self) -> DataFrame:
        return self.read("source_rows")

    @functools.cached_property
    def targets(self) -> DataFrame:
        return self.read("target_rows")

    @functools.cached_property
    def batch_results(self) -> DataFrame:
        return self.read("batch_results")

    @functools.cached_property
    def failures(self) -> DataFrame:
        return self.read("item_failures")

    @functools.cached_property
    def feed(self) -> DataFrame:
        return self.read("ledger_feed")
