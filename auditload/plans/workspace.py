"""A writable catalog namespace for one run of a writing query.

Writing queries run against tables in a new database whose files live in a
new folder under the session's checkpoint folder, so every run starts from a
known state, never disturbs another run, and never writes into the folder
its input tables came from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auditload.session import new_run_folder


class Workspace:
    """A fresh database and folder for the tables one run writes."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_run_folder(spark, purpose)
        self.db = f"auditload_{purpose}_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE {self.db} LOCATION '{self.root}/db'")

    def name(self, table: str) -> str:
        return f"{self.db}.{table}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, table: str) -> str:
        """Store rows as a new table of this workspace and return its full name."""
        full = self.name(table)
        df.write.format("parquet").saveAsTable(full)
        return full

    def save_partitioned(self, df: DataFrame, table: str, column: str) -> str:
        """Store rows as a new table of this workspace, partitioned by ``column``."""
        full = self.name(table)
        df.hint("rebalance", column).write.format("parquet").partitionBy(column).saveAsTable(full)
        return full

    def empty(self, table: str, schema: StructType, partition_by: str | None = None) -> str:
        """Create an empty Parquet table of this workspace (a catalog entry, no Spark job)."""
        full = self.name(table)
        if partition_by is None:
            self.spark.catalog.createTable(full, source="parquet", schema=schema)
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet PARTITIONED BY (`{partition_by}`)")
        return full
