"""Source files that landed since the last look, so that finding new items doesn't read a source again.

A side table keeps the path of every file whose items are registered.  Files
are told apart by path, not by time: a file that a slow writer publishes late
carries an older time than files already seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload.operators import discovery
from auditload.session import materialize
from auditload.sources import sinks


def new_files(spark: SparkSession, source: str, seen: str) -> DataFrame:
    """Parquet files under a source path that the side table ``seen`` doesn't list: (path).

    Only the listing is read, which Spark takes for every read of the source.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(source)
    paths = listed.select("path")
    if spark.catalog.tableExists(seen):
        paths = paths.join(spark.table(seen), "path", "left_anti")
    return materialize(paths)


def newly_unregistered_items(spark: SparkSession, source: str, files: DataFrame, ledger: DataFrame, source_table: str, job: str) -> DataFrame:
    """Ids in the given new files with no ledger row of the job.

    Equal to a search of the whole source as long as the items of earlier
    files were registered before those files were remembered, and their
    ledger rows are still there.
    """
    everything = spark.read.parquet(source)
    paths = [r["path"] for r in files.collect()]
    rows = spark.read.schema(everything.schema).parquet(*paths) if paths else everything.where("false")
    return discovery.unregistered_items(rows, ledger, source_table, job)


def remember_files(spark: SparkSession, files: DataFrame, seen: str) -> None:
    """Record files as seen; call this once their items are in the ledger."""
    if not spark.catalog.tableExists(seen):
        spark.catalog.createTable(seen, source="parquet", schema=files.schema)
    sinks.append(files, seen)
