"""Sources and an upsert sink for streaming jobs.

A streaming aggregation in update mode emits, per micro-batch, the groups
that changed with their running values.  ``keyed_upsert`` merges them into a
Parquet table partitioned by a hash bucket of the key: only the buckets a
micro-batch touches are rewritten (dynamic partition overwrite), so the cost
of a micro-batch follows its size, not the size of the table.  Replaying a
micro-batch after a failure writes the same result again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditload.session import materialize
from auditload.sources.sinks import dynamic_partition_overwrite

BUCKET = "_bucket"


def stream_files(spark: SparkSession, directory: str, pattern: str, schema: StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in a directory, as a stream; ``pattern`` filters file names."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(directory)


def stream_table_file(spark: SparkSession, table_path: str) -> DataFrame:
    """A table stored as one ``<name>.parquet`` file or folder, read as a stream of its files."""
    schema = spark.read.parquet(table_path).schema
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return spark.readStream.schema(schema).parquet(table_path)
    directory, name = os.path.split(table_path.rstrip("/"))
    return stream_files(spark, directory, name, schema)


def _bucket(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def keyed_upsert(batch: DataFrame, path: str, keys: list[str], buckets: int = 64) -> None:
    """Replace the rows of ``path`` whose key is in ``batch`` by the batch rows (NULL keys match NULL).

    Keys must be unique within the batch, as they are for the output of a
    grouped streaming aggregation.
    """
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    updates = batch.withColumn(BUCKET, _bucket(keys, buckets))
    if not _exists(spark, path):
        updates.write.partitionBy(BUCKET).parquet(path)
        return
    touched = updates.select(BUCKET).distinct()
    current = spark.read.schema(updates.schema).parquet(path).join(touched, BUCKET, "left_semi")
    cond = [current[k].eqNullSafe(updates[k]) for k in keys]
    kept = current.join(updates, cond, "left_anti")
    merged = materialize(kept.unionByName(updates.select(*current.columns)))
    with dynamic_partition_overwrite(spark):
        merged.write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def read_upserted(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """The current rows of a table maintained by ``keyed_upsert``.

    Before the first non-empty micro-batch the table has no files; it then
    reads as empty with ``schema``.
    """
    if not _exists(spark, path) and schema is not None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop(BUCKET)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
