"""Writing targets, ledger states and staging tables.

Tables are catalog tables (``db.table``) backed by Parquet.  The write paths:

* ``append`` adds rows and reports how many, counted by ``observe`` during the
  write itself rather than by a second scan;
* ``replace_contents`` overwrites a staging table with one run's rows;
* ``publish_version`` writes a new state of a table to a new folder and only
  then points the table at it, so a failed write leaves the old state whole
  (older folders are kept for rollback and removed by storage retention);
* ``empty_table`` truncates or deletes all rows, keeping the schema;
* ``write_partitioned`` lays a table out by a partition column.

Plans that read the table they are about to change must be materialized
first (``checkpoint``), because a lazy plan evaluated after the write would
see its own output.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.session import materialize


def is_path(table: str) -> bool:
    return "/" in table or ":" in table


def _counted(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{label}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


# Layout columns a table may carry that are derived from a stored column.
DERIVED_COLUMNS = {"audit_date": ("create_ts", lambda: F.to_date("create_ts"))}


def _aligned(df: DataFrame, table: str) -> DataFrame:
    """Rows in the column order and types of a catalog table.

    An absent layout column (such as the ledger's ``audit_date``) is derived
    from its stored column; any other absent column is NULL.
    """
    present = set(df.columns)

    def value(name: str):
        if name in present:
            return F.col(name)
        if name in DERIVED_COLUMNS and DERIVED_COLUMNS[name][0] in present:
            return DERIVED_COLUMNS[name][1]()
        return F.lit(None)

    return df.select(
        *[value(f.name).cast(f.dataType).alias(f.name) for f in df.sparkSession.table(table).schema.fields]
    )


def append(df: DataFrame, table: str, partition_by: list[str] | None = None) -> int:
    """Append rows to a catalog table (by position of its columns) or a Parquet path; return the count."""
    counted, obs = _counted(df, "append")
    if is_path(table):
        writer = counted.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(table)
    else:
        _aligned(counted, table).write.insertInto(table)
        df.sparkSession.catalog.refreshTable(table)
    return int(obs.get.get("rows", 0))


def replace_contents(df: DataFrame, table: str) -> int:
    """Overwrite a catalog table's rows with these rows in one write; return the count.

    Only catalog tables are replaced, so the table's own storage is what
    changes; a bare path is refused rather than overwritten.
    """
    if is_path(table):
        raise ValueError(f"replace needs a catalog table, not a path: {table}")
    counted, obs = _counted(df, "replace")
    _aligned(counted, table).write.insertInto(table, overwrite=True)
    df.sparkSession.catalog.refreshTable(table)
    return int(obs.get.get("rows", 0))


def replace_batches(df: DataFrame, table: str, batches: DataFrame) -> None:
    """Write rows into a table partitioned by ``batch_no``, replacing what an earlier attempt left of their items.

    ``batches`` has the (batch_no, item_id) being written.  Rows of other
    items in the same batches are kept.  Whole partitions are exchanged after
    the job succeeds, so a stopped write can simply be repeated.
    """
    spark = df.sparkSession
    current = spark.table(table)
    others = current.join(batches.select("batch_no").distinct(), "batch_no", "left_semi").join(batches.select("item_id"), "item_id", "left_anti")
    rows = _aligned(df, table).unionByName(others.select(*current.columns))
    with dynamic_partition_overwrite(spark):
        rows.hint("rebalance", "batch_no").write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


def publish_version(spark: SparkSession, df: DataFrame, table: str, root: str,
                    partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next state of ``table`` and switch the table to it after success.

    The new state goes to a new folder under ``root``; the table is created
    there, or re-pointed there with ``ALTER TABLE ... SET LOCATION``.
    Returns the new folder.
    """
    location = f"{root.rstrip('/')}/{table.replace('.', '__')}/v_{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {table}")
    return location


def empty_table(spark: SparkSession, table: str, mode: str = "DELETE") -> None:
    """Remove every row of a catalog table, keeping its schema.

    TRUNCATE empties the table directly; DELETE overwrites it with an empty
    result of the same schema (stock Parquet tables have no row-level DELETE).
    """
    if mode.upper() == "TRUNCATE":
        spark.sql(f"TRUNCATE TABLE {table}")
    else:
        empty = spark.createDataFrame([], spark.table(table).schema)
        empty.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


def write_partitioned(df: DataFrame, path: str, column: str) -> str:
    """Write rows laid out in one folder per value of ``column`` (NULL gets its own folder).

    Rows of one value are brought together, but a value with very many rows
    is split over several tasks, which adaptive execution decides from the
    shuffled sizes.
    """
    df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(path)
    return path


def ledger_with_audit_date(ledger: DataFrame) -> DataFrame:
    """Ledger rows plus audit_date, the UTC date of create_ts, for date-partitioned storage."""
    return ledger.withColumn("audit_date", F.to_date("create_ts"))


def small_file_partitions(table: DataFrame, parts: list[str], target_file_bytes: int) -> DataFrame:
    """Partitions whose files could be packed into fewer: their columns, files, rows and bins.

    ``bins`` is the number of files of the target size that hold the
    partition.  File sizes come with the rows themselves, so no file is asked
    for its size; a table without partition columns is one partition.
    """
    files = table.select(*parts, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"))
    files = files.groupBy(*parts, "_path").agg(F.max("_size").alias("_size"), F.count(F.lit(1)).alias("_rows"))
    found = files.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("files"), F.sum("_rows").alias("rows"),
        F.greatest(F.lit(1), F.ceil(F.sum("_size") / target_file_bytes)).alias("bins"))
    return found.where(F.col("files") > F.col("bins"))


def compact(spark: SparkSession, table: str, root: str, target_file_bytes: int = 128 * 1024 * 1024) -> dict:
    """Rewrite the partitions of a catalog table that have more files than their size needs, keeping every row.

    Other partitions keep their files.  A partition's rows are spread evenly
    over its new files.  A table without partitions is written to a new
    folder, checked by count, and only then switches to it.
    """
    before = spark.table(table)
    parts = partition_columns(spark, table)
    crowded = materialize(small_file_partitions(before, parts, target_file_bytes))
    done = crowded.agg(F.count(F.lit(1)), F.sum("files"), F.sum("bins"), F.sum("rows")).first()
    outcome = {"table": table, "partitions": done[0], "files_before": done[1] or 0, "rows": done[3] or 0, "success": True}
    if not done[0]:
        return outcome | {"files_after": 0}
    row_hash = F.xxhash64(*before.columns)
    if not parts:
        location = f"{root.rstrip('/')}/{table.replace('.', '__')}/v_{uuid.uuid4().hex}"
        before.repartition(done[2], row_hash).write.mode("errorifexists").parquet(location)
        rows_after = spark.read.parquet(location).count()
        if rows_after != done[3]:
            raise RuntimeError(f"compaction of {table} wrote {rows_after} rows, expected {done[3]}")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
        return outcome | {"files_after": done[2], "location": location}
    crowded = crowded.select(*[F.col(c).alias(f"_{c}") for c in parts], "bins")
    same = [before[c].eqNullSafe(crowded[f"_{c}"]) for c in parts]
    rows = before.join(crowded, same).repartition(done[2], *parts, F.pmod(row_hash, F.col("bins")))
    with dynamic_partition_overwrite(spark):
        rows.select(*before.columns).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    return outcome | {"files_after": done[2]}


def create_control_tables(spark: SparkSession, namespace: str, location: str | None = None) -> DataFrame:
    """Create the registry and ledger tables in a namespace if missing, keeping existing data.

    Column defaults (active 'Y'; flag 'N', error_count 0; both timestamps the
    insert time) are declared in the DDL, so SQL inserts that omit a column
    get them.  Returns one row per table: name, column count and row count.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")
    spark.sql(S.REGISTRY_DDL.format(name=f"{namespace}.job_registry"))
    spark.sql(S.LEDGER_DDL.format(name=f"{namespace}.audit_ledger"))
    rows = []
    for name in ("job_registry", "audit_ledger"):
        t = spark.table(f"{namespace}.{name}")
        rows.append((name, len(t.columns), t.count()))
    return spark.createDataFrame(rows, "table_name string, column_count int, row_count bigint")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Partition columns of a catalog table, in order."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def apply_transition(spark: SparkSession, table: str, transition, hit, root: str) -> None:
    """Write ``transition(rows)`` as the next state of a catalog table.

    ``hit`` is a predicate covering every row the transition may change.  On
    a partitioned table only the partitions holding such rows are recomputed,
    materialized and replaced with a dynamic partition overwrite, which Spark
    commits after the job succeeds; a replay recomputes the same partitions.
    An unpartitioned table gets a whole new version (``publish_version``).
    """
    current = spark.table(table)
    parts = partition_columns(spark, table)
    if not parts:
        publish_version(spark, transition(current).select(*current.columns), table, root)
        return
    touched = current.where(hit).select(*parts).distinct()
    cond = [current[c].eqNullSafe(touched[c]) for c in parts]
    scope = current.join(touched, cond, "left_semi")
    changed = materialize(transition(scope).select(*current.columns))
    with dynamic_partition_overwrite(spark):
        changed.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


@contextlib.contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwrite replaces only the partitions present in the written rows."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _partition_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, _dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, _dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_partitions(spark: SparkSession, table: str, partitions: list[dict]) -> None:
    """Drop the given partitions (column -> value maps; a NULL value is the NULL partition)."""
    for spec in partitions:
        clause = ", ".join(f"{col} = {_partition_literal(val)}" for col, val in spec.items())
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({clause})")
    spark.catalog.refreshTable(table)


def delete_where(spark: SparkSession, table: str, gone, root: str) -> None:
    """Remove the rows where ``gone`` is true from a catalog table.

    On a partitioned table only partitions holding such rows change: those
    that keep some rows are rewritten with them (dynamic partition overwrite),
    and those left empty are dropped, because an overwrite cannot empty a
    partition.  An unpartitioned table gets a new version without the rows.
    """
    current = spark.table(table)
    parts = partition_columns(spark, table)
    if not parts:
        publish_version(spark, current.where(~gone), table, root)
        return
    touched = materialize(current.where(gone).select(*parts).distinct())
    cond = [current[c].eqNullSafe(touched[c]) for c in parts]
    kept = materialize(current.join(touched, cond, "left_semi").where(~gone).select(*current.columns))
    kept_parts = kept.select(*parts).distinct()
    emptied = touched.join(kept_parts, [touched[c].eqNullSafe(kept_parts[c]) for c in parts], "left_anti")
    emptied_specs = [row.asDict() for row in emptied.collect()]
    if not kept.isEmpty():
        with dynamic_partition_overwrite(spark):
            kept.write.insertInto(table, overwrite=True)
    drop_partitions(spark, table, emptied_specs)
