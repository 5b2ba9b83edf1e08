"""Housekeeping jobs: emptying CHG staging targets and ledger retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload.functions import equals, is_chg_kind
from auditload.operators import transitions
from auditload.operators.reports import expired, table_row_count
from auditload.session import materialize, work_root
from auditload.sources import sinks

PURGE_MODES = ("DELETE", "TRUNCATE")
PURGE_REPORT_SCHEMA = (
    "table_name string, mode string, status string, rows_before bigint, rows_removed bigint, rows_after bigint"
)


def purge_staging(spark: SparkSession, registry: DataFrame, target: str, table: str,
                  mode: str = "DELETE") -> DataFrame:
    """Empty a CHG staging table after its run and report what was removed.

    A target with no registry row is SKIPPED and a target not registered as
    CHG, a missing table or an unknown mode FAILS; neither removes anything.
    Otherwise the rows are counted, removed with TRUNCATE or DELETE (any
    letter case), and the table is checked to be empty afterwards.
    """
    mode_u = (mode or "").upper()
    kinds = registry.where(equals("target_table", target)).select(is_chg_kind().alias("chg")).collect()

    def report(status: str, before, removed, after) -> DataFrame:
        return spark.createDataFrame([(target, mode_u, status, before, removed, after)], PURGE_REPORT_SCHEMA)

    if not kinds:
        return report("SKIPPED", None, 0, None)
    if not spark.catalog.tableExists(table):
        return report("FAILED", None, 0, None)
    before = table_row_count(spark.table(table))
    if not any(k["chg"] for k in kinds) or mode_u not in PURGE_MODES:
        return report("FAILED", before, 0, before)
    sinks.empty_table(spark, table, mode_u)
    after = table_row_count(spark.table(table))
    status = "SUCCESS" if after == 0 else "FAILED"
    return report(status, before, before - after, after)


def apply_retention(spark: SparkSession, ledger_table: str, purged_table: str, now, days: int = 30,
                    root: str | None = None) -> int:
    """Delete closed ledger rows older than the retention period; return how many.

    The (job, item, id, batch) of purged rows are appended to a side table
    first, so registration never mistakes a purged item for a new one and ids
    and batch numbers are never reused.  The kept rows are then written to a
    new folder and the ledger switches to it only after that write succeeds;
    on a ledger partitioned by date only the dates holding expired rows change.
    """
    ledger = spark.table(ledger_table)
    _, purged = transitions.retention_split(ledger, now, days)
    purged = materialize(purged.withColumn("purged_at", F.lit(str(now)).cast("timestamp_ntz")))
    if spark.catalog.tableExists(purged_table):
        deleted = sinks.append(purged, purged_table)
    else:
        purged.write.format("parquet").saveAsTable(purged_table)
        deleted = table_row_count(spark.table(purged_table))
    sinks.delete_where(spark, ledger_table, expired(now, days), root or work_root(spark))
    return deleted


def finalize_with_report(ledger: DataFrame, now, batch_no: int | None = None, job: str | None = None,
                         report: list | None = None) -> DataFrame:
    """The finalized ledger; the rows closed per new status are computed first and kept in ``report``.

    The report is materialized before the new state is written, so it
    describes exactly the rows this call closes.
    """
    summary = materialize(transitions.finalize_report(ledger, batch_no, job))
    if report is not None:
        report.append(summary)
    return transitions.finalize(ledger, now, batch_no, job)


def closed_count(report: DataFrame) -> int:
    """Number of rows a finalize closed, from its per-status report."""
    return int(report.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")).first()["n"])
