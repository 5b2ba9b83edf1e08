"""State transitions of ledger and registry rows.

Parquet tables cannot be updated in place, so every transition is a function
from the current table to its next state: one ``withColumns`` of
``when(hit, new).otherwise(old)``, which is a narrow projection with no
shuffle.  Every new value is computed from the old row.  Writing the next
state is left to :mod:`auditload.sources.sinks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import (
    equals,
    finalized_status,
    holds,
    is_pending,
    matches_optional,
    set_where,
    ts_lit,
)
from auditload.operators.reports import expired
from auditload.plans.params import CHG_JOB_SQL, CLOCK_SQL, FINAL_JOB_SQL

_LEDGER_COLS = ", ".join(S.LEDGER_COLUMNS)


def _ledger_sql(replacements: dict[str, str], hit: str, prefix: str = "") -> str:
    """SQL that rewrites columns of hit rows and keeps every other value."""
    cols = [
        f"CASE WHEN {hit} THEN {replacements[c]} ELSE {c} END AS {c}" if c in replacements else c
        for c in S.LEDGER_COLUMNS
    ]
    return f"{prefix}SELECT {', '.join(cols)} FROM audit_ledger, clock"


def finalize_hits(batch_no: int | None = None, job: str | None = None):
    """Rows that finalize closes: pending, and of the batch and job where given."""
    return is_pending() & matches_optional("batch_no", batch_no) & matches_optional("job_name", job)


def finalize(ledger: DataFrame, now, batch_no: int | None = None, job: str | None = None) -> DataFrame:
    """Close pending rows: flag 'Y', end and update time now, status from errors.

    Errors give COMPLETED_WITH_ERRORS, an existing FAILED stays FAILED, and any
    other status becomes SUCCESS.  Closed rows are not hits, so finalizing
    twice changes nothing more.
    """
    hit = finalize_hits(batch_no, job)
    now_col = ts_lit(now)
    return ledger.withColumns(
        set_where(
            hit,
            {
                "processed_flag": F.lit(S.FLAG_DONE),
                "run_status": finalized_status(),
                "job_end_time": now_col,
                "update_ts": now_col,
            },
        )
    )


def finalize_report(ledger: DataFrame, batch_no: int | None = None, job: str | None = None) -> DataFrame:
    """Per new status, the rows a finalize would close and their count totals."""
    return (
        ledger.where(finalize_hits(batch_no, job))
        .groupBy(finalized_status().alias("run_status"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("source_count").alias("total_source_records"),
            F.sum("target_count").alias("total_target_records"),
            F.sum("error_count").alias("total_errors"),
        )
    )


FINALIZE_ITEMS_SQL = _ledger_sql(
    {
        "processed_flag": "'Y'",
        "run_status": "CASE WHEN error_count > 0 THEN 'COMPLETED_WITH_ERRORS' "
        "WHEN run_status = 'FAILED' THEN 'FAILED' ELSE 'SUCCESS' END",
        "job_end_time": "clock.now",
        "update_ts": "clock.now",
    },
    hit="processed_flag = 'N'",
    prefix=f"WITH clock AS ({CLOCK_SQL}) ",
)


def reset_processed(ledger: DataFrame) -> DataFrame:
    """Set flag 'Y' back to 'N' for a test rerun; nothing else changes, NULL stays NULL."""
    return ledger.withColumn(
        "processed_flag",
        F.when(equals("processed_flag", S.FLAG_DONE), F.lit(S.FLAG_PENDING)).otherwise(F.col("processed_flag")),
    )


RESET_PROCESSED_SQL = _ledger_sql(
    {"processed_flag": "'N'"}, hit="processed_flag = 'Y'", prefix="WITH clock AS (SELECT 1 AS one) "
)


def retention_split(ledger: DataFrame, now, days: int = 30) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into the rows kept and the (job, item, id, batch) of rows purged.

    Only closed rows last updated strictly before now minus days expire; a
    NULL flag or update time keeps the row.
    """
    gone = expired(now, days)
    kept = ledger.where(~gone)
    purged = ledger.where(gone).select("job_name", "item_id", "audit_id", "batch_no")
    return kept, purged


RETENTION_PURGE_SQL = f"""
WITH clock AS ({CLOCK_SQL})
SELECT {_LEDGER_COLS} FROM audit_ledger, clock
WHERE NOT coalesce(processed_flag = 'Y' AND update_ts < clock.now - INTERVAL 30 DAY, false)
"""


def purge_processed_rows(staging: DataFrame) -> DataFrame:
    """Staging rows that remain after deleting those whose own flag is exactly 'Y'."""
    return staging.where(~equals("processed_flag", S.FLAG_DONE))


def mark_running(
    ledger: DataFrame, batches: list[int], step_name: str, now, job: str | None = None
) -> DataFrame:
    """Set RUNNING, the start time and the step on pending rows of the given batches."""
    hit = is_pending() & holds(F.col("batch_no").isin(list(batches))) & matches_optional("job_name", job)
    now_col = ts_lit(now)
    return ledger.withColumns(
        set_where(
            hit,
            {
                "run_status": F.lit(S.STATUS_RUNNING),
                "job_start_time": now_col,
                "step_name": F.lit(step_name),
                "update_ts": now_col,
            },
        )
    )


def failure_events(failures: DataFrame) -> DataFrame:
    """Per (job, item): the number of distinct failure events and the latest message.

    Copies of an event share its failure_id and count once.  The latest event
    is the one with the largest (failed_at, failure_id).
    """
    return (
        failures.dropDuplicates(["failure_id"])
        .groupBy("job_name", "item_id")
        .agg(
            F.count(F.lit(1)).alias("_events"),
            F.max_by("error_message", F.struct("failed_at", "failure_id")).alias("_message"),
        )
    )


def record_failures(ledger: DataFrame, failures: DataFrame, now) -> DataFrame:
    """Apply failure events to open rows: add to error_count, keep the latest message, set FAILED.

    The per-item event summary is joined to the ledger on (job, item); a NULL
    job never matches.  The flag stays 'N'.
    """
    events = failure_events(failures)
    joined = ledger.join(events, ["job_name", "item_id"], "left")
    hit = is_pending() & F.col("_events").isNotNull()
    now_col = ts_lit(now)
    return joined.withColumns(
        set_where(
            hit,
            {
                "error_count": F.coalesce(F.col("error_count"), F.lit(0)) + F.col("_events"),
                "error_message": F.col("_message"),
                "run_status": F.lit(S.STATUS_FAILED),
                "update_ts": now_col,
            },
        )
    ).select(*ledger.columns)


RECORD_FAILURES_SQL = f"""
WITH clock AS ({CLOCK_SQL}),
ev AS (SELECT DISTINCT ON (failure_id) * FROM item_failures),
agg AS (SELECT job_name, item_id, count(*) AS n,
               arg_max(error_message, (failed_at, failure_id)) AS msg
        FROM ev GROUP BY job_name, item_id)
SELECT l.audit_id, l.job_name, l.item_id, l.processed_flag,
       CASE WHEN l.processed_flag = 'N' AND a.n IS NOT NULL THEN 'FAILED' ELSE l.run_status END AS run_status,
       l.job_start_time, l.job_end_time, l.source_count, l.target_count,
       CASE WHEN l.processed_flag = 'N' AND a.n IS NOT NULL THEN coalesce(l.error_count, 0) + a.n
            ELSE l.error_count END AS error_count,
       CASE WHEN l.processed_flag = 'N' AND a.n IS NOT NULL THEN a.msg ELSE l.error_message END AS error_message,
       l.batch_no, l.step_name, l.create_ts,
       CASE WHEN l.processed_flag = 'N' AND a.n IS NOT NULL THEN clock.now ELSE l.update_ts END AS update_ts
FROM audit_ledger l CROSS JOIN clock
LEFT JOIN agg a ON a.job_name = l.job_name AND a.item_id = l.item_id
"""


def requeue_hits(job: str | None = None):
    """Rows a requeue reopens: status exactly FAILED, of the job where given."""
    return equals("run_status", S.STATUS_FAILED) & matches_optional("job_name", job)


def requeue_failed(ledger: DataFrame, now, job: str | None = None) -> DataFrame:
    """Reopen rows with status exactly FAILED: flag 'N', status and end time cleared.

    Error count, message, batch and everything else stay, so the next run
    retries the item and its history is kept.
    """
    hit = requeue_hits(job)
    return ledger.withColumns(
        set_where(
            hit,
            {
                "processed_flag": F.lit(S.FLAG_PENDING),
                "run_status": F.lit(None).cast("string"),
                "job_end_time": F.lit(None).cast("timestamp_ntz"),
                "update_ts": ts_lit(now),
            },
        )
    )


REQUEUE_FAILED_ITEMS_SQL = _ledger_sql(
    {
        "processed_flag": "'N'",
        "run_status": "NULL",
        "job_end_time": "NULL",
        "update_ts": "clock.now",
    },
    hit="run_status = 'FAILED'",
    prefix=f"WITH clock AS ({CLOCK_SQL}) ",
)


REQUEUE_CHANGES_SQL = f"""
SELECT n.audit_id, 'update' AS change, n.processed_flag, n.run_status, n.error_count
FROM ({REQUEUE_FAILED_ITEMS_SQL}) n JOIN audit_ledger l ON l.audit_id = n.audit_id
WHERE n IS DISTINCT FROM l
"""


def registry_upsert(registry: DataFrame, updates: DataFrame, now) -> DataFrame:
    """Insert or update registry rows by (job_name, target_table).

    ``updates`` must hold job_name and target_table and may omit any other
    column.  A matched key collapses to one row: the update's values, with
    omitted columns kept from the newest old copy.  An inserted row takes the
    defaults: active 'Y', no description, created now.  Both get update_ts now.
    """
    key = ["job_name", "target_table"]
    given = [c for c in updates.columns if c in S.REGISTRY_COLUMNS and c not in key]
    now_col = ts_lit(now)
    newest = Window.partitionBy(*key).orderBy(F.desc_nulls_last("update_ts"), F.desc_nulls_last("create_ts"))
    old_one = (
        registry.join(updates.select(*key).distinct(), key, "left_semi")
        .withColumn("_r", F.row_number().over(newest))
        .where(F.col("_r") == 1)
        .drop("_r")
        .withColumn("_old", F.lit(True))
    )
    u = updates.select(*key, *[F.col(c).alias(f"_u_{c}") for c in given]).dropDuplicates(key)
    merged = u.join(old_one, key, "left").withColumn("_found", F.col("_old").isNotNull())
    defaults = {"active_flag": F.lit(S.ACTIVE_YES), "description": F.lit(None), "create_ts": now_col}
    out = []
    for field in S.REGISTRY_SCHEMA.fields:
        c = field.name
        if c in key:
            out.append(F.col(c))
        elif c == "update_ts":
            out.append(now_col.alias(c))
        elif c in given:
            out.append(F.col(f"_u_{c}").cast(field.dataType).alias(c))
        else:
            out.append(
                F.when(F.col("_found"), F.col(c)).otherwise(defaults.get(c, F.lit(None))).cast(field.dataType).alias(c)
            )
    untouched = registry.join(updates.select(*key).distinct(), key, "left_anti")
    return untouched.select(*S.REGISTRY_COLUMNS).unionByName(merged.select(*out))


MARK_RUNNING_SQL = f"""
WITH clock AS ({CLOCK_SQL}),
p AS ({FINAL_JOB_SQL}),
b AS (SELECT min(batch_no) AS b FROM audit_ledger
      WHERE processed_flag = 'N' AND batch_no IS NOT NULL AND job_name = (SELECT job FROM p))
""" + _ledger_sql(
    {
        "run_status": "'RUNNING'",
        "job_start_time": "clock.now",
        "step_name": "'load'",
        "update_ts": "clock.now",
    },
    hit="processed_flag = 'N' AND batch_no = (SELECT b FROM b) AND job_name = (SELECT job FROM p)",
)

PURGE_PROCESSED_STAGING_ROWS_SQL = f"""
WITH p AS ({CHG_JOB_SQL})
SELECT * FROM target_rows
WHERE target_table = (SELECT target FROM p) AND processed_flag IS DISTINCT FROM 'Y'
"""
