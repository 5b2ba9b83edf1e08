"""Monitoring reports over the ledger, registry, targets and batch results.

Each report is one aggregation or one ordered selection.  Grouped reports run
as a partial aggregation on every partition followed by a final aggregation
after the shuffle, so a hot key costs one pre-aggregated row per partition.
Top-k reports use ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k merged at the end, never a full sort.

Each ``*_SQL`` constant states the same report for DuckDB over tables named
like the files; the parameterized ones bind the defaults of
:mod:`auditload.plans.params`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import (
    count_where,
    duration_seconds,
    equals,
    holds,
    is_closed,
    is_pending,
    matches_optional,
    present_and,
    status_label,
    sum_where,
    ts_lit,
    whole_hours,
)
from auditload.plans.params import CLOCK_SQL


def _minus(now, **interval) -> Column:
    """now minus an interval of minutes, hours or days, as a literal Catalyst folds."""
    unit, amount = next(iter(interval.items()))
    return ts_lit(now) - F.expr(f"INTERVAL {int(amount)} {unit.rstrip('s').upper()}")


def pending_batches(ledger: DataFrame, job: str | None = None) -> DataFrame:
    """Per batch of pending rows: rows, and the smallest and largest item id, in batch order."""
    return (
        ledger.where(is_pending() & F.col("batch_no").isNotNull() & matches_optional("job_name", job))
        .groupBy("batch_no")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.min("item_id").alias("first_item_id"),
            F.max("item_id").alias("last_item_id"),
        )
        .orderBy("batch_no")
    )


PENDING_BATCHES_SQL = """
SELECT batch_no, count(*) AS item_count, min(item_id) AS first_item_id, max(item_id) AS last_item_id
FROM audit_ledger
WHERE processed_flag = 'N' AND batch_no IS NOT NULL
GROUP BY batch_no
ORDER BY batch_no
"""


def run_summary(batch_results: DataFrame, run_id: str) -> DataFrame:
    """One row per run: batch totals, the failed batches and the outcome.

    Every row is one batch attempt and counts, repeats included.  A run with
    no rows still gives one row of zeros with outcome SUCCESS.
    """
    failed = ~holds(F.col("success"))
    return (
        batch_results.where(equals("run_id", run_id))
        .agg(
            F.count(F.lit(1)).alias("total_batches"),
            count_where(F.col("success")).alias("successful_batches"),
            count_where(~F.col("success")).alias("failed_batches"),
            F.coalesce(F.sum("item_count"), F.lit(0)).cast("bigint").alias("total_items"),
            F.sort_array(F.collect_list(F.when(failed, F.col("batch_no")))).alias("failed_batch_nos"),
        )
        .select(
            F.lit(run_id).alias("run_id"),
            "total_batches",
            "successful_batches",
            "failed_batches",
            "total_items",
            "failed_batch_nos",
            F.when(F.col("failed_batches") > 0, F.lit("PARTIAL_SUCCESS")).otherwise(F.lit("SUCCESS")).alias("outcome"),
        )
    )


RUN_SUMMARY_SQL = """
WITH r AS (SELECT max(run_id) AS run_id FROM batch_results),
b AS (SELECT * FROM batch_results WHERE run_id = (SELECT run_id FROM r)),
a AS (
  SELECT count(*) AS total_batches,
         count(*) FILTER (WHERE success) AS successful_batches,
         count(*) FILTER (WHERE NOT success) AS failed_batches,
         CAST(coalesce(sum(item_count), 0) AS BIGINT) AS total_items,
         coalesce(list_sort(list(batch_no) FILTER (WHERE NOT success)), []) AS failed_batch_nos
  FROM b)
SELECT (SELECT run_id FROM r) AS run_id, total_batches, successful_batches, failed_batches, total_items,
       failed_batch_nos,
       CASE WHEN failed_batches > 0 THEN 'PARTIAL_SUCCESS' ELSE 'SUCCESS' END AS outcome
FROM a
"""


def recently_finalized_count(ledger: DataFrame, now) -> DataFrame:
    """Closed rows updated at or after now minus one minute, over all batches and jobs."""
    return ledger.where(is_closed() & present_and("update_ts", F.col("update_ts") >= _minus(now, minutes=1))).agg(
        F.count(F.lit(1)).alias("updated_count")
    )


RECENTLY_FINALIZED_COUNT_SQL = f"""
WITH clock AS ({CLOCK_SQL})
SELECT count(*) AS updated_count FROM audit_ledger, clock
WHERE processed_flag = 'Y' AND update_ts >= clock.now - INTERVAL 1 MINUTE
"""


def finalize_summary(ledger: DataFrame, now, batch_no: int | None = None) -> DataFrame:
    """Per status, the rows closed in the last hour (optionally of one batch) and their totals."""
    return (
        ledger.where(
            is_closed()
            & present_and("update_ts", F.col("update_ts") >= _minus(now, hours=1))
            & matches_optional("batch_no", batch_no)
        )
        .groupBy("run_status")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("source_count").alias("total_source_records"),
            F.sum("target_count").alias("total_target_records"),
            F.sum("error_count").alias("total_errors"),
        )
    )


FINALIZE_SUMMARY_SQL = f"""
WITH clock AS ({CLOCK_SQL})
SELECT run_status, count(*) AS count,
       CAST(sum(source_count) AS BIGINT) AS total_source_records,
       CAST(sum(target_count) AS BIGINT) AS total_target_records,
       CAST(sum(error_count) AS BIGINT) AS total_errors
FROM audit_ledger, clock
WHERE processed_flag = 'Y' AND update_ts >= clock.now - INTERVAL 1 HOUR
GROUP BY run_status
"""


def expired(now, days: int = 30) -> Column:
    """Rows the retention rule removes: closed and last updated strictly before now minus days."""
    return is_closed() & present_and("update_ts", F.col("update_ts") < _minus(now, days=days))


def expired_count(ledger: DataFrame, now, days: int = 30) -> DataFrame:
    """Number of ledger rows the retention purge would delete."""
    return ledger.where(expired(now, days)).agg(F.count(F.lit(1)).alias("old_count"))


EXPIRED_COUNT_SQL = f"""
WITH clock AS ({CLOCK_SQL})
SELECT count(*) AS old_count FROM audit_ledger, clock
WHERE processed_flag = 'Y' AND update_ts < clock.now - INTERVAL 30 DAY
"""


def table_row_counts(targets: DataFrame) -> DataFrame:
    """Row count of every target held in a multi-target table, repeats counted."""
    return targets.groupBy("target_table").agg(F.count(F.lit(1)).alias("row_count"))


TABLE_ROW_COUNTS_SQL = """
SELECT target_table, count(*) AS row_count FROM target_rows GROUP BY target_table
"""


def table_row_count(table: DataFrame) -> int:
    """Row count of one table, as a number on the driver."""
    return table.agg(F.count(F.lit(1)).alias("n")).first()["n"]


def registry_stats(registry: DataFrame) -> DataFrame:
    """One row: the registry's label, row count and latest creation time."""
    return registry.agg(
        F.count(F.lit(1)).alias("record_count"), F.max("create_ts").alias("latest_record")
    ).select(F.lit(S.REGISTRY_LABEL).alias("table_name"), "record_count", "latest_record")


REGISTRY_STATS_SQL = """
SELECT 'ETL_AUDT_REF' AS table_name, count(*) AS record_count, max(create_ts) AS latest_record
FROM job_registry
"""


def ledger_stats(ledger: DataFrame) -> DataFrame:
    """One row: total, processed and pending rows and the latest creation time.

    The two conditional counts are sums, so on an empty ledger they are NULL.
    """
    return ledger.agg(
        F.count(F.lit(1)).alias("total_records"),
        sum_where(F.col("processed_flag") == S.FLAG_DONE).alias("processed_count"),
        sum_where(F.col("processed_flag") == S.FLAG_PENDING).alias("pending_count"),
        F.max("create_ts").alias("latest_record"),
    ).select(F.lit(S.LEDGER_LABEL).alias("table_name"), "*")


LEDGER_STATS_SQL = """
SELECT 'ETL_AUDT_FACT' AS table_name, count(*) AS total_records,
       CAST(sum(CASE WHEN processed_flag = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS processed_count,
       CAST(sum(CASE WHEN processed_flag = 'N' THEN 1 ELSE 0 END) AS BIGINT) AS pending_count,
       max(create_ts) AS latest_record
FROM audit_ledger
"""


def daily_summary(ledger: DataFrame) -> DataFrame:
    """Per creation date, flag and status: counts, sums and the time span, newest date first."""
    return (
        ledger.groupBy(F.to_date("create_ts").alias("audit_date"), "processed_flag", "run_status")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.sum("source_count").alias("total_source_records"),
            F.sum("target_count").alias("total_target_records"),
            F.sum("error_count").alias("total_errors"),
            F.min("job_start_time").alias("earliest_start"),
            F.max("job_end_time").alias("latest_end"),
        )
        .orderBy(F.desc_nulls_last("audit_date"), F.asc_nulls_first("processed_flag"), F.asc_nulls_first("run_status"))
    )


DAILY_SUMMARY_SQL = """
SELECT CAST(create_ts AS DATE) AS audit_date, processed_flag, run_status,
       count(*) AS record_count,
       CAST(sum(source_count) AS BIGINT) AS total_source_records,
       CAST(sum(target_count) AS BIGINT) AS total_target_records,
       CAST(sum(error_count) AS BIGINT) AS total_errors,
       min(job_start_time) AS earliest_start, max(job_end_time) AS latest_end
FROM audit_ledger
GROUP BY 1, 2, 3
ORDER BY audit_date DESC NULLS LAST, processed_flag NULLS FIRST, run_status NULLS FIRST
"""


def batch_progress(ledger: DataFrame) -> DataFrame:
    """Per batch, the NULL batch included: total, processed and pending rows and the last update."""
    return (
        ledger.groupBy("batch_no")
        .agg(
            F.count(F.lit(1)).alias("total_items"),
            count_where(F.col("processed_flag") == S.FLAG_DONE).alias("processed"),
            count_where(F.col("processed_flag") == S.FLAG_PENDING).alias("pending"),
            F.max("update_ts").alias("last_update"),
        )
        .orderBy(F.asc_nulls_first("batch_no"))
    )


BATCH_PROGRESS_SQL = """
SELECT batch_no, count(*) AS total_items,
       count(*) FILTER (WHERE processed_flag = 'Y') AS processed,
       count(*) FILTER (WHERE processed_flag = 'N') AS pending,
       max(update_ts) AS last_update
FROM audit_ledger GROUP BY batch_no ORDER BY batch_no NULLS FIRST
"""


def flag_counts(ledger: DataFrame) -> DataFrame:
    """Ledger row count per processed flag, NULL a group."""
    return ledger.groupBy("processed_flag").agg(F.count(F.lit(1)).alias("count"))


FLAG_COUNTS_SQL = """
SELECT processed_flag, count(*) AS count FROM audit_ledger GROUP BY processed_flag
"""


def status_summary(ledger: DataFrame) -> DataFrame:
    """Per flag and status: rows and totals of source and target counts."""
    return ledger.groupBy("processed_flag", "run_status").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("source_count").alias("total_source"),
        F.sum("target_count").alias("total_target"),
    )


STATUS_SUMMARY_SQL = """
SELECT processed_flag, run_status, count(*) AS count,
       CAST(sum(source_count) AS BIGINT) AS total_source, CAST(sum(target_count) AS BIGINT) AS total_target
FROM audit_ledger GROUP BY processed_flag, run_status
"""


def live_status(ledger: DataFrame) -> DataFrame:
    """Per flag and status: a readable label, rows, oldest creation and newest update.

    Grouping is by the raw columns, so one label can appear on several rows.
    """
    return (
        ledger.groupBy("processed_flag", "run_status")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.min("create_ts").alias("oldest"),
            F.max("update_ts").alias("newest"),
        )
        .select("processed_flag", "run_status", status_label().alias("label"), "count", "oldest", "newest")
    )


LIVE_STATUS_SQL = """
SELECT processed_flag, run_status,
       CASE WHEN processed_flag = 'N' THEN 'In Progress'
            WHEN processed_flag = 'Y' AND run_status = 'SUCCESS' THEN 'Completed'
            WHEN processed_flag = 'Y' AND run_status = 'FAILED' THEN 'Failed'
            ELSE 'Unknown' END AS label,
       count(*) AS count, min(create_ts) AS oldest, max(update_ts) AS newest
FROM audit_ledger GROUP BY processed_flag, run_status
"""

# Whole seconds between two naive timestamps, the fraction dropped toward zero.
_SECONDS_SQL = "CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"
DURATION_SECONDS_SQL = _SECONDS_SQL.format(start="job_start_time", end="job_end_time")


def duration_stats(ledger: DataFrame) -> DataFrame:
    """Average, shortest and longest duration in whole seconds, over rows with both times."""
    d = duration_seconds()
    return ledger.where(d.isNotNull()).agg(
        F.avg(d).alias("avg_seconds"), F.min(d).alias("min_seconds"), F.max(d).alias("max_seconds")
    )


DURATION_STATS_SQL = f"""
SELECT avg(d) AS avg_seconds, min(d) AS min_seconds, max(d) AS max_seconds
FROM (SELECT {DURATION_SECONDS_SQL} AS d FROM audit_ledger
      WHERE job_start_time IS NOT NULL AND job_end_time IS NOT NULL)
"""


def failed_items(ledger: DataFrame) -> DataFrame:
    """Rows with status FAILED whatever the flag, latest start first, ties by audit_id."""
    return (
        ledger.where(equals("run_status", S.STATUS_FAILED))
        .select("audit_id", "item_id", "run_status", "error_count", "error_message", "job_start_time", "job_end_time")
        .orderBy(F.desc_nulls_last("job_start_time"), F.asc("audit_id"))
    )


FAILED_ITEMS_SQL = """
SELECT audit_id, item_id, run_status, error_count, error_message, job_start_time, job_end_time
FROM audit_ledger WHERE run_status = 'FAILED'
ORDER BY job_start_time DESC NULLS LAST, audit_id
"""


def latest_pending(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k newest pending rows by creation time (NULL last, ties by audit_id), all columns."""
    return ledger.where(is_pending()).orderBy(F.desc_nulls_last("create_ts"), F.asc("audit_id")).limit(k)


LATEST_PENDING_SQL = """
SELECT * FROM audit_ledger WHERE processed_flag = 'N'
ORDER BY create_ts DESC NULLS LAST, audit_id LIMIT 10
"""


def latest_records(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The k newest rows by creation time with state, times and counts; the sort key is not shown."""
    return (
        ledger.orderBy(F.desc_nulls_last("create_ts"), F.asc("audit_id"))
        .limit(k)
        .select(
            "audit_id", "item_id", "processed_flag", "run_status", "job_start_time", "job_end_time",
            "source_count", "target_count", "error_count",
        )
    )


LATEST_RECORDS_SQL = """
SELECT audit_id, item_id, processed_flag, run_status, job_start_time, job_end_time,
       source_count, target_count, error_count
FROM audit_ledger ORDER BY create_ts DESC NULLS LAST, audit_id LIMIT 20
"""


def top_errors(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent error messages among rows with errors, with the last occurrence."""
    return (
        ledger.where(present_and("error_count", F.col("error_count") > 0))
        .groupBy("error_message")
        .agg(F.count(F.lit(1)).alias("occurrence_count"), F.max("update_ts").alias("last_occurrence"))
        .orderBy(F.desc("occurrence_count"), F.asc_nulls_first("error_message"))
        .limit(k)
    )


TOP_ERRORS_SQL = """
SELECT error_message, count(*) AS occurrence_count, max(update_ts) AS last_occurrence
FROM audit_ledger WHERE error_count > 0
GROUP BY error_message ORDER BY occurrence_count DESC, error_message NULLS FIRST LIMIT 10
"""


def stuck_running_items(ledger: DataFrame, now, hours: int = 12) -> DataFrame:
    """Open rows RUNNING since strictly before now minus the limit, with whole hours running."""
    return ledger.where(
        is_pending()
        & equals("run_status", S.STATUS_RUNNING)
        & present_and("job_start_time", F.col("job_start_time") < _minus(now, hours=hours))
    ).select(
        "audit_id", "job_name", "item_id", "batch_no", "job_start_time",
        whole_hours(F.col("job_start_time"), ts_lit(now)).alias("hours_running"),
    )


STUCK_RUNNING_ITEMS_SQL = f"""
WITH clock AS ({CLOCK_SQL})
SELECT audit_id, job_name, item_id, batch_no, job_start_time,
       CAST(trunc((epoch_us(clock.now) - epoch_us(job_start_time)) / 3600000000.0) AS BIGINT) AS hours_running
FROM audit_ledger, clock
WHERE processed_flag = 'N' AND run_status = 'RUNNING' AND job_start_time < clock.now - INTERVAL 12 HOUR
"""


def job_health_report(ledger: DataFrame) -> DataFrame:
    """Per job: rows by state, the share of closed rows that failed and the lower median duration.

    The median is exact: ``percentile_disc`` keeps a count per distinct value
    and merges partial results, so no job's rows are gathered in one place.
    """
    flag_n, flag_y = is_pending(), is_closed()
    d = duration_seconds()
    return (
        ledger.select("job_name", "processed_flag", "run_status", d.alias("d"))
        .groupBy("job_name")
        .agg(
            F.count(F.lit(1)).alias("total"),
            count_where(flag_n & F.col("run_status").isNull()).alias("pending"),
            count_where(flag_n & equals("run_status", S.STATUS_RUNNING)).alias("running"),
            count_where(flag_n & equals("run_status", S.STATUS_FAILED)).alias("failed_open"),
            count_where(flag_y).alias("closed"),
            count_where(flag_y & equals("run_status", S.STATUS_FAILED)).alias("closed_failed"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d)").cast("bigint").alias("median_seconds"),
        )
        .select(
            "job_name", "total", "pending", "running", "failed_open", "closed", "closed_failed",
            F.when(F.col("closed") > 0, F.col("closed_failed") / F.col("closed")).alias("failure_share"),
            "median_seconds",
        )
    )


JOB_HEALTH_REPORT_SQL = f"""
WITH d AS (
  SELECT job_name, {DURATION_SECONDS_SQL} AS d,
         row_number() OVER (PARTITION BY job_name ORDER BY {DURATION_SECONDS_SQL}) AS pos,
         count(*) OVER (PARTITION BY job_name) AS n
  FROM audit_ledger WHERE job_start_time IS NOT NULL AND job_end_time IS NOT NULL),
med AS (SELECT job_name, min(d) AS median_seconds FROM d WHERE pos = CAST(ceil(n / 2.0) AS BIGINT) GROUP BY job_name),
a AS (
  SELECT job_name, count(*) AS total,
         count(*) FILTER (WHERE processed_flag = 'N' AND run_status IS NULL) AS pending,
         count(*) FILTER (WHERE processed_flag = 'N' AND run_status = 'RUNNING') AS running,
         count(*) FILTER (WHERE processed_flag = 'N' AND run_status = 'FAILED') AS failed_open,
         count(*) FILTER (WHERE processed_flag = 'Y') AS closed,
         count(*) FILTER (WHERE processed_flag = 'Y' AND run_status = 'FAILED') AS closed_failed
  FROM audit_ledger GROUP BY job_name)
SELECT a.job_name, total, pending, running, failed_open, closed, closed_failed,
       CASE WHEN closed > 0 THEN closed_failed / closed END AS failure_share, med.median_seconds
FROM a LEFT JOIN med ON a.job_name IS NOT DISTINCT FROM med.job_name
"""
