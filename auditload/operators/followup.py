"""What past runs left to look into: failed batches, slow items, rising errors and items closed too early.

Large tables are aggregated to one row per item, batch or week before they
are joined, so a hot item, job or error code reaches a join as few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import count_where, duration_seconds, equals, is_active, is_pending
from auditload.operators.quality import FEED_VALUE_COLUMNS
from auditload.operators.reports import DURATION_SECONDS_SQL

BATCH = ["job_name", "batch_no"]


def batches_to_resume(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Batches that failed in every attempt, with the number of items still open in them.

    Exact copies of a result count as one attempt.  Batches without open
    items are listed with 0.
    """
    failed = (
        results.distinct().groupBy(*BATCH)
        .agg(F.count(F.lit(1)).alias("attempts"), F.max("finished_at").alias("last_finished_at"), F.max("success").alias("_done"))
        .where(~F.col("_done")).drop("_done")
    )
    still_open = ledger.where(is_pending()).groupBy(*BATCH).agg(F.count_distinct("item_id").alias("open_items"))
    return failed.join(still_open, BATCH, "left").fillna(0, ["open_items"])


BATCHES_TO_RESUME_SQL = """
WITH f AS (SELECT job_name, batch_no, count(*) AS attempts, max(finished_at) AS last_finished_at
           FROM (SELECT DISTINCT * FROM batch_results) GROUP BY job_name, batch_no HAVING NOT bool_or(success))
SELECT f.*, (SELECT count(DISTINCT l.item_id) FROM audit_ledger l
             WHERE l.job_name = f.job_name AND l.batch_no = f.batch_no AND l.processed_flag = 'N') AS open_items
FROM f
"""


def batch_durations(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per run and batch: its items, when they started and ended, and the slowest of them.

    Times are those the ledger holds now, so a batch retried in a later run
    shows the same times in both.  Ties for the slowest go to the smallest id.
    """
    seconds = duration_seconds()
    slowest = F.min(F.when(seconds.isNotNull(), F.struct((-seconds).alias("less"), "item_id")))
    items = ledger.groupBy(*BATCH).agg(
        F.count_distinct("item_id").alias("items"), F.min("job_start_time").alias("first_start"),
        F.max("job_end_time").alias("last_end"), slowest.alias("_slowest"),
    )
    return results.select("run_id", *BATCH).distinct().join(items, BATCH, "left").select(
        "run_id", *BATCH, F.coalesce("items", F.lit(0)).alias("items"), "first_start", "last_end",
        F.col("_slowest.item_id").alias("slowest_item"), (-F.col("_slowest.less")).cast("bigint").alias("slowest_seconds"),
    )


BATCH_DURATIONS_SQL = f"""
WITH l AS (SELECT *, {DURATION_SECONDS_SQL} AS seconds FROM audit_ledger),
i AS (SELECT job_name, batch_no, count(DISTINCT item_id) AS items, min(job_start_time) AS first_start,
             max(job_end_time) AS last_end, max(seconds) AS slowest_seconds FROM l GROUP BY job_name, batch_no),
s AS (SELECT l.job_name, l.batch_no, min(l.item_id) AS slowest_item FROM l
      JOIN i ON l.job_name = i.job_name AND l.batch_no = i.batch_no AND l.seconds = i.slowest_seconds
      GROUP BY l.job_name, l.batch_no)
SELECT r.run_id, r.job_name, r.batch_no, coalesce(items, 0) AS items, first_start, last_end, slowest_item,
       CAST(slowest_seconds AS BIGINT) AS slowest_seconds
FROM (SELECT DISTINCT run_id, job_name, batch_no FROM batch_results) r
LEFT JOIN i ON r.job_name = i.job_name AND r.batch_no = i.batch_no
LEFT JOIN s ON r.job_name = s.job_name AND r.batch_no = s.batch_no
"""


def error_trends(failures: DataFrame) -> DataFrame:
    """Failures per job, error code and week (from Monday), with the change from the week before.

    Every pair has a row for each week from its first failure to the latest
    failure of all, so an error that vanished shows as 0.  Copies of an event
    count once and a missing code is a code of its own.
    """
    week = F.trunc(F.to_date("failed_at"), "week")
    weekly = (
        failures.dropDuplicates(["failure_id"]).groupBy("job_name", "error_code", week.alias("week"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("item_id").alias("of_items"))
    )
    latest = F.lit(failures.agg(F.max(week)).first()[0]).cast("date")
    pair = Window.partitionBy("job_name", "error_code")
    until = F.coalesce(F.date_sub(F.lead("week").over(pair.orderBy("week")), 7), latest)
    return (
        weekly.withColumn("until", until)
        .withColumn("week_start", F.explode(F.expr("sequence(week, until, INTERVAL 7 DAYS)")))
        .select(
            "job_name", "error_code", "week_start",
            *[F.when(F.col("week") == F.col("week_start"), F.col(c)).otherwise(0).alias(name)
              for c, name in (("n", "failures"), ("of_items", "items"))],
        )
        .withColumn("change", F.col("failures") - F.lag("failures").over(pair.orderBy("week_start")))
    )


ERROR_TRENDS_SQL = """
WITH ev AS (SELECT DISTINCT ON (failure_id) *, CAST(date_trunc('week', failed_at) AS DATE) AS week FROM item_failures),
p AS (SELECT job_name, error_code, min(week) AS first_week FROM ev GROUP BY job_name, error_code),
w AS (SELECT job_name, error_code, CAST(unnest(generate_series(
        CAST(first_week AS TIMESTAMP), (SELECT CAST(max(week) AS TIMESTAMP) FROM ev), INTERVAL 7 DAY)) AS DATE) AS week_start FROM p),
c AS (SELECT w.job_name, w.error_code, w.week_start, count(failure_id) AS failures, count(DISTINCT item_id) AS items
      FROM w LEFT JOIN ev ON w.job_name = ev.job_name AND w.error_code IS NOT DISTINCT FROM ev.error_code
                         AND w.week_start = ev.week GROUP BY ALL)
SELECT *, failures - lag(failures) OVER (PARTITION BY job_name, error_code ORDER BY week_start) AS change FROM c
"""


def ledger_history(feed: DataFrame) -> DataFrame:
    """Per committed version of the ledger: when, and how many rows it inserted, updated and deleted."""
    counted = {"inserted": "insert", "updated": "update_postimage", "deleted": "delete"}
    return feed.groupBy("commit_version").agg(
        F.max("commit_ts").alias("commit_ts"),
        *[count_where(F.col("change_type") == kind).alias(name) for name, kind in counted.items()],
    )


LEDGER_HISTORY_SQL = """
SELECT commit_version, max(commit_ts) AS commit_ts, count(*) FILTER (change_type = 'insert') AS inserted,
       count(*) FILTER (change_type = 'update_postimage') AS updated, count(*) FILTER (change_type = 'delete') AS deleted
FROM ledger_feed GROUP BY commit_version
"""


def closed_item_gaps(registry: DataFrame, ledger: DataFrame, sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Items closed as successful of which a permanent target holds fewer rows than its source.

    Every active target of a job is checked against the source it is
    registered with.  Staging targets are left out, as they are emptied after
    each run, and so are items without rows in that source.
    """
    permanent = registry.where(is_active() & ~F.col("target_kind").eqNullSafe("CHG")).select(
        "job_name", "source_table", "target_table").distinct()
    closed = ledger.where(equals("processed_flag", S.FLAG_DONE) & equals("run_status", S.STATUS_SUCCESS)).select(
        "job_name", "item_id").distinct()
    landed = sources.groupBy("source_table", "item_id").agg(F.count(F.lit(1)).alias("source_count"))
    loaded = targets.groupBy("target_table", "item_id").agg(F.count(F.lit(1)).alias("target_count"))
    return (
        closed.join(permanent, "job_name").join(landed, ["source_table", "item_id"])
        .join(loaded, ["target_table", "item_id"], "left").fillna(0, ["target_count"])
        .where("target_count < source_count")
        .select("job_name", "source_table", "target_table", "item_id", "source_count", "target_count")
    )


CLOSED_ITEM_GAPS_SQL = """
WITH r AS (SELECT DISTINCT job_name, source_table, target_table FROM job_registry
           WHERE active_flag = 'Y' AND target_kind IS DISTINCT FROM 'CHG'),
c AS (SELECT DISTINCT job_name, item_id FROM audit_ledger WHERE processed_flag = 'Y' AND run_status = 'SUCCESS'),
s AS (SELECT source_table, item_id, count(*) AS n FROM source_rows GROUP BY ALL),
t AS (SELECT target_table, item_id, count(*) AS n FROM target_rows GROUP BY ALL)
SELECT r.*, c.item_id, s.n AS source_count, coalesce(t.n, 0) AS target_count
FROM r JOIN c ON c.job_name = r.job_name
JOIN s ON s.source_table = r.source_table AND s.item_id = c.item_id
LEFT JOIN t ON t.target_table = r.target_table AND t.item_id = c.item_id
WHERE coalesce(t.n, 0) < s.n
"""


def unrecorded_ledger_changes(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Ledger rows whose stored state their change history doesn't explain: (audit_id, finding).

    NO_HISTORY: the feed doesn't know the row.  LOST: the row is gone without
    a delete in its latest version.  DELETED: it is there despite one.
    CHANGED: no state recorded in the latest version equals the stored row.
    Both tables are shuffled once, on the row's id.
    """
    stored = ledger.select("audit_id", F.struct(*FEED_VALUE_COLUMNS).alias("stored"))
    recorded = feed.select(
        "audit_id", "commit_version", (F.col("change_type") == "delete").alias("deleted"),
        F.when(F.col("change_type").isin("insert", "update_postimage"), F.struct(*FEED_VALUE_COLUMNS)).alias("state"))
    equal = F.col("state").isNotNull() & F.col("state").eqNullSafe(F.col("stored"))
    latest = recorded.join(stored, "audit_id", "full").groupBy("audit_id").agg(
        F.bool_or(F.col("stored").isNotNull()).alias("there"),
        F.max(F.struct("commit_version", "deleted"))["deleted"].alias("deleted"),
        F.max(F.struct("commit_version", equal.alias("equal")))["equal"].alias("equal"))
    finding = (
        F.when(F.col("deleted").isNull(), "NO_HISTORY")
        .when(~F.col("there") & ~F.col("deleted"), "LOST")
        .when(F.col("there") & F.col("deleted"), "DELETED")
        .when(F.col("there") & ~F.col("equal"), "CHANGED"))
    return latest.select("audit_id", finding.alias("finding")).where("finding IS NOT NULL")


UNRECORDED_LEDGER_CHANGES_SQL = """
WITH latest AS (SELECT * FROM ledger_feed QUALIFY commit_version = max(commit_version) OVER (PARTITION BY audit_id)),
f AS (SELECT audit_id, bool_or(change_type = 'delete') AS deleted FROM latest GROUP BY audit_id)
SELECT audit_id, finding FROM (
  SELECT coalesce(l.audit_id, f.audit_id) AS audit_id,
         CASE WHEN f.audit_id IS NULL THEN 'NO_HISTORY'
              WHEN l.audit_id IS NULL AND NOT f.deleted THEN 'LOST'
              WHEN l.audit_id IS NOT NULL AND f.deleted THEN 'DELETED'
              WHEN l.audit_id IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM latest r WHERE r.audit_id = l.audit_id AND r.change_type IN ('insert', 'update_postimage')
                  AND r.job_name IS NOT DISTINCT FROM l.job_name AND r.item_id IS NOT DISTINCT FROM l.item_id
                  AND r.processed_flag IS NOT DISTINCT FROM l.processed_flag AND r.run_status IS NOT DISTINCT FROM l.run_status
                  AND r.error_count IS NOT DISTINCT FROM l.error_count AND r.batch_no IS NOT DISTINCT FROM l.batch_no
                  AND r.update_ts IS NOT DISTINCT FROM l.update_ts) THEN 'CHANGED' END AS finding
  FROM audit_ledger l FULL JOIN f ON f.audit_id = l.audit_id)
WHERE finding IS NOT NULL
"""
