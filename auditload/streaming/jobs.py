"""Streaming versions of registration, reconciliation counts, ledger state and alerts.

Every job reads arriving Parquet files with Structured Streaming, keeps its
running state in Spark's state store, writes through ``foreachBatch`` and
keeps a checkpoint, so a restart resumes after the last committed
micro-batch and replays never add anything twice.  Each function starts the
query and returns it; ``trigger_once=True`` processes what has arrived and
stops (``availableNow``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from auditload.functions import equals
from auditload.operators import discovery, numbering
from auditload.operators.quality import FEED_VALUE_COLUMNS, feed_order, state_records
from auditload.sources import sinks as table_sinks
from auditload.streaming.sinks import keyed_upsert, read_upserted


def _start(df: DataFrame, checkpoint: str, handler, mode: str, trigger_once: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.queryName(name).start()


def item_row_counts(sources: DataFrame, result_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running rows and latest load time per (source, item), NULL item a group, upserted per micro-batch."""
    counts = sources.groupBy("source_table", "item_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("load_ts").alias("last_load_ts")
    )
    return _start(
        counts, checkpoint,
        lambda batch, _id: keyed_upsert(batch, result_path, ["source_table", "item_id"]),
        "update", trigger_once, "item_row_counts",
    )


def ledger_current_state(feed: DataFrame, result_path: str, checkpoint: str,
                         trigger_once: bool = True) -> StreamingQuery:
    """Latest state of every ledger row from its change feed, upserted by audit_id.

    The state store keeps, per audit_id, the last state-setting record by
    (version, insert before update before delete, update time); preimages
    never set state.  Deleted rows are kept as tombstones so a late record of
    an older version cannot bring them back, and readers drop them.
    """
    value = F.struct(F.col("change_type"), F.col("commit_version"), *[F.col(c) for c in FEED_VALUE_COLUMNS])
    latest = (
        state_records(feed)
        .groupBy("audit_id")
        .agg(F.max_by(value, feed_order()).alias("s"))
        .select("audit_id", "s.*")
    )
    return _start(
        latest, checkpoint,
        lambda batch, _id: keyed_upsert(batch, result_path, ["audit_id"]),
        "update", trigger_once, "ledger_current_state",
    )


def current_state_rows(spark: SparkSession, result_path: str) -> DataFrame:
    """Rows of the maintained ledger state that are not deleted."""
    schema = (
        "audit_id bigint, change_type string, commit_version bigint, job_name string, item_id string,"
        " processed_flag string, run_status string, error_count bigint, batch_no int, update_ts timestamp_ntz"
    )
    return read_upserted(spark, result_path, schema).where(F.col("change_type") != "delete").select(
        "audit_id", *FEED_VALUE_COLUMNS, "commit_version"
    )


def register_new_items(sources: DataFrame, ledger_table: str, job: str, source_table: str, now,
                       checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Register each new non-NULL item of a source once per job as source rows arrive.

    Items are de-duplicated in the state store; each micro-batch anti-joins
    its items against the job's ledger rows, numbers the new ones above the
    ledger's largest id and appends them.
    """
    items = (
        sources.where(equals("source_table", source_table) & F.col("item_id").isNotNull())
        .select("item_id")
        .dropDuplicates(["item_id"])
    )

    def handle(batch: DataFrame, _id: int) -> None:
        spark = batch.sparkSession
        spark.catalog.refreshTable(ledger_table)
        ledger = spark.table(ledger_table)
        new = batch.join(ledger.where(equals("job_name", job)).select("item_id"), "item_id", "left_anti")
        last = numbering.max_audit_id(ledger)
        numbered = numbering.assign_audit_ids(new, last, ["item_id"])
        rows = discovery.new_ledger_rows(numbered, job, now, create_ts=now)
        table_sinks.append(rows, ledger_table)

    return _start(items, checkpoint, handle, "append", trigger_once, "register_new_items")


ALERT_SCHEMA = "job_name string, item_id string, failures long, alert_us long"
ALERT_STATE_SCHEMA = "failures long, at_us array<long>, ids array<long>"


def _kth_event(k: int):
    """Group-state function keeping the count and the k smallest (time, id) events of an item."""

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        count, at, ids = state.get if state.exists else (0, [], [])
        smallest = sorted(zip(at, ids))
        for chunk in chunks:
            count += len(chunk)
            smallest = sorted(smallest + list(zip(chunk["failed_us"].tolist(), chunk["failure_id"].tolist())))[:k]
        state.update((count, [a for a, _ in smallest], [i for _, i in smallest]))
        if count >= k:
            yield pd.DataFrame(
                {"job_name": [key[0]], "item_id": [key[1]], "failures": [count], "alert_us": [smallest[k - 1][0]]}
            )

    return update


def failure_alerts(failures: DataFrame, result_path: str, checkpoint: str, threshold: int = 3,
                   trigger_once: bool = True) -> StreamingQuery:
    """Items whose distinct failure events reach the threshold, with the time of the threshold event.

    Copies of an event (same failure_id) count once.  Per item the state holds
    the event count and only the ``threshold`` earliest events, so it stays
    small however often an item fails.
    """
    events = failures.dropDuplicates(["failure_id"]).select(
        "job_name", "item_id", "failure_id",
        F.unix_micros(F.col("failed_at").cast("timestamp")).alias("failed_us"),
    )
    alerts = events.groupBy("job_name", "item_id").applyInPandasWithState(
        _kth_event(threshold), ALERT_SCHEMA, ALERT_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )

    def handle(batch: DataFrame, _id: int) -> None:
        rows = batch.select(
            "job_name", "item_id", "failures",
            F.timestamp_micros("alert_us").cast("timestamp_ntz").alias("alert_at"),
        )
        keyed_upsert(rows, result_path, ["job_name", "item_id"])

    return _start(alerts, checkpoint, handle, "update", trigger_once, "failure_alerts")


def hourly_arrivals(sources: DataFrame, result_path: str, checkpoint: str, lateness: str = "1 day",
                    trigger_once: bool = True) -> StreamingQuery:
    """Running source rows per event hour and source, upserted per micro-batch; read them with ``arrival_hours``.

    ``late_rows`` counts rows loaded more than ``lateness`` after their event.
    A Spark watermark would drop such rows uncounted, so the state keeps every
    hour: one small row per hour and source.  Rows without an event time are
    counted under no hour.
    """
    late = F.col("load_ts") > F.col("event_ts") + F.expr(f"INTERVAL {lateness}")
    counts = sources.groupBy("source_table", F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"), F.max("event_ts").alias("latest_event")
    )
    return _start(
        counts, checkpoint,
        lambda batch, _id: keyed_upsert(batch, result_path, ["source_table", "hour_start"]),
        "update", trigger_once, "hourly_arrivals",
    )


def arrival_hours(spark: SparkSession, result_path: str, lateness: str = "1 day") -> DataFrame:
    """Hours counted by ``hourly_arrivals``; ``closed`` once the latest event of all is ``lateness`` past their end."""
    hours = read_upserted(
        spark, result_path,
        "source_table string, hour_start timestamp_ntz, rows bigint, late_rows bigint, latest_event timestamp_ntz")
    closed_before = F.lit(hours.agg(F.max("latest_event")).first()[0]).cast("timestamp_ntz") - F.expr(f"INTERVAL {lateness}")
    end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    return hours.select(
        "source_table", "hour_start", end.alias("hour_end"), "rows", "late_rows",
        F.coalesce(end <= closed_before, F.lit(False)).alias("closed"))


LEDGER_STREAM_COLUMNS = ["audit_id", "job_name", "item_id", "processed_flag", "run_status", "error_count"]


STREAM_ITEM_ROW_COUNTS_SQL = """
SELECT source_table, item_id, count(*) AS rows, max(load_ts) AS last_load_ts
FROM source_rows GROUP BY source_table, item_id
"""

STREAM_LEDGER_CURRENT_STATE_SQL = """
SELECT audit_id, job_name, item_id, processed_flag, run_status, error_count, batch_no, update_ts, commit_version
FROM (
  SELECT *, row_number() OVER (PARTITION BY audit_id ORDER BY commit_version DESC,
           CASE change_type WHEN 'insert' THEN 0 WHEN 'update_postimage' THEN 1 ELSE 2 END DESC,
           update_ts DESC NULLS LAST) AS rn
  FROM ledger_feed WHERE change_type IN ('insert', 'update_postimage', 'delete'))
WHERE rn = 1 AND change_type <> 'delete'
"""

STREAM_FAILURE_ALERTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (failure_id) * FROM item_failures),
r AS (SELECT job_name, item_id, failed_at,
             row_number() OVER (PARTITION BY job_name, item_id ORDER BY failed_at, failure_id) AS k,
             count(*) OVER (PARTITION BY job_name, item_id) AS n
      FROM ev)
SELECT job_name, item_id, n AS failures, failed_at AS alert_at FROM r WHERE n >= 3 AND k = 3
"""
