"""Finding work items: pending ledger items, source items and the new items to register.

Ids never travel through the driver.  Source ids are de-duplicated with a
partial aggregation before any shuffle, so an item holding a large share of
the source rows contributes one row per partition, and the comparison with
the ledger is a semi or anti join that Spark plans as broadcast or sort-merge
from measured sizes (adaptive execution also splits skewed join partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import equals, is_pending, matches_optional, ts_lit
from auditload.operators.joins import join_to_items
from auditload.plans.params import FINAL_JOB_SQL


def pending_rows(ledger: DataFrame, job: str | None = None) -> DataFrame:
    """Ledger rows with processed_flag exactly 'N', optionally of one job."""
    return ledger.where(is_pending() & matches_optional("job_name", job))


def pending_items(ledger: DataFrame, job: str | None = None) -> DataFrame:
    """Distinct item ids of pending ledger rows."""
    return pending_rows(ledger, job).select("item_id").distinct()


def pending_row_count(ledger: DataFrame, job: str | None = None) -> int:
    """Number of pending ledger rows (rows, not distinct items)."""
    return pending_rows(ledger, job).count()


PENDING_ITEMS_SQL = "SELECT DISTINCT item_id FROM audit_ledger WHERE processed_flag = 'N'"


def source_items(sources: DataFrame, source_table: str) -> DataFrame:
    """Distinct item ids of one source, a NULL id kept as one row."""
    return sources.where(equals("source_table", source_table)).select("item_id").distinct()


SOURCE_ITEMS_SQL = f"""
WITH p AS ({FINAL_JOB_SQL})
SELECT DISTINCT item_id FROM source_rows WHERE source_table = (SELECT source FROM p)
"""


def pending_source_items(
    sources: DataFrame, ledger: DataFrame, source_table: str, job: str | None = None
) -> DataFrame:
    """Distinct ids of a source that are pending in the ledger; a NULL id never matches."""
    return source_items(sources, source_table).join(pending_items(ledger, job), "item_id", "left_semi")


PENDING_SOURCE_ITEMS_SQL = f"""
WITH p AS ({FINAL_JOB_SQL})
SELECT DISTINCT s.item_id FROM source_rows s
WHERE s.source_table = (SELECT source FROM p)
  AND s.item_id IN (SELECT item_id FROM audit_ledger WHERE processed_flag = 'N')
"""


def discover_items(
    sources: DataFrame, ledger: DataFrame, source_table: str, job: str | None = None
) -> DataFrame:
    """Item ids to register by the original selection rule.

    If any considered ledger row is pending, the pending ids found in the
    source; otherwise every id of the source, NULL and closed items included.
    Deciding the branch needs one row at most (``isEmpty``).
    """
    if pending_rows(ledger, job).isEmpty():
        return source_items(sources, source_table)
    return pending_source_items(sources, ledger, source_table, job)


DISCOVER_ITEMS_SQL = f"""
WITH p AS ({FINAL_JOB_SQL}),
src AS (SELECT DISTINCT item_id FROM source_rows WHERE source_table = (SELECT source FROM p)),
pend AS (SELECT DISTINCT item_id FROM audit_ledger WHERE processed_flag = 'N')
SELECT item_id FROM src WHERE item_id IN (SELECT item_id FROM pend)
UNION ALL
SELECT item_id FROM src WHERE NOT EXISTS (SELECT 1 FROM pend)
"""


def unregistered_items(sources: DataFrame, ledger: DataFrame, source_table: str, job: str) -> DataFrame:
    """Non-NULL ids of a source with no ledger row of the job, in any state."""
    known = ledger.where(equals("job_name", job)).select("item_id")
    return (
        source_items(sources, source_table)
        .where(F.col("item_id").isNotNull())
        .join(known, "item_id", "left_anti")
    )


UNREGISTERED_ITEMS_SQL = f"""
WITH p AS ({FINAL_JOB_SQL})
SELECT DISTINCT s.item_id FROM source_rows s
WHERE s.source_table = (SELECT source FROM p) AND s.item_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM audit_ledger l
                  WHERE l.job_name = (SELECT job FROM p) AND l.item_id = s.item_id)
"""


def new_ledger_rows(items: DataFrame, job: str | None, now, create_ts=None) -> DataFrame:
    """Ledger rows for newly registered items.

    ``items`` holds ``item_id`` and may hold ``audit_id``, ``batch_no`` and a ``job_name`` of each item's own.
    New rows are pending with no status and no errors, ``update_ts`` is now,
    ``create_ts`` is the given time (NULL when none) and the rest is NULL.
    """
    present = set(items.columns)

    def given(name: str, default):
        return F.col(name) if name in present else default

    now_col = ts_lit(now)
    values = {
        "audit_id": given("audit_id", F.lit(None)),
        "job_name": given("job_name", F.lit(job)),
        "item_id": F.col("item_id"),
        "processed_flag": F.lit(S.FLAG_PENDING),
        "run_status": F.lit(None),
        "job_start_time": F.lit(None),
        "job_end_time": F.lit(None),
        "source_count": F.lit(None),
        "target_count": F.lit(None),
        "error_count": F.lit(0),
        "error_message": F.lit(None),
        "batch_no": given("batch_no", F.lit(None)),
        "step_name": F.lit(None),
        "create_ts": now_col if create_ts is None else ts_lit(create_ts),
        "update_ts": now_col,
    }
    return items.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in S.LEDGER_SCHEMA.fields])


PENDING_RECORD_COLUMNS = [
    "audit_id", "item_id", "processed_flag", "run_status", "job_start_time", "job_end_time",
    "source_count", "target_count", "error_count", "batch_no", "step_name",
]


def pending_records(ledger: DataFrame, batch_no: int | None = None, job: str | None = None) -> DataFrame:
    """Pending rows, optionally of one batch and job, with eleven of their columns."""
    return ledger.where(
        is_pending() & matches_optional("batch_no", batch_no) & matches_optional("job_name", job)
    ).select(*PENDING_RECORD_COLUMNS)


PENDING_RECORDS_SQL = f"""
SELECT {", ".join(PENDING_RECORD_COLUMNS)} FROM audit_ledger WHERE processed_flag = 'N'
"""


def batched_pending_items(ledger: DataFrame, job: str | None = None, loadable_only: bool = False) -> DataFrame:
    """One row per pending item that has a batch, with its lowest batch number.

    With ``loadable_only`` the rows must also be unstarted or RUNNING, which
    is what a load step picks up; FAILED rows wait for a requeue.
    """
    rows = ledger.where(is_pending() & F.col("batch_no").isNotNull() & matches_optional("job_name", job))
    if loadable_only:
        rows = rows.where(F.col("run_status").isNull() | equals("run_status", S.STATUS_RUNNING))
    return rows.groupBy("item_id").agg(F.min("batch_no").alias("batch_no"))


BATCH_ROW_COLUMNS = ["item_id", "record_key", "change_op", "quantity", "amount", "event_ts", "batch_no"]


def batch_rows(
    sources: DataFrame,
    ledger: DataFrame,
    source_table: str,
    batch_no: int | None = None,
    job: str | None = None,
) -> DataFrame:
    """Source rows of the pending batched items, tagged with the item's lowest batch.

    Every source row of such an item appears once, repeated rows kept.  The
    item side has one row per item, so the join never multiplies rows, and it
    is broadcast when its count proves it small.
    """
    items = batched_pending_items(ledger, job).where(matches_optional("batch_no", batch_no))
    return join_to_items(sources.where(equals("source_table", source_table)), items).select(*BATCH_ROW_COLUMNS)


BATCH_ROWS_SQL = f"""
WITH p AS ({FINAL_JOB_SQL}),
items AS (SELECT item_id, min(batch_no) AS batch_no FROM audit_ledger
          WHERE processed_flag = 'N' AND batch_no IS NOT NULL AND job_name = (SELECT job FROM p)
          GROUP BY item_id)
SELECT s.item_id, s.record_key, s.change_op, s.quantity, s.amount, s.event_ts, i.batch_no
FROM source_rows s JOIN items i ON s.item_id = i.item_id
WHERE s.source_table = (SELECT source FROM p)
"""
