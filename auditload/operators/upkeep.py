"""Keeping loaded tables right: rows no run would load, staged changes to apply, targets that differ from their source.

Source and target rows are reduced to one row per record or item before they
meet another table, so an item with very many rows reaches a join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import equals, is_active, is_closed, ts_lit
from auditload.operators.joins import join_to_items
from auditload.plans.params import CLOCK_SQL, FINAL_JOB_SQL, STAGED_JOB_SQL


def unloadable_rows(registry: DataFrame, sources: DataFrame) -> DataFrame:
    """Source rows that no run would ever load, repeats included, each with the first reason that applies.

    NO_ACTIVE_JOB: no active job reads the row's source.  NO_ITEM_ID: the row
    belongs to no item.  ITEM_ID_TOO_LONG: the ledger can't hold the id.
    """
    read = registry.where(is_active()).select("source_table").distinct().withColumn("_read", F.lit(True))
    reason = (
        F.when(F.col("_read").isNull(), "NO_ACTIVE_JOB")
        .when(F.col("item_id").isNull(), "NO_ITEM_ID")
        .when(F.length("item_id") > S.LEDGER_LENGTHS["item_id"], "ITEM_ID_TOO_LONG")
    )
    return (
        sources.select("source_table", "item_id", "record_key", "load_ts").join(read, "source_table", "left")
        .withColumn("reason", reason).drop("_read").where("reason IS NOT NULL")
    )


QUARANTINE_SOURCE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT source_table, item_id, record_key, load_ts,
         CASE WHEN NOT EXISTS (SELECT 1 FROM job_registry r WHERE r.source_table = s.source_table AND r.active_flag = 'Y')
              THEN 'NO_ACTIVE_JOB'
              WHEN item_id IS NULL THEN 'NO_ITEM_ID'
              WHEN length(item_id) > {S.LEDGER_LENGTHS["item_id"]} THEN 'ITEM_ID_TOO_LONG' END AS reason
  FROM source_rows s)
WHERE reason IS NOT NULL
"""


def merged_records(master: DataFrame, staged: DataFrame) -> DataFrame:
    """Every record of a master table after the unprocessed staged changes, with what became of it.

    ``outcome`` is KEPT, ADDED, CHANGED, REMOVED (a deletion of a record the
    master has) or IGNORED (of one it lacks).  Only the last change per record
    counts, by load time, then by its other values.  Master rows and changes
    are reduced together, so both sides shuffle once and nothing is joined.
    """
    columns = ["record_key", "loaded_at", "change_op", "item_id", "quantity", "amount"]
    changes = staged.where(~F.col("processed_flag").eqNullSafe(S.FLAG_DONE)).select(*columns, F.lit(True).alias("staged"))
    rows = master.select(*columns, F.lit(False).alias("staged")).unionByName(changes)
    last = rows.groupBy("record_key").agg(
        F.max(F.struct("staged", *columns[1:])).alias("last"), F.min("staged").alias("new"))
    deleted = F.col("last.change_op").eqNullSafe("D")
    outcome = (
        F.when(~F.col("last.staged"), "KEPT")
        .when(F.col("new"), F.when(deleted, "IGNORED").otherwise("ADDED"))
        .otherwise(F.when(deleted, "REMOVED").otherwise("CHANGED"))
    )
    return last.select("record_key", "last.item_id", "last.quantity", "last.amount", outcome.alias("outcome"))


APPLY_STAGED_CHANGES_SQL = f"""
WITH p AS ({STAGED_JOB_SQL}),
r AS (SELECT t.*, t.target_table = p.source AS staged FROM target_rows t, p
      WHERE t.target_table = p.target OR (t.target_table = p.source AND t.processed_flag IS DISTINCT FROM 'Y')),
n AS (SELECT *, row_number() OVER (
        PARTITION BY record_key
        ORDER BY staged DESC, loaded_at DESC NULLS LAST, change_op DESC NULLS LAST, item_id DESC NULLS LAST,
                 quantity DESC NULLS LAST, amount DESC NULLS LAST) AS place FROM r)
SELECT record_key, item_id, quantity, amount FROM n
WHERE place = 1 AND NOT (staged AND change_op IS NOT DISTINCT FROM 'D')
"""


def wrongly_loaded_items(ledger: DataFrame, sources: DataFrame, target: DataFrame, job: str, source_table: str) -> DataFrame:
    """Items closed as successful whose rows in the target are not those of the source, record by record.

    Columns: item_id, batch_no (the lowest of its closed ledger rows), and its
    numbers of rows in the source and in the target.  Items that the source
    doesn't hold are left out.
    """
    closed = (
        ledger.where(is_closed() & equals("run_status", S.STATUS_SUCCESS) & equals("job_name", job) & F.col("item_id").isNotNull())
        .groupBy("item_id").agg(F.min("batch_no").alias("batch_no"))
    )
    record = ["item_id", "record_key"]
    landed = sources.where(equals("source_table", source_table)).select(*record, F.lit(1).alias("landed"), F.lit(0).alias("loaded"))
    both = landed.unionByName(target.select(*record, F.lit(0).alias("landed"), F.lit(1).alias("loaded")))
    differing = (
        both.groupBy(*record).agg(F.sum("landed").alias("landed"), F.sum("loaded").alias("loaded"))
        .groupBy("item_id").agg(
            F.max(F.col("landed") != F.col("loaded")).alias("_wrong"),
            F.sum("landed").alias("source_rows"), F.sum("loaded").alias("target_rows"))
        .where("_wrong AND source_rows > 0").drop("_wrong")
    )
    return closed.join(differing, "item_id")


def repaired_target(target: DataFrame, sources: DataFrame, wrong: DataFrame, source_table: str, target_table: str, now) -> DataFrame:
    """The target's whole next contents: rows of wrong items give way to those of the source, all others stay."""
    kept = target.join(wrong.select("item_id"), "item_id", "left_anti").select(target.columns)
    fresh = join_to_items(sources.where(equals("source_table", source_table)), wrong.select("item_id", "batch_no")).select(
        F.lit(target_table).alias("target_table"), *S.TARGET_COLUMNS[1:],
        ts_lit(now).alias("loaded_at"), F.lit(None).cast("string").alias("processed_flag"),
    )
    return kept.unionByName(fresh)


REPAIR_FINAL_TARGET_SQL = f"""
WITH p AS ({FINAL_JOB_SQL}), c AS ({CLOCK_SQL}),
s AS (SELECT * FROM source_rows WHERE source_table = (SELECT source FROM p)),
t AS (SELECT * FROM target_rows WHERE target_table = (SELECT target FROM p)),
d AS (SELECT item_id, record_key, sum(n) AS n FROM (
        SELECT item_id, record_key, 1 AS n FROM s UNION ALL SELECT item_id, record_key, -1 FROM t) GROUP BY ALL),
w AS (SELECT item_id, min(batch_no) AS batch_no FROM audit_ledger
      WHERE job_name = (SELECT job FROM p) AND processed_flag = 'Y' AND run_status = 'SUCCESS'
        AND item_id IN (SELECT item_id FROM s WHERE item_id IS NOT NULL)
        AND item_id IN (SELECT item_id FROM d WHERE n <> 0 AND item_id IS NOT NULL)
      GROUP BY item_id)
SELECT target_table, item_id, record_key, change_op, quantity, amount, batch_no, loaded_at, processed_flag
FROM t WHERE item_id IS NULL OR item_id NOT IN (SELECT item_id FROM w)
UNION ALL
SELECT (SELECT target FROM p), s.item_id, s.record_key, s.change_op, s.quantity, s.amount, w.batch_no,
       (SELECT now FROM c), NULL
FROM s JOIN w ON s.item_id = w.item_id
"""
