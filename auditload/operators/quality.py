"""Reconciliation, constraint checks, change tracking and data-quality findings.

Counts are aggregated per item on each side before any join, so a hot item
arrives at the join as one pre-aggregated row, never as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import (
    count_where,
    equals,
    holds,
    is_active,
    is_pending,
    matches_optional,
)
from auditload.plans.params import FINAL_JOB_SQL, MULTI_TARGET_JOB_SQL
from auditload.session import materialize


def target_count_pending(targets: DataFrame, ledger: DataFrame, target_table: str, batch_no: int | None = None):
    """Target rows whose item is pending in the ledger (optionally in one batch).

    Returns a one-row DataFrame; the count is NULL when nothing is pending,
    because the check is skipped then.  Repeated ledger rows do not multiply
    the count: the ledger side is reduced to distinct items for a semi join.
    """
    pend = ledger.where(is_pending() & matches_optional("batch_no", batch_no)).select("item_id").distinct()
    hits = targets.where(equals("target_table", target_table)).select("item_id").join(pend, "item_id", "left_semi")
    if pend.isEmpty():
        return hits.agg(F.lit(None).cast("bigint").alias("target_count"))
    return hits.agg(F.count(F.lit(1)).alias("target_count"))


TARGET_COUNT_PENDING_SQL = f"""
WITH p AS ({FINAL_JOB_SQL}),
pend AS (SELECT DISTINCT item_id FROM audit_ledger WHERE processed_flag = 'N')
SELECT CASE WHEN (SELECT count(*) FROM pend) > 0 THEN count(*) END AS target_count
FROM target_rows t
WHERE t.target_table = (SELECT target FROM p) AND t.item_id IN (SELECT item_id FROM pend)
"""


def item_row_counts(rows: DataFrame, table_col: str, table: str, name: str) -> DataFrame:
    """Rows per non-NULL item of one table, repeats counted."""
    return (
        rows.where(equals(table_col, table) & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias(name))
    )


def verdict(source_count: Column, target_count: Column) -> Column:
    """MATCH, SHORT, EXCESS, MISSING (source only) or UNEXPECTED (target only)."""
    return (
        F.when(target_count.isNull(), F.lit("MISSING"))
        .when(source_count.isNull(), F.lit("UNEXPECTED"))
        .when(source_count == target_count, F.lit("MATCH"))
        .when(target_count < source_count, F.lit("SHORT"))
        .otherwise(F.lit("EXCESS"))
    )


def reconcile_counts(sources: DataFrame, targets: DataFrame, source_table: str, target_table: str) -> DataFrame:
    """Per item on either side: source and target row counts and a verdict."""
    src = item_row_counts(sources, "source_table", source_table, "source_count")
    tgt = item_row_counts(targets, "target_table", target_table, "target_count")
    return src.join(tgt, "item_id", "full_outer").select(
        "item_id", "source_count", "target_count", verdict(F.col("source_count"), F.col("target_count")).alias("verdict")
    )


RECONCILE_COUNTS_SQL = f"""
WITH p AS ({FINAL_JOB_SQL}),
s AS (SELECT item_id, count(*) AS source_count FROM source_rows
      WHERE source_table = (SELECT source FROM p) AND item_id IS NOT NULL GROUP BY item_id),
t AS (SELECT item_id, count(*) AS target_count FROM target_rows
      WHERE target_table = (SELECT target FROM p) AND item_id IS NOT NULL GROUP BY item_id)
SELECT coalesce(s.item_id, t.item_id) AS item_id, s.source_count, t.target_count,
       CASE WHEN t.target_count IS NULL THEN 'MISSING' WHEN s.source_count IS NULL THEN 'UNEXPECTED'
            WHEN s.source_count = t.target_count THEN 'MATCH'
            WHEN t.target_count < s.source_count THEN 'SHORT' ELSE 'EXCESS' END AS verdict
FROM s FULL OUTER JOIN t ON s.item_id = t.item_id
"""


def job_sources(registry: DataFrame, job: str) -> DataFrame:
    """Distinct source tables named by a job's registry rows."""
    return registry.where(equals("job_name", job)).select("source_table").distinct()


def fill_ledger_counts(
    registry: DataFrame, ledger: DataFrame, sources: DataFrame, targets: DataFrame, job: str, target_table: str
) -> DataFrame:
    """Per pending ledger row of a job: its item's source and target row counts and whether they match.

    The source count covers the job's registry source tables; a missing
    item counts 0 on either side.
    """
    rows = ledger.where(equals("job_name", job) & is_pending()).select("audit_id", "item_id")
    src = (
        sources.join(job_sources(registry, job), "source_table", "left_semi")
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("source_count"))
    )
    tgt = item_row_counts(targets, "target_table", target_table, "target_count")
    return (
        rows.join(src, "item_id", "left")
        .join(tgt, "item_id", "left")
        .select(
            "audit_id",
            "item_id",
            F.coalesce("source_count", F.lit(0)).cast("bigint").alias("source_count"),
            F.coalesce("target_count", F.lit(0)).cast("bigint").alias("target_count"),
        )
        .withColumn("matched", F.col("source_count") == F.col("target_count"))
    )


FILL_LEDGER_COUNTS_SQL = f"""
WITH p AS ({FINAL_JOB_SQL}),
srcs AS (SELECT DISTINCT source_table FROM job_registry WHERE job_name = (SELECT job FROM p)),
s AS (SELECT item_id, count(*) AS n FROM source_rows
      WHERE source_table IN (SELECT source_table FROM srcs) AND item_id IS NOT NULL GROUP BY item_id),
t AS (SELECT item_id, count(*) AS n FROM target_rows
      WHERE target_table = (SELECT target FROM p) GROUP BY item_id)
SELECT l.audit_id, l.item_id, coalesce(s.n, 0) AS source_count, coalesce(t.n, 0) AS target_count,
       coalesce(s.n, 0) = coalesce(t.n, 0) AS matched
FROM audit_ledger l LEFT JOIN s ON s.item_id = l.item_id LEFT JOIN t ON t.item_id = l.item_id
WHERE l.job_name = (SELECT job FROM p) AND l.processed_flag = 'N'
"""


def ledger_constraint_violations(ledger: DataFrame) -> DataFrame:
    """Violations per declared ledger rule, zero-violation rules included.

    All row rules are counted in one aggregation; key uniqueness needs a
    count per audit_id, which is a partial aggregation plus one shuffle.
    """
    length_rules = {
        f"{c}_len_{n}": count_where(F.length(c) > n) for c, n in S.LEDGER_LENGTHS.items()
    }
    rules = {
        "audit_id_not_null": count_where(F.col("audit_id").isNull()),
        "item_id_not_null": count_where(F.col("item_id").isNull()),
        "flag_in_y_n": count_where(F.col("processed_flag").isNotNull() & ~F.col("processed_flag").isin("Y", "N")),
        **length_rules,
    }
    row_rules = ledger.agg(*[expr.alias(name) for name, expr in rules.items()])
    dup_ids = (
        ledger.where(F.col("audit_id").isNotNull())
        .groupBy("audit_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("audit_id_unique"))
    )
    return _unpivot(row_rules, list(rules)).unionByName(_unpivot(dup_ids, ["audit_id_unique"]))


def _unpivot(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row DataFrame of counts into (rule, violations) rows."""
    return one_row.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations")) for n in names])).alias("r")
    ).select("r.rule", "r.violations")


CHECK_LEDGER_CONSTRAINTS_SQL = """
SELECT 'audit_id_not_null' AS rule, count(*) FILTER (WHERE audit_id IS NULL) AS violations FROM audit_ledger
UNION ALL SELECT 'item_id_not_null', count(*) FILTER (WHERE item_id IS NULL) FROM audit_ledger
UNION ALL SELECT 'audit_id_unique', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
          FROM (SELECT audit_id, count(*) AS n FROM audit_ledger WHERE audit_id IS NOT NULL GROUP BY audit_id)
UNION ALL SELECT 'flag_in_y_n', count(*) FILTER (WHERE processed_flag IS NOT NULL AND processed_flag NOT IN ('Y', 'N'))
          FROM audit_ledger
UNION ALL SELECT 'item_id_len_255', count(*) FILTER (WHERE length(item_id) > 255) FROM audit_ledger
UNION ALL SELECT 'run_status_len_50', count(*) FILTER (WHERE length(run_status) > 50) FROM audit_ledger
UNION ALL SELECT 'step_name_len_255', count(*) FILTER (WHERE length(step_name) > 255) FROM audit_ledger
UNION ALL SELECT 'error_message_len_4000', count(*) FILTER (WHERE length(error_message) > 4000) FROM audit_ledger
"""


def registry_constraint_violations(registry: DataFrame) -> DataFrame:
    """Violations per registry rule: NOT NULL columns, the (job, target) key and kind and flag values."""
    rules = {
        "job_name_not_null": count_where(F.col("job_name").isNull()),
        "target_table_not_null": count_where(F.col("target_table").isNull()),
        "kind_chg_or_final": count_where(F.col("target_kind").isNotNull() & ~F.col("target_kind").isin("CHG", "FINAL")),
        "active_in_y_n": count_where(F.col("active_flag").isNotNull() & ~F.col("active_flag").isin("Y", "N")),
    }
    row_rules = registry.agg(*[expr.alias(name) for name, expr in rules.items()])
    dup_keys = (
        registry.groupBy("job_name", "target_table")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("job_target_unique"))
    )
    return _unpivot(row_rules, list(rules)).unionByName(_unpivot(dup_keys, ["job_target_unique"]))


CHECK_REGISTRY_CONSTRAINTS_SQL = """
SELECT 'job_name_not_null' AS rule, count(*) FILTER (WHERE job_name IS NULL) AS violations FROM job_registry
UNION ALL SELECT 'target_table_not_null', count(*) FILTER (WHERE target_table IS NULL) FROM job_registry
UNION ALL SELECT 'job_target_unique', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
          FROM (SELECT job_name, target_table, count(*) AS n FROM job_registry GROUP BY job_name, target_table)
UNION ALL SELECT 'kind_chg_or_final', count(*) FILTER (WHERE target_kind IS NOT NULL AND target_kind NOT IN ('CHG', 'FINAL'))
          FROM job_registry
UNION ALL SELECT 'active_in_y_n', count(*) FILTER (WHERE active_flag IS NOT NULL AND active_flag NOT IN ('Y', 'N'))
          FROM job_registry
"""

# Order of change records inside one commit: an insert, then updates, then a delete.
_CHANGE_RANK = {"insert": 0, "update_postimage": 1, "delete": 2}
FEED_VALUE_COLUMNS = ["job_name", "item_id", "processed_flag", "run_status", "error_count", "batch_no", "update_ts"]


def feed_order() -> Column:
    """Ordering of state-setting change records: version, change kind, then update time."""
    rank = F.when(F.col("change_type") == "insert", 0).when(F.col("change_type") == "update_postimage", 1).otherwise(2)
    return F.struct(F.col("commit_version"), rank.alias("rank"), F.col("update_ts"))


def state_records(feed: DataFrame) -> DataFrame:
    """Change records that set or remove a row's state; preimages never do."""
    return feed.where(F.col("change_type").isin(*_CHANGE_RANK))


def ledger_changes(feed: DataFrame, v1: int, v2: int) -> DataFrame:
    """Per audit_id, the net change between versions v1 and v2 of the ledger.

    Both states come from one aggregation per audit_id: the last state-setting
    record at or before each version (``max_by`` ignores records above it).
    """
    recs = state_records(feed)
    value = F.struct(F.col("change_type"), *[F.col(c) for c in FEED_VALUE_COLUMNS])
    order = feed_order()
    states = recs.groupBy("audit_id").agg(
        F.max_by(value, F.when(F.col("commit_version") <= v1, order)).alias("s1"),
        F.max_by(value, F.when(F.col("commit_version") <= v2, order)).alias("s2"),
    )
    present1 = holds(F.col("s1.change_type") != "delete")
    present2 = holds(F.col("s2.change_type") != "delete")
    same = F.lit(True)
    for c in FEED_VALUE_COLUMNS:
        same = same & F.col(f"s1.{c}").eqNullSafe(F.col(f"s2.{c}"))
    change = (
        F.when(~present1 & present2, F.lit("insert"))
        .when(present1 & ~present2, F.lit("delete"))
        .when(present1 & present2 & ~same, F.lit("update"))
    )
    return (
        states.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "audit_id",
            "change",
            *[F.when(present2, F.col(f"s2.{c}")).alias(c) for c in ["processed_flag", "run_status", "error_count"]],
        )
    )


# Neighbouring keys compared by one digest.
RANGE_KEYS = 1 << 16


def changed_ranges(before: DataFrame, after: DataFrame, key: str, columns: list[str], keys: int = RANGE_KEYS) -> DataFrame:
    """Ranges of ``keys`` neighbouring keys in which two tables differ: (range).

    Each table is read once and shrinks to one digest per range before
    anything is shuffled.
    """
    def digests(table: DataFrame, side: str) -> DataFrame:
        rows = table.select(F.floor(F.col(key) / keys).alias("range"), F.xxhash64(key, *columns).alias("h"), F.hash(*columns, key).alias("g"))
        return rows.groupBy("range").agg(F.struct(
            F.count(F.lit(1)).alias("n"), F.bit_xor("h").alias("h"), F.sum("g").alias("g")).alias(side))

    both = digests(before, "a").join(digests(after, "b"), "range", "full")
    return both.where(~F.col("a").eqNullSafe(F.col("b"))).select("range")


def stored_ledger_changes(before: DataFrame, after: DataFrame, keys: int = RANGE_KEYS) -> DataFrame:
    """Per audit_id, how a ledger changed between two stored states, in the form of ``ledger_changes``.

    Only rows of ranges that differ are compared, so the rest of the ledger is
    read for its digests but never shuffled.  A changed column of any kind
    counts as an update.
    """
    columns = [c for c in after.columns if c != "audit_id" and c in before.columns]
    ranges = materialize(changed_ranges(before, after, "audit_id", columns, keys))

    def side(table: DataFrame, name: str) -> DataFrame:
        rows = table.withColumn("range", F.floor(F.col("audit_id") / keys)).join(ranges, "range", "left_semi")
        return rows.select("audit_id", F.struct(*columns).alias(name))

    both = side(before, "old").join(side(after, "new"), "audit_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select("audit_id", change.alias("change"), *[F.col(f"new.{c}").alias(c) for c in ["processed_flag", "run_status", "error_count"]])


def feed_versions(feed: DataFrame) -> tuple[int, int]:
    """Default comparison versions: the midpoint and the last version of the feed."""
    row = feed.agg(F.min("commit_version").alias("lo"), F.max("commit_version").alias("hi")).first()
    return (row["lo"] + row["hi"]) // 2, row["hi"]


_FEED_STATE_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY audit_id ORDER BY commit_version DESC,
             CASE change_type WHEN 'insert' THEN 0 WHEN 'update_postimage' THEN 1 ELSE 2 END DESC,
             update_ts DESC NULLS LAST) AS rn
    FROM ledger_feed
    WHERE change_type IN ('insert', 'update_postimage', 'delete') AND commit_version <= {v})
  WHERE rn = 1 AND change_type <> 'delete'"""

LEDGER_CHANGES_SQL = f"""
WITH v AS (SELECT (min(commit_version) + max(commit_version)) // 2 AS v1, max(commit_version) AS v2 FROM ledger_feed),
a AS ({_FEED_STATE_SQL.format(v="(SELECT v1 FROM v)")}),
b AS ({_FEED_STATE_SQL.format(v="(SELECT v2 FROM v)")})
SELECT coalesce(a.audit_id, b.audit_id) AS audit_id,
       CASE WHEN a.audit_id IS NULL THEN 'insert' WHEN b.audit_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       b.processed_flag, b.run_status, b.error_count
FROM a FULL OUTER JOIN b ON a.audit_id = b.audit_id
WHERE a.audit_id IS NULL OR b.audit_id IS NULL
   OR a.job_name IS DISTINCT FROM b.job_name OR a.item_id IS DISTINCT FROM b.item_id
   OR a.processed_flag IS DISTINCT FROM b.processed_flag OR a.run_status IS DISTINCT FROM b.run_status
   OR a.error_count IS DISTINCT FROM b.error_count OR a.batch_no IS DISTINCT FROM b.batch_no
   OR a.update_ts IS DISTINCT FROM b.update_ts
"""


def close_fully_loaded_items(registry: DataFrame, ledger: DataFrame, targets: DataFrame, job: str) -> DataFrame:
    """Pending items of a job that every one of its active targets has loaded.

    Targets per item are counted from distinct (item, target) pairs, so
    repeated target rows never inflate the count.
    """
    job_targets = registry.where(equals("job_name", job) & is_active()).select("target_table").distinct()
    n_targets = job_targets.count()
    items = ledger.where(equals("job_name", job) & is_pending()).select("item_id").distinct()
    loaded = (
        targets.select("item_id", "target_table")
        .join(job_targets, "target_table", "left_semi")
        .join(items, "item_id", "left_semi")
        .distinct()
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("loaded"))
    )
    return loaded.where(F.col("loaded") == n_targets).select(
        "item_id", F.lit(n_targets).cast("bigint").alias("target_count")
    )


CLOSE_FULLY_LOADED_ITEMS_SQL = f"""
WITH p AS ({MULTI_TARGET_JOB_SQL}),
tg AS (SELECT DISTINCT target_table FROM job_registry WHERE job_name = (SELECT job FROM p) AND active_flag = 'Y'),
it AS (SELECT DISTINCT item_id FROM audit_ledger WHERE job_name = (SELECT job FROM p) AND processed_flag = 'N'),
ld AS (SELECT item_id, count(DISTINCT target_table) AS n FROM target_rows
       WHERE target_table IN (SELECT target_table FROM tg) AND item_id IN (SELECT item_id FROM it) GROUP BY item_id)
SELECT item_id, n AS target_count FROM ld WHERE n = (SELECT count(*) FROM tg)
"""


def orphan_ledger_items(registry: DataFrame, ledger: DataFrame, sources: DataFrame) -> DataFrame:
    """Ledger rows whose item has no source row in any source of the row's job.

    Rows of a NULL job or of a job missing from the registry have no sources,
    so they are orphans too.  Source rows are reduced to the distinct items of
    each job first, so the ledger is read once and meets them in one join.
    """
    pairs = registry.select("job_name", "source_table").where(F.col("job_name").isNotNull()).distinct()
    source_items = sources.select("source_table", "item_id").where(F.col("item_id").isNotNull()).distinct()
    held = source_items.join(pairs, "source_table").select("job_name", "item_id")
    return ledger.join(held, ["job_name", "item_id"], "left_anti").select(
        "audit_id", "job_name", "item_id", "processed_flag", "run_status"
    )


ORPHAN_LEDGER_ITEMS_SQL = """
SELECT l.audit_id, l.job_name, l.item_id, l.processed_flag, l.run_status
FROM audit_ledger l
WHERE NOT EXISTS (
  SELECT 1 FROM job_registry r JOIN source_rows s ON s.source_table = r.source_table
  WHERE r.job_name = l.job_name AND s.item_id = l.item_id)
"""


def duplicate_registrations(ledger: DataFrame) -> DataFrame:
    """Items registered more than once for one job, with their row count and states."""
    return (
        ledger.groupBy("job_name", "item_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_where(F.col("processed_flag") == S.FLAG_PENDING).alias("pending_rows"),
            F.min("audit_id").alias("first_audit_id"),
            F.max("audit_id").alias("last_audit_id"),
        )
        .where(F.col("rows") > 1)
    )


DUPLICATE_REGISTRATIONS_SQL = """
SELECT job_name, item_id, count(*) AS rows, count(*) FILTER (WHERE processed_flag = 'N') AS pending_rows,
       min(audit_id) AS first_audit_id, max(audit_id) AS last_audit_id
FROM audit_ledger GROUP BY job_name, item_id HAVING count(*) > 1
"""


def source_duplicate_rows(sources: DataFrame) -> DataFrame:
    """Per (source, item) with exact copies: the surplus rows beyond the distinct ones.

    Two rows are copies when every column is equal (structs and lists whole,
    NULL equal to NULL).  The first pass shuffles only the source, the item and
    two hashes of the whole row, so wide payloads never cross the network; only
    rows whose hashes repeat are then compared in full, which keeps the result
    exact even if two different rows ever share both hashes.
    """
    cols = sources.columns
    hashed = sources.withColumns({"_h1": F.xxhash64(*cols), "_h2": F.hash(*cols)})
    repeated = (
        hashed.groupBy("_h1", "_h2")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_h1", "_h2")
    )
    candidates = hashed.join(repeated, ["_h1", "_h2"], "left_semi").select(*cols)
    return (
        candidates.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy("source_table", "item_id")
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("surplus_rows"))
    )


SOURCE_DUPLICATE_ROWS_SQL = """
SELECT source_table, item_id, CAST(sum(n - 1) AS BIGINT) AS surplus_rows
FROM (SELECT source_table, item_id, count(*) AS n FROM source_rows
      GROUP BY item_id, source_table, record_key, change_op, quantity, amount, currency, event_ts, load_ts,
               payload, origin, tags
      HAVING count(*) > 1)
GROUP BY source_table, item_id
"""


def late_source_rows(sources: DataFrame, lag_days: int = 1) -> DataFrame:
    """Per source and load date: rows, rows loaded more than the lag after their event, largest lag."""
    lag = F.expr(f"INTERVAL {int(lag_days)} DAY")
    return sources.groupBy("source_table", F.to_date("load_ts").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("event_ts") < F.col("load_ts") - lag).alias("late_rows"),
        F.max(F.timestamp_diff("SECOND", F.col("event_ts"), F.col("load_ts"))).alias("max_lag_seconds"),
    )


LATE_SOURCE_ROWS_SQL = """
SELECT source_table, CAST(load_ts AS DATE) AS load_date, count(*) AS rows,
       count(*) FILTER (WHERE event_ts < load_ts - INTERVAL 1 DAY) AS late_rows,
       max(CAST(trunc((epoch_us(load_ts) - epoch_us(event_ts)) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM source_rows GROUP BY 1, 2
"""


def constraint_violations(registry: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rule violations of the registry and the ledger in one report: table_name, rule, violations."""
    return (
        registry_constraint_violations(registry)
        .select(F.lit("job_registry").alias("table_name"), "rule", "violations")
        .unionByName(
            ledger_constraint_violations(ledger).select(F.lit("audit_ledger").alias("table_name"), "rule", "violations")
        )
    )


CHECK_CONSTRAINTS_SQL = (
    "SELECT 'job_registry' AS table_name, rule, violations FROM ("
    + CHECK_REGISTRY_CONSTRAINTS_SQL
    + ") UNION ALL SELECT 'audit_ledger' AS table_name, rule, violations FROM ("
    + CHECK_LEDGER_CONSTRAINTS_SQL
    + ")"
)


def target_duplicate_rows(targets: DataFrame) -> DataFrame:
    """Per target and item, source records loaded more than once (a retry that appended again).

    A record is its ``record_key``; ``duplicate_keys`` counts keys present more
    than once and ``surplus_rows`` the rows beyond one per key.  Counting runs
    per (target, item, key) with partial aggregation, then per item.
    """
    return (
        targets.groupBy("target_table", "item_id", "record_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy("target_table", "item_id")
        .agg(
            F.count(F.lit(1)).alias("duplicate_keys"),
            F.sum(F.col("_n") - 1).cast("bigint").alias("surplus_rows"),
        )
    )


TARGET_DUPLICATE_ROWS_SQL = """
SELECT target_table, item_id, count(*) AS duplicate_keys, CAST(sum(n - 1) AS BIGINT) AS surplus_rows
FROM (SELECT target_table, item_id, record_key, count(*) AS n FROM target_rows
      GROUP BY target_table, item_id, record_key HAVING count(*) > 1)
GROUP BY target_table, item_id
"""


def item_failure_history(failures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per failed (job, item): events, attempts, codes, first and last failure, and time to close.

    Copies of an event (same failure_id) count once.  ``closed_at`` is the
    latest end time of the item's closed ledger rows of that job (NULL while
    open) and ``hours_to_close`` the whole hours from its first failure.
    Both sides are aggregated per (job, item) before they are joined.
    """
    events = (
        failures.dropDuplicates(["failure_id"])
        .groupBy("job_name", "item_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max("attempt").alias("attempts"),
            F.count_distinct("error_code").alias("error_codes"),
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
        )
    )
    closed = (
        ledger.where(equals("processed_flag", S.FLAG_DONE))
        .groupBy("job_name", "item_id")
        .agg(F.max("job_end_time").alias("closed_at"))
    )
    return events.join(closed, ["job_name", "item_id"], "left").withColumn(
        "hours_to_close", F.timestamp_diff("HOUR", F.col("first_failed_at"), F.col("closed_at"))
    )


ITEM_FAILURE_HISTORY_SQL = """
WITH ev AS (SELECT DISTINCT ON (failure_id) * FROM item_failures),
e AS (SELECT job_name, item_id, count(*) AS events, max(attempt) AS attempts,
             count(DISTINCT error_code) AS error_codes, min(failed_at) AS first_failed_at,
             max(failed_at) AS last_failed_at
      FROM ev GROUP BY job_name, item_id),
c AS (SELECT job_name, item_id, max(job_end_time) AS closed_at FROM audit_ledger
      WHERE processed_flag = 'Y' GROUP BY job_name, item_id)
SELECT e.*, c.closed_at,
       CAST(trunc((epoch_us(c.closed_at) - epoch_us(e.first_failed_at)) / 3600000000.0) AS BIGINT) AS hours_to_close
FROM e LEFT JOIN c ON c.job_name = e.job_name AND c.item_id = e.item_id
"""
