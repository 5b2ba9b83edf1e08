"""One run over the whole registry: every active job registered, loaded, checked and closed together.

Items of all jobs travel as rows of one table, and joins with the
registrations route source rows to their targets, so the number of Spark jobs
doesn't grow with the registry.  All targets share one physical table
partitioned by ``target_table``: adding to permanent targets and refilling
staging targets is a single write, and emptying a staging target drops its
partition.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import finalized_status, holds, is_active, is_chg_kind, is_pending, set_where, ts_lit
from auditload.operators import discovery, numbering, transitions
from auditload.operators.joins import ROW_BYTES, join_to_items
from auditload.plans import load
from auditload.session import materialize, work_root
from auditload.sources import sinks
from auditload.sources.tables import scan_table

log = logging.getLogger("auditload")

ITEM = ["job_name", "item_id"]
SOURCE_ITEM = ["source_table", "item_id"]
TARGET_ITEM = ["target_table", "item_id"]
# Bytes allowed for one target's name and batch when the routes of an item are measured.
ROUTE_BYTES = 128


@dataclass(frozen=True)
class SharedTables:
    """Catalog names (or paths, for registry and sources) of the tables a registry run reads and writes.

    ``targets`` holds the rows of every target and is partitioned by ``target_table``.
    """

    registry: str
    ledger: str
    sources: str
    targets: str
    batch_results: str


def active_registrations(registry: DataFrame) -> DataFrame:
    """Distinct active (job_name, source_table, target_table), and whether the target is a staging table.

    A target is one if any active row says so.
    """
    active = registry.where(is_active())
    kinds = active.groupBy("target_table").agg(F.bool_or(is_chg_kind()).alias("staging"))
    return active.select("job_name", "source_table", "target_table").distinct().join(kinds, "target_table")


def open_items(registrations: DataFrame, ledger: DataFrame, sources: DataFrame) -> DataFrame:
    """Items each job still has to load from each of its sources, with their source rows.

    Columns: job_name, source_table, item_id, source_count, registered and
    batch_no, the lowest of the item's pending rows.  New items, which have no
    ledger row of the job yet, are not registered.
    """
    feeds = registrations.select("job_name", "source_table").distinct()
    landed = (
        sources.where(F.col("item_id").isNotNull())
        .join(feeds.select("source_table").distinct(), "source_table", "left_semi")
        .groupBy(*SOURCE_ITEM).agg(F.count(F.lit(1)).alias("source_count"))
    )
    known = ledger.groupBy(*ITEM).agg(
        F.bool_or(is_pending()).alias("_pending"), F.min(F.when(is_pending(), F.col("batch_no"))).alias("batch_no"))
    return landed.join(feeds, "source_table").join(known, ITEM, "left").where("_pending IS NULL OR _pending").select(
        "job_name", *SOURCE_ITEM, "source_count", F.col("_pending").isNotNull().alias("registered"), "batch_no")


def numbered_items(items: DataFrame, last_id: int, last_batch: int, size: int) -> DataFrame:
    """Batches of ``size`` items of one job for items without a batch, and audit ids for the unregistered ones.

    Both are dense and continue after the given numbers.
    """
    numbered = numbering.dense_number(items.where("batch_no IS NULL").select("registered", *ITEM).distinct(), ["registered", *ITEM], "_k")
    jobs = numbered.groupBy("registered", "job_name").agg(F.min("_k").alias("_first"), F.ceil(F.count(F.lit(1)) / size).alias("_batches"))
    before = F.sum("_batches").over(Window.orderBy("_first")) - F.col("_batches")
    jobs = jobs.select("registered", "job_name", "_first", before.alias("_before"))
    return numbered.join(jobs, ["registered", "job_name"]).select(
        *ITEM, "registered", F.when(~F.col("registered"), F.col("_k") + last_id).alias("audit_id"),
        (F.floor((F.col("_k") - F.col("_first")) / size) + F.col("_before") + last_batch + 1).cast("int").alias("batch_no"))


def routes(items: DataFrame, registrations: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source item the targets that need its rows: (source_table, item_id, routes).

    Staging targets take every open item, permanent ones those they hold no
    row of.  Jobs that share source and target load an item once, in the
    lowest of their batches.
    """
    wanted = items.join(registrations, ["job_name", "source_table"]).groupBy(*SOURCE_ITEM, "target_table", "staging").agg(
        F.min("batch_no").alias("batch_no"))
    held = targets.select(*TARGET_ITEM).distinct().withColumn("_held", F.lit(True))
    missing = wanted.join(held, TARGET_ITEM, "left").where("staging OR _held IS NULL")
    return missing.groupBy(*SOURCE_ITEM).agg(F.collect_list(F.struct("target_table", "staging", "batch_no")).alias("routes"))


def routed_rows(sources: DataFrame, routed: DataFrame) -> DataFrame:
    """Source rows of the routed items, once for each target that needs them."""
    rows = join_to_items(sources, routed, SOURCE_ITEM, row_bytes=F.size("routes") * ROUTE_BYTES + ROW_BYTES)
    columns = [c for c in S.TARGET_COLUMNS if c not in ("target_table", "batch_no")]
    return rows.select(*columns, F.explode("routes").alias("route")).select(
        "route.target_table", *columns, "route.batch_no", F.when(F.col("route.staging"), F.lit(S.FLAG_PENDING)).alias("processed_flag"))


def served_items(items: DataFrame, registrations: DataFrame, target_counts: DataFrame) -> DataFrame:
    """Open items that every active target fed by their sources holds: (job_name, item_id).

    Targets of other jobs count too.  A staging target keeps no rows, so it
    only has to hold items that are still open for the job that fills it.
    """
    still_open = items.select("job_name", *SOURCE_ITEM).withColumn("_open", F.lit(True))
    fed = items.select(*SOURCE_ITEM).distinct().join(registrations, "source_table")
    fed = fed.join(still_open, ["job_name", *SOURCE_ITEM], "left").join(target_counts, TARGET_ITEM, "left")
    served = F.col("target_count").isNotNull() | (F.col("staging") & F.col("_open").isNull())
    sources = fed.groupBy(*SOURCE_ITEM).agg(F.bool_and(served).alias("_served"))
    return items.join(sources, SOURCE_ITEM).groupBy(*ITEM).agg(F.bool_and("_served").alias("_served")).where("_served").select(*ITEM)


def next_ledger(ledger: DataFrame, marks: DataFrame, events: DataFrame | None, now) -> DataFrame:
    """Ledger rows after the run: batches and counts filled in, failures recorded, served items closed."""
    state = ledger if events is None else transitions.record_failures(ledger, events, now)
    state = state.join(marks, ITEM, "left")
    marked = is_pending() & F.col("_batch").isNotNull()
    state = state.withColumns(set_where(marked, {
        "batch_no": F.coalesce("batch_no", "_batch"), "source_count": F.col("_source"), "target_count": F.col("_target")}))
    now_col = ts_lit(now)
    return state.withColumns(set_where(is_pending() & holds(F.col("_close")), {
        "processed_flag": F.lit(S.FLAG_DONE), "run_status": finalized_status(), "job_end_time": now_col, "update_ts": now_col,
    })).select(*ledger.columns)


def load_all_jobs(spark: SparkSession, tables: SharedTables, now, batch_size: int = 100, step: load.LoadStep | None = None,
                  consumer: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Register, load, check and close the items of every active job; one row per registration and open item.

    The result has source_count, the item's rows in the source, target_count,
    its rows in the target after loading, and whether both are equal.  A batch
    whose load step fails is recorded and stays open while the others load.
    Items that a permanent target holds are never loaded into it again, so a
    repeated or resumed run adds nothing.  ``consumer`` gets the staging rows
    before they are removed.
    """
    step = step or (lambda rows: rows)
    sources = scan_table(spark, tables.sources)
    registrations = materialize(active_registrations(scan_table(spark, tables.registry)))
    ledger = spark.table(tables.ledger)

    found = materialize(open_items(registrations, ledger, sources))
    numbered = materialize(numbered_items(found, numbering.max_audit_id(ledger), numbering.max_batch_no(ledger), batch_size))
    sinks.append(discovery.new_ledger_rows(numbered.where(~F.col("registered")), None, now, create_ts=now), tables.ledger)
    given = numbered.select(*ITEM, F.col("batch_no").alias("_given"))
    items = materialize(found.join(given, ITEM, "left").withColumn("batch_no", F.coalesce("batch_no", "_given")).drop("_given"))

    staging = [{"target_table": r["target_table"]} for r in registrations.where("staging").select("target_table").distinct().collect()]
    sinks.drop_partitions(spark, tables.targets, staging)
    routed = materialize(routes(items, registrations, spark.table(tables.targets)))
    rows = routed_rows(sources, routed)

    def write(lowest: int, highest: int) -> None:
        loaded = step(rows.where(F.col("batch_no").between(lowest, highest)))
        sinks.append(loaded.hint("rebalance", "target_table"), tables.targets)

    batches = load.batch_range(items)
    failed = load.load_by_halves(write, *batches) if batches else {}

    counts = materialize(spark.table(tables.targets).groupBy(*TARGET_ITEM).agg(F.count(F.lit(1)).alias("target_count")))
    checked = materialize(
        items.join(registrations, ["job_name", "source_table"]).join(counts, TARGET_ITEM, "left")
        .withColumn("target_count", F.coalesce("target_count", F.lit(0)))
        .withColumn("matched", F.col("source_count") == F.col("target_count")))
    bad = spark.createDataFrame(list(failed.items()), "batch_no int, error_message string")
    results = materialize(_batch_results(checked, bad, now))
    sinks.append(results, tables.batch_results)

    served = served_items(items, registrations, counts).join(items.join(bad, "batch_no", "left_semi"), ITEM, "left_anti")
    worst = F.min(F.struct("matched", "target_count", "source_count"))
    marks = checked.groupBy(*ITEM).agg(F.min("batch_no").alias("_batch"), worst.alias("_worst")).join(
        served.withColumn("_close", F.lit(True)), ITEM, "left")
    marks = materialize(marks.select(
        *ITEM, "_batch", "_close", F.col("_worst.source_count").alias("_source"), F.col("_worst.target_count").alias("_target")))
    events = materialize(_failure_events(items, bad, now)) if failed else None
    sinks.apply_transition(spark, tables.ledger, lambda state: next_ledger(state, marks, events, now), is_pending(),
                           f"{work_root(spark)}/auditload/ledger_states")

    if consumer is not None:
        consumer(spark.table(tables.targets).join(registrations.where("staging").select("target_table").distinct(), "target_table", "left_semi"))
    sinks.drop_partitions(spark, tables.targets, staging)
    outcome = marks.groupBy("job_name").agg(F.count(F.lit(1)).alias("items"), F.count("_close").alias("closed"), F.count_if(F.col("_source") != F.col("_target")))
    for job, found_items, closed, unequal in outcome.orderBy("job_name").collect():
        log.info("%s: %d open items, %d closed, %d with differing counts", job, found_items, closed, unequal)
    return checked.select("job_name", "source_table", *TARGET_ITEM, "source_count", "target_count", "matched")


def _batch_results(checked: DataFrame, bad: DataFrame, now) -> DataFrame:
    """One result row per job and batch: its items, and the target rows they have or why the batch failed."""
    batches = checked.groupBy("job_name", "batch_no").agg(
        F.count_distinct("item_id").alias("item_count"), F.sum("target_count").alias("_rows"))
    success = F.col("error_message").isNull()
    return batches.join(bad, "batch_no", "left").select(
        F.lit(f"registry-run-{uuid.uuid4().hex[:12]}").alias("run_id"), "job_name", "batch_no", "item_count", success.alias("success"),
        F.when(success, F.concat(F.lit("SUCCESS: "), F.col("_rows").cast("string"), F.lit(" rows")))
        .otherwise(F.concat(F.lit("FAILED: "), F.col("error_message"))).alias("result"),
        ts_lit(now).alias("finished_at"))


def _failure_events(items: DataFrame, bad: DataFrame, now) -> DataFrame:
    """One failure event per job and item of a failed batch."""
    return items.join(bad, "batch_no").select(*ITEM, "batch_no", "error_message").distinct().select(
        F.xxhash64(*ITEM, ts_lit(now)).alias("failure_id"), *ITEM, "batch_no", F.lit(1).alias("attempt"),
        F.lit("LOAD_FAILED").alias("error_code"), "error_message", ts_lit(now).alias("failed_at"))


LOAD_ALL_JOBS_SQL = """
WITH reg AS (SELECT DISTINCT job_name, source_table, target_table FROM job_registry WHERE active_flag = 'Y'),
kind AS (SELECT target_table, bool_or(target_kind IS NOT DISTINCT FROM 'CHG') AS staging
         FROM job_registry WHERE active_flag = 'Y' GROUP BY target_table),
landed AS (SELECT source_table, item_id, count(*) AS n FROM source_rows WHERE item_id IS NOT NULL GROUP BY ALL),
known AS (SELECT job_name, item_id, bool_or(processed_flag IS NOT DISTINCT FROM 'N') AS pending FROM audit_ledger GROUP BY ALL),
todo AS (SELECT reg.*, kind.staging, s.item_id, s.n FROM reg JOIN kind USING (target_table) JOIN landed s USING (source_table)
         LEFT JOIN known k ON k.job_name = reg.job_name AND k.item_id = s.item_id WHERE coalesce(k.pending, true)),
before AS (SELECT target_table, item_id, count(*) AS n FROM target_rows GROUP BY ALL),
loaded AS (SELECT target_table, item_id, sum(n) AS n
           FROM (SELECT DISTINCT source_table, target_table, item_id, n FROM todo) GROUP BY ALL)
SELECT t.job_name, t.source_table, t.target_table, t.item_id, t.n AS source_count,
       CAST(CASE WHEN t.staging OR b.n IS NULL THEN l.n ELSE b.n END AS BIGINT) AS target_count,
       t.n = CASE WHEN t.staging OR b.n IS NULL THEN l.n ELSE b.n END AS matched
FROM todo t JOIN loaded l USING (target_table, item_id) LEFT JOIN before b USING (target_table, item_id)
"""
