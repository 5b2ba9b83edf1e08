"""Whole audited-load runs over catalog tables.

A run captures ``now`` once and works on named tables: the registry, the
ledger, the source rows, the job's targets and a batch-results table.  It

1. looks the job up and stops if it has no active registry row;
2. registers the source items the job's ledger does not hold, numbered and
   batched in item order, and appends them to the ledger;
3. batches older pending rows that have none and marks every loadable batch
   RUNNING (one new ledger state, so the run is visible while it loads);
4. loads each active target by its route, FINAL by append, CHG by replace;
5. reconciles source and target row counts, records failed batches as
   failures and closes the items every target loaded (one more ledger state);
6. empties a CHG target after an optional consumer, only if nothing failed.

The target is always written before the ledger closes an item, and FINAL
loads skip items already loaded, so rerunning a run that stopped in between
finishes it without loading anything twice.

An item that several sources of a job hold stays open until a run over each of
them has loaded its rows.  What the sources have loaded of such open items is
kept in a side table of the ledger, since a CHG target no longer shows it.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import equals, finalized_status, holds, is_active, is_pending, set_where, ts_lit
from auditload.operators import discovery, numbering, quality, registry, transitions
from auditload.plans import load
from auditload.session import materialize, work_root
from auditload.sources import sinks
from auditload.sources.tables import qualified, scan_table


@dataclass(frozen=True)
class RunTables:
    """Catalog names (or paths, for sources) of the tables a run reads and writes."""

    registry: str
    ledger: str
    sources: str
    batch_results: str
    targets: dict[str, str]
    purged: str | None = None
    database: str | None = None

    @property
    def source_loads(self) -> str:
        """The side table of sources that have loaded an item still waiting for another source."""
        return f"{self.ledger}_source_loads"

    def target(self, registered_name: str) -> str:
        """The physical table behind a registry target name; bare names are qualified with the database."""
        return self.targets.get(registered_name, qualified(registered_name, self.database))


def registration_rows(registry_df: DataFrame, ledger: DataFrame, sources: DataFrame, job: str,
                      source_table: str, now, batch_size: int = 100, purged: DataFrame | None = None) -> DataFrame:
    """New pending ledger rows for the source items a job has not registered.

    Ids continue after the ledger's largest audit id and batches after its
    largest batch number (NULL counts as 0), at most ``batch_size`` items per
    batch; both are dense in item order, and the rows are materialized so
    appending them to the ledger cannot change them.  ``purged`` holds the
    (job, item, id, batch) of rows removed by retention: those items are not
    new again, and their ids and batch numbers are never reused.
    """
    if batch_size < 1:
        raise ValueError("batch size must be at least 1")
    registry.require_job(registry_df, job, source_table)
    known = ledger.select("job_name", "item_id", "audit_id", "batch_no")
    if purged is not None:
        known = known.unionByName(purged.select("job_name", "item_id", "audit_id", "batch_no"))
    new_ids = discovery.unregistered_items(sources, known, source_table, job)
    last_id = numbering.max_audit_id(known)
    highest = numbering.max_batch_no(known)
    numbered = numbering.dense_number(new_ids, ["item_id"], "_k")
    items = numbered.select(
        "item_id",
        (F.lit(last_id) + F.col("_k")).alias("audit_id"),
        (F.lit(highest + 1) + F.floor((F.col("_k") - 1) / F.lit(batch_size))).cast("int").alias("batch_no"),
    )
    return discovery.new_ledger_rows(items, job, now, create_ts=now)


def register_new_items(spark: SparkSession, tables: RunTables, job: str, source_table: str, now,
                       batch_size: int = 100) -> tuple[DataFrame, int]:
    """Append the job's new source items to the ledger; return the rows and how many were written."""
    purged = spark.table(tables.purged) if tables.purged and spark.catalog.tableExists(tables.purged) else None
    rows = registration_rows(
        scan_table(spark, tables.registry), spark.table(tables.ledger), scan_table(spark, tables.sources),
        job, source_table, now, batch_size, purged,
    )
    written = sinks.append(rows, tables.ledger)
    return rows, written


def _with_assigned(ledger: DataFrame, assigned: DataFrame | None) -> DataFrame:
    """Ledger rows with the batch numbers of ``assigned`` (audit_id, _b) filled in where missing."""
    if assigned is None:
        return ledger
    return (
        ledger.join(assigned, "audit_id", "left")
        .withColumn("batch_no", F.coalesce(F.col("batch_no"), F.col("_b")))
        .drop("_b")
    )


def mark_loadable_running(ledger: DataFrame, job: str, step_name: str, now) -> DataFrame:
    """Mark every loadable pending row of the job RUNNING with its start time and step."""
    hit = (
        is_pending()
        & equals("job_name", job)
        & F.col("batch_no").isNotNull()
        & (F.col("run_status").isNull() | equals("run_status", S.STATUS_RUNNING))
    )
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


def _failure_events(items: DataFrame, failed: dict[int, str], job: str, now) -> DataFrame:
    """One failure event per item of a failed batch, shaped like item_failures."""
    spark = items.sparkSession
    failures = spark.createDataFrame(list(failed.items()), "batch_no int, error_message string")
    return items.join(failures, "batch_no").select(
        F.xxhash64(F.lit(job), "item_id", ts_lit(now)).alias("failure_id"),
        F.lit(job).alias("job_name"),
        "item_id",
        "batch_no",
        F.lit(1).alias("attempt"),
        F.lit("LOAD_FAILED").alias("error_code"),
        "error_message",
        ts_lit(now).alias("failed_at"),
    )


def _mismatch_events(items: DataFrame, job: str, now) -> DataFrame:
    """One failure event per item whose target row count differs from its source."""
    return items.select(
        F.xxhash64(F.lit(job), "item_id", ts_lit(now), F.lit("COUNT_MISMATCH")).alias("failure_id"),
        F.lit(job).alias("job_name"),
        "item_id",
        F.lit(None).cast("int").alias("batch_no"),
        F.lit(1).alias("attempt"),
        F.lit("COUNT_MISMATCH").alias("error_code"),
        F.lit("target row count differs from source").alias("error_message"),
        ts_lit(now).alias("failed_at"),
    )


def close_state(ledger: DataFrame, counts: DataFrame | None, events: DataFrame | None, closable: DataFrame,
                job: str, now, waiting: DataFrame | None = None) -> DataFrame:
    """Next ledger state after loading: counts stored, failures recorded, loaded items closed.

    ``closable`` holds the item ids every target loaded; only those pending
    rows of the job close, so nothing that failed or was skipped closes.
    Items in ``waiting`` still need a run over another source: they stay
    pending and no longer count as RUNNING.
    """
    state = ledger
    if counts is not None:
        c = counts.select("audit_id", F.col("source_count").alias("_sc"), F.col("target_count").alias("_tc"))
        state = (
            state.join(c, "audit_id", "left")
            .withColumns(set_where(F.col("_sc").isNotNull(), {"source_count": F.col("_sc"), "target_count": F.col("_tc")}))
            .drop("_sc", "_tc")
        )
    if events is not None:
        state = transitions.record_failures(state, events, now)
    mark = closable.select("item_id").distinct().withColumn("_close", F.lit(True))
    if waiting is not None:
        mark = mark.unionByName(waiting.select("item_id").distinct().withColumn("_close", F.lit(False)))
    state = state.join(mark, "item_id", "left")
    now_col = ts_lit(now)
    if waiting is not None:
        paused = is_pending() & equals("job_name", job) & equals("run_status", S.STATUS_RUNNING) & holds(~F.col("_close"))
        state = state.withColumns(set_where(paused, {"run_status": F.lit(None).cast("string"), "update_ts": now_col}))
    hit = is_pending() & equals("job_name", job) & holds(F.col("_close"))
    return state.withColumns(
        set_where(
            hit,
            {
                "processed_flag": F.lit(S.FLAG_DONE),
                "run_status": finalized_status(),
                "job_end_time": now_col,
                "update_ts": now_col,
            },
        )
    ).drop("_close")


def items_of_other_sources(reg: DataFrame, sources: DataFrame, job: str, source_table: str) -> DataFrame | None:
    """The (item_id, source_table) pairs of the job's other active sources; None when the job reads a single source."""
    others = reg.where(equals("job_name", job) & is_active() & ~equals("source_table", source_table))
    others = others.select("source_table").distinct()
    if others.isEmpty():
        return None
    return materialize(sources.join(others, "source_table", "left_semi").select("item_id", "source_table").distinct())


def _open_source_loads(spark: SparkSession, tables: RunTables) -> DataFrame | None:
    """What single sources have loaded of items that are still open; None if nothing was ever kept.

    An item that was closed and reopened since has to be loaded again, so
    a row counts only while its item's times of creation and closing are the same.
    """
    if not spark.catalog.tableExists(tables.source_loads):
        return None
    loads = spark.table(tables.source_loads)
    opened = _opened(spark.table(tables.ledger))
    return materialize(loads.join(opened, [loads[c].eqNullSafe(opened[c]) for c in opened.columns], "left_semi"))


def _opened(ledger: DataFrame) -> DataFrame:
    """Per open item of each job, when it was registered and last closed."""
    return ledger.where(is_pending()).groupBy("job_name", "item_id").agg(
        F.max("create_ts").alias("create_ts"), F.max("job_end_time").alias("job_end_time"))


def _source_load_rows(ledger: DataFrame, waiting: DataFrame, counts: DataFrame | None, job: str, source_table: str) -> DataFrame:
    """Rows for the side table: this source has loaded the waiting items, with their row counts where known."""
    rows = _opened(ledger.where(equals("job_name", job))).join(waiting, "item_id", "left_semi")
    if counts is None:
        rows = rows.withColumns({c: F.lit(None).cast("bigint") for c in ("source_count", "target_count")})
    else:
        per_item = counts.groupBy("item_id").agg(
            F.max("source_count").alias("source_count"), F.max("target_count").alias("target_count"))
        rows = rows.join(per_item, "item_id", "left")
    return rows.withColumn("source_table", F.lit(source_table))


def _with_other_sources(counts: DataFrame, loads: DataFrame) -> DataFrame:
    """Counts of this source's rows plus those of the sources that loaded the item before."""
    before = loads.groupBy("item_id").agg(F.sum("source_count").alias("_s"), F.sum("target_count").alias("_t"))
    return counts.join(before, "item_id", "left").withColumns({
        "source_count": F.col("source_count") + F.coalesce("_s", F.lit(0)),
        "target_count": F.col("target_count") + F.coalesce("_t", F.lit(0)),
    }).drop("_s", "_t")


def _mark_own_running(ledger: DataFrame, others: DataFrame | None, assigned: DataFrame | None, job: str, now) -> DataFrame:
    """Mark the loadable rows RUNNING, except those of items in ``others``, which this run leaves alone."""
    if others is None:
        return mark_loadable_running(_with_assigned(ledger, assigned), job, "load", now)
    own = ledger.join(others, "item_id", "left_anti").select(ledger.columns)
    rest = ledger.join(others, "item_id", "left_semi").select(ledger.columns)
    return mark_loadable_running(_with_assigned(own, assigned), job, "load", now).select(ledger.columns).unionByName(rest)


def _counts_of_all(counts: list[DataFrame]) -> DataFrame:
    """Per ledger row one count for all FINAL targets: a target that doesn't match its source if there is one."""
    if len(counts) == 1:
        return counts[0]
    return functools.reduce(DataFrame.unionByName, counts).groupBy("audit_id", "item_id").agg(
        F.max("source_count").alias("source_count"),
        F.min(F.struct("matched", "target_count"))["target_count"].alias("target_count"),
        F.min("matched").alias("matched"),
    )


def run_audited_load(
    spark: SparkSession,
    tables: RunTables,
    job: str,
    source_table: str,
    now,
    batch_size: int = 100,
    step: load.LoadStep | None = None,
    consumer: Callable[[DataFrame], None] | None = None,
    purge_chg: bool = True,
    stop_after_load: bool = False,
    run_id: str | None = None,
    fail_on_mismatch: bool = False,
) -> DataFrame:
    """One whole run of a job over one of its sources; returns the batch results it wrote.

    Only the targets registered for the job with this source are loaded, and
    only this source's items are marked, loaded and closed.  An item that other
    sources of the job hold too closes in the run that loads the last of them.

    ``stop_after_load`` ends the run after the targets are written and before
    the ledger closes anything, which is where an interrupted run stops.
    With ``fail_on_mismatch`` an item whose FINAL target holds a different
    number of rows than its source stays open as FAILED instead of closing;
    by default counts are only recorded, since a load step may filter rows.
    """
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    root = work_root(spark)
    reg = scan_table(spark, tables.registry)
    sources = scan_table(spark, tables.sources)

    register_new_items(spark, tables, job, source_table, now, batch_size)
    elsewhere = items_of_other_sources(reg, sources, job, source_table)
    loads = _open_source_loads(spark, tables)
    loads_of_job = None if loads is None else loads.where(equals("job_name", job))
    others = loaded_before = None
    if elsewhere is not None:
        own = discovery.source_items(sources, source_table)
        others = materialize(elsewhere.select("item_id").distinct().join(own, "item_id", "left_anti"))
    if loads is not None:
        loaded_before = loads_of_job.where(equals("source_table", source_table)).select("item_id")
        others = loaded_before if others is None else others.unionByName(loaded_before).distinct()
    reg = reg.where(equals("source_table", source_table))

    ledger = spark.table(tables.ledger)
    unbatched = ledger.where(is_pending() & F.col("batch_no").isNull() & equals("job_name", job))
    assigned = (
        None
        if unbatched.isEmpty()
        else materialize(
            numbering.assign_batches(ledger, batch_size, job).select("audit_id", F.col("batch_no").alias("_b"))
        )
    )
    sinks.apply_transition(
        spark,
        tables.ledger,
        lambda rows: _mark_own_running(rows, others, assigned, job, now),
        is_pending() & equals("job_name", job),
        f"{root}/auditload/ledger_states",
    )

    ledger = spark.table(tables.ledger)
    to_load = ledger if others is None else ledger.join(others, "item_id", "left_anti")
    items = materialize(load.loadable_items(to_load, job))
    results: list[DataFrame] = []
    failed: dict[int, str] = {}
    chg_failed = False
    chg_targets: list[str] = []
    loaded_by_target: list[DataFrame] = []
    targets = registry.active_targets(reg, job)
    for target, route in targets:
        physical = tables.target(target)
        missing = items
        if route == S.KIND_CHG:
            chg_targets.append(physical)
        else:
            missing = load.final_items(to_load, spark.table(physical), job, target)
        outcome = load.load_batches(sources, missing, items, source_table, target, physical, route, run_id, job, now, step)
        results.append(outcome.results)
        failed.update({b: m for b, m in _messages(outcome).items()})
        chg_failed = chg_failed or (route == S.KIND_CHG and bool(outcome.failed_batches))
        loaded_by_target.append(spark.table(physical).select("item_id").distinct())

    run_results = results[0]
    for r in results[1:]:
        run_results = run_results.unionByName(r)
    run_results = materialize(run_results)
    sinks.append(run_results, tables.batch_results)
    if stop_after_load:
        return run_results

    closable = items.where(~F.col("batch_no").isin(list(failed))) if failed else items
    if chg_failed:
        closable = closable.where(F.lit(False))
    no_source = items.select("item_id").join(
        discovery.source_items(sources, source_table), "item_id", "left_anti"
    )
    for held in loaded_by_target:
        closable = closable.join(held.unionByName(no_source), "item_id", "left_semi")
    counts = None
    final_targets = [t for t, route in targets if route != S.KIND_CHG]
    if final_targets:
        counts = _counts_of_all([
            quality.fill_ledger_counts(reg, ledger, sources, spark.table(tables.target(t)), job, t) for t in final_targets
        ])
        if others is not None:
            counts = counts.join(others, "item_id", "left_anti")
    events = _failure_events(items, failed, job, now) if failed else None
    # An in-place partition overwrite invalidates lazy reads of the ledger, so
    # everything derived from it is computed before a partitioned ledger changes.
    in_place = bool(sinks.partition_columns(spark, tables.ledger))
    if counts is not None and in_place:
        counts = materialize(counts)
    if fail_on_mismatch and counts is not None:
        mismatched = counts.where(~F.col("matched")).select("item_id").distinct()
        closable = closable.join(mismatched, "item_id", "left_anti")
        mismatch_events = _mismatch_events(mismatched, job, now)
        events = mismatch_events if events is None else events.unionByName(mismatch_events)
    waiting = None
    if elsewhere is not None or loads is not None:
        done = materialize(closable.select("item_id"))
        closable = done
        if loaded_before is not None:
            closable = closable.unionByName(load.loadable_items(ledger, job).join(loaded_before, "item_id", "left_semi").select("item_id"))
        if elsewhere is not None:
            missing = elsewhere if loads is None else elsewhere.join(loads_of_job, ["item_id", "source_table"], "left_anti")
            closable = closable.join(missing, "item_id", "left_anti")
            waiting = materialize(done.join(missing, "item_id", "left_semi"))
            new_loads = _source_load_rows(ledger, waiting, counts, job, source_table)
            kept = new_loads if loads is None else loads.unionByName(new_loads)
            sinks.publish_version(spark, kept, tables.source_loads, f"{root}/auditload/ledger_states")
        if counts is not None and loads is not None:
            counts = _with_other_sources(counts, loads_of_job)
            counts = materialize(counts) if in_place else counts
    if in_place:
        closable = materialize(closable)
        events = materialize(events) if events is not None else None
    sinks.apply_transition(
        spark,
        tables.ledger,
        lambda rows: close_state(rows, counts, events, closable, job, now, waiting),
        is_pending() & equals("job_name", job),
        f"{root}/auditload/ledger_states",
    )
    still_open = _open_source_loads(spark, tables)
    if still_open is not None:
        sinks.publish_version(spark, still_open, tables.source_loads, f"{root}/auditload/ledger_states")

    if purge_chg and chg_targets and not failed:
        for physical in chg_targets:
            if consumer is not None:
                consumer(spark.table(physical))
            sinks.empty_table(spark, physical, "DELETE")
    return run_results


def _messages(outcome: load.LoadOutcome) -> dict[int, str]:
    rows = outcome.results.where(~F.col("success")).select("batch_no", "result").collect()
    return {r["batch_no"]: r["result"] for r in rows}


def drain_backlog(spark: SparkSession, tables: RunTables, job: str, source_table: str, now,
                  max_rounds: int = 5, batch_size: int = 100,
                  step: load.LoadStep | None = None) -> DataFrame:
    """Repeat load-and-close rounds until no pending batched item of the job is left.

    Each round requeues the job's failed rows, runs the job and counts what
    is still pending; it stops early when nothing is left, or after
    ``max_rounds``.  Returns one row per round.
    """
    rounds = []
    for n in range(1, max_rounds + 1):
        sinks.apply_transition(
            spark,
            tables.ledger,
            lambda rows: transitions.requeue_failed(rows, now, job),
            equals("run_status", S.STATUS_FAILED) & equals("job_name", job),
            f"{work_root(spark)}/auditload/ledger_states",
        )
        results = run_audited_load(spark, tables, job, source_table, now, batch_size, step, purge_chg=False)
        summary = results.agg(
            F.count(F.lit(1)).alias("batches"), F.count_if(~F.col("success")).alias("failed")
        ).first()
        left = (
            spark.table(tables.ledger)
            .where(is_pending() & equals("job_name", job) & F.col("batch_no").isNotNull())
            .count()
        )
        rounds.append((n, summary["batches"], summary["failed"], left))
        if left == 0:
            break
    return spark.createDataFrame(rounds, "round int, batches bigint, failed_batches bigint, pending_left bigint")
