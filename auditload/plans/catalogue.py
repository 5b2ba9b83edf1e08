"""Every query of the library, runnable over a folder of audited-load tables.

Each function takes ``(spark, folder)``: it reads the tables stored as
``<folder>/<name>.parquet``, binds any parameters with the rules of
:mod:`auditload.plans.params` and returns the operator's result DataFrame.
Queries that write put their files in a new folder under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import equals
from auditload.operators import (
    discovery, estimates, followup, models, numbering, quality, registry, reports, transitions, upkeep,
)
from auditload.plans import jobs, load, params, registry_run, staging_ops
from auditload.plans.workspace import Workspace
from auditload.session import materialize
from auditload.sources import arrivals, sinks
from auditload.sources.tables import TableFolder, table_path
from auditload.sources.tables import scan_table as scan
from auditload.streaming import jobs as stream_jobs
from auditload.streaming import sinks as stream_sinks


log = logging.getLogger("auditload")


def _tables(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


# ---------------------------------------------------------------- reports


def pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pending_batches(_tables(spark, folder).ledger)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    results = _tables(spark, folder).batch_results
    run_id = results.agg(F.max("run_id").alias("r")).first()["r"]
    return reports.run_summary(results, run_id)


def recently_finalized_count(spark: SparkSession, folder: str) -> DataFrame:
    ledger = _tables(spark, folder).ledger
    return reports.recently_finalized_count(ledger, params.ledger_clock(ledger))


def finalize_summary(spark: SparkSession, folder: str) -> DataFrame:
    ledger = _tables(spark, folder).ledger
    return reports.finalize_summary(ledger, params.ledger_clock(ledger))


def expired_count(spark: SparkSession, folder: str) -> DataFrame:
    ledger = _tables(spark, folder).ledger
    return reports.expired_count(ledger, params.ledger_clock(ledger), days=30)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_row_counts(_tables(spark, folder).targets)


def registry_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.registry_stats(_tables(spark, folder).registry)


def ledger_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ledger_stats(_tables(spark, folder).ledger)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_summary(_tables(spark, folder).ledger)


def batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    return reports.batch_progress(_tables(spark, folder).ledger)


def flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flag_counts(_tables(spark, folder).ledger)


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_summary(_tables(spark, folder).ledger)


def live_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.live_status(_tables(spark, folder).ledger)


def duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duration_stats(_tables(spark, folder).ledger)


def failed_items(spark: SparkSession, folder: str) -> DataFrame:
    return reports.failed_items(_tables(spark, folder).ledger)


def latest_pending(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_pending(_tables(spark, folder).ledger, k=10)


def latest_records(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_records(_tables(spark, folder).ledger, k=20)


def top_errors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_errors(_tables(spark, folder).ledger, k=10)


def stuck_running_items(spark: SparkSession, folder: str) -> DataFrame:
    ledger = _tables(spark, folder).ledger
    return reports.stuck_running_items(ledger, params.ledger_clock(ledger), hours=12)


def job_health_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.job_health_report(_tables(spark, folder).ledger)


# ---------------------------------------------------------------- discovery


def _final(t: TableFolder) -> params.JobChoice:
    return params.final_job(t.registry, t.ledger)


def pending_items(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.pending_items(_tables(spark, folder).ledger)


def source_items(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return discovery.source_items(t.sources, _final(t).source)


def pending_source_items(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return discovery.pending_source_items(t.sources, t.ledger, _final(t).source)


def discover_items(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return discovery.discover_items(t.sources, t.ledger, _final(t).source)


def unregistered_items(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    choice = _final(t)
    return discovery.unregistered_items(t.sources, t.ledger, choice.source, choice.job)


def pending_records(spark: SparkSession, folder: str) -> DataFrame:
    return discovery.pending_records(_tables(spark, folder).ledger)


def batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    choice = _final(t)
    return discovery.batch_rows(t.sources, t.ledger, choice.source, job=choice.job)


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    return numbering.assign_batches(_tables(spark, folder).ledger, size=100)


def assign_weighted_batches(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    choice = _final(t)
    return numbering.assign_weighted_batches(t.ledger, t.sources, choice.job, choice.source, limit=50_000)


# ---------------------------------------------------------------- transitions


def _next_state(spark: SparkSession, folder: str, purpose: str, transition, hit) -> DataFrame:
    """Copy the ledger to a workspace, apply a transition as its next state and read it back.

    The copy is unpartitioned, so the state is published as a new version; a
    ledger laid out by ``audit_date`` would have only the touched dates rewritten.
    """
    t = _tables(spark, folder)
    ws = Workspace(spark, purpose)
    name = ws.save(t.ledger, "audit_ledger")
    now = params.ledger_clock(t.ledger)
    sinks.apply_transition(spark, name, lambda rows: transition(rows, now), hit, ws.root)
    return spark.table(name).select(*S.LEDGER_COLUMNS)


def finalize_items(spark: SparkSession, folder: str) -> DataFrame:
    report: list[DataFrame] = []
    state = _next_state(
        spark, folder, "finalize", lambda ledger, now: staging_ops.finalize_with_report(ledger, now, report=report),
        transitions.finalize_hits(),
    )
    for summary in report:
        log.info(
            "finalize closed %d rows; per status: %s",
            staging_ops.closed_count(summary),
            [tuple(r) for r in summary.orderBy("run_status").collect()],
        )
    return state


def reset_processed(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.reset_processed(_tables(spark, folder).ledger)


def requeue_failed_items(spark: SparkSession, folder: str) -> DataFrame:
    return _next_state(
        spark, folder, "requeue", transitions.requeue_failed, transitions.requeue_hits()
    )


def record_failures(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return transitions.record_failures(t.ledger, t.failures, params.ledger_clock(t.ledger))


def mark_running(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    choice = _final(t)
    first = reports.pending_batches(t.ledger, choice.job).select("batch_no").first()
    batches = [] if first is None else [first["batch_no"]]
    return transitions.mark_running(t.ledger, batches, "load", params.ledger_clock(t.ledger), job=choice.job)




# ---------------------------------------------------------------- quality


def target_count_pending(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.target_count_pending(t.targets, t.ledger, _final(t).target)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    choice = _final(t)
    return quality.reconcile_counts(t.sources, t.targets, choice.source, choice.target)


def fill_ledger_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    choice = _final(t)
    return quality.fill_ledger_counts(t.registry, t.ledger, t.sources, t.targets, choice.job, choice.target)


def check_ledger_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ledger_constraint_violations(_tables(spark, folder).ledger)


def check_registry_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.registry_constraint_violations(_tables(spark, folder).registry)


def ledger_changes(spark: SparkSession, folder: str) -> DataFrame:
    feed = _tables(spark, folder).feed
    v1, v2 = quality.feed_versions(feed)
    return quality.ledger_changes(feed, v1, v2)


def close_fully_loaded_items(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    job = params.multi_target_job(t.registry, t.ledger).job
    return quality.close_fully_loaded_items(t.registry, t.ledger, t.targets, job)


def orphan_ledger_items(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.orphan_ledger_items(t.registry, t.ledger, t.sources)


def duplicate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_registrations(_tables(spark, folder).ledger)


def source_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_duplicate_rows(_tables(spark, folder).sources)


def late_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_source_rows(_tables(spark, folder).sources, lag_days=1)


# ---------------------------------------------------------------- registry


def job_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    choice = _final(t)
    return registry.job_lookup(t.registry, choice.job, choice.source)


def job_by_name(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return registry.job_by_name(t.registry, _final(t).job)


# ---------------------------------------------------------------- writing jobs


def _run_tables(spark: SparkSession, t: TableFolder, ws: Workspace, job: str | None = None) -> jobs.RunTables:
    """Writable copies of the ledger, the job's targets and the batch results in a workspace."""
    ledger = ws.save(t.ledger, "audit_ledger")
    results = ws.empty("batch_results", S.BATCH_RESULT_SCHEMA)
    targets: dict[str, str] = {}
    if job is not None:
        names = [r["target_table"] for r in registry.job_by_name(t.registry, job).select("target_table").distinct().collect()]
        for i, name in enumerate(sorted(n for n in names if n is not None)):
            rows = t.targets.where(F.col("target_table") == name)
            targets[name] = ws.save_partitioned(rows.select(*S.TARGET_COLUMNS, "processed_flag"), f"target_{i}", "batch_no")
    return jobs.RunTables(
        registry=table_path(t.folder, "job_registry"),
        ledger=ledger,
        sources=table_path(t.folder, "source_rows"),
        batch_results=results,
        targets=targets,
    )


def register_new_items(spark: SparkSession, folder: str) -> DataFrame:
    """Register the busiest job's new items; the rows are appended to a new workspace table."""
    t = _tables(spark, folder)
    choice = _final(t)
    ws = Workspace(spark, "register")
    appended = ws.empty("audit_ledger", S.LEDGER_SCHEMA)
    rows = jobs.registration_rows(
        t.registry, t.ledger, t.sources, choice.job, choice.source, params.ledger_clock(t.ledger)
    )
    log.info("registered %d new items of %s", sinks.append(rows, appended), choice.job)
    return rows


def _load_target(spark: SparkSession, folder: str, route: str) -> DataFrame:
    """Load the chosen job's target by its route into a new workspace table.

    The ledger and sources are read where they are; items already in the
    given target rows or in the new table count as loaded.
    """
    t = _tables(spark, folder)
    choice = _final(t) if route == S.KIND_FINAL else params.chg_job(t.registry, t.ledger)
    if registry.target_route(t.registry, choice.job, choice.target) != route:
        raise ValueError(f"target {choice.target!r} of job {choice.job!r} does not load as {route}")
    ws = Workspace(spark, f"load_{route.lower()}")
    columns = [*S.TARGET_COLUMNS, "processed_flag"]
    schema = t.targets.select(*columns).schema
    target = ws.empty("target", schema, "batch_no" if route == S.KIND_FINAL else None)
    results = ws.empty("batch_results", S.BATCH_RESULT_SCHEMA)
    items = materialize(load.loadable_items(t.ledger, choice.job))
    missing = items if route == S.KIND_CHG else load.final_items(t.ledger, t.targets, choice.job, choice.target)
    outcome = load.load_batches(t.sources, missing, items, choice.source, choice.target, target, route, "catalogue-run", choice.job,
                                params.ledger_clock(t.ledger))
    sinks.append(outcome.results, results)
    if route == S.KIND_FINAL:
        return outcome.loaded.select(*S.TARGET_COLUMNS)
    return spark.table(target).select(*columns)


def load_final_target(spark: SparkSession, folder: str) -> DataFrame:
    return _load_target(spark, folder, S.KIND_FINAL)


def load_chg_target(spark: SparkSession, folder: str) -> DataFrame:
    return _load_target(spark, folder, S.KIND_CHG)


def purge_chg_staging(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    target = params.chg_job(t.registry, t.ledger).target
    ws = Workspace(spark, "purge")
    staging = ws.save(t.targets.where(F.col("target_table") == target), "staging")
    return staging_ops.purge_staging(spark, t.registry, target, staging, mode="DELETE")


def retention_purge(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    ws = Workspace(spark, "retention")
    ledger_name = ws.save(t.ledger, "audit_ledger")
    purged_name = ws.name("purged_items")
    now = params.ledger_clock(t.ledger)
    deleted = staging_ops.apply_retention(spark, ledger_name, purged_name, now, days=30, root=ws.root)
    log.info("retention deleted %d closed rows older than 30 days", deleted)
    return spark.table(ledger_name)


def write_ledger_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    ws = Workspace(spark, "partitioned")
    path = sinks.write_partitioned(sinks.ledger_with_audit_date(t.ledger), ws.path("audit_ledger"), "audit_date")
    return spark.read.parquet(path).select(*S.LEDGER_COLUMNS, "audit_date")


def compact_table(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    ws = Workspace(spark, "compact")
    name = ws.save(t.targets, "target_rows")
    log.info("compaction: %s", sinks.compact(spark, name, ws.root))
    return spark.table(name)


def create_control_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    ws = Workspace(spark, "control")
    namespace = ws.db
    sinks.create_control_tables(spark, namespace)
    sinks.append(t.registry, f"{namespace}.job_registry")
    sinks.append(t.ledger, f"{namespace}.audit_ledger")
    return sinks.create_control_tables(spark, namespace)


def purge_processed_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    target = params.chg_job(t.registry, t.ledger).target
    ws = Workspace(spark, "staging_rows")
    staging = ws.save(t.targets.where(F.col("target_table") == target), "staging")
    kept = transitions.purge_processed_rows(spark.table(staging))
    sinks.publish_version(spark, kept, staging, ws.root)
    return spark.table(staging)


def run_audited_load(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    choice = _final(t)
    ws = Workspace(spark, "run")
    tables = _run_tables(spark, t, ws, choice.job)
    return jobs.run_audited_load(spark, tables, choice.job, choice.source, params.ledger_clock(t.ledger))


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A run stopped after loading, then rerun: per item, source rows against FINAL target rows."""
    t = _tables(spark, folder)
    choice = _final(t)
    ws = Workspace(spark, "resume")
    tables = _run_tables(spark, t, ws, choice.job)
    now = params.ledger_clock(t.ledger)
    jobs.run_audited_load(spark, tables, choice.job, choice.source, now, stop_after_load=True)
    jobs.run_audited_load(spark, tables, choice.job, choice.source, now)
    return quality.reconcile_counts(t.sources, spark.table(tables.target(choice.target)), choice.source, choice.target)


def drain_backlog(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    choice = _final(t)
    ws = Workspace(spark, "drain")
    tables = _run_tables(spark, t, ws, choice.job)
    return jobs.drain_backlog(spark, tables, choice.job, choice.source, params.ledger_clock(t.ledger), max_rounds=3)


def load_all_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """One run over the whole registry: per registration and open item, its source and target rows after loading."""
    t = _tables(spark, folder)
    ws = Workspace(spark, "registry_run")
    tables = registry_run.SharedTables(
        registry=table_path(folder, "job_registry"),
        ledger=ws.save(t.ledger, "audit_ledger"),
        sources=table_path(folder, "source_rows"),
        targets=ws.save_partitioned(t.targets.select(*S.TARGET_COLUMNS, "processed_flag"), "targets", "target_table"),
        batch_results=ws.empty("batch_results", S.BATCH_RESULT_SCHEMA),
    )
    return registry_run.load_all_jobs(spark, tables, params.ledger_clock(t.ledger))


# ---------------------------------------------------------------- estimates and models


def approx_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_items(_tables(spark, folder).sources)


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_duration_quantiles(_tables(spark, folder).ledger)


def approx_top_error_codes(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.top_error_codes(_tables(spark, folder).failures, k=5)


def duration_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.duration_outliers(_tables(spark, folder).ledger)


def predict_item_failure(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return models.predict_item_failure(t.ledger, t.sources)


def forecast_daily_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return models.forecast_daily_registrations(_tables(spark, folder).ledger)


# ---------------------------------------------------------------- streaming


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_item_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, "stream_counts")
    sources = stream_sinks.stream_table_file(spark, table_path(folder, "source_rows"))
    _run_stream(stream_jobs.item_row_counts(sources, ws.path("counts"), ws.path("checkpoint")))
    return stream_sinks.read_upserted(
        spark, ws.path("counts"), "source_table string, item_id string, rows bigint, last_load_ts timestamp_ntz"
    ).select("source_table", "item_id", "rows", "last_load_ts")


def stream_ledger_current_state(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, "stream_state")
    feed = stream_sinks.stream_table_file(spark, table_path(folder, "ledger_feed"))
    _run_stream(stream_jobs.ledger_current_state(feed, ws.path("state"), ws.path("checkpoint")))
    return stream_jobs.current_state_rows(spark, ws.path("state"))


def stream_register_new_items(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    choice = _final(t)
    ws = Workspace(spark, "stream_register")
    ledger = ws.save(t.ledger, "audit_ledger")
    before = numbering.max_audit_id(spark.table(ledger))
    sources = stream_sinks.stream_table_file(spark, table_path(folder, "source_rows"))
    now = params.ledger_clock(t.ledger)
    _run_stream(stream_jobs.register_new_items(sources, ledger, choice.job, choice.source, now, ws.path("checkpoint")))
    spark.catalog.refreshTable(ledger)
    return spark.table(ledger).where(F.col("audit_id") > before).select(*stream_jobs.LEDGER_STREAM_COLUMNS)


def stream_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, "stream_alerts")
    failures = stream_sinks.stream_table_file(spark, table_path(folder, "item_failures"))
    _run_stream(stream_jobs.failure_alerts(failures, ws.path("alerts"), ws.path("checkpoint"), threshold=3))
    return stream_sinks.read_upserted(
        spark, ws.path("alerts"), "job_name string, item_id string, failures bigint, alert_at timestamp_ntz"
    ).select("job_name", "item_id", "failures", "alert_at")


def stream_hourly_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, "stream_hourly")
    sources = stream_sinks.stream_table_file(spark, table_path(folder, "source_rows"))
    _run_stream(stream_jobs.hourly_arrivals(sources, ws.path("hours"), ws.path("checkpoint")))
    return stream_jobs.arrival_hours(spark, ws.path("hours"))


# ---------------------------------------------------------------- building blocks


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The source rows, read by location the way a run reads any source table."""
    return scan(spark, table_path(folder, "source_rows"))


def new_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Pending ledger rows for the busiest job's unregistered items, before numbering."""
    t = _tables(spark, folder)
    choice = _final(t)
    ids = discovery.unregistered_items(t.sources, t.ledger, choice.source, choice.job)
    return discovery.new_ledger_rows(ids, choice.job, params.ledger_clock(t.ledger))


def process_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load every loadable batch of the busiest job into its FINAL target; one result row per batch."""
    t = _tables(spark, folder)
    choice = _final(t)
    ws = Workspace(spark, "process")
    tables = _run_tables(spark, t, ws, choice.job)
    ledger = spark.table(tables.ledger)
    items = materialize(load.loadable_items(ledger, choice.job))
    target = tables.target(choice.target)
    missing = load.final_items(ledger, spark.table(target), choice.job, choice.target)
    outcome = load.load_batches(t.sources, missing, items, choice.source, choice.target, target, S.KIND_FINAL, "process-batches",
                                choice.job, params.ledger_clock(t.ledger))
    return outcome.results


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per declared rule of both control tables, with the table each rule belongs to."""
    t = _tables(spark, folder)
    return quality.constraint_violations(t.registry, t.ledger)


def target_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.target_duplicate_rows(_tables(spark, folder).targets)


def item_failure_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.item_failure_history(t.failures, t.ledger)


def batches_to_resume(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return followup.batches_to_resume(t.batch_results, t.ledger)


def batch_durations(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return followup.batch_durations(t.batch_results, t.ledger)


def error_trends(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return followup.error_trends(t.failures)


def ledger_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return followup.ledger_history(t.feed)


def closed_item_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return followup.closed_item_gaps(t.registry, t.ledger, t.sources, t.targets)


def quarantine_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows no run would load, written to a table of their own."""
    t = _tables(spark, folder)
    ws = Workspace(spark, "quarantine")
    rows = spark.table(ws.save(upkeep.unloadable_rows(t.registry, t.sources), "quarantined_source_rows"))
    log.info("quarantined rows: %s", [tuple(r) for r in rows.groupBy("source_table", "reason").count().collect()])
    return rows


def apply_staged_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest such job's staged changes applied to a master table, which starts as the rows of its other target.

    The master's next contents are written before the staging rows are marked processed.
    """
    t = _tables(spark, folder)
    choice = params.staged_job(t.registry, t.ledger)
    ws = Workspace(spark, "apply")
    staging = ws.save(t.targets.where(equals("target_table", choice.source)), "staging")
    outcomes = Observation()
    merged = upkeep.merged_records(t.targets.where(equals("target_table", choice.target)), spark.table(staging)).observe(
        outcomes, *[F.count_if(F.col("outcome") == o).alias(o) for o in ("ADDED", "CHANGED", "REMOVED")])
    master = ws.save(merged.where(~F.col("outcome").isin("REMOVED", "IGNORED")).drop("outcome"), "master")
    taken_up = spark.table(staging).withColumn("processed_flag", F.lit(S.FLAG_DONE))
    sinks.publish_version(spark, taken_up, staging, ws.root)
    log.info("records of %s after staged changes: %s", choice.target, outcomes.get)
    return spark.table(master)


def repair_final_target(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest job's FINAL target with the rows of wrongly loaded items replaced by those of the source."""
    t = _tables(spark, folder)
    choice = _final(t)
    registry.require_job(t.registry, choice.job, choice.source)
    if registry.target_route(t.registry, choice.job, choice.target) != S.KIND_FINAL:
        raise ValueError(f"target {choice.target!r} of job {choice.job!r} is replaced by each run and can't be repaired")
    ws = Workspace(spark, "repair")
    target = t.targets.where(equals("target_table", choice.target))
    wrong = materialize(upkeep.wrongly_loaded_items(t.ledger, t.sources, target, choice.job, choice.source))
    repaired = upkeep.repaired_target(target, t.sources, wrong, choice.source, choice.target, params.ledger_clock(t.ledger))
    sinks.publish_version(spark, repaired, ws.name("target"), ws.root)
    done = wrong.agg(F.count(F.lit(1)), F.sum("target_rows"), F.sum("source_rows")).first()
    log.info("repair of %s: %s items reloaded, %s rows removed, %s added", choice.target, *done)
    return spark.table(ws.name("target"))


def unrecorded_ledger_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return followup.unrecorded_ledger_changes(t.ledger, t.feed)


def requeue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What requeueing failed items changes in the ledger, from the stored tables before and after."""
    return quality.stored_ledger_changes(_tables(spark, folder).ledger, requeue_failed_items(spark, folder))


def unregistered_items_of_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest job's unregistered items in source files that no earlier run has seen."""
    t = _tables(spark, folder)
    choice = _final(t)
    source, seen = table_path(folder, "source_rows"), Workspace(spark, "arrivals").name("seen_files")
    files = arrivals.new_files(spark, source, seen)
    return arrivals.newly_unregistered_items(spark, source, files, t.ledger, choice.source, choice.job)
