"""Physical-plan shape: filters reach the Parquet scan, scans read only needed columns,
aggregations run partially before the shuffle and no Python runs on item-level rows."""

from __future__ import annotations

import re

from auditload.operators import discovery, estimates, quality, reports, transitions
from auditload.sources.tables import TableFolder
from fixtures import scale_folder

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().sparkPlan().toString()


def scans(text: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan parquet" in line]


def read_columns(scan_line: str) -> set[str]:
    m = re.search(r"ReadSchema: struct<(.*)>", scan_line)
    return {part.split(":")[0] for part in re.split(r",(?![^<]*>)", m.group(1))} if m else set()


def tables(spark) -> TableFolder:
    return TableFolder(spark, scale_folder("sf0.01"))


def test_pending_filter_is_pushed_and_columns_pruned(spark):
    text = plan(reports.pending_batches(tables(spark).ledger, job="J"))
    (scan,) = scans(text)
    assert "EqualTo(processed_flag,N)" in scan and "IsNotNull(batch_no)" in scan and "EqualTo(job_name,J)" in scan
    assert read_columns(scan) == {"job_name", "item_id", "processed_flag", "batch_no"}


def test_discovery_reads_two_source_columns_and_aggregates_before_the_join(spark):
    t = tables(spark)
    text = plan(discovery.unregistered_items(t.sources, t.ledger, "S", "J"))
    source_scan = [s for s in scans(text) if "source_rows" in s][0]
    assert read_columns(source_scan) == {"item_id", "source_table"}
    assert "EqualTo(source_table,S)" in source_scan
    assert text.count("HashAggregate") >= 2
    assert not any(node in text for node in PYTHON_NODES)


def test_reconcile_pre_aggregates_both_sides(spark):
    t = tables(spark)
    text = plan(quality.reconcile_counts(t.sources, t.targets, "S", "T"))
    assert text.count("partial_count") >= 2
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_transitions_are_single_projections_without_shuffle(spark):
    text = plan(transitions.finalize(tables(spark).ledger, "2025-07-01 00:00:00"))
    assert "Exchange" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_top_k_reports_use_a_bounded_sort(spark):
    text = plan(reports.latest_pending(tables(spark).ledger, 10))
    assert "TakeOrderedAndProject" in text


def test_no_python_in_item_level_operators(spark):
    t = tables(spark)
    frames = [
        discovery.batch_rows(t.sources, t.ledger, "S", job="J"),
        quality.orphan_ledger_items(t.registry, t.ledger, t.sources),
        quality.source_duplicate_rows(t.sources),
        quality.ledger_changes(t.feed, 10, 20),
        transitions.record_failures(t.ledger, t.failures, "2025-07-01 00:00:00"),
        reports.job_health_report(t.ledger),
    ]
    for df in frames:
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_small_item_side_is_broadcast_so_source_rows_are_not_shuffled(spark):
    t = tables(spark)
    text = plan(discovery.batch_rows(t.sources, t.ledger, "S", job="J"))
    assert "BroadcastHashJoin" in text
    source_scan = [line for line in text.splitlines() if "FileScan parquet" in line and "record_key" in line][0]
    lines = text.splitlines()
    idx = lines.index(source_scan)
    assert not any("Exchange hashpartitioning" in line for line in lines[idx - 3:idx])


def test_outliers_are_found_without_shuffling_the_ledger(spark):
    executed = estimates.duration_outliers(tables(spark).ledger)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in executed and "hashpartitioning" not in executed


def test_orphans_need_one_read_of_the_ledger(spark):
    t = tables(spark)
    text = plan(quality.orphan_ledger_items(t.registry, t.ledger, t.sources))
    assert len([s for s in scans(text) if "audit_ledger" in s]) == 1
