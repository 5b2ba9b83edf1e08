"""Boundary cases of the ledger rules on a nine-row ledger, small sources and targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import fixtures as fx
from auditload import schema as S
from auditload.operators import discovery, quality, reports, transitions


def ids(df, col="item_id"):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is None, v))


def test_pending_items_collapse_duplicates(spark):
    assert ids(discovery.pending_items(fx.ledger(spark))) == ["A", "B", "C", "D", "E"]
    assert discovery.pending_row_count(fx.ledger(spark)) == 6


def test_discovery_ignores_new_items_while_items_are_pending(spark):
    led, src = fx.ledger(spark), fx.sources(spark)
    assert ids(discovery.pending_source_items(src, led, "src")) == ["A", "B"]
    assert ids(discovery.discover_items(src, led, "src")) == ["A", "B"]


def test_discovery_with_nothing_pending_selects_every_source_id(spark):
    closed = fx.ledger(spark, fx.EDGE_LEDGER[6:])
    assert ids(discovery.discover_items(fx.sources(spark), closed, "src")) == ["A", "B", "F", "H", None]


def test_unregistered_items_skip_null_ids(spark):
    assert ids(discovery.unregistered_items(fx.sources(spark), fx.ledger(spark), "src", fx.JOB)) == ["H"]


def test_unregistered_items_of_another_job_are_new(spark):
    other = fx.ledger(spark, job="J2")
    assert ids(discovery.unregistered_items(fx.sources(spark), other, "src", fx.JOB)) == ["A", "B", "F", "H"]


def test_target_count_does_not_multiply_by_repeated_ledger_rows(spark):
    row = quality.target_count_pending(fx.targets(spark), fx.ledger(spark), "tgt").first()
    assert row["target_count"] == 3


def test_target_count_is_null_without_pending_rows(spark):
    closed = fx.ledger(spark, fx.EDGE_LEDGER[6:])
    assert quality.target_count_pending(fx.targets(spark), closed, "tgt").first()["target_count"] is None


def test_reconcile_counts_covers_both_sides(spark):
    got = {r["item_id"]: r["verdict"] for r in quality.reconcile_counts(fx.sources(spark), fx.targets(spark), "src", "tgt").collect()}
    assert got == {"A": "MATCH", "F": "MATCH", "B": "MISSING", "H": "MISSING", "C": "UNEXPECTED", "Z": "UNEXPECTED"}


def test_reconcile_short_and_excess(spark):
    src = fx.sources(spark, ids=("A", "A", "B"))
    tgt = fx.targets(spark, ids=("A", "B", "B"))
    got = {r["item_id"]: r["verdict"] for r in quality.reconcile_counts(src, tgt, "src", "tgt").collect()}
    assert got == {"A": "SHORT", "B": "EXCESS"}


def test_pending_batches_count_rows_and_skip_null_batch(spark):
    rows = [tuple(r) for r in reports.pending_batches(fx.ledger(spark)).collect()]
    assert rows == [(1, 3, "A", "B"), (2, 2, "C", "D")]


def test_retention_bound_is_strict_and_keeps_null_times_and_pending_rows(spark):
    kept, purged = transitions.retention_split(fx.ledger(spark), fx.NOW, days=30)
    assert ids(purged, "audit_id") == [8]
    assert kept.count() == 8
    assert reports.expired_count(fx.ledger(spark), fx.NOW, 30).first()["old_count"] == 1


def test_live_status_labels_repeat(spark):
    rows = reports.live_status(fx.ledger(spark)).collect()
    labels = sorted((r["label"], r["count"]) for r in rows)
    assert labels == [("Completed", 3), ("In Progress", 1), ("In Progress", 2), ("In Progress", 3)]


def test_ledger_stats_on_empty_ledger(spark):
    empty = spark.createDataFrame([], S.LEDGER_SCHEMA)
    row = reports.ledger_stats(empty).first()
    assert (row["total_records"], row["processed_count"], row["pending_count"]) == (0, None, None)


def test_finalize_status_rules_see_old_values(spark):
    after = transitions.finalize(fx.ledger(spark), fx.NOW)
    got = {r["audit_id"]: (r["processed_flag"], r["run_status"]) for r in after.collect()}
    assert got[1] == ("Y", "SUCCESS")
    assert got[2] == ("Y", "SUCCESS")
    assert got[3] == ("Y", "FAILED")
    assert got[4] == ("Y", "COMPLETED_WITH_ERRORS")
    assert got[5] == ("Y", "SUCCESS")
    assert got[9] == ("Y", "SUCCESS")
    untouched = after.where(F.col("audit_id") >= 7).select("update_ts").collect()
    assert [r["update_ts"] for r in untouched] == [fx.ts(x[6]) for x in fx.EDGE_LEDGER[6:]]


def test_finalize_one_batch_only(spark):
    after = transitions.finalize(fx.ledger(spark), fx.NOW, batch_no=2)
    closed = ids(after.where(F.col("processed_flag") == "Y").where(F.col("audit_id") < 7), "audit_id")
    assert closed == [3, 4]


def test_finalize_report_counts_closed_rows_per_status(spark):
    report = {r["run_status"]: r["count"] for r in transitions.finalize_report(fx.ledger(spark)).collect()}
    assert report == {"SUCCESS": 4, "FAILED": 1, "COMPLETED_WITH_ERRORS": 1}


def test_requeue_keeps_error_counts(spark):
    after = {r["audit_id"]: r for r in transitions.requeue_failed(fx.ledger(spark), fx.NOW).collect()}
    assert after[4]["processed_flag"] == "N" and after[4]["run_status"] is None and after[4]["error_count"] == 2
    assert after[1]["run_status"] is None and after[1]["update_ts"] == fx.ts("2023-01-01 00:00:00")


def test_reset_processed_changes_only_the_flag(spark):
    before = {r["audit_id"]: r for r in fx.ledger(spark).collect()}
    after = {r["audit_id"]: r for r in transitions.reset_processed(fx.ledger(spark)).collect()}
    for k, row in after.items():
        assert row["processed_flag"] == ("N" if before[k]["processed_flag"] == "Y" else before[k]["processed_flag"])
        assert row["update_ts"] == before[k]["update_ts"]


def test_mark_running_sets_start_and_step_on_pending_rows_of_the_batch(spark):
    after = {r["audit_id"]: r for r in transitions.mark_running(fx.ledger(spark), [1], "load", fx.NOW).collect()}
    assert [after[i]["run_status"] for i in (1, 2, 6)] == ["RUNNING"] * 3
    assert after[1]["job_start_time"] == fx.NOW and after[1]["step_name"] == "load"
    assert after[3]["run_status"] == "FAILED"


def test_record_failures_counts_distinct_events_and_keeps_latest_message(spark):
    # Failure events made up for the test; event 11 is delivered twice.
    events = spark.createDataFrame(
        [
            (11, fx.JOB, "A", 1, 1, "E1", "first", fx.ts("2024-01-30 10:00:00")),
            (11, fx.JOB, "A", 1, 1, "E1", "first", fx.ts("2024-01-30 10:00:00")),
            (12, fx.JOB, "A", 1, 2, "E2", "second", fx.ts("2024-01-30 11:00:00")),
            (13, fx.JOB, "F", 3, 1, "E3", "closed item", fx.ts("2024-01-30 11:00:00")),
            (14, "J2", "B", 1, 1, "E4", "other job", fx.ts("2024-01-30 11:00:00")),
        ],
        "failure_id bigint, job_name string, item_id string, batch_no int, attempt int, error_code string,"
        " error_message string, failed_at timestamp_ntz",
    )
    after = {r["audit_id"]: r for r in transitions.record_failures(fx.ledger(spark), events, fx.NOW).collect()}
    assert (after[1]["error_count"], after[1]["error_message"], after[1]["run_status"]) == (2, "second", "FAILED")
    assert after[6]["error_count"] == 2 and after[1]["processed_flag"] == "N"
    assert after[7]["run_status"] == "SUCCESS"
    assert after[2]["run_status"] == "RUNNING"


def test_quotes_in_ids_are_ordinary_characters(spark):
    # Made-up ids and names with quotes and SQL-looking text, to show they are only compared as values.
    led = fx.ledger(spark, [(1, "it's", "N", None, 0, 1, "2024-01-01 00:00:00")], job="job 'x'")
    src = fx.sources(spark, ids=("it's", "new'); DROP"), table="s'rc")
    assert ids(discovery.pending_source_items(src, led, "s'rc", "job 'x'")) == ["it's"]
    assert ids(discovery.unregistered_items(src, led, "s'rc", "job 'x'")) == ["new'); DROP"]


def test_duration_drops_fractions_toward_zero(spark):
    rows = [
        (1, "J", "A", "Y", "SUCCESS", dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 2, 100000)),
        (2, "J", "B", "Y", "SUCCESS", dt.datetime(2024, 1, 1, 0, 0, 5, 500000), dt.datetime(2024, 1, 1, 0, 0, 3)),
        (3, "J", "C", "Y", "SUCCESS", None, dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(
        [(a, j, i, f, s, st, en, None, None, 0, None, 1, None, None, None) for a, j, i, f, s, st, en in rows],
        S.LEDGER_SCHEMA,
    )
    row = reports.duration_stats(df).first()
    assert (row["min_seconds"], row["max_seconds"], row["avg_seconds"]) == (-2, 1, -0.5)


def test_two_jobs_on_one_ledger_stay_apart(spark):
    both = fx.ledger(spark).unionByName(fx.ledger(spark, job="J2").withColumn("audit_id", F.col("audit_id") + 100))
    after = transitions.finalize(both, fx.NOW, job="J2")
    j1 = after.where(F.col("job_name") == fx.JOB).where(F.col("processed_flag") == "N").count()
    assert j1 == 6
    assert after.where(F.col("job_name") == "J2").where(F.col("processed_flag") == "N").count() == 0
