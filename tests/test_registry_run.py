"""Runs over the whole registry on small tables, and loads that isolate failing batches."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from auditload import schema as S
from auditload.plans import load, registry_run
from auditload.session import work_root

REGISTRY = [
    ("J1", "s1", "kept", "FINAL", "Y"), ("J1", "s1", "staged", "CHG", "Y"), ("J2", "s1", "kept", None, "Y"),
    ("J3", "s2", "other", "FINAL", "Y"), ("J3", "s2", "other", "FINAL", "Y"), ("J4", "s2", "off", "FINAL", "N"),
]
LEDGER = [(1, "A", "N", None, 0, None, None), (2, "C", "Y", "SUCCESS", 0, 1, None), (3, "GONE", "N", None, 0, 1, None)]


def tables_for(spark, registry=REGISTRY):
    """Item B is new, A is open without a batch, C is closed for J1 and new for J2, GONE has no source rows."""
    root, db = f"{work_root(spark)}/tests/{uuid.uuid4().hex}", f"r_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/db'")
    fx.registry(spark, registry).write.parquet(f"{root}/registry")
    landed = fx.sources(spark, ("A", "A", "B", "C", None), "s1").unionByName(fx.sources(spark, ("A", "D", "D"), "s2"))
    landed.write.parquet(f"{root}/sources")
    fx.ledger(spark, LEDGER, "J1").write.saveAsTable(f"{db}.ledger")
    spark.createDataFrame([], S.BATCH_RESULT_SCHEMA).write.saveAsTable(f"{db}.results")
    held = fx.targets(spark, ("C",), "kept").unionByName(fx.targets(spark, ("OLD",), "staged"))
    held.write.partitionBy("target_table").saveAsTable(f"{db}.targets")
    return registry_run.SharedTables(f"{root}/registry", f"{db}.ledger", f"{root}/sources", f"{db}.targets", f"{db}.results")


def held_items(spark, tables):
    return sorted((r.target_table, r.item_id) for r in spark.table(tables.targets).collect())


def ledger_state(spark, tables):
    return {(r.job_name, r.item_id): (r.processed_flag, r.run_status) for r in spark.table(tables.ledger).collect()}


def test_all_jobs_load_and_close_together(spark):
    tables, staged = tables_for(spark), []
    got = registry_run.load_all_jobs(spark, tables, fx.NOW, batch_size=1, consumer=lambda rows: staged.extend(r.item_id for r in rows.collect()))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("J1", "s1", "kept", "A", 2, 2, True), ("J1", "s1", "kept", "B", 1, 1, True),
        ("J1", "s1", "staged", "A", 2, 2, True), ("J1", "s1", "staged", "B", 1, 1, True),
        ("J2", "s1", "kept", "A", 2, 2, True), ("J2", "s1", "kept", "B", 1, 1, True), ("J2", "s1", "kept", "C", 1, 1, True),
        ("J3", "s2", "other", "A", 1, 1, True), ("J3", "s2", "other", "D", 2, 2, True)]
    assert sorted(staged) == ["A", "A", "B"]
    loaded = [("kept", "A")] * 2 + [("kept", "B"), ("kept", "C"), ("other", "A")] + [("other", "D")] * 2
    assert held_items(spark, tables) == loaded
    state = ledger_state(spark, tables)
    assert state.pop(("J1", "GONE")) == ("N", None)
    assert len(state) == 8 and set(state.values()) == {("Y", "SUCCESS")}
    rows = spark.table(tables.ledger).where("audit_id > 3").collect()
    assert sorted(r.audit_id for r in rows) == list(range(4, 10))
    assert len({r.batch_no for r in rows}) == 6 and min(r.batch_no for r in rows) == 2

    assert registry_run.load_all_jobs(spark, tables, fx.NOW).count() == 0
    assert held_items(spark, tables) == loaded


def test_a_failing_batch_is_recorded_and_the_others_load(spark):
    tables = tables_for(spark)

    def flaky(rows):
        return rows.withColumn("quantity", F.when(F.col("item_id") == "D", F.raise_error(F.lit("bad row"))).otherwise(F.col("quantity")))

    got = registry_run.load_all_jobs(spark, tables, fx.NOW, batch_size=1, step=flaky)
    assert [tuple(r)[:4] for r in got.where("NOT matched").collect()] == [("J3", "s2", "other", "D")]
    state = ledger_state(spark, tables)
    assert state["J3", "D"] == ("N", "FAILED") and state["J3", "A"] == ("Y", "SUCCESS")
    failed = spark.table(tables.batch_results).where("NOT success").collect()
    assert [r.job_name for r in failed] == ["J3"] and "bad row" in failed[0].result
    registry_run.load_all_jobs(spark, tables, fx.NOW)
    assert held_items(spark, tables).count(("other", "D")) == 2
    assert ledger_state(spark, tables)["J3", "D"] == ("Y", "COMPLETED_WITH_ERRORS")


def test_spark_jobs_do_not_grow_with_the_registry(spark):
    def jobs_of(registry):
        tables, group = tables_for(spark, registry), uuid.uuid4().hex
        spark.sparkContext.setJobGroup(group, "registry run")
        registry_run.load_all_jobs(spark, tables, fx.NOW)
        spark.sparkContext.setJobGroup("", "")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    more = [(f"X{n}", f"s{n % 2 + 1}", f"t{n}", "FINAL" if n % 3 else "CHG", "Y") for n in range(30)]
    assert jobs_of(REGISTRY + more) <= jobs_of(REGISTRY) + 5


def test_one_bad_batch_of_a_thousand_costs_few_writes():
    written, attempts = set(), []

    def write(lowest, highest):
        attempts.append((lowest, highest))
        if lowest <= 617 <= highest:
            raise ValueError("first line\nsecond line")
        written.update(range(lowest, highest + 1))

    assert load.load_by_halves(write, 1, 1000) == {617: "first line\nsecond line"}
    assert written == set(range(1, 1001)) - {617} and len(attempts) <= 21


@pytest.mark.parametrize("partitioned", [True, False])
def test_a_repeated_load_keeps_its_batch_and_adds_no_duplicates(spark, partitioned):
    """Batch 1 holds A and B, of which the target has only A; batch 2 fails the first time."""
    name = f"tgt_{uuid.uuid4().hex[:10]}"
    held = fx.targets(spark, ("A",), "tgt")
    (held.write.partitionBy("batch_no") if partitioned else held.write).saveAsTable(name)
    ledger = fx.ledger(spark, [(1, "A", "N", None, 0, 1, None), (2, "B", "N", None, 0, 1, None), (3, "F", "N", None, 0, 2, None)])
    sources = fx.sources(spark, ("A", "B", "B", "F"))

    def run(step=None):
        missing = load.final_items(ledger, spark.table(name), fx.JOB, "tgt")
        return load.load_batches(sources, missing, load.loadable_items(ledger, fx.JOB), "src", "tgt", name, "FINAL", "run", fx.JOB, fx.NOW, step)

    def fail_batch_two(rows):
        return rows.withColumn("quantity", F.when(F.col("batch_no") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("quantity")))

    outcome = run(fail_batch_two)
    assert outcome.failed_batches == [2]
    assert sorted((r.batch_no, r.success, r.result[:15]) for r in outcome.results.collect())[0] == (1, True, "SUCCESS: 2 rows")
    assert sorted(r.item_id for r in spark.table(name).collect()) == ["A", "B", "B"]
    for _ in range(2):
        assert run().failed_batches == []
        assert sorted(r.item_id for r in spark.table(name).collect()) == ["A", "B", "B", "F"]
