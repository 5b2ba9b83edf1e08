"""Whole runs on small catalog tables: loads, reruns, failures and retries, staging purges."""

from __future__ import annotations

import dataclasses
import uuid

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from auditload import schema as S
from auditload.operators import reports
from auditload.plans import jobs, staging_ops
from auditload.session import work_root
from auditload.sources import sinks

TARGET_SCHEMA = (
    "target_table string, item_id string, record_key bigint, change_op string, quantity bigint, amount double,"
    " batch_no int, processed_flag string"
)


@pytest.fixture()
def setup(spark):
    """A fresh namespace with registry, empty ledger, two empty targets and source rows of A, B, C."""
    root = f"{work_root(spark)}/tests/{uuid.uuid4().hex}"
    db = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/db'")
    registry_path = f"{root}/registry"
    fx.registry(
        spark,
        [("J1", "src", "tgt_final", "FINAL", "Y"), ("J2", "src", "tgt_chg", "CHG", "Y"), ("J3", "src", "tgt_x", None, "N")],
    ).write.parquet(registry_path)
    sources_path = f"{root}/sources"
    fx.sources(spark, ids=("A", "A", "A", "B", "B", "C", None)).write.parquet(sources_path)
    spark.createDataFrame([], S.LEDGER_SCHEMA).write.saveAsTable(f"{db}.ledger")
    spark.createDataFrame([], S.BATCH_RESULT_SCHEMA).write.saveAsTable(f"{db}.results")
    for name in ("tgt_final", "tgt_chg"):
        spark.createDataFrame([], TARGET_SCHEMA).write.saveAsTable(f"{db}.{name}")
    tables = jobs.RunTables(
        registry=registry_path,
        ledger=f"{db}.ledger",
        sources=sources_path,
        batch_results=f"{db}.results",
        targets={"tgt_final": f"{db}.tgt_final", "tgt_chg": f"{db}.tgt_chg"},
    )
    return tables, root


def state(spark, tables):
    return {r["item_id"]: r for r in spark.table(tables.ledger).collect()}


def test_final_run_registers_loads_and_closes(spark, setup):
    tables, _ = setup
    results = jobs.run_audited_load(spark, tables, "J1", "src", fx.NOW, batch_size=2)
    rows = state(spark, tables)
    assert sorted(rows) == ["A", "B", "C"]
    assert all(r["processed_flag"] == "Y" and r["run_status"] == "SUCCESS" for r in rows.values())
    assert (rows["A"]["source_count"], rows["A"]["target_count"]) == (3, 3)
    assert sorted(r["batch_no"] for r in rows.values()) == [1, 1, 2]
    assert spark.table("%s" % tables.target("tgt_final")).count() == 6
    assert results.count() == 2 and results.where(~F.col("success")).count() == 0


def test_rerun_adds_nothing(spark, setup):
    tables, _ = setup
    jobs.run_audited_load(spark, tables, "J1", "src", fx.NOW)
    jobs.run_audited_load(spark, tables, "J1", "src", fx.NOW)
    assert spark.table(tables.ledger).count() == 3
    assert spark.table(tables.target("tgt_final")).count() == 6


def test_inactive_or_unknown_job_stops_the_run(spark, setup):
    tables, _ = setup
    with pytest.raises(LookupError):
        jobs.run_audited_load(spark, tables, "J3", "src", fx.NOW)
    with pytest.raises(LookupError):
        jobs.run_audited_load(spark, tables, "J1", "other", fx.NOW)
    assert spark.table(tables.ledger).count() == 0


def test_chg_run_replaces_then_purges_after_the_consumer(spark, setup):
    tables, _ = setup
    seen = []
    jobs.run_audited_load(spark, tables, "J2", "src", fx.NOW, consumer=lambda df: seen.append(df.count()))
    assert seen == [6]
    assert spark.table(tables.target("tgt_chg")).count() == 0
    assert all(r["processed_flag"] == "Y" for r in state(spark, tables).values())


def test_failing_batch_stays_open_and_succeeds_on_retry(spark, setup):
    tables, _ = setup

    def flaky(df):
        return df.withColumn(
            "quantity", F.when(F.col("item_id") == "B", F.raise_error(F.lit("bad row"))).otherwise(F.col("quantity"))
        )

    results = jobs.run_audited_load(spark, tables, "J1", "src", fx.NOW, batch_size=1, step=flaky)
    assert sorted((r["batch_no"], r["success"]) for r in results.collect()) == [(1, True), (2, False), (3, True)]
    rows = state(spark, tables)
    assert (rows["B"]["processed_flag"], rows["B"]["run_status"], rows["B"]["error_count"]) == ("N", "FAILED", 1)
    assert rows["A"]["processed_flag"] == "Y" and rows["C"]["processed_flag"] == "Y"
    assert spark.table(tables.target("tgt_final")).where(F.col("item_id") == "B").count() == 0

    jobs.drain_backlog(spark, tables, "J1", "src", fx.NOW, max_rounds=2)
    rows = state(spark, tables)
    assert (rows["B"]["processed_flag"], rows["B"]["run_status"]) == ("Y", "COMPLETED_WITH_ERRORS")
    assert spark.table(tables.target("tgt_final")).count() == 6


def test_resume_after_stop_loads_nothing_twice(spark, setup):
    tables, _ = setup
    jobs.run_audited_load(spark, tables, "J1", "src", fx.NOW, stop_after_load=True)
    assert all(r["processed_flag"] == "N" for r in state(spark, tables).values())
    jobs.run_audited_load(spark, tables, "J1", "src", fx.NOW)
    assert spark.table(tables.target("tgt_final")).count() == 6
    assert all(r["processed_flag"] == "Y" for r in state(spark, tables).values())


def test_new_source_items_are_registered_in_the_next_batch(spark, setup):
    tables, root = setup
    jobs.run_audited_load(spark, tables, "J1", "src", fx.NOW, batch_size=10)
    fx.sources(spark, ids=("D", "D")).write.mode("append").parquet(tables.sources)
    jobs.run_audited_load(spark, tables, "J1", "src", fx.NOW, batch_size=10)
    rows = state(spark, tables)
    assert rows["D"]["batch_no"] == 2 and rows["D"]["audit_id"] == 4
    assert spark.table(tables.target("tgt_final")).count() == 8


def test_purge_staging_outcomes(spark, setup):
    tables, _ = setup
    registry = spark.read.parquet(tables.registry)
    staging = tables.target("tgt_chg")
    fx.targets(spark, ids=("A", "B"), table="tgt_chg").write.insertInto(staging)

    def run(target, mode, table=staging):
        return staging_ops.purge_staging(spark, registry, target, table, mode).first().asDict()

    assert run("unknown", "DELETE")["status"] == "SKIPPED"
    assert run("tgt_final", "DELETE", tables.target("tgt_final"))["status"] == "FAILED"
    bad = run("tgt_chg", "drop")
    assert (bad["status"], bad["rows_removed"], bad["rows_after"]) == ("FAILED", 0, 2)
    ok = run("tgt_chg", "truncate")
    assert (ok["mode"], ok["status"], ok["rows_before"], ok["rows_removed"], ok["rows_after"]) == (
        "TRUNCATE", "SUCCESS", 2, 2, 0)
    assert spark.table(staging).columns == spark.table(tables.target("tgt_final")).columns


def test_retention_keeps_a_side_table_and_switches_after_writing(spark, setup):
    tables, root = setup
    sinks.append(fx.ledger(spark), tables.ledger)
    side = tables.ledger + "_purged"
    deleted = staging_ops.apply_retention(spark, tables.ledger, side, fx.NOW, days=30, root=root)
    assert deleted == 1
    assert spark.table(tables.ledger).count() == 8
    assert [tuple(r) for r in spark.table(side).select("job_name", "item_id", "audit_id", "batch_no").collect()] == [
        (fx.JOB, "G", 8, 3)
    ]


def test_ledger_append_counts_during_the_write(spark, setup):
    tables, _ = setup
    from auditload.sources import ledger_io

    rows = spark.createDataFrame([("J1", "X"), ("J1", "Y"), ("J1", None)], "job_name string, item_id string")
    appended, n = ledger_io.append_to_ledger(spark, rows, tables.ledger, fx.NOW)
    assert n == 3
    got = sorted((r["audit_id"], r["item_id"], r["processed_flag"], r["error_count"]) for r in spark.table(tables.ledger).collect())
    assert got == [(1, None, "N", 0), (2, "X", "N", 0), (3, "Y", "N", 0)]
    empty = spark.createDataFrame([], "job_name string, item_id string")
    assert ledger_io.append_to_ledger(spark, empty, tables.ledger, fx.NOW)[1] == 0
    assert reports.table_row_count(spark.table(tables.ledger)) == 3


def test_purged_items_are_not_registered_again_and_ids_are_not_reused(spark, setup):
    tables, root = setup
    jobs.run_audited_load(spark, tables, "J1", "src", fx.NOW)
    closed_long_ago = fx.NOW.replace(year=2030)
    side = tables.ledger + "_purged"
    staging_ops.apply_retention(spark, tables.ledger, side, closed_long_ago, days=1, root=root)
    assert spark.table(tables.ledger).count() == 0
    with_side = jobs.RunTables(tables.registry, tables.ledger, tables.sources, tables.batch_results,
                               tables.targets, purged=side)
    fx.sources(spark, ids=("E",)).write.mode("append").parquet(tables.sources)
    rows, written = jobs.register_new_items(spark, with_side, "J1", "src", fx.NOW)
    assert written == 1
    row = spark.table(tables.ledger).first()
    assert (row["item_id"], row["audit_id"]) == ("E", 4)
    assert row["batch_no"] > max(r["batch_no"] for r in spark.table(side).collect())


def test_count_mismatch_keeps_the_item_open_when_asked(spark, setup):
    tables, _ = setup

    def drop_one_row_of_a(df):
        return df.where(~((F.col("item_id") == "A") & (F.col("record_key") == 0)))

    jobs.run_audited_load(spark, tables, "J1", "src", fx.NOW, step=drop_one_row_of_a, fail_on_mismatch=True)
    rows = state(spark, tables)
    assert (rows["A"]["processed_flag"], rows["A"]["run_status"]) == ("N", "FAILED")
    assert (rows["A"]["source_count"], rows["A"]["target_count"]) == (3, 2)
    assert rows["B"]["processed_flag"] == "Y"


def test_only_bare_names_are_qualified():
    from auditload.sources.tables import qualified

    assert qualified("t", "db") == "db.t"
    assert qualified("cat.db.t", "db") == "cat.db.t"
    assert qualified("db2.t", "db") == "db2.t"
    assert qualified("t", None) == "t"


def test_partitioned_ledger_rewrites_only_touched_dates(spark, setup):
    tables, root = setup
    import datetime as dt

    db = tables.ledger.split(".")[0]
    old_day = fx.ledger(spark, [(1, "OLD", "Y", "SUCCESS", 0, 1, "2023-01-01 00:00:00")]).withColumn(
        "create_ts", F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz"))
    sinks.ledger_with_audit_date(old_day).write.partitionBy("audit_date").saveAsTable(f"{db}.pledger")
    old_files = set(spark.table(f"{db}.pledger").inputFiles())
    ptables = jobs.RunTables(tables.registry, f"{db}.pledger", tables.sources, tables.batch_results, tables.targets)
    jobs.run_audited_load(spark, ptables, "J1", "src", fx.NOW)
    rows = {r["item_id"]: r for r in spark.table(f"{db}.pledger").collect()}
    assert sorted(rows) == ["A", "B", "C", "OLD"]
    assert all(rows[i]["processed_flag"] == "Y" and rows[i]["audit_date"] == fx.NOW.date() for i in "ABC")
    assert old_files <= set(spark.table(f"{db}.pledger").inputFiles())


def test_chg_load_of_two_batches_replaces_once_and_of_no_rows_empties(spark, setup):
    tables, _ = setup
    staging = tables.target("tgt_chg")
    fx.targets(spark, ids=("OLD",), table="tgt_chg").write.insertInto(staging)
    results = jobs.run_audited_load(spark, tables, "J2", "src", fx.NOW, batch_size=2, purge_chg=False)
    assert results.count() == 2
    rows = spark.table(staging).collect()
    assert sorted(r["item_id"] for r in rows) == ["A", "A", "A", "B", "B", "C"]
    assert {r["processed_flag"] for r in rows} == {"N"}
    assert sorted({r["batch_no"] for r in rows}) == [1, 2]
    jobs.run_audited_load(spark, tables, "J2", "src", fx.NOW, purge_chg=False)
    assert spark.table(staging).count() == 0


def test_retention_on_a_partitioned_ledger_touches_only_expired_dates(spark, setup):
    tables, root = setup
    import datetime as dt

    db = tables.ledger.split(".")[0]
    rows = fx.ledger(spark).withColumn(
        "create_ts",
        F.when(F.col("audit_id") == 7, F.lit(dt.datetime(2023, 12, 1)))
        .when(F.col("audit_id").isin(8, 9), F.lit(dt.datetime(2023, 12, 2)))
        .otherwise(F.lit(dt.datetime(2024, 1, 30)))
        .cast("timestamp_ntz"),
    )
    sinks.ledger_with_audit_date(rows).write.partitionBy("audit_date").saveAsTable(f"{db}.pledger")
    recent_files = set(spark.table(f"{db}.pledger").where(F.col("audit_date") == dt.date(2024, 1, 30)).inputFiles())
    side = f"{db}.pledger_purged"
    old = fx.NOW.replace(year=2030)
    deleted = staging_ops.apply_retention(spark, f"{db}.pledger", side, old, days=30, root=root)
    assert deleted == 2
    left = sorted(r["audit_id"] for r in spark.table(f"{db}.pledger").collect())
    assert left == [1, 2, 3, 4, 5, 6, 9]
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {db}.pledger").collect())
    assert parts == ["audit_date=2023-12-02", "audit_date=2024-01-30"]
    assert recent_files <= set(spark.table(f"{db}.pledger").inputFiles())


def test_control_tables_declare_defaults_and_a_second_call_keeps_rows(spark):
    ns = f"ctl_{uuid.uuid4().hex[:10]}"
    root = f"{work_root(spark)}/tests/{ns}"
    first = {r["table_name"]: tuple(r) for r in sinks.create_control_tables(spark, ns, root).collect()}
    assert first == {"job_registry": ("job_registry", 8, 0), "audit_ledger": ("audit_ledger", 15, 0)}
    spark.sql(f"INSERT INTO {ns}.audit_ledger (audit_id, job_name, item_id) VALUES (1, 'J1', 'A')")
    spark.sql(f"INSERT INTO {ns}.job_registry (job_name, source_table, target_table) VALUES ('J1', 's', 't')")
    row = spark.table(f"{ns}.audit_ledger").first()
    assert (row["processed_flag"], row["error_count"]) == ("N", 0)
    assert row["create_ts"] is not None and row["update_ts"] is not None
    reg = spark.table(f"{ns}.job_registry").first()
    assert reg["active_flag"] == "Y" and reg["create_ts"] is not None
    again = {r["table_name"]: r["row_count"] for r in sinks.create_control_tables(spark, ns, root).collect()}
    assert again == {"job_registry": 1, "audit_ledger": 1}


def _two_target_tables(spark, setup, rows):
    """The fixture's tables under a new registry of (job, source, target, kind, active) rows, with rows landed in two sources."""
    tables, root = setup
    fx.registry(spark, rows).write.parquet(f"{root}/registry2")
    landed = fx.sources(spark, ids=("A", "A", "A"), table="s1").unionByName(fx.sources(spark, ids=("B", "B"), table="s2"))
    landed.write.parquet(f"{root}/sources2")
    return dataclasses.replace(tables, registry=f"{root}/registry2", sources=f"{root}/sources2")


def test_a_run_touches_only_items_and_targets_of_its_source(spark, setup):
    rows = [("J", "s1", "tgt_final", "FINAL", "Y"), ("J", "s2", "tgt_chg", "FINAL", "Y")]
    tables = _two_target_tables(spark, setup, rows)
    for source in ("s1", "s2"):
        jobs.register_new_items(spark, tables, "J", source, fx.NOW, 10)
    jobs.run_audited_load(spark, tables, "J", "s1", fx.NOW)
    after = state(spark, tables)
    assert (after["A"]["processed_flag"], after["B"]["processed_flag"], after["B"]["run_status"]) == ("Y", "N", None)
    assert spark.table(tables.target("tgt_chg")).count() == 0
    jobs.run_audited_load(spark, tables, "J", "s2", fx.NOW)
    after = state(spark, tables)
    assert (after["B"]["processed_flag"], after["B"]["source_count"], after["B"]["target_count"]) == ("Y", 2, 2)
    assert {r["item_id"] for r in spark.table(tables.target("tgt_final")).collect()} == {"A"}
    assert {r["item_id"] for r in spark.table(tables.target("tgt_chg")).collect()} == {"B"}


def test_every_permanent_target_is_counted(spark, setup):
    rows = [("J", "s1", "tgt_chg", "FINAL", "Y"), ("J", "s1", "tgt_final", "FINAL", "Y")]
    tables = _two_target_tables(spark, setup, rows)
    held = spark.createDataFrame([("tgt_final", "A", 0, None, 1, 1.0, 1, None)], TARGET_SCHEMA)  # one of A's three rows
    held.write.insertInto(tables.target("tgt_final"))
    jobs.run_audited_load(spark, tables, "J", "s1", fx.NOW, fail_on_mismatch=True)
    row = state(spark, tables)["A"]
    assert (row["processed_flag"], row["run_status"], row["source_count"], row["target_count"]) == ("N", "FAILED", 3, 1)


@pytest.mark.parametrize("order", [("s1", "s2"), ("s2", "s1")])
@pytest.mark.parametrize("kinds", [("FINAL", "FINAL"), ("FINAL", "CHG"), ("CHG", "CHG")])
def test_an_item_in_two_sources_closes_once_both_are_loaded(spark, setup, order, kinds):
    """Each source's rows of A reach its target exactly once, whichever source runs first."""
    rows = [("J", "s1", "tgt_final", kinds[0], "Y"), ("J", "s2", "tgt_chg", kinds[1], "Y")]
    tables = _two_target_tables(spark, setup, rows)
    fx.sources(spark, ids=("A", "A"), table="s2").write.mode("append").parquet(tables.sources)
    consumed = []

    def run(source):
        jobs.run_audited_load(spark, tables, "J", source, fx.NOW, consumer=lambda df: consumed.extend(
            (r["target_table"], r["item_id"]) for r in df.collect()))

    run(order[0])
    assert state(spark, tables)["A"]["processed_flag"] == "N" and state(spark, tables)["A"]["run_status"] is None
    run(order[0])  # nothing is loaded twice while the item waits
    run(order[1])
    after = state(spark, tables)
    assert {(i, r["processed_flag"], r["run_status"]) for i, r in after.items()} == {("A", "Y", "SUCCESS"), ("B", "Y", "SUCCESS")}
    if kinds == ("FINAL", "FINAL"):
        assert (after["A"]["source_count"], after["A"]["target_count"]) == (5, 5)
    held = [(r["target_table"], r["item_id"]) for t in ("tgt_final", "tgt_chg") for r in spark.table(tables.target(t)).collect()]
    assert sorted(held + consumed) == [("tgt_chg", "A")] * 2 + [("tgt_chg", "B")] * 2 + [("tgt_final", "A")] * 3
    assert spark.table(tables.source_loads).count() == 0
