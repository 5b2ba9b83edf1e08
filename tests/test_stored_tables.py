"""Work on stored tables that leaves unchanged parts alone: comparison, compaction, new files, large partitions."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from auditload import schema as S
from auditload.operators import discovery, quality
from auditload.session import work_root
from auditload.sources import arrivals, sinks


@pytest.fixture()
def folder(spark):
    return f"{work_root(spark)}/tests/{uuid.uuid4().hex}"


def test_stored_changes_equal_a_full_comparison(spark):
    """Rows 1 to 400 in ranges of 50 keys; changes lie in three ranges, one of them new."""
    rows = {i: (i, f"I{i}", "N", None, i % 3, 1, None) for i in range(1, 401)}
    changed = rows | {7: (7, "I7", "Y", "SUCCESS", 0, 1, None), 120: (120, "other", "N", None, 0, 1, None), 900: (900, "new", "N", None, None, None, None)}
    del changed[121]
    before, after = fx.ledger(spark, rows.values()), fx.ledger(spark, changed.values())
    got = {r.audit_id: tuple(r)[1:] for r in quality.stored_ledger_changes(before, after, keys=50).collect()}
    assert got == {7: ("update", "Y", "SUCCESS", 0), 120: ("update", "N", None, 0), 121: ("delete", None, None, None), 900: ("insert", "N", None, None)}
    columns = [c for c in S.LEDGER_COLUMNS if c != "audit_id"]
    assert sorted(r.range for r in quality.changed_ranges(before, after, "audit_id", columns, 50).collect()) == [0, 2, 18]
    assert quality.stored_ledger_changes(before, before.limit(0)).where("change = 'delete'").count() == 400
    assert quality.stored_ledger_changes(before, before).isEmpty()


def test_new_files_give_the_same_items_as_the_whole_source(spark, folder):
    """Files arrive one after another; one lands in a folder of its own, and one repeats known items."""
    source, seen, ledger = f"{folder}/landed", f"seen_{uuid.uuid4().hex[:10]}", fx.ledger(spark, [], fx.JOB)
    for arrival, ids in enumerate([("A", "B", None), ("B", "C"), ("A",), ("D", "D")]):
        fx.sources(spark, ids).coalesce(1).write.mode("append").parquet(source)
        files = arrivals.new_files(spark, source, seen)
        assert files.count() == 1
        got = arrivals.newly_unregistered_items(spark, source, files, ledger, "src", fx.JOB).collect()
        everything = discovery.unregistered_items(spark.read.parquet(source), ledger, "src", fx.JOB)
        assert sorted(got) == sorted(everything.collect())
        ledger = ledger.unionByName(fx.ledger(spark, [(10 * arrival + n, r.item_id, "N", None, 0, 1, None) for n, r in enumerate(got)], fx.JOB))
        arrivals.remember_files(spark, files, seen)
    none = arrivals.new_files(spark, source, seen)
    assert none.isEmpty() and arrivals.newly_unregistered_items(spark, source, none, ledger, "src", fx.JOB).isEmpty()


def test_compaction_rewrites_only_partitions_with_many_small_files(spark, folder):
    name = f"compact_{uuid.uuid4().hex[:10]}"
    rows = spark.range(4000).select("id", F.when(F.col("id") < 3000, "many").when(F.col("id") < 3900, "one").alias("part"))
    rows.where("part = 'one'").coalesce(1).write.partitionBy("part").saveAsTable(name)
    rows.where("part = 'many' OR part IS NULL").repartition(6).write.mode("append").insertInto(name)
    untouched = set(spark.table(name).where("part = 'one'").inputFiles())
    before = sorted(tuple(r) for r in spark.table(name).where("part IS NOT NULL").collect())
    outcome = sinks.compact(spark, name, folder)
    assert (outcome["partitions"], outcome["files_before"], outcome["files_after"], outcome["rows"]) == (2, 12, 2, 3100)
    assert untouched < set(spark.table(name).inputFiles()) and len(spark.table(name).inputFiles()) == 3
    assert sorted(tuple(r) for r in spark.table(name).where("part IS NOT NULL").collect()) == before
    assert spark.table(name).where("part IS NULL").count() == 100
    assert sinks.compact(spark, name, folder)["partitions"] == 0


def test_a_large_date_is_written_by_several_tasks(spark, folder):
    """Nine of ten rows have one date; its files are as many as its size needs."""
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(key)
    rows = spark.range(200_000).select(F.xxhash64("id").alias("v"), F.when(F.col("id") % 10 > 0, "2024-01-01").otherwise("2024-01-02").alias("day"))
    try:
        spark.conf.set(key, "200k")
        sinks.write_partitioned(rows, f"{folder}/days", "day")
    finally:
        spark.conf.set(key, previous)
    files = spark.read.parquet(f"{folder}/days").select("day", "_metadata.file_path").distinct().groupBy("day").count()
    counts = {str(r["day"]): r["count"] for r in files.collect()}
    assert counts["2024-01-01"] >= 4 > counts["2024-01-02"]
    assert spark.read.parquet(f"{folder}/days").count() == 200_000
