"""Streaming jobs: restarts add nothing twice, windows close behind the watermark."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

import fixtures as fx
from auditload import schema as S
from auditload.operators import numbering
from auditload.session import work_root
from auditload.streaming.sinks import stream_table_file
from auditload.streaming import jobs, sinks

SOURCE_SCHEMA = "item_id string, source_table string, load_ts timestamp_ntz, event_ts timestamp_ntz"


def folder(spark) -> str:
    return f"{work_root(spark)}/tests/stream-{uuid.uuid4().hex}"


def test_registration_stream_restarts_without_repeats(spark):
    root = folder(spark)
    db = f"s_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/db'")
    fx.ledger(spark).write.saveAsTable(f"{db}.ledger")
    incoming = f"{root}/incoming"
    schema = spark.createDataFrame([], SOURCE_SCHEMA).schema
    rows = [("A", "src", fx.NOW, fx.NOW), ("H", "src", fx.NOW, fx.NOW), ("H", "src", fx.NOW, fx.NOW),
            (None, "src", fx.NOW, fx.NOW), ("K", "other", fx.NOW, fx.NOW)]
    spark.createDataFrame(rows, schema).write.parquet(f"{incoming}/part1")

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{incoming}/*")
        q = jobs.register_new_items(stream, f"{db}.ledger", fx.JOB, "src", fx.NOW, f"{root}/checkpoint")
        q.awaitTermination()
        spark.catalog.refreshTable(f"{db}.ledger")

    run()
    new = spark.table(f"{db}.ledger").where(F.col("audit_id") > 9)
    assert [(r["audit_id"], r["item_id"]) for r in new.collect()] == [(10, "H")]
    spark.createDataFrame([("H", "src", fx.NOW, fx.NOW), ("M", "src", fx.NOW, fx.NOW)], schema).write.parquet(
        f"{incoming}/part2")
    run()
    run()
    new = spark.table(f"{db}.ledger").where(F.col("audit_id") > 9).orderBy("audit_id")
    assert [(r["audit_id"], r["item_id"]) for r in new.collect()] == [(10, "H"), (11, "M")]
    assert numbering.max_audit_id(spark.table(f"{db}.ledger")) == 11


def test_item_counts_accumulate_across_micro_batches(spark):
    root = folder(spark)
    schema = spark.createDataFrame([], SOURCE_SCHEMA).schema
    for i, ids in enumerate([("A", "A", None), ("A", "B", None)]):
        spark.createDataFrame([(x, "src", fx.NOW, fx.NOW) for x in ids], schema).write.parquet(f"{root}/in/p{i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/*")
    jobs.item_row_counts(stream, f"{root}/counts", f"{root}/ck").awaitTermination()
    got = {r["item_id"]: r["rows"] for r in sinks.read_upserted(spark, f"{root}/counts").collect()}
    assert got == {"A": 3, "B": 1, None: 2}


def test_hourly_arrivals_count_every_row_late_ones_included(spark):
    """Files arrive one by one; the last brings a row of an hour that closed long before, and one without an event time."""
    root = folder(spark)
    schema = spark.createDataFrame([], SOURCE_SCHEMA).schema
    at = [fx.NOW.replace(hour=h) for h in range(24)]
    files = [
        [("A", "src", at[0], at[0]), ("B", "src", at[1], at[0])],
        [("C", "src", at[9], at[9])],
        [("D", "src", at[10], at[0]), ("E", "src", at[10], None)],
    ]
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/in/p{n}")
        stream = spark.readStream.schema(schema).parquet(f"{root}/in/*")
        jobs.hourly_arrivals(stream, f"{root}/hours", f"{root}/ck", lateness="2 hours").awaitTermination()
    out = {r["hour_start"]: (r["rows"], r["late_rows"], r["closed"]) for r in jobs.arrival_hours(spark, f"{root}/hours", "2 hours").collect()}
    assert out == {at[0]: (3, 1, True), at[9]: (1, 0, False), None: (1, 0, False)}


def test_ledger_state_keeps_deletes_as_tombstones(spark):
    root = folder(spark)
    feed = spark.createDataFrame(
        [
            (1, "J", "A", "N", None, 0, 1, fx.NOW, "insert", 1, fx.NOW),
            (1, "J", "A", "N", None, 0, 1, fx.NOW, "update_preimage", 2, fx.NOW),
            (1, "J", "A", "Y", "SUCCESS", 0, 1, fx.NOW, "update_postimage", 2, fx.NOW),
            (2, "J", "B", "N", None, 0, 1, fx.NOW, "insert", 1, fx.NOW),
            (2, "J", "B", "N", None, 0, 1, fx.NOW, "delete", 3, fx.NOW),
        ],
        "audit_id bigint, job_name string, item_id string, processed_flag string, run_status string,"
        " error_count bigint, batch_no int, update_ts timestamp_ntz, change_type string, commit_version bigint,"
        " commit_ts timestamp_ntz",
    )
    feed.write.parquet(f"{root}/feed")
    stream = spark.readStream.schema(feed.schema).parquet(f"{root}/feed")
    jobs.ledger_current_state(stream, f"{root}/state", f"{root}/ck").awaitTermination()
    rows = jobs.current_state_rows(spark, f"{root}/state").collect()
    assert [(r["audit_id"], r["processed_flag"], r["commit_version"]) for r in rows] == [(1, "Y", 2)]
    assert S.LEDGER_COLUMNS[0] == "audit_id"


def test_upsert_replaces_only_touched_buckets(spark):
    root = folder(spark)
    first = spark.createDataFrame([(f"K{i}", i) for i in range(40)], "k string, v long")
    sinks.keyed_upsert(first, f"{root}/t", ["k"], buckets=8)
    sinks.keyed_upsert(spark.createDataFrame([("K1", 100), ("NEW", 1)], "k string, v long"), f"{root}/t", ["k"], buckets=8)
    got = {r["k"]: r["v"] for r in sinks.read_upserted(spark, f"{root}/t").collect()}
    assert len(got) == 41 and got["K1"] == 100 and got["K2"] == 2 and got["NEW"] == 1


def test_a_folder_named_by_uri_is_read_whole(spark, tmp_path):
    spark.range(300).repartition(3).write.parquet(f"{tmp_path}/rows.parquet")
    stream = stream_table_file(spark, f"file://{tmp_path}/rows.parquet")
    query = stream.writeStream.format("memory").queryName("rows_by_uri").trigger(availableNow=True).start()
    query.awaitTermination(60)
    assert spark.table("rows_by_uri").count() == 300
