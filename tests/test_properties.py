"""Laws that must hold for any input: dense unique numbering, idempotent transitions,
retention that loses nothing, and weight-bounded batches equal to the sequential greedy."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import fixtures as fx
from auditload import schema as S
from auditload.operators import numbering, transitions

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

item_ids = st.text(alphabet="AB c'é", min_size=0, max_size=4)
flags = st.sampled_from(["N", "Y", None, "y"])
statuses = st.sampled_from([None, "RUNNING", "FAILED", "SUCCESS", "failed"])
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2023, 11, 1), max_value=dt.datetime(2024, 2, 1)))


@st.composite
def ledgers(draw):
    n = draw(st.integers(min_value=0, max_value=25))
    rows = []
    for i in range(n):
        rows.append(
            (i + 1, draw(st.sampled_from(["J1", "J2", None])), draw(item_ids), draw(flags), draw(statuses),
             None, None, None, None, draw(st.one_of(st.none(), st.integers(0, 3))), None,
             draw(st.one_of(st.none(), st.integers(1, 4))), None, None, draw(times))
        )
    return rows


@SETTINGS
@given(ids=st.lists(item_ids, min_size=0, max_size=40, unique=True), parts=st.integers(1, 9), start=st.integers(0, 50))
def test_dense_numbering_is_unique_and_in_key_order(spark, ids, parts, start):
    df = spark.createDataFrame([(i,) for i in ids], "item_id string")
    got = sorted((r["n"], r["item_id"]) for r in numbering.dense_number(df, ["item_id"], "n", start, parts).collect())
    assert [n for n, _ in got] == list(range(start, start + len(ids)))
    assert [i for _, i in got] == sorted(ids, key=lambda s: s.encode())


@SETTINGS
@given(rows=ledgers())
def test_finalizing_twice_changes_nothing_more(spark, rows):
    led = spark.createDataFrame(rows, S.LEDGER_SCHEMA)
    once = transitions.finalize(led, fx.NOW)
    twice = transitions.finalize(once, dt.datetime(2030, 1, 1))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@SETTINGS
@given(rows=ledgers(), days=st.integers(0, 60))
def test_retention_keeps_and_purges_every_row_exactly_once(spark, rows, days):
    led = spark.createDataFrame(rows, S.LEDGER_SCHEMA)
    kept, purged = transitions.retention_split(led, fx.NOW, days)
    kept_ids = {r["audit_id"] for r in kept.collect()}
    purged_ids = {r["audit_id"] for r in purged.collect()}
    assert kept_ids | purged_ids == {r[0] for r in rows} and not kept_ids & purged_ids
    cutoff = fx.NOW - dt.timedelta(days=days)
    assert purged_ids == {r[0] for r in rows if r[3] == "Y" and r[14] is not None and r[14] < cutoff}


@SETTINGS
@given(
    weights=st.lists(st.sampled_from([0, 0, 1, 2, 5, 9, 30]), min_size=0, max_size=60),
    limit=st.integers(1, 20),
    parts=st.integers(1, 7),
)
def test_weighted_batches_equal_the_sequential_greedy(spark, weights, limit, parts):
    items = [(f"I{i:03d}", w) for i, w in enumerate(weights)]
    expected, batch, current = {}, 0, None
    for item, w in items:
        if current is None or current + w > limit:
            batch, current = batch + 1, w
        else:
            current += w
        expected[item] = batch
    df = spark.createDataFrame(items, "item_id string, weight long")
    got = {r["item_id"]: r["batch_no"] for r in numbering.weighted_batches(df, limit, 1, parts).collect()}
    assert got == expected
