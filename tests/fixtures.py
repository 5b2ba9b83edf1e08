"""Small hand-built tables with the boundary cases of each rule.

The ledger belongs to one job; ``NOW`` is the clock of every test.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from auditload import schema as S

NOW = dt.datetime(2024, 1, 31, 12, 0, 0)
JOB = "J1"


def scale_folder(name: str) -> str:
    """One folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


# audit_id, item_id, flag, status, error_count, batch_no, update_ts
EDGE_LEDGER = [
    (1, "A", "N", None, 0, 1, "2023-01-01 00:00:00"),
    (2, "B", "N", "RUNNING", None, 1, "2024-01-31 11:00:00"),
    (3, "C", "N", "FAILED", 0, 2, "2024-01-31 11:00:00"),
    (4, "D", "N", "FAILED", 2, 2, "2024-01-31 11:00:00"),
    (5, "E", "N", None, 0, None, "2024-01-31 11:00:00"),
    (6, "A", "N", None, 0, 1, "2024-01-31 11:00:00"),
    (7, "F", "Y", "SUCCESS", 0, 3, "2024-01-01 12:00:00"),
    (8, "G", "Y", "SUCCESS", 0, 3, "2024-01-01 11:59:59"),
    (9, "I", "Y", "SUCCESS", 0, 3, None),
]


def ledger_rows(rows, job: str | None = JOB) -> list[tuple]:
    out = []
    for audit_id, item, flag, status, errors, batch, updated in rows:
        out.append(
            (audit_id, job, item, flag, status, None, None, None, None, errors, None, batch, None, None, ts(updated))
        )
    return out


def ledger(spark: SparkSession, rows=EDGE_LEDGER, job: str | None = JOB) -> DataFrame:
    return spark.createDataFrame(ledger_rows(rows, job), S.LEDGER_SCHEMA)


SOURCE_SCHEMA = "item_id string, source_table string, record_key bigint, change_op string, quantity bigint, amount double"
TARGET_SCHEMA = (
    "target_table string, item_id string, record_key bigint, change_op string, quantity bigint, amount double,"
    " batch_no int, processed_flag string"
)


def sources(spark: SparkSession, ids=("A", "A", "B", "F", "H", None), table: str = "src") -> DataFrame:
    return spark.createDataFrame(
        [(i, table, n, None, 1, 1.0) for n, i in enumerate(ids)], SOURCE_SCHEMA
    )


def targets(spark: SparkSession, ids=("A", "A", "C", "F", "Z"), table: str = "tgt") -> DataFrame:
    return spark.createDataFrame(
        [(table, i, n, None, 1, 1.0, 1, None) for n, i in enumerate(ids)], TARGET_SCHEMA
    )


def registry(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Registry rows of (job, source, target, kind, active)."""
    return spark.createDataFrame(
        [(j, s, t, k, None, NOW, NOW, a) for j, s, t, k, a in rows], S.REGISTRY_SCHEMA
    )
