"""Appending rows to the ledger after conforming them to its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import ts_lit
from auditload.operators import numbering
from auditload.session import materialize
from auditload.sources import sinks


def conform_to_ledger(rows: DataFrame, now) -> DataFrame:
    """Ledger-shaped rows: present columns keep their values (an explicit NULL stays NULL),
    absent ones take the defaults -- flag 'N', error_count 0, both timestamps now -- or NULL."""
    defaults = {
        "processed_flag": F.lit(S.FLAG_PENDING),
        "error_count": F.lit(0),
        "create_ts": ts_lit(now),
        "update_ts": ts_lit(now),
    }
    present = set(rows.columns)
    return rows.select(
        *[
            (F.col(f.name) if f.name in present else defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
            for f in S.LEDGER_SCHEMA.fields
        ]
    )


def append_to_ledger(spark: SparkSession, rows: DataFrame, ledger_table: str, now) -> tuple[DataFrame, int]:
    """Conform rows, give them audit ids above the ledger's largest, append them; return rows and count.

    Ids are dense in (job_name, item_id) order.  Nothing is written for no rows.
    """
    ledger = spark.table(ledger_table)
    if rows.isEmpty():
        return conform_to_ledger(rows, now), 0
    if "audit_id" not in rows.columns:
        rows = numbering.assign_audit_ids(rows, numbering.max_audit_id(ledger), ["job_name", "item_id"])
    conformed = materialize(conform_to_ledger(rows, now))
    return conformed, sinks.append(conformed, ledger_table)
