"""Column expressions shared by the operators.

Every rule here is a built-in Spark expression, so it stays inside whole-stage
code generation.  Comparisons follow SQL: a NULL never equals a value, and a
predicate that is NULL is treated as false wherever rows are selected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditload import schema as S


def ts_lit(value) -> Column:
    """A timestamp literal without time zone, from a datetime or an ISO string."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def holds(pred: Column) -> Column:
    """True only where the predicate is true; NULL becomes false."""
    return F.coalesce(pred, F.lit(False))


def equals(name: str, value) -> Column:
    """Exact comparison with a value; a NULL column value never matches.

    Written as ``col IS NOT NULL AND col = value``, which is never NULL and,
    unlike a coalesce, is pushed down into Parquet scans.
    """
    return F.col(name).isNotNull() & (F.col(name) == F.lit(value))


def present_and(name: str, pred: Column) -> Column:
    """``name IS NOT NULL AND pred``: a comparison of a column with a literal that is never NULL
    and still reaches the Parquet scan as a pushed filter."""
    return F.col(name).isNotNull() & pred


def matches_optional(name: str, value) -> Column:
    """Exact comparison when a value is given, no restriction when it is None."""
    return F.lit(True) if value is None else equals(name, value)


def is_pending() -> Column:
    """Ledger rows that are open: processed_flag exactly 'N'."""
    return equals("processed_flag", S.FLAG_PENDING)


def is_closed() -> Column:
    """Ledger rows that are closed: processed_flag exactly 'Y'."""
    return equals("processed_flag", S.FLAG_DONE)


def is_active() -> Column:
    """Registry rows that are active: active_flag exactly 'Y'."""
    return equals("active_flag", S.ACTIVE_YES)


def is_chg_kind() -> Column:
    """Registry rows whose target is a CHG staging table; every other kind loads as FINAL."""
    return equals("target_kind", S.KIND_CHG)


def whole_seconds(start: str, end: str) -> Column:
    """Whole seconds from start to end, the fraction dropped toward zero."""
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours from start to end, the fraction dropped toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def duration_seconds() -> Column:
    """Item duration in whole seconds; NULL unless both times are present."""
    return whole_seconds("job_start_time", "job_end_time")


def finalized_status() -> Column:
    """Status of a row being closed: errors first, then an existing FAILED, else SUCCESS."""
    return (
        F.when(holds(F.col("error_count") > 0), F.lit(S.STATUS_WITH_ERRORS))
        .when(equals("run_status", S.STATUS_FAILED), F.lit(S.STATUS_FAILED))
        .otherwise(F.lit(S.STATUS_SUCCESS))
    )


def status_label() -> Column:
    """Readable label of a (flag, status) pair for the live status view."""
    return (
        F.when(is_pending(), F.lit("In Progress"))
        .when(is_closed() & equals("run_status", S.STATUS_SUCCESS), F.lit("Completed"))
        .when(is_closed() & equals("run_status", S.STATUS_FAILED), F.lit("Failed"))
        .otherwise(F.lit("Unknown"))
    )


def count_where(pred: Column) -> Column:
    """Number of rows where the predicate is true."""
    return F.count_if(holds(pred))


def sum_where(pred: Column) -> Column:
    """SUM of 1/0 over a predicate: like count_where, but NULL over no rows."""
    return F.sum(F.when(holds(pred), F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def set_where(hit: Column, values: dict) -> dict:
    """withColumns mapping that changes columns only on hit rows.

    All new values are computed from the old row, because withColumns
    evaluates every expression against the same input.
    """
    return {name: F.when(hit, value).otherwise(F.col(name)) for name, value in values.items()}
