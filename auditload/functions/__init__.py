"""Column rules of the ledger and registry, as built-in Spark expressions."""

from auditload.functions.columns import (
    count_where,
    duration_seconds,
    equals,
    finalized_status,
    holds,
    is_active,
    is_chg_kind,
    is_closed,
    is_pending,
    matches_optional,
    present_and,
    set_where,
    status_label,
    sum_where,
    ts_lit,
    whole_hours,
    whole_seconds,
)

__all__ = [
    "count_where",
    "duration_seconds",
    "equals",
    "finalized_status",
    "holds",
    "is_active",
    "is_chg_kind",
    "is_closed",
    "is_pending",
    "matches_optional",
    "present_and",
    "set_where",
    "status_label",
    "sum_where",
    "ts_lit",
    "whole_hours",
    "whole_seconds",
]
