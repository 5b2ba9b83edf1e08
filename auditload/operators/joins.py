"""Joining raw source rows to one-row-per-item sides.

Source rows are the largest table and one item may hold a large share of
them.  When the item side is small -- proven by measuring its bytes, not
assumed -- it is broadcast, so the source rows are joined where they are read
and never shuffled, and a hot item costs nothing extra.  Above the bound the
join is a sort-merge join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest item side broadcast to every executor, in bytes of its ids and a fixed width for each row's other columns.
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 32


def join_to_items(rows: DataFrame, items: DataFrame, on: str | list[str] = "item_id", max_broadcast_bytes: int = BROADCAST_BYTES,
                  row_bytes: Column | int = ROW_BYTES) -> DataFrame:
    """Inner join of raw rows to a side with one row per key, broadcasting that side when it is small.

    ``row_bytes`` is the width of an item row's other columns.
    """
    width = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    for name in [on] if isinstance(on, str) else on:
        width = width + F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
    size = items.agg(F.sum(width)).first()[0] or 0
    return rows.join(F.broadcast(items) if size <= max_broadcast_bytes else items, on)
