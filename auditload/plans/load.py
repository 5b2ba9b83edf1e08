"""Loading the pending batches of a job into its targets.

A FINAL target accumulates rows: items the target already holds are skipped
with an anti join, so a retried load adds no duplicates.  A CHG target is a
staging table replaced once per run with the rows of every batch together.

Rows go from the source to the target in one write of all batches.  If that
fails, nothing of it is kept and the range of batches is halved until the
failing ones stand alone, so one bad batch among n costs about 2 log2(n)
writes and the others load.  In a FINAL target partitioned by ``batch_no`` a
write exchanges its batches' partitions, which makes a stopped one repeatable.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import equals, ts_lit
from auditload.operators.discovery import batched_pending_items
from auditload.operators.joins import join_to_items
from auditload.session import materialize
from auditload.sources import sinks

LoadStep = Callable[[DataFrame], DataFrame]


def loadable_items(ledger: DataFrame, job: str) -> DataFrame:
    """Pending items of a job ready to load (unstarted or RUNNING, with a batch), each at its lowest batch."""
    return batched_pending_items(ledger, job, loadable_only=True)


def final_items(ledger: DataFrame, target: DataFrame, job: str, target_table: str) -> DataFrame:
    """A job's loadable items that a FINAL target holds no row of yet, computed before the target changes."""
    held = target.where(equals("target_table", target_table)).select("item_id").distinct()
    return materialize(loadable_items(ledger, job).join(held, "item_id", "left_anti"))


def load_rows(sources: DataFrame, items: DataFrame, source_table: str, target_table: str, route: str) -> DataFrame:
    """The rows that a target receives: every source row of the given items, repeats included, tagged with its batch.

    Rows for a CHG staging target start as unprocessed.
    """
    flag = [F.lit(S.FLAG_PENDING).alias("processed_flag")] if route == S.KIND_CHG else []
    return join_to_items(sources.where(equals("source_table", source_table)), items).select(
        F.lit(target_table).alias("target_table"), *S.TARGET_COLUMNS[1:], *flag
    )


@dataclass
class LoadOutcome:
    """Rows written, one result row per batch, and the batches that failed."""

    loaded: DataFrame
    results: DataFrame
    failed_batches: list[int] = field(default_factory=list)


def batch_results(items: DataFrame, loaded: DataFrame, failed: dict[int, str], run_id: str, job: str,
                  now) -> DataFrame:
    """One result row per batch of the run: items, success and a message with the rows written."""
    spark = items.sparkSession
    per_batch_items = items.groupBy("batch_no").agg(F.count(F.lit(1)).alias("item_count"))
    per_batch_rows = loaded.groupBy("batch_no").agg(F.count(F.lit(1)).alias("_rows"))
    failures = spark.createDataFrame(list(failed.items()), "batch_no int, _message string")
    is_failed = F.col("_message").isNotNull()
    return (
        per_batch_items.join(per_batch_rows, "batch_no", "left")
        .join(failures, "batch_no", "left")
        .select(
            F.lit(run_id).alias("run_id"),
            F.lit(job).alias("job_name"),
            F.col("batch_no").cast("int"),
            F.col("item_count").cast("bigint"),
            (~is_failed).alias("success"),
            F.when(is_failed, F.concat(F.lit("FAILED: "), F.col("_message")))
            .otherwise(
                F.concat(F.lit("SUCCESS: "), F.coalesce(F.col("_rows"), F.lit(0)).cast("string"), F.lit(" rows"))
            )
            .alias("result"),
            ts_lit(now).alias("finished_at"),
        )
    )


def load_by_halves(write: Callable[[int, int], None], lowest: int, highest: int) -> dict[int, str]:
    """Write the batches from lowest to highest, halving a range whose write fails.

    ``write`` must leave nothing behind when it fails.  Returns the message of
    every batch that fails on its own.
    """
    try:
        write(lowest, highest)
        return {}
    except Exception as exc:
        if lowest == highest:
            return {lowest: (str(exc) or type(exc).__name__)[: S.LEDGER_LENGTHS["error_message"] - len("FAILED: ")]}
    middle = (lowest + highest) // 2
    return load_by_halves(write, lowest, middle) | load_by_halves(write, middle + 1, highest)


def batch_range(items: DataFrame) -> tuple[int, int] | None:
    """The lowest and highest batch number of some items; None without items."""
    found = items.agg(F.min("batch_no"), F.max("batch_no")).first()
    return None if found[0] is None else (found[0], found[1])


def load_batches(sources: DataFrame, to_load: DataFrame, items: DataFrame, source_table: str, target_table: str, physical: str,
                 route: str, run_id: str, job: str, now, step: LoadStep | None = None) -> LoadOutcome:
    """Apply the load step to the source rows of ``to_load`` and write them to the target by its route.

    ``items`` are all items of the run's batches, those included that the
    target already holds; every batch of them gets a result row.  FINAL adds
    rows; CHG replaces the staging table ``physical`` once for the whole run.
    """
    spark = sources.sparkSession
    step = step or (lambda df: df)
    rows = load_rows(sources, to_load, source_table, target_table, route)
    batches = batch_range(to_load)
    by_batch = "batch_no" in sinks.partition_columns(spark, physical)
    if route == S.KIND_CHG:
        sinks.empty_table(spark, physical)

    def write(lowest: int, highest: int) -> None:
        wanted = F.col("batch_no").between(lowest, highest)
        loaded = step(rows.where(wanted))
        if by_batch and route != S.KIND_CHG:
            sinks.replace_batches(loaded, physical, to_load.where(wanted))
        else:
            sinks.append(loaded, physical)

    failed = load_by_halves(write, *batches) if batches else {}
    written = spark.table(physical).where(equals("target_table", target_table)).join(to_load.select("item_id"), "item_id", "left_semi")
    return LoadOutcome(written, batch_results(items, written, failed, run_id, job, now), sorted(failed))
