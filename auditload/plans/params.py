"""Default run parameters derived from the tables themselves.

Most operators take a job, a source, a target or a clock.  When a caller runs
the catalogue of queries over a folder of tables without naming them, these
rules pick them from the data, the same way every time:

* the clock ``now`` is the latest ``update_ts`` in the ledger, so look-back
  windows are measured from the ledger's last activity;
* the FINAL job is the active job with a non-CHG target that has the most
  ledger rows (ties by name); its source and target are those of one of its
  active registry rows of that route, the first by source and target name;
* the CHG job is chosen alike among jobs with an active target of kind CHG;
* the multi-target job is the busiest job with at least two distinct active targets.

Each rule is also written as SQL (``*_SQL`` fragments, usable as CTEs), so
that SQL cross-checks over the same tables can bind the same parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditload.functions import is_active, is_chg_kind


@dataclass(frozen=True)
class JobChoice:
    job: str
    source: str
    target: str


def _first_row() -> Column:
    """Source and target of a job's first registry row; both belong to one registration."""
    return F.min(F.struct("source_table", "target_table")).alias("row")


def _busiest(candidates: DataFrame, ledger: DataFrame) -> JobChoice:
    counts = ledger.groupBy("job_name").agg(F.count(F.lit(1)).alias("n"))
    row = candidates.select("job_name", "row.*").join(counts, "job_name").orderBy(F.desc("n"), F.asc("job_name")).first()
    if row is None:
        raise ValueError("no active registry job has ledger rows")
    return JobChoice(row["job_name"], row["source_table"], row["target_table"])


def final_job(registry: DataFrame, ledger: DataFrame) -> JobChoice:
    """The busiest active job with a target that loads by appending."""
    cand = (
        registry.where(is_active() & ~is_chg_kind())
        .groupBy("job_name")
        .agg(_first_row())
    )
    return _busiest(cand, ledger)


def chg_job(registry: DataFrame, ledger: DataFrame) -> JobChoice:
    """The busiest active job with a CHG staging target."""
    cand = (
        registry.where(is_active() & is_chg_kind())
        .groupBy("job_name")
        .agg(_first_row())
    )
    return _busiest(cand, ledger)


def multi_target_job(registry: DataFrame, ledger: DataFrame) -> JobChoice:
    """The busiest active job that loads into two or more distinct targets."""
    cand = (
        registry.where(is_active())
        .groupBy("job_name")
        .agg(_first_row(), F.count_distinct("target_table").alias("targets"))
        .where(F.col("targets") >= 2)
        .drop("targets")
    )
    return _busiest(cand, ledger)


def staged_job(registry: DataFrame, ledger: DataFrame) -> JobChoice:
    """The busiest active job with a CHG staging target and another one: the source is the staging table."""
    cand = (
        registry.where(is_active())
        .groupBy("job_name")
        .agg(
            F.min(F.when(is_chg_kind(), F.col("target_table"))).alias("source_table"),
            F.min(F.when(~is_chg_kind(), F.col("target_table"))).alias("target_table"),
        )
        .where("source_table <> target_table")
        .select("job_name", F.struct("source_table", "target_table").alias("row"))
    )
    return _busiest(cand, ledger)


def ledger_clock(ledger: DataFrame):
    """The latest update time in the ledger, as a naive UTC datetime."""
    return ledger.agg(F.max("update_ts").alias("now")).first()["now"]


# SQL forms of the rules above, as CTE bodies over tables named like the files.
CLOCK_SQL = "SELECT max(update_ts) AS now FROM audit_ledger"

_BUSIEST_SQL = """
SELECT c.job_name AS job, c.first_row.source_table AS source, c.first_row.target_table AS target
FROM (SELECT job_name, min(struct_pack(source_table := source_table, target_table := target_table)) AS first_row
      FROM job_registry WHERE {where} GROUP BY job_name {having}) c
JOIN (SELECT job_name, count(*) AS n FROM audit_ledger GROUP BY job_name) l
  ON l.job_name = c.job_name
ORDER BY l.n DESC, c.job_name
LIMIT 1
"""

FINAL_JOB_SQL = _BUSIEST_SQL.format(
    where="active_flag = 'Y' AND target_kind IS DISTINCT FROM 'CHG'", having=""
)
CHG_JOB_SQL = _BUSIEST_SQL.format(where="active_flag = 'Y' AND target_kind = 'CHG'", having="")
MULTI_TARGET_JOB_SQL = _BUSIEST_SQL.format(
    where="active_flag = 'Y'", having="HAVING count(DISTINCT target_table) >= 2"
)
STAGED_JOB_SQL = """
SELECT r.job_name AS job, min(target_table) FILTER (target_kind = 'CHG') AS source,
       min(target_table) FILTER (target_kind IS DISTINCT FROM 'CHG') AS target
FROM job_registry r WHERE active_flag = 'Y' GROUP BY r.job_name
HAVING min(target_table) FILTER (target_kind = 'CHG') <> min(target_table) FILTER (target_kind IS DISTINCT FROM 'CHG')
ORDER BY (SELECT count(*) FROM audit_ledger l WHERE l.job_name = r.job_name) DESC, r.job_name
LIMIT 1
"""
