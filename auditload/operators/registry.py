"""Registry lookups: which targets a job loads, and how."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import equals, is_active, is_chg_kind, ts_lit
from auditload.plans.params import FINAL_JOB_SQL

LOOKUP_COLUMNS = ["job_name", "source_table", "target_table", "target_kind", "description"]


class JobNotRegistered(LookupError):
    """Raised when a run names a job and source with no active registry row."""


def job_lookup(registry: DataFrame, job: str, source_table: str) -> DataFrame:
    """Active registry rows of a job and source (active_flag exactly 'Y'); repeats stay."""
    return registry.where(
        equals("job_name", job) & equals("source_table", source_table) & is_active()
    ).select(*LOOKUP_COLUMNS)


def require_job(registry: DataFrame, job: str, source_table: str) -> DataFrame:
    """The job's active registry rows; a run with none stops here."""
    rows = job_lookup(registry, job, source_table)
    if rows.isEmpty():
        raise JobNotRegistered(f"no active registry row for job {job!r} and source {source_table!r}")
    return rows


JOB_LOOKUP_SQL = f"""
WITH p AS ({FINAL_JOB_SQL})
SELECT job_name, source_table, target_table, target_kind, description FROM job_registry
WHERE job_name = (SELECT job FROM p) AND source_table = (SELECT source FROM p) AND active_flag = 'Y'
"""


def job_by_name(registry: DataFrame, job: str) -> DataFrame:
    """Every registry row of one job, active or not, all columns as stored."""
    return registry.where(equals("job_name", job))


JOB_BY_NAME_SQL = f"""
WITH p AS ({FINAL_JOB_SQL})
SELECT * FROM job_registry WHERE job_name = (SELECT job FROM p)
"""


def active_targets(registry: DataFrame, job: str) -> list[tuple[str, str]]:
    """(target, route) of a job's active registry rows; route is 'CHG' or 'FINAL'.

    The registry is a small control table, so its rows for one job are
    brought to the driver to decide how each target loads.
    """
    rows = (
        registry.where(equals("job_name", job) & is_active())
        .select("target_table", is_chg_kind().alias("chg"))
        .distinct()
        .orderBy("target_table")
        .collect()
    )
    return [(r["target_table"], "CHG" if r["chg"] else "FINAL") for r in rows]


def target_route(registry: DataFrame, job: str, target_table: str) -> str:
    """How a registered target of a job loads: 'CHG' if any of its rows says exactly CHG, else 'FINAL'."""
    rows = (
        registry.where(equals("job_name", job) & equals("target_table", target_table))
        .select(is_chg_kind().alias("chg"))
        .collect()
    )
    if not rows:
        raise JobNotRegistered(f"target {target_table!r} is not registered for job {job!r}")
    return "CHG" if any(r["chg"] for r in rows) else "FINAL"


def registry_rows(rows: DataFrame, now) -> DataFrame:
    """Registry-shaped rows: omitted columns take defaults (active 'Y', both timestamps now) or NULL."""
    defaults = {"active_flag": F.lit(S.ACTIVE_YES), "create_ts": ts_lit(now), "update_ts": ts_lit(now)}
    present = set(rows.columns)
    return rows.select(
        *[
            (F.col(f.name) if f.name in present else defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
            for f in S.REGISTRY_SCHEMA.fields
        ]
    )
