"""One-pass estimates and outlier detection over sources, ledger and failures.

Sketches merge across partitions: ``approx_count_distinct`` is HyperLogLog++
and ``percentile_approx`` a mergeable quantile summary, so each group's
estimate is built from partial summaries and no group's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditload.functions import duration_seconds
from auditload.operators.joins import join_to_items
from auditload.operators.reports import DURATION_SECONDS_SQL
from auditload.session import materialize


def approx_distinct_items(sources: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL items per source table and load date (UTC).

    A relative standard error of 2% puts a 5% error at 2.5 standard errors,
    so about 99% of groups fall within it; small groups are estimated by
    linear counting, which is close to exact.
    """
    return sources.groupBy("source_table", F.to_date("load_ts").alias("load_date")).agg(
        F.approx_count_distinct("item_id", rsd=relative_sd).alias("distinct_items")
    )


def approx_duration_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per job: durations counted and estimated median and 95th percentile in whole seconds.

    ``accuracy`` bounds the rank error at 1/accuracy of the job's rows.
    """
    d = duration_seconds()
    return (
        ledger.where(d.isNotNull())
        .groupBy("job_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx(d, [0.5, 0.95], accuracy).alias("_q"),
        )
        .select(
            "job_name", "rows",
            F.col("_q")[0].cast("bigint").alias("p50_seconds"),
            F.col("_q")[1].cast("bigint").alias("p95_seconds"),
        )
    )


def top_error_codes(failures: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent failure codes per job and all others above 1% of its events, repeated events counted.

    Counts are exact: a grouped count is already a single pass with a
    per-partition partial count, and exact counts satisfy any error bound.
    Ties are broken by code (NULL first) so the result is deterministic.
    """
    counts = failures.groupBy("job_name", "error_code").agg(F.count(F.lit(1)).alias("events"))
    rank = Window.partitionBy("job_name").orderBy(F.desc("events"), F.asc_nulls_first("error_code"))
    total = F.sum("events").over(Window.partitionBy("job_name"))
    listed = (F.col("_r") <= k) | (100 * F.col("events") > F.col("_total"))
    return counts.withColumns({"_r": F.row_number().over(rank), "_total": total}).where(listed).drop("_r", "_total")


APPROX_TOP_ERROR_CODES_SQL = """
SELECT job_name, error_code, events FROM (
  SELECT job_name, error_code, count(*) AS events,
         row_number() OVER (PARTITION BY job_name ORDER BY count(*) DESC, error_code NULLS FIRST) AS r,
         sum(count(*)) OVER (PARTITION BY job_name) AS total
  FROM item_failures GROUP BY job_name, error_code)
WHERE r <= 5 OR 100 * events > total
"""


def duration_outliers(ledger: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Rows whose duration is strictly above their job's mean plus ``sigmas`` population deviations.

    Per-job statistics are one grouped aggregation, computed once and joined
    back (a NULL job is its own group).  They have one row per job; while they
    are small, as measured, the ledger is not shuffled, however many of its
    rows belong to one job.
    """
    job = [F.coalesce("job_name", F.lit("")).alias("_job"), F.isnull("job_name").alias("_no_job")]
    rows = ledger.select("audit_id", "job_name", duration_seconds().alias("duration_seconds"), *job).where("duration_seconds IS NOT NULL")
    stats = materialize(rows.groupBy("_job", "_no_job").agg(
        F.avg("duration_seconds").alias("job_mean"), F.stddev_pop("duration_seconds").alias("_sd")
    ))
    return join_to_items(rows, stats, ["_job", "_no_job"]).where(
        F.col("duration_seconds") > F.col("job_mean") + F.lit(sigmas) * F.col("_sd")
    ).select("audit_id", "job_name", "duration_seconds", "job_mean")


DURATION_OUTLIERS_SQL = f"""
WITH d AS (SELECT audit_id, job_name, {DURATION_SECONDS_SQL} AS duration_seconds FROM audit_ledger
           WHERE job_start_time IS NOT NULL AND job_end_time IS NOT NULL),
s AS (SELECT job_name, avg(duration_seconds) AS m, stddev_pop(duration_seconds) AS sd FROM d GROUP BY job_name)
SELECT d.audit_id, d.job_name, d.duration_seconds, s.m AS job_mean
FROM d JOIN s ON d.job_name IS NOT DISTINCT FROM s.job_name
WHERE d.duration_seconds > s.m + 3 * s.sd
"""
