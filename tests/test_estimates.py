"""Estimates within their stated error, forecasts no worse than the 28-day mean, a useful failure model."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from auditload.functions import duration_seconds
from auditload.operators import estimates, models
from auditload.sources.tables import TableFolder
from fixtures import scale_folder


def test_distinct_items_within_five_percent_in_most_groups(spark):
    for scale in ("sf0.01", "odd"):
        src = TableFolder(spark, scale_folder(scale)).sources
        est = estimates.approx_distinct_items(src)
        exact = src.groupBy("source_table", F.to_date("load_ts").alias("load_date")).agg(
            F.count_distinct("item_id").alias("exact"))
        rows = est.join(exact, ["source_table", "load_date"]).collect()
        good = sum(abs(r["distinct_items"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
        assert good >= 0.95 * len(rows)


def test_duration_quantiles_within_one_percent_of_rank(spark):
    ledger = TableFolder(spark, scale_folder("sf0.01")).ledger
    est = {r["job_name"]: r for r in estimates.approx_duration_quantiles(ledger).collect()}
    durations = {}
    for r in ledger.select("job_name", duration_seconds().alias("d")).where(F.col("d").isNotNull()).collect():
        durations.setdefault(r["job_name"], []).append(r["d"])
    for job, values in durations.items():
        values.sort()
        n = len(values)
        assert est[job]["rows"] == n
        for q, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            v = est[job][col]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_top_error_codes_are_exact_counts(spark):
    failures = TableFolder(spark, scale_folder("odd")).failures
    got = estimates.top_error_codes(failures, k=3).collect()
    exact = {(r["job_name"], r["error_code"]): r["n"] for r in
             failures.groupBy("job_name", "error_code").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(exact[(r["job_name"], r["error_code"])] == r["events"] for r in got)
    per_job = {}
    for (job, _), n in exact.items():
        per_job.setdefault(job, []).append(n)
    listed = {(r["job_name"], r["error_code"]) for r in got}
    for (job, code), n in exact.items():
        more_frequent = sum(other > n for other in per_job[job])
        assert ((job, code) in listed) or (more_frequent >= 3 and n <= 0.01 * sum(per_job[job]))
    for job, counts in per_job.items():
        expected = max(min(3, len(counts)), sum(n > 0.01 * sum(counts) for n in counts))
        assert sum(j == job for j, _ in listed) == expected


def test_forecast_is_each_jobs_daily_mean_over_four_weeks(spark):
    """Days without registrations count as 0, older rows don't count, and rows without a job form a series of their own."""
    last = dt.datetime(2024, 3, 31, 18)
    ages = {"J1": [0, 0, 3, 27, 28, 60], None: [5, 5, 5], "OLD": [40]}
    rows = [(job, last - dt.timedelta(days=age)) for job, days in ages.items() for age in days] + [("J1", None)]
    ledger = spark.createDataFrame(rows, "job_name string, create_ts timestamp_ntz")
    got = {(r.job_name, r.forecast_date): r.registrations for r in models.forecast_daily_registrations(ledger).collect()}
    means = {"J1": 4 / 28, None: 3 / 28, "OLD": 0.0}
    assert got == {(job, last.date() + dt.timedelta(days=n)): mean for job, mean in means.items() for n in range(1, 8)}


def test_failure_model_scores_every_pending_row_and_reports_its_held_out_quality(spark, caplog):
    caplog.set_level("INFO", "auditload")
    t = TableFolder(spark, scale_folder("sf0.1"))
    scored = models.predict_item_failure(t.ledger, t.sources)
    pending = t.ledger.where(F.col("processed_flag") == "N").count()
    assert scored.count() == pending
    assert scored.where((F.col("failure_probability") < 0) | (F.col("failure_probability") > 1)).count() == 0
    reported = re.search(r"on (\d+) held-out rows: log loss ([\d.]+) \(([\d.]+) without a model\), area under the ROC curve ([\d.]+)", caplog.text)
    rows, loss, base, auc = map(float, reported.groups())
    assert rows >= 1000 and loss < base and auc >= 0.55
