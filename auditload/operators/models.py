"""Learned views of the ledger: failure risk of open items and registration forecasts.

Both train and score with Spark: features are built with grouped
aggregations and joins, the classifier is Spark ML's logistic regression,
and the forecast is a windowed aggregate over a zero-filled daily series.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditload import schema as S
from auditload.functions import count_where, equals, is_closed, is_pending
from auditload.session import materialize

log = logging.getLogger("auditload")

# Closed statuses a model learns from; every status but SUCCESS counts as a failure.
TRAINING_STATUSES = (S.STATUS_SUCCESS, S.STATUS_FAILED, S.STATUS_WITH_ERRORS)
ITEM_FEATURES = [
    "log_rows", "null_amount_share", "negative_share", "null_currency_share", "late_share",
    "copy_share", "log_payload", "has_source",
]


def item_features(sources: DataFrame) -> DataFrame:
    """Per item, numeric features of its source rows (one grouped aggregation)."""
    late = F.col("event_ts") < F.col("load_ts") - F.expr("INTERVAL 1 DAY")
    agg = sources.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_n"),
        count_where(F.col("amount").isNull()).alias("_null_amount"),
        count_where((F.col("amount") < 0) | (F.col("quantity") < 0)).alias("_negative"),
        count_where(F.col("currency").isNull()).alias("_null_currency"),
        count_where(late).alias("_late"),
        F.approx_count_distinct("record_key").alias("_keys"),
        F.avg(F.length("payload")).alias("_payload"),
    )
    n = F.col("_n")
    return agg.select(
        "item_id",
        F.log1p(n).alias("log_rows"),
        (F.col("_null_amount") / n).alias("null_amount_share"),
        (F.col("_negative") / n).alias("negative_share"),
        (F.col("_null_currency") / n).alias("null_currency_share"),
        (F.col("_late") / n).alias("late_share"),
        F.greatest(F.lit(0.0), 1 - F.col("_keys") / n).alias("copy_share"),
        F.log1p(F.coalesce(F.col("_payload"), F.lit(0.0))).alias("log_payload"),
        F.lit(1.0).alias("has_source"),
    )


def _with_features(rows: DataFrame, features: DataFrame) -> DataFrame:
    return (
        rows.join(features, "item_id", "left")
        .fillna(0.0, subset=ITEM_FEATURES)
        .withColumn("job", F.coalesce(F.col("job_name"), F.lit("<none>")))
        .withColumn("batch", F.log1p(F.coalesce(F.col("batch_no"), F.lit(0)).cast("double")))
    )


def training_rows(ledger: DataFrame) -> DataFrame:
    """Closed rows with a known outcome, labelled 1 when the item did not simply succeed."""
    return ledger.where(is_closed() & F.col("run_status").isin(*TRAINING_STATUSES)).select(
        "audit_id", "job_name", "item_id", "batch_no",
        F.when(equals("run_status", S.STATUS_SUCCESS), 0.0).otherwise(1.0).alias("label"),
    )


class FailureModel:
    """A fitted failure classifier: feature stages plus logistic-regression weights.

    Scoring applies the feature stages and then ``1 / (1 + exp(-(b + w.x)))``
    as built-in column expressions, so no model object travels with the tasks.
    """

    def __init__(self, features: PipelineModel, weights: list[float], intercept: float):
        self.features = features
        self.weights = weights
        self.intercept = intercept

    def score(self, rows: DataFrame, item_feats: DataFrame) -> DataFrame:
        """audit_id and the predicted probability of failure for the given ledger rows."""
        x = vector_to_array(F.col("features"))
        w = F.array(*[F.lit(float(v)) for v in self.weights])
        margin = F.lit(self.intercept) + F.aggregate(
            F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v
        )
        return self.features.transform(_with_features(rows, item_feats)).select(
            "audit_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("failure_probability")
        )


def fit_failure_model(train: DataFrame, features: DataFrame) -> FailureModel:
    """Fit the failure classifier on labelled ledger rows."""
    stages = Pipeline(
        stages=[
            StringIndexer(inputCol="job", outputCol="job_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["job_ix"], outputCols=["job_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*ITEM_FEATURES, "batch"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="scaled"),
            VectorAssembler(inputCols=["scaled", "job_vec"], outputCol="features"),
        ]
    )
    rows = _with_features(train, features)
    prepared = stages.fit(rows)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    fitted = lr.fit(prepared.transform(rows))
    return FailureModel(prepared, fitted.coefficients.toArray().tolist(), float(fitted.intercept))


def score(model: FailureModel, rows: DataFrame, features: DataFrame) -> DataFrame:
    """audit_id and the predicted probability of failure for the given ledger rows."""
    return model.score(rows, features)


@dataclass(frozen=True)
class HeldOutQuality:
    """How well a model did on rows it didn't learn from.

    ``base_log_loss`` is the loss of giving every row the failure share of
    the rows learned from; ``auc`` is the area under the ROC curve.
    """

    rows: int
    log_loss: float
    base_log_loss: float
    auc: float


def held_out_quality(train: DataFrame, features: DataFrame) -> HeldOutQuality | None:
    """Quality of the failure model on a fifth of the labelled rows, learned from the others; None if either part is empty."""
    held = F.pmod(F.xxhash64("audit_id"), F.lit(5)) == 0
    counts = train.groupBy(held.alias("held")).agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share")).collect()
    parts = {r["held"]: r for r in counts}
    if len(parts) < 2:
        return None
    model = fit_failure_model(train.where(~held), features)
    scored = materialize(model.score(train.where(held), features).join(train.select("audit_id", "label"), "audit_id"))

    def loss(probability: Column) -> Column:
        """Mean negative log likelihood, with probabilities kept off 0 and 1."""
        p = F.least(F.greatest(probability, F.lit(1e-15)), F.lit(1 - 1e-15))
        return F.avg(-F.log(F.when(F.col("label") == 1, p).otherwise(1 - p)))

    found = scored.agg(loss(F.col("failure_probability")), loss(F.lit(parts[False]["share"]))).first()
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="failure_probability").evaluate(scored)
    return HeldOutQuality(parts[True]["n"], found[0], found[1], auc)


def predict_item_failure(ledger: DataFrame, sources: DataFrame) -> DataFrame:
    """Score every pending ledger row with a model of all closed items; its held-out quality goes to the log."""
    features = materialize(item_features(sources))
    train = materialize(training_rows(ledger))
    quality = held_out_quality(train, features)
    if quality is not None:
        log.info("failure model on %d held-out rows: log loss %.4f (%.4f without a model), area under the ROC curve %.3f",
                 quality.rows, quality.log_loss, quality.base_log_loss, quality.auc)
    model = fit_failure_model(train, features)
    pending = ledger.where(is_pending()).select("audit_id", "job_name", "item_id", "batch_no")
    return score(model, pending, features)


def daily_registrations(ledger: DataFrame) -> DataFrame:
    """Ledger rows per job and UTC creation date, every day of the ledger's span present (0 if none).

    The day spine is generated per job with ``sequence``/``explode`` between
    the first and last creation dates of the whole ledger.
    """
    dated = ledger.where(F.col("create_ts").isNotNull()).select("job_name", F.to_date("create_ts").alias("day"))
    span = dated.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    counts = dated.groupBy("job_name", "day").agg(F.count(F.lit(1)).alias("registrations"))
    if span["lo"] is None:
        return counts
    spine = dated.select("job_name").distinct().select(
        "job_name", F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("day")
    )
    return (
        spine.alias("s").join(
            counts.alias("c"), F.col("s.job_name").eqNullSafe(F.col("c.job_name")) & (F.col("s.day") == F.col("c.day")), "left")
        .select("s.job_name", "s.day", F.coalesce("registrations", F.lit(0)).cast("double").alias("registrations"))
    )


def forecast_daily_registrations(ledger: DataFrame, horizon: int = 7, window_days: int = 28) -> DataFrame:
    """Forecast each job's daily new ledger rows for the days after the ledger's last day.

    The forecast is the job's mean over the last ``window_days`` days of the
    zero-filled series: the level estimate that registrations revert to, and
    one that ignores a single noisy day.
    """
    series = daily_registrations(ledger)
    last = series.agg(F.max("day").alias("hi")).first()["hi"]
    if last is None:
        return series.select("job_name", F.col("day").alias("forecast_date"), "registrations").where(F.lit(False))
    recent = series.where(F.col("day") > F.date_sub(F.lit(last), window_days))
    level = recent.groupBy("job_name").agg((F.sum("registrations") / F.lit(float(window_days))).alias("level"))
    return level.select(
        "job_name",
        F.explode(F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon))).alias("forecast_date"),
        F.greatest(F.col("level"), F.lit(0.0)).alias("registrations"),
    )
