"""Purchase propensity: predict, at a visit's first page view, whether it will reach payment."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, floor, lit, when

from tillstream.functions.calendar import DAY_MS
from tillstream.operators.joins import lookup
from tillstream.plans.activity import is_entry_view
from tillstream.plans.visits import summarize_visits
from tillstream.session import materialize

PAYMENT_PAGE = "payment"
_CATEGORICAL_COLUMNS = ["channel", "page_id", "source_type", "is_new"]
_FEATURE_COLUMNS = [
    *_CATEGORICAL_COLUMNS,
    "logged_in",
    "has_history",
    "payments_per_visit",
]
# Smoothing term added to a device's past visit count, so a single conversion does not inflate its rate.
_PRIOR_VISITS = 3


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics comparing predicted probabilities with outcomes. ``auc`` is None unless both classes occur."""

    visits: int
    share_paid: float | None
    mean_probability: float | None
    auc: float | None


def build_visit_features(views: DataFrame) -> DataFrame:
    """Return each visit's features as of its start, and its first payment timestamp, if any."""
    paid_ts = F.min(when(col("page_id") == PAYMENT_PAGE, col("ts"))).alias("paid_ts")
    visits = summarize_visits(
        views, [*_CATEGORICAL_COLUMNS, "user_id"], [paid_ts]
    ).select("mid", "first.*", "paid_ts")
    return lookup(
        visits.withColumn("day", _day_number()),
        _historical_payment_rates(views),
        ["mid", "day"],
    ).select(
        col("log_id").alias("session_id"),
        col("ts").alias("start_ts"),
        "paid_ts",
        *_CATEGORICAL_COLUMNS,
        (col("user_id") != "").eqNullSafe(True).alias("logged_in"),
        col("rate").isNotNull().alias("has_history"),
        coalesce("rate", lit(0.0)).alias("payments_per_visit"),
    )


def _day_number() -> Column:
    return floor(col("ts") / DAY_MS)


def _historical_payment_rates(views: DataFrame) -> DataFrame:
    """Return smoothed payments per visit over all prior days, by device and day. The window has one row per day."""
    flagged_views = views.withColumns(
        {
            "day": _day_number(),
            "entry": is_entry_view(),
            "payment": col("page_id") == PAYMENT_PAGE,
        }
    )
    events = flagged_views.where(col("entry") | col("payment")).select(
        "log_id", "mid", "day", "entry", "payment"
    )
    counts = count_if("entry").alias("visits"), count_if("payment").alias("payments")
    prior_days = (
        Window.partitionBy("mid")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rate = F.sum("payments").over(prior_days) / (
        F.sum("visits").over(prior_days) + _PRIOR_VISITS
    )
    return (
        events.distinct()
        .groupBy("mid", "day")
        .agg(*counts)
        .select("mid", "day", rate.alias("rate"))
    )


def score_visits(views: DataFrame, cutoff_ms: int) -> DataFrame:
    """Train a logistic regression on visits before the cutoff and score the remaining visits.

    Payments at or after the cutoff are excluded from training, even if the visit started earlier.
    If the training set has fewer than two classes, every visit gets the smoothed base rate.
    """
    visits = materialize(build_visit_features(views))
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=4096
    )
    label = (col("paid_ts") < cutoff_ms).eqNullSafe(True).cast("double")
    train_df = visits.where(col("start_ts") < cutoff_ms).withColumn("label", label)
    test_df = visits.where(col("start_ts") >= cutoff_ms)
    train_count, paid_count = train_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if 0 < paid_count < train_count:
        estimator = LogisticRegression(
            regParam=0.005, maxIter=30, tol=1e-4, family="binomial"
        )
        predictions = estimator.fit(hasher.transform(train_df)).transform(
            hasher.transform(test_df)
        )
        scored = predictions.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = test_df.withColumn(
            "probability", lit((paid_count + 0.5) / (train_count + 1))
        )
    return scored.select(
        "session_id", col("paid_ts").isNotNull().alias("paid"), "probability"
    )


def evaluate_scores(scored: DataFrame) -> EvaluationMetrics:
    """Compute AUC and calibration metrics for the output of :func:`score_visits`."""
    labelled = scored.withColumn("label", col("paid").cast("double"))
    visit_count, share_paid, mean_probability = labelled.agg(
        count("*"), avg("label"), avg("probability")
    ).first()
    has_both_classes = visit_count and 0 < share_paid < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(labelled)
        if has_both_classes
        else None
    )
    return EvaluationMetrics(visit_count, share_paid, mean_probability, auc)
