"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillstream.functions.calendar import parse_date_prefix
from tillstream.functions.money import money_sum
from tillstream.session import cached, run_concurrently, materialize

_RFM_COLUMNS = ("recency_days", "order_count", "spend")


def compute_rfm_metrics(headers: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's days since last order, order count and total spend, for orders before ``as_of``."""
    age_days = datediff(lit(as_of), parse_date_prefix(col("create_time"))).alias("age")
    orders = headers.where(col("user_id").isNotNull()).select(
        "id", "user_id", age_days, "total_amount"
    )
    orders_by_buyer = orders.where(col("age") >= 1).distinct().groupBy("user_id")
    return orders_by_buyer.agg(
        F.min("age").alias("recency_days"),
        count("*").alias("order_count"),
        money_sum("total_amount").alias("spend"),
    )


def segment_buyers(
    headers: DataFrame, as_of: date, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each buyer's RFM metrics and ``segment``, using the lowest-cost of ``num_runs`` k-means fits.

    The metrics are heavy-tailed, so they are log-transformed and standardised before clustering.
    """
    buyers = materialize(compute_rfm_metrics(headers, as_of))
    log_metrics = [log1p(greatest(col(name), lit(0))) for name in _RFM_COLUMNS]
    moments = array(*(struct(avg(value), stddev_pop(value)) for value in log_metrics))
    buyer_count, stats = buyers.agg(count("*"), moments).first()
    if buyer_count < 2:
        return buyers.withColumn("segment", lit(0))
    scaled = (
        (value - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for value, (mean, stddev) in zip(log_metrics, stats)
    )
    features_df = buyers.withColumn("features", array_to_vector(array(*scaled)))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        ).fit(features_df)

    with cached(features_df):
        models = run_concurrently(
            headers.sparkSession,
            *(partial(fit_kmeans, seed) for seed in range(num_runs))
        )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
