"""Market basket, graph and machine learning queries on traffic and order data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.calendar import day_start_ms, parse_day
from tillstream.models import propensity
from tillstream.models.recommendations import Recommender, get_first_purchases
from tillstream.models.segments import segment_buyers
from tillstream.plans import relations
from tillstream.queries.defaults import AS_OF
from tillstream.session import materialize
from tillstream.warehouse.inputs import read_input, read_inputs

_log = logging.getLogger(__name__)


def bought_together(spark: SparkSession, data_dir: str, partners: int = 5) -> DataFrame:
    """For each product, return the products most often bought in the same order."""
    return relations.find_bought_together(
        read_input(spark, data_dir, "order_detail"), partners
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices linked by shared logins so that activity can be counted per person."""
    return relations.group_linked_devices(read_input(spark, data_dir, "page_log"))


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over transitions between product pages."""
    return relations.compute_product_page_rank(read_input(spark, data_dir, "page_log"))


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: str | date = "2024-06-12"
) -> DataFrame:
    """Predict the probability that each visit from ``cutoff`` onward reaches payment, training on earlier visits."""
    predictions = propensity.score_visits(
        read_input(spark, data_dir, "page_log"), day_start_ms(parse_day(cutoff))
    )
    _log.info(
        "purchase propensity on later visits: %s",
        propensity.evaluate_scores(predictions),
    )
    return predictions


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str | date = "2024-06-17"
) -> DataFrame:
    """Recommend ten unpurchased products to each user who bought before ``cutoff`` and evaluate on later purchases."""
    model = Recommender(
        get_first_purchases(
            *read_inputs(spark, data_dir, "order_info", "order_detail")
        ),
        parse_day(cutoff),
    )
    recommendations = materialize(model.recommend())
    _log.info("recommendations on later purchases: %s", model.evaluate(recommendations))
    return recommendations


def buyer_segments(
    spark: SparkSession, data_dir: str, as_of: str | date = AS_OF
) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(read_input(spark, data_dir, "order_info"), parse_day(as_of))
