"""Co-occurrence and graph analyses: products bought together, product PageRank and linked devices."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    substr,
    try_subtract,
    when,
)

from tillstream.functions.calendar import MINUTE_MS
from tillstream.operators.cooccurrence import get_top_cooccurring_items
from tillstream.operators.graphs import connected_components, page_rank
from tillstream.operators.joins import lookup
from tillstream.operators.sequences import Sequences
from tillstream.plans.activity import VIEW_ORDER
from tillstream.plans.log_reports import PRODUCT_PAGE
from tillstream.session import materialize

# The id that apps send when they lack permission to read the real device id.
PLACEHOLDER_DEVICE = "000000000000"


def find_bought_together(lines: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the products most often ordered together with each product, with confidence and lift."""
    basket_items = materialize(
        lines.select("order_id", "sku_id").toDF("basket", "item").dropna().distinct()
    )
    basket_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    pairs = lookup(
        get_top_cooccurring_items(basket_items, top_k), basket_counts, "item"
    )
    pairs = lookup(pairs, basket_counts.toDF("partner", "partner_baskets"), "partner")
    confidence = col("together") / col("baskets")
    return pairs.select(
        col("item").alias("sku_id"),
        "place",
        col("partner").alias("partner_id"),
        "together",
        confidence.alias("confidence"),
        (confidence / (col("partner_baskets") / total_baskets)).alias("lift"),
    )


def group_linked_devices(
    views: DataFrame, excluded_devices: Collection[str] = (PLACEHOLDER_DEVICE,)
) -> DataFrame:
    """Group devices that are linked by shared logins, directly or transitively."""
    logged_in_views = views.where(
        (col("mid") != "")
        & (col("user_id") != "")
        & ~col("mid").isin(list(excluded_devices))
    )
    # Prefix node ids to avoid collisions between device ids and user ids.
    edges = logged_in_views.select(
        concat(lit("d"), "mid").alias("source"),
        concat(lit("u"), "user_id").alias("target"),
    )
    node = col("node")
    mid = when(node.startswith("d"), substr(node, lit(2)))
    members = materialize(
        connected_components(edges).select("component", mid.alias("mid"))
    )
    groups = members.groupBy("component").agg(
        F.min("mid").alias("group_mid"),
        count("mid").alias("devices"),
        count_if(col("mid").isNull()).alias("users"),
    )
    return lookup(members.where(col("mid").isNotNull()), groups, "component").drop(
        "component"
    )


def compute_product_page_rank(
    views: DataFrame, iterations: int = 20, max_gap_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Compute product PageRank from each device's transitions between consecutive product pages."""
    product_views = views.where(
        (col("page_id") == PRODUCT_PAGE)
        & col("mid").isNotNull()
        & col("page_item").isNotNull()
    )
    product_views = product_views.select(
        "mid", *VIEW_ORDER, col("page_item").alias("target")
    )
    timelines = Sequences.of(product_views, ["mid"], VIEW_ORDER, copies=True)
    with_previous = timelines.scan(previous={"before": struct("target", "ts")}).rows
    is_transition = (col("before.target") != col("target")) & (
        try_subtract("ts", "before.ts") <= max_gap_ms
    )
    source = when(is_transition, col("before.target")).alias("source")
    inbound_counts = materialize(
        with_previous.groupBy(source, "target").agg(count("*").alias("weight"))
    )
    weighted_in_degree = F.sum(
        when(col("source").isNotNull(), col("weight")).otherwise(0)
    )
    nodes = inbound_counts.groupBy(col("target").alias("node")).agg(
        weighted_in_degree.alias("moves_in")
    )
    ranked = page_rank(
        nodes, inbound_counts.where(col("source").isNotNull()), iterations
    )
    return ranked.select(col("node").alias("item"), "score", "moves_in")
