"""Trade dashboard metrics. Orders are deduplicated and dated by the date prefix of ``create_time``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from tillstream.functions import labels
from tillstream.functions.calendar import parse_date_prefix
from tillstream.functions.money import money_sum
from tillstream.operators.joins import filter_by_key_range, lookup
from tillstream.operators.ranking import top_k_per_key
from tillstream.plans.ranges import Ranges

DEFAULT_ROWS = 7


def compute_order_totals(headers: DataFrame, ranges: Ranges) -> DataFrame:
    """Compute the order count, gross order value and distinct buyer count per period."""
    orders = (
        ranges.orders(headers).select("id", "age", "user_id", "total_amount").distinct()
    )
    per_period = ranges.fan_out(orders).groupBy("days")
    totals = per_period.agg(
        count("*").alias("order_count"),
        money_sum("total_amount").alias("order_amount"),
        count_distinct("user_id").alias("order_users"),
    )
    return ranges.frame(headers.sparkSession).join(totals, "days", "left").fillna(0)


def count_paying_users(
    users: DataFrame, headers: DataFrame, ranges: Ranges
) -> DataFrame:
    """Count registered users with and without an order in each period."""
    latest_orders = (
        ranges.orders(headers)
        .groupBy(col("user_id").alias("id"))
        .agg(F.min("age").alias("age"))
    )
    counts_by_age = (
        users.select("id")
        .join(latest_orders, "id", "left")
        .groupBy("age")
        .agg(count("*").alias("users"))
    )
    is_paying = (col("age") <= col("days")).eqNullSafe(True).alias("paying")
    counts = (
        ranges.each(counts_by_age)
        .groupBy("days", is_paying)
        .agg(F.sum("users").alias("users"))
    )
    all_groups = ranges.frame(users.sparkSession).withColumn(
        "paying", explode(lit([True, False]))
    )
    return all_groups.join(counts, ["days", "paying"], "left").fillna(0)


def compute_user_totals(
    users: DataFrame, headers: DataFrame, ranges: Ranges
) -> DataFrame:
    """Compute total and new registered users, total and new buyers, and spend per buyer for each period.

    Users without a registration date count as existing users.
    """
    age = ranges.age(parse_date_prefix(col("create_time")))
    user_orders = headers.where(col("user_id").isNotNull())

    def count_total_and_new(first_seen_ages: DataFrame, suffix: str) -> DataFrame:
        counts_by_age = ranges.each(first_seen_ages.groupBy("age").count())
        return counts_by_age.groupBy("days").agg(
            F.sum(when(col("age").isNull() | (col("age") >= 1), col("count"))).alias(
                f"total_{suffix}"
            ),
            F.sum(when(col("age").between(1, col("days")), col("count"))).alias(
                f"new_{suffix}"
            ),
        )

    first_orders = user_orders.groupBy("user_id").agg(F.max(age).alias("age")).dropna()
    spend_per_buyer = try_divide("order_amount", "order_users").alias("spend_per_buyer")
    count_columns = ["total_users", "new_users", "total_buyers", "new_buyers"]
    return (
        compute_order_totals(user_orders, ranges)
        .join(
            count_total_and_new(users.select(age.alias("age")), "users"), "days", "left"
        )
        .join(count_total_and_new(first_orders, "buyers"), "days", "left")
        .select("days", *count_columns, spend_per_buyer)
        .fillna(0, count_columns)
    )


def count_orders_by_province(
    headers: DataFrame, provinces: DataFrame, ranges: Ranges
) -> DataFrame:
    """Count orders per period and province name. Unknown provinces are grouped under a null name."""
    orders = ranges.orders(headers).select("id", "age", "province_id").distinct()
    province_names = provinces.select(
        col("id").alias("province_id"), col("name").alias("province_name")
    )
    province_counts = lookup(
        orders.groupBy("age", "province_id").count(), province_names, "province_id"
    )
    return (
        ranges.fan_out(province_counts)
        .groupBy("days", "province_name")
        .agg(F.sum("count").alias("order_count"))
    )


def count_orders_by_product_attribute(
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    ranges: Ranges,
    attribute: str,
) -> DataFrame:
    """Count distinct orders per period and value of the product column ``attribute``, returned as ``label``."""
    product_labels = products.select(
        col("id").alias("sku_id"), col(attribute).alias("label")
    ).where(col("label").isNotNull())
    orders = ranges.orders(headers).select(col("id").alias("order_id"), "age")
    candidate_lines = filter_by_key_range(lines, orders, "order_id").select(
        "order_id", "sku_id"
    )
    # Deduplicate labels per order before joining to headers, to limit skew from very large orders.
    order_labels = (
        lookup(candidate_lines, product_labels, "sku_id", "inner")
        .select("order_id", "label")
        .distinct()
    )
    labeled_orders = lookup(order_labels, orders.distinct(), "order_id", "inner")
    return (
        ranges.fan_out(labeled_orders)
        .groupBy("days", "label")
        .agg(count("*").alias("order_count"))
    )


def best_sellers(
    counts: DataFrame, output_column: str, rows: int = DEFAULT_ROWS
) -> DataFrame:
    """Return the top labels per period from :func:`count_orders_by_product_attribute`, as ``output_column``."""
    top_labels = top_k_per_key(counts, ["days"], [desc("order_count"), "label"], rows)
    return top_labels.select(
        "days", "place", col("label").alias(output_column), "order_count"
    )


def compute_order_shares(
    counts: DataFrame, output_column: str, rows: int = DEFAULT_ROWS
) -> DataFrame:
    """Compute pie chart shares from :func:`count_orders_by_product_attribute`.

    Each top label gets its own slice, and the remaining labels are combined into one.
    """
    top_labels = best_sellers(counts, output_column, rows)
    signed_counts = counts.select("days", "order_count").union(
        top_labels.select("days", -col("order_count"))
    )
    other_counts = (
        signed_counts.groupBy("days")
        .agg(F.sum("order_count").alias("order_count"))
        .where(col("order_count") > 0)
    )
    slices = top_labels.unionByName(
        other_counts.withColumns(
            {"place": lit(rows + 1), output_column: lit(labels.OTHER)}
        )
    )
    period_total = F.sum("order_count").over(Window.partitionBy("days"))
    return slices.withColumn("share_pct", 100.0 * col("order_count") / period_total)
