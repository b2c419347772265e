"""Queries for the trade dashboard. Reporting periods end on the day before ``as_of``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import trade
from tillstream.plans.ranges import Days, Ranges
from tillstream.plans.trade import DEFAULT_ROWS
from tillstream.queries.defaults import AS_OF, DASHBOARD_DAYS
from tillstream.session import create_scratch_dir
from tillstream.sources.tables import table_path
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, await_termination
from tillstream.streaming.sales_board import sales_dashboard_table, start_sales_board
from tillstream.warehouse.inputs import read_input, read_inputs


def _count_orders_by_product_attribute(
    spark: SparkSession, data_dir: str, as_of: str | date, days: Days, by: str
) -> DataFrame:
    tables = read_inputs(spark, data_dir, "order_info", "order_detail", "sku_info")
    return trade.count_orders_by_product_attribute(
        *tables, Ranges.before(as_of, days), by
    )


def order_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
) -> DataFrame:
    """Return the order count, gross order value and distinct buyer count for each period."""
    return trade.compute_order_totals(
        read_input(spark, data_dir, "order_info"), Ranges.before(as_of, days)
    )


def paying_users(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
) -> DataFrame:
    """Count users with and without an order in each period."""
    return trade.count_paying_users(
        *read_inputs(spark, data_dir, "user_info", "order_info"),
        Ranges.before(as_of, days),
    )


def user_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
) -> DataFrame:
    """Return total and new registered users, total and new buyers, and spend per buyer for each period."""
    return trade.compute_user_totals(
        *read_inputs(spark, data_dir, "user_info", "order_info"),
        Ranges.before(as_of, days),
    )


def orders_by_province(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
) -> DataFrame:
    """Count orders per province in each period."""
    headers, provinces = read_inputs(spark, data_dir, "order_info", "base_province")
    return trade.count_orders_by_province(
        headers, provinces, Ranges.before(as_of, days)
    )


def top_products(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
    rows: int = DEFAULT_ROWS,
) -> DataFrame:
    """Return the top products by order count for each period."""
    return trade.best_sellers(
        _count_orders_by_product_attribute(spark, data_dir, as_of, days, "spu_name"),
        "product",
        rows,
    )


def top_brands(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
    rows: int = DEFAULT_ROWS,
) -> DataFrame:
    """Return the top brands by order count for each period."""
    return trade.best_sellers(
        _count_orders_by_product_attribute(spark, data_dir, as_of, days, "tm_name"),
        "brand",
        rows,
    )


def category_share(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
    rows: int = DEFAULT_ROWS,
) -> DataFrame:
    """Return the order shares of the top categories for each period, grouping the rest into one bucket."""
    return trade.compute_order_shares(
        _count_orders_by_product_attribute(
            spark, data_dir, as_of, days, "category_name"
        ),
        "category",
        rows,
    )


def stream_sales_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming sales job over all orders and return hourly order counts and revenue per province."""
    target = create_scratch_dir(spark)
    source = table_path(data_dir, "order_info")
    await_termination(
        start_sales_board(
            spark,
            source,
            target,
            f"{target}/progress",
            data_dir,
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    return sales_dashboard_table(spark, target).read().drop("batch")
