"""Streaming job that maintains hourly order counts and revenue for the live sales dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import money_sum
from tillstream.operators.joins import lookup
from tillstream.plans import orders
from tillstream.schemas import (
    ORDER_HEADER_WITH_ARRIVAL,
    DOUBLE,
    LONG,
    STRING,
    build_schema,
)
from tillstream.session import cached
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.streams import Source, open_stream
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start_job
from tillstream.warehouse.ledgers import SeenIds, compute_updated_totals
from tillstream.warehouse.tables import read_dimensions

_GROUP_KEY_SCHEMA = build_schema(
    create_date=STRING, create_hour=STRING, province_id=LONG
)


def sales_dashboard_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of orders and revenue by day, hour and province; ``batch`` is the last batch to update a row."""
    schema = build_schema(
        _GROUP_KEY_SCHEMA,
        province_name=STRING,
        order_count=LONG,
        amount=DOUBLE,
        batch=STRING,
    )
    return KeyedTable(spark, f"{target}/sales_board", schema, _GROUP_KEY_SCHEMA.names)


def start_sales_board(
    spark: SparkSession,
    source: Source,
    target: str,
    progress: str,
    dimensions: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain hourly order counts and revenue per province from the order header stream.

    Each order is counted exactly once, however late or often it arrives. A watermark cannot guarantee
    that, so each batch is deduplicated against a table of the order ids already counted.
    """
    dashboard_table = sales_dashboard_table(spark, target).create()
    counted_ids = SeenIds(spark, f"{target}/counted_orders", build_schema(id=LONG))

    def update_totals(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df.distinct()) as deduped_orders, cached(
            counted_ids.unseen(deduped_orders)
        ) as new_orders:
            aggregations = F.sum("order_count").alias("order_count"), money_sum(
                "amount"
            ).alias("amount")
            updated_totals = compute_updated_totals(
                orders.aggregate_hourly_sales(new_orders),
                dashboard_table,
                batch_name,
                *aggregations,
            )
            dashboard_table.upsert(
                lookup(
                    updated_totals,
                    _read_province_names(spark, dimensions),
                    "province_id",
                )
            )
            counted_ids.add(new_orders)

    stream = orders.get_dated_orders(
        open_stream(spark, source, ORDER_HEADER_WITH_ARRIVAL)
    )
    return start_job("sales-board", stream, update_totals, progress, trigger)


def _read_province_names(spark: SparkSession, dimensions: str) -> DataFrame:
    provinces = read_dimensions(spark, dimensions).provinces
    return provinces.select(
        col("id").try_cast("long").alias("province_id"),
        col("name").alias("province_name"),
    )
