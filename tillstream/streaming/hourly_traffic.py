"""Streaming job that maintains hourly view and visitor counts for the live dashboard."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.calendar import SHOP_TIMEZONE, local_day, local_hour
from tillstream.schemas import LONG, STRING, build_schema, build_string_schema
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.streams import Source, open_page_views
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start_stateful_job
from tillstream.streaming.state import deduplicate_per_period, filter_on_time_views
from tillstream.warehouse.ledgers import compute_updated_totals

_GROUP_KEYS = ["dt", "hr", "channel"]


def hourly_traffic_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of view and device counts per day, hour and channel, with the ``batch`` that last updated them."""
    schema = build_schema(
        build_string_schema(*_GROUP_KEYS), views=LONG, devices=LONG, batch=STRING
    )
    return KeyedTable(spark, f"{target}/hourly_traffic", schema, _GROUP_KEYS)


def start_hourly_traffic(
    spark: SparkSession,
    source: Source,
    target: str,
    progress: str,
    zone: str = SHOP_TIMEZONE,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain exact hourly counts of views and distinct devices per channel, including late views.

    Views and devices are deduplicated per hour in streaming state, and each batch adds the new ones to the totals.
    """
    table = hourly_traffic_table(spark, target).create()

    def process_batch(new_ids: DataFrame, batch_id: str) -> None:
        increments = new_ids.groupBy(*_GROUP_KEYS).agg(
            count("log_id").alias("views"), count("mid").alias("devices")
        )
        aggregations = F.sum("views").alias("views"), F.sum("devices").alias("devices")
        table.upsert(compute_updated_totals(increments, table, batch_id, *aggregations))

    view_key = struct("log_id", lit(None).cast("string").alias("mid"))
    device_key = struct(lit(None).cast("long").alias("log_id"), "mid")
    views = filter_on_time_views(open_page_views(spark, source, in_order=True))
    dated_views = views.withColumns(
        {"dt": local_day(col("ts"), zone), "hr": local_hour(col("ts"), zone)}
    )
    exploded_ids = dated_views.select(
        "ts", "arrived_at", *_GROUP_KEYS, inline(array(view_key, device_key))
    )
    new_ids = deduplicate_per_period(
        exploded_ids, timedelta(hours=1), zone, [*_GROUP_KEYS, "log_id", "mid"]
    )
    return start_stateful_job(
        "hourly-traffic", new_ids, process_batch, progress, trigger, mode="update"
    )
