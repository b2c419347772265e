"""Streaming job that emits each device once per day to an append-only table."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.calendar import SHOP_TIMEZONE, local_day
from tillstream.plans.activity import DEVICE_DAY_KEY, filter_entry_views
from tillstream.schemas import LONG, STRING, build_schema
from tillstream.sources.append_table import AppendTable
from tillstream.sources.streams import Source, open_page_views
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start_stateful_job
from tillstream.streaming.state import deduplicate_per_period, filter_on_time_views


def first_seen_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the output table of :func:`start_first_sightings`."""
    return AppendTable(
        spark,
        f"{target}/first_sightings",
        build_schema(dt=STRING, mid=STRING, log_id=LONG),
    )


def start_first_sightings(
    spark: SparkSession,
    source: Source,
    target: str,
    progress: str,
    zone: str = SHOP_TIMEZONE,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Append one row per device and day when the device is first seen. Rows are never updated.

    Deduplication uses expiring state instead of lookups against the output, which scales to very
    high daily volumes. The trade-off is that views with more than a day of clock skew are dropped.
    """
    table = first_seen_table(spark, target).create()
    entry_views = filter_on_time_views(
        filter_entry_views(open_page_views(spark, source, in_order=True))
    )
    dated_views = entry_views.withColumn("dt", local_day(col("ts"), zone))
    first_seen = deduplicate_per_period(
        dated_views,
        timedelta(days=1),
        zone,
        DEVICE_DAY_KEY,
        F.min("log_id").alias("log_id"),
    )
    return start_stateful_job(
        "first-sightings", first_seen, table.append, progress, trigger, mode="update"
    )
