"""Streaming job that detects heavy hitters (devices with a large share of a day's messages) in bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tillstream.functions.calendar import SHOP_TIMEZONE, local_day
from tillstream.schemas import LONG, STRING, build_schema
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.streams import Source, open_page_views
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start_stateful_job


def start_heavy_devices(
    spark: SparkSession,
    source: Source,
    target: str,
    progress: str,
    share: float = 0.01,
    zone: str = SHOP_TIMEZONE,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Detect devices that send at least ``share`` of a day's messages, such as placeholder IDs and bots.

    The state is one frequent-items sketch per arrival date, sized to keep its error below a quarter
    of ``share``. Every device at or above ``share`` is reported, and none below half of it.
    """
    if not 0.001 <= share <= 1:
        raise ValueError(f"the share must lie between 0.001 and 1, got {share}")
    table = _heavy_devices_table(spark, target).create()
    views = open_page_views(spark, source).where(col("mid").isNotNull())
    # With n counters, the sketch's error is at most 2.7 / n of the row count.
    top_devices = call_function(
        "approx_top_k", "mid", lit(math.ceil(2 / share)), lit(math.ceil(15 / share))
    )
    daily_counts = views.groupBy(
        local_day(unix_millis("arrived_at"), zone).alias("dt")
    ).agg(count("*").alias("day_rows"), top_devices.alias("leaders"))
    above_threshold = F.filter(
        "leaders", lambda device: device["count"] >= 0.75 * share * col("day_rows")
    )
    heavy_hitters = daily_counts.withColumn("leaders", above_threshold)
    return start_stateful_job(
        "heavy-devices",
        heavy_hitters,
        lambda df, _: table.upsert(df),
        progress,
        trigger,
        "update",
    )


def read_heavy_devices(spark: SparkSession, target: str) -> DataFrame:
    """Read the devices detected so far by :func:`start_heavy_devices`, one row per day and device."""
    heavy_hitters = _heavy_devices_table(spark, target).read()
    return heavy_hitters.select(
        "dt", inline("leaders").alias("mid", "est_rows"), "day_rows"
    )


def _heavy_devices_table(spark: SparkSession, target: str) -> KeyedTable:
    schema = build_schema(
        dt=STRING,
        day_rows=LONG,
        leaders=ArrayType(build_schema(item=STRING, count=LONG)),
    )
    return KeyedTable(spark, f"{target}/heavy_devices", schema, ["dt"])
