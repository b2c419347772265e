"""Streaming sessionization job that closes a device's session after a period of inactivity."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    session_window,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.schemas import BOOLEAN, LONG, STRING, build_schema
from tillstream.sources.append_table import AppendTable
from tillstream.sources.streams import Source, open_page_views
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start_stateful_job
from tillstream.streaming.state import (
    VIEW_LATENESS,
    EndOfInputMarker,
    to_interval_string,
    filter_on_time_views,
    with_event_time,
)


def closed_sessions_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the output table of :func:`start_sessions`."""
    schema = build_schema(
        mid=STRING, start_ts=LONG, end_ts=LONG, views=LONG, bounced=BOOLEAN
    )
    return AppendTable(spark, f"{target}/sessions", schema)


def start_sessions(
    spark: SparkSession,
    source: Source,
    target: str,
    progress: str,
    silence: timedelta = timedelta(minutes=30),
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Split each device's page views into sessions at inactivity gaps longer than ``silence``, and flag bounces.

    A session is written once no on-time view can extend it or merge it with another. To flush open
    sessions, call :meth:`EndOfInputMarker.announce` for the checkpoint directory ``progress``.
    """
    sessions_table = closed_sessions_table(spark, target).create()
    views = filter_on_time_views(open_page_views(spark, source, in_order=True)).where(
        col("mid").isNotNull()
    )
    projected_views = views.select("mid", "log_id", "ts", "arrived_at")
    watermarked_views = EndOfInputMarker(spark, progress).watermark(
        projected_views, "arrived_at", VIEW_LATENESS
    )
    event_time_views = with_event_time(watermarked_views, "at", timestamp_millis("ts"))
    # Deduplicate with an aggregation, which unlike dropDuplicates also combines rows before the shuffle.
    # It holds each view until the watermark passes, which the session would have to wait for anyway.
    deduped_views = event_time_views.groupBy("at", "log_id").agg(
        F.max("mid").alias("mid")
    )
    sessions = deduped_views.groupBy(
        "mid", session_window("at", to_interval_string(silence))
    ).agg(
        F.min(unix_millis("at")).alias("start_ts"),
        F.max(unix_millis("at")).alias("end_ts"),
        count("*").alias("views"),
        (count("*") == 1).alias("bounced"),
    )
    # Merge sessions within each partition first, so a hot device key shuffles sessions instead of individual views.
    local_merge_settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return start_stateful_job(
        "sessions",
        sessions,
        sessions_table.append,
        progress,
        trigger,
        settings=local_merge_settings,
    )
