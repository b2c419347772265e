"""Queries on topics and their consumers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.operators.records import parse_json_to_schema
from tillstream.plans import logs, offsets
from tillstream.schemas import (
    LONG,
    MESSAGE_ID_COLUMNS,
    PAGE_EVENT,
    STRING,
    build_schema,
)
from tillstream.session import materialize, create_scratch_dir
from tillstream.sources.tables import read_table, read_topic, table_path
from tillstream.sources.topics import FileTopics, to_outgoing_messages
from tillstream.streaming.landing import LandingTables, start_landing
from tillstream.streaming.log_split import build_log_messages
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, await_termination

CUTOVER_TIME = datetime(2024, 6, 5, tzinfo=UTC)


def stream_resume(
    spark: SparkSession,
    data_dir: str,
    group: str = "log_split",
    topic: str = "app_log",
    launched_at: datetime = CUTOVER_TIME,
) -> DataFrame:
    """Resume from a consumer group's saved offsets and ingest its unread messages across stream restarts."""
    target = create_scratch_dir(spark)
    replay = Replay({topic: read_table(spark, data_dir, topic)})
    locations = (
        replay.source(topic),
        target,
        f"{target}/progress",
        table_path(data_dir, "saved_offsets"),
    )
    replay.run(
        lambda: await_termination(
            start_landing(
                spark,
                *locations,
                group,
                topic,
                launched_at,
                trigger=AVAILABLE_NOW_TRIGGER,
            )
        )
    )
    return LandingTables(spark, target).messages.read().drop("arrived_at")


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's offset range and its lag per consumer group."""
    topics = {
        name: read_table(spark, data_dir, name) for name in ("app_log", "db_changes")
    }
    return offsets.compute_consumer_lag(
        topics, read_table(spark, data_dir, "saved_offsets")
    )


def keyed_topic_sink(
    spark: SparkSession, data_dir: str, topic: str = "page_views", partitions: int = 4
) -> DataFrame:
    """Publish deduplicated page views as JSON, keyed by device ID, and read the topic back."""
    topics = FileTopics(spark, create_scratch_dir(spark), partitions)
    page_views = read_table(spark, data_dir, "page_log").drop("arrived_at")
    topics.publish(
        to_outgoing_messages(
            materialize(page_views.distinct()),
            topic,
            PAGE_EVENT.names,
            "log_id",
            key="mid",
        ),
        "backfill",
    )
    messages = topics.read(topic).withColumnRenamed("sequence", "log_id")
    envelope_columns = ["log_id", "msg_key", *MESSAGE_ID_COLUMNS, "payload"]
    return parse_json_to_schema(
        messages,
        "payload",
        build_schema(page_id=STRING, page_item=STRING, ts=LONG),
        envelope_columns,
    ).drop("bad_fields")


def topic_sink(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Publish the split logs as unkeyed JSON to one topic per record type, and read them back."""
    topics = FileTopics(spark, create_scratch_dir(spark), partitions)
    topics.publish(
        build_log_messages(
            materialize(logs.parse_logs(read_topic(spark, data_dir, "app_log")))
        ),
        "backfill",
    )
    messages = topics.read().select(
        "topic", col("sequence").alias("source_offset"), "payload"
    )
    decoded = parse_json_to_schema(
        messages,
        "payload",
        build_schema(mid=STRING, page_id=STRING, ts=LONG),
        ["topic", "source_offset"],
    )
    return decoded.drop("bad_fields")
