"""Streaming job that splits the raw clickstream into one table per event type."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.calendar import SHOP_TIMEZONE, local_day
from tillstream.plans import logs
from tillstream.schemas import MESSAGE, MESSAGE_POSITION
from tillstream.session import computed, run_concurrently
from tillstream.sources.streams import Source, open_stream
from tillstream.sources.topics import Topics, to_outgoing_messages
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start_job
from tillstream.warehouse.tables import LogTables

_EVENT_TOPICS = {
    "log_pages": logs.pages,
    "log_displays": logs.displays,
    "log_actions": logs.actions,
    "log_starts": logs.starts,
}


def start_log_split(
    spark: SparkSession,
    source: Source,
    target: str,
    progress: str,
    topics: Topics | None = None,
    zone: str = SHOP_TIMEZONE,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Split raw logs into page, display, action, start and error tables, and quarantine invalid messages.

    Each batch is parsed once. With ``topics``, the five event types are also published as JSON messages.
    """

    def extract_dated_pages(parsed: DataFrame) -> DataFrame:
        return logs.pages(parsed).withColumn("dt", local_day(col("ts"), zone))

    tables = LogTables(spark, target)
    sinks = {
        extract_dated_pages: tables.pages.create(),
        logs.displays: tables.displays.create(),
        logs.actions: tables.actions.create(),
        logs.starts: tables.starts.create(),
        logs.errors: tables.errors.create(),
        logs.rejects: tables.rejects.create(),
    }
    tables.first_views.create()

    def upsert_first_views(parsed: DataFrame) -> None:
        tables.first_views.upsert(
            logs.pages(parsed)
            .dropna(subset="mid")
            .groupBy("mid")
            .agg(F.min("ts").alias("ts"))
        )

    def process_batch(parsed: DataFrame, batch_id: str) -> None:
        def write_sink(extractor: Callable[[DataFrame], DataFrame]) -> None:
            sinks[extractor].append(extractor(parsed), batch_id)

        with computed(parsed):
            run_concurrently(
                spark,
                partial(upsert_first_views, parsed),
                *(partial(write_sink, extractor) for extractor in sinks)
            )
            if topics:
                topics.publish(build_log_messages(parsed), batch_id)

    retained_payload = when(col("reason").isNotNull(), col("payload"))
    records = logs.parse_logs(open_stream(spark, source, MESSAGE)).withColumn(
        "payload", retained_payload
    )
    return start_job("log-split", records, process_batch, progress, trigger)


def build_log_messages(parsed: DataFrame) -> DataFrame:
    """Convert parsed logs to outgoing messages: flat JSON for events, and the raw payload for error records."""
    messages = [
        to_outgoing_messages(
            logs.errors(parsed), "log_errors", col("payload"), "msg_offset"
        )
    ]
    for topic, extractor in _EVENT_TOPICS.items():
        events = extractor(parsed)
        messages.append(
            to_outgoing_messages(
                events,
                topic,
                events.drop(*MESSAGE_POSITION.names, "pos").columns,
                "msg_offset",
            )
        )
    return reduce(DataFrame.union, messages)
