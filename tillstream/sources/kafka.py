"""Kafka sources and sinks. Requires the Spark Kafka connector on the classpath.

A location has the form ``kafka://host:port[,host:port]/topic``; sinks omit the topic. Pass connector
options in the query string, e.g. ``?startingOffsets=earliest&kafka.security.protocol=SSL``.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    from_json,
    get,
    lit,
    map_entries,
    to_json,
    xxhash64,
)

from tillstream.schemas import ORIGIN
from tillstream.session import get_parallelism

SCHEME = "kafka://"
# Cap messages per task so a topic with few partitions, or a hot partition, is split across many tasks.
MESSAGES_PER_TASK = 50_000
# Limit each micro-batch to this many waves of tasks when catching up on a backlog.
_WAVES_PER_BATCH = 4
# The connector's sentinel for a partition's earliest offset.
_EARLIEST = -2
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _parse_location(location: str) -> tuple[str, dict[str, str]]:
    """Parse a location into its topic and connector options, including the bootstrap servers."""
    url = urlsplit(location)
    if not (location.startswith(SCHEME) and url.netloc):
        raise ValueError(f"a Kafka location starts with {SCHEME}host:port")
    return url.path.strip("/"), {
        "kafka.bootstrap.servers": url.netloc,
        **dict(parse_qsl(url.query)),
    }


def build_reader_options(
    location: str, start: str | Mapping[int, int] = "latest", parallelism: int = 1
) -> dict[str, str]:
    """Build Kafka reader options. A new job starts at ``latest``, ``earliest`` or per-partition offsets."""
    topic, location_options = _parse_location(location)
    if not topic:
        raise ValueError(
            f"a Kafka source names its topic, as in {SCHEME}host:port/topic"
        )
    return {
        "subscribe": topic,
        "startingOffsets": (
            start if isinstance(start, str) else json.dumps({topic: dict(start)})
        ),
        "includeHeaders": "true",
        "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        "maxOffsetsPerTrigger": str(MESSAGES_PER_TASK * _WAVES_PER_BATCH * parallelism),
        **location_options,
    }


def get_starting_offsets(
    offsets: Mapping[int, int], partitions: int
) -> str | dict[int, int]:
    """Return saved offsets, defaulting missing partitions to earliest since the connector requires them all."""
    if not offsets:
        return "earliest"
    return {
        partition: offsets.get(partition, _EARLIEST)
        for partition in range(max(partitions, max(offsets) + 1))
    }


def to_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the warehouse's message schema, parsing ``origin`` from the headers if present."""
    columns = [
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    ]
    if "headers" in records.columns:
        origin_header = get(
            F.filter("headers", lambda header: header["key"] == "origin"), 0
        )
        columns.append(
            from_json(
                origin_header["value"].cast("string"),
                ORIGIN,
                _MICROSECOND_TIMESTAMP_OPTIONS,
            ).alias("origin")
        )
    return records.select(*columns)


def subscribe(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Return a streaming DataFrame of raw Kafka records."""
    return spark.readStream.format("kafka").options(**options).load()


def read_kafka_stream(
    spark: SparkSession, location: str, start: str | Mapping[int, int] = "latest"
) -> DataFrame:
    """Read a Kafka topic as a stream of messages."""
    return to_messages(
        subscribe(spark, build_reader_options(location, start, get_parallelism(spark)))
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Publishes to a Kafka cluster with at-least-once delivery: a replayed batch is sent again."""

    spark: SparkSession
    location: str
    partitions: int

    def stream(self, topic: str, offsets: Mapping[int, int]) -> DataFrame:
        """Stream a topic's messages with their origins. A new job starts from the per-partition ``offsets``."""
        topic_url = urlsplit(self.location)._replace(path=f"/{topic}").geturl()
        return read_kafka_stream(
            self.spark, topic_url, get_starting_offsets(offsets, self.partitions)
        )

    @property
    def writer_options(self) -> dict[str, str]:
        """Producer options that wait for all in-sync replicas and let brokers deduplicate producer retries."""
        return {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **_parse_location(self.location)[1],
        }

    @staticmethod
    def as_records(messages: DataFrame, batch: str | None = None) -> DataFrame:
        """Convert outgoing messages to Kafka records, adding batch and origin headers if ``batch`` is given.

        Kafka preserves per-key order only within one producer, so a key is never split across tasks.
        """
        partition_key = coalesce(
            col("msg_key"), xxhash64("sequence", "payload").cast("string")
        )
        sorted_df = messages.repartition("topic", partition_key).sortWithinPartitions(
            "origin", "sequence"
        )
        columns = [
            col("topic"),
            col("msg_key").alias("key"),
            col("payload").alias("value"),
        ]
        if batch:
            headers = create_map(
                lit("batch"),
                lit(batch),
                lit("origin"),
                to_json("origin", _MICROSECOND_TIMESTAMP_OPTIONS),
            )
            columns.append(
                map_entries(headers.cast("map<string, binary>")).alias("headers")
            )
        return sorted_df.select(*columns)

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Publish each message to the topic in its ``topic`` column."""
        self.as_records(messages, batch).write.format("kafka").options(
            **self.writer_options
        ).save()
