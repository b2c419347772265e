"""Publish rows as JSON messages to Kafka or to file-backed topics."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    desc,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillstream.functions import payloads
from tillstream.operators.joins import lookup
from tillstream.operators.sequences import Sequences
from tillstream.schemas import LONG, ORIGIN, FORWARDED_MESSAGE, STRING, build_schema
from tillstream.sources import folders, kafka
from tillstream.sources.append_table import AppendTable
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.streams import resume_topic

_PARTITION = build_schema(topic=STRING, partition=LONG)
_STORED_MESSAGE = build_schema(
    FORWARDED_MESSAGE, _PARTITION, msg_key=STRING, sequence=LONG
)
_LAST_OFFSET = build_schema(_PARTITION, last_offset=LONG)


class Topics(Protocol):
    """Interface for publishing and consuming the messages built by :func:`to_outgoing_messages`."""

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Publish a batch of messages, identified by ``batch``."""

    def stream(self, topic: str, offsets: Mapping[int, int]) -> DataFrame:
        """Stream a topic's messages and origin metadata, starting at the given partition offsets."""


def to_outgoing_messages(
    df: DataFrame,
    topic: str | Column,
    payload: Sequence[str] | Column,
    sequence_col: str,
    key: str | None = None,
) -> DataFrame:
    """Convert rows to messages. ``payload`` is the columns to encode, or a JSON column; ``sequence_col`` sets the order per key."""
    return df.select(
        lit(topic).alias("topic"),
        (col(key) if key else lit(None)).cast("string").alias("msg_key"),
        (payload if isinstance(payload, Column) else payloads.encode(*payload)).alias(
            "payload"
        ),
        col(sequence_col).alias("sequence"),
        lit(None).cast(ORIGIN).alias("origin"),
        xxhash64(sequence_col).alias("lot"),
    )


def to_forwarded_messages(
    df: DataFrame, topic: Column, payload: Column, partition_key: Column
) -> DataFrame:
    """Convert rows extracted from incoming messages to unkeyed messages, preserving source order and arrival time.

    In file-backed topics, messages with the same ``partition_key`` share a partition, so consumers read them in order.
    """
    origin = struct(*ORIGIN.names)
    return df.select(
        topic.alias("topic"),
        lit(None).cast("string").alias("msg_key"),
        payload.alias("payload"),
        col("msg_offset").alias("sequence"),
        origin.alias("origin"),
        when(partition_key.isNull(), xxhash64(origin))
        .otherwise(xxhash64(partition_key))
        .alias("lot"),
    )


class FileTopics:
    """File-backed topics in ``<root>/topic=<name>/partition=<n>/``, readable by any job that consumes messages."""

    def __init__(self, spark: SparkSession, root: str, partitions: int = 4):
        if partitions < 1:
            raise ValueError(f"a topic needs at least one partition, got {partitions}")
        self.partitions = partitions
        self._table = AppendTable(
            spark, root, _STORED_MESSAGE, tuple(_PARTITION.names)
        ).create()
        self._ends = KeyedTable(
            spark,
            f"{root}/_ends",
            _LAST_OFFSET,
            _PARTITION.names,
            prefer=[desc("last_offset")],
        ).create()

    def location(self, topic: str) -> str:
        """Return the source path of a topic."""
        return f"{self._table.path}/topic={topic}"

    def read(self, topic: str | None = None) -> DataFrame:
        """Read the messages of one topic, or of all topics if none is given."""
        messages = self._table.read().drop("partition")
        return messages if topic is None else messages.where(col("topic") == topic)

    def stream(self, topic: str, offsets: Mapping[int, int]) -> DataFrame:
        """Stream a topic's messages and origin metadata, starting at the given partition offsets."""
        folders.create(self._table.spark, self.location(topic))
        return resume_topic(
            self._table.spark, self.location(topic), offsets, schema=FORWARDED_MESSAGE
        )

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Append messages at the next offsets. Publishing is idempotent per batch.

        Messages with the same key share a partition, in ``sequence`` order; unkeyed messages are
        distributed evenly. Offsets are assigned and rows written in parallel, even with few partitions.
        A failed batch must be retried before the next one is published.
        """
        partition_hash = when(col("msg_key").isNull(), col("lot")).otherwise(
            xxhash64("msg_key")
        )
        partitioned = messages.withColumn(
            "partition", pmod(partition_hash, self.partitions)
        )
        partition_cols = _PARTITION.names
        numbered = (
            Sequences.of(partitioned, partition_cols, ["origin", "sequence"])
            .scan(totals={"nth": lit(1)})
            .rows
        )
        position_cols = {
            "partition_id": col("partition"),
            "msg_offset": coalesce("last_offset", lit(-1)) + col("nth"),
            "arrived_at": coalesce("origin.arrived_at", current_timestamp()),
        }
        self._table.append(
            lookup(numbered, self._ends.read(), partition_cols).withColumns(
                position_cols
            ),
            batch,
        )
        published = self._table.read_batch(batch)
        self._ends.upsert(
            published.groupBy(*partition_cols).agg(
                F.max("msg_offset").alias("last_offset")
            )
        )


def open_topics(spark: SparkSession, location: str, partitions: int = 4) -> Topics:
    """Return Kafka topics for ``kafka://host:port``, or file-backed topics for a directory."""
    if location.startswith(kafka.SCHEME):
        return kafka.KafkaTopics(spark, location, partitions)
    return FileTopics(spark, location, partitions)
