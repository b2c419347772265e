"""Consumer group offsets and lag per topic partition."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    current_timestamp,
    lit,
    size,
    struct,
    when,
)

from tillstream.operators.joins import lookup
from tillstream.session import materialize

_OFFSET_KEY = ["topic", "group_id", "partition_id"]


def get_current_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's latest committed offset per partition, which may not be the highest after a rewind."""
    return commits.groupBy(*_OFFSET_KEY).agg(
        F.max(struct("saved_at", "next_offset"))["next_offset"].alias("next_offset")
    )


def get_group_offsets(commits: DataFrame, group_id: str, topic: str) -> dict[int, int]:
    """Return a consumer group's next offset for each partition of a topic."""
    group_commits = commits.where(
        (col("group_id") == group_id) & (col("topic") == topic)
    )
    return dict(
        get_current_offsets(group_commits)
        .select("partition_id", "next_offset")
        .collect()
    )


def get_offsets_to_commit(
    messages: DataFrame, group_id: str, topic: str | Column
) -> DataFrame:
    """Return the offsets for a consumer group to commit after processing ``messages``."""
    by_partition = messages.groupBy(lit(topic).alias("topic"), "partition_id")
    end_offsets = by_partition.agg((F.max("msg_offset") + 1).alias("next_offset"))
    return end_offsets.withColumns(
        {"group_id": lit(group_id), "saved_at": current_timestamp()}
    )


def compute_consumer_lag(
    topics: Mapping[str, DataFrame], commits: DataFrame
) -> DataFrame:
    """Compute each partition's offset range and the number of unread messages per consumer group.

    Offsets can have gaps, so lag is computed by counting messages. The committed offsets of N groups
    split a partition into at most N + 1 segments, and a single scan counts the messages in each.
    """
    partition_keys = ["topic", "partition_id"]
    messages = reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("topic"), "partition_id", "msg_offset")
            for name, df in topics.items()
        ),
    )
    # Materialize the offsets so Spark knows they are small enough to broadcast, avoiding a shuffle of the messages.
    offsets = materialize(get_current_offsets(commits))
    boundaries = offsets.groupBy(*partition_keys).agg(
        collect_set("next_offset").alias("marks")
    )
    segment_index = size(
        F.filter("marks", lambda boundary: boundary <= col("msg_offset"))
    )
    segments = (
        lookup(messages, boundaries, partition_keys)
        .groupBy(*partition_keys, segment_index.alias("stretch"))
        .agg(
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            count("*").alias("held"),
        )
    )
    group_segments = segments.join(
        offsets.select("topic", "group_id").distinct(), "topic"
    ).join(offsets, _OFFSET_KEY, "left")
    is_consumed = col("first") < col("next_offset")
    return group_segments.groupBy(*_OFFSET_KEY).agg(
        F.min("first").alias("from_offset"),
        (F.max("last") + 1).alias("until_offset"),
        F.sum("held").alias("messages"),
        F.max("next_offset").alias("next_offset"),
        F.sum(when(is_consumed, 0).otherwise(col("held"))).alias("unread"),
    )
