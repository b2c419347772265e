"""Streaming job that resumes from a consumer group's offsets and ingests the topic into a landing table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.plans import offsets
from tillstream.schemas import MESSAGE, SAVED_OFFSET
from tillstream.sources import folders
from tillstream.sources.streams import Source, resume_topic
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start_job
from tillstream.warehouse.tables import daily_append_table


class LandingTables:
    """Output tables of the landing job: ingested messages and the consumer group's committed offsets."""

    def __init__(self, spark: SparkSession, target: str):
        self.messages = daily_append_table(spark, f"{target}/landed", MESSAGE).create()
        self.offsets = daily_append_table(
            spark, f"{target}/saved_offsets", SAVED_OFFSET
        ).create()


def start_landing(
    spark: SparkSession,
    source: Source,
    target: str,
    progress: str,
    saved_offsets: str,
    group: str,
    topic: str,
    launched_at: datetime | None = None,
    partitions: int = 1,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Resume from a consumer group's offsets and ingest every unconsumed message exactly once.

    Each partition starts at the group's latest offset in ``saved_offsets`` or, if it has none, with the
    messages arriving at or after ``launched_at`` (default: now). Both are fixed on the first run.
    After each batch, the group's next offsets are committed for other consumers and for lag reports.
    For a Kafka topic whose last partitions have no saved offset, pass the number of ``partitions``.
    """
    tables = LandingTables(spark, target)
    start_state_path = f"{target}/takeover.json"
    if not folders.exists(spark, start_state_path):
        committed_offsets = offsets.get_group_offsets(
            spark.read.schema(SAVED_OFFSET).parquet(saved_offsets), group, topic
        )
        folders.read_or_init_json_value(
            spark,
            start_state_path,
            [
                list(committed_offsets.items()),
                (launched_at or datetime.now(UTC)).isoformat(),
            ],
        )
    offset_pairs, launch_time = folders.read_json_value(spark, start_state_path)
    starting_offsets = dict(offset_pairs)
    should_ingest = col("partition_id").isin(list(starting_offsets)) | (
        col("arrived_at") >= datetime.fromisoformat(launch_time)
    )

    def process_batch(messages: DataFrame, batch_id: str) -> None:
        tables.messages.append(messages, batch_id)
        tables.offsets.append(
            offsets.get_offsets_to_commit(
                tables.messages.read_batch(batch_id), group, topic
            ),
            batch_id,
        )

    stream = resume_topic(spark, source, starting_offsets, partitions).where(
        should_ingest
    )
    return start_job("landing", stream, process_batch, progress, trigger)
