"""Streaming job that maintains the current state of every non-deleted order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.ranking import first_per_key
from tillstream.plans import changes, row_history
from tillstream.schemas import MESSAGE
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.streams import Source, open_stream
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start_job


def order_state_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table holding the latest state of each non-deleted order."""
    return KeyedTable(
        spark,
        f"{target}/order_state",
        row_history.ORDER_STATE_SCHEMA,
        ["id"],
        prefer=changes.latest_first_sort_keys(),
    )


def start_order_state(
    spark: SparkSession,
    source: Source,
    target: str,
    progress: str,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Apply order inserts, updates and deletes from the CDC stream to the order state table.

    Rows and tombstones store the position of their change event, so replayed or out-of-order
    events cannot restore a stale version or a deleted order.
    """
    table = order_state_table(spark, target).create()

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        table.upsert(
            first_per_key(batch_df, ["id"], changes.latest_first_sort_keys()),
            deleted=col("last_op") == "D",
        )

    stream = row_history.parse_order_states(open_stream(spark, source, MESSAGE))
    return start_job("order-state", stream, upsert_batch, progress, trigger)
