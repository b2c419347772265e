"""Helpers for watermarking and state eviction in stateful streams."""

import uuid
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_millis,
    try_multiply,
    unix_micros,
    when,
)

from tillstream.functions.calendar import DAY_MS, period_start
from tillstream.operators.records import create_single_row_df
from tillstream.schemas import TIMESTAMP, build_schema
from tillstream.sources.append_table import AppendTable
from tillstream.sources.streams import OUT_OF_ORDER_TOLERANCE, open_stream

# Maximum allowed difference, in either direction, between a view's device timestamp and its arrival time.
CLOCK_SKEW_TOLERANCE = timedelta(hours=24)
# Maximum lag of an accepted view's event time behind the latest arrival time.
VIEW_LATENESS = CLOCK_SKEW_TOLERANCE + OUT_OF_ORDER_TOLERANCE

_MAX_TIMESTAMP_MS = 2_500_000 * DAY_MS
_END_MARKER_SCHEMA = build_schema(ended_at=TIMESTAMP)


def to_milliseconds(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as a Spark interval string."""
    return f"{to_milliseconds(duration)} milliseconds"


def filter_on_time_views(views: DataFrame) -> DataFrame:
    """Keep views within the clock skew tolerance, whose state has not yet been evicted when they arrive."""
    arrival_us = unix_micros("arrived_at")
    tolerance_us = to_milliseconds(CLOCK_SKEW_TOLERANCE) * 1000
    return views.where(
        try_multiply("ts", lit(1000)).between(
            arrival_us - tolerance_us, arrival_us + tolerance_us
        )
    )


def with_event_time(
    watermarked_df: DataFrame, column_name: str, event_time: Column
) -> DataFrame:
    """Replace ``arrived_at`` with an ``event_time`` column that inherits its watermark.

    State is then evicted when the arrival-time watermark passes its event time. A watermark on device
    timestamps would also have to allow for clocks that run ahead, retaining all state a day longer.
    """
    # Spark identifies the watermark column by its metadata. Referencing arrived_at prevents filters
    # on the new column from being pushed below the watermark operator and hiding rows from it.
    metadata = watermarked_df.schema["arrived_at"].metadata
    event_time_col = when(col("arrived_at").isNotNull(), event_time).alias(
        column_name, metadata=metadata
    )
    return watermarked_df.select(
        *watermarked_df.drop("arrived_at").columns, event_time_col
    )


def deduplicate_per_period(
    views: DataFrame,
    period: timedelta,
    timezone: str,
    key_columns: Sequence[str],
    *aggregations: Column,
) -> DataFrame:
    """Emit each key once per hour or day of ``ts``, in the batch where it first appears. Requires update mode.

    Deduplicates with an aggregation, which unlike ``dropDuplicates`` combines a hot key's rows in
    each task before the shuffle. A key is new if all its rows have the same batch timestamp, which
    Spark checkpoints and reuses when a batch is retried. A period's state is evicted once no
    on-time view can fall within it.
    """
    watermarked_views = views.withWatermark(
        "arrived_at", to_interval_string(VIEW_LATENESS + period)
    )
    aggregated_df = (
        with_event_time(
            watermarked_views,
            "_period",
            period_start(col("ts"), to_milliseconds(period), timezone),
        )
        .withColumn("_batch", current_timestamp())
        .groupBy("_period", *key_columns)
        .agg(
            F.min("_batch").alias("_first"),
            F.max("_batch").alias("_last"),
            *aggregations,
        )
    )
    return aggregated_df.where(col("_first") == col("_last")).drop(
        "_period", "_first", "_last"
    )


class EndOfInputMarker:
    """A marker in a job's checkpoint directory signaling that no more rows will arrive.

    Watermarks only advance when rows arrive, so a job would otherwise retain its last day of state forever.
    After :meth:`announce`, the next batch flushes all pending state, and the job accepts no further rows.
    """

    def __init__(self, spark: SparkSession, progress: str):
        self._notices = AppendTable(
            spark, f"{progress}/end_of_input", _END_MARKER_SCHEMA
        ).create()

    def announce(self) -> None:
        """Write the end-of-input marker. Call again if the job was stopped before it flushed all state."""
        marker_df = create_single_row_df(self._notices.spark).select(
            _max_timestamp().alias("ended_at")
        )
        self._notices.append(marker_df, uuid.uuid4().hex)

    def watermark(
        self, stream: DataFrame, column_name: str, delay: timedelta
    ) -> DataFrame:
        """Set a watermark on ``column_name`` that the end-of-input marker advances to the far future."""
        marker_stream = open_stream(
            stream.sparkSession, self._notices.path, _END_MARKER_SCHEMA
        ).toDF(column_name)
        is_data_row = col(column_name) < _max_timestamp()
        # The marker row is null in all other columns, so the state schema must be nullable from the start.
        nullable_df = stream.withColumns(
            {name: when(is_data_row, col(name)) for name in stream.columns}
        )
        watermarked_df = nullable_df.unionByName(
            marker_stream, allowMissingColumns=True
        ).withWatermark(column_name, to_interval_string(delay))
        return watermarked_df.where(is_data_row)


def _max_timestamp() -> Column:
    return timestamp_millis(lit(_MAX_TIMESTAMP_MS))
