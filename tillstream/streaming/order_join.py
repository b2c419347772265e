"""Stream-stream join of order headers and order lines, which may arrive in either order."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.calendar import day_or_today
from tillstream.operators.ranking import first_per_key
from tillstream.plans import orders
from tillstream.schemas import (
    ORDER_HEADER_WITH_ARRIVAL,
    ORDER_LINE_WITH_ARRIVAL,
    TIMESTAMP,
    LONG,
    STRING,
    build_schema,
)
from tillstream.sources.append_table import AppendTable
from tillstream.sources.streams import OUT_OF_ORDER_TOLERANCE, Source, open_stream
from tillstream.streaming.runner import (
    LIVE_TRIGGER,
    BatchHandler,
    Trigger,
    start_stateful_job,
    get_late_event_watermark,
)
from tillstream.streaming.spread import Spread
from tillstream.streaming.state import EndOfInputMarker, to_interval_string
from tillstream.warehouse.tables import (
    daily_append_table,
    read_dimensions,
    wide_order_table,
)

# Maximum gap between the arrival times of a header and a line for them to be joined.
JOIN_WINDOW = timedelta(hours=24)
# A live job cannot predict which orders will be hot keys, so it salts all of them.
DEFAULT_SALTING = Spread(4)


def open_order_streams(
    spark: SparkSession, headers: Source, lines: Source
) -> tuple[DataFrame, DataFrame]:
    """Open the order header and order line streams."""
    return (
        open_stream(spark, headers, ORDER_HEADER_WITH_ARRIVAL, in_order=True),
        open_stream(spark, lines, ORDER_LINE_WITH_ARRIVAL, in_order=True),
    )


def join_order_streams(
    headers: DataFrame,
    lines: DataFrame,
    spread: Spread,
    how: str = "inner",
    end_marker: EndOfInputMarker | None = None,
) -> DataFrame:
    """Join each line to its header if they arrive within ``JOIN_WINDOW`` of each other.

    The join is salted: each line goes to one salt bucket, and its header is replicated to all of them.
    Headers are deduplicated first, because a duplicate header would match every line of the order,
    whereas a duplicate line adds only one row. Deduplication runs within each input partition and then
    globally, so a large number of duplicates never ends up in a single task.
    """

    def with_watermark(df: DataFrame, arrival_col: str) -> DataFrame:
        df = df.withColumnRenamed("arrived_at", arrival_col)
        return (
            end_marker.watermark(df, arrival_col, OUT_OF_ORDER_TOLERANCE)
            if end_marker
            else df.withWatermark(
                arrival_col, to_interval_string(OUT_OF_ORDER_TOLERANCE)
            )
        )

    renamed_headers = headers.withColumnRenamed("order_id", "header_id").withColumn(
        "split", spark_partition_id()
    )
    locally_deduped_headers = with_watermark(
        renamed_headers, "header_at"
    ).dropDuplicatesWithinWatermark(["header_id", "split"])
    deduped_headers = locally_deduped_headers.drop(
        "split"
    ).dropDuplicatesWithinWatermark(["header_id"])
    watermarked_lines = with_watermark(lines, "line_at")
    join_window = expr(f"INTERVAL {to_interval_string(JOIN_WINDOW)}")
    join_conditions = [
        col("order_id") == col("header_id"),
        col("line_slot") == col("header_slot"),
        col("line_at").between(
            col("header_at") - join_window, col("header_at") + join_window
        ),
    ]
    salted_lines = watermarked_lines.withColumn(
        "line_slot", spread.one_slot(col("order_id"), col("detail_id"))
    )
    salted_headers = deduped_headers.withColumn(
        "header_slot", spread.every_slot(col("header_id"))
    )
    # Drop the salt columns, or a plan that reads a cached batch twice would miss the cache and rerun the join.
    return salted_lines.join(salted_headers, join_conditions, how).drop(
        "line_slot", "header_slot"
    )


def start_wide_orders(
    spark: SparkSession,
    headers: Source,
    lines: Source,
    target: str,
    progress: str,
    dimensions: str | None = None,
    as_of: str | date | None = None,
    spread: Spread = DEFAULT_SALTING,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Start the job that maintains the wide order table, using user and province attributes as of join time."""

    def enrich(joined_df: DataFrame) -> DataFrame:
        return read_dimensions(spark, dimensions, needed_by=joined_df).enrich(
            joined_df, day_or_today(as_of)
        )

    return start_wide_order_upsert(
        *open_order_streams(spark, headers, lines),
        enrich,
        target,
        progress,
        spread,
        trigger,
    )


def start_wide_order_upsert(
    headers: DataFrame,
    lines: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    target: str,
    progress: str,
    spread: Spread,
    trigger: Trigger,
) -> StreamingQuery:
    """Apply ``enrich`` to each micro-batch of joined rows and upsert the result into the wide order table."""
    spark = headers.sparkSession
    table = wide_order_table(spark, target).create()

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        table.upsert(
            orders.to_stored_wide_orders(
                first_per_key(enrich(batch_df), ["detail_id"], ["header_at", "line_at"])
            )
        )

    joined_df = join_order_streams(
        orders.prepare_headers(headers),
        orders.prepare_lines(lines),
        spread.pinned(spark, progress),
    )
    return start_join_job(
        "wide-orders",
        joined_df,
        headers,
        lines,
        upsert_batch,
        target,
        progress,
        trigger,
    )


def late_rows_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table of rows that arrived too late to be joined, each stored in full as JSON."""
    return daily_append_table(
        spark,
        f"{target}/late_order_rows",
        build_schema(side=STRING, id=LONG, arrived_at=TIMESTAMP, row=STRING),
    )


def start_join_job(
    name: str,
    joined_df: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    handler: BatchHandler,
    target: str,
    progress: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Pass each micro-batch of a stream-stream join to ``handler`` and write late rows to :func:`late_rows_table`.

    Spark only reports a count of dropped late rows. To capture them, both input streams are unioned
    with the join output and compared against the join's watermark.
    """
    spark = joined_df.sparkSession
    input_streams = {"header": headers, "line": lines}
    late_table = late_rows_table(spark, target).create()
    arrival_time = coalesce("header.arrived_at", "line.arrived_at")
    late_row_columns = {
        "side": when(col("header").isNull(), "line").otherwise("header"),
        "id": coalesce("header.id", "line.id"),
        "arrived_at": arrival_time,
        "row": coalesce(to_json("header"), to_json("line")),
    }

    def is_joined_or_late(batch_name: str) -> Column:
        return arrival_time.isNull() | (
            arrival_time <= get_late_event_watermark(spark, progress, batch_name)
        )

    def route_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not (late_df := batch_df.where(arrival_time.isNotNull())).isEmpty():
            late_table.append(late_df.withColumns(late_row_columns), batch_name)
        handler(batch_df.where(arrival_time.isNull()).drop(*input_streams), batch_name)

    for side, stream in input_streams.items():
        joined_df = joined_df.unionByName(
            stream.select(struct("*").alias(side)), allowMissingColumns=True
        )
    return start_stateful_job(
        name, joined_df, route_batch, progress, trigger, wanted=is_joined_or_late
    )
