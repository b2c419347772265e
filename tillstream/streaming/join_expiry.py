"""Streaming job that finds order headers and lines that expired from join state without a match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.joins import lookup
from tillstream.plans import orders
from tillstream.schemas import LONG, STRING, build_schema
from tillstream.sources.append_table import AppendTable
from tillstream.sources.streams import Source
from tillstream.streaming.order_join import (
    DEFAULT_SALTING,
    open_order_streams,
    join_order_streams,
    start_join_job,
)
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger
from tillstream.streaming.spread import Spread
from tillstream.streaming.state import EndOfInputMarker


def start_join_expiry(
    spark: SparkSession,
    headers: Source,
    lines: Source,
    target: str,
    progress: str,
    spread: Spread = DEFAULT_SALTING,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Record the headers and lines that expired unmatched; :func:`read_unmatched_rows` reports them.

    Signal the :class:`EndOfInputMarker` for ``progress`` to flush the rows still in join state.
    """
    outcome_table = _outcome_table(spark, target).create()
    spread = spread.pinned(spark, progress)

    def process_batch(joined: DataFrame, batch_id: str) -> None:
        outcome_table.append(_classify_join_outcomes(joined, spread), batch_id)

    header_stream, line_stream = open_order_streams(spark, headers, lines)
    header_ids = orders.prepare_headers(header_stream).select("order_id", "arrived_at")
    line_ids = orders.prepare_lines(line_stream).select(
        "detail_id", "order_id", "arrived_at"
    )
    joined = join_order_streams(
        header_ids, line_ids, spread, "full_outer", EndOfInputMarker(spark, progress)
    )
    return start_join_job(
        "join-expiry",
        joined,
        header_stream,
        line_stream,
        process_batch,
        target,
        progress,
        trigger,
    )


def read_unmatched_rows(spark: SparkSession, target: str) -> DataFrame:
    """Read unmatched rows with a reason: ``expired`` if the other side was seen at any other time, else ``missing``."""
    outcomes = _outcome_table(spark, target).read()
    side = col("side")
    seen_sides = outcomes.groupBy("order_id").agg(
        bool_or(side != "line").alias("header_seen"),
        bool_or(side != "header").alias("line_seen"),
    )
    other_side_seen = when(side == "line", col("header_seen")).otherwise(
        col("line_seen")
    )
    unmatched = lookup(
        outcomes.where(side != "paired").distinct(), seen_sides, "order_id"
    )
    return unmatched.select(
        *outcomes.columns,
        when(other_side_seen, "expired").otherwise("missing").alias("reason"),
    )


def _outcome_table(spark: SparkSession, target: str) -> AppendTable:
    return AppendTable(
        spark,
        f"{target}/join_outcomes",
        build_schema(side=STRING, id=LONG, order_id=LONG),
    )


def _classify_join_outcomes(joined: DataFrame, spread: Spread) -> DataFrame:
    """Classify an outer join batch by ``side``: ``header`` or ``line`` if unmatched, ``paired`` for a matched order."""

    def to_outcomes(
        df: DataFrame, side: str, id_col: str, order_id_col: str
    ) -> DataFrame:
        return df.select(
            lit(side).alias("side"),
            col(id_col).alias("id"),
            col(order_id_col).alias("order_id"),
        )

    has_header = col("header_id").isNotNull()
    has_line = col("detail_id").isNotNull()
    # All salted copies of a header expire in the same batch; it is unmatched only if no copy matched.
    unmatched_salt_counts = (
        joined.where(~has_line).groupBy("header_id", "header_at").count()
    )
    unmatched_headers = unmatched_salt_counts.where(
        col("count") == spread.slot_count(col("header_id"))
    )
    return (
        to_outcomes(unmatched_headers, "header", "header_id", "header_id")
        .union(to_outcomes(joined.where(~has_header), "line", "detail_id", "order_id"))
        .union(
            to_outcomes(
                joined.where(has_header & has_line), "paired", "order_id", "order_id"
            ).distinct()
        )
    )
