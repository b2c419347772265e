"""Reconstruct the row history of a database table from its change data capture (CDC) messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, unix_micros, unix_millis

from tillstream.operators.sequences import Sequences
from tillstream.plans.changes import parse_table_changes
from tillstream.schemas import (
    DOUBLE,
    HEADER_TABLE,
    LONG,
    MESSAGE_ORDER_COLUMNS,
    MESSAGE_POSITION,
    STRING,
    build_schema,
    build_string_schema,
)
from tillstream.session import materialize

_ORDER_FIELDS = build_schema(
    id=LONG,
    order_status=STRING,
    create_time=STRING,
    operate_time=STRING,
    total_amount=DOUBLE,
)
ORDER_STATE_SCHEMA = build_schema(_ORDER_FIELDS, MESSAGE_POSITION, last_op=STRING)


def parse_row_states(
    messages: DataFrame, table: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the row state after each change: ``id`` and the attributes as strings, plus ``is_deleted``."""
    changes = parse_table_changes(
        messages, table, build_string_schema("id", *attributes)
    ).dropna(subset="id")
    return changes.select(
        "id",
        *attributes,
        *MESSAGE_ORDER_COLUMNS,
        (col("op") == "D").alias("is_deleted")
    )


def parse_order_states(messages: DataFrame) -> DataFrame:
    """Return the state after each change for orders with an integer id. Deletes have ``last_op`` set to D."""
    changes = parse_table_changes(messages, HEADER_TABLE, _ORDER_FIELDS).dropna(
        subset="id"
    )
    return (
        changes.withColumnRenamed("op", "last_op")
        .fillna(0, ["total_amount"])
        .select(*ORDER_STATE_SCHEMA.names)
    )


def build_scd2_history(
    messages: DataFrame, table: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of each row, with validity intervals in epoch milliseconds."""
    tracked_columns = [*attributes, "is_deleted"]
    valid_from = unix_millis("arrived_at")
    state_changes = _detect_state_changes(
        parse_row_states(messages, table, attributes), tracked_columns
    )
    versions = state_changes.scan(
        totals={"version": lit(1)}, following={"valid_to": valid_from}
    ).rows
    return versions.select(
        "id",
        col("version").cast("int"),
        *tracked_columns,
        valid_from.alias("valid_from"),
        "valid_to"
    )


def summarize_status_transitions(messages: DataFrame) -> DataFrame:
    """Count order status transitions, with the mean and maximum time spent in the previous status."""
    states = parse_row_states(messages, HEADER_TABLE, ["order_status"])
    valid_states = states.where(~col("is_deleted") & col("order_status").isNotNull())
    current_state = struct(
        col("order_status").alias("status"), unix_micros("arrived_at").alias("at")
    )
    transitions = (
        _detect_state_changes(valid_states, ["order_status"])
        .scan(previous={"left": current_state})
        .rows
    )
    seconds = (current_state["at"] - col("left.at")) / 1e6
    return (
        transitions.where(col("left").isNotNull())
        .groupBy(
            col("left.status").alias("from_status"),
            col("order_status").alias("to_status"),
        )
        .agg(
            count("*").alias("moves"),
            avg(seconds).alias("mean_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )


def _detect_state_changes(
    states: DataFrame, tracked_columns: Sequence[str]
) -> Sequences:
    """Keep the first state per id and each state that differs from the previous one, in message order."""
    state = struct(*tracked_columns)
    with_previous = Sequences.of(
        materialize(states), ["id"], MESSAGE_ORDER_COLUMNS
    ).scan(previous={"_before": state})
    return with_previous.where(~state.eqNullSafe(col("_before")))
