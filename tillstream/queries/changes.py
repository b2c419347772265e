"""Queries on the raw change data capture (CDC) topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.plans import changes, row_history
from tillstream.schemas import (
    MESSAGE_ID_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    ORDER_HEADER,
    ORDER_LINE,
)
from tillstream.session import create_scratch_dir
from tillstream.sources.tables import read_table, read_topic, table_path
from tillstream.streaming.order_state import order_state_table, start_order_state
from tillstream.streaming.router import start_router
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, await_termination
from tillstream.warehouse.backfill import TypedDimension
from tillstream.warehouse.tables import ChangeTables


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, "db_changes")


def stream_cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CDC router and return the fact and dimension records it wrote."""
    output_dir = create_scratch_dir(spark)
    source_path = table_path(data_dir, "db_changes")
    rules_path = table_path(data_dir, "route_rules")
    await_termination(
        start_router(
            spark,
            source_path,
            rules_path,
            output_dir,
            f"{output_dir}/progress",
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    tables = ChangeTables(spark, output_dir)
    columns = [*MESSAGE_ID_COLUMNS, "target", "op", "row_id", "data"]
    facts = tables.facts.read().select(lit("fact").alias("list_name"), *columns)
    return facts.union(tables.dimensions.read().select(lit("dim"), *columns))


def cdc_operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages routed to facts, routed to dimensions or dropped, per table and change type."""
    parsed_changes = changes.parse_changes(_read_messages(spark, data_dir))
    return changes.audit_routing(
        parsed_changes, read_table(spark, data_dir, "route_rules")
    )


def cdc_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's fields, value types and first/last seen times to detect schema drift."""
    return changes.profile_fields(
        changes.parse_changes(_read_messages(spark, data_dir))
    )


def decode_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order header inserts into typed records, each with a count of unparseable fields."""
    return changes.parse_inserts(
        _read_messages(spark, data_dir), "order_info", ORDER_HEADER
    )


def decode_line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order line inserts into typed records, each with a count of unparseable fields."""
    return changes.parse_inserts(
        _read_messages(spark, data_dir), "order_detail", ORDER_LINE
    )


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge CDC events into the user snapshot and return the updated dimension."""
    users = TypedDimension(
        spark,
        create_scratch_dir(spark),
        "user_info",
        ["gender", "birthday", "create_time"],
    )
    users.load_snapshot(read_table(spark, data_dir, "user_info"))
    users.merge(_read_messages(spark, data_dir))
    return users.read()


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of the user dimension for point-in-time joins."""
    return row_history.build_scd2_history(
        _read_messages(spark, data_dir), "user_info", ["gender", "birthday"]
    )


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all inserts, updates and deletes and return the current state of each non-deleted order."""
    output_dir = create_scratch_dir(spark)
    await_termination(
        start_order_state(
            spark,
            table_path(data_dir, "db_changes"),
            output_dir,
            f"{output_dir}/progress",
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    orders = order_state_table(spark, output_dir).read()
    return orders.select(
        "id", "last_op", *orders.drop("id", "last_op", *MESSAGE_ORDER_COLUMNS).columns
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and durations of order status transitions."""
    return row_history.summarize_status_transitions(_read_messages(spark, data_dir))
