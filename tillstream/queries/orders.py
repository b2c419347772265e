"""Queries that join order headers and lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.plans import order_inserts, orders
from tillstream.plans.dimensions import find_missing_keys
from tillstream.queries.defaults import AS_OF, SALE_DAY
from tillstream.session import create_scratch_dir
from tillstream.sources.tables import read_topic, table_path
from tillstream.sources.topics import FileTopics, Topics
from tillstream.streaming.chains import run_chain, trade_chain
from tillstream.streaming.join_expiry import start_join_expiry, read_unmatched_rows
from tillstream.streaming.order_join import start_wide_orders
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, await_termination
from tillstream.streaming.state import EndOfInputMarker
from tillstream.warehouse.backfill import (
    backfill_wide_orders,
    backfill_wide_orders_from_changes,
)
from tillstream.warehouse.inputs import read_input, read_inputs
from tillstream.warehouse.serving import Dashboard
from tillstream.warehouse.tables import read_dimensions, wide_order_table

_LINE_SUMMARY_COLUMNS = ("detail_id", "order_id", "sku_name", "split_total_amount")
_HEADER_SUMMARY_COLUMNS = (
    "order_status",
    "create_date",
    "user_gender",
    "province_name",
)


def _read_order_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "order_info", "order_detail")


def stream_order_wide(
    spark: SparkSession, data_dir: str, as_of: str | date = AS_OF
) -> DataFrame:
    """Replay headers and lines through the stream join in arrival order and return the wide order table."""
    target = create_scratch_dir(spark)
    headers, lines = _read_order_inputs(spark, data_dir)
    replay = Replay({"headers": headers, "lines": lines})
    locations = (
        replay.source("headers"),
        replay.source("lines"),
        target,
        f"{target}/progress",
    )
    replay.run(
        lambda: await_termination(
            start_wide_orders(
                spark, *locations, data_dir, as_of, trigger=AVAILABLE_NOW_TRIGGER
            )
        )
    )
    return wide_order_table(spark, target).read().drop("missing")


def stream_join_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers and lines left unmatched after the stream join's 24-hour window."""
    target = create_scratch_dir(spark)
    headers, lines = _read_order_inputs(spark, data_dir)
    replay = Replay({"headers": headers, "lines": lines})
    sources = (replay.source("headers"), replay.source("lines"))
    checkpoint_dir = f"{target}/progress"
    replay.run(
        lambda: await_termination(
            start_join_expiry(
                spark, *sources, target, checkpoint_dir, trigger=AVAILABLE_NOW_TRIGGER
            )
        ),
        at_end=EndOfInputMarker(spark, checkpoint_dir).announce,
    )
    return read_unmatched_rows(spark, target)


def raw_changes_to_order_wide(
    spark: SparkSession, data_dir: str, as_of: str | date = AS_OF
) -> DataFrame:
    """Run the trade chain on the raw CDC topic and return the summary columns of the wide order table."""
    target = create_scratch_dir(spark)
    _replay_trade_chain(spark, data_dir, target, as_of)
    return (
        wide_order_table(spark, target)
        .read()
        .select(*_LINE_SUMMARY_COLUMNS, *_HEADER_SUMMARY_COLUMNS)
    )


def fact_topic_handoff(
    spark: SparkSession, data_dir: str, as_of: str | date = AS_OF
) -> DataFrame:
    """Run the trade chain with one topic per table and operation, and reconcile every published message."""
    target = create_scratch_dir(spark)
    topics = FileTopics(spark, f"{target}/topics")
    _replay_trade_chain(spark, data_dir, target, as_of, topics)
    return order_inserts.reconcile_published_facts(
        topics.read(), wide_order_table(spark, target).read()
    )


def _replay_trade_chain(
    spark: SparkSession,
    data_dir: str,
    target: str,
    as_of: str | date,
    topics: Topics | None = None,
) -> None:
    replay = Replay({"changes": read_input(spark, data_dir, "db_changes")})
    rules_path = table_path(data_dir, "route_rules")
    chain = trade_chain(
        spark,
        replay.source("changes"),
        rules_path,
        target,
        f"{target}/progress",
        as_of,
        topics=topics,
    )
    replay.run(lambda: run_chain(chain, AVAILABLE_NOW_TRIGGER))


def raw_changes_backfill(
    spark: SparkSession, data_dir: str, as_of: str | date = AS_OF
) -> DataFrame:
    """Backfill the wide order table from CDC events in one batch, including lines too late for the stream join."""
    messages = read_topic(spark, data_dir, "db_changes")
    rules = read_input(spark, data_dir, "route_rules")
    table = backfill_wide_orders_from_changes(
        messages, rules, create_scratch_dir(spark), as_of
    )
    return table.read().select(*_LINE_SUMMARY_COLUMNS, *_HEADER_SUMMARY_COLUMNS)


def order_wide_backfill(
    spark: SparkSession, data_dir: str, as_of: str | date = AS_OF
) -> DataFrame:
    """Backfill the full history of the wide order table, including lines too late for the stream join."""
    dimensions = read_dimensions(spark, data_dir)
    table = backfill_wide_orders(
        *_read_order_inputs(spark, data_dir),
        create_scratch_dir(spark),
        dimensions,
        as_of,
    )
    return table.read().drop("missing")


def scan_day(
    spark: SparkSession, data_dir: str, day: str | date = SALE_DAY
) -> DataFrame:
    """Read one day of the stored wide order table without scanning the other date partitions."""
    target = create_scratch_dir(spark)
    backfill_wide_orders(
        *_read_order_inputs(spark, data_dir),
        target,
        read_dimensions(spark, data_dir),
        AS_OF,
    )
    return Dashboard(spark, target).order_lines(day)


def order_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of order headers and lines."""
    return orders.full_join_headers_and_lines(*_read_order_inputs(spark, data_dir))


def order_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose header total does not reconcile with their lines."""
    return orders.find_amount_mismatches(*_read_order_inputs(spark, data_dir))


def dimension_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and province IDs referenced by page views or orders but missing from the dimensions."""
    dimensions = read_dimensions(spark, data_dir)

    def find_missing_keys_for_table(fact_table: str, id_column: str) -> DataFrame:
        missing_keys = find_missing_keys(
            read_input(spark, data_dir, fact_table), id_column, dimensions
        )
        return missing_keys.select(lit(fact_table).alias("fact_table"), "*")

    return find_missing_keys_for_table("page_log", "log_id").union(
        find_missing_keys_for_table("order_info", "id")
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile page view arrival delays and header-line join wait times, for sizing streaming state."""
    return orders.profile_delays(
        read_input(spark, data_dir, "page_log"), *_read_order_inputs(spark, data_dir)
    )


def order_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the channel of the buyer's latest visit in the preceding seven days."""
    return orders.attribute_to_visits(
        *read_inputs(spark, data_dir, "order_info", "page_log")
    )
