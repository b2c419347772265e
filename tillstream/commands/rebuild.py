"""Commands that backfill stored tables from a directory of input tables or from the warehouse itself."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.tables import read_topic
from tillstream.warehouse import backfill
from tillstream.warehouse.inputs import read_input, read_inputs
from tillstream.warehouse.tables import read_dimensions


def daily_actives(
    spark: SparkSession,
    data_dir: str,
    target: str,
    as_of: str | None = None,
    day: str | None = None,
) -> None:
    """Backfill the daily-active table from page view history, for one day or all days."""
    views = read_input(spark, data_dir, "page_log")
    backfill.backfill_daily_actives(
        views, target, read_dimensions(spark, data_dir), as_of, day
    )


def wide_orders(
    spark: SparkSession,
    data_dir: str,
    target: str,
    as_of: str | None = None,
    day: str | None = None,
) -> None:
    """Backfill the wide order table for one day or all days, using the current user and province dimensions."""
    headers, lines = read_inputs(spark, data_dir, "order_info", "order_detail")
    backfill.backfill_wide_orders(
        headers, lines, target, read_dimensions(spark, data_dir), as_of, day
    )


def rebuild_wide_orders(
    spark: SparkSession, data_dir: str, target: str, as_of: str | None = None
) -> None:
    """Rebuild the wide order table from archived CDC messages, using dimension attributes as of each order."""
    messages = read_topic(spark, data_dir, "db_changes")
    rules = read_input(spark, data_dir, "route_rules")
    backfill.backfill_wide_orders_from_changes(messages, rules, target, as_of)


def log_findings(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Store the log messages that produce no events, and return their counts by reason."""
    return (
        backfill.validate_logs(read_topic(spark, data_dir, "app_log"), target)
        .read()
        .groupBy("reason")
        .count()
    )
