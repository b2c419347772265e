"""Queries on the raw app event log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.operators.records import conform_to_schema
from tillstream.plans import log_reports, logs
from tillstream.schemas import INT, LONG, MESSAGE_ID_COLUMNS, STRING, build_schema
from tillstream.session import create_scratch_dir
from tillstream.sources.tables import read_table, read_topic, table_path
from tillstream.streaming.log_split import start_log_split
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, await_termination
from tillstream.warehouse.backfill import validate_logs
from tillstream.warehouse.tables import LogTables

_OUTPUT_SCHEMA = build_schema(
    route=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    pos=INT,
    mid=STRING,
    ts=LONG,
    item=STRING,
)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, "app_log")


def _read_parsed_logs(spark: SparkSession, data_dir: str, *sections: str) -> DataFrame:
    return logs.parse_logs(_read_messages(spark, data_dir), sections)


def stream_log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log splitter and return all output records, each tagged with its route."""
    output_dir = create_scratch_dir(spark)
    await_termination(
        start_log_split(
            spark,
            table_path(data_dir, "app_log"),
            output_dir,
            f"{output_dir}/progress",
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    tables = LogTables(spark, output_dir)
    outputs_by_route = {
        "page": tables.pages.read().withColumnRenamed("page_item", "item"),
        "display": tables.displays.read().withColumnRenamed("display_item", "item"),
        "action": tables.actions.read().withColumnRenamed("action_item", "item"),
        "start": tables.starts.read(),
        "error": tables.errors.read(),
        "reject": tables.rejects.read(),
    }
    conformed_dfs = (
        conform_to_schema(df.withColumn("route", lit(route)), _OUTPUT_SCHEMA)
        for route, df in outputs_by_route.items()
    )
    return reduce(DataFrame.union, conformed_dfs).fillna(0, ["pos"])


def log_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the flattened page view table from raw logs."""
    return logs.pages(_read_parsed_logs(spark, data_dir, "common", "page")).drop(
        "arrived_at"
    )


def log_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the impression table from raw logs, with one row per item shown on a page."""
    return logs.displays(
        _read_parsed_logs(spark, data_dir, "common", "page", "displays")
    ).drop("arrived_at")


def log_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the action table from raw logs, with one row per action on a page."""
    return logs.actions(
        _read_parsed_logs(spark, data_dir, "common", "page", "actions")
    ).drop("arrived_at")


def log_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the app launch table from raw logs."""
    return logs.starts(_read_parsed_logs(spark, data_dir, "common", "start")).drop(
        "arrived_at"
    )


def log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the error table from raw logs, keeping the full payload of each record that reports an error."""
    return logs.errors(_read_parsed_logs(spark, data_dir)).select(
        *MESSAGE_ID_COLUMNS, "payload"
    )


def log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that yield neither a page view nor a launch, with the rejection reason and raw payload."""
    rejects_table = validate_logs(
        _read_messages(spark, data_dir), create_scratch_dir(spark)
    )
    return rejects_table.read().select(*MESSAGE_ID_COLUMNS, "reason", "payload")


def error_rate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate per app version and operating system to identify faulty releases."""
    return log_reports.compute_error_rates(_read_messages(spark, data_dir))


def launch_ad_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach, skips and app load time per launch ad and entry point."""
    return log_reports.summarize_launch_ads(_read_messages(spark, data_dir))


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product click-through rates by display type and position, with a 30-minute attribution window."""
    return log_reports.compute_click_through_rates(_read_messages(spark, data_dir))


def sku_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions, product page views, cart adds and favourites per SKU."""
    return log_reports.compute_product_engagement(
        _read_messages(spark, data_dir), read_table(spark, data_dir, "sku_info")
    )
