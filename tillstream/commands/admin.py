"""Admin commands for managing routing lists, jobs and tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.streaming.state import EndOfInputMarker
from tillstream.warehouse.routing import RoutingLists
from tillstream.warehouse.tables import daily_active_table, wide_order_table


def edit_routes(
    spark: SparkSession,
    rules: str,
    load: str | None = None,
    add: Sequence[str] = (),
    remove: Sequence[str] = (),
) -> DataFrame:
    """Return the routing lists after optionally loading other lists and adding or removing TABLE:LIST pairs."""
    routing_lists = RoutingLists(spark, rules)
    if load:
        routing_lists.load(RoutingLists(spark, load).read())
    if add or remove:
        routing_lists.edit(
            *(
                [rule.rpartition(":")[::2] for rule in rule_specs]
                for rule_specs in (add, remove)
            )
        )
    return routing_lists.read()


def end_input(spark: SparkSession, progress: str) -> None:
    """Signal end of input to the sessions or join-expiry job so that it flushes its pending state."""
    EndOfInputMarker(spark, progress).announce()


def compact(spark: SparkSession, target: str, days: Sequence[str] = ()) -> list[str]:
    """Compact the serving tables and list superseded directories. Stop the jobs that write to the tables first."""
    tables = [
        table
        for table in (
            daily_active_table(spark, target),
            wide_order_table(spark, target),
        )
        if table.exists()
    ]
    for table in tables:
        table.compact(days or None)
    return [folder for table in tables for folder in table.superseded_folders()]
