"""Batch jobs that backfill warehouse tables from historical data. Reruns do not create duplicates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.functions.calendar import SHOP_TIMEZONE, day_or_today, parse_day
from tillstream.operators.ranking import first_per_key
from tillstream.operators.records import conform_to_schema
from tillstream.plans import activity, changes, logs, order_inserts, orders, row_history
from tillstream.plans.dimensions import Dimensions
from tillstream.schemas import (
    BOOLEAN,
    MESSAGE_ID_COLUMNS,
    MESSAGE_POSITION,
    DEAD_LETTER,
    build_schema,
    build_string_schema,
)
from tillstream.sources.keyed_table import KeyedTable
from tillstream.warehouse.tables import daily_active_table, wide_order_table


def backfill_daily_actives(
    views: DataFrame,
    target: str,
    dimensions: Dimensions,
    as_of: str | date | None = None,
    day: str | date | None = None,
    timezone: str = SHOP_TIMEZONE,
) -> KeyedTable:
    """Overwrite the daily-active partitions for ``day``, or for all days in ``views``. Input must cover complete days."""
    if day is not None:
        views = activity.filter_by_date_range(
            views, parse_day(day), parse_day(day), timezone
        )
    table = daily_active_table(views.sparkSession, target)
    visits = activity.get_first_daily_visits(views, timezone)
    table.replace_partitions(
        activity.to_daily_actives(
            dimensions.enrich(visits, day_or_today(as_of, timezone))
        )
    )
    return table


def backfill_wide_orders(
    headers: DataFrame,
    lines: DataFrame,
    target: str,
    dimensions: Dimensions,
    as_of: str | date | None = None,
    day: str | date | None = None,
) -> KeyedTable:
    """Overwrite the wide order partitions for ``day``, or for all days, including all late-arriving lines."""
    if day is not None:
        headers, lines = orders.filter_by_order_date(headers, lines, parse_day(day))
    table = wide_order_table(headers.sparkSession, target)
    table.replace_partitions(
        orders.build_wide_orders(headers, lines, dimensions, day_or_today(as_of))
    )
    return table


def backfill_wide_orders_from_changes(
    messages: DataFrame, rules: DataFrame, target: str, as_of: str | date | None = None
) -> KeyedTable:
    """Overwrite every wide order partition covered by a complete archive of raw CDC messages."""
    table = wide_order_table(messages.sparkSession, target)
    table.replace_partitions(
        order_inserts.build_wide_orders_from_changes(
            messages, rules, day_or_today(as_of)
        )
    )
    return table


def validate_logs(messages: DataFrame, target: str) -> KeyedTable:
    """Upsert raw messages that yield no page view or launch into a dead-letter table partitioned by reason."""
    table = KeyedTable(
        messages.sparkSession,
        f"{target}/log_findings",
        DEAD_LETTER,
        MESSAGE_ID_COLUMNS,
        partition="reason",
    )
    table.upsert(logs.get_rejected_messages(logs.parse_logs(messages, sections=())))
    return table


class TypedDimension:
    """A keyed dimension table that mirrors one source table, loaded from a snapshot and updated by CDC events.

    Rows are soft-deleted with ``is_deleted`` so that late-arriving facts can still join to them.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_name: str, attributes: Sequence[str]
    ):
        self.table_name = table_name
        self.attributes = list(attributes)
        schema = build_schema(
            build_string_schema("id", *attributes), MESSAGE_POSITION, is_deleted=BOOLEAN
        )
        self._table = KeyedTable(
            spark, path, schema, ["id"], prefer=changes.latest_first_sort_keys()
        ).create()

    def load_snapshot(self, snapshot_df: DataFrame) -> None:
        """Upsert a snapshot. Its rows have no message position, so any CDC event takes precedence over them."""
        active_df = snapshot_df.select(
            "id", *self.attributes, lit(False).alias("is_deleted")
        )
        self._table.upsert(conform_to_schema(active_df, self._table.schema))

    def merge(self, messages: DataFrame) -> None:
        """Apply CDC messages. Reapplying the same or older messages has no effect."""
        row_states = row_history.parse_row_states(
            messages, self.table_name, self.attributes
        )
        self._table.upsert(
            first_per_key(row_states, ["id"], changes.latest_first_sort_keys())
        )

    def read(self) -> DataFrame:
        """Return the latest full row for each id."""
        return self._table.read().select("id", *self.attributes, "is_deleted")
