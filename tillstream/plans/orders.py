"""Build the wide order table and reconcile the order header and order line feeds."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from tillstream.functions.calendar import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    SHOP_TIMEZONE,
    extract_day,
    extract_hour,
    parse_epoch_ms,
)
from tillstream.functions.money import to_cents, money_sum
from tillstream.operators.joins import as_of_join, filter_by_key_range, lookup
from tillstream.operators.records import select_schema
from tillstream.plans.activity import is_entry_view
from tillstream.plans.dimensions import ATTRIBUTES_SCHEMA, Dimensions
from tillstream.schemas import (
    DOUBLE,
    LONG,
    ORDER_HEADER,
    ORDER_LINE,
    STRING,
    build_schema,
    build_string_schema,
    drop_fields,
)

WIDE_ORDER_SCHEMA = build_schema(
    build_schema(detail_id=LONG),
    drop_fields(ORDER_LINE, "id", "create_time"),
    drop_fields(ORDER_HEADER, "id"),
    build_string_schema("create_date", "create_hour"),
    ATTRIBUTES_SCHEMA,
)
STORED_WIDE_ORDER_SCHEMA = build_schema(WIDE_ORDER_SCHEMA, missing=ArrayType(STRING))
DATED_ORDER_SCHEMA = build_schema(
    id=LONG,
    create_date=STRING,
    create_hour=STRING,
    province_id=LONG,
    total_amount=DOUBLE,
)

_NUMERIC_COLUMNS = [
    field.name for field in WIDE_ORDER_SCHEMA if field.dataType in (LONG, DOUBLE)
]
# Maps each delay bucket to its inclusive upper bound in milliseconds.
_DELAY_BUCKETS = {"5s": 5 * SECOND_MS, "1m": MINUTE_MS, "1h": HOUR_MS, "24h": DAY_MS}


def prepare_headers(headers: DataFrame) -> DataFrame:
    """Rename header columns for the wide table and derive the order date and hour from ``create_time``."""
    create_time = col("create_time")
    dated_headers = headers.withColumns(
        {
            "create_date": extract_day(create_time),
            "create_hour": extract_hour(create_time),
        }
    )
    return dated_headers.drop("create_time").withColumnRenamed("id", "order_id")


def prepare_lines(lines: DataFrame) -> DataFrame:
    """Rename line columns for the wide table, which takes its ``create_time`` from the line."""
    return lines.withColumnRenamed("id", "detail_id")


def to_stored_wide_orders(enriched_lines: DataFrame) -> DataFrame:
    """Convert enriched lines to the storage schema.

    Numeric nulls are filled with 0 only at this step, and ``missing`` lists the affected columns.
    """
    missing = array_compact(
        array(*(when(col(name).isNull(), name) for name in _NUMERIC_COLUMNS))
    )
    return (
        select_schema(enriched_lines, WIDE_ORDER_SCHEMA)
        .withColumn("missing", missing)
        .fillna(0, _NUMERIC_COLUMNS)
    )


def with_nulls_restored(stored_orders: DataFrame) -> DataFrame:
    """Restore nulls in the numeric columns listed in ``missing``, so they are not mistaken for 0."""
    restored_columns = {
        name: when(~array_contains("missing", name), col(name))
        for name in _NUMERIC_COLUMNS
    }
    return stored_orders.withColumns(restored_columns).drop("missing")


def order_lines(
    headers: DataFrame,
    lines: DataFrame,
    enrich: Callable[[DataFrame], DataFrame] = lambda orders: orders,
) -> DataFrame:
    """Deduplicate and inner join lines and headers, regardless of the gap between their arrival times.

    Headers are enriched before the join fans them out.
    """
    orders = enrich(prepare_headers(headers.select(*ORDER_HEADER.names).distinct()))
    return lookup(
        prepare_lines(lines.select(*ORDER_LINE.names).distinct()),
        orders,
        "order_id",
        "inner",
    )


def build_wide_orders(
    headers: DataFrame, lines: DataFrame, dimensions: Dimensions, as_of: date
) -> DataFrame:
    """Build the wide order table, with one row per line that has a matching header."""
    return to_stored_wide_orders(
        order_lines(headers, lines, lambda orders: dimensions.enrich(orders, as_of))
    )


def filter_by_order_date(
    headers: DataFrame, lines: DataFrame, day: date
) -> tuple[DataFrame, DataFrame]:
    """Return the headers created on ``day`` and the lines within their order id range."""
    create_time = col("create_time")
    headers = headers.where(
        create_time.startswith(str(day)) & (extract_day(create_time) == str(day))
    )
    return headers, filter_by_key_range(
        lines, headers.select(col("id").alias("order_id")), "order_id"
    )


def full_join_headers_and_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer join headers and lines, adding a ``match_status`` column.

    Implemented as a left join plus an anti join, because Spark cannot split skewed keys in a full outer join.
    """
    orders = headers.select(
        col("id").alias("order_id"), "user_id", "total_amount"
    ).distinct()
    line_items = (
        prepare_lines(lines)
        .select("order_id", "detail_id", "split_total_amount")
        .distinct()
    )
    joined_lines = lookup(
        line_items, orders.withColumn("match_status", lit("matched")), "order_id"
    )
    unmatched_headers = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return (
        joined_lines.fillna({"match_status": "line_only"})
        .unionByName(
            unmatched_headers.withColumn("match_status", lit("header_only")),
            allowMissingColumns=True,
        )
        .select(
            "order_id",
            "detail_id",
            "match_status",
            "user_id",
            "total_amount",
            "split_total_amount",
        )
    )


def find_amount_mismatches(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders that have no lines, or whose total differs from the line total plus net freight.

    Amounts in cents that overflow a 64-bit integer become null. Orders that cannot be validated are included.
    """
    orders = headers.select(
        col("id").alias("order_id"),
        to_cents("total_amount").alias("header_cents"),
        (to_cents("feight_fee") - to_cents("feight_fee_reduce")).alias("freight_cents"),
    ).distinct()
    line_items = lines.select(
        "id", "order_id", to_cents("split_total_amount").alias("cents")
    ).distinct()
    line_cents = when(count("cents") == count("*"), F.sum("cents"))
    line_totals = line_items.groupBy("order_id").agg(
        count("*").alias("line_count"), line_cents.alias("line_cents")
    )
    has_no_lines = col("line_count") == 0
    expected_cents = when(has_no_lines, 0).otherwise(col("line_cents")) + col(
        "freight_cents"
    )
    header_cents = col("header_cents")
    gap_cents = col("header_cents") - expected_cents
    amount_columns = {
        "header_cents": header_cents,
        "expected_cents": expected_cents,
        "gap_cents": gap_cents,
    }
    return (
        orders.join(line_totals, "order_id", "left")
        .fillna(0, ["line_count"])
        .where(~gap_cents.eqNullSafe(0) | has_no_lines)
        .select(
            "order_id",
            "line_count",
            *(
                value.try_cast("long").alias(name)
                for name, value in amount_columns.items()
            )
        )
    )


def profile_delays(views: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Build histograms of view arrival delays and header/line join waits, for sizing state retention."""
    arrival_us = unix_micros("arrived_at")
    view_delays = views.select(
        "log_id", (arrival_us / 1000 - col("ts")).alias("delay_ms")
    ).distinct()
    order_arrivals = lookup(
        lines.select("id", "order_id", arrival_us.alias("line_at")).distinct(),
        headers.select(
            col("id").alias("order_id"), arrival_us.alias("header_at")
        ).distinct(),
        "order_id",
        "inner",
    )
    delays = view_delays.select(lit("view_delay").alias("measure"), "delay_ms").union(
        order_arrivals.select(
            lit("join_wait"), F.abs(col("line_at") - col("header_at")) / 1000
        )
    )
    bucket = when(col("delay_ms") < 0, "early")
    for name, max_delay_ms in _DELAY_BUCKETS.items():
        bucket = bucket.when(col("delay_ms") <= max_delay_ms, name)
    counts = delays.groupBy("measure", bucket.otherwise("later").alias("bucket")).agg(
        count("*").alias("row_count")
    )
    measure_total = F.sum("row_count").over(Window.partitionBy("measure"))
    return counts.withColumn("share_pct", 100.0 * col("row_count") / measure_total)


def get_dated_orders(headers: DataFrame) -> DataFrame:
    """Return orders that have a valid ``create_time``, with their creation date and hour."""
    valid_headers = headers.where(parse_epoch_ms(col("create_time")).isNotNull())
    return (
        prepare_headers(valid_headers)
        .withColumnRenamed("order_id", "id")
        .select(*DATED_ORDER_SCHEMA.names)
    )


def aggregate_hourly_sales(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by date, hour and province.

    Expects the deduplicated output of :func:`get_dated_orders`.
    """
    return orders.groupBy("create_date", "create_hour", "province_id").agg(
        count("*").alias("order_count"), money_sum("total_amount").alias("amount")
    )


def attribute_to_visits(
    headers: DataFrame,
    views: DataFrame,
    lookback_ms: int = 7 * DAY_MS,
    zone: str = SHOP_TIMEZONE,
) -> DataFrame:
    """Attribute each order to the buyer's latest visit that started at most ``lookback_ms`` before it."""
    orders = headers.select(
        col("id").alias("order_id"),
        coalesce("total_amount", lit(0.0)).alias("amount"),
        col("user_id").cast("string"),
        parse_epoch_ms(col("create_time"), zone).alias("at"),
        # Tiebreaker: sort an order after every visit that starts in the same millisecond.
        lit(2**63 - 1).alias("turn"),
    )
    visits = views.where(is_entry_view()).select(
        "user_id",
        col("ts").alias("at"),
        col("log_id").alias("turn"),
        "ts",
        "log_id",
        "channel",
    )
    attributed_orders = as_of_join(
        orders.dropna(subset="at"),
        visits,
        ["user_id"],
        ["at", "turn"],
        "visit",
        copies=True,
    )
    visit = when(col("visit.ts") >= col("at") - lookback_ms, col("visit"))
    return attributed_orders.select(
        "order_id",
        "amount",
        visit["log_id"].alias("log_id"),
        visit["channel"].alias("channel"),
        (col("at") - visit["ts"]).alias("lag_ms"),
    )
