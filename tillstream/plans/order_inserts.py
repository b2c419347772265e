"""Order header and line inserts from the CDC stream, deduplicated by keeping the first insert per id."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    lower,
    right,
    struct,
    when,
)

from tillstream.functions.payloads import as_integer
from tillstream.operators.joins import lookup
from tillstream.operators.ranking import first_per_key
from tillstream.operators.records import parse_json_to_schema, with_json_object
from tillstream.plans import changes, orders
from tillstream.plans.dimensions import ATTRIBUTES_SCHEMA, enrich_point_in_time
from tillstream.schemas import (
    HEADER_TABLE,
    LINE_TABLE,
    LONG,
    MESSAGE_ID_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    ORDER_HEADER,
    ORDER_LINE,
    PROVINCE_TABLE,
    STRING,
    USER_TABLE,
    build_schema,
    build_string_schema,
)
from tillstream.session import materialize

ROW_KEY_SCHEMA = build_schema(id=LONG, table_name=STRING)
# Maps the router's order insert topics to their source tables.
INSERT_TOPICS = {"DWD_ORDER_INFO_I": HEADER_TABLE, "DWD_ORDER_DETAIL_I": LINE_TABLE}


def parse_published_facts(messages: DataFrame) -> DataFrame:
    """Parse messages from any router output ``topic`` back into facts, each with its source message's position.

    ``relay`` holds the published message's topic, partition and offset. ``table_name`` is null except for order inserts.
    """
    table = coalesce(
        *(when(col("topic") == topic, name) for topic, name in INSERT_TOPICS.items())
    )
    return with_json_object(
        messages, "_row", "payload", build_string_schema("id")
    ).select(
        "origin.*",
        table.alias("table_name"),
        right("topic", lit(1)).alias("op"),
        col("_row.id").alias("row_id"),
        col("payload").alias("data"),
        struct("topic", *MESSAGE_ID_COLUMNS).alias("relay"),
    )


def reconcile_published_facts(messages: DataFrame, wide_orders: DataFrame) -> DataFrame:
    """Reconcile each published fact against the ``wide_orders`` written by the order join.

    The ``outcome`` is ``unread`` outside the order insert topics, ``rejected`` without an integer id,
    ``repeat`` for later duplicates of an id, and otherwise ``joined`` (with ``wide_rows`` matches) or ``unpaired``.
    """
    facts = materialize(with_ids(parse_published_facts(messages)).drop("data"))
    position = struct(*MESSAGE_ORDER_COLUMNS)
    first_positions = facts.groupBy(*ROW_KEY_SCHEMA.names).agg(
        F.min(position).alias("first")
    )
    ids_by_table = create_map(
        lit(HEADER_TABLE), "order_id", lit(LINE_TABLE), "detail_id"
    )
    match_counts = (
        wide_orders.select(explode(ids_by_table).alias("table_name", "id"))
        .groupBy(*ROW_KEY_SCHEMA.names)
        .count()
    )
    outcome = (
        when(col("table_name").isNull(), "unread")
        .when(col("id").isNull(), "rejected")
        .when(position > col("first"), "repeat")
        .when(col("count") > 0, "joined")
        .otherwise("unpaired")
    )
    return lookup(
        facts,
        first_positions.join(match_counts, ROW_KEY_SCHEMA.names, "left"),
        ROW_KEY_SCHEMA.names,
    ).select(
        *MESSAGE_ID_COLUMNS,
        "relay.topic",
        col("relay.partition_id").alias("topic_partition"),
        col("relay.msg_offset").alias("topic_offset"),
        "row_id",
        outcome.alias("outcome"),
        when(outcome == "joined", col("count")).otherwise(0).alias("wide_rows"),
    )


def with_ids(facts: DataFrame) -> DataFrame:
    """Add ``id`` by parsing ``row_id`` as an integer. Missing or invalid ids become null."""
    return facts.withColumn("id", as_integer(col("row_id")))


def deduplicate_inserts(inserts: DataFrame) -> DataFrame:
    """Keep the earliest insert per table and id, dropping null ids. Expects the output of :func:`with_ids`."""
    return first_per_key(
        inserts.dropna(subset="id"), ROW_KEY_SCHEMA.names, MESSAGE_ORDER_COLUMNS
    )


def headers(inserts: DataFrame) -> DataFrame:
    """Parse order headers from insert facts, keeping the message position."""
    return parse_json_to_schema(
        inserts.where(col("table_name") == HEADER_TABLE),
        "data",
        ORDER_HEADER,
        MESSAGE_ORDER_COLUMNS,
    )


def lines(inserts: DataFrame) -> DataFrame:
    """Parse order lines from insert facts, keeping the message position."""
    return parse_json_to_schema(
        inserts.where(col("table_name") == LINE_TABLE),
        "data",
        ORDER_LINE,
        MESSAGE_ORDER_COLUMNS,
    )


def build_wide_orders_from_changes(
    messages: DataFrame, rules: DataFrame, as_of: date
) -> DataFrame:
    """Build wide orders from archived changes, with user and province attributes as of each header's arrival.

    The result has the same rows as the trade pipeline, plus lines that arrived too late for its streaming join.
    """
    table = col("table_name")
    is_order_insert = (
        col("to_facts") & (col("op") == "I") & table.isin(HEADER_TABLE, LINE_TABLE)
    )
    is_dimension_change = col("to_dims") & lower(table).isin(USER_TABLE, PROVINCE_TABLE)
    routed = changes.route_changes(changes.parse_changes(messages), rules)
    relevant_changes = materialize(
        routed.where(is_order_insert | is_dimension_change).drop("payload")
    )

    inserts = deduplicate_inserts(with_ids(relevant_changes.where(is_order_insert)))
    enriched = enrich_point_in_time(
        materialize(headers(inserts)),
        changes.get_dimension_changes(relevant_changes),
        as_of,
    )
    order_headers = orders.prepare_headers(
        enriched.select(*ORDER_HEADER.names, *ATTRIBUTES_SCHEMA.names)
    )
    order_lines = orders.prepare_lines(lines(inserts).select(*ORDER_LINE.names))
    return orders.to_stored_wide_orders(
        lookup(order_lines, order_headers, "order_id", "inner")
    )
