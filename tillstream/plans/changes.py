"""Parse CDC envelopes and route change events to fact outputs and dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode_outer,
    lit,
    map_from_arrays,
    try_element_at,
    unix_millis,
    upper,
    when,
)
from pyspark.sql.types import StructType

from tillstream.functions import labels, payloads
from tillstream.operators.joins import lookup
from tillstream.operators.records import (
    convert_fields,
    get_fields_to_convert,
    get_json_parse_schema,
    with_json_object,
    fill_numeric_nulls,
)
from tillstream.schemas import (
    BOOLEAN,
    MESSAGE_ID_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    MESSAGE_POSITION,
    DEAD_LETTER,
    STRING,
    build_schema,
    build_string_schema,
)

# Operation codes for the change types that contain row data. Snapshot rows are treated as inserts.
OPERATIONS = {"insert": "I", "bootstrap-insert": "I", "update": "U", "delete": "D"}

ROUTED_SCHEMA = build_schema(
    MESSAGE_POSITION,
    build_string_schema("target", "table_name", "op", "row_id", "data"),
)
DIMENSION_ENTRY_SCHEMA = build_schema(
    ROUTED_SCHEMA, dimension=STRING, is_deleted=BOOLEAN
)


def _build_envelope_schema(row_schema: StructType) -> StructType:
    return build_schema(table=STRING, type=STRING, data=row_schema)


def _to_op_code(change_type: Column) -> Column:
    op_codes = map_from_arrays(lit(list(OPERATIONS)), lit(list(OPERATIONS.values())))
    return try_element_at(op_codes, change_type)


def latest_first_sort_keys() -> list[Column]:
    """Return latest-first sort keys. Arrival time comes first because offsets are only ordered within a partition."""
    return [desc(name) for name in MESSAGE_ORDER_COLUMNS]


def parse_changes(messages: DataFrame) -> DataFrame:
    """Parse each message's envelope into ``table_name``, ``change_type``, ``op`` and ``row_id``.

    ``readable`` is true if the payload is a JSON object. ``has_row`` is true if it is a row change,
    meaning it has a known change type and a data object.
    """
    change = col("_change")
    op = _to_op_code(change["type"])
    has_row = change["data"].isNotNull() & op.isNotNull()
    envelope_columns = {
        "readable": change.isNotNull(),
        "table_name": change["table"],
        "change_type": change["type"],
        "op": op,
        "has_row": has_row,
        "row_id": change["data"]["id"],
    }
    parsed = with_json_object(
        messages,
        "_change",
        "payload",
        _build_envelope_schema(build_string_schema("id")),
    )
    return parsed.withColumns(envelope_columns).drop("_change")


def parse_table_changes(
    messages: DataFrame,
    table: str,
    schema: StructType,
    ops: Sequence[str] = ("I", "U", "D"),
) -> DataFrame:
    """Parse one table's changes into the message position, ``op``, the ``schema`` columns and ``bad_fields``.

    Messages that cannot contain the table name are filtered out before parsing. The rest are parsed once.
    """
    # JSON can escape any character of the table name, so always parse payloads that contain a backslash.
    candidates = messages.where(
        col("payload").contains(table) | col("payload").contains("\\")
    )
    parsed = with_json_object(
        candidates,
        "_change",
        "payload",
        _build_envelope_schema(get_json_parse_schema(schema)),
        get_fields_to_convert(schema),
    )
    change = col("_change")
    op = _to_op_code(change["type"])
    table_changes = parsed.where(
        (change["table"] == table) & change["data"].isNotNull() & op.isin(*ops)
    )
    return convert_fields(
        table_changes.select(*MESSAGE_POSITION.names, op.alias("op"), "_change.data.*"),
        schema,
    )


def parse_inserts(messages: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Parse a table's inserts into records. Missing or invalid numeric values default to 0."""
    inserts = parse_table_changes(messages, table, schema, ["I"])
    return fill_numeric_nulls(
        inserts.select(*MESSAGE_ID_COLUMNS, *schema.names, "bad_fields"), schema
    )


def with_routes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``to_facts`` and ``to_dims`` flags. Table names must match exactly, and a table can be routed to both."""
    table_routes = rules.groupBy("table_name").agg(
        bool_or(col("list_name") == "fact").alias("to_facts"),
        bool_or(col("list_name") == "dim").alias("to_dims"),
    )
    route_flags = {
        name: col("has_row") & col(name).eqNullSafe(True)
        for name in ("to_facts", "to_dims")
    }
    return lookup(changes, table_routes, "table_name").withColumns(route_flags)


def route_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply :func:`with_routes` and return the routed changes with their ``data``, plus malformed messages.

    Schemas differ by table, so ``data`` remains a JSON string with numeric literals preserved exactly.
    It is extracted after filtering, and ``payload`` is kept only for :func:`get_unroutable_messages`.
    """
    has_route = col("to_facts") | col("to_dims")
    routed = (
        with_routes(changes, rules)
        .where(has_route | ~col("readable"))
        .withColumn("data", when(has_route, _extract_row_json()))
    )
    return routed.withColumn(
        "payload", when(_error_reason().isNotNull(), col("payload"))
    )


def _extract_row_json() -> Column:
    return payloads.extract_field_json(col("payload"), "data")


def _error_reason() -> Column:
    return when(~col("readable"), "unreadable").when(
        col("to_dims") & col("row_id").isNull(), "no_id"
    )


def facts(routed: DataFrame) -> DataFrame:
    """Return the fact changes, with the destination output name as ``target``."""
    target = labels.fact_output_name(col("table_name"), col("op"))
    return (
        routed.where("to_facts")
        .withColumn("target", target)
        .select(*ROUTED_SCHEMA.names)
    )


def get_dimension_changes(routed: DataFrame) -> DataFrame:
    """Return the dimension changes that have a row id, with the upsert key as ``target``."""
    entry_columns = {
        "target": labels.dimension_key(col("table_name"), col("row_id")),
        "dimension": upper("table_name"),
        "is_deleted": col("op") == "D",
    }
    keyed_changes = routed.where(col("to_dims") & col("row_id").isNotNull())
    return keyed_changes.withColumns(entry_columns).select(
        *DIMENSION_ENTRY_SCHEMA.names
    )


def get_unroutable_messages(routed: DataFrame) -> DataFrame:
    """Return dead-letter records for malformed messages and dimension changes without an id."""
    return (
        routed.withColumn("reason", _error_reason())
        .where(col("reason").isNotNull())
        .select(*DEAD_LETTER.names)
    )


def audit_routing(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Count messages routed to facts, routed to dimensions or dropped, per table and change type."""
    group_keys = ["table_name", "change_type", "op"]

    def count_messages(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        with_routes(changes.groupBy(*group_keys, "has_row").count(), rules)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("messages"),
            count_messages(col("to_facts")).alias("to_facts"),
            count_messages(col("to_dims")).alias("to_dims"),
            count_messages(~col("to_facts") & ~col("to_dims")).alias("dropped"),
        )
    )


def profile_fields(changes: DataFrame) -> DataFrame:
    """Return the change count and first and last arrival times per table, field and JSON type.

    This exposes schema drift. Records are parsed by field name, so added, renamed or retyped columns raise no error.
    """
    field_types = explode_outer(payloads.get_field_types(_extract_row_json())).alias(
        "field", "kind"
    )
    fields = changes.where("has_row").select(
        "table_name", unix_millis("arrived_at").alias("at"), field_types
    )
    return (
        fields.dropna(subset="field")
        .groupBy("table_name", "field", "kind")
        .agg(
            count("*").alias("changes"),
            F.min("at").alias("first_seen_ms"),
            F.max("at").alias("last_seen_ms"),
        )
    )
