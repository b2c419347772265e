"""Parse raw behaviour logs into flat tables of page views, impressions, actions and launches."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, when
from pyspark.sql.types import ArrayType, StructType

from tillstream.functions import payloads
from tillstream.operators.records import with_json_object
from tillstream.schemas import (
    DEVICE,
    INT,
    LONG,
    MESSAGE_POSITION,
    PAGE,
    DEAD_LETTER,
    STRING,
    build_schema,
    build_string_schema,
)

# Mappings from output column to source JSON field, one for each section of a log record.
_COMMON_FIELD_MAP = {
    "mid": "mid",
    "user_id": "uid",
    "province_id": "ar",
    "channel": "ch",
    "is_new": "is_new",
    "model": "md",
    "operate_system": "os",
    "version_code": "vc",
    "brand": "ba",
}
_PAGE_FIELD_MAP = {
    "page_id": "page_id",
    "last_page_id": "last_page_id",
    "page_item": "item",
    "page_item_type": "item_type",
    "during_time": "during_time",
    "source_type": "source_type",
}
_DISPLAY_FIELD_MAP = {
    "display_type": "display_type",
    "display_item": "item",
    "display_item_type": "item_type",
    "display_order": "order",
    "display_pos_id": "pos_id",
}
_ACTION_FIELD_MAP = {
    "action_id": "action_id",
    "action_item": "item",
    "action_item_type": "item_type",
    "action_ts": "ts",
}
_START_FIELD_MAP = {
    "entry": "entry",
    "open_ad_id": "open_ad_id",
    "loading_time_ms": "loading_time",
    "open_ad_ms": "open_ad_ms",
    "open_ad_skip_ms": "open_ad_skip_ms",
}

_SECTION_SCHEMAS = {
    "common": build_string_schema(*_COMMON_FIELD_MAP.values()),
    "page": build_string_schema(*_PAGE_FIELD_MAP.values()),
    "displays": ArrayType(build_string_schema(*_DISPLAY_FIELD_MAP.values())),
    "actions": ArrayType(build_string_schema(*_ACTION_FIELD_MAP.values())),
    "start": build_string_schema(*_START_FIELD_MAP.values()),
}
# The sections whose presence alone determines how a record is routed, and the integer JSON fields.
_CLASSIFICATION_SECTIONS = ("err", "common", "page", "start")
_INTEGER_FIELDS = ("ts", "during_time", "loading_time", "open_ad_ms", "open_ad_skip_ms")

_PAGE_ELEMENT_SCHEMA = build_schema(
    build_schema(MESSAGE_POSITION, pos=INT), DEVICE, PAGE
)
PAGE_VIEW_SCHEMA = build_schema(MESSAGE_POSITION, DEVICE, PAGE, ts=LONG)
DISPLAY_SCHEMA = build_schema(
    _PAGE_ELEMENT_SCHEMA, build_string_schema(*_DISPLAY_FIELD_MAP), ts=LONG
)
ACTION_SCHEMA = build_schema(
    _PAGE_ELEMENT_SCHEMA,
    build_string_schema("action_id", "action_item", "action_item_type"),
    action_ts=LONG,
    ts=LONG,
)
START_SCHEMA = build_schema(
    MESSAGE_POSITION,
    DEVICE,
    build_string_schema("entry", "open_ad_id"),
    loading_time_ms=LONG,
    open_ad_ms=LONG,
    open_ad_skip_ms=LONG,
    ts=LONG,
)

MALFORMED_REASONS = ("empty", "not_object", "no_common")


def parse_logs(
    messages: DataFrame, sections: Collection[str] = tuple(_SECTION_SCHEMAS)
) -> DataFrame:
    """Parse each message's ``sections`` with string leaf fields, adding a rejection ``reason`` if it yields no event.

    A section that is not an object is null. ``ts`` is null unless it is an integer. The reason is
    the first of ``empty``, ``not_object``, ``error``, ``no_common`` and ``no_event`` that applies.
    The parser skips sections that were not requested.
    """
    log, payload = col("_log"), col("payload")
    reason = (
        when(payload.isNull() | (payload == ""), "empty")
        .when(log.isNull(), "not_object")
        .when(log["err"].isNotNull(), "error")
        .when(log["common"].isNull(), "no_common")
        .when(log["page"].isNull() & log["start"].isNull(), "no_event")
    )
    section_schemas = dict.fromkeys(_CLASSIFICATION_SECTIONS, build_schema()) | {
        name: _SECTION_SCHEMAS[name] for name in sections
    }
    parsed = with_json_object(
        messages,
        "_log",
        "payload",
        build_schema(**section_schemas, ts=STRING),
        _INTEGER_FIELDS,
    )
    output_columns = {name: log[name] for name in sections} | {
        "ts": payloads.as_integer(log["ts"]),
        "reason": reason,
    }
    return parsed.withColumns(output_columns).drop("_log")


def filter_valid_with_section(logs: DataFrame, section: str) -> DataFrame:
    """Return the valid records that contain ``section``. Error records are always excluded."""
    return logs.where(col("reason").isNull() & col(section).isNotNull())


def pages(logs: DataFrame) -> DataFrame:
    """Return one row per page view."""
    return _flatten_sections(
        filter_valid_with_section(logs, "page"),
        PAGE_VIEW_SCHEMA,
        common=_COMMON_FIELD_MAP,
        page=_PAGE_FIELD_MAP,
    )


def displays(logs: DataFrame) -> DataFrame:
    """Return one row per impression; ``pos`` is its index in the record's ``displays`` array."""
    return _flatten_sections(
        _explode_elements(logs, "displays"),
        DISPLAY_SCHEMA,
        common=_COMMON_FIELD_MAP,
        page=_PAGE_FIELD_MAP,
        element=_DISPLAY_FIELD_MAP,
    )


def actions(logs: DataFrame) -> DataFrame:
    """Return one row per page action, with both the action and record timestamps."""
    return _flatten_sections(
        _explode_elements(logs, "actions"),
        ACTION_SCHEMA,
        common=_COMMON_FIELD_MAP,
        page=_PAGE_FIELD_MAP,
        element=_ACTION_FIELD_MAP,
    )


def starts(logs: DataFrame) -> DataFrame:
    """Return one row per app launch, whether or not the record also has a page."""
    return _flatten_sections(
        filter_valid_with_section(logs, "start"),
        START_SCHEMA,
        common=_COMMON_FIELD_MAP,
        start=_START_FIELD_MAP,
    )


def get_rejected_messages(logs: DataFrame, *reasons: str) -> DataFrame:
    """Return the messages that yield no event, with their raw payloads, optionally filtered by ``reasons``."""
    reason_filter = (
        col("reason").isin(*reasons) if reasons else col("reason").isNotNull()
    )
    return logs.where(reason_filter).select(*DEAD_LETTER.names)


def errors(logs: DataFrame) -> DataFrame:
    """Return app error reports with their raw payloads."""
    return get_rejected_messages(logs, "error")


def rejects(logs: DataFrame) -> DataFrame:
    """Return malformed log messages with their raw payloads."""
    return get_rejected_messages(logs, *MALFORMED_REASONS)


def _explode_elements(logs: DataFrame, array_column: str) -> DataFrame:
    exploded = filter_valid_with_section(logs, "page").select(
        *MESSAGE_POSITION.names,
        "common",
        "page",
        "ts",
        posexplode_outer(array_column).alias("pos", "element")
    )
    return exploded.where(col("element").isNotNull())


def _flatten_sections(
    df: DataFrame, schema: StructType, **sections: Mapping[str, str]
) -> DataFrame:
    """Flatten the sections into the ``schema`` columns. Missing or invalid integers default to 0."""
    columns: dict[str, Column] = {"ts": coalesce("ts", lit(0))}
    for section, field_map in sections.items():
        for name, source_field in field_map.items():
            raw_value = col(section)[source_field]
            columns[name] = (
                parse_integer_or_zero(raw_value)
                if schema[name].dataType == LONG
                else raw_value
            )
    return df.select(
        *(
            columns[name].alias(name) if name in columns else name
            for name in schema.names
        )
    )


def parse_integer_or_zero(raw_value: Column) -> Column:
    """Parse an integer log field, defaulting to 0 if it is missing or invalid."""
    return coalesce(payloads.as_integer(raw_value), lit(0))
