"""Lenient JSON payload parsing: a malformed value becomes null without failing the message or the job.

Leaf fields are parsed as strings and cast afterwards, so both quoted and unquoted numbers are accepted.

A single ``from_json`` call parses almost every payload correctly, but has two limitations: it cannot
distinguish a field type mismatch from truncated JSON, and it reformats unquoted decimals (1.50
becomes 1.5, and long ones are rounded). Parsing therefore consists of a fast path, a check of its
result, and a lossless fallback for the few payloads that fail the check.
"""

import secrets
from collections.abc import Callable, Collection, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
)

from tillstream.schemas import STRING, build_schema, build_string_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
}
# Maps non-numeric variant types to their JSON type names.
_JSON_TYPE_NAMES = {
    "VOID": "null",
    "STRING": "text",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}

# Matches a line that is a decimal as formatted by from_json, or nested JSON that may contain one.
_REFORMATTED_NUMBER_PATTERN = r'\n(?:-?\d++\.\d++(?:E-?\d++)?\n|"-?Infinity"|[\[{])'
# Matches everything up to the next number a parser would reformat, skipping strings and short integers.
_LOSSY_NUMBER_PREFIX_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d{1,18}+(?![\d.eE]))*+)'
)
_JSON_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
# Unicode noncharacters (reserved for internal use) tag the numbers that must be unquoted later.
_NUMBER_TAG = chr(0xFDD0) + chr(0xFDD1)
# Delimits the wrapper around a payload. Generated randomly per process so that producers cannot forge it.
_SENTINEL = f"s{secrets.token_hex(8)}"


def parse_json_fast(payload: Column, schema: StructType) -> Column:
    """Parse the payload in one strict pass. Check the result with :func:`needs_reparse`."""
    return from_json(
        _wrap_payload(payload),
        build_schema(_build_wrapper_schema(schema), refused=STRING),
        _STRICT_JSON_OPTIONS,
    )


def needs_reparse(
    fast_result: Column,
    payload: Column,
    schema: StructType,
    numeric_fields: Collection[str] = (),
) -> Column:
    """Check whether :func:`parse_json_fast` rejected the payload or may have reformatted a number.

    Fields in ``numeric_fields`` are skipped: the caller casts them, so their formatting is irrelevant.
    """
    lines = concat_ws(
        "\n",
        lit(""),
        *_iter_string_leaves(get(fast_result[_SENTINEL], 0), schema, numeric_fields),
        lit(""),
    )
    maybe_negative_zero = lines.contains("\n0\n") & payload.contains("-0")
    return (
        lines.rlike(_REFORMATTED_NUMBER_PATTERN)
        | maybe_negative_zero
        | fast_result["refused"].isNotNull()
    )


def parse_json_lossless(payload: Column, schema: StructType) -> Column:
    """Parse the payload, preserving number formatting and setting fields with a mismatched type to null."""
    return try_parse_json(_wrap_payload(_quote_lossy_numbers(payload))).try_cast(
        _build_wrapper_schema(schema)
    )


def resolve_parsed_object(fast_result: Column, lossless_result: Column) -> Column:
    """Return the parsed payload as a struct, or null unless it is exactly one JSON object."""
    return coalesce(
        _unwrap_single_value(lossless_result),
        when(fast_result["refused"].isNull(), _unwrap_single_value(fast_result)),
    )


def extract_field_json(payload: Column, name: str) -> Column:
    """Extract a nested object from a valid payload as a JSON string, preserving number formatting."""

    def restore_number_format(extracted: Column) -> Column:
        is_verbatim = payload.contains(concat(lit(f'"{name}":'), extracted))
        tagged = from_json(
            _quote_lossy_numbers(payload, _NUMBER_TAG), build_string_schema(name)
        )[name]
        return when(is_verbatim, extracted).otherwise(
            regexp_replace(tagged, f'"{_NUMBER_TAG}([-+.0-9eE]++)"', "$1")
        )

    return _apply_once(
        restore_number_format, from_json(payload, build_string_schema(name))[name]
    )


def get_field_types(json_object: Column) -> Column:
    """Map each field of a JSON object to its type: null, text, number, boolean, object or array."""

    def get_type_name(_: Column, value: Column) -> Column:
        type_names = create_map(
            *(lit(part) for pair in _JSON_TYPE_NAMES.items() for part in pair)
        )
        return coalesce(
            type_names[substring_index(schema_of_variant(value), "<", 1)], lit("number")
        )

    return transform_values(
        try_parse_json(json_object).try_cast("map<string,variant>"), get_type_name
    )


def as_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, returning null if it is invalid."""
    return when(text.rlike(r"\A-?\d+\z"), text.try_cast("long"))


def as_number(text: Column) -> Column:
    """Parse a string as a finite double, returning null if it is invalid, ``NaN`` or ``Infinity``."""
    number = text.try_cast("double")
    return when(
        text.rlike(r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z")
        & (F.abs(number) < float("inf")),
        number,
    )


def cast_or_null(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if it is invalid."""
    if isinstance(data_type, IntegralType):
        return as_integer(text).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return when(as_number(text).isNotNull(), text.try_cast(data_type))
    return text.try_cast(data_type)


def encode(*columns: str | Column) -> Column:
    """Serialise the columns as one JSON object, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})


def _wrap_payload(payload: Column) -> Column:
    """Wrap the payload to detect trailing content, since both parsers ignore anything after the first value."""
    return concat(
        lit(f'{{"{_SENTINEL}":['), payload, lit(f',{{"_seal":"{_SENTINEL}"}}]}}')
    )


def _build_wrapper_schema(schema: StructType) -> StructType:
    return build_schema(**{_SENTINEL: ArrayType(build_schema(schema, _seal=STRING))})


def _unwrap_single_value(wrapper: Column) -> Column:
    """Return the first array element if the sentinel follows it, meaning the payload was exactly one value."""
    values = wrapper[_SENTINEL]
    return when(get(values, 1)["_seal"] == _SENTINEL, values[0].dropFields("_seal"))


def _quote_lossy_numbers(payload: Column, tag: str = "") -> Column:
    """Quote every number in the payload that a parser would reformat."""
    return regexp_replace(
        payload, _LOSSY_NUMBER_PREFIX_PATTERN + _JSON_NUMBER_PATTERN, f'$1"{tag}$2"'
    )


def _iter_string_leaves(
    value: Column,
    data_type: DataType,
    skip_fields: Collection[str],
    in_array: bool = False,
) -> Iterator[Column]:
    """Yield each string leaf of a nested value, as a string column or a flat array of strings."""
    if isinstance(data_type, StructType):
        for field in data_type:
            if field.name not in skip_fields:
                yield from _iter_string_leaves(
                    value[field.name], field.dataType, skip_fields, in_array
                )
    elif isinstance(data_type, ArrayType):
        elements = flatten(array_compact(value)) if in_array else value
        yield from _iter_string_leaves(
            elements, data_type.elementType, skip_fields, in_array=True
        )
    elif data_type == STRING:
        yield value


def _apply_once(func: Callable[[Column], Column], expr: Column) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once however often ``func`` references it."""
    return transform(array(expr), func)[0]
