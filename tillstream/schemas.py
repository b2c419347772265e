"""Explicit schemas for the warehouse's inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_string_schema(*names: str) -> StructType:
    """Build a schema with a string field for each name."""
    return build_schema(**dict.fromkeys(names, STRING))


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a copy of ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


MESSAGE_ID_COLUMNS = ("partition_id", "msg_offset")
MESSAGE_ORDER_COLUMNS = ("arrived_at", *MESSAGE_ID_COLUMNS)
MESSAGE_POSITION = build_schema(
    partition_id=LONG, msg_offset=LONG, arrived_at=TIMESTAMP
)
MESSAGE = build_schema(MESSAGE_POSITION, payload=STRING)
# A forwarded message carries part of a source message; its origin is the source message's position.
ORIGIN = StructType([MESSAGE_POSITION[name] for name in MESSAGE_ORDER_COLUMNS])
FORWARDED_MESSAGE = build_schema(MESSAGE, origin=ORIGIN)
DEAD_LETTER = build_schema(MESSAGE, reason=STRING)

ROUTE_RULE = build_string_schema("table_name", "list_name")
SAVED_OFFSET = build_schema(
    group_id=STRING,
    topic=STRING,
    partition_id=LONG,
    next_offset=LONG,
    saved_at=TIMESTAMP,
)

DEVICE = build_string_schema(
    "mid",
    "user_id",
    "province_id",
    "channel",
    "is_new",
    "model",
    "operate_system",
    "version_code",
    "brand",
)
PAGE = build_schema(
    build_string_schema("page_id", "last_page_id", "page_item", "page_item_type"),
    during_time=LONG,
    source_type=STRING,
)
PAGE_EVENT = build_schema(DEVICE, PAGE, ts=LONG)
PAGE_VIEW = build_schema(build_schema(log_id=LONG), PAGE_EVENT, arrived_at=TIMESTAMP)

ORDER_HEADER = build_schema(
    id=LONG,
    province_id=LONG,
    order_status=STRING,
    user_id=LONG,
    total_amount=DOUBLE,
    activity_reduce_amount=DOUBLE,
    coupon_reduce_amount=DOUBLE,
    original_total_amount=DOUBLE,
    feight_fee=DOUBLE,
    feight_fee_reduce=DOUBLE,
    expire_time=STRING,
    refundable_time=STRING,
    create_time=STRING,
    operate_time=STRING,
)
ORDER_LINE = build_schema(
    id=LONG,
    order_id=LONG,
    sku_id=LONG,
    order_price=DOUBLE,
    sku_num=LONG,
    sku_name=STRING,
    create_time=STRING,
    split_total_amount=DOUBLE,
    split_activity_amount=DOUBLE,
    split_coupon_amount=DOUBLE,
)
ORDER_HEADER_WITH_ARRIVAL = build_schema(ORDER_HEADER, arrived_at=TIMESTAMP)
ORDER_LINE_WITH_ARRIVAL = build_schema(ORDER_LINE, arrived_at=TIMESTAMP)

USER = build_schema(id=LONG, gender=STRING, birthday=STRING, create_time=STRING)
PROVINCE = build_schema(
    id=LONG, name=STRING, iso_code=STRING, iso_3166_2=STRING, area_code=STRING
)
SKU = build_schema(
    id=LONG,
    sku_name=STRING,
    price=DOUBLE,
    spu_name=STRING,
    tm_name=STRING,
    category_name=STRING,
)

FILM = build_schema(
    id=STRING,
    name=STRING,
    score=DOUBLE,
    actor_list=ArrayType(build_string_schema("name")),
)
FILM_REQUEST = build_schema(
    build_schema(seq=LONG, op=STRING), FILM, set_fields=ArrayType(STRING)
)

# Source tables in the shop database that the warehouse depends on.
HEADER_TABLE = "order_info"
LINE_TABLE = "order_detail"
USER_TABLE = "user_info"
PROVINCE_TABLE = "base_province"
ARTICLE_TABLE = "sku_info"

INPUT_TABLES = {
    "app_log": MESSAGE,
    "db_changes": MESSAGE,
    "route_rules": ROUTE_RULE,
    "saved_offsets": SAVED_OFFSET,
    "page_log": PAGE_VIEW,
    HEADER_TABLE: ORDER_HEADER_WITH_ARRIVAL,
    LINE_TABLE: ORDER_LINE_WITH_ARRIVAL,
    USER_TABLE: USER,
    PROVINCE_TABLE: PROVINCE,
    ARTICLE_TABLE: SKU,
    "films": FILM,
    "film_requests": FILM_REQUEST,
}
