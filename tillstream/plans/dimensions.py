"""Enrich facts with user and province attributes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillstream.functions import labels
from tillstream.functions.calendar import age_years
from tillstream.operators.joins import as_of_join, lookup
from tillstream.operators.records import parse_json_to_schema, with_json_object
from tillstream.schemas import (
    INT,
    MESSAGE_ID_COLUMNS,
    MESSAGE_ORDER_COLUMNS,
    PROVINCE_TABLE,
    STRING,
    USER_TABLE,
    build_schema,
    build_string_schema,
)

USER_FIELDS = build_string_schema("gender", "birthday")
PROVINCE_FIELDS = build_string_schema("name", "area_code", "iso_3166_2", "iso_code")

ATTRIBUTES_SCHEMA = build_schema(
    build_string_schema(
        "province_name",
        "province_area_code",
        "province_3166_2_code",
        "province_iso_code",
    ),
    user_age=INT,
    user_gender=STRING,
)


def _user_attributes(user: Column, as_of: date) -> dict[str, Column]:
    return {
        "user_age": age_years(user["birthday"], as_of),
        "user_gender": user["gender"],
    }


def _province_attributes(province: Column) -> dict[str, Column]:
    return {
        "province_name": province["name"],
        "province_area_code": province["area_code"],
        "province_3166_2_code": province["iso_3166_2"],
        "province_iso_code": province["iso_code"],
    }


@dataclass(frozen=True)
class Dimensions:
    """Current user and province snapshots, each unique by ``id``. An omitted dimension yields null attributes."""

    users: DataFrame | None = None
    provinces: DataFrame | None = None

    def enrich(self, facts: DataFrame, as_of: date) -> DataFrame:
        """Add the ``ATTRIBUTES_SCHEMA`` columns by ``user_id`` and ``province_id``, computing ages at ``as_of``.

        Join keys are compared as strings. Unmatched facts are kept, with null attributes.
        """
        entry = col("_entry")
        facts = _join_dimension(
            facts, "user_id", self.users, _user_attributes(entry, as_of)
        )
        return _join_dimension(
            facts, "province_id", self.provinces, _province_attributes(entry)
        )


def _join_dimension(
    facts: DataFrame,
    join_key: str,
    dimension: DataFrame | None,
    attributes: dict[str, Column],
) -> DataFrame:
    if dimension is None:
        return facts.withColumns(
            {
                name: lit(None).cast(ATTRIBUTES_SCHEMA[name].dataType)
                for name in attributes
            }
        )
    keyed_entries = dimension.select(
        col("id").cast("string").alias("_id"), struct("*").alias("_entry")
    )
    lookup_table = keyed_entries.withColumns(attributes).drop("_entry")
    return lookup(
        facts.withColumn("_id", col(join_key).cast("string")), lookup_table, "_id"
    ).drop("_id")


def parse_dimension_entries(entries: DataFrame, schema: StructType) -> DataFrame:
    """Parse the router's dimension store into ``id`` and the ``schema`` columns. Deleted rows are kept for enrichment."""
    return parse_json_to_schema(
        entries.withColumnRenamed("row_id", "id"), "data", schema, keep=["id"]
    ).drop("bad_fields")


def get_dimension_lookup_keys(facts: DataFrame) -> DataFrame:
    """Return each fact message's ``target`` lookup keys: the user in ``slot`` 0 and the province in ``slot`` 1."""
    lookup_keys = array(
        labels.dimension_key(lit(USER_TABLE), col("user_id").cast("string")),
        labels.dimension_key(lit(PROVINCE_TABLE), col("province_id").cast("string")),
    )
    return facts.select(
        *MESSAGE_ORDER_COLUMNS, posexplode(lookup_keys).alias("slot", "target")
    ).dropna(subset="target")


def enrich_point_in_time(
    facts: DataFrame, history: DataFrame, as_of: date
) -> DataFrame:
    """Add the ``ATTRIBUTES_SCHEMA`` columns as of each fact's arrival time, regardless of processing time.

    ``facts`` must have one row per message, and ``history`` must contain every change for the keys
    from :func:`get_dimension_lookup_keys`.
    """
    changes = history.select("target", *MESSAGE_ORDER_COLUMNS, "data")
    joined = as_of_join(
        get_dimension_lookup_keys(facts),
        changes,
        ["target"],
        MESSAGE_ORDER_COLUMNS,
        "entry",
    )
    entries = joined.groupBy(*MESSAGE_ID_COLUMNS).agg(
        F.max(when(col("slot") == 0, col("entry.data"))).alias("user_json"),
        F.max(when(col("slot") == 1, col("entry.data"))).alias("province_json"),
    )
    entries = with_json_object(entries, "user", "user_json", USER_FIELDS)
    entries = with_json_object(entries, "province", "province_json", PROVINCE_FIELDS)
    attributes = {
        **_user_attributes(col("user"), as_of),
        **_province_attributes(col("province")),
    }
    return facts.join(
        entries.withColumns(attributes).select(*MESSAGE_ID_COLUMNS, *attributes),
        list(MESSAGE_ID_COLUMNS),
        "left",
    )


def find_missing_keys(
    facts: DataFrame, id_column: str, dimensions: Dimensions
) -> DataFrame:
    """Return the user and province ids missing from the dimensions, with the number of facts referencing each."""
    dimension_keys = dimensions.users.select(
        lit(USER_TABLE), col("id").cast("string")
    ).union(dimensions.provinces.select(lit(PROVINCE_TABLE), col("id").cast("string")))
    foreign_keys = create_map(
        lit(USER_TABLE),
        col("user_id").cast("string"),
        lit(PROVINCE_TABLE),
        col("province_id").cast("string"),
    )
    join_keys = ["dimension", "missing_key"]
    referenced_keys = (
        facts.select(id_column, "user_id", "province_id")
        .distinct()
        .select(explode(foreign_keys).alias(*join_keys))
        .dropna()
    )
    return (
        referenced_keys.groupBy(*join_keys)
        .agg(count("*").alias("fact_rows"))
        .join(dimension_keys.toDF(*join_keys), join_keys, "left_anti")
    )
