"""Helpers for conforming DataFrames and JSON strings to a declared schema."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, explode_outer, lit, when
from pyspark.sql.types import AtomicType, DataType, NumericType, StructType

from tillstream.functions import payloads
from tillstream.schemas import STRING, build_schema


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, 1, 1).drop("id")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, which the optimiser prunes from joins and unions."""
    return conform_to_schema(create_single_row_df(spark), schema).limit(0)


def create_values_df(spark: SparkSession, name: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame from a few literals, such as the labels a chart must always show."""
    return create_single_row_df(spark).select(explode(lit(list(values))).alias(name))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Predicate pushdown inlines a projection's expression into the filter, but stops at a generator.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def select_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in its order and types. Raise ``ValueError`` if any is missing."""
    missing = set(schema.names) - set(df.columns)
    if missing:
        raise ValueError(f"the rows lack the columns {sorted(missing)}")
    return conform_to_schema(df, schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, filling missing ones with null."""
    return df.to(schema)


def fill_numeric_nulls(
    df: DataFrame, schema: StructType, exclude: Collection[str] = ()
) -> DataFrame:
    """Replace nulls with 0 in the schema's numeric columns, except those in ``exclude``."""
    return df.fillna(
        0,
        [
            f.name
            for f in schema
            if isinstance(f.dataType, NumericType) and f.name not in exclude
        ],
    )


def ensure_parallelism(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by a unique ``key`` if the scan has too few partitions to keep the cluster busy.

    Use this before expensive per-row work, such as parsing. A large table is never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def with_json_object(
    df: DataFrame,
    name: str,
    json_col: str,
    schema: StructType,
    cast_fields: Collection[str] = (),
) -> DataFrame:
    """Parse ``json_col`` into the struct ``name``, which is null unless the text is exactly one JSON object.

    Each payload is parsed once, and reparsed only if the fast result may be inaccurate. ``cast_fields``
    lists the fields that the caller will cast, whose original formatting may not be preserved.
    """
    payload = col(json_col)
    fast_result = col("_quick")
    reparsed = when(
        payloads.needs_reparse(fast_result, payload, schema, cast_fields),
        payloads.parse_json_lossless(payload, schema),
    )
    parsed = df.withColumn(
        "_quick", payloads.parse_json_fast(payload, schema)
    ).withColumn("_careful", reparsed)
    return with_column_evaluated_once(
        parsed, name, payloads.resolve_parsed_object(fast_result, col("_careful"))
    ).drop("_quick", "_careful")


def get_fields_to_convert(schema: StructType) -> dict[str, DataType]:
    """Return the fields that are parsed from JSON as strings and cast afterwards, with their target types."""
    return {
        f.name: f.dataType
        for f in schema
        if isinstance(f.dataType, AtomicType) and f.dataType != STRING
    }


def get_json_parse_schema(schema: StructType) -> StructType:
    """Return the schema used for parsing, with the fields from :func:`get_fields_to_convert` as strings."""
    cast_fields = get_fields_to_convert(schema)
    return build_schema(
        **{f.name: STRING if f.name in cast_fields else f.dataType for f in schema}
    )


def convert_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns parsed with :func:`get_json_parse_schema`, counting failed casts in ``bad_fields``."""
    casts = {
        name: payloads.cast_or_null(col(name), dtype)
        for name, dtype in get_fields_to_convert(schema).items()
    }
    failure_flags = (
        (col(name).isNotNull() & value.isNull()).cast("int")
        for name, value in casts.items()
    )
    return df.withColumns({**casts, "bad_fields": sum(failure_flags, lit(0))})


def parse_json_to_schema(
    df: DataFrame, json_col: str, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON object in ``json_col`` into the schema's columns, matching by field name.

    Returns the ``keep`` columns, the schema's fields and ``bad_fields``. Unknown fields are ignored.
    A field is null if it is missing or cannot be cast to its type; ``bad_fields`` counts the latter.
    """
    parsed = with_json_object(
        df,
        "_record",
        json_col,
        get_json_parse_schema(schema),
        get_fields_to_convert(schema),
    )
    return convert_fields(parsed.select(*keep, "_record.*"), schema)
