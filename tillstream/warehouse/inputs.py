"""Read inputs for reports and backfills from a directory of tables or from a live warehouse.

The streaming jobs' output contains the same rows as the input tables, so any report on views,
orders, users, provinces or articles can read from the jobs' target directory instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.payloads import as_integer
from tillstream.plans.dimensions import parse_dimension_entries
from tillstream.plans.visits import FirstViewsFn
from tillstream.schemas import (
    ARTICLE_TABLE,
    HEADER_TABLE,
    INPUT_TABLES,
    LINE_TABLE,
    PROVINCE_TABLE,
    USER_TABLE,
    drop_fields,
)
from tillstream.sources import folders
from tillstream.sources.streams import to_page_views
from tillstream.sources.tables import read_table, table_path
from tillstream.warehouse.tables import ChangeTables, IntakeTables, LogTables


def read_input(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``location``, falling back to the equivalent streaming output there."""
    if folders.exists(spark, table_path(location, table_name)):
        return read_table(spark, location, table_name)
    if table_name == "page_log":
        return to_page_views(LogTables(spark, location).pages.read(), keep=["dt"])
    if table_name == HEADER_TABLE:
        return (
            IntakeTables(spark, location)
            .headers.read()
            .select(*INPUT_TABLES[table_name].names)
        )
    if table_name == LINE_TABLE:
        return IntakeTables(spark, location).lines.read()
    if table_name in (USER_TABLE, PROVINCE_TABLE, ARTICLE_TABLE):
        return _read_snapshot(ChangeTables(spark, location), table_name)
    raise FileNotFoundError(f"no table at {table_path(location, table_name)}")


def read_inputs(
    spark: SparkSession, location: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_input(spark, location, table_name) for table_name in table_names]


def get_stored_first_views(spark: SparkSession, location: str) -> FirstViewsFn | None:
    """Return the lookup function for each device's first view, or ``None`` if ``page_log`` is a plain table."""
    if folders.exists(spark, table_path(location, "page_log")):
        return None
    return LogTables(spark, location).first_views.matching


def _read_snapshot(change_tables: ChangeTables, table_name: str) -> DataFrame:
    """Read a table's current snapshot from the dimension store: non-deleted rows whose id is a plain integer."""
    schema = INPUT_TABLES[table_name]
    row_id = col("row_id")
    is_valid_row = ~col("is_deleted") & (as_integer(row_id).cast("string") == row_id)
    snapshot_df = parse_dimension_entries(
        change_tables.dimensions.read([table_name.upper()]).where(is_valid_row),
        drop_fields(schema, "id"),
    )
    return snapshot_df.withColumn("id", as_integer(col("id")))
