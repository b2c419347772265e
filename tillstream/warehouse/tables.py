"""Warehouse table definitions: the paths, schemas, keys and partitioning of each job's outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillstream.operators.joins import build_key_pushdown_filter
from tillstream.plans import changes, logs
from tillstream.plans.activity import DAILY_ACTIVE_SCHEMA, DEVICE_DAY_KEY, VIEW_ORDER
from tillstream.plans.dimensions import (
    ATTRIBUTES_SCHEMA,
    PROVINCE_FIELDS,
    USER_FIELDS,
    Dimensions,
    parse_dimension_entries,
    get_dimension_lookup_keys,
)
from tillstream.plans.orders import STORED_WIDE_ORDER_SCHEMA
from tillstream.schemas import (
    ORDER_HEADER_WITH_ARRIVAL,
    ORDER_LINE_WITH_ARRIVAL,
    LONG,
    MESSAGE_ORDER_COLUMNS,
    PROVINCE_TABLE,
    SAVED_OFFSET,
    DEAD_LETTER,
    STRING,
    USER_TABLE,
    build_schema,
    drop_fields,
)
from tillstream.sources import folders
from tillstream.sources.append_table import BATCH_DATE, AppendTable
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.tables import read_tables, table_path


def daily_active_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the date-partitioned table of each device's earliest visit per day, regardless of arrival order."""
    earliest_first = [col(name) for name in VIEW_ORDER]
    return KeyedTable(
        spark,
        f"{target}/daily_actives",
        DAILY_ACTIVE_SCHEMA,
        DEVICE_DAY_KEY,
        "dt",
        earliest_first,
        sorted_by="mid",
    )


def wide_order_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the wide order table: one row per order line, partitioned by order date."""
    return KeyedTable(
        spark,
        f"{target}/wide_orders",
        STORED_WIDE_ORDER_SCHEMA,
        ["detail_id"],
        partition="create_date",
    )


def daily_append_table(
    spark: SparkSession, path: str, schema: StructType
) -> AppendTable:
    """Return an append table partitioned by batch date. Maintenance compacts each partition after its day ends."""
    return AppendTable(spark, path, schema, (BATCH_DATE,))


class LogTables:
    """Output tables of the log splitter. Page views are queried by date range, so they are partitioned by ``dt``.

    ``first_views`` stores each device's earliest view timestamp, so that reports avoid a full history scan.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.pages = AppendTable(
            spark,
            f"{target}/pages",
            build_schema(logs.PAGE_VIEW_SCHEMA, dt=STRING),
            ("dt",),
        )
        self.displays = daily_append_table(
            spark, f"{target}/displays", logs.DISPLAY_SCHEMA
        )
        self.actions = daily_append_table(
            spark, f"{target}/actions", logs.ACTION_SCHEMA
        )
        self.starts = daily_append_table(spark, f"{target}/starts", logs.START_SCHEMA)
        self.errors = daily_append_table(spark, f"{target}/errors", DEAD_LETTER)
        self.rejects = daily_append_table(spark, f"{target}/rejected_logs", DEAD_LETTER)
        self.first_views = KeyedTable(
            spark,
            f"{target}/first_views",
            build_schema(mid=STRING, ts=LONG),
            ["mid"],
            prefer=[col("ts")],
            sorted_by="mid",
        )


class ChangeTables:
    """Output tables of the change router."""

    def __init__(self, spark: SparkSession, target: str):
        entry_schema = changes.DIMENSION_ENTRY_SCHEMA
        latest_first = changes.latest_first_sort_keys()
        self.facts = AppendTable(
            spark, f"{target}/facts", changes.ROUTED_SCHEMA, ("target", BATCH_DATE)
        )
        self.dimensions = KeyedTable(
            spark,
            f"{target}/dimensions",
            entry_schema,
            ["target"],
            partition="dimension",
            prefer=latest_first,
            sorted_by="row_id",
        )
        self.dimension_history = KeyedTable(
            spark,
            f"{target}/dimension_history",
            entry_schema,
            MESSAGE_ORDER_COLUMNS,
            sorted_by="target",
        )
        self.rejects = daily_append_table(
            spark, f"{target}/rejected_changes", DEAD_LETTER
        )

    def history_for(self, facts_df: DataFrame) -> DataFrame:
        """Return the full change history of the users and provinces referenced by a cached micro-batch of facts."""
        return self.dimension_history.matching(
            get_dimension_lookup_keys(facts_df).select("target").distinct(),
            on=["target"],
        )

    def fact_source(self, *targets: str) -> str:
        """Return a glob path from which a job can read the given fact outputs as soon as they have rows."""
        return f"{self.facts.path}/target={{{','.join(targets)}}}"


class IntakeTables:
    """Output tables of the order intake job."""

    def __init__(self, spark: SparkSession, target: str):
        self.headers = daily_append_table(
            spark,
            f"{target}/order_headers",
            build_schema(ORDER_HEADER_WITH_ARRIVAL, ATTRIBUTES_SCHEMA),
        )
        self.lines = daily_append_table(
            spark, f"{target}/order_lines", ORDER_LINE_WITH_ARRIVAL
        )
        self.without_id = daily_append_table(
            spark,
            f"{target}/facts_without_id",
            drop_fields(changes.ROUTED_SCHEMA, "target"),
        )
        self.offsets = daily_append_table(
            spark, f"{target}/saved_offsets", SAVED_OFFSET
        )


def has_snapshots(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` contains dimension snapshots rather than change router output."""
    return folders.exists(spark, table_path(location, USER_TABLE))


def read_dimensions(
    spark: SparkSession, location: str | None, needed_by: DataFrame | None = None
) -> Dimensions:
    """Read the current user and province dimensions.

    Args:
        location: a directory with snapshots of both tables, or a change router's target path.
            If None, facts get null dimension attributes.
        needed_by: a cached micro-batch. Its user ids are pushed down to the scan, so that a small
            batch neither reads nor shuffles all users. Sort snapshots by id for effective pushdown.
    """
    if location is None:
        return Dimensions()
    user_ids_df = (
        None
        if needed_by is None
        else needed_by.select(col("user_id").cast("string").alias("row_id")).distinct()
    )
    if has_snapshots(spark, location):
        users_df, provinces_df = read_tables(
            spark, location, USER_TABLE, PROVINCE_TABLE
        )
        if user_ids_df is not None:
            numeric_ids_df = user_ids_df.select(
                col("row_id").try_cast("long").alias("id")
            )
            users_df = users_df.where(
                build_key_pushdown_filter(numeric_ids_df, "id")
            ).join(numeric_ids_df, "id", "left_semi")
        return Dimensions(users_df, provinces_df)
    dimension_table = ChangeTables(spark, location).dimensions
    user_partition = [USER_TABLE.upper()]
    users_df = (
        dimension_table.read(user_partition)
        if user_ids_df is None
        else dimension_table.matching(user_ids_df, ["row_id"], user_partition)
    )
    provinces_df = dimension_table.read([PROVINCE_TABLE.upper()])
    return Dimensions(
        parse_dimension_entries(users_df, USER_FIELDS),
        parse_dimension_entries(provinces_df, PROVINCE_FIELDS),
    )
