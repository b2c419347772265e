"""Queries on daily active devices (DAU)."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from tillstream.functions.calendar import local_day, parse_day
from tillstream.operators.ranking import first_per_key
from tillstream.plans import activity
from tillstream.plans.activity import DEVICE_DAY_KEY
from tillstream.plans.dimensions import Dimensions
from tillstream.queries.defaults import AS_OF, OPENING_DAY, SALE_DAY, SALE_NOON
from tillstream.schemas import INT, LONG, STRING, build_schema
from tillstream.session import create_scratch_dir
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.streams import open_page_views
from tillstream.sources.tables import table_path
from tillstream.streaming.chains import run_chain, traffic_chain
from tillstream.streaming.daily_actives import start_daily_actives
from tillstream.streaming.first_sightings import first_seen_table, start_first_sightings
from tillstream.streaming.replay import Replay
from tillstream.streaming.router import start_router
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, await_termination
from tillstream.warehouse.backfill import backfill_daily_actives
from tillstream.warehouse.inputs import read_input
from tillstream.warehouse.serving import Dashboard
from tillstream.warehouse.sketches import ActiveDeviceSketches
from tillstream.warehouse.tables import daily_active_table, read_dimensions


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "page_log")


def stream_dau(
    spark: SparkSession, data_dir: str, as_of: str | date = AS_OF
) -> DataFrame:
    """Run the streaming DAU job and return the first visit per device and day."""
    output_dir = create_scratch_dir(spark)
    source_path = table_path(data_dir, "page_log")
    await_termination(
        start_daily_actives(
            spark,
            source_path,
            output_dir,
            f"{output_dir}/progress",
            data_dir,
            as_of,
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    return daily_active_table(spark, output_dir).read().drop("log_id")


def dau_backfill(
    spark: SparkSession, data_dir: str, as_of: str | date = AS_OF
) -> DataFrame:
    """Backfill the full history of the DAU table in one batch."""
    views = _read_views(spark, data_dir)
    dimensions = read_dimensions(spark, data_dir)
    return (
        backfill_daily_actives(views, create_scratch_dir(spark), dimensions, as_of)
        .read()
        .drop("log_id")
    )


def session_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated session entry views that have a device ID."""
    return (
        activity.filter_entry_views(_read_views(spark, data_dir))
        .drop("last_page_id", "arrived_at", "dt")
        .distinct()
    )


def scan_field(
    spark: SparkSession, data_dir: str, day: str | date = SALE_DAY, field: str = "mid"
) -> DataFrame:
    """Return one column of the stored DAU table for the given day, with no row limit."""
    output_dir = create_scratch_dir(spark)
    backfill_daily_actives(
        _read_views(spark, data_dir),
        output_dir,
        read_dimensions(spark, data_dir),
        AS_OF,
    )
    return Dashboard(spark, output_dir).actives(day).select(field)


def dau_realtime(
    spark: SparkSession, data_dir: str, day: str | date = SALE_DAY
) -> DataFrame:
    """Return the real-time dashboard's DAU by hour for the given day and the previous day."""
    today = parse_day(day)
    output_dir = create_scratch_dir(spark)
    views = activity.filter_by_date_range(
        _read_views(spark, data_dir), today - timedelta(days=1), today
    )
    backfill_daily_actives(views, output_dir, Dimensions())
    return Dashboard(spark, output_dir).activity(today)


def dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active devices by day and hour of first visit, with daily totals."""
    return activity.count_devices_by_hour(
        activity.get_first_daily_visits(_read_views(spark, data_dir))
    )


def raw_log_to_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traffic pipeline on the raw log and count active devices by day and hour."""
    output_dir = create_scratch_dir(spark)
    run_chain(
        traffic_chain(
            spark, table_path(data_dir, "app_log"), output_dir, f"{output_dir}/progress"
        ),
        AVAILABLE_NOW_TRIGGER,
    )
    return activity.count_devices_by_hour(daily_active_table(spark, output_dir).read())


def raw_topics_to_dau(
    spark: SparkSession, data_dir: str, as_of: str | date = AS_OF
) -> DataFrame:
    """Build the DAU table from the log and CDC topics, joining users and provinces as of each visit's arrival."""
    output_dir = create_scratch_dir(spark)
    logs_path, changes_path, rules_path = (
        table_path(data_dir, name) for name in ("app_log", "db_changes", "route_rules")
    )
    await_termination(
        start_router(
            spark,
            changes_path,
            rules_path,
            output_dir,
            f"{output_dir}/progress/route",
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    run_chain(
        traffic_chain(
            spark,
            logs_path,
            output_dir,
            f"{output_dir}/progress",
            dimensions=output_dir,
            as_of=as_of,
        ),
        AVAILABLE_NOW_TRIGGER,
    )
    visits = daily_active_table(spark, output_dir).read()
    return visits.select(
        "dt",
        "mid",
        "hr",
        "ts",
        "user_id",
        "user_gender",
        "user_age",
        "province_id",
        "province_name",
    )


def stream_state_rebuild(
    spark: SparkSession,
    data_dir: str,
    lost_at: datetime = SALE_NOON,
    rewind: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return the rows the DAU job adds after recovering from its table alone and replaying the ``rewind`` interval."""
    output_dir = create_scratch_dir(spark)
    table = backfill_daily_actives(
        _read_views(spark, data_dir).where(col("arrived_at") < lost_at),
        output_dir,
        Dimensions(),
    )
    existing_keys = table.read().select(*DEVICE_DAY_KEY)
    resumed_stream = open_page_views(spark, table_path(data_dir, "page_log")).where(
        col("arrived_at") >= lost_at - rewind
    )
    await_termination(
        start_daily_actives(
            spark,
            resumed_stream,
            output_dir,
            f"{output_dir}/progress",
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    return (
        table.read()
        .join(existing_keys, DEVICE_DAY_KEY, "left_anti")
        .select("dt", "mid", "hr", "log_id", "ts")
    )


def stream_daily_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by device and day in an append-only stream with expiring state."""
    output_dir = create_scratch_dir(spark)
    replay = Replay(
        {
            "views": _read_views(spark, data_dir).select(
                "log_id", "mid", "last_page_id", "ts", "arrived_at"
            )
        }
    )
    source = replay.source("views")
    checkpoint_dir = f"{output_dir}/progress"
    replay.run(
        lambda: await_termination(
            start_first_sightings(
                spark, source, output_dir, checkpoint_dir, trigger=AVAILABLE_NOW_TRIGGER
            )
        )
    )
    return first_seen_table(spark, output_dir).read()


def partitioned_upsert(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SALE_NOON
) -> DataFrame:
    """Upsert the last visit per device and day in two batches, labelling each row kept, replaced or inserted."""
    schema = build_schema(
        dt=STRING,
        mid=STRING,
        log_id=LONG,
        user_id=STRING,
        page_id=STRING,
        ts=LONG,
        load=INT,
    )
    table = KeyedTable(
        spark,
        create_scratch_dir(spark),
        schema,
        DEVICE_DAY_KEY,
        partition="dt",
        prefer=[desc("load")],
    )
    entry_views = activity.filter_entry_views(_read_views(spark, data_dir)).withColumn(
        "dt", local_day(col("ts"))
    )

    def upsert_batch(load_number: int, batch_df: DataFrame) -> DataFrame:
        table.upsert(
            first_per_key(batch_df, DEVICE_DAY_KEY, [desc("log_id")]).withColumn(
                "load", lit(load_number)
            )
        )
        return table.read()

    before_df = upsert_batch(1, entry_views.where(col("arrived_at") < second_load_from))
    after_df = upsert_batch(2, entry_views.where(col("arrived_at") >= second_load_from))
    outcome = (
        when(col("load") == 1, "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    joined_df = after_df.join(
        before_df.select(*DEVICE_DAY_KEY, lit(True).alias("was_stored")),
        DEVICE_DAY_KEY,
        "left",
    )
    return joined_df.select(*after_df.drop("load").columns, outcome.alias("outcome"))


def dau_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily page views before the session entry filter, after it, and after deduplication."""
    return activity.count_rows_by_stage(_read_views(spark, data_dir))


def dau_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices by channel, app version, province and gender."""
    visits = activity.get_first_daily_visits(_read_views(spark, data_dir))
    return activity.count_actives_by_dimension(
        read_dimensions(spark, data_dir).enrich(visits, AS_OF)
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active accounts and anonymous devices per day."""
    return activity.count_active_accounts(_read_views(spark, data_dir))


def new_flag_repair(
    spark: SparkSession, data_dir: str, opening_day: str | date = OPENING_DAY
) -> DataFrame:
    """Return all page views with the new-visitor flag corrected."""
    return activity.repair_new_flags(
        _read_views(spark, data_dir), parse_day(opening_day)
    )


def device_retention(
    spark: SparkSession,
    data_dir: str,
    first: str | date = OPENING_DAY,
    last: str | date = AS_OF,
) -> DataFrame:
    """Compute day-1 to day-7 device retention, with cohorts defined by first-seen date."""
    return activity.compute_retention(
        _read_views(spark, data_dir), parse_day(first), parse_day(last)
    )


def approx_rolling_actives(
    spark: SparkSession,
    data_dir: str,
    first: str | date = OPENING_DAY,
    last: str | date = AS_OF,
) -> DataFrame:
    """Estimate rolling daily, weekly and monthly active devices from stored daily sketches."""
    sketches = ActiveDeviceSketches(spark, create_scratch_dir(spark))
    sketches.add(_read_views(spark, data_dir))
    return sketches.rolling(parse_day(first), parse_day(last))
