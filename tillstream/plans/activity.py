"""Daily activity metrics. A device is active on a day if it starts a visit that day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    explode,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from tillstream.functions.calendar import (
    SHOP_TIMEZONE,
    day_start_ms,
    hour_label,
    local_date,
    local_day,
    local_hour,
)
from tillstream.operators.joins import lookup
from tillstream.operators.ranking import first_per_key
from tillstream.operators.records import select_schema
from tillstream.schemas import (
    DEVICE,
    INT,
    LONG,
    STRING,
    build_schema,
    build_string_schema,
)

DAILY_ACTIVE_SCHEMA = build_schema(
    DEVICE,
    build_string_schema("page_id", "page_item", "page_item_type", "source_type"),
    build_schema(during_time=LONG, user_gender=STRING, user_age=INT),
    build_string_schema(
        "province_name",
        "province_iso_code",
        "province_3166_2",
        "province_area_code",
        "dt",
        "hr",
    ),
    ts=LONG,
    log_id=LONG,
)
DEVICE_DAY_KEY = ["mid", "dt"]
VIEW_ORDER = ["ts", "log_id"]


def is_entry_view() -> Column:
    """Return whether a view has no previous page. An empty string in ``last_page_id`` counts as a page."""
    return col("last_page_id").isNull()


def filter_entry_views(views: DataFrame) -> DataFrame:
    """Keep the views that start a visit and have a non-null device ID."""
    return views.where(is_entry_view() & col("mid").isNotNull())


def filter_by_date_range(
    views: DataFrame, start_date: date, end_date: date, tz: str = SHOP_TIMEZONE
) -> DataFrame:
    """Keep the views from ``start_date`` to ``end_date``, inclusive."""
    end_exclusive = end_date + timedelta(days=1)
    if "dt" in views.columns:
        # Prune date partitions, with a one-day margin for views partitioned in another time zone.
        views = views.where(
            col("dt").between(str(start_date - timedelta(days=1)), str(end_exclusive))
        )
    return views.where(
        (col("ts") >= day_start_ms(start_date, tz))
        & (col("ts") < day_start_ms(end_exclusive, tz))
    )


def get_first_daily_visits(views: DataFrame, tz: str = SHOP_TIMEZONE) -> DataFrame:
    """Return the earliest entry view per device and day, with its ``dt`` and ``hr``."""
    entry_views = filter_entry_views(views).withColumn("dt", local_day(col("ts"), tz))
    return first_per_key(entry_views, DEVICE_DAY_KEY, VIEW_ORDER).withColumn(
        "hr", local_hour(col("ts"), tz)
    )


def filter_new_or_earlier_visits(visits: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep first visits that are new for their device and day (flagged ``unseen``) or precede the stored one."""
    existing = stored.select(*DEVICE_DAY_KEY, struct(*VIEW_ORDER).alias("_stored"))
    joined = visits.join(existing, DEVICE_DAY_KEY, "left").withColumn(
        "unseen", col("_stored").isNull()
    )
    return joined.where(col("unseen") | (struct(*VIEW_ORDER) < col("_stored"))).drop(
        "_stored"
    )


def to_daily_actives(enriched: DataFrame) -> DataFrame:
    """Project first visits enriched with user and province attributes onto the daily-active schema."""
    return select_schema(
        enriched.withColumnRenamed("province_3166_2_code", "province_3166_2"),
        DAILY_ACTIVE_SCHEMA,
    )


def count_devices_by_hour(actives: DataFrame) -> DataFrame:
    """Count devices by day and hour of first visit, with the daily total. Empty hours are omitted."""
    hourly_counts = actives.groupBy("dt", "hr").agg(count("*").alias("devices"))
    return hourly_counts.withColumn(
        "day_total", F.sum("devices").over(Window.partitionBy("dt"))
    )


def compare_with_previous_day(actives: DataFrame, day: date) -> DataFrame:
    """Count devices by hour of first visit on ``day`` and the previous day, returning all 24 hours."""
    is_today = col("dt") == str(day)
    is_yesterday = col("dt") == str(day - timedelta(days=1))
    hourly_counts = actives.groupBy("hr").agg(
        count_if(is_today).alias("today"), count_if(is_yesterday).alias("yesterday")
    )
    summary = hourly_counts.dropna(subset="hr").agg(
        map_from_entries(
            collect_list(struct("hr", struct("today", "yesterday")))
        ).alias("hours"),
        F.sum("today").alias("dau_total"),
    )
    all_hours = explode(transform(sequence(lit(0), lit(23)), hour_label)).alias("hr")
    counts = try_element_at("hours", col("hr"))
    return (
        summary.select("*", all_hours)
        .select(
            "hr",
            counts["today"].alias("dau_today"),
            counts["yesterday"].alias("dau_yesterday"),
            "dau_total",
        )
        .fillna(0)
    )


def count_rows_by_stage(views: DataFrame, tz: str = SHOP_TIMEZONE) -> DataFrame:
    """Count rows per day before and after the entry filter (including duplicates), and after deduplication."""
    return views.groupBy(local_day(col("ts"), tz).alias("dt")).agg(
        count("*").alias("received"),
        count_if(is_entry_view()).alias("entries"),
        count_distinct(when(is_entry_view(), col("mid"))).alias("devices"),
    )


def count_actives_by_dimension(actives: DataFrame) -> DataFrame:
    """Count daily active devices by channel, app version, province and gender in one pass."""
    dimensions = actives.select(
        "dt",
        "channel",
        "version_code",
        col("province_name").alias("province"),
        col("user_gender").alias("gender"),
    )
    unpivoted = dimensions.unpivot("dt", None, "dimension", "label")
    return unpivoted.groupBy("dt", "dimension", "label").agg(
        count("*").alias("devices")
    )


def count_active_accounts(views: DataFrame, tz: str = SHOP_TIMEZONE) -> DataFrame:
    """Count active accounts, multi-device accounts and anonymous devices per day."""
    account = nullif(col("user_id"), lit(""))
    entry_views = filter_entry_views(views).select(
        local_day(col("ts"), tz).alias("dt"), "mid", account.alias("account")
    )
    # Explode each pair into an account row and a device row, so one aggregation covers both.
    entities = entry_views.distinct().select(
        "dt",
        col("account").isNotNull().alias("linked"),
        explode(create_map(lit("account"), "account", lit("device"), "mid")).alias(
            "kind", "id"
        ),
    )
    link_counts = (
        entities.dropna(subset="id")
        .groupBy("dt", "kind", "id")
        .agg(count_if("linked").alias("links"))
    )
    is_account = col("kind") == "account"
    return link_counts.groupBy("dt").agg(
        count_if(is_account).alias("users"),
        count_if(is_account & (col("links") > 1)).alias("multi_device_users"),
        count_if(~is_account & (col("links") == 0)).alias("anonymous_devices"),
    )


def repair_new_flags(
    views: DataFrame, launch_date: date, tz: str = SHOP_TIMEZONE
) -> DataFrame:
    """Clear ``is_new`` flags set after a device's first day, for example by an app reinstall.

    Timestamps before ``launch_date`` come from incorrect clocks and never count as a first day.
    """
    valid_views = views.where(col("ts") >= day_start_ms(launch_date, tz))
    first_seen = valid_views.groupBy("mid").agg(
        local_day(F.min("ts"), tz).alias("first_dt")
    )
    dated_views = views.select(
        "log_id", "mid", local_day(col("ts"), tz).alias("dt"), "is_new"
    ).distinct()
    is_stale = ((col("is_new") == "1") & (col("dt") > col("first_dt"))).eqNullSafe(True)
    is_new = when(is_stale, "0").otherwise(col("is_new"))
    return lookup(dated_views, first_seen, "mid").select(
        "log_id",
        "mid",
        "dt",
        "first_dt",
        is_new.alias("is_new"),
        is_stale.alias("repaired"),
    )


def compute_retention(
    views: DataFrame,
    start_date: date,
    end_date: date,
    horizon: int = 7,
    tz: str = SHOP_TIMEZONE,
) -> DataFrame:
    """Compute day-1 to day-``horizon`` device retention, with cohorts by first active day in the period."""
    entry_views = filter_entry_views(
        filter_by_date_range(views, start_date, end_date, tz)
    )
    active_days = entry_views.select(
        "mid", local_date(col("ts"), tz).alias("day")
    ).distinct()
    # Each device's list is bounded to one element per day of the period, regardless of its view count.
    device_activity = active_days.groupBy("mid").agg(
        F.min("day").alias("cohort"), collect_list("day").alias("days")
    )
    retained_counts = (
        count_if(array_contains("days", date_add("cohort", n)))
        for n in range(1, horizon + 1)
    )
    cohorts = device_activity.groupBy("cohort").agg(
        count("*").alias("cohort_size"), array(*retained_counts).alias("returns")
    )
    offset = col("index") + 1
    return (
        cohorts.select(
            "cohort", "cohort_size", posexplode("returns").alias("index", "retained")
        )
        .where(date_add("cohort", offset) <= lit(end_date))
        .select(
            col("cohort").cast("string").alias("cohort_dt"),
            offset.alias("day_offset"),
            "cohort_size",
            "retained",
            (100.0 * col("retained") / col("cohort_size")).alias("retained_pct"),
        )
    )
