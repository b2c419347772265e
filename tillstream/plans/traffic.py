"""Traffic dashboard metrics. Redelivered views are deduplicated, and visits are assigned to their start date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    first,
    grouping,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from tillstream.plans.ranges import Ranges
from tillstream.plans.visits import (
    FirstViewsFn,
    VisitCutoff,
    get_page_transitions,
    summarize_visits,
)

# The pages of the purchase funnel, in order.
FUNNEL_PAGES = ("home", "good_detail", "cart", "trade", "payment")


def _count_views_by_days_ago(
    views: DataFrame, ranges: Ranges, *group_columns: str
) -> DataFrame:
    distinct_views = (
        ranges.views(views).select("log_id", "age", *group_columns).distinct()
    )
    return distinct_views.groupBy("age", *group_columns).agg(
        count("*").alias("pv_count")
    )


def _fill_missing_days(counts: DataFrame, ranges: Ranges, measure: str) -> DataFrame:
    ages = counts.sparkSession.range(1, max(ranges.spans) + 1, 1, 1).select(
        col("id").cast("int").alias("age")
    )
    day = date_sub(lit(ranges.as_of), col("age")).cast("string")
    return ages.join(counts, "age", "left").select(day.alias("dt"), measure).fillna(0)


def _count_bounces() -> Column:
    return count_if(col("views") == 1)


def compute_traffic_totals(views: DataFrame, ranges: Ranges) -> DataFrame:
    """Count page views, distinct devices and self-reported new devices per period."""
    new_age = when(col("is_new") == "1", col("age"))
    device_views = ranges.views(views).where(col("mid").isNotNull())
    devices = device_views.groupBy("mid").agg(
        F.min("age").alias("age"), F.min(new_age).alias("new_age")
    )
    device_counts = devices.groupBy("age", "new_age").agg(count("*").alias("devices"))
    counts = _count_views_by_days_ago(views, ranges).unionByName(
        device_counts, allowMissingColumns=True
    )
    per_period = ranges.fan_out(counts).groupBy("days")
    totals = per_period.agg(
        F.sum("pv_count").alias("pv_count"),
        F.sum("devices").alias("uv_count"),
        F.sum(when(col("new_age") <= col("days"), col("devices"))).alias("new_count"),
    )
    return ranges.frame(views.sparkSession).join(totals, "days", "left").fillna(0)


def count_views_by_day(views: DataFrame, ranges: Ranges) -> DataFrame:
    """Count views per day over the longest period, filling missing days with 0."""
    return _fill_missing_days(
        _count_views_by_days_ago(views, ranges), ranges, "pv_count"
    )


def count_devices_by_day(views: DataFrame, ranges: Ranges) -> DataFrame:
    """Count distinct devices per day over the longest period, whether or not they start a visit that day."""
    counts = (
        ranges.views(views).groupBy("age").agg(count_distinct("mid").alias("uv_count"))
    )
    return _fill_missing_days(counts, ranges, "uv_count")


def count_views_by_channel(views: DataFrame, ranges: Ranges) -> DataFrame:
    """Count views per period and channel, treating null as a separate channel."""
    per_period = ranges.fan_out(_count_views_by_days_ago(views, ranges, "channel"))
    return per_period.groupBy("days", "channel").agg(
        F.sum("pv_count").alias("pv_count")
    )


def compute_bounce_rate_by_channel(
    views: DataFrame, ranges: Ranges, first_views: FirstViewsFn | None = None
) -> DataFrame:
    """Compute the percentage of single-view visits per period and entry channel."""
    visits = summarize_visits(
        views, ["channel"], since=VisitCutoff(ranges.start_ms, first_views)
    )
    per_period = ranges.fan_out(
        visits.withColumn("age", ranges.age_at(col("first.ts")))
    )
    return per_period.groupBy("days", "first.channel").agg(
        count("*").alias("sessions"),
        _count_bounces().alias("bounces"),
        (100.0 * _count_bounces() / count("*")).alias("bounce_pct"),
    )


def compare_new_and_returning(
    views: DataFrame, ranges: Ranges, first_views: FirstViewsFn | None = None
) -> DataFrame:
    """Compute visit metrics for new and returning devices per period."""
    duration = F.sum("during_time").alias("duration_ms")
    visits = summarize_visits(
        views,
        ["is_new", "during_time"],
        [duration],
        VisitCutoff(ranges.start_ms, first_views),
    )
    visitor_type = (
        when(col("first.is_new") == "1", "new").otherwise("old").alias("visitor")
    )
    per_period = ranges.fan_out(
        visits.withColumn("age", ranges.age_at(col("first.ts")))
    )
    return per_period.groupBy("days", visitor_type).agg(
        F.sum("views").alias("views"),
        count_distinct("mid").alias("visitors"),
        (100.0 * _count_bounces() / count("*")).alias("bounce_pct"),
        avg("duration_ms").alias("mean_duration_ms"),
        avg("views").alias("mean_depth"),
    )


def count_page_transitions(
    views: DataFrame, ranges: Ranges, first_views: FirstViewsFn | None = None
) -> DataFrame:
    """Count page-to-page transitions per period and visit step."""
    transitions = get_page_transitions(
        views, VisitCutoff(ranges.start_ms, first_views)
    ).withColumn("age", ranges.age_at(col("start_ts")))
    return (
        ranges.fan_out(transitions)
        .groupBy("days", "step", "source_page", "target_page")
        .agg(count("*").alias("moves"))
    )


def compute_funnel(
    views: DataFrame, ranges: Ranges, pages: Sequence[str] = FUNNEL_PAGES
) -> DataFrame:
    """Count the distinct users who viewed each funnel page per period.

    Stages are counted independently, so a later stage can have more users than an earlier one.
    """
    funnel_views = ranges.views(views).where(
        col("page_id").isin(*pages) & (col("user_id") != "")
    )
    latest_views = funnel_views.groupBy("page_id", "user_id").agg(
        F.min("age").alias("age")
    )
    counts = (
        ranges.fan_out(latest_views)
        .groupBy("days", "page_id")
        .agg(count("*").alias("users"))
    )
    stages = ranges.frame(views.sparkSession).select(
        "days", posexplode(lit(list(pages))).alias("index", "page_id")
    )
    first_stage_users = first("users").over(Window.partitionBy("days").orderBy("index"))
    return (
        stages.join(counts, ["days", "page_id"], "left")
        .fillna(0)
        .select(
            "days",
            (col("index") + 1).alias("stage"),
            "page_id",
            "users",
            try_divide(100.0 * col("users"), first_stage_users).alias("pct_of_first"),
        )
    )


def estimate_dwell_quantiles(views: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time for each page, per app version and across all versions.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    A duration of 0 means that none was reported, so only positive durations are included.
    """
    dwell_times = (
        views.where(col("during_time") > 0)
        .select("log_id", "page_id", "version_code", "during_time")
        .distinct()
    )
    summaries = dwell_times.groupingSets(
        [["page_id", "version_code"], ["page_id"]], "page_id", "version_code"
    ).agg(
        (grouping("version_code") == 1).alias("all_versions"),
        count("*").alias("views"),
        percentile_approx("during_time", [0.5, 0.9, 0.99], accuracy).alias("quantiles"),
    )
    quantile_columns = {
        name: col("quantiles")[index]
        for index, name in enumerate(("p50", "p90", "p99"))
    }
    return summaries.withColumns(quantile_columns).drop("quantiles")
