"""Streaming job that maintains the daily-active table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.calendar import SHOP_TIMEZONE, day_or_today, local_day
from tillstream.plans import activity
from tillstream.plans.dimensions import enrich_point_in_time
from tillstream.schemas import LONG, PAGE_VIEW, STRING, build_schema
from tillstream.session import cached, computed, run_concurrently
from tillstream.sources.append_table import AppendTable
from tillstream.sources.streams import Source, open_page_views
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start_job
from tillstream.warehouse.tables import (
    ChangeTables,
    daily_active_table,
    daily_append_table,
    has_snapshots,
    read_dimensions,
)


def missing_device_views_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table of views that the daily-active job rejected for having no device ID."""
    return daily_append_table(spark, f"{target}/views_without_device", PAGE_VIEW)


def batch_counts_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table of counts per batch and day: views ``received``, ``entries`` among them, and new ``devices``."""
    schema = build_schema(
        batch=STRING, dt=STRING, received=LONG, entries=LONG, devices=LONG
    )
    return AppendTable(spark, f"{target}/daily_active_counts", schema)


def start_daily_actives(
    spark: SparkSession,
    source: Source,
    target: str,
    progress: str,
    dimensions: str | None = None,
    as_of: str | date | None = None,
    zone: str = SHOP_TIMEZONE,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Upsert each device's first visit per day, enriched with the user and province attributes at that time.

    The target table is the job's only state, so a view counts toward its event date however late
    it arrives, and the job can recover from that table alone. Ages are computed as of ``as_of``,
    which defaults to the day the batch runs.

    ``dimensions`` is a snapshot directory, reloaded for each batch, or a CDC router's target.
    With a router, its history supplies the attributes as of each visit's arrival, however far ahead the router is.
    """
    table = daily_active_table(spark, target).create()
    rejected_table = missing_device_views_table(spark, target).create()
    counts_table = batch_counts_table(spark, target).create()

    def process_batch(views: DataFrame, batch_id: str) -> None:
        with (
            cached(views),
            cached(activity.get_first_daily_visits(views, zone)) as visits,
            computed(
                activity.filter_new_or_earlier_visits(visits, table.matching(visits))
            ) as visits_to_upsert,
        ):
            # Write the counts before the upsert so that a replayed batch reports the same values.
            run_concurrently(
                spark,
                lambda: counts_table.append(
                    _compute_stage_counts(views, visits_to_upsert, zone), batch_id
                ),
                lambda: rejected_table.append(
                    views.where(col("mid").isNull()), batch_id
                ),
            )
            table.upsert(
                activity.to_daily_actives(
                    _enrich_visits(
                        visits_to_upsert, dimensions, day_or_today(as_of, zone)
                    )
                )
            )

    # Clock skew can spread even a small batch over many date partitions; this setting lets them be written in parallel.
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    views = _nullify_unused_fields(open_page_views(spark, source))
    return start_job(
        "daily-actives", views, process_batch, progress, trigger, settings=settings
    )


def _enrich_visits(visits: DataFrame, dimensions: str | None, as_of: date) -> DataFrame:
    spark = visits.sparkSession
    if dimensions is None or has_snapshots(spark, dimensions):
        return read_dimensions(spark, dimensions, needed_by=visits).enrich(
            visits, as_of
        )
    # Break ties on arrival time by ordering each visit after all dimension changes.
    positioned_visits = visits.withColumns(
        {"partition_id": lit(2**63 - 1), "msg_offset": col("log_id")}
    )
    return enrich_point_in_time(
        positioned_visits,
        ChangeTables(spark, dimensions).history_for(positioned_visits),
        as_of,
    )


def _nullify_unused_fields(views: DataFrame) -> DataFrame:
    """Null out the detail columns of views that are only counted, so that a batch is cheap to cache."""
    is_stored = activity.is_entry_view() | col("mid").isNull()
    detail_cols = views.drop("mid", "last_page_id", "ts").columns
    return views.withColumns({name: when(is_stored, col(name)) for name in detail_cols})


def _compute_stage_counts(
    views: DataFrame, visits_to_upsert: DataFrame, zone: str
) -> DataFrame:
    received_views = views.select(
        local_day(col("ts"), zone).alias("dt"),
        activity.is_entry_view().alias("is_entry"),
    )
    combined = received_views.unionByName(
        visits_to_upsert.select("dt", "unseen"), allowMissingColumns=True
    )
    return combined.groupBy("dt").agg(
        count("is_entry").alias("received"),
        count_if("is_entry").alias("entries"),
        count_if("unseen").alias("devices"),
    )
