"""Traffic dashboard queries. Reporting periods end on the day before ``as_of``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import traffic, visits
from tillstream.plans.ranges import Days, Ranges
from tillstream.queries.defaults import AS_OF, DASHBOARD_DAYS
from tillstream.session import create_scratch_dir
from tillstream.sources.tables import table_path
from tillstream.streaming.heavy_devices import read_heavy_devices, start_heavy_devices
from tillstream.streaming.hourly_traffic import (
    hourly_traffic_table,
    start_hourly_traffic,
)
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, await_termination
from tillstream.streaming.sessions import closed_sessions_table, start_sessions
from tillstream.streaming.state import EndOfInputMarker
from tillstream.warehouse.inputs import read_input, get_stored_first_views


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "page_log")


def visit_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
) -> DataFrame:
    """Count page views, visitors and new visitors for each period."""
    return traffic.compute_traffic_totals(
        _read_views(spark, data_dir), Ranges.before(as_of, days)
    )


def pv_by_day(
    spark: SparkSession, data_dir: str, as_of: str | date = AS_OF, days: Days = 30
) -> DataFrame:
    """Count page views for each day of the period."""
    return traffic.count_views_by_day(
        _read_views(spark, data_dir), Ranges.before(as_of, days)
    )


def uv_by_day(
    spark: SparkSession, data_dir: str, as_of: str | date = AS_OF, days: Days = 30
) -> DataFrame:
    """Count unique visitors (distinct devices) for each day of the period."""
    return traffic.count_devices_by_day(
        _read_views(spark, data_dir), Ranges.before(as_of, days)
    )


def new_vs_returning(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
) -> DataFrame:
    """Compare new and returning visitors by views, visitor count, bounce rate, visit duration and depth."""
    first_views = get_stored_first_views(spark, data_dir)
    return traffic.compare_new_and_returning(
        _read_views(spark, data_dir), Ranges.before(as_of, days), first_views
    )


def channel_pv(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
) -> DataFrame:
    """Count page views by channel for each period."""
    return traffic.count_views_by_channel(
        _read_views(spark, data_dir), Ranges.before(as_of, days)
    )


def channel_bounce(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
) -> DataFrame:
    """Compute the bounce rate (share of single-page visits) by entry channel for each period."""
    first_views = get_stored_first_views(spark, data_dir)
    return traffic.compute_bounce_rate_by_channel(
        _read_views(spark, data_dir), Ranges.before(as_of, days), first_views
    )


def page_paths(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
) -> DataFrame:
    """Count page-to-page transitions by visit step for each period."""
    first_views = get_stored_first_views(spark, data_dir)
    return traffic.count_page_transitions(
        _read_views(spark, data_dir), Ranges.before(as_of, days), first_views
    )


def conversion_funnel(
    spark: SparkSession,
    data_dir: str,
    as_of: str | date = AS_OF,
    days: Days = DASHBOARD_DAYS,
) -> DataFrame:
    """Count the users who reach the home, product, cart, order and payment pages in each period."""
    return traffic.compute_funnel(
        _read_views(spark, data_dir), Ranges.before(as_of, days)
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of all visits underlying the bounce, depth and path metrics."""
    return visits.build_visit_table(_read_views(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail dwell time for each page, by app version and overall."""
    return traffic.estimate_dwell_quantiles(_read_views(spark, data_dir))


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all page views through the streaming job and return hourly views and visitors by channel."""
    output_dir = create_scratch_dir(spark)
    replay = Replay(
        {
            "views": _read_views(spark, data_dir).select(
                "log_id", "mid", "channel", "ts", "arrived_at"
            )
        }
    )
    source = replay.source("views")
    checkpoint_dir = f"{output_dir}/progress"
    replay.run(
        lambda: await_termination(
            start_hourly_traffic(
                spark, source, output_dir, checkpoint_dir, trigger=AVAILABLE_NOW_TRIGGER
            )
        )
    )
    return hourly_traffic_table(spark, output_dir).read().drop("batch")


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions the streaming job closes after 30 minutes of inactivity, with bounces flagged."""
    output_dir = create_scratch_dir(spark)
    replay = Replay(
        {
            "views": _read_views(spark, data_dir).select(
                "log_id", "mid", "ts", "arrived_at"
            )
        }
    )
    source = replay.source("views")
    checkpoint_dir = f"{output_dir}/progress"
    replay.run(
        lambda: await_termination(
            start_sessions(
                spark, source, output_dir, checkpoint_dir, trigger=AVAILABLE_NOW_TRIGGER
            )
        ),
        at_end=EndOfInputMarker(spark, checkpoint_dir).announce,
    )
    return closed_sessions_table(spark, output_dir).read()


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that send at least 1% of a day's messages, using a bounded-memory streaming job."""
    output_dir = create_scratch_dir(spark)
    source = table_path(data_dir, "page_log")
    await_termination(
        start_heavy_devices(
            spark,
            source,
            output_dir,
            f"{output_dir}/progress",
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    return read_heavy_devices(spark, output_dir)
