"""Sessionize each device's ordered views into visits, starting a new visit at each view with no previous page.

Visits have no inactivity timeout and can span midnight. A device's first view always starts a visit.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, when

from tillstream.functions.calendar import SHOP_TIMEZONE, epoch_ms_to_date, local_day
from tillstream.operators.sequences import Sequences
from tillstream.plans.activity import VIEW_ORDER, is_entry_view
from tillstream.session import materialize

# Looks up the ``ts`` of the earliest view of each ``mid`` in a table of devices.
FirstViewsFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class VisitCutoff:
    """Selects visits that start at or after ``ms``. Providing ``first_views`` avoids scanning earlier views."""

    ms: int
    first_views: FirstViewsFn | None = None

    def earlier_devices(self, views: DataFrame, recent_views: DataFrame) -> DataFrame:
        """Return devices with a view before the cutoff.

        Includes at least every device whose first view in ``recent_views`` may continue an earlier visit.
        """
        if self.first_views is None:
            return (
                views.where(col("mid").isNotNull() & (col("ts") < self.ms))
                .select("mid")
                .distinct()
            )
        first_recent_views = recent_views.groupBy("mid").agg(
            min_by("is_entry", struct(*VIEW_ORDER)).alias("is_entry")
        )
        candidate_devices = materialize(
            first_recent_views.where(~col("is_entry")).select("mid")
        )
        return materialize(
            self.first_views(candidate_devices).where(col("ts") < self.ms).select("mid")
        )

    def recent(self, views: DataFrame) -> DataFrame:
        """Return the views at or after the cutoff."""
        if "dt" in views.columns:
            # Prune older date partitions. The one-day margin covers views partitioned in another time zone.
            views = views.where(
                col("dt") >= str(epoch_ms_to_date(self.ms) - timedelta(days=1))
            )
        return views.where(col("ts") >= self.ms)


def _build_device_timelines(
    views: DataFrame, columns: Sequence[str], since: VisitCutoff | None
) -> Sequences:
    """Build each device's ordered sequence of deduplicated views, with an ``is_entry`` flag.

    With ``since``, a device's earlier views are replaced by one placeholder entry view just before the
    cutoff. Later views that continue an earlier visit attach to it instead of starting a new visit.
    """
    selected_columns = dict.fromkeys(["mid", *VIEW_ORDER, *columns])
    device_views = (since.recent(views) if since else views).where(
        col("mid").isNotNull()
    )
    recent_views = timeline_rows = device_views.select(
        *selected_columns, is_entry_view().alias("is_entry")
    )
    if since:
        placeholder = {"ts": lit(since.ms - 1), "is_entry": lit(True)}
        timeline_rows = recent_views.unionByName(
            since.earlier_devices(views, recent_views).withColumns(placeholder),
            allowMissingColumns=True,
        )
    return Sequences.of(
        timeline_rows, ["mid"], VIEW_ORDER, copies=True, sample_from=recent_views
    )


def summarize_visits(
    views: DataFrame,
    columns: Sequence[str],
    measures: Sequence[Column] = (),
    since: VisitCutoff | None = None,
) -> DataFrame:
    """Return one row per visit with ``mid``, the ``first`` view as a struct, the ``views`` count and ``measures``.

    Args:
        columns: view columns to include in ``first``, in addition to ``ts`` and ``log_id``. The
            measures may also reference them.
        measures: aggregate expressions evaluated over each visit's views.
        since: return only visits that start at or after this cutoff.
    """
    entry_log_id = when(col("is_entry"), col("log_id"))
    sessionized_views = (
        _build_device_timelines(views, columns, since)
        .scan(latest={"entry": entry_log_id})
        .rows
    )
    first_view = F.min(struct(*VIEW_ORDER, *columns)).alias("first")
    visits = (
        sessionized_views.groupBy("entry", "mid")
        .agg(first_view, count("*").alias("views"), *measures)
        .drop("entry")
    )
    return visits if since is None else visits.where(col("first.ts") >= since.ms)


def build_visit_table(views: DataFrame, zone: str = SHOP_TIMEZONE) -> DataFrame:
    """Build a table of all visits with their entry page, exit page, view count and duration."""
    measures = [
        max_by("page_id", struct(*VIEW_ORDER)).alias("exit_page"),
        F.sum("during_time").alias("duration_ms"),
    ]
    return summarize_visits(
        views, ["channel", "page_id", "during_time"], measures
    ).select(
        col("first.log_id").alias("session_id"),
        "mid",
        local_day(col("first.ts"), zone).alias("dt"),
        "first.channel",
        col("first.ts").alias("start_ts"),
        col("first.page_id").alias("entry_page"),
        "exit_page",
        "views",
        "duration_ms",
    )


def get_page_transitions(
    views: DataFrame, since: VisitCutoff | None = None
) -> DataFrame:
    """Return the visit's ``start_ts``, the ``step`` and both pages for each pair of consecutive views in a visit."""
    timelines = _build_device_timelines(
        views, ["page_id"], since
    ).with_hot_keys_stored()
    numbered_views = timelines.scan(
        totals={"nth": lit(1)}, previous={"source_page": col("page_id")}
    )
    is_visit_start = col("is_entry") | (col("nth") == 1)
    sessionized_views = numbered_views.scan(
        latest={"start": when(is_visit_start, struct("nth", "ts"))}
    ).rows
    transitions = sessionized_views.where(~is_visit_start).select(
        col("start.ts").alias("start_ts"),
        (col("nth") - col("start.nth")).cast("int").alias("step"),
        "source_page",
        col("page_id").alias("target_page"),
    )
    return (
        transitions if since is None else transitions.where(col("start_ts") >= since.ms)
    )
