"""The traffic and trade pipelines, from raw topics to the tables that the dashboard reads.

Jobs communicate only through persisted tables, and each has its own checkpoint directory under
``progress``, so they can be stopped and restarted independently.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.streams import Source
from tillstream.sources.topics import Topics
from tillstream.streaming.daily_actives import start_daily_actives
from tillstream.streaming.log_split import start_log_split
from tillstream.streaming.order_intake import start_intake_join, start_order_intake
from tillstream.streaming.order_join import DEFAULT_SALTING
from tillstream.streaming.router import start_router
from tillstream.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    LIVE_TRIGGER,
    Trigger,
    await_termination,
)
from tillstream.streaming.spread import Spread
from tillstream.warehouse.tables import LogTables

Chain = Mapping[str, Callable[..., StreamingQuery]]


def traffic_chain(
    spark: SparkSession,
    source: Source,
    target: str,
    progress: str,
    dimensions: str | None = None,
    as_of: str | date | None = None,
) -> Chain:
    """Build the traffic pipeline: raw logs -> event tables -> daily-active table."""
    pages_path = LogTables(spark, target).pages.create().path
    return {
        "split": partial(start_log_split, spark, source, target, f"{progress}/split"),
        "actives": partial(
            start_daily_actives,
            spark,
            pages_path,
            target,
            f"{progress}/actives",
            dimensions,
            as_of,
        ),
    }


def trade_chain(
    spark: SparkSession,
    source: Source,
    rules: str,
    target: str,
    progress: str,
    as_of: str | date | None = None,
    spread: Spread = DEFAULT_SALTING,
    topics: Topics | None = None,
) -> Chain:
    """Build the trade pipeline: raw CDC events -> facts and dimensions -> clean order streams -> wide order table.

    With ``topics``, facts are published to one topic per table and operation, and orders are consumed from those topics.
    """
    return {
        "route": partial(
            start_router, spark, source, rules, target, f"{progress}/route", topics
        ),
        "intake": partial(
            start_order_intake,
            spark,
            target,
            target,
            f"{progress}/intake",
            as_of,
            topics,
        ),
        "join": partial(
            start_intake_join, spark, target, target, f"{progress}/join", spread
        ),
    }


def run_chain(chain: Chain, trigger: Trigger = LIVE_TRIGGER) -> None:
    """Run all jobs until one terminates, or with ``AVAILABLE_NOW_TRIGGER`` run each to completion in order."""
    if trigger == AVAILABLE_NOW_TRIGGER:
        for start_query in chain.values():
            await_termination(start_query(trigger=trigger))
        return
    active_queries: list[StreamingQuery] = []
    try:
        for start_query in chain.values():
            active_queries.append(start_query(trigger=trigger))
        while not any(query.awaitTermination(1) for query in active_queries):
            continue
    finally:
        for query in active_queries:
            query.stop()
