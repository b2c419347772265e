"""Tests that task failures and cache loss caused by losing an executor do not change results."""

import pytest
from pyspark import TaskContext

from tests.support import assert_matches_sql
from tests.test_queries_match_sql import REFERENCE_SQL
from tillstream.queries import activity, documents, logs, orders, trade, traffic
from tillstream.queries.defaults import AS_OF
from tillstream.schemas import INPUT_TABLES
from tillstream.session import configured
from tillstream.sources.streams import open_stream
from tillstream.sources.tables import table_path
from tillstream.streaming.daily_actives import start_daily_actives
from tillstream.streaming.log_split import start_log_split
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, await_termination
from tillstream.warehouse.tables import LogTables, daily_active_table


@pytest.fixture(autouse=True)
def caches_always_lost(spark, monkeypatch):
    """Make persist() a no-op so that every action recomputes its DataFrame from lineage."""
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df: df)


@pytest.fixture
def failing_stream(spark, odd_shop, tmp_path):
    """Yield a factory for input streams in which each task's first attempt fails after a few hundred rows."""
    failure_marker = tmp_path / "a task failed"

    def fail_midway(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise OSError("a task failed on purpose")
            yield batch

    def open_failing_stream(table_name):
        stream_df = open_stream(
            spark, table_path(odd_shop.path, table_name), INPUT_TABLES[table_name]
        )
        return stream_df.mapInArrow(fail_midway, stream_df.schema)

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        yield open_failing_stream
    assert failure_marker.exists()


def test_log_split_discards_output_of_failed_tasks(
    spark, odd_shop, failing_stream, tmp_path
):
    await_termination(
        start_log_split(
            spark,
            failing_stream("app_log"),
            str(tmp_path),
            f"{tmp_path}/progress",
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    stored_df = LogTables(spark, str(tmp_path)).displays.read().drop("arrived_at")
    assert_matches_sql(stored_df, odd_shop.database, REFERENCE_SQL[logs.log_displays])


def test_daily_actives_job_recovers_from_task_failures(
    spark, odd_shop, failing_stream, tmp_path
):
    job_args = (
        failing_stream("page_log"),
        str(tmp_path),
        f"{tmp_path}/progress",
        odd_shop.path,
    )
    await_termination(
        start_daily_actives(spark, *job_args, AS_OF, trigger=AVAILABLE_NOW_TRIGGER)
    )
    stored_df = daily_active_table(spark, str(tmp_path)).read().drop("log_id")
    assert_matches_sql(stored_df, odd_shop.database, REFERENCE_SQL[activity.stream_dau])


@pytest.mark.parametrize(
    "query",
    [
        traffic.stream_hourly_traffic,
        trade.stream_sales_board,
        orders.stream_join_expiry,
        orders.raw_changes_to_order_wide,
        documents.expression_update,
    ],
    ids=lambda query: query.__name__,
)
def test_results_do_not_depend_on_caching(spark, odd_shop, query):
    assert_matches_sql(
        query(spark, odd_shop.path), odd_shop.database, REFERENCE_SQL[query]
    )
