"""Multi-batch tests for each streaming job, with restarts between batches and a simulated crash."""

import json
import logging
import os
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import (
    FileStreamSource,
    at,
    make_cdc_message,
    get_parquet_mtimes,
    frame,
    delete_last_commit,
    make_message,
    ms,
    rows,
    view,
)
from tillstream import cli
from tillstream.plans.offsets import get_group_offsets
from tillstream.plans.order_inserts import reconcile_published_facts
from tillstream.schemas import (
    ORDER_HEADER_WITH_ARRIVAL,
    ORDER_LINE_WITH_ARRIVAL,
    FILM,
    FILM_REQUEST,
    MESSAGE,
    PAGE_VIEW,
    PROVINCE,
    ROUTE_RULE,
    SAVED_OFFSET,
    USER,
)
from tillstream.session import configured
from tillstream.sources import folders, kafka, streams
from tillstream.sources.topics import FileTopics
from tillstream.streaming import chains, daily_actives, order_join
from tillstream.streaming.document_writes import start_document_writes
from tillstream.streaming.first_sightings import first_seen_table, start_first_sightings
from tillstream.streaming.hourly_traffic import (
    hourly_traffic_table,
    start_hourly_traffic,
)
from tillstream.streaming.join_expiry import start_join_expiry, read_unmatched_rows
from tillstream.streaming.landing import LandingTables, start_landing
from tillstream.streaming.log_split import start_log_split
from tillstream.streaming.monitoring import batches_logged
from tillstream.streaming.order_state import order_state_table, start_order_state
from tillstream.streaming.replay import Replay
from tillstream.streaming.router import start_router
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, every, await_termination
from tillstream.streaming.sales_board import sales_dashboard_table, start_sales_board
from tillstream.streaming.sessions import closed_sessions_table, start_sessions
from tillstream.streaming.spread import Spread
from tillstream.streaming.state import EndOfInputMarker
from tillstream.warehouse.collection import Collection
from tillstream.warehouse.routing import RoutingLists
from tillstream.warehouse.tables import (
    ChangeTables,
    IntakeTables,
    LogTables,
    daily_active_table,
    wide_order_table,
)

FAST_TRIGGER = every(0.1)


class JobDirectories:
    """Input, output and checkpoint directories for a job under test, with helpers to run it."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.target = str(base_dir / "target")
        self.progress = str(base_dir / "progress")

    def inbox(self, schema, name="inbox"):
        return FileStreamSource(self.folder / name, schema)

    def run(self, start, *sources, crash=False, **options):
        """Process all available input. With ``crash``, delete the last commit and rerun that batch."""
        query = start(
            self.spark,
            *sources,
            self.target,
            self.progress,
            **options,
            trigger=AVAILABLE_NOW_TRIGGER,
        )
        await_termination(query)
        if crash:
            delete_last_commit(self.folder / "progress")
            return self.run(start, *sources, **options)
        return query

    def settle(self, start, *sources):
        """Run the job with no-data micro-batches enabled so the watermark can evict expired state."""
        with configured(
            self.spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
        ):
            return self.run(start, *sources)


@pytest.fixture
def site(spark, tmp_path):
    # Disable no-data micro-batches so the last batch of a run is the one that wrote its rows.
    settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    with configured(spark, settings):
        yield JobDirectories(spark, tmp_path)


def count_evicted_state_rows(query) -> int:
    return sum(
        state.numRowsRemoved
        for batch in query.recentProgress
        for state in batch.stateOperators
    )


def make_entry_log(offset, mid, event_time):
    return make_message(
        offset,
        {"common": {"mid": mid}, "page": {"page_id": "home"}, "ts": ms(event_time)},
    )


def test_log_split(spark, site):
    source = site.inbox(MESSAGE)
    tables = LogTables(spark, site.target)
    displays = [{"order": 1}, None, {}]
    full_payload = {
        "common": {"mid": "a"},
        "page": {},
        "start": {},
        "displays": displays,
        "actions": [{}],
    }
    source.send(
        make_message(0, full_payload), make_message(1, {**full_payload, "err": {}})
    )
    site.run(start_log_split, source.path)
    initial_mtimes = get_parquet_mtimes(site.folder / "target")
    # The second payload is intentionally truncated.
    source.send(
        make_message(2, {"common": {}, "displays": [{}]}),
        make_message(3, '{"common":'),
        make_message(4, {"page": {}}),
    )
    source.send(make_entry_log(5, "b", "2024-06-01 10:00"))
    site.run(start_log_split, source.path, crash=True)

    assert rows(tables.pages.read(), "msg_offset", "mid", "during_time") == [
        (0, "a", 0),
        (5, "b", 0),
    ]
    assert rows(tables.displays.read(), "pos", "display_order") == [(0, "1"), (2, None)]
    assert (tables.actions.read().count(), tables.starts.read().count()) == (1, 1)
    assert json.loads(tables.errors.read().first().payload) == {
        **full_payload,
        "err": {},
    }
    assert rows(tables.rejects.read(), "msg_offset", "reason") == [
        (3, "not_object"),
        (4, "no_common"),
    ]
    assert initial_mtimes.items() <= get_parquet_mtimes(site.folder / "target").items()


def test_daily_actives_consumes_published_page_views(spark, site):
    source = site.inbox(MESSAGE)
    topics = FileTopics(spark, f"{site.folder}/topics")
    source.send(
        make_entry_log(0, "a", "2024-06-01 10:00"),
        make_entry_log(1, "a", "2024-06-01 09:00"),
    )
    common_args = ["--target", site.target, "--catch-up", "--progress"]
    split_args = [
        "stream",
        "split-logs",
        "--source",
        source.path,
        "--topics",
        f"{site.folder}/topics",
    ]
    cli.main([*split_args, *common_args, f"{site.progress}/split"], spark)
    daily_actives_args = [
        "stream",
        "daily-actives",
        "--source",
        topics.location("log_pages"),
    ]
    cli.main([*daily_actives_args, *common_args, f"{site.progress}/count"], spark)
    assert rows(daily_active_table(spark, site.target).read(), "dt", "mid", "hr") == [
        ("2024-06-01", "a", "09")
    ]


def test_daily_actives(spark, site):
    source = site.inbox(PAGE_VIEW)
    users = site.inbox(USER, "user_info.parquet")
    site.inbox(PROVINCE, "base_province.parquet")
    options = {"dimensions": str(site.folder), "as_of": "2024-06-19"}
    source.send(
        view(1, "a", "2024-06-18 09:00", user_id="7"),
        view(2, "b", "2024-06-17 23:59:59.999", user_id="7"),
        view(3, "b", "2024-06-18 00:00", last_page_id=""),
        view(4, None, "2024-06-18 01:00"),
    )
    site.run(daily_actives.start_daily_actives, source.path, **options)
    users.send((7, "F", "2000-02-29"))
    source.send(
        view(5, "a", "2024-06-18 08:00", "2024-06-22", user_id="7"),
        view(6, "c", "2024-06-18 10:00"),
    )
    source.send(view(2, "b", "2024-06-17 23:59:59.999", user_id="7"))
    site.run(daily_actives.start_daily_actives, source.path, crash=True, **options)

    assert rows(
        daily_active_table(spark, site.target).read(), "dt", "mid", "hr", "user_age"
    ) == [
        ("2024-06-17", "b", "23", None),
        ("2024-06-18", "a", "08", 24),
        ("2024-06-18", "c", "10", None),
    ]
    assert rows(
        daily_actives.missing_device_views_table(spark, site.target).read(), "log_id"
    ) == [(4,)]
    counts_df = (
        daily_actives.batch_counts_table(spark, site.target)
        .read()
        .where("dt = '2024-06-18'")
    )
    assert [row[2:] for row in rows(counts_df)] == [(3, 2, 1), (2, 2, 1)]


def test_first_seen_devices(spark, site):
    source = site.inbox(PAGE_VIEW)
    start = start_first_sightings
    source.send(
        view(1, "a", "2024-06-01 00:00", "2024-05-31 00:00"),
        view(2, "years off", "2031-01-01", "2024-06-01"),
    )
    site.run(start, source.path)
    source.send(view(3, "fast", "2024-06-03 23:59", "2024-06-02 23:59"))
    site.run(start, source.path, crash=True)
    # Late rows are filtered using the previous batch's watermark, so run one more batch for it to take effect.
    source.send(view(3, "fast", "2024-06-03 23:59", "2024-06-02 23:59"))
    site.run(start, source.path)
    source.send(
        *(
            view(log_id, mid, "2024-06-01 23:59", "2024-06-02 23:59")
            for log_id, mid in ((4, "a"), (5, "slow"))
        )
    )
    site.run(start, source.path)
    assert rows(first_seen_table(spark, site.target).read(), "log_id") == [
        (1,),
        (3,),
        (5,),
    ]
    source.send(view(6, "a", "2024-06-05 00:00"))
    assert count_evicted_state_rows(site.settle(start, source.path)) == 2


def test_hourly_traffic(spark, site):
    source = site.inbox(PAGE_VIEW)
    table = hourly_traffic_table(spark, site.target)
    first_view = view(1, "a", "2024-06-01 10:00")
    source.send(
        first_view,
        first_view,
        view(2, None, "2024-06-01 10:10"),
        view(3, "a", "2031-01-01", "2024-06-01 10:20"),
    )
    site.run(start_hourly_traffic, source.path)
    assert rows(table.read(), "hr", "channel", "views", "devices") == [
        ("10", None, 2, 1)
    ]
    source.send(
        first_view,
        *(
            view(n, mid, "2024-06-01 10:59", "2024-06-02 10:59")
            for n, mid in ((4, "a"), (5, ""))
        ),
    )
    site.run(start_hourly_traffic, source.path, crash=True)
    assert rows(table.read(), "hr", "channel", "views", "devices") == [
        ("10", None, 4, 2)
    ]
    source.send(view(6, "a", "2024-06-04 00:00"))
    assert count_evicted_state_rows(site.settle(start_hourly_traffic, source.path)) >= 6


def test_sessions(spark, site):
    source = site.inbox(PAGE_VIEW)
    closed_sessions = closed_sessions_table(spark, site.target)
    source.send(view(1, "a", "2024-06-01 10:00"), view(2, "a", "2024-06-01 11:00"))
    source.send(view(3, "a", "2024-06-01 11:30:00.001"))
    site.run(start_sessions, source.path)
    late_view = view(4, "a", "2024-06-01 10:30", "2024-06-02 10:30")
    source.send(late_view, late_view, view(5, "b", "2024-06-05 00:00"))
    site.run(start_sessions, source.path, crash=True)
    assert rows(closed_sessions.read()) == []
    source.send(view(6, "b", "2024-06-05 00:01"))
    site.run(start_sessions, source.path)
    assert rows(closed_sessions.read(), "mid", "end_ts", "views", "bounced") == [
        ("a", ms("2024-06-01 11:00"), 3, False),
        ("a", ms("2024-06-01 11:30:00.001"), 1, True),
    ]
    EndOfInputMarker(spark, site.progress).announce()
    site.settle(start_sessions, source.path)
    assert rows(closed_sessions.read(), "mid") == [("a",), ("a",), ("b",)]


def make_order_row(row_id, arrived_at, **fields):
    return {
        "id": row_id,
        "arrived_at": at(arrived_at),
        "create_time": f"{arrived_at[:16]}:00",
        **fields,
    }


def test_wide_orders(spark, site):
    headers = site.inbox(ORDER_HEADER_WITH_ARRIVAL, "headers")
    lines = site.inbox(ORDER_LINE_WITH_ARRIVAL, "lines")
    start = order_join.start_wide_orders
    sources = (headers.path, lines.path)
    headers.send(
        make_order_row(1, "2024-06-01 23:59"), make_order_row(1, "2024-06-01 23:59")
    )
    lines.send(
        make_order_row(10, "2024-06-01 23:59", order_id=1),
        make_order_row(20, "2024-06-01 23:59", order_id=2),
    )
    site.run(start, *sources)
    headers.send(make_order_row(2, "2024-06-02 23:59"))
    lines.send(
        make_order_row(11, "2024-06-02 23:59", order_id=1),
        make_order_row(12, "2024-06-02 23:59:00.001", order_id=1),
    )
    site.run(start, *sources, crash=True)
    assert rows(
        wide_order_table(spark, site.target).read(),
        "detail_id",
        "create_date",
        "create_time",
    ) == [
        (10, "2024-06-01", "2024-06-01 23:59:00"),
        (11, "2024-06-01", "2024-06-02 23:59:00"),
        (20, "2024-06-02", "2024-06-01 23:59:00"),
    ]
    headers.send(make_order_row(3, "2024-06-04 02:00"))
    lines.send(make_order_row(40, "2024-06-04 02:00", order_id=4))
    assert (
        count_evicted_state_rows(site.settle(start, *sources))
        >= 2 * order_join.DEFAULT_SALTING.usual + 4
    )


def test_batch_enrichment_does_not_recompute_join(spark, site):
    headers = site.inbox(ORDER_HEADER_WITH_ARRIVAL, "headers")
    lines = site.inbox(ORDER_LINE_WITH_ARRIVAL, "lines")
    site.inbox(USER, "user_info.parquet").send((7, "F"), (8, "M"))
    site.inbox(PROVINCE, "base_province.parquet")
    headers.send(make_order_row(1, "2024-06-01 10:00", user_id=7))
    lines.send(make_order_row(10, "2024-06-01 10:00", order_id=1))
    query = site.run(
        order_join.start_wide_orders,
        headers.path,
        lines.path,
        dimensions=str(site.folder),
    )
    assert rows(
        wide_order_table(spark, site.target).read(), "detail_id", "user_gender"
    ) == [(10, "F")]
    [join_state] = (
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "symmetricHashJoin"
    )
    assert join_state.numRowsUpdated == order_join.DEFAULT_SALTING.usual + 1


def test_order_join_reuses_initial_salting_after_restart(spark, site):
    headers = site.inbox(ORDER_HEADER_WITH_ARRIVAL, "headers")
    lines = site.inbox(ORDER_LINE_WITH_ARRIVAL, "lines")
    start = order_join.start_wide_orders
    sources = (headers.path, lines.path)
    headers.send(
        make_order_row(1, "2024-06-01 10:00"), make_order_row(2, "2024-06-01 10:00")
    )
    site.run(start, *sources, spread=Spread(1, hot=((2, 3),)))
    lines.send(
        *(
            make_order_row(line_id, "2024-06-01 11:00", order_id=1 + line_id % 2)
            for line_id in range(40)
        )
    )
    site.run(start, *sources, spread=Spread(16))
    assert wide_order_table(spark, site.target).read().count() == 40


def test_fitted_salting_splits_only_the_hot_key(spark):
    remainder = col("id") % 3
    lines_df = spark.range(300_000).withColumn(
        "order_id", when(remainder == 0, 2**40).when(remainder == 1, col("id"))
    )
    salting = Spread.fitted(lines_df, "order_id")
    order_id = col("order_id")
    assert (salting.usual, [key for key, _ in salting.hot]) == (1, [2**40])
    bucket_counts_df = lines_df.groupBy(
        order_id, salting.one_slot(order_id, col("id"))
    ).count()
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 6000


def test_batch_log_warns_about_dropped_late_rows(spark, site, caplog):
    source = site.inbox(PAGE_VIEW)
    caplog.set_level(logging.INFO, "tillstream")
    with batches_logged(spark):
        for log_id, day in enumerate(("2024-06-20", "2024-06-20", "2024-06-01")):
            source.send(view(log_id, "a", day))
            site.run(start_first_sightings, source.path)
    assert caplog.text.count("stopped") == 3
    assert "batch 0: 1 rows" in caplog.text
    assert "batch 2 dropped 1 rows" in caplog.text


def test_join_expiry(spark, site):
    headers = site.inbox(ORDER_HEADER_WITH_ARRIVAL, "headers")
    lines = site.inbox(ORDER_LINE_WITH_ARRIVAL, "lines")
    start = start_join_expiry
    sources = (headers.path, lines.path)
    headers.send(
        make_order_row(1, "2024-06-01 10:00"),
        make_order_row(2, "2024-06-01 10:00"),
        make_order_row(3, "2024-06-03 10:00"),
    )
    lines.send(
        make_order_row(10, "2024-06-01 10:00", order_id=1),
        make_order_row(20, "2024-06-03 10:00", order_id=2),
    )
    site.settle(start, *sources)
    assert rows(read_unmatched_rows(spark, site.target), "side", "id") == [
        ("header", 2)
    ]
    EndOfInputMarker(spark, site.progress).announce()
    site.settle(start, *sources)
    assert rows(read_unmatched_rows(spark, site.target)) == [
        ("header", 2, 2, "expired"),
        ("header", 3, 3, "missing"),
        ("line", 20, 2, "expired"),
    ]


@pytest.mark.parametrize(("archived", "deliveries"), [(0, 2), (1000, 1), (1000, 10)])
def test_replay_delivers_all_rows_in_ordered_balanced_batches(
    spark, archived, deliveries
):
    archive_df = spark.range(archived).select(F.pow("id", 4).cast("long").alias("seq"))
    replay = Replay({"feed": archive_df}, col("seq"), deliveries)
    snapshots = [[]]
    replay.run(
        lambda: snapshots.append(
            rows(
                spark.read.schema(archive_df.schema).parquet(replay.source("feed")),
                "seq",
            )
        )
    )
    expected_rows = rows(archive_df)
    assert snapshots[-1] == expected_rows
    assert not folders.exists(spark, replay.source("feed"))
    assert all(snapshot == expected_rows[: len(snapshot)] for snapshot in snapshots)
    assert all(
        len(after) - len(before) <= 1.25 * archived / deliveries
        for before, after in pairwise(snapshots)
    )


def test_sales_dashboard(spark, site):
    source = site.inbox(ORDER_HEADER_WITH_ARRIVAL)
    options = {"dimensions": str(site.folder)}
    site.inbox(USER, "user_info.parquet")
    site.inbox(PROVINCE, "base_province.parquet").send((1, "East"))
    first_order = make_order_row(1, "2024-06-01 10:00", province_id=1, total_amount=0.1)
    source.send(
        first_order,
        make_order_row(2, "2024-06-01 10:30"),
        make_order_row(3, "2024-06-01 10:30", create_time=None),
    )
    site.run(start_sales_board, source.path, **options)
    source.send(
        first_order,
        {**first_order, "id": 4, "total_amount": 0.2, "arrived_at": at("2024-09-01")},
    )
    site.run(start_sales_board, source.path, crash=True, **options)
    dashboard_df = sales_dashboard_table(spark, site.target).read()
    assert rows(dashboard_df, "province_name", "order_count", "amount") == [
        (None, 1, 0.0),
        ("East", 2, 0.3),
    ]


def test_router_reloads_rules_without_restart(spark, site):
    source = site.inbox(MESSAGE)
    rules_path = f"{site.folder}/rules"
    tables = ChangeTables(spark, site.target)
    routing_lists = RoutingLists(spark, rules_path).load(
        frame(spark, ROUTE_RULE, [("cart", "fact"), ("coupon", "dim")])
    )
    source.send(
        make_cdc_message(0, "cart", "insert", id=1),
        make_cdc_message(9, "coupon", "delete", id=1),
        make_cdc_message(2, "coupon", "insert"),
    )
    query = start_router(
        spark, source.path, rules_path, site.target, site.progress, trigger=FAST_TRIGGER
    )
    try:
        query.processAllAvailable()
        routing_lists.edit(add=[("coupon", "fact")], remove=[("cart", "fact")])
        source.send(
            make_cdc_message(3, "cart", "insert", id=2),
            make_cdc_message(4, "coupon", "update", id="1"),
            make_message(5, "plain text"),
        )
        while not any(
            batch.batchId == 1 and batch.numInputRows for batch in query.recentProgress
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    delete_last_commit(site.folder / "progress")
    site.run(start_router, source.path, rules_path)

    assert rows(tables.facts.read(), "msg_offset", "target") == [
        (0, "DWD_CART_I"),
        (4, "DWD_COUPON_U"),
    ]
    assert rows(tables.dimensions.read(), "target", "msg_offset", "is_deleted") == [
        ("DIM:COUPON:1", 9, True)
    ]
    assert rows(tables.rejects.read(), "msg_offset", "reason") == [
        (2, "no_id"),
        (5, "unreadable"),
    ]


def test_trade_pipeline_output_is_unchanged_when_jobs_lag(spark, site):
    source = site.inbox(MESSAGE)
    rules = site.inbox(ROUTE_RULE, "rules")
    rules.send(("order_info", "fact"), ("order_detail", "fact"), ("user_info", "dim"))
    pipeline = chains.trade_chain(
        spark, source.path, rules.path, site.target, site.progress
    )
    source.send(
        make_cdc_message(0, "user_info", "bootstrap-insert", id=7, gender="F"),
        make_cdc_message(
            1, "order_info", "insert", id=1, user_id="7", order_status="created"
        ),
        make_cdc_message(2, "user_info", "update", id=7, gender="M"),
        make_cdc_message(3, "order_info", "insert"),
    )
    chains.run_chain(
        {name: pipeline[name] for name in ("route", "intake")}, AVAILABLE_NOW_TRIGGER
    )
    delete_last_commit(site.folder / "progress" / "intake")
    source.send(
        make_cdc_message(
            4, "order_detail", "insert", "2024-06-02 12:00", id=10, order_id=1
        ),
        make_cdc_message(
            5,
            "order_info",
            "bootstrap-insert",
            "2024-06-09 12:00",
            id=1,
            user_id=7,
            order_status="done",
        ),
        make_cdc_message(
            6, "order_detail", "insert", "2024-06-09 12:00", id=11, order_id=1
        ),
    )
    chains.run_chain(pipeline, AVAILABLE_NOW_TRIGGER)
    wide_orders_df = wide_order_table(spark, site.target).read()
    assert rows(wide_orders_df, "detail_id", "order_status", "user_gender") == [
        (10, "created", "F")
    ]
    assert rows(IntakeTables(spark, site.target).without_id.read(), "msg_offset") == [
        (3,)
    ]


def test_running_pipeline_stops_all_jobs_when_one_fails(spark, site):
    source = site.inbox(MESSAGE)
    source.send(make_entry_log(0, "a", "2024-06-01 10:00"))
    pipeline = chains.traffic_chain(
        spark,
        source.path,
        site.target,
        site.progress,
        dimensions=f"{site.folder}/nowhere",
    )
    with pytest.raises(Exception, match="no keyed table"):
        chains.run_chain(pipeline, FAST_TRIGGER)
    assert not spark.streams.active

    chains.run_chain(
        chains.traffic_chain(spark, source.path, site.target, site.progress),
        AVAILABLE_NOW_TRIGGER,
    )
    assert rows(daily_active_table(spark, site.target).read(), "mid") == [("a",)]
    assert LogTables(spark, site.target).pages.read().count() == 1


def test_order_state(spark, site):
    source = site.inbox(MESSAGE)
    source.send(
        make_cdc_message(5, "order_info", "delete", id=1),
        make_cdc_message(6, "order_info", "update", id=2, total_amount="1.50"),
    )
    site.run(start_order_state, source.path)
    source.send(
        make_cdc_message(1, "order_info", "insert", id=1),
        make_cdc_message(2, "order_info", "insert", id="2"),
    )
    site.run(start_order_state, source.path, crash=True)
    current_orders_df = order_state_table(spark, site.target).read()
    assert rows(current_orders_df, "id", "last_op", "total_amount") == [(2, "U", 1.5)]


def test_landing(spark, site):
    source = site.inbox(MESSAGE)
    saved_offsets = site.inbox(SAVED_OFFSET, "saved")
    saved_offsets.send(
        ("g", "t", 0, 9, at("2024-06-01")), ("g", "t", 0, 2, at("2024-06-02"))
    )
    saved_offsets.send(("x", "t", 1, 0, at("2024-06-02")))
    options = {"saved_offsets": saved_offsets.path, "group": "g", "topic": "t"}
    source.send(
        make_message(1, "read"),
        make_message(2, None),
        make_message(0, "old", "2024-06-04", partition=1),
    )
    site.run(start_landing, source.path, launched_at=at("2024-06-05"), **options)
    source.send(
        make_message(3, "next"), make_message(1, "new", "2024-06-05", partition=1)
    )
    site.run(start_landing, source.path, crash=True, **options)
    tables = LandingTables(spark, site.target)
    assert rows(tables.messages.read(), "payload") == [(None,), ("new",), ("next",)]
    assert rows(tables.offsets.read().drop("saved_at")) == [
        ("g", "t", 0, 3),
        ("g", "t", 0, 4),
        ("g", "t", 1, 2),
    ]


def test_document_writes(spark, site):
    source = site.inbox(FILM_REQUEST)
    films = Collection(spark, site.target, FILM)
    source.send((1, "put", "a", "One", 1.0), (2, "put", "b", "Two", 2.0))
    site.run(start_document_writes, source.path)
    source.send(
        (3, "update", "a", None, 9.0, None, ["score"]),
        (4, "update", "b"),
        (5, "delete", "b"),
    )
    site.run(start_document_writes, source.path, crash=True)
    assert rows(films.read(), "id", "name", "score") == [("a", "One", 9.0)]
    assert rows(films.failures.read()) == []


def test_session_is_emitted_when_arrival_time_is_26_hours_past_its_end(spark, site):
    source = site.inbox(PAGE_VIEW)
    closed_sessions = closed_sessions_table(spark, site.target)
    source.send(
        view(1, "a", "2024-06-01 10:00"),
        view(2, "fast", "2024-06-03 10:00", "2024-06-02 10:00"),
    )
    site.settle(start_sessions, source.path)
    assert rows(closed_sessions.read()) == []
    source.send(view(3, "slow", "2024-06-01 13:00", "2024-06-02 12:00"))
    site.settle(start_sessions, source.path)
    assert rows(closed_sessions.read(), "mid") == [("a",)]


def test_order_join_handles_duplicate_headers_and_skewed_order(spark, site):
    headers = site.inbox(ORDER_HEADER_WITH_ARRIVAL, "headers")
    lines = site.inbox(ORDER_LINE_WITH_ARRIVAL, "lines")
    for _ in range(4):
        headers.send(*[make_order_row(1, "2024-06-01 10:00")] * 5_000)
    lines.send(
        *(
            make_order_row(line_id, "2024-06-01 10:00", order_id=1)
            for line_id in range(20_000)
        )
    )
    query = site.run(order_join.start_wide_orders, headers.path, lines.path)
    assert wide_order_table(spark, site.target).read().count() == 20_000
    # Each file's headers are deduplicated before the shuffle; the join then stores one header per salt bucket.
    state_row_counts = sorted(
        state.numRowsUpdated for state in query.lastProgress.stateOperators
    )
    assert (
        state_row_counts[0] == 1 < state_row_counts[1] <= 4
        and state_row_counts[2] == 20_000 + order_join.DEFAULT_SALTING.usual
    )


def test_late_order_rows_are_written_to_late_rows_table(spark, site):
    headers = site.inbox(ORDER_HEADER_WITH_ARRIVAL, "headers")
    lines = site.inbox(ORDER_LINE_WITH_ARRIVAL, "lines")
    for order_id, arrived_at in enumerate(
        ("2024-06-05 10:00", "2024-06-05 10:00", "2024-06-05 09:00")
    ):
        headers.send(make_order_row(order_id, arrived_at))
        lines.send(
            make_order_row(10 + order_id, arrived_at, order_id=order_id),
            make_order_row(20, "2024-06-05 09:01", order_id=0),
        )
        site.run(
            order_join.start_wide_orders, headers.path, lines.path, crash=order_id == 2
        )
    assert rows(wide_order_table(spark, site.target).read(), "detail_id") == [
        (10,),
        (11,),
        (20,),
    ]
    late_rows = rows(
        order_join.late_rows_table(spark, site.target).read(), "side", "id", "row"
    )
    assert [row[:2] for row in late_rows] == [
        ("header", 2),
        ("line", 12),
    ] and json.loads(late_rows[1][2])["order_id"] == 2


@pytest.mark.parametrize(("days", "batches"), [((1, 4, 7, 10), 4), ((10, 7, 4, 1), 1)])
def test_backlog_is_split_into_batches_unless_rows_would_be_dropped(
    spark, site, monkeypatch, days, batches
):
    monkeypatch.setattr(streams, "BATCH_BYTES_PER_TASK", 1)
    source = site.inbox(PAGE_VIEW)
    for day in days:
        source.send(view(day, "a", f"2024-06-{day:02d} 10:00"))
        os.utime(
            source.folder / f"{source.files}.parquet", (source.files, source.files)
        )
    assert len(site.run(start_first_sightings, source.path).recentProgress) == batches
    assert rows(first_seen_table(spark, site.target).read(), "log_id") == [
        (1,),
        (4,),
        (7,),
        (10,),
    ]


def test_sales_dashboard_handles_very_large_amounts(spark, site):
    source = site.inbox(ORDER_HEADER_WITH_ARRIVAL)
    site.inbox(USER, "user_info.parquet")
    site.inbox(PROVINCE, "base_province.parquet")
    for order_id in (1, 2):
        source.send(make_order_row(order_id, "2024-06-01 10:00", total_amount=1e17))
        site.run(start_sales_board, source.path, dimensions=str(site.folder))
    assert rows(
        sales_dashboard_table(spark, site.target).read(), "order_count", "amount"
    ) == [(2, 2e17)]


@pytest.mark.parametrize("router_ahead", [True, False])
def test_visit_joins_user_dimension_as_of_arrival_time(spark, site, router_ahead):
    views = site.inbox(PAGE_VIEW)
    changes = site.inbox(MESSAGE, "changes")
    rules = site.inbox(ROUTE_RULE, "rules")
    rules.send(("user_info", "dim"))
    for offset, (day, gender) in enumerate((("2024-05-20", "F"), ("2024-06-10", "M"))):
        changes.send(
            make_cdc_message(
                offset, "user_info", "update", f"{day} 09:00", id=7, gender=gender
            )
        )
        await_termination(
            start_router(
                spark,
                changes.path,
                rules.path,
                site.target,
                f"{site.folder}/route",
                trigger=AVAILABLE_NOW_TRIGGER,
            )
        )
        views.send(view(offset, "a", f"{day} 09:00", user_id="7"))
        if offset or not router_ahead:
            site.run(
                daily_actives.start_daily_actives, views.path, dimensions=site.target
            )
    daily_actives_df = daily_active_table(spark, site.target).read()
    assert rows(daily_actives_df, "dt", "user_gender") == [
        ("2024-05-20", "F"),
        ("2024-06-10", "M"),
    ]


def test_landing_from_kafka_seeks_to_saved_offsets(spark, site, monkeypatch):
    def fake_subscribe(spark, options):
        raise ConnectionError(options)

    monkeypatch.setattr(kafka, "subscribe", fake_subscribe)
    saved_offsets = site.inbox(SAVED_OFFSET, "saved")
    saved_offsets.send(("g", "t", 1, 42, at("2024-06-01")))
    with pytest.raises(ConnectionError) as exc_info:
        site.run(
            start_landing,
            "kafka://broker:9092/t",
            saved_offsets=saved_offsets.path,
            group="g",
            topic="t",
            partitions=3,
        )
    options = exc_info.value.args[0]
    assert json.loads(options["startingOffsets"]) == {"t": {"0": -2, "1": 42, "2": -2}}
    assert int(options["maxOffsetsPerTrigger"]) > 0


def test_order_intake_resumes_from_saved_offsets_without_checkpoint(spark, site):
    source = site.inbox(MESSAGE)
    rules = site.inbox(ROUTE_RULE, "rules")
    topics = FileTopics(spark, f"{site.folder}/topics", partitions=1)
    rules.send(("order_info", "fact"), ("order_detail", "fact"))
    pipeline = chains.trade_chain(
        spark, source.path, rules.path, site.target, site.progress, topics=topics
    )
    fresh_pipeline = chains.trade_chain(
        spark,
        source.path,
        rules.path,
        site.target,
        f"{site.folder}/anew",
        topics=topics,
    )
    source.send(
        make_cdc_message(0, "order_info", "insert", id=1),
        make_cdc_message(1, "order_info", "insert", id="one"),
    )
    chains.run_chain(pipeline, AVAILABLE_NOW_TRIGGER)
    source.send(
        make_cdc_message(2, "order_info", "bootstrap-insert", id="1"),
        make_cdc_message(3, "order_info", "update", id=1),
        make_cdc_message(4, "order_detail", "insert", id=10, order_id=1),
        make_cdc_message(
            5, "order_detail", "insert", "2024-06-02 12:01", id=11, order_id=1
        ),
    )
    chains.run_chain(
        {**pipeline, "intake": fresh_pipeline["intake"]}, AVAILABLE_NOW_TRIGGER
    )

    reconciliation_df = reconcile_published_facts(
        topics.read(), wide_order_table(spark, site.target).read()
    )
    outcomes = [
        outcome for _, outcome in rows(reconciliation_df, "msg_offset", "outcome")
    ]
    assert outcomes == ["joined", "rejected", "repeat", "unread", "joined", "unpaired"]
    tables = IntakeTables(spark, site.target)
    assert [json.loads(data) for (data,) in rows(tables.without_id.read(), "data")] == [
        {"id": "one"}
    ]
    assert get_group_offsets(
        tables.offsets.read(), "order_intake", "DWD_ORDER_INFO_I"
    ) == {0: 3}
