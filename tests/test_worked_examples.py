"""Tests for report business rules, using small inputs with hand-calculated results."""

import math
from datetime import date

import pytest

from tests.support import at, make_cdc_message, frame, make_message, ms, rows, view
from tillstream.operators.search import search
from tillstream.plans import (
    activity,
    changes,
    log_reports,
    offsets,
    orders,
    row_history,
    trade,
    traffic,
    visits,
)
from tillstream.plans.ranges import Ranges
from tillstream.schemas import (
    ORDER_HEADER_WITH_ARRIVAL,
    ORDER_LINE_WITH_ARRIVAL,
    SKU,
    MESSAGE,
    ORDER_HEADER,
    ORDER_LINE,
    PAGE_VIEW,
    SAVED_OFFSET,
    USER,
)

YESTERDAY = Ranges.before("2024-06-19", 1)


def test_visit_spanning_midnight_is_assigned_to_start_date(spark):
    next_day_view = view(
        2, "a", "2024-06-18 03:00", page_id="cart", last_page_id="home", during_time=5
    )
    input_rows = [
        view(1, "a", "2024-06-17 23:59", page_id="home", during_time=10),
        next_day_view,
        next_day_view,
        view(3, "a", "2024-06-18 09:00", page_id="search"),
        view(
            4,
            "b",
            "2024-06-18 09:00",
            page_id="cart",
            last_page_id="a view that was lost",
        ),
        view(5, "b", "2024-06-18 09:00", page_id="trade", last_page_id=""),
    ]
    views = frame(spark, PAGE_VIEW, input_rows)
    assert rows(
        visits.build_visit_table(views),
        "session_id",
        "dt",
        "exit_page",
        "views",
        "duration_ms",
    ) == [
        (1, "2024-06-17", "cart", 2, 15),
        (3, "2024-06-18", "search", 1, 0),
        (4, "2024-06-18", "trade", 2, 0),
    ]
    assert rows(traffic.count_page_transitions(views, YESTERDAY)) == [
        (1, 1, "cart", "trade", 1)
    ]
    assert rows(traffic.compute_bounce_rate_by_channel(views, YESTERDAY)) == [
        (1, None, 2, 1, 50.0)
    ]


def test_first_seen_date_ignores_out_of_range_timestamps(spark):
    device_days = {
        1: ("a", "1970-01-02"),
        2: ("a", "2024-06-01"),
        3: ("b", "2024-06-01"),
        4: ("a", "2024-06-03"),
    }
    views = frame(
        spark,
        PAGE_VIEW,
        [
            view(log_id, mid, day, is_new="1")
            for log_id, (mid, day) in device_days.items()
        ],
    )
    start_date = date(2024, 6, 1)
    end_date = date(2024, 6, 3)
    assert rows(activity.compute_retention(views, start_date, end_date)) == [
        ("2024-06-01", 1, 2, 0, 0.0),
        ("2024-06-01", 2, 2, 1, 50.0),
    ]
    assert rows(
        activity.repair_new_flags(views, start_date).where("repaired"),
        "log_id",
        "is_new",
    ) == [(4, "0")]


def test_order_is_attributed_to_latest_visit_in_preceding_week(spark):
    visit_starts = {
        1: ("2024-06-01", "web"),
        2: ("2024-06-02", "app"),
        3: ("2024-06-20", "web"),
    }
    views = [
        view(log_id, "a", day, user_id="7", channel=channel)
        for log_id, (day, channel) in visit_starts.items()
    ]
    order_times = {
        10: "2024-06-01 00:00:00",
        11: "2024-06-09 00:00:00",
        12: "2024-06-09 00:00:01",
        13: None,
    }
    headers = [
        {"id": order_id, "user_id": 7, "create_time": time}
        for order_id, time in order_times.items()
    ]
    attributed = orders.attribute_to_visits(
        frame(spark, ORDER_HEADER, headers), frame(spark, PAGE_VIEW, views)
    )
    assert rows(attributed, "order_id", "channel") == [
        (10, "web"),
        (11, "app"),
        (12, None),
    ]


def test_order_total_is_reconciled_with_lines_and_net_freight(spark):
    headers = [
        {"id": 1, "total_amount": 3.3, "feight_fee": 5.0, "feight_fee_reduce": 2.0},
        {"id": 2, "total_amount": 1.0},
        {"id": 3},
    ]
    amounts = {10: (1, 0.1), 11: (1, 0.2), 20: (2, 0.99)}
    lines = [
        {"id": line_id, "order_id": order_id, "split_total_amount": total}
        for line_id, (order_id, total) in amounts.items()
    ]
    mismatches = orders.find_amount_mismatches(
        frame(spark, ORDER_HEADER, headers), frame(spark, ORDER_LINE, lines * 2)
    )
    assert rows(mismatches, "order_id", "line_count", "gap_cents") == [
        (2, 1, 1),
        (3, 0, 0),
    ]


def test_order_shares_count_distinct_orders_and_group_remainder_as_other(spark):
    headers = frame(
        spark,
        ORDER_HEADER,
        [{"id": n, "create_time": "2024-06-18 10:00:00"} for n in (1, 2)],
    )
    order_skus = [(1, 1), (1, 1), (2, 1), (1, 2), (2, 3), (2, 99)]
    lines = frame(
        spark,
        ORDER_LINE,
        [
            (line_id, order_id, sku_id)
            for line_id, (order_id, sku_id) in enumerate(order_skus)
        ],
    )
    skus = frame(
        spark,
        SKU,
        [{"id": n, "category_name": name} for n, name in enumerate("abc", 1)],
    )
    counts = trade.count_orders_by_product_attribute(
        headers, lines, skus, YESTERDAY, "category_name"
    )
    assert rows(trade.compute_order_shares(counts, "category", rows=1)) == [
        (1, 1, "a", 2, 50.0),
        (1, 2, "其他", 2, 50.0),
    ]


def test_click_must_follow_impression_within_30_minutes(spark):
    def make_log_record(mid, time, page, displayed_items=()):
        displays = [
            {"item_type": "sku_id", "item": item, "order": item}
            for item in displayed_items
        ]
        return {
            "common": {"mid": mid},
            "page": page,
            "displays": displays,
            "ts": ms(f"2024-06-01 {time}"),
        }

    listing = make_log_record(
        "a", "10:00", {"page_id": "home"}, displayed_items=[1, 2, 3, 4]
    )
    views_by_item = {
        1: ("a", "10:30"),
        2: ("a", "10:30:00.001"),
        3: ("a", "10:00"),
        4: ("b", "10:05"),
    }
    detail_views = [
        make_log_record(mid, time, {"page_id": "good_detail", "item": item})
        for item, (mid, time) in views_by_item.items()
    ]
    messages = frame(
        spark,
        MESSAGE,
        [
            make_message(*entry)
            for entry in enumerate([listing, listing, *detail_views])
        ],
    )
    clicks = log_reports.compute_click_through_rates(messages)
    assert rows(clicks, "display_order", "impressions", "clicked") == [
        ("1", 1, 1),
        *((n, 1, 0) for n in "234"),
    ]


def test_scd2_version_stays_open_until_tracked_field_changes(spark):
    cdc_messages = [
        make_cdc_message(0, "user_info", "insert", "2024-06-01", id=7, gender="F"),
        make_cdc_message(
            1,
            "user_info",
            "update",
            "2024-06-02",
            id="7",
            gender="F",
            tags=["new"],
            vip=True,
        ),
        make_cdc_message(2, "user_info", "delete", "2024-06-03", id=7, gender=None),
    ]
    messages = frame(spark, MESSAGE, cdc_messages)
    assert rows(row_history.build_scd2_history(messages, "user_info", ["gender"])) == [
        ("7", 1, "F", False, ms("2024-06-01"), ms("2024-06-03")),
        ("7", 2, None, True, ms("2024-06-03"), None),
    ]
    assert rows(
        changes.profile_fields(changes.parse_changes(messages)),
        "field",
        "kind",
        "changes",
    ) == [
        ("gender", "null", 1),
        ("gender", "text", 2),
        ("id", "number", 2),
        ("id", "text", 1),
        ("tags", "array", 1),
        ("vip", "boolean", 1),
    ]


def test_consumer_lag_uses_latest_saved_offset_after_rewind(spark):
    partition_offsets = [(0, 3), (0, 4), (0, 9), (1, 0)]
    topic = frame(
        spark,
        MESSAGE,
        [
            make_message(offset, None, partition=partition)
            for partition, offset in partition_offsets
        ],
    )
    saved_offsets = frame(
        spark,
        SAVED_OFFSET,
        [("g", "t", 0, 10, at("2024-06-01")), ("g", "t", 0, 4, at("2024-06-02"))],
    )
    lag = offsets.compute_consumer_lag({"t": topic}, saved_offsets)
    assert rows(lag, "partition_id", "until_offset", "next_offset", "unread") == [
        (0, 10, 4, 2),
        (1, 1, None, 1),
    ]


def create_messages_df(spark, *payloads):
    return frame(
        spark,
        MESSAGE,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def test_relevance_is_bm25(spark):
    titles = frame(
        spark,
        "id int, name string",
        [(1, "Red red sea"), (2, "sea"), (3, "blue sky"), (4, None)],
    )
    # Three non-empty titles average two tokens each. Document frequency is 1 for "red" and 2 for "sea".
    red_idf = math.log(1 + 2.5 / 1.5)
    sea_idf = math.log(1 + 1.5 / 2.5)
    expected = [
        red_idf * 4.4 / (2 + 1.65) + sea_idf * 2.2 / (1 + 1.65),
        sea_idf * 2.2 / (1 + 0.75),
    ]
    hits = rows(search(titles, "id", "name", "red sea").rows, "id", "relevance")
    assert [relevance for _, relevance in hits] == pytest.approx(expected, abs=1e-6)


def test_visit_is_classified_as_new_or_returning_by_first_view(spark):
    views = [
        view(1, "a", "2024-06-18 09:00", is_new="1", during_time=10),
        view(
            2, "a", "2024-06-18 09:01", is_new="0", last_page_id="home", during_time=30
        ),
        view(3, "a", "2024-06-18 10:00", is_new="1", during_time=20),
        view(4, "b", "2024-06-18 10:00", during_time=7),
    ]
    report = traffic.compare_new_and_returning(
        frame(spark, PAGE_VIEW, views), YESTERDAY
    )
    assert rows(report) == [
        (1, "new", 3, 1, 50.0, 30.0, 1.5),
        (1, "old", 1, 1, 100.0, 7.0, 1.0),
    ]


def test_funnel_stages_count_logged_in_users_independently(spark):
    user_pages = [
        ("1", "home"),
        ("1", "home"),
        ("2", "home"),
        (None, "home"),
        ("", "cart"),
        ("3", "payment"),
    ]
    views = [
        view(n, "a", "2024-06-18 09:00", user_id=user, page_id=page)
        for n, (user, page) in enumerate(user_pages)
    ]
    funnel = traffic.compute_funnel(frame(spark, PAGE_VIEW, views), YESTERDAY)
    assert rows(funnel, "stage", "users", "pct_of_first") == [
        (1, 2, 100),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
        (5, 1, 50),
    ]


def test_paying_users_are_registered_users_with_order_in_period(spark):
    user_orders = [
        (1, "2024-06-18 00:00:00"),
        (1, "2024-06-18 23:59:59"),
        (2, "2024-06-19 00:00:00"),
        (9, "2024-06-18"),
    ]
    headers = frame(
        spark,
        ORDER_HEADER,
        [{"user_id": user, "create_time": time} for user, time in user_orders],
    )
    users = frame(spark, USER, [(1,), (2,), (3,)])
    assert rows(trade.count_paying_users(users, headers, YESTERDAY)) == [
        (1, False, 2),
        (1, True, 1),
    ]


def test_error_rates_deduplicate_resent_payloads(spark):
    error_log = {"common": {"mid": "a", "vc": "2"}, "err": {}}
    ok_log = {"common": {"mid": "b", "vc": "2"}, "err": "text"}
    report = log_reports.compute_error_rates(
        create_messages_df(
            spark, error_log, error_log, ok_log, {"err": {}}, "plain text"
        )
    )
    assert rows(report) == [(None, None, 1, 1, 100.0, 0), ("2", None, 2, 1, 50.0, 1)]


def test_unparseable_loading_time_defaults_to_zero(spark):
    starts = [
        {"loading_time": "300", "open_ad_skip_ms": 5},
        {"loading_time": "slow", "open_ad_skip_ms": 0},
    ]
    launches = (
        {"common": {"mid": "a"}, "start": {"open_ad_id": 7, **start}}
        for start in starts
    )
    assert rows(
        log_reports.summarize_launch_ads(create_messages_df(spark, *launches))
    ) == [("7", None, 2, 1, 1, 150.0)]


def test_engagement_counts_each_event_in_page_record(spark):
    product = {"item": "5", "item_type": "sku_id"}
    actions = [
        {**product, "action_id": "cart_add"},
        {"item": "6", "item_type": "sku_id", "action_id": "share"},
    ]
    page_record = {
        "common": {},
        "page": {**product, "page_id": "good_detail"},
        "displays": [product] * 2,
        "actions": actions,
    }
    messages = create_messages_df(
        spark, page_record, page_record, {"common": {}, "displays": [product]}
    )
    report = log_reports.compute_product_engagement(
        messages, frame(spark, SKU, [{"id": 5, "tm_name": "Boil"}])
    )
    assert rows(report) == [("5", "Boil", 2, 1, 1, 0)]


def test_header_line_match_status_and_arrival_delays(spark):
    headers = frame(
        spark,
        ORDER_HEADER_WITH_ARRIVAL,
        [{"id": n, "arrived_at": at("2024-06-02")} for n in (1, 1, 2)],
    )
    line_arrivals = [
        (10, 1, "2024-06-01"),
        (11, 1, "2024-06-03 00:00:00.001"),
        (12, None, "2024-06-02"),
    ]
    lines = frame(
        spark,
        ORDER_LINE_WITH_ARRIVAL,
        [
            {"id": n, "order_id": order_id, "arrived_at": at(t)}
            for n, order_id, t in line_arrivals
        ],
    )
    assert rows(
        orders.full_join_headers_and_lines(headers, lines),
        "order_id",
        "detail_id",
        "match_status",
    ) == [
        (None, 12, "line_only"),
        (1, 10, "matched"),
        (1, 11, "matched"),
        (2, None, "header_only"),
    ]
    view_arrivals = [
        view(1, "a", "2024-06-01", "2024-06-01 00:00:05"),
        view(2, "a", "2031-01-01", "2024-06-01"),
    ]
    views = frame(spark, PAGE_VIEW, view_arrivals)
    assert rows(orders.profile_delays(views, headers, lines)) == [
        ("join_wait", "24h", 1, 50.0),
        ("join_wait", "later", 1, 50.0),
        ("view_delay", "5s", 1, 50.0),
        ("view_delay", "early", 1, 50.0),
    ]


def test_overflowing_order_amount_is_reported_as_mismatch(spark):
    headers = frame(
        spark,
        ORDER_HEADER,
        [{"id": 1, "total_amount": 1e17}, {"id": 2, "total_amount": 1.0}],
    )
    amounts = {1: 1e17, 2: 1e99}
    lines = frame(
        spark,
        ORDER_LINE,
        [{"id": n, "order_id": n, "split_total_amount": amounts[n]} for n in amounts],
    )
    assert rows(orders.find_amount_mismatches(headers, lines)) == [
        (2, 1, 100, None, None)
    ]


def test_status_duration_starts_when_status_is_first_set(spark):
    statuses = [
        ("12:00", "new"),
        ("12:01", "new"),
        ("12:02", None),
        ("12:03", "paid"),
        ("12:04", "new"),
    ]
    cdc_messages = [
        make_cdc_message(
            offset,
            "order_info",
            "update",
            f"2024-06-01 {time}",
            id=1,
            order_status=status,
        )
        for offset, (time, status) in enumerate(statuses)
    ]
    assert rows(
        row_history.summarize_status_transitions(frame(spark, MESSAGE, cdc_messages))
    ) == [
        ("new", "paid", 1, 180.0, 180.0),
        ("paid", "new", 1, 60.0, 60.0),
    ]
