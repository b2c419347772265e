"""End-to-end tests from the raw log and CDC topics to the dashboard, with all jobs run through the CLI."""

import pytest

from tests.support import (
    FileStreamSource,
    make_cdc_message,
    get_parquet_mtimes,
    make_message,
    ms,
    rows,
)
from tillstream import cli
from tillstream.queries import trade, traffic
from tillstream.schemas import INPUT_TABLES, MESSAGE, ROUTE_RULE
from tillstream.warehouse.inputs import read_input
from tillstream.warehouse.serving import Dashboard

DAY, NEXT_DAY = "2024-06-18", "2024-06-19"
NOON = f"{DAY} 12:00:00"


def page(offset, mid, event_time, page_id, last_page_id=None):
    common = {"mid": mid, "uid": "7", "ar": "1", "ch": "web"}
    page_fields = {"page_id": page_id, "last_page_id": last_page_id}
    return make_message(
        offset, {"common": common, "page": page_fields, "ts": ms(event_time)}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return the path of a warehouse with three visits and one order whose second line arrived two days late."""
    root = tmp_path_factory.mktemp("end_to_end")
    log_source = FileStreamSource(root / "log", MESSAGE)
    cdc_source = FileStreamSource(root / "db", MESSAGE)
    rule_source = FileStreamSource(root / "rules", ROUTE_RULE)
    rule_source.send(("order_info", "fact"), ("order_detail", "fact"))
    rule_source.send(
        ("user_info", "dim"), ("base_province", "dim"), ("sku_info", "dim")
    )
    log_source.send(
        page(0, "a", "2024-06-01 09:00", "home"),
        page(1, "a", f"{DAY} 09:00", "home"),
        page(2, "a", f"{DAY} 09:01", "cart", "home"),
        page(3, "b", f"{DAY} 10:00", "home"),
    )
    order_line = {
        "order_id": 1,
        "sku_id": 5,
        "sku_name": "Blue Kettle",
        "split_total_amount": 12.5,
    }
    cdc_source.send(
        make_cdc_message(
            0, "user_info", "bootstrap-insert", id=7, gender="F", birthday="2000-01-01"
        ),
        make_cdc_message(1, "user_info", "insert", id="07"),
        make_cdc_message(2, "user_info", "delete", id=8),
        make_cdc_message(3, "base_province", "bootstrap-insert", id=1, name="East"),
        make_cdc_message(
            4, "sku_info", "bootstrap-insert", id=5, tm_name="Boil", price=12.5
        ),
        make_cdc_message(
            5,
            "order_info",
            "insert",
            NOON,
            id=1,
            user_id=7,
            province_id=1,
            total_amount=25,
            create_time=NOON,
        ),
        make_cdc_message(6, "order_detail", "insert", NOON, id=10, **order_line),
        make_cdc_message(
            7, "order_detail", "insert", "2024-06-20 12:00", id=11, **order_line
        ),
    )
    target = str(root / "warehouse")
    common_args = [
        "--target",
        target,
        "--as-of",
        NEXT_DAY,
        "--catch-up",
        "--progress",
        f"{root}/progress",
    ]
    cli.main(
        [
            "chain",
            "trade",
            "--source",
            cdc_source.path,
            "--rules",
            rule_source.path,
            *common_args,
        ],
        spark,
    )
    cli.main(
        [
            "chain",
            "traffic",
            "--source",
            log_source.path,
            "--dimensions",
            target,
            *common_args,
        ],
        spark,
    )
    return root / "warehouse"


def test_visits_are_enriched_with_cdc_dimensions(spark, folder):
    actives_df = Dashboard(spark, str(folder)).actives(DAY)
    assert rows(actives_df, "mid", "hr", "user_age", "province_name") == [
        ("a", "09", 24, "East"),
        ("b", "10", 24, "East"),
    ]


def test_backfill_from_warehouse_adds_late_arriving_order_line(spark, folder):
    dashboard = Dashboard(spark, str(folder))
    assert rows(dashboard.sales(DAY, "kettle", "gender")) == [("女", 12.5)]
    for table in ("wide-orders", "daily-actives"):
        options = [
            "--data-dir",
            dashboard.target,
            "--target",
            dashboard.target,
            "--day",
            DAY,
            "--as-of",
            NEXT_DAY,
        ]
        cli.main(["backfill", table, *options], spark)
    assert rows(dashboard.sales(DAY, "kettle", "gender")) == [("女", 25.0)]
    assert rows(dashboard.actives("2024-06-01", DAY), "mid") == [("a",), ("a",), ("b",)]


@pytest.mark.parametrize(
    "name",
    [
        "page_log",
        "order_info",
        "order_detail",
        "user_info",
        "base_province",
        "sku_info",
    ],
)
def test_warehouse_table_matches_input_schema(spark, folder, name):
    assert (
        read_input(spark, str(folder), name).drop("dt").schema.simpleString()
        == INPUT_TABLES[name].simpleString()
    )


def test_trade_dashboard_runs_on_warehouse(spark, folder):
    query_args = spark, str(folder), NEXT_DAY, 1
    assert rows(trade.user_totals(*query_args)) == [(1, 1, 0, 1, 1, 25.0)]
    assert rows(trade.orders_by_province(*query_args)) == [(1, "East", 1)]
    assert rows(trade.top_brands(*query_args)) == [(1, 1, "Boil", 1)]


def test_traffic_dashboard_runs_on_warehouse_with_partition_pruning(spark, folder):
    query_args = spark, str(folder), NEXT_DAY, 7
    assert rows(traffic.channel_bounce(*query_args)) == [(7, "web", 2, 1, 50.0)]
    [old_file] = get_parquet_mtimes(folder / "pages" / "dt=2024-06-01")
    original_bytes = old_file.read_bytes()
    old_file.write_text("a file damaged on purpose")
    try:
        assert rows(traffic.visit_totals(*query_args)) == [(7, 3, 2, 0)]
    finally:
        old_file.write_bytes(original_bytes)
