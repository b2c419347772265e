"""Check that the data scanned for a small batch or short date range does not grow with table size."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5

from tests.support import (
    FileStreamSource,
    frame,
    make_message,
    ms,
    get_physical_plan,
    rows,
    view,
)
from tillstream.operators import joins
from tillstream.operators.records import conform_to_schema
from tillstream.plans import traffic
from tillstream.plans.ranges import Ranges
from tillstream.queries.traffic import channel_bounce, new_vs_returning, page_paths
from tillstream.schemas import LONG, MESSAGE, PAGE_VIEW, PROVINCE, USER, build_schema
from tillstream.session import configured, materialize
from tillstream.sources import keyed_table
from tillstream.sources.keyed_table import KeyedTable
from tillstream.streaming.log_split import start_log_split
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, await_termination
from tillstream.warehouse.ledgers import SeenIds
from tillstream.warehouse.tables import (
    ChangeTables,
    daily_active_table,
    read_dimensions,
)

DAY = "2024-06-18"
LOOKUP_KEYS = [17, 5_003, 9_998]


def count_scanned_rows(lookup_df) -> int:
    """Run a lookup, assert that it returns one row per lookup key, and count the rows scanned from Parquet."""
    assert len(lookup_df.collect()) == len(LOOKUP_KEYS)
    leaves = lookup_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def stored_day(spark, folder, ids):
    table = daily_active_table(spark, folder)
    mid = md5(col("id").cast("string"))
    table.upsert(
        conform_to_schema(
            ids.select(mid.alias("mid"), lit(DAY).alias("dt")), table.schema
        )
    )
    return table.matching(
        ids.where(col("id").isin(LOOKUP_KEYS)).select(
            mid.alias("mid"), lit(DAY).alias("dt")
        )
    )


def make_user_entries(ids, table):
    columns = {
        "row_id": col("id").cast("string"),
        "msg_offset": col("id"),
        "dimension": lit("USER_INFO"),
    }
    entries_df = ids.withColumns(columns).withColumn(
        "target", concat(lit("DIM:USER_INFO:"), "row_id")
    )
    table.upsert(conform_to_schema(entries_df, table.schema))
    return conform_to_schema(
        ids.where(col("id").isin(LOOKUP_KEYS)).toDF("user_id"),
        build_schema(MESSAGE, user_id=LONG, province_id=LONG),
    )


def stored_users(spark, folder, ids):
    return read_dimensions(
        spark,
        folder,
        needed_by=make_user_entries(ids, ChangeTables(spark, folder).dimensions),
    ).users


def user_history(spark, folder, ids):
    tables = ChangeTables(spark, folder)
    return tables.history_for(make_user_entries(ids, tables.dimension_history))


def user_snapshot(spark, folder, ids):
    writer = (
        conform_to_schema(ids, USER)
        .sort("id")
        .write.option("parquet.page.row.count.limit", 1000)
    )
    writer.parquet(f"{folder}/user_info.parquet")
    frame(spark, PROVINCE, []).write.parquet(f"{folder}/base_province.parquet")
    return read_dimensions(
        spark, folder, needed_by=ids.where(col("id").isin(LOOKUP_KEYS)).toDF("user_id")
    ).users


def seen_ids(spark, folder, ids):
    id_store = SeenIds(spark, folder, build_schema(id=LONG))
    id_store.add(ids)
    return id_store.seen(ids.where(col("id").isin(LOOKUP_KEYS)))


@pytest.mark.parametrize(
    "lookup", [stored_day, stored_users, user_history, user_snapshot, seen_ids]
)
def test_lookup_scan_size_does_not_grow_with_table_size(spark, tmp_path, lookup):
    spark_conf = {
        "spark.sql.parquet.pushdown.inFilterThreshold": str(joins.KEYS_PER_LIST),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "1",
    }
    with configured(spark, spark_conf):
        unsorted_dfs = (
            spark.range(size).orderBy(F.hash("id")) for size in (20_000, 200_000)
        )
        scanned_small, scanned_large = (
            count_scanned_rows(lookup(spark, f"{tmp_path}/{n}", ids))
            for n, ids in enumerate(unsorted_dfs)
        )
    assert 0 < scanned_large <= 1.5 * scanned_small <= 6_000


@pytest.mark.parametrize("named_keys", [1_000, 2])
def test_pushdown_filter_matches_all_lookup_keys(spark, monkeypatch, named_keys):
    monkeypatch.setattr(joins, "NAMED_KEYS", named_keys)
    numeric_keys = [None, -(2**63), 5 * 10**9, 5 * 10**9 + 9, 6 * 10**9]
    for key_type, lookup_keys, unmatched_key in (
        ("long", numeric_keys, 55 * 10**8),
        ("string", [None, "", "a') OR ('", "手机"], "😀"),
    ):
        keys_df = frame(spark, f"key {key_type}", [(key,) for key in lookup_keys])
        table_df = keys_df.union(frame(spark, f"key {key_type}", [(unmatched_key,)]))
        assert rows(
            table_df.where(joins.build_key_pushdown_filter(keys_df, "key"))
        ) == rows(keys_df)


def test_large_compactions_run_concurrently_with_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    monkeypatch.setattr(keyed_table, "LARGE_MERGE", 4)
    table = KeyedTable(
        spark, str(tmp_path), build_schema(id=LONG, value=LONG), ["id"], sorted_by="id"
    )
    for value in range(1, 6):
        table.upsert(frame(spark, table.schema, [(0, value), (value, value)]))
    table.await_merges()
    assert rows(table.read()) == [(0, 5), *((value, value) for value in range(1, 6))]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "writes=0-4",
        "writes=4-5",
    }


def test_warehouse_visit_reports_prune_older_partitions(spark, tmp_path):
    def make_page_message(offset, mid, event_time, page_id, last_page_id=None):
        page_fields = {"page_id": page_id, "last_page_id": last_page_id}
        return make_message(
            offset, {"common": {"mid": mid}, "page": page_fields, "ts": ms(event_time)}
        )

    source = FileStreamSource(tmp_path / "inbox", MESSAGE)
    target = tmp_path / "target"
    source.send(
        make_page_message(0, "continues", "2024-06-01 09:00", "home"),
        make_page_message(1, "continues", f"{DAY} 09:00", "search", "home"),
        make_page_message(2, "new", f"{DAY} 09:00", "cart", "a view that was lost"),
        make_page_message(3, "new", f"{DAY} 09:01", "trade", "cart"),
    )
    await_termination(
        start_log_split(
            spark,
            source.path,
            str(target),
            str(tmp_path / "progress"),
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    for old_file in (target / "pages" / "dt=2024-06-01").rglob("*.parquet"):
        old_file.write_text("a file damaged on purpose")

    query_args = spark, str(target), "2024-06-19", 1
    assert rows(page_paths(*query_args)) == [(1, 1, "cart", "trade", 1)]
    assert rows(channel_bounce(*query_args)) == [(1, None, 1, 0, 0.0)]
    assert rows(new_vs_returning(*query_args), "views", "visitors") == [(2, 1)]


@pytest.mark.usefixtures("tiny_pieces")
def test_skewed_device_does_not_cause_extra_page_view_scans(spark):
    records = [
        view(log_id, "hot", f"{DAY} 09:00", last_page_id="home" if log_id % 3 else None)
        for log_id in range(900)
    ]
    views_df = materialize(frame(spark, PAGE_VIEW, records))
    transitions_df = traffic.count_page_transitions(
        views_df, Ranges.before("2024-06-19", 1)
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_physical_plan(transitions_df)
    assert (
        "BroadcastHashJoin" in plan
        and plan.count(views_df.inputFiles()[0].split("/")[-2]) == 2
    )
    assert rows(transitions_df, "step", "moves") == [(1, 300), (2, 300)]
