"""Tests that every deterministic query returns the same result as its reference SQL in DuckDB."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, get_physical_plan
from tillstream.queries import (
    activity,
    activity_sql,
    changes,
    changes_sql,
    documents,
    documents_sql,
    insights,
    insights_sql,
    logs,
    logs_sql,
    orders,
    orders_sql,
    sales,
    sales_sql,
    topics,
    topics_sql,
    trade,
    trade_sql,
    traffic,
    traffic_sql,
)

REFERENCE_SQL = {
    logs.stream_log_split: logs_sql.SPLIT_RECORDS,
    logs.log_pages: logs_sql.PAGE_VIEWS,
    logs.log_displays: logs_sql.IMPRESSIONS,
    logs.log_actions: logs_sql.ACTIONS,
    logs.log_starts: logs_sql.LAUNCHES,
    logs.log_errors: logs_sql.ERROR_RECORDS,
    logs.log_validation: logs_sql.REJECTED_MESSAGES,
    logs.error_rate_by_version: logs_sql.ERROR_RATES,
    logs.launch_ad_stats: logs_sql.LAUNCHES_PER_AD,
    logs.display_click_through: logs_sql.CLICK_THROUGH,
    logs.sku_engagement: logs_sql.PRODUCT_ENGAGEMENT,
    changes.stream_cdc_route: changes_sql.ROUTED_CHANGES,
    changes.cdc_operation_counts: changes_sql.ROUTING_AUDIT,
    changes.cdc_field_profile: changes_sql.FIELD_PROFILE,
    changes.decode_order_records: changes_sql.INSERTED_HEADERS,
    changes.decode_line_records: changes_sql.INSERTED_LINES,
    changes.dimension_upsert: changes_sql.MERGED_USERS,
    changes.dimension_history: changes_sql.USER_VERSIONS,
    changes.stream_order_state: changes_sql.LIVE_ORDERS,
    changes.order_status_transitions: changes_sql.STATUS_TRANSITIONS,
    topics.stream_resume: topics_sql.UNREAD_MESSAGES,
    topics.partition_offsets: topics_sql.CONSUMER_LAG,
    topics.topic_sink: topics_sql.PUBLISHED_LOG_RECORDS,
    activity.stream_dau: activity_sql.DAILY_ACTIVES,
    activity.dau_backfill: activity_sql.DAILY_ACTIVES,
    activity.session_entries: activity_sql.ENTRY_VIEWS,
    activity.scan_field: activity_sql.SALE_DAY_DEVICES,
    activity.dau_realtime: activity_sql.ACTIVES_DAY_OVER_DAY,
    activity.dau_by_hour: activity_sql.ACTIVES_BY_HOUR,
    activity.raw_log_to_dau: activity_sql.RAW_LOG_ACTIVES_BY_HOUR,
    activity.raw_topics_to_dau: activity_sql.DAILY_ACTIVES_FROM_RAW_TOPICS,
    activity.stream_state_rebuild: activity_sql.DEVICES_ADDED_AFTER_RESTART,
    activity.partitioned_upsert: activity_sql.TABLE_AFTER_TWO_LOADS,
    activity.dau_stage_counts: activity_sql.STAGE_COUNTS,
    activity.dau_breakdown: activity_sql.ACTIVES_BY_DIMENSION,
    activity.daily_active_users: activity_sql.ACTIVE_ACCOUNTS,
    activity.new_flag_repair: activity_sql.REPAIRED_NEW_FLAGS,
    activity.device_retention: activity_sql.RETENTION,
    orders.stream_order_wide: orders_sql.WIDE_ORDERS_WITHIN_JOIN_WINDOW,
    orders.stream_join_expiry: orders_sql.UNMATCHED_ROWS,
    orders.raw_changes_to_order_wide: orders_sql.WIDE_ORDERS_FROM_CHANGES,
    orders.raw_changes_backfill: orders_sql.ALL_WIDE_ORDERS_FROM_CHANGES,
    orders.order_wide_backfill: orders_sql.WIDE_ORDERS,
    orders.scan_day: orders_sql.SALE_DAY_WIDE_ORDERS,
    orders.order_full_outer: orders_sql.ALL_HEADERS_AND_LINES,
    orders.order_amount_check: orders_sql.AMOUNT_MISMATCHES,
    orders.dimension_gaps: orders_sql.MISSING_DIMENSION_KEYS,
    orders.arrival_delay_profile: orders_sql.DELAY_PROFILE,
    orders.order_channel_attribution: orders_sql.ORDERS_WITH_LATEST_VISIT,
    sales.sales_by_gender: sales_sql.REVENUE_BY_GENDER,
    sales.sales_by_age_band: sales_sql.REVENUE_BY_AGE_BAND,
    sales.sales_by_field: sales_sql.REVENUE_BY_FIELD,
    sales.detail_by_item: sales_sql.FIRST_PAGE_OF_LINES,
    sales.item_hits_export: sales_sql.ALL_PAGES_OF_LINES,
    sales.term_statistics: sales_sql.TOKEN_COUNTS,
    sales.search_phrase_sales: sales_sql.SALES_PER_SEARCH_PHRASE,
    documents.bulk_upsert: documents_sql.FILMS_AFTER_PUTS,
    documents.update_by_id: documents_sql.FILMS_AFTER_UPDATES,
    documents.delete_by_id: documents_sql.FILMS_AFTER_DELETES,
    documents.update_by_query: documents_sql.FILMS_WITH_DRAFTS_RENAMED,
    documents.expression_update: documents_sql.FILMS_WITH_PICKS_MARKED,
    documents.get_by_id: documents_sql.FETCHED_FILMS,
    documents.stream_document_writes: documents_sql.FILMS_AFTER_ALL_WRITES,
    documents.filtered_search: documents_sql.TOP_RATED_HIT,
    documents.relevance_rank: documents_sql.FILMS_BY_RELEVANCE,
    documents.top_actors_by_score: documents_sql.TOP_RATED_ACTORS,
    traffic.visit_totals: traffic_sql.TRAFFIC_TOTALS,
    traffic.pv_by_day: traffic_sql.VIEWS_PER_DAY,
    traffic.uv_by_day: traffic_sql.DEVICES_PER_DAY,
    traffic.new_vs_returning: traffic_sql.NEW_VS_RETURNING,
    traffic.channel_pv: traffic_sql.VIEWS_PER_CHANNEL,
    traffic.channel_bounce: traffic_sql.BOUNCE_STATS_BY_CHANNEL,
    traffic.page_paths: traffic_sql.PAGE_FLOWS,
    traffic.conversion_funnel: traffic_sql.FUNNEL,
    traffic.visit_sessions: traffic_sql.VISIT_TABLE,
    traffic.stream_hourly_traffic: traffic_sql.HOURLY_TRAFFIC,
    traffic.stream_sessions: traffic_sql.SESSIONS_BY_INACTIVITY,
    trade.order_totals: trade_sql.ORDER_TOTALS,
    trade.paying_users: trade_sql.USERS_WITH_AND_WITHOUT_ORDER,
    trade.user_totals: trade_sql.USER_TOTALS,
    trade.orders_by_province: trade_sql.ORDERS_PER_PROVINCE,
    trade.top_products: trade_sql.TOP_PRODUCTS,
    trade.top_brands: trade_sql.TOP_BRANDS,
    trade.category_share: trade_sql.CATEGORY_SHARES,
    trade.stream_sales_board: trade_sql.HOURLY_SALES,
    insights.bought_together: insights_sql.BOUGHT_TOGETHER,
    insights.identity_groups: insights_sql.LINKED_DEVICES,
    insights.product_flow_rank: insights_sql.PRODUCT_PAGE_RANK,
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, since that is where jobs and backfills do their work."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.usefixtures("tiny_pieces")
def test_query_matches_sql_and_avoids_unscalable_operators(
    spark, odd_shop, written_plans, query
):
    result_df = query(spark, odd_shop.path)
    assert_matches_sql(result_df, odd_shop.database, REFERENCE_SQL[query])
    plans = [*written_plans, get_physical_plan(result_df)]
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


@pytest.mark.usefixtures("tiny_pieces")
def test_published_fact_outcomes_match_sql_and_have_unique_offsets(spark, odd_shop):
    outcomes_df = orders.fact_topic_handoff(spark, odd_shop.path)
    deterministic_df = outcomes_df.drop("topic_partition", "topic_offset")
    assert_matches_sql(
        deterministic_df, odd_shop.database, orders_sql.PUBLISHED_FACT_OUTCOMES
    )
    assert (
        outcomes_df.select("topic", "topic_partition", "topic_offset")
        .dropna()
        .distinct()
        .count()
        == outcomes_df.count()
    )
