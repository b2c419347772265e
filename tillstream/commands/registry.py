"""Registry of CLI commands, keyed by group and name."""

import inspect
from collections.abc import Callable

from tillstream.commands import admin, ask, collection, rebuild
from tillstream.queries import (
    activity,
    changes,
    documents,
    insights,
    logs,
    orders,
    sales,
    topics,
    trade,
    traffic,
)
from tillstream.streaming.chains import trade_chain, traffic_chain
from tillstream.streaming.daily_actives import start_daily_actives
from tillstream.streaming.document_writes import start_document_writes
from tillstream.streaming.first_sightings import start_first_sightings
from tillstream.streaming.heavy_devices import start_heavy_devices
from tillstream.streaming.hourly_traffic import start_hourly_traffic
from tillstream.streaming.join_expiry import start_join_expiry
from tillstream.streaming.landing import start_landing
from tillstream.streaming.log_split import start_log_split
from tillstream.streaming.order_intake import start_intake_join, start_order_intake
from tillstream.streaming.order_join import start_wide_orders
from tillstream.streaming.order_state import start_order_state
from tillstream.streaming.router import start_router
from tillstream.streaming.sales_board import start_sales_board
from tillstream.streaming.sessions import start_sessions
from tillstream.warehouse.upkeep import close_days


def _discover_queries() -> dict[str, Callable]:
    modules = (
        logs,
        changes,
        topics,
        activity,
        orders,
        sales,
        documents,
        traffic,
        trade,
        insights,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


COMMANDS: dict[str, dict[str, Callable]] = {
    "chain": {"traffic": traffic_chain, "trade": trade_chain},
    "stream": {
        "split-logs": start_log_split,
        "route-changes": start_router,
        "daily-actives": start_daily_actives,
        "first-sightings": start_first_sightings,
        "wide-orders": start_wide_orders,
        "join-expiry": start_join_expiry,
        "order-intake": start_order_intake,
        "intake-join": start_intake_join,
        "order-state": start_order_state,
        "land": start_landing,
        "document-writes": start_document_writes,
        "hourly-traffic": start_hourly_traffic,
        "sessions": start_sessions,
        "sales-board": start_sales_board,
        "heavy-devices": start_heavy_devices,
    },
    "ask": {
        "activity": ask.activity,
        "sales": ask.sales,
        "sales-by-fields": ask.sales_by_fields,
        "search": ask.search,
        "search-words": ask.search_words,
    },
    "documents": {
        "load": collection.load,
        "write": collection.write,
        "replace": collection.replace,
        "get": collection.get,
        "search": collection.search,
    },
    "backfill": {
        "daily-actives": rebuild.daily_actives,
        "wide-orders": rebuild.wide_orders,
        "log-findings": rebuild.log_findings,
    },
    "admin": {
        "routes": admin.edit_routes,
        "end-input": admin.end_input,
        "compact": admin.compact,
        "close-days": close_days,
    },
    "query": _discover_queries(),
}
