"""DuckDB SQL that computes the expected results of the ``logs`` queries from the input tables."""

from tillstream.queries.shared_sql import LOG_CTES, parse_integer, is_object


def _parse_integer_or_zero(expr: str) -> str:
    return f"coalesce({parse_integer(expr)}, 0)"


def _unnest_elements(table: str, array_field: str) -> str:
    return f"""(
    SELECT * FROM (
        SELECT *, json_extract(body, '$.{array_field}[' || pos || ']') AS element
        FROM (SELECT *, unnest(range(json_array_length(body->'{array_field}')::INT))::INT AS pos FROM {table})
    ) WHERE {is_object("element")})"""


_TS = _parse_integer_or_zero("body->>'ts'")
_DEVICE_COLUMNS = """body->>'$.common.mid' AS mid, body->>'$.common.uid' AS user_id, body->>'$.common.ar' AS province_id,
    body->>'$.common.ch' AS channel, body->>'$.common.is_new' AS is_new, body->>'$.common.md' AS model,
    body->>'$.common.os' AS operate_system, body->>'$.common.vc' AS version_code, body->>'$.common.ba' AS brand"""
_PAGE_COLUMNS = f"""body->>'$.page.page_id' AS page_id, body->>'$.page.last_page_id' AS last_page_id,
    body->>'$.page.item' AS page_item, body->>'$.page.item_type' AS page_item_type,
    {_parse_integer_or_zero("body->>'$.page.during_time'")} AS during_time, body->>'$.page.source_type' AS source_type"""

PAGE_VIEWS = f"WITH {LOG_CTES} SELECT partition_id, msg_offset, {_DEVICE_COLUMNS}, {_PAGE_COLUMNS}, {_TS} AS ts FROM paged"

IMPRESSIONS = f"""
WITH {LOG_CTES}
SELECT partition_id, msg_offset, pos, {_DEVICE_COLUMNS}, {_PAGE_COLUMNS}, element->>'display_type' AS display_type,
    element->>'item' AS display_item, element->>'item_type' AS display_item_type,
    element->>'order' AS display_order, element->>'pos_id' AS display_pos_id, {_TS} AS ts
FROM {_unnest_elements("paged", "displays")}
"""

ACTIONS = f"""
WITH {LOG_CTES}
SELECT partition_id, msg_offset, pos, {_DEVICE_COLUMNS}, {_PAGE_COLUMNS}, element->>'action_id' AS action_id,
    element->>'item' AS action_item, element->>'item_type' AS action_item_type,
    {_parse_integer_or_zero("element->>'ts'")} AS action_ts, {_TS} AS ts
FROM {_unnest_elements("paged", "actions")}
"""

LAUNCHES = f"""
WITH {LOG_CTES}
SELECT partition_id, msg_offset, {_DEVICE_COLUMNS}, body->>'$.start.entry' AS entry,
    body->>'$.start.open_ad_id' AS open_ad_id, {_parse_integer_or_zero("body->>'$.start.loading_time'")} AS loading_time_ms,
    {_parse_integer_or_zero("body->>'$.start.open_ad_ms'")} AS open_ad_ms,
    {_parse_integer_or_zero("body->>'$.start.open_ad_skip_ms'")} AS open_ad_skip_ms, {_TS} AS ts
FROM good WHERE {is_object("body->'start'")}
"""

ERROR_RECORDS = f"""
WITH {LOG_CTES} SELECT partition_id, msg_offset, payload FROM messages WHERE {is_object("body->'err'")}
"""

REJECTED_MESSAGES = f"""
WITH {LOG_CTES}
SELECT * FROM (
    SELECT partition_id, msg_offset,
        CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN NOT {is_object("body")} THEN 'not_object'
            WHEN {is_object("body->'err'")} THEN 'error'
            WHEN NOT {is_object("body->'common'")} THEN 'no_common'
            WHEN NOT {is_object("body->'page'")} AND NOT {is_object("body->'start'")} THEN 'no_event' END AS reason,
        payload
    FROM messages
) WHERE reason IS NOT NULL
"""

SPLIT_RECORDS = f"""
SELECT 'page' AS route, partition_id, msg_offset, 0 AS pos, mid, ts, page_item AS item FROM ({PAGE_VIEWS})
UNION ALL SELECT 'display', partition_id, msg_offset, pos, mid, ts, display_item FROM ({IMPRESSIONS})
UNION ALL SELECT 'action', partition_id, msg_offset, pos, mid, ts, action_item FROM ({ACTIONS})
UNION ALL SELECT 'start', partition_id, msg_offset, 0, mid, ts, NULL FROM ({LAUNCHES})
UNION ALL SELECT if(reason = 'error', 'error', 'reject'), partition_id, msg_offset, 0, NULL, NULL, NULL
FROM ({REJECTED_MESSAGES}) WHERE reason <> 'no_event'
"""

ERROR_RATES = f"""
WITH {LOG_CTES},
records AS (SELECT DISTINCT payload, body, {is_object("body->'err'")} AS failed FROM messages WHERE {is_object("body")})
SELECT body->>'$.common.vc' AS version_code, body->>'$.common.os' AS operate_system, count(*) AS records,
    count(*) FILTER (failed) AS errors, 100 * errors / count(*) AS error_pct,
    count(DISTINCT body->>'$.common.mid') FILTER (failed) AS error_devices
FROM records GROUP BY 1, 2
"""

LAUNCHES_PER_AD = f"""
WITH {LOG_CTES}
SELECT body->>'$.start.open_ad_id' AS open_ad_id, body->>'$.start.entry' AS entry, count(*) AS launches,
    count(DISTINCT body->>'$.common.mid') AS devices,
    count(*) FILTER ({_parse_integer_or_zero("body->>'$.start.open_ad_skip_ms'")} > 0) AS skipped,
    avg({_parse_integer_or_zero("body->>'$.start.loading_time'")}) AS mean_loading_ms
FROM (SELECT DISTINCT payload, body FROM good WHERE {is_object("body->'start'")}) GROUP BY 1, 2
"""

CLICK_THROUGH = f"""
WITH {LOG_CTES},
records AS (SELECT DISTINCT payload, body, body->>'$.common.mid' AS mid, {parse_integer("body->>'ts'")} AS ts FROM paged),
opened AS (SELECT mid, ts, body->>'$.page.item' AS item FROM records WHERE (body->>'$.page.page_id') = 'good_detail'),
shown AS (
    SELECT mid, ts, element->>'item' AS item, element->>'display_type' AS display_type,
        element->>'order' AS display_order
    FROM {_unnest_elements("records", "displays")} WHERE (element->>'item_type') = 'sku_id'
),
judged AS (
    SELECT *, EXISTS (
        FROM opened o WHERE o.mid = s.mid AND o.item = s.item AND o.ts - s.ts BETWEEN 1 AND 1800000
    ) AS was_opened
    FROM shown s WHERE mid IS NOT NULL AND ts IS NOT NULL AND item IS NOT NULL
)
SELECT display_type, display_order, count(*) AS impressions, count(*) FILTER (was_opened) AS clicked,
    100 * clicked / impressions AS click_pct
FROM judged GROUP BY 1, 2
"""

PRODUCT_ENGAGEMENT = f"""
WITH {LOG_CTES},
records AS (SELECT DISTINCT payload, body FROM paged),
happenings AS (
    SELECT 'display' AS kind, element FROM {_unnest_elements("records", "displays")}
    UNION ALL SELECT 'page:' || (body->>'$.page.page_id'), body->'page' FROM records
    UNION ALL SELECT 'action:' || (element->>'action_id'), element FROM {_unnest_elements("records", "actions")}
),
counted AS (
    SELECT element->>'item' AS item, count(*) FILTER (kind = 'display') AS impressions,
        count(*) FILTER (kind = 'page:good_detail') AS views, count(*) FILTER (kind = 'action:cart_add') AS cart_adds,
        count(*) FILTER (kind = 'action:favor_add') AS favourites
    FROM happenings WHERE (element->>'item_type') = 'sku_id' GROUP BY 1
)
SELECT item, tm_name AS brand, impressions, views, cart_adds, favourites
FROM counted LEFT JOIN sku_info ON item = id::VARCHAR
WHERE item IS NOT NULL AND impressions + views + cart_adds + favourites > 0
"""
