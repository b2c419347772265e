"""DuckDB SQL that computes the expected results of the ``orders`` queries from the input tables."""

from tillstream.queries.shared_sql import (
    CHANGE_CTES,
    ORDER_INPUT_CTES,
    VIEW_CTES,
    WIDE_ORDER_CTES,
    parse_integer,
    parse_number,
    parse_timestamp,
)

WIDE_ORDERS = f"WITH {WIDE_ORDER_CTES} SELECT * EXCLUDE (wait_us) FROM wide"

WIDE_ORDERS_WITHIN_JOIN_WINDOW = f"{WIDE_ORDERS} WHERE wait_us <= 86400000000"

SALE_DAY_WIDE_ORDERS = f"{WIDE_ORDERS} WHERE create_date = '2024-06-18'"

UNMATCHED_ROWS = f"""
WITH {WIDE_ORDER_CTES}, paired AS (FROM wide WHERE wait_us <= 86400000000)
SELECT 'header' AS side, id, id AS order_id, if(id IN (SELECT order_id FROM wide), 'expired', 'missing') AS reason
FROM headers WHERE id NOT IN (SELECT order_id FROM paired)
UNION ALL
SELECT 'line', id, order_id, if(id IN (SELECT detail_id FROM wide), 'expired', 'missing')
FROM lines WHERE id NOT IN (SELECT detail_id FROM paired)
"""

ALL_WIDE_ORDERS_FROM_CHANGES = f"""
WITH {CHANGE_CTES},
routed AS (SELECT * FROM changes JOIN route_rules USING (table_name)),
inserts AS (
    SELECT *, {parse_integer("row_id")} AS id FROM routed WHERE list_name = 'fact' AND op = 'I' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY turn) = 1
),
dims AS (SELECT upper(table_name) AS dim, row_id, turn, data FROM routed WHERE list_name = 'dim')
SELECT l.id AS detail_id, h.id AS order_id, l.data->>'sku_name' AS sku_name,
    coalesce({parse_number("l.data->>'split_total_amount'")}, 0) AS split_total_amount,
    h.data->>'order_status' AS order_status, string_split(h.data->>'create_time', ' ')[1] AS create_date,
    (SELECT d.data->>'gender' FROM dims d WHERE dim = 'USER_INFO' AND d.turn < h.turn
        AND d.row_id = {parse_integer("h.data->>'user_id'")}::VARCHAR ORDER BY d.turn DESC LIMIT 1) AS user_gender,
    (SELECT d.data->>'name' FROM dims d WHERE dim = 'BASE_PROVINCE' AND d.turn < h.turn
        AND d.row_id = {parse_integer("h.data->>'province_id'")}::VARCHAR ORDER BY d.turn DESC LIMIT 1) AS province_name
FROM inserts l JOIN inserts h ON {parse_integer("l.data->>'order_id'")} = h.id
WHERE l.table_name = 'order_detail' AND h.table_name = 'order_info'
"""

WIDE_ORDERS_FROM_CHANGES = f"""{ALL_WIDE_ORDERS_FROM_CHANGES}
    AND abs(epoch_us(l.arrived_at) - epoch_us(h.arrived_at)) <= 86400000000
"""

ALL_HEADERS_AND_LINES = f"""
WITH {ORDER_INPUT_CTES}
SELECT coalesce(l.order_id, h.id) AS order_id, l.id AS detail_id,
    CASE WHEN l.id IS NULL THEN 'header_only' WHEN h.id IS NULL THEN 'line_only' ELSE 'matched' END AS match_status,
    user_id, total_amount, split_total_amount
FROM lines l FULL JOIN headers h ON l.order_id = h.id
"""


def _to_cents(amount: str) -> str:
    return f"round(coalesce({amount}, 0) * 100)::BIGINT"


AMOUNT_MISMATCHES = f"""
WITH {ORDER_INPUT_CTES}
SELECT h.id AS order_id, count(l.id) AS line_count, any_value({_to_cents("total_amount")}) AS header_cents,
    (sum({_to_cents("split_total_amount")})
        + any_value({_to_cents("feight_fee")} - {_to_cents("feight_fee_reduce")}))::BIGINT AS expected_cents,
    header_cents - expected_cents AS gap_cents
FROM headers h LEFT JOIN lines l ON l.order_id = h.id GROUP BY h.id HAVING gap_cents <> 0 OR line_count = 0
"""

MISSING_DIMENSION_KEYS = " UNION ALL ".join(
    f"""
SELECT '{fact_table}' AS fact_table, '{dimension}' AS dimension, {key}::VARCHAR AS missing_key, count(*) AS fact_rows
FROM (SELECT DISTINCT * FROM {fact_table})
WHERE {key} IS NOT NULL AND {key}::VARCHAR NOT IN (SELECT id::VARCHAR FROM {dimension}) GROUP BY {key}
"""
    for fact_table in ("page_log", "order_info")
    for key, dimension in (("user_id", "user_info"), ("province_id", "base_province"))
)

DELAY_PROFILE = f"""
WITH {VIEW_CTES}, {WIDE_ORDER_CTES},
delays AS (
    SELECT 'view_delay' AS measure, epoch_us(arrived_at) / 1000 - ts AS ms FROM page_views
    UNION ALL SELECT 'join_wait', wait_us / 1000 FROM wide
)
SELECT measure,
    CASE WHEN ms < 0 THEN 'early' WHEN ms <= 5000 THEN '5s' WHEN ms <= 60000 THEN '1m'
        WHEN ms <= 3600000 THEN '1h' WHEN ms <= 86400000 THEN '24h' ELSE 'later' END AS bucket,
    count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share_pct
FROM delays GROUP BY 1, 2
"""

ORDERS_WITH_LATEST_VISIT = f"""
WITH {VIEW_CTES}, {ORDER_INPUT_CTES},
placed AS (SELECT *, epoch_ms({parse_timestamp("create_time")}) - 28800000 AS placed_ms FROM headers)
SELECT id AS order_id, coalesce(total_amount, 0) AS amount, log_id, channel, placed_ms - ts AS lag_ms
FROM placed o LEFT JOIN (FROM page_views WHERE last_page_id IS NULL) v
    ON v.user_id = o.user_id::VARCHAR AND ts <= placed_ms AND ts >= placed_ms - 168 * 3600000
WHERE placed_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, log_id DESC) = 1
"""

PUBLISHED_FACT_OUTCOMES = f"""
WITH {CHANGE_CTES},
published AS (
    SELECT *, 'DWD_' || upper(table_name) || '_' || op AS topic, {parse_integer("row_id")} AS id,
        row_number() OVER (PARTITION BY topic, id ORDER BY turn) AS nth
    FROM changes JOIN route_rules USING (table_name) WHERE list_name = 'fact'
),
firsts AS (FROM published WHERE id IS NOT NULL AND nth = 1),
pairs AS (
    SELECT unnest([h.turn, l.turn]) AS turn FROM firsts h JOIN firsts l ON h.id = {parse_integer("(l.data->>'order_id')")}
    WHERE h.topic = 'DWD_ORDER_INFO_I' AND l.topic = 'DWD_ORDER_DETAIL_I'
        AND abs(epoch_us(h.arrived_at) - epoch_us(l.arrived_at)) <= 86400000000
)
SELECT partition_id, msg_offset, topic, row_id,
    CASE WHEN topic NOT IN ('DWD_ORDER_INFO_I', 'DWD_ORDER_DETAIL_I') THEN 'unread' WHEN id IS NULL THEN 'rejected'
        WHEN nth > 1 THEN 'repeat' WHEN made > 0 THEN 'joined' ELSE 'unpaired' END AS outcome,
    coalesce(made, 0) AS wide_rows
FROM published LEFT JOIN (SELECT turn, count(*) AS made FROM pairs GROUP BY turn) USING (turn)
"""
