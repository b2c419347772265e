"""Reference DuckDB SQL for the ``activity`` queries, run against the input tables."""

from tillstream.queries.logs_sql import PAGE_VIEWS
from tillstream.queries.shared_sql import (
    CHANGE_CTES,
    USERS_CTE,
    VIEW_CTES,
    age,
    format_local_time,
)

DAILY_ACTIVES = f"""
WITH {VIEW_CTES}, {USERS_CTE}
SELECT mid, user_id, province_id, channel, is_new, model, operate_system, version_code, brand, page_id, page_item,
    page_item_type, source_type, during_time, gender AS user_gender, u.age AS user_age, name AS province_name,
    iso_code AS province_iso_code, iso_3166_2 AS province_3166_2, area_code AS province_area_code, dt, hr, ts
FROM firsts LEFT JOIN users u ON user_id = u.id::VARCHAR LEFT JOIN base_province p ON province_id = p.id::VARCHAR
"""

ENTRY_VIEWS = (
    f"WITH {VIEW_CTES} SELECT * EXCLUDE (last_page_id, arrived_at, dt, hr) FROM entries"
)

SALE_DAY_DEVICES = f"WITH {VIEW_CTES} SELECT mid FROM firsts WHERE dt = '2024-06-18'"

DAILY_ACTIVES_FROM_RAW_TOPICS = f"""
WITH {CHANGE_CTES},
dims AS (
    SELECT upper(table_name) AS dim, row_id, data, arrived_at AS since FROM changes JOIN route_rules USING (table_name)
    WHERE list_name = 'dim' QUALIFY row_number() OVER (PARTITION BY dim, row_id, since ORDER BY turn DESC) = 1
),
firsts AS (
    SELECT v.*, {format_local_time("ts")} AS dt, m.arrived_at AS seen
    FROM ({PAGE_VIEWS}) v JOIN app_log m USING (partition_id, msg_offset)
    WHERE last_page_id IS NULL AND mid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, msg_offset, partition_id) = 1
)
SELECT dt, mid, {format_local_time("ts", "%H")} AS hr, ts, user_id, u.data->>'gender' AS user_gender,
    {age("u.data->>'birthday'")} AS user_age, province_id, p.data->>'name' AS province_name
FROM firsts
ASOF LEFT JOIN (FROM dims WHERE dim = 'USER_INFO') u ON u.row_id = user_id AND u.since <= seen
ASOF LEFT JOIN (FROM dims WHERE dim = 'BASE_PROVINCE') p ON p.row_id = province_id AND p.since <= seen
"""

ACTIVES_DAY_OVER_DAY = f"""
WITH {VIEW_CTES}, clock AS (SELECT printf('%02d', range) AS hr FROM range(24))
SELECT hr, count(*) FILTER (dt = '2024-06-18') AS dau_today, count(*) FILTER (dt = '2024-06-17') AS dau_yesterday,
    (SELECT count(*) FROM firsts WHERE dt = '2024-06-18') AS dau_total
FROM clock LEFT JOIN firsts USING (hr) GROUP BY hr
"""


def _actives_by_hour_sql(views_relation: str) -> str:
    return f"""
SELECT dt, {format_local_time("first_ts", "%H")} AS hr, count(*) AS devices,
    (sum(count(*)) OVER (PARTITION BY dt))::BIGINT AS day_total
FROM (
    SELECT {format_local_time("ts")} AS dt, mid, min(ts) AS first_ts FROM {views_relation}
    WHERE last_page_id IS NULL AND mid IS NOT NULL GROUP BY 1, 2
) GROUP BY 1, 2
"""


ACTIVES_BY_HOUR = _actives_by_hour_sql("page_log")
RAW_LOG_ACTIVES_BY_HOUR = _actives_by_hour_sql(f"({PAGE_VIEWS})")

DEVICES_ADDED_AFTER_RESTART = f"""
WITH {VIEW_CTES}
SELECT dt, mid, hr, log_id, ts
FROM entries ANTI JOIN (FROM entries WHERE arrived_at < TIMESTAMPTZ '2024-06-18 04:00:00+00') USING (dt, mid)
WHERE arrived_at >= TIMESTAMPTZ '2024-06-18 03:00:00+00'
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, log_id) = 1
"""

TABLE_AFTER_TWO_LOADS = f"""
WITH {VIEW_CTES}, loaded AS (SELECT *, arrived_at >= TIMESTAMPTZ '2024-06-18 04:00:00+00' AS in_second FROM entries)
SELECT dt, mid, log_id, user_id, page_id, ts,
    CASE WHEN NOT in_second THEN 'kept' WHEN bool_and(in_second) OVER (PARTITION BY dt, mid) THEN 'inserted'
        ELSE 'replaced' END AS outcome
FROM loaded QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY in_second DESC, log_id DESC) = 1
"""

STAGE_COUNTS = f"""
SELECT {format_local_time("ts")} AS dt, count(*) AS received, count(*) FILTER (last_page_id IS NULL) AS entries,
    count(DISTINCT mid) FILTER (last_page_id IS NULL) AS devices
FROM page_log GROUP BY 1
"""

ACTIVES_BY_DIMENSION = f"""
SELECT dt, dimension, label, count(*) AS devices FROM (
    SELECT dt, unnest(['channel', 'version_code', 'province', 'gender']) AS dimension,
        unnest([channel, version_code, province_name, user_gender]) AS label
    FROM ({DAILY_ACTIVES})
) GROUP BY ALL
"""

ACTIVE_ACCOUNTS = f"""
WITH {VIEW_CTES},
accounts AS (SELECT dt, user_id, count(DISTINCT mid) AS mids FROM entries WHERE user_id <> '' GROUP BY ALL),
devices AS (SELECT dt, mid, count(nullif(user_id, '')) AS logins FROM entries GROUP BY ALL)
SELECT dt, (SELECT count(*) FROM accounts a WHERE a.dt = d.dt) AS users,
    (SELECT count(*) FROM accounts a WHERE a.dt = d.dt AND mids > 1) AS multi_device_users,
    count(*) FILTER (logins = 0) AS anonymous_devices
FROM devices d GROUP BY dt
"""

REPAIRED_NEW_FLAGS = f"""
WITH {VIEW_CTES},
dated AS (
    SELECT *, min(dt) FILTER (dt >= '2024-05-19' AND mid IS NOT NULL) OVER (PARTITION BY mid) AS first_dt
    FROM page_views
),
judged AS (SELECT *, coalesce(is_new = '1' AND dt > first_dt, false) AS repaired FROM dated)
SELECT log_id, mid, dt, first_dt, if(repaired, '0', is_new) AS is_new, repaired FROM judged
"""

RETENTION = f"""
WITH {VIEW_CTES},
active AS (SELECT mid, dt::DATE AS day FROM firsts WHERE dt BETWEEN '2024-05-19' AND '2024-06-19'),
followed AS (SELECT mid, min(day) AS cohort, unnest(range(1, 8))::INT AS day_offset FROM active GROUP BY mid)
SELECT cohort::VARCHAR AS cohort_dt, day_offset, count(*) AS cohort_size, count(a.mid) AS retained,
    100 * retained / cohort_size AS retained_pct
FROM followed f LEFT JOIN active a ON a.mid = f.mid AND a.day = cohort + day_offset
WHERE cohort + day_offset <= DATE '2024-06-19' GROUP BY 1, 2
"""
