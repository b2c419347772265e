"""DuckDB SQL equivalents of the ``traffic`` queries, run against the input tables."""

from tillstream.queries.shared_sql import PERIODS_CTE, VIEW_CTES

_IN_PERIOD = "dt::DATE BETWEEN first_day AND last_day"
_CALENDAR_CTE = "calendar AS (SELECT (DATE '2024-06-18' - range::INT)::VARCHAR AS dt FROM range(30))"
_VISIT_CTES = f"""{VIEW_CTES},
numbered AS (
    SELECT *, count(*) FILTER (last_page_id IS NULL) OVER (PARTITION BY mid ORDER BY ts, log_id) AS visit
    FROM page_views WHERE mid IS NOT NULL
),
steps AS (
    SELECT *, row_number() OVER in_order AS step, first(dt) OVER in_order AS visit_dt,
        lead(page_id) OVER in_order AS next_page, count(*) OVER whole AS views,
        (sum(during_time) OVER whole)::BIGINT AS duration_ms,
        first(page_id) OVER (PARTITION BY mid, visit ORDER BY ts DESC, log_id DESC) AS exit_page
    FROM numbered WINDOW whole AS (PARTITION BY mid, visit), in_order AS (PARTITION BY mid, visit ORDER BY ts, log_id)
),
visits AS (FROM steps WHERE step = 1)"""

TRAFFIC_TOTALS = f"""
WITH {VIEW_CTES}, {PERIODS_CTE}
SELECT days, count(log_id) AS pv_count, count(DISTINCT mid) AS uv_count,
    count(DISTINCT mid) FILTER (is_new = '1') AS new_count
FROM periods LEFT JOIN page_views ON {_IN_PERIOD} GROUP BY days
"""

VIEWS_PER_DAY = f"""
WITH {VIEW_CTES}, {_CALENDAR_CTE} SELECT dt, count(log_id) AS pv_count FROM calendar LEFT JOIN page_views USING (dt) GROUP BY dt
"""

DEVICES_PER_DAY = f"""
WITH {VIEW_CTES}, {_CALENDAR_CTE}
SELECT dt, count(DISTINCT mid) AS uv_count FROM calendar LEFT JOIN page_views USING (dt) GROUP BY dt
"""

VIEWS_PER_CHANNEL = f"""
WITH {VIEW_CTES}, {PERIODS_CTE}
SELECT days, channel, count(*) AS pv_count FROM periods JOIN page_views ON {_IN_PERIOD} GROUP BY ALL
"""

VISIT_TABLE = f"""
WITH {_VISIT_CTES}
SELECT log_id AS session_id, mid, dt, channel, ts AS start_ts, page_id AS entry_page, exit_page, views, duration_ms
FROM visits
"""

NEW_VS_RETURNING = f"""
WITH {_VISIT_CTES}, {PERIODS_CTE}
SELECT days, if(is_new = '1', 'new', 'old') AS visitor, sum(v.views)::BIGINT AS views, count(DISTINCT mid) AS visitors,
    100 * avg((v.views = 1)::INT) AS bounce_pct, avg(duration_ms) AS mean_duration_ms, avg(v.views) AS mean_depth
FROM periods JOIN visits v ON {_IN_PERIOD} GROUP BY 1, 2
"""

BOUNCE_STATS_BY_CHANNEL = f"""
WITH {_VISIT_CTES}, {PERIODS_CTE}
SELECT days, channel, count(*) AS sessions, count(*) FILTER (views = 1) AS bounces,
    100 * bounces / sessions AS bounce_pct
FROM periods JOIN visits ON {_IN_PERIOD} GROUP BY 1, 2
"""

PAGE_FLOWS = f"""
WITH {_VISIT_CTES}, {PERIODS_CTE}
SELECT days, step::INT AS step, page_id AS source_page, next_page AS target_page, count(*) AS moves
FROM periods JOIN steps ON visit_dt::DATE BETWEEN first_day AND last_day WHERE step < views GROUP BY ALL
"""

FUNNEL = f"""
WITH {VIEW_CTES}, {PERIODS_CTE},
stages AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS stage, unnest(['home', 'good_detail', 'cart', 'trade', 'payment']) AS page
    FROM periods
),
counted AS (
    SELECT days, stage, page AS page_id, count(DISTINCT nullif(user_id, '')) AS users
    FROM stages LEFT JOIN page_views v ON v.page_id = page AND {_IN_PERIOD} GROUP BY 1, 2, 3
)
SELECT *, 100 * users / nullif(first(users) OVER (PARTITION BY days ORDER BY stage), 0) AS pct_of_first FROM counted
"""

HOURLY_TRAFFIC = f"""
WITH {VIEW_CTES} SELECT dt, hr, channel, count(*) AS views, count(DISTINCT mid) AS devices FROM timely GROUP BY ALL
"""

SESSIONS_BY_INACTIVITY = f"""
WITH {VIEW_CTES},
gaps AS (
    SELECT mid, ts, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS silence FROM timely WHERE mid IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (silence > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM gaps)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS views, count(*) = 1 AS bounced
FROM numbered GROUP BY mid, visit
"""
