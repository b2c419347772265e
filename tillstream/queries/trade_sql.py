"""DuckDB SQL that computes the expected results of the ``trade`` queries from the input tables."""

from tillstream.queries.shared_sql import (
    ORDER_INPUT_CTES,
    PERIODS_CTE,
    parse_date,
    parse_timestamp,
)

_CREATE_DATE = parse_date("create_time[:10]")
_ORDER_CTES = f"""{ORDER_INPUT_CTES}, {PERIODS_CTE},
dated AS (SELECT *, {_CREATE_DATE} AS day FROM headers),
ranged AS (FROM periods JOIN dated ON day BETWEEN first_day AND last_day)"""


def _ranking_ctes(column: str) -> str:
    return f"""{_ORDER_CTES},
ranked AS (
    SELECT days, {column} AS label, count(DISTINCT order_id) AS order_count,
        (row_number() OVER (PARTITION BY days ORDER BY order_count DESC, {column}))::INT AS place
    FROM ranged o JOIN lines ON order_id = o.id JOIN sku_info s ON sku_id = s.id
    WHERE {column} IS NOT NULL GROUP BY days, {column}
)"""


ORDER_TOTALS = f"""
WITH {_ORDER_CTES}
SELECT days, count(id) AS order_count, coalesce(sum(total_amount), 0) AS order_amount,
    count(DISTINCT user_id) AS order_users
FROM periods LEFT JOIN ranged USING (days) GROUP BY days
"""

USERS_WITH_AND_WITHOUT_ORDER = f"""
WITH {_ORDER_CTES}
SELECT days, paying, (
    SELECT count(*) FROM user_info u WHERE paying = EXISTS (FROM ranged o WHERE o.days = p.days AND user_id = u.id)
) AS users
FROM (SELECT days, unnest([true, false]) AS paying FROM periods) p
"""

USER_TOTALS = f"""
WITH {_ORDER_CTES},
registered AS (SELECT {_CREATE_DATE} AS day FROM user_info),
buyers AS (SELECT min(day) AS day FROM dated WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT days, (SELECT count(*) FROM registered WHERE day IS NULL OR day <= last_day) AS total_users,
    (SELECT count(*) FROM registered WHERE day BETWEEN first_day AND last_day) AS new_users,
    (SELECT count(*) FROM buyers WHERE day <= last_day) AS total_buyers,
    (SELECT count(*) FROM buyers WHERE day BETWEEN first_day AND last_day) AS new_buyers,
    (SELECT sum(coalesce(total_amount, 0)) / count(DISTINCT user_id) FROM ranged o
        WHERE o.days = p.days AND user_id IS NOT NULL) AS spend_per_buyer
FROM periods p
"""

ORDERS_PER_PROVINCE = f"""
WITH {_ORDER_CTES}
SELECT days, name AS province_name, count(*) AS order_count
FROM ranged LEFT JOIN base_province p ON province_id = p.id GROUP BY ALL
"""

TOP_PRODUCTS = f"""
WITH {_ranking_ctes("spu_name")} SELECT days, place, label AS product, order_count FROM ranked WHERE place <= 7
"""

TOP_BRANDS = f"""
WITH {_ranking_ctes("tm_name")} SELECT days, place, label AS brand, order_count FROM ranked WHERE place <= 7
"""

CATEGORY_SHARES = f"""
WITH {_ranking_ctes("category_name")},
slices AS (
    SELECT days, least(r.place, 8) AS place, if(r.place <= 7, label, '其他') AS category,
        sum(order_count)::BIGINT AS order_count
    FROM ranked r GROUP BY 1, 2, 3
)
SELECT *, 100 * order_count / sum(order_count) OVER (PARTITION BY days) AS share_pct FROM slices
"""

HOURLY_SALES = f"""
WITH {ORDER_INPUT_CTES}
SELECT create_time[:10] AS create_date, create_time[12:13] AS create_hour, province_id, name AS province_name,
    count(*) AS order_count, coalesce(sum(total_amount), 0) AS amount
FROM headers LEFT JOIN base_province p ON province_id = p.id
WHERE {parse_timestamp("create_time")} IS NOT NULL GROUP BY ALL
"""
