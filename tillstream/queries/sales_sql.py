"""DuckDB SQL that computes the expected results of the ``sales`` queries from the input tables."""

from tillstream.queries.shared_sql import (
    ORDER_INPUT_CTES,
    VIEW_CTES,
    WIDE_ORDER_CTES,
    bm25_ctes,
    highlight_terms,
    tokenize,
)

_TERMS = "['岚', '舟', 'pro', '手', '机']"
_MATCHED_CTES = f"""{WIDE_ORDER_CTES},
matched AS (FROM wide WHERE create_date = '2024-06-18' AND list_has_all({tokenize("sku_name")}, {_TERMS}))"""

REVENUE_BY_GENDER = f"""
WITH {_MATCHED_CTES}
SELECT CASE user_gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' ELSE user_gender END AS name,
    sum(split_total_amount) AS amount
FROM matched WHERE user_gender IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, name LIMIT 100
"""

REVENUE_BY_AGE_BAND = f"""
WITH {_MATCHED_CTES}
SELECT name, (SELECT coalesce(sum(split_total_amount), 0) FROM matched WHERE user_age BETWEEN low AND high) AS amount
FROM (VALUES ('20岁以下', -9999, 19), ('20到29岁', 20, 29), ('30岁以上', 30, 9999)) AS bands(name, low, high)
WHERE EXISTS (FROM matched WHERE user_age IS NOT NULL)
"""

REVENUE_BY_FIELD = f"""
WITH {ORDER_INPUT_CTES},
valued AS (
    SELECT unnest(['sku_id', 'user_id', 'province_id']) AS field, unnest([sku_id, user_id, province_id]) AS value,
        split_total_amount
    FROM lines l JOIN headers h ON l.order_id = h.id
    WHERE string_split(h.create_time, ' ')[1] = '2024-06-18' AND list_has_all({tokenize("sku_name")}, ['手', '机'])
)
SELECT field, value::VARCHAR AS term,
    (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value))::INT AS place,
    count(*) AS line_count, coalesce(sum(split_total_amount), 0) AS amount
FROM valued WHERE value IS NOT NULL GROUP BY field, value QUALIFY place <= 100
"""

FIRST_PAGE_OF_LINES = f"""
WITH {WIDE_ORDER_CTES},
titles AS (SELECT detail_id AS id, {tokenize("sku_name")} AS words FROM wide WHERE create_date = '2024-06-18'),
{bm25_ctes("titles", _TERMS)}
SELECT row_number() OVER (ORDER BY round(relevance, 6) DESC, id) AS hit_rank, detail_id, count(*) OVER () AS total,
    relevance, create_time, order_price, province_name, {highlight_terms("sku_name", _TERMS)} AS sku_name, sku_num,
    total_amount, user_age, user_gender
FROM scored JOIN wide ON id = detail_id WHERE terms_held = 5 QUALIFY hit_rank <= 20
"""

ALL_PAGES_OF_LINES = f"""
WITH {ORDER_INPUT_CTES}
SELECT id AS detail_id, row_number() OVER (ORDER BY order_price DESC NULLS LAST, id) AS hit_rank,
    (hit_rank - 1) // 20 + 1 AS page_no, order_price, {highlight_terms("sku_name", _TERMS)} AS highlight
FROM lines WHERE list_has_all({tokenize("sku_name")}, {_TERMS})
"""

TOKEN_COUNTS = f"""
WITH {ORDER_INPUT_CTES}
SELECT token, count(DISTINCT id) AS line_count, count(*) AS occurrences
FROM (SELECT id, unnest({tokenize("sku_name")}) AS token FROM lines) GROUP BY token
"""

SALES_PER_SEARCH_PHRASE = f"""
WITH {VIEW_CTES}, {ORDER_INPUT_CTES},
phrases AS (
    SELECT page_item AS phrase, count(*) AS searches, list_distinct({tokenize("page_item")}) AS terms
    FROM page_views WHERE page_item_type = 'keyword' AND page_item IS NOT NULL GROUP BY page_item
),
postings AS (SELECT id, split_total_amount, unnest(list_distinct({tokenize("sku_name")})) AS term FROM lines),
matches AS (
    SELECT phrase, id, any_value(split_total_amount) AS amount
    FROM (SELECT phrase, len(terms) AS needed, unnest(terms) AS term FROM phrases) JOIN postings USING (term)
    GROUP BY phrase, id HAVING count(*) = any_value(needed)
)
SELECT phrase, searches, count(id) AS line_count, coalesce(sum(amount), 0) AS amount
FROM phrases LEFT JOIN matches USING (phrase) GROUP BY ALL
"""
