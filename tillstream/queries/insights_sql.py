"""Reference DuckDB SQL for the ``insights`` queries with exact results, run against the input tables."""

from tillstream.queries.shared_sql import VIEW_CTES

BOUGHT_TOGETHER = """
WITH members AS (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
holding AS (SELECT sku_id, count(*) AS baskets FROM members GROUP BY sku_id),
pairs AS (
    SELECT a.sku_id, b.sku_id AS partner_id, count(*) AS together
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL
)
SELECT p.sku_id, (row_number() OVER (PARTITION BY p.sku_id ORDER BY together DESC, partner_id))::INT AS place,
    partner_id, together, together / a.baskets AS confidence,
    confidence / (b.baskets / (SELECT count(DISTINCT order_id) FROM members)) AS lift
FROM pairs p JOIN holding a ON a.sku_id = p.sku_id JOIN holding b ON b.sku_id = partner_id QUALIFY place <= 5
"""

LINKED_DEVICES = """
WITH RECURSIVE links AS (
    SELECT DISTINCT mid, user_id FROM page_log WHERE mid NOT IN ('', '000000000000') AND user_id <> ''
),
lowest(mid, group_mid) USING KEY (mid) AS (
    SELECT DISTINCT mid, mid FROM links
    UNION ALL
    SELECT b.mid, min(l.group_mid)
    FROM lowest l JOIN links a USING (mid) JOIN links b USING (user_id) JOIN recurring.lowest known ON known.mid = b.mid
    WHERE l.group_mid < known.group_mid GROUP BY b.mid
),
sizes AS (
    SELECT group_mid, count(DISTINCT mid) AS devices, count(DISTINCT user_id) AS users
    FROM lowest JOIN links USING (mid) GROUP BY group_mid
)
SELECT mid, group_mid, devices, users FROM lowest JOIN sizes USING (group_mid)
"""

_PAGE_RANK_ITERATION_CTES = ",".join(f"""
step{step + 1} AS MATERIALIZED (
    SELECT i.item, 0.15 / any_value(n) + 0.85 * (
        coalesce(sum(s.score * share), 0)
        + (SELECT coalesce(sum(score), 0) FROM step{step} WHERE item NOT IN (SELECT source FROM edges)) / any_value(n)
    ) AS score
    FROM items i LEFT JOIN edges ON target = i.item LEFT JOIN step{step} s ON s.item = source GROUP BY i.item
)""" for step in range(20))

PRODUCT_PAGE_RANK = f"""
WITH {VIEW_CTES},
opened AS (
    SELECT page_item AS target, lag(page_item) OVER w AS source, ts - lag(ts) OVER w AS gap
    FROM page_views WHERE page_id = 'good_detail' AND mid IS NOT NULL AND page_item IS NOT NULL
    WINDOW w AS (PARTITION BY mid ORDER BY ts, log_id)
),
items AS MATERIALIZED (SELECT target AS item, count(*) OVER () AS n FROM opened GROUP BY target),
edges AS MATERIALIZED (
    SELECT source, target, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM opened WHERE source <> target AND gap <= 1800000 GROUP BY source, target
),
step0 AS (SELECT item, 1 / n AS score FROM items), {_PAGE_RANK_ITERATION_CTES}
SELECT item, score, (SELECT coalesce(sum(moves), 0) FROM edges WHERE target = item)::BIGINT AS moves_in FROM step20
"""
