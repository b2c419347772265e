"""DuckDB SQL that computes the expected results of the ``topics`` queries from the input tables."""

from tillstream.queries.logs_sql import (
    ACTIONS,
    ERROR_RECORDS,
    IMPRESSIONS,
    LAUNCHES,
    PAGE_VIEWS,
)
from tillstream.queries.shared_sql import parse_integer

_CURRENT_OFFSETS_CTE = """
positions AS (
    SELECT * FROM saved_offsets
    QUALIFY row_number() OVER (PARTITION BY topic, group_id, partition_id ORDER BY saved_at DESC, next_offset DESC) = 1
)"""

UNREAD_MESSAGES = f"""
WITH {_CURRENT_OFFSETS_CTE}
SELECT partition_id, msg_offset, payload
FROM app_log LEFT JOIN (FROM positions WHERE group_id = 'log_split' AND topic = 'app_log') USING (partition_id)
WHERE if(next_offset IS NULL, arrived_at >= TIMESTAMPTZ '2024-06-05 00:00:00+00', msg_offset >= next_offset)
"""

CONSUMER_LAG = f"""
WITH {_CURRENT_OFFSETS_CTE},
held AS (
    SELECT 'app_log' AS topic, partition_id, msg_offset FROM app_log
    UNION ALL SELECT 'db_changes', partition_id, msg_offset FROM db_changes
)
SELECT topic, group_id, partition_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
    count(*) AS messages, next_offset, count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread
FROM held JOIN (SELECT DISTINCT topic, group_id FROM saved_offsets) USING (topic)
LEFT JOIN positions USING (topic, group_id, partition_id)
GROUP BY topic, group_id, partition_id, next_offset
"""

PUBLISHED_LOG_RECORDS = f"""
SELECT 'log_pages' AS topic, msg_offset AS source_offset, mid, page_id, ts FROM ({PAGE_VIEWS})
UNION ALL SELECT 'log_displays', msg_offset, mid, page_id, ts FROM ({IMPRESSIONS})
UNION ALL SELECT 'log_actions', msg_offset, mid, page_id, ts FROM ({ACTIONS})
UNION ALL SELECT 'log_starts', msg_offset, mid, NULL, ts FROM ({LAUNCHES})
UNION ALL SELECT 'log_errors', msg_offset, payload->>'mid', payload->>'page_id', {parse_integer("payload->>'ts'")}
FROM ({ERROR_RECORDS})
"""
