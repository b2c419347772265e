"""Reference DuckDB SQL for the ``changes`` queries, run against the input tables."""

from pyspark.sql.types import StructType

from tillstream.queries.shared_sql import (
    CHANGE_CTES,
    parse_integer,
    is_object,
    parse_number,
)
from tillstream.schemas import LONG, ORDER_HEADER, ORDER_LINE, STRING


def _parse_inserts_sql(table: str, schema: StructType) -> str:
    columns, parse_error_flags = [], []
    for field in schema:
        raw_expr = f"(data->>'{field.name}')"
        if field.dataType == STRING:
            columns.append(f"{raw_expr} AS {field.name}")
        else:
            parsed_expr = (
                parse_integer(raw_expr)
                if field.dataType == LONG
                else parse_number(raw_expr)
            )
            columns.append(f"coalesce({parsed_expr}, 0) AS {field.name}")
            parse_error_flags.append(
                f"({raw_expr} IS NOT NULL AND {parsed_expr} IS NULL)::INT"
            )
    return f"""
WITH {CHANGE_CTES}
SELECT partition_id, msg_offset, {", ".join(columns)}, {" + ".join(parse_error_flags)} AS bad_fields
FROM changes WHERE table_name = '{table}' AND op = 'I'
"""


INSERTED_HEADERS = _parse_inserts_sql("order_info", ORDER_HEADER)
INSERTED_LINES = _parse_inserts_sql("order_detail", ORDER_LINE)

ROUTED_CHANGES = f"""
WITH {CHANGE_CTES}, routed AS (SELECT * FROM changes JOIN route_rules USING (table_name))
SELECT list_name, partition_id, msg_offset, 'DWD_' || upper(table_name) || '_' || op AS target, op, row_id,
    data::VARCHAR AS data
FROM routed WHERE list_name = 'fact'
UNION ALL
SELECT list_name, partition_id, msg_offset, 'DIM:' || upper(table_name) || ':' || row_id AS target, op, row_id,
    data::VARCHAR
FROM routed WHERE list_name = 'dim' AND row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target ORDER BY turn DESC) = 1
"""

ROUTING_AUDIT = f"""
WITH {CHANGE_CTES},
judged AS (
    SELECT *, op IS NOT NULL AND {is_object("data")} AS routable,
        routable AND EXISTS (FROM route_rules r WHERE r.table_name = e.table_name AND list_name = 'fact') AS fact,
        routable AND EXISTS (FROM route_rules r WHERE r.table_name = e.table_name AND list_name = 'dim') AS dim
    FROM envelopes e
)
SELECT table_name, change_type, op, count(*) AS messages, count(*) FILTER (fact) AS to_facts,
    count(*) FILTER (dim) AS to_dims, count(*) FILTER (NOT fact AND NOT dim) AS dropped
FROM judged GROUP BY ALL
"""

MERGED_USERS = f"""
WITH {CHANGE_CTES},
states AS (
    SELECT row_id AS id, data->>'gender' AS gender, data->>'birthday' AS birthday,
        data->>'create_time' AS create_time, op = 'D' AS is_deleted, turn
    FROM changes WHERE table_name = 'user_info' AND row_id IS NOT NULL
    UNION ALL SELECT id::VARCHAR, gender, birthday, create_time, false, 0 FROM user_info
)
SELECT * EXCLUDE (turn) FROM states QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn DESC) = 1
"""

USER_VERSIONS = f"""
WITH {CHANGE_CTES},
states AS (
    SELECT row_id AS id, data->>'gender' AS gender, data->>'birthday' AS birthday, op = 'D' AS is_deleted, turn,
        epoch_us(arrived_at) // 1000 AS valid_from
    FROM changes WHERE table_name = 'user_info' AND row_id IS NOT NULL
),
turns AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY id ORDER BY turn)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w
        OR birthday IS DISTINCT FROM lag(birthday) OVER w
)
SELECT id, (row_number() OVER w)::INT AS version, gender, birthday, is_deleted, valid_from,
    lead(valid_from) OVER w AS valid_to
FROM turns WINDOW w AS (PARTITION BY id ORDER BY turn)
"""

LIVE_ORDERS = f"""
WITH {CHANGE_CTES}
SELECT {parse_integer("row_id")} AS id, op AS last_op, data->>'order_status' AS order_status,
    data->>'create_time' AS create_time, data->>'operate_time' AS operate_time,
    coalesce({parse_number("data->>'total_amount'")}, 0) AS total_amount
FROM changes WHERE table_name = 'order_info' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn DESC) = 1 AND op <> 'D'
"""

STATUS_TRANSITIONS = f"""
WITH {CHANGE_CTES},
states AS (
    SELECT row_id, data->>'order_status' AS status, turn, epoch_us(arrived_at) AS since
    FROM changes WHERE table_name = 'order_info' AND op <> 'D' AND row_id IS NOT NULL AND status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY row_id ORDER BY turn)
),
steps AS (
    SELECT status AS from_status, lead(status) OVER w AS to_status, (lead(since) OVER w - since) / 1e6 AS took
    FROM states WINDOW w AS (PARTITION BY row_id ORDER BY turn)
)
SELECT from_status, to_status, count(*) AS moves, avg(took) AS mean_seconds, max(took) AS max_seconds
FROM steps WHERE to_status IS NOT NULL GROUP BY ALL
"""

FIELD_PROFILE = f"""
WITH {CHANGE_CTES}
SELECT table_name, member.key AS field,
    CASE WHEN member.type IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(member.type)
        WHEN member.type = 'VARCHAR' THEN 'text' ELSE 'number' END AS kind,
    count(*) AS changes, min(epoch_us(arrived_at) // 1000) AS first_seen_ms,
    max(epoch_us(arrived_at) // 1000) AS last_seen_ms
FROM changes, json_each(data) AS member GROUP BY ALL
"""
