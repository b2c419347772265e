"""DuckDB expressions and common table expressions (CTEs) shared by the ``*_sql`` modules."""


def format_local_time(ts: str, pattern: str = "%Y-%m-%d") -> str:
    """Return SQL that formats epoch milliseconds in UTC+8, as a date by default."""
    return f"strftime(make_timestamp(({ts} + 28800000) * 1000), '{pattern}')"


def parse_integer(expr: str) -> str:
    """Return SQL that parses a string as an integer, yielding null if invalid."""
    return f"(CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


def parse_number(expr: str) -> str:
    """Return SQL that parses a string as a finite number, yielding null if invalid."""
    pattern = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END)"


def parse_date(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string as a date, yielding null if invalid."""
    return rf"(CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END)"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd HH:mm:ss string as a timestamp, yielding null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END)"


def age(birthday: str) -> str:
    """Return SQL that computes age in whole years as of 2024-06-19 from a birth date string."""
    return f"date_part('year', age(TIMESTAMP '2024-06-19', {parse_date(birthday)}::TIMESTAMP))::INT"


def is_object(expr: str) -> str:
    """Return a SQL predicate that checks whether a JSON value is an object and never yields null."""
    return f"coalesce(json_type({expr}) = 'OBJECT', false)"


def tokenize(expr: str) -> str:
    """Return SQL that splits a string into a list of lowercase tokens."""
    spaced_text = rf"regexp_replace({expr}, '(\p{{Han}})', ' \1 ', 'g')"
    return rf"[lower(t) FOR t IN regexp_extract_all({spaced_text}, '[\p{{L}}\p{{N}}\p{{Han}}]+')]"


def highlight_terms(expr: str, terms: str) -> str:
    """Return SQL that wraps a string's tokens in ``<em>`` tags if they are in the list ``terms``."""
    delimited_text = rf"regexp_replace({expr}, '(\p{{Han}}|[^\p{{L}}\p{{N}}])', chr(1) || '\1' || chr(1), 'g')"
    highlighted_token = f"CASE WHEN list_contains({terms}, lower(p)) THEN '<em>' || p || '</em>' ELSE p END"
    return f"array_to_string([{highlighted_token} FOR p IN string_split({delimited_text}, chr(1))], '')"


def bm25_ctes(documents: str, terms: str) -> str:
    """Return CTEs that score ``documents(id, words)`` with BM25, ending in ``scored(id, terms_held, relevance)``."""
    return f"""
worded AS (SELECT id, words FROM {documents} WHERE len(words) > 0),
postings AS (
    SELECT id, word, any_value(len(words)) AS length, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM worded, unnest(words) AS w(word) WHERE list_contains({terms}, word) GROUP BY id, word
),
scored AS (
    SELECT id, count(*) AS terms_held,
        sum(ln(1 + ((SELECT count(*) FROM worded) - n + 0.5) / (n + 0.5)) * 2.2 * f
            / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM worded)))) AS relevance
    FROM postings GROUP BY id
)"""


def _parse_messages_sql(topic: str) -> str:
    return f"SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM {topic}"


LOG_CTES = f"""
messages AS ({_parse_messages_sql("app_log")}),
good AS (SELECT * FROM messages WHERE {is_object("body->'common'")} AND NOT {is_object("body->'err'")}),
paged AS (SELECT * FROM good WHERE {is_object("body->'page'")})"""

CHANGE_CTES = f"""
envelopes AS (
    SELECT *, body->>'table' AS table_name, body->>'type' AS change_type, body->'data' AS data,
        body->'data'->>'id' AS row_id,
        CASE body->>'type' WHEN 'insert' THEN 'I' WHEN 'bootstrap-insert' THEN 'I'
            WHEN 'update' THEN 'U' WHEN 'delete' THEN 'D' END AS op,
        row_number() OVER (ORDER BY arrived_at, partition_id, msg_offset) AS turn
    FROM ({_parse_messages_sql("db_changes")})
),
changes AS (SELECT * FROM envelopes WHERE op IS NOT NULL AND {is_object("data")})"""

VIEW_CTES = f"""
page_views AS (SELECT DISTINCT *, {format_local_time("ts")} AS dt, {format_local_time("ts", "%H")} AS hr FROM page_log),
entries AS (SELECT * FROM page_views WHERE last_page_id IS NULL AND mid IS NOT NULL),
firsts AS (SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, log_id) = 1),
timely AS (SELECT * FROM page_views WHERE abs(ts * 1000 - epoch_us(arrived_at)) <= 86400000000)"""

USERS_CTE = f"""
users AS (SELECT id, gender, {age("birthday")} AS age FROM user_info)"""

ORDER_INPUT_CTES = """
headers AS (SELECT DISTINCT * FROM order_info),
lines AS (SELECT DISTINCT * FROM order_detail)"""

WIDE_ORDER_CTES = f"""{ORDER_INPUT_CTES}, {USERS_CTE},
wide AS (
    SELECT l.id AS detail_id, l.order_id, coalesce(sku_id, 0) AS sku_id, coalesce(order_price, 0) AS order_price,
        coalesce(sku_num, 0) AS sku_num, sku_name, coalesce(split_total_amount, 0) AS split_total_amount,
        coalesce(split_activity_amount, 0) AS split_activity_amount,
        coalesce(split_coupon_amount, 0) AS split_coupon_amount, coalesce(h.province_id, 0) AS province_id,
        order_status, coalesce(h.user_id, 0) AS user_id, coalesce(total_amount, 0) AS total_amount,
        coalesce(activity_reduce_amount, 0) AS activity_reduce_amount,
        coalesce(coupon_reduce_amount, 0) AS coupon_reduce_amount,
        coalesce(original_total_amount, 0) AS original_total_amount, coalesce(feight_fee, 0) AS feight_fee,
        coalesce(feight_fee_reduce, 0) AS feight_fee_reduce, expire_time, refundable_time, l.create_time,
        operate_time, string_split(h.create_time, ' ')[1] AS create_date,
        string_split(string_split(h.create_time, ' ')[2], ':')[1] AS create_hour, p.name AS province_name,
        area_code AS province_area_code, iso_3166_2 AS province_3166_2_code, iso_code AS province_iso_code,
        u.age AS user_age, gender AS user_gender, abs(epoch_us(l.arrived_at) - epoch_us(h.arrived_at)) AS wait_us
    FROM lines l JOIN headers h ON l.order_id = h.id
    LEFT JOIN users u ON h.user_id = u.id
    LEFT JOIN base_province p ON h.province_id = p.id
)"""

PERIODS_CTE = """
periods AS (
    SELECT days, DATE '2024-06-19' - days AS first_day, DATE '2024-06-18' AS last_day
    FROM (VALUES (1), (7), (30)) AS spans(days)
)"""
