"""Reference DuckDB SQL for the ``documents`` queries, run against the input tables."""

from tillstream.queries.shared_sql import bm25_ctes, highlight_terms, tokenize

_ACTOR_NAMES = """CASE WHEN actor_list IS NOT NULL
    THEN coalesce(array_to_string([a.name FOR a IN actor_list IF a.name IS NOT NULL], '|'), '') END AS actor_names"""
_TERMS = "['red', 'sea']"


def _sequential_writes_ctes(ops: str) -> str:
    """Build CTEs that apply each ID's requests in order and expose the result as ``final``."""
    assignments = ", ".join(
        f"if(r.op = 'put' OR (r.op = 'update' AND list_contains(r.set_fields, '{field}')), r.{field}, s.{field})"
        for field in ("name", "score", "actor_list")
    )
    return f"""RECURSIVE
requests AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS turn
    FROM film_requests WHERE op IN ({ops}) AND id IS NOT NULL
),
states AS (
    SELECT id, 0::BIGINT AS turn, coalesce(present, false) AS present, name, score, actor_list
    FROM (SELECT *, true AS present FROM films) FULL JOIN (SELECT DISTINCT id FROM requests) USING (id)
    UNION ALL
    SELECT s.id, r.turn, if(r.op = 'update', s.present, r.op = 'put'), {assignments}
    FROM states s JOIN requests r ON r.id = s.id AND r.turn = s.turn + 1
),
final AS (FROM states QUALIFY turn = max(turn) OVER (PARTITION BY id) AND present)"""


FILMS_AFTER_PUTS = f"""
WITH {_sequential_writes_ctes("'put'")}
SELECT id, name, score, {_ACTOR_NAMES},
    CASE WHEN turn = 0 THEN 'kept' WHEN id IN (SELECT id FROM films) THEN 'replaced' ELSE 'created' END AS outcome
FROM final
"""

FILMS_AFTER_UPDATES = f"""
WITH {_sequential_writes_ctes("'update'")} SELECT id, name, score, {_ACTOR_NAMES}, turn AS updates FROM final
"""

FILMS_AFTER_DELETES = f"""
WITH {_sequential_writes_ctes("'delete'")} SELECT id, name, score, {_ACTOR_NAMES} FROM final
"""

FILMS_AFTER_ALL_WRITES = f"""
WITH {_sequential_writes_ctes("'put', 'update', 'delete'")} SELECT id, name, score, {_ACTOR_NAMES} FROM final
"""

FILMS_WITH_DRAFTS_RENAMED = f"""
SELECT id, if(films.name = 'untitled draft', '待定片名', films.name) AS name, score, {_ACTOR_NAMES},
    coalesce(films.name = 'untitled draft', false) AS updated
FROM films
"""

FILMS_WITH_PICKS_MARKED = """
SELECT id, if(updated, name || ' (critic''s pick)', name) AS name,
    if(updated, least(score * 1.1, 10.0), score) AS score, updated
FROM (SELECT *, coalesce(score >= 5.0, false) AS updated FROM films)
"""

FETCHED_FILMS = f"""
SELECT seq, r.id, films.id IS NOT NULL AS found, name, score, {_ACTOR_NAMES}
FROM (SELECT seq, id FROM film_requests WHERE op = 'get') r LEFT JOIN films ON r.id = films.id
"""

TOP_RATED_HIT = f"""
SELECT row_number() OVER (ORDER BY score DESC, id) AS hit_rank, id, name, score,
    {highlight_terms("name", _TERMS)} AS highlight, count(*) OVER () AS total
FROM films WHERE score >= 5.0 AND list_has_any({tokenize("name")}, {_TERMS}) QUALIFY hit_rank = 1
"""

FILMS_BY_RELEVANCE = f"""
WITH titles AS (SELECT id, {tokenize("name")} AS words FROM films), {bm25_ctes("titles", _TERMS)}
SELECT row_number() OVER (ORDER BY round(relevance, 6) DESC, id) AS hit_rank, id, name, relevance
FROM scored JOIN films USING (id)
"""

TOP_RATED_ACTORS = """
SELECT (row_number() OVER (ORDER BY round(avg(score), 6) DESC NULLS LAST, actor))::INT AS place, actor,
    count(*) AS film_count, avg(score) AS mean_score
FROM (SELECT DISTINCT id, score, unnest(actor_list).name AS actor FROM films)
WHERE actor IS NOT NULL GROUP BY actor QUALIFY place <= 10
"""
