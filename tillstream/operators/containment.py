"""Set containment join for matching conjunctive (AND) queries against texts in bulk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    col,
    collect_list,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    xxhash64,
)

from tillstream.operators.joins import salted_join, lookup
from tillstream.operators.ranking import top_k_per_key
from tillstream.session import materialize


def containment_join(queries: DataFrame, texts: DataFrame, depth: int = 3) -> DataFrame:
    """Join each query to every text whose ``tokens`` contain all of the query's ``terms``.

    Both columns must be arrays without duplicates, and ``queries`` must have a unique ``query_id``.
    A query with no terms matches nothing.

    Queries are indexed in a trie by their ``depth`` rarest terms, sorted alphabetically. Each text
    traverses the trie one token at a time, so it is joined only to queries whose rarest terms it
    contains. Any remaining terms are verified on those candidate pairs. Cost scales with the
    number of matches rather than the cross product of queries and texts.
    """
    texts = materialize(texts.withColumn("_text", monotonically_increasing_id()))
    indexed_queries = materialize(
        queries.join(_get_rarest_terms(queries, texts, depth), "query_id")
    )
    path_hash = lit(0).cast("long")
    frontier = texts.withColumns({"_path": path_hash, "_step": lit("")})
    for level in range(depth):
        path_hash = xxhash64(path_hash, get("_rarest", level))
        matched_paths = lookup(
            _expand_trie_paths(frontier),
            indexed_queries.select(path_hash.alias("_path")).distinct(),
            "_path",
            "left_semi",
        )
        frontier = lookup(matched_paths, texts, "_text", "inner")
    candidate_texts = materialize(frontier.drop("_step"))
    candidate_pairs = salted_join(
        candidate_texts,
        indexed_queries.withColumn("_path", path_hash).drop("_rarest"),
        "_path",
    )
    return candidate_pairs.where(size(array_except("terms", "tokens")) == 0).drop(
        "_path", "_text"
    )


def _expand_trie_paths(frontier: DataFrame) -> DataFrame:
    """Extend each path with every token that sorts after its last, and with the null that pads short queries.

    Most extensions match no query, so they carry the text id through the shuffle instead of the full row.
    """
    next_tokens = F.filter("tokens", lambda token: token > col("_step"))
    expanded = frontier.withColumn(
        "_step", explode(array_append(next_tokens, lit(None).cast("string")))
    )
    return expanded.select("_text", "_step", xxhash64("_path", "_step").alias("_path"))


def _get_rarest_terms(queries: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    frequencies = texts.select(explode("tokens").alias("term")).groupBy("term").count()
    terms = lookup(
        queries.select("query_id", explode("terms").alias("term")), frequencies, "term"
    )
    # A term absent from all texts has a null count and sorts first, so its query gets no candidates.
    rarest_terms = top_k_per_key(terms, ["query_id"], ["count", "term"], depth)
    return rarest_terms.groupBy("query_id").agg(
        sort_array(collect_list("term")).alias("_rarest")
    )
