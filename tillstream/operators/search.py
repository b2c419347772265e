"""Relevance ranking, pagination and term aggregations over any table with a text column."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    when,
)

from tillstream.functions import text
from tillstream.operators.ranking import descending_sort_keys, paginate
from tillstream.operators.records import with_column_evaluated_once

# Standard BM25 term frequency saturation and length normalisation (Robertson and Zaragoza, 2009).
K1, B = 1.2, 0.75


@dataclass(frozen=True)
class SearchResult:
    """Matching rows and the exact total hit count across all pages."""

    rows: DataFrame
    total: int


def search(
    documents: DataFrame,
    key: str,
    text_col: str,
    phrase: str,
    match_all: bool = False,
    where: Column | None = None,
    sort_by: str | None = None,
    skip: int = 0,
    size: int = 10,
) -> SearchResult:
    """Return a page of documents whose ``text_col`` contains any token of ``phrase``, or all with ``match_all``.

    Each row includes its ``hit_rank``, the ``total`` hit count and the highlighted text as ``highlight``.

    Args:
        key: a unique column used as the tiebreaker.
        where: an additional filter applied before searching, such as a range or an exact term.
        sort_by: a numeric column to sort by, descending with nulls last. If omitted, hits are
            scored and sorted by ``relevance``.
    """
    terms = text.tokenize_query(documents.sparkSession, phrase)
    corpus = documents if where is None else documents.where(where)
    if sort_by is None:
        hits = search_bm25(corpus, text_col, terms, match_all)
        order = relevance_sort_keys(key)
    else:
        matches = _filter_by_terms(corpus, text_col, terms, match_all)
        hits = SearchResult(matches, matches.count())
        order = [*descending_sort_keys(col(sort_by)), col(key)]
    extra_cols = {
        "highlight": text.highlight(col(text_col), terms),
        "total": lit(hits.total).cast("long"),
    }
    return SearchResult(
        paginate(hits.rows, order, skip, size).withColumns(extra_cols), hits.total
    )


def _filter_by_terms(
    documents: DataFrame, text_col: str, terms: Sequence[str], match_all: bool
) -> DataFrame:
    return documents.where(
        (text.holds_all if match_all else text.holds_any)(col(text_col), terms)
    )


def search_bm25(
    documents: DataFrame, text_col: str, terms: Sequence[str], match_all: bool
) -> SearchResult:
    """Return the documents that contain all or any of the terms, with their BM25 score as ``relevance``.

    Corpus statistics are collected in one pass over ``documents``; the score is then a plain column
    expression on each hit.
    """
    term_flags = [array_contains("_tokens", term) for term in terms]
    is_hit = (
        reduce(and_ if match_all else or_, term_flags) if term_flags else lit(False)
    )
    tokenized = with_column_evaluated_once(
        documents, "_tokens", text.tokens(col(text_col))
    ).where(F.size("_tokens") > 0)
    num_docs, avg_doc_length, total_hits, *doc_freqs = tokenized.agg(
        count("*"),
        avg(F.size("_tokens")),
        count_if(is_hit),
        *(count_if(flag) for flag in term_flags)
    ).first()

    def score_term(term: str, doc_freq: int) -> Column:
        idf = math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        doc_length = F.size("_tokens")
        term_freq = doc_length - F.size(array_remove("_tokens", term))
        return (
            idf
            * (K1 + 1)
            * term_freq
            / (term_freq + K1 * (1 - B + B * doc_length / (avg_doc_length or 1.0)))
        )

    matches = _filter_by_terms(documents, text_col, terms, match_all)
    relevance = sum(map(score_term, terms, doc_freqs), lit(0.0))
    scored = with_column_evaluated_once(
        matches, "_tokens", text.tokens(col(text_col))
    ).withColumn("relevance", relevance)
    return SearchResult(scored.drop("_tokens"), total_hits)


def relevance_sort_keys(key: str) -> list[Column]:
    """Return sort keys for descending relevance, rounded to six decimals, with ``key`` as the tiebreaker."""
    return [*descending_sort_keys(F.round("relevance", 6)), col(key)]


def count_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Compute each token's document frequency and total occurrences. Duplicate texts are tokenized once."""
    tokenized = with_column_evaluated_once(
        df.groupBy(text_col).count(), "tokens", text.tokens(col(text_col))
    )
    # Prepend the distinct tokens to the full token list, so one explode serves both counts.
    unique_tokens = array_distinct("tokens")
    combined = tokenized.select(
        "count",
        F.size(unique_tokens).alias("unique"),
        concat(unique_tokens, "tokens").alias("tokens"),
    )
    exploded = combined.select(
        "count", "unique", posexplode("tokens").alias("index", "token")
    )
    is_unique = col("index") < col("unique")
    return exploded.groupBy("token").agg(
        F.sum(when(is_unique, col("count"))).alias("row_count"),
        F.sum(when(~is_unique, col("count"))).alias("occurrences"),
    )


def mean_per_term(documents: DataFrame, terms: Column, metric: str) -> DataFrame:
    """Compute the document count and the mean of ``metric`` for each value in the array ``terms``."""
    exploded = documents.select(
        explode(array_distinct(terms)).alias("term"), metric
    ).dropna(subset="term")
    return exploded.groupBy("term").agg(
        count("*").alias("documents"), avg(metric).alias("mean")
    )
