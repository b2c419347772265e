"""Tokenisation, matching and highlighting for text that mixes Han and Latin script.

A token is a single Han character or a maximal run of other letters and digits, lowercased.
Accents and character widths are not normalised.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    concat,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
)

HAN = r"\p{IsHan}"
NON_HAN_WORD = r"[\p{L}\p{N}&&[^\p{IsHan}]]+"
SEPARATOR = r"[^\p{L}\p{N}\p{IsHan}]+"
_TOKEN = f"{HAN}|{NON_HAN_WORD}"


def tokens(text: Column) -> Column:
    """Tokenise the text, preserving order and duplicates. Returns null for null input."""
    return transform(
        regexp_extract_all(text, lit(_TOKEN), 0), lambda token: lower(token)
    )


def tokenize_query(spark: SparkSession, query: str) -> list[str]:
    """Return the distinct tokens of a search query, using the same tokeniser as the searched text."""
    return (
        spark.sql("VALUES (0)")
        .select(array_distinct(tokens(lit(query or ""))))
        .first()[0]
    )


def may_contain_term(text: Column, term: str) -> Column:
    """Build a cheap prefilter with no false negatives, so most rows skip tokenisation."""
    if term == term.upper():
        return text.contains(term)
    if term.isascii():
        return lower(text).contains(term)
    return text.isNotNull()


def holds_all(text: Column, terms: Sequence[str]) -> Column:
    """Check whether the text contains every term, in any order. An empty term list matches nothing."""
    if not terms:
        return lit(False)
    prefilter = reduce(and_, (may_contain_term(text, term) for term in terms))
    return prefilter & (size(array_except(lit(list(terms)), tokens(text))) == 0)


def holds_any(text: Column, terms: Sequence[str]) -> Column:
    """Check whether the text contains at least one of the terms."""
    if not terms:
        return lit(False)
    prefilter = reduce(or_, (may_contain_term(text, term) for term in terms))
    return prefilter & arrays_overlap(lit(list(terms)), tokens(text))


def wrap_in_highlight_tags(text: Column) -> Column:
    """Wrap the text in ``<em></em>`` tags."""
    return concat(lit("<em>"), text, lit("</em>"))


def highlight(text: Column, terms: Sequence[str]) -> Column:
    """Return the full text, in its original case, with each matching token wrapped in ``<em></em>``.

    Multi-character Han terms are highlighted as a unit, longest match first.
    """
    han_patterns = (
        rf"(?={HAN})\Q{term}\E"
        for term in sorted(terms, key=len, reverse=True)
        if len(term) > 1
    )
    segments = regexp_extract_all(
        text, lit("|".join([*han_patterns, _TOKEN, SEPARATOR])), 0
    )
    highlighted = transform(
        segments,
        lambda segment: when(
            lower(segment).isin(list(terms)), wrap_in_highlight_tags(segment)
        ).otherwise(segment),
    )
    return array_join(highlighted, "")
