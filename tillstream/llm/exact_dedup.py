"""Exact deduplication by two-pass Bloom filtering.

The first pass builds a Bloom filter of potentially duplicated hashes. The second tests every row
against it: misses are unique and pass straight through, while hits are shuffled and compared by
their full SHA-256. A false positive therefore adds work but never drops a row.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty.
The longest original text is kept, with ties broken by the smallest ``doc_id``, nulls last.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from tillstream.llm.bloom import BloomFilter
from tillstream.llm.expressions import text_or_empty
from tillstream.operators.joins import lookup
from tillstream.session import materialize

WHITESPACE = " \t\n\v\f\r"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the group's retained id), ``group_size``, ``kept`` and ``digest`` per row.

    Texts of any length are read once and never shuffled. Identical rows are counted separately,
    and exactly one row per group is marked ``kept``. Empty input produces no rows.
    """
    row_key = struct(
        _dedup_sort_key().alias("preference"),
        monotonically_increasing_id().alias("row"),
    )
    hashed_df = materialize(
        docs.select(
            "doc_id", _normalized_text_digest().alias("digest"), row_key.alias("own")
        )
    )
    duplicate_filter = BloomFilter.of_repeats(hashed_df, "digest")

    candidates_df = duplicate_filter.hits(hashed_df, "digest")
    groups_df = candidates_df.groupBy("digest").agg(
        F.min("own").alias("best"), count("*").alias("group_size")
    )
    unique_df = duplicate_filter.misses(hashed_df, "digest").withColumns(
        {"best": col("own"), "group_size": lit(1)}
    )
    annotated_df = lookup(candidates_df, groups_df, "digest").unionByName(unique_df)
    is_kept = col("own.row") == col("best.row")
    return annotated_df.select(
        "doc_id",
        col("best.preference.doc_id").alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns.

    Partial aggregation reduces each group to one row per task before the shuffle, so groups can be any size.
    """
    packed_df = docs.select(
        _normalized_text_digest().alias("digest"),
        _dedup_sort_key().alias("preference"),
        struct("*").alias("row"),
    )
    duplicate_filter = BloomFilter.of_repeats(packed_df, "digest")
    deduplicated_df = (
        duplicate_filter.hits(packed_df, "digest")
        .groupBy("digest")
        .agg(min_by("row", "preference").alias("row"))
    )
    return (
        duplicate_filter.misses(packed_df, "digest")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def _normalized_text_digest() -> Column:
    # Literal replacements operate on bytes and are several times faster than a single regex.
    normalized = reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, text_or_empty()
    )
    return unhex(sha2(normalized, 256))


def _dedup_sort_key() -> Column:
    longest_first = -length(text_or_empty())
    return struct(
        longest_first.alias("length"), col("doc_id").isNull().alias("unnamed"), "doc_id"
    )
