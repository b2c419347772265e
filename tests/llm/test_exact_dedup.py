"""Test exact deduplication on edge-case rows and check its physical plan."""

import hashlib

from tests.llm.support import create_documents_df
from tests.support import get_physical_plan, rows
from tillstream.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

LONG_TEXT = "word " * 300_000
RECORDS = [
    *[(1, "a b"), (2, "a \t\r\n\v\fb"), (3, "ab"), (4, "a b"), (5, "A b")],
    *[(6, None), (7, ""), (8, " ")],
    *[(10, "tie "), (9, " tie"), (None, "t ie")],
    *[
        (11, "again"),
        (11, "again"),
        (12, LONG_TEXT),
        (13, LONG_TEXT + "x"),
        (14, LONG_TEXT),
    ],
]


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    duplicates_df = find_exact_duplicates(create_documents_df(spark, RECORDS))
    assert rows(duplicates_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 9, 3, False),
        *[
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
        *[
            (6, 8, 3, False),
            (7, 8, 3, False),
            (8, 8, 3, True),
            (9, 9, 3, True),
            (10, 9, 3, False),
        ],
        *[
            (11, 11, 2, False),
            (11, 11, 2, True),
            (12, 12, 2, True),
            (13, 13, 1, True),
            (14, 12, 2, False),
        ],
    ]
    assert (
        duplicates_df.where("doc_id = 1").first().digest
        == hashlib.sha256(b"ab").digest()
    )


def test_deduplication_preserves_columns_and_avoids_python_udfs(spark):
    docs = create_documents_df(spark, RECORDS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "digest") == [
        (doc_id, "extra") for doc_id in (2, 4, 5, 8, 9, 11, 12, 13)
    ]
    assert "Python" not in get_physical_plan(
        deduped_df
    ) and "Arrow" not in get_physical_plan(deduped_df)


def test_unique_rows_are_not_shuffled(spark):
    unique_branch = get_physical_plan(
        drop_exact_duplicates(create_documents_df(spark, RECORDS[:5]))
    ).partition("BroadcastExchange")[0]
    assert "LeftAnti" in unique_branch and "Exchange" not in unique_branch


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
