"""Test that operators that write files or assign row numbers are idempotent when every task is retried once."""

import pytest
from pyspark import TaskContext

from tests.support import frame, rows
from tillstream.llm.exact_dedup import find_exact_duplicates
from tillstream.llm.secret_ledger import SecretLedger
from tillstream.llm.secret_rules import BASE_RULES
from tillstream.llm.warc import read_extents, write_archives

RECORDS = [(doc_id, str(doc_id % 3) * 32) for doc_id in range(12)]


@pytest.fixture
def unreliable(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("on purpose")

    docs = frame(spark, "doc_id long, text string", RECORDS).coalesce(2)
    return docs.mapInArrow(fail_first_attempt, docs.schema)


def test_deduplication_keeps_one_row_per_group_after_retry(unreliable):
    assert rows(
        find_exact_duplicates(unreliable).where("kept"), "doc_id", "group_size"
    ) == [(0, 4), (1, 4), (2, 4)]


def test_ledger_contains_each_blob_once_after_retry(spark, unreliable, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    assert rows(ledger.scan(unreliable, rules=BASE_RULES[2:])) == [
        (doc_id, [("hex", 0, 32)]) for doc_id in range(12)
    ]
    assert ledger.entries().count() == 3


def test_archives_contain_each_page_once_after_retry(spark, unreliable, tmp_path):
    pages_df = unreliable.selectExpr(
        "doc_id AS page_id", "string(doc_id) AS url", "text AS html"
    )
    index_df = write_archives(pages_df, str(tmp_path), "2024-06-19T00:00:00Z")
    location_columns = "url", "archive", "offset", "length"
    assert (
        rows(read_extents(spark, str(tmp_path)), *location_columns)
        == rows(index_df, *location_columns)
        and index_df.count() == 12
    )
