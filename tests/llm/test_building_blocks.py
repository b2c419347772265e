"""Test tokenization, spans, Bloom filters and connected components against reference implementations."""

import random
import re
import subprocess
import sys
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import create_documents_df, split
from tests.support import frame, rows
from tillstream.llm import bloom, components, queries, warc
from tillstream.llm.bloom import BloomFilter, exclude_doc_ids
from tillstream.llm.cutting import remove_spans
from tillstream.llm.expressions import merge_spans, prefix_sums
from tillstream.llm.words import (
    SPANS_SCHEMA,
    RollingHash,
    Words,
    alphanumeric,
    iter_chunks,
)

TEXTS = st.lists(
    st.none() | st.text(st.sampled_from("ab \n\t\x00\x1c.@[`{Zé 😀"), max_size=60),
    min_size=1,
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    column = pa.array(["skipped", *texts], pa.string()).slice(1)
    words = Words.of(column)
    alnum_words = Words.of(column, alphanumeric)
    assert words.slices(words.starts, words.ends).to_pylist() == [
        word for text in texts for word in split(text)
    ]
    assert alnum_words.counts.tolist() == [
        len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.text(st.sampled_from("ab\x00"), min_size=1, max_size=30), min_size=3)
)
def test_token_and_ngram_hashes_are_consistent_and_collision_free(tokens):
    tokens = tokens * 2
    hashes = Words.of(pa.array([" ".join(tokens)])).hashes()
    starts = np.arange(len(tokens) - 2)
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))
    ngrams = [tuple(tokens[i : i + 3]) for i in starts]
    ngram_hashes = RollingHash(hashes).hashes(starts, starts + 3)
    assert (
        len(set(zip(ngrams, ngram_hashes)))
        == len(set(ngrams))
        == len(set(ngram_hashes))
    )


def test_iter_chunks_preserves_rows_and_limits_size_after_first_row():
    texts = ["x" * size for size in (3, 4, 100, 0, 5, 6, 2)] + [None]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], size=10)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) <= 10 for chunk in chunks)


def test_prefix_sums_and_merge_spans(spark):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 8, 9, 33)]
    sums_df = frame(spark, "n array<int>", [(values,) for values in arrays]).select(
        prefix_sums(col("n"))
    )
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]

    spans_df = frame(
        spark, f"s {SPANS_SCHEMA}", [([(8, 9), (0, 6), (1, 2), (6, 7), (1, 2)],), ([],)]
    )
    assert [row[0] for row in spans_df.select(merge_spans(col("s"))).collect()] == [
        [(0, 7), (8, 9)],
        [],
    ]


def test_bloom_filter_matches_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(20_000).union(spark.range(1_000))
    duplicate_filter = BloomFilter.of_repeats(keys_df, "id")
    assert duplicate_filter.misses(keys_df, "id").agg(F.min("id")).first()[0] >= 1_000
    assert 2_000 <= duplicate_filter.hits(keys_df, "id").count() < 2_200


def test_saturated_bloom_filter_does_not_lose_rows(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    docs = create_documents_df(
        spark, [(doc_id, "text") for doc_id in (None, *range(300))]
    )
    filtered_df = exclude_doc_ids(docs, spark.range(100, 300).toDF("doc_id"))
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id") == [(doc_id,) for doc_id in (None, *range(100))]


def test_connected_components_contracts_graph_until_it_fits_one_task(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "REMAINDER_EDGES", 20)
    chain = random.Random(1).sample(range(10, 210), 200)
    edges_df = frame(
        spark,
        "source long, target long",
        [*zip(chain, chain[1:]), (3, 2), (2, 3), (7, 7)],
    )
    assert dict(rows(components.find_connected_components(edges_df))) == {
        **dict.fromkeys(chain, 10),
        2: 2,
        3: 2,
        7: 7,
    }


def test_remove_spans_preserves_remaining_bytes(spark):
    docs = create_documents_df(
        spark,
        [(1, " a  é\nc d\te "), (2, "a b"), (3, None), (4, "whole\n"), (None, "x")],
    )
    removals_df = frame(
        spark,
        f"doc_id long, spans {SPANS_SCHEMA}",
        [(1, [(1, 2), (4, 9)]), (2, [(0, 2)]), (3, [(0, 1)])],
    )
    assert rows(
        remove_spans(docs, removals_df),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "spans",
    ) == [
        (None, "x", 1, 0, "extra"),
        (1, " a  c d\t", 5, 2, "extra"),
        (2, "", 2, 2, "extra"),
        (3, None, 0, 0, "extra"),
        (4, "whole\n", 1, 0, "extra"),
    ]


def test_task_code_unpickles_without_package_installed():
    operators = [
        value
        for module in (queries, warc)
        for value in vars(module).values()
        if callable(value)
    ]
    unpickle_script = "import pickle, sys; sys.modules['tillstream'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(operators),
        check=True,
    )
