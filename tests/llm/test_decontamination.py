"""Test the FM-index and decontamination against brute-force search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import ascii_lower, create_documents_df, generate_random_words
from tests.support import rows
from tillstream.llm import decontamination
from tillstream.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tillstream.llm.fm_index import FmIndex, build_suffix_array

BENCHMARK_SCHEMA = "item_id long, text string"


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 70_000]), max_size=120),
    st.lists(st.integers(0, 2), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    terminated_text = [*text, 0]
    assert build_suffix_array(np.array(terminated_text)).tolist() == sorted(
        range(len(terminated_text)), key=lambda i: terminated_text[i:]
    )
    index = FmIndex(np.array(text))
    query = np.array([symbol if symbol in text else 0 for symbol in pattern])
    positions = index.locate(
        *index.search(query, np.array([0]), np.array([len(pattern)]))
    )
    assert sorted(positions) == [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]


def brute_force_contamination(text, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = {}
    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        for start in range(max(len(item_tokens) - 9, 1)):
            ngram_index.setdefault(item_tokens[start : start + 10], set()).add(
                "" if item_id is None else str(item_id)
            )
    for length in set(map(len, ngram_index)):
        for start in range(len(doc_tokens) - length + 1):
            if item_ids := ngram_index.get(doc_tokens[start : start + length]):
                matched_positions.update(range(start, start + length))
                matched_item_ids |= item_ids
    return len(doc_tokens), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "block_characters, shard_bytes", [(1 << 20, 1 << 20), (600, 2_000)]
)
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, block_characters, shard_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", block_characters)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(4)
    passages = [
        generate_random_words(rng, size)
        for size in (25, 25, 12, 10, 9, 3, 30, 30, 30, 30, 30)
    ]
    items = [*enumerate(map(" ".join, passages))]
    items += [
        items[0],
        (100, items[2][1]),
        (None, "No id"),
        (20, None),
        (21, "?!"),
        (22, "ha " * 15),
        (23, "Élan x"),
    ]

    texts = [None, "", "ha " * 200_000, "no", "id", "NO-ID", "élan x", "Élan_X"]
    for _ in range(80):
        excerpts = [
            rng.choice(passages)[rng.randint(0, 3) : rng.randint(9, 30)]
            for _ in range(3)
        ]
        words = [
            *excerpts[0],
            *generate_random_words(rng, rng.randint(0, 3)),
            *excerpts[1],
            *excerpts[2],
        ]
        texts.append("".join(word + rng.choice([" ", ", ", "\n"]) for word in words))
    records = [(None, texts[-1]), *enumerate(texts)]
    result_df = find_contamination(
        create_documents_df(spark, [*records, records[-1]]),
        create_documents_df(spark, items, BENCHMARK_SCHEMA),
    )
    assert rows(result_df, "doc_id", "n_words", "n_hit", "items") == [
        (i, *brute_force_contamination(text, items)) for i, text in records
    ]


def test_removes_contaminated_documents_or_spans(spark):
    docs = create_documents_df(
        spark,
        [(1, "Intro: What is two plus two? Four."), (2, "Two plus three."), (3, None)],
    )
    benchmark_df = create_documents_df(
        spark, [(7, "what is two plus two")], BENCHMARK_SCHEMA
    )
    filtered_df = drop_contaminated(docs, benchmark_df)
    assert filtered_df.columns == docs.columns and rows(filtered_df, "doc_id") == [
        (2,),
        (3,),
    ]
    cleaned_df = remove_contaminated_spans(docs, benchmark_df)
    assert rows(cleaned_df, "doc_id", "text", "n_removed") == [
        (1, "Intro: Four.", 5),
        (2, "Two plus three.", 0),
        (3, None, 0),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        create_documents_df(spark, []),
        create_documents_df(spark, [(1, "a")], BENCHMARK_SCHEMA),
    ).isEmpty()
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a"), (2, None)]),
        create_documents_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert rows(result_df) == [(1, 1, 0, [], []), (2, 0, 0, [], [])]
