"""Test recompression anchors and compare substring deduplication with a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    split,
)
from tests.support import rows
from tillstream.llm.recompression import Stretches
from tillstream.llm.substring_dedup import remove_duplicate_spans
from tillstream.llm.words import Words

RUNS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d e", "a b c"]),
        st.sampled_from([1, 1, 1, 2, 3, 40]),
    )
)


@settings(deadline=None, max_examples=300)
@given(RUNS, RUNS, RUNS, st.sampled_from([1, 5, 16, 50]))
def test_identical_windows_share_anchor_regardless_of_context(
    prefix, shared, suffix, window
):
    texts = [
        " ".join(phrase for phrase, repeats in runs for _ in range(repeats))
        for runs in (shared, prefix + shared + suffix)
    ]
    stretches = Stretches.of(Words.of(pa.array(texts)), window)
    tokenized_docs = list(map(split, texts))
    windows = [
        tuple(words[start : start + window])
        for words in tokenized_docs
        for start in range(len(words) - window + 1)
    ]
    assert len(
        set(zip(windows, np.repeat(stretches.anchors, stretches.windows), strict=True))
    ) == len(set(windows))


def test_anchor_count_is_much_smaller_than_window_count():
    words = Words.of(
        pa.array([" ".join(generate_random_words(random.Random(5), 50_000))])
    )
    assert len(Stretches.of(words, 50).anchors) < 5_000


def brute_force_dedup(texts, window):
    seen_ngrams = set()
    for words in map(split, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        seen_ngrams.update(ngrams)
        yield len(words), len(removed_indices), [
            word for index, word in enumerate(words) if index not in removed_indices
        ]


@pytest.mark.parametrize("window", [50, 7])
def test_removed_words_match_brute_force(spark, window):
    rng = random.Random(6)
    passages = [generate_random_words(rng, size) for size in (49, 50, 51, 120, 300)]
    long_doc = generate_random_words(rng, 60_000)
    texts = [apply_random_edits(rng, passages[4], rng.randint(0, 4)) for _ in range(30)]
    for _ in range(120):
        passage = rng.choice(passages)[rng.choice([0, 0, 20]) :]
        prefix, suffix = (
            generate_random_words(rng, rng.randint(0, 40)) for _ in range(2)
        )
        texts.append(prefix + passage + suffix)
    texts += [
        ["ha"] * 49,
        ["ha"] * 50,
        ["ha"] * 400,
        ["a", "b"] * 70,
        ["b", "a"] * 25,
        long_doc,
        apply_random_edits(rng, long_doc, 40),
    ]
    texts += [
        generate_random_words(rng, 60) * 3,
        *(rng.choices("xy", k=300) for _ in range(5)),
    ]
    texts = [None, "", *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts)]
    rng.shuffle(texts)

    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(brute_force_dedup(texts, window))
    ]
    records = [
        (None, " ".join(passages[4])),
        *enumerate(texts),
        (len(texts) - 1, texts[-1]),
    ]
    actual = rows(
        remove_duplicate_spans(create_documents_df(spark, records), window),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert [(*row, split(text)) for *row, text in actual] == [
        (None, 300, 0, passages[4]),
        *expected,
        expected[-1],
    ]


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_spans(create_documents_df(spark, [])).isEmpty()
    assert rows(
        remove_duplicate_spans(create_documents_df(spark, [(1, None)])),
        "text",
        "n_words",
    ) == [(None, 0)]
