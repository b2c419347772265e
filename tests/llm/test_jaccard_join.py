"""Test the Jaccard join and its R-tree against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    ascii_lower,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    split,
)
from tests.support import rows
from tillstream.llm.jaccard_join import JaccardJoin
from tillstream.llm.rtree import CountTree


def shingles(text, width=5):
    words = split(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold=Fraction(4, 5)):
    pairs = combinations(sorted(sets), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def generate_corpus():
    rng = random.Random(2)
    texts, base_words, shared_prefix = (
        [],
        generate_random_words(rng, 100),
        generate_random_words(rng, 90),
    )
    texts += [
        apply_random_edits(rng, base_words, rng.randint(0, 4)) for _ in range(120)
    ]
    texts += [
        shared_prefix + generate_random_words(rng, rng.randint(8, 30))
        for _ in range(60)
    ]
    for _ in range(25):
        texts.append(base_words := apply_random_edits(rng, base_words, 2))
    # Boundary cases: sharing 8 of 10 shingles is exactly at the threshold, and 7 of 9 is just below it.
    at_threshold = generate_random_words(rng, 14)
    below_threshold = generate_random_words(rng, 13)
    long_doc = generate_random_words(rng, 80_000)
    texts += [
        at_threshold,
        at_threshold[:12],
        below_threshold,
        below_threshold[:11],
        long_doc,
        apply_random_edits(rng, long_doc, 500),
    ]
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words more",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("count", [1, 8, 9, 150])
def test_count_tree_candidates_match_brute_force(count):
    rng = np.random.default_rng(count)
    centres = rng.poisson(3, (4, 16))[rng.integers(4, size=count)]
    points = (centres + rng.poisson(0.4, (count, 16))).astype("u1")
    labels = rng.integers(6, size=count)
    left, right, _ = CountTree(points, labels).candidates(Fraction(4, 5))
    assert sorted(map(sorted, zip(left, right))) == [
        [a, b]
        for a, b in combinations(range(count), 2)
        if labels[a] != labels[b]
        and 5 * points[[a, b]].min(axis=0).sum() >= 4 * points[[a, b]].max(axis=0).sum()
    ]


@pytest.mark.parametrize("join", [JaccardJoin(), JaccardJoin(dimensions=16, tile=8)])
def test_groups_match_brute_force(spark, join):
    texts = generate_corpus()
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in brute_force_similar_pairs(shingle_sets):
        groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    ]

    result_df = join.groups(
        create_documents_df(spark, [(None, texts[0]), (0, texts[0]), *texts.items()])
    )
    assert rows(result_df) == [
        (None, len(shingle_sets[0]), None),
        expected[0],
        *expected,
    ]


def test_links_include_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_corpus()
    shingle_sets = {
        doc_id: frozenset(shingles(text, 3)) for doc_id, text in texts.items()
    }
    first_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(shingle_sets.items())
        if shingle_set
    }
    edges_df, members_df = JaccardJoin(threshold=0.75, width=3, tile=16).links(
        create_documents_df(spark, texts.items())
    )
    assert rows(edges_df, "source", "target") == brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in first_ids.items()},
        Fraction(3, 4),
    )
    expected_members = [
        (doc_id, first_ids.get(shingle_set, doc_id))
        for doc_id, shingle_set in shingle_sets.items()
    ]
    assert rows(members_df, "doc_id", "representative") == expected_members


def test_verified_pair_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = random.Random(3)
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(self, docs, candidates, store):
        candidate_counts.append((candidates := store(candidates)).count())
        return original_verify(self, docs, candidates, store)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    base_words = generate_random_words(rng, 120)
    docs = create_documents_df(
        spark,
        [
            (doc_id, " ".join(apply_random_edits(rng, base_words, 1)))
            for doc_id in range(1_500)
        ],
    )
    deduped_df = JaccardJoin(tile=32).keep_one(docs)
    assert deduped_df.columns == docs.columns and rows(deduped_df, "doc_id") == [(0,)]
    assert sum(candidate_counts) <= 4 * 1_500


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert JaccardJoin().groups(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        JaccardJoin(threshold=0)
