"""Tests for maximum inner product search, checked against brute force."""

import numpy as np
import pytest

from tests.support import frame, rows
from tillstream.operators import inner_products
from tillstream.operators.inner_products import get_top_inner_products


def search(spark, queries, candidates, excluded, count):
    vector_dfs = (
        frame(spark, "id int, features array<float>", list(enumerate(vectors)))
        for vectors in (queries, candidates)
    )
    return rows(
        get_top_inner_products(
            *vector_dfs, frame(spark, "seeker int, offer int", excluded), count
        )
    )


@pytest.mark.parametrize("offers_per_block", [16, 8192])
def test_top_inner_products_match_brute_force(spark, monkeypatch, offers_per_block):
    monkeypatch.setattr(inner_products, "OFFERS_PER_BLOCK", offers_per_block)
    monkeypatch.setattr(inner_products, "SEEKERS_PER_TILE", 20)
    # Vectors of three odd integers give exact, nonzero scores with many ties. Some queries have only negative scores.
    rng = np.random.default_rng(0)
    queries = rng.integers(-4, 4, (60, 3)) * 2.0 + 1
    candidates = rng.integers(0, 6, (600, 3)) * 2.0 + 1
    excluded = {(0, candidate) for candidate in range(600)} | {
        (1, candidate) for candidate in range(2, 600)
    }
    excluded |= {
        (query, int(candidate))
        for query in range(2, 40)
        for candidate in rng.integers(0, 600, 200)
    }
    expected = []
    for query, scores in enumerate((queries @ candidates.T).tolist()):
        eligible = [
            (query, score, candidate)
            for candidate, score in enumerate(scores)
            if (query, candidate) not in excluded
        ]
        expected += sorted(eligible)[-5:]
    assert (
        search(spark, queries.tolist(), candidates.tolist(), sorted(excluded), 5)
        == expected
    )


def test_includes_zero_vectors(spark):
    actual = search(spark, [[0.0, 0.0], [-1.0, 0.0]], [[1.0, 1.0], [0.0, 0.0]], [], 2)
    assert actual == [(0, 0.0, 0), (0, 0.0, 1), (1, -1.0, 0), (1, 0.0, 1)]
