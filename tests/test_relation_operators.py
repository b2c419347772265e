"""Tests for graph, co-occurrence, containment and word segmentation operators, checked against brute force."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tests.support import frame, rows
from tillstream.operators import cooccurrence
from tillstream.operators.containment import containment_join
from tillstream.operators.cooccurrence import get_top_cooccurring_items
from tillstream.operators.graphs import connected_components, page_rank
from tillstream.operators.segmentation import learn_dictionary, segment
from tillstream.plans.sales import search_by_words
from tillstream.session import materialize


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    components_df = connected_components(
        frame(spark, "source int, target int", [*chain, *star, *star, (5000, 5000)])
    )
    nodes_by_component = defaultdict(list)
    for node, component in rows(components_df, "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [5000],
    ]


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1, 3), (0, 2, 1), (1, 0, 1), (3, 2, 5)],
        [(node, (node + 1) % 5, 1) for node in range(5)],
        [],
    ],
)
def test_page_rank_matches_power_iteration(spark, edges):
    scores = [1 / 5] * 5
    for _ in range(6):
        contributions = [0.0] * 5
        for node, score in enumerate(scores):
            out_weights = {
                target: weight for source, target, weight in edges if source == node
            } or dict.fromkeys(range(5), 1)
            for target, weight in out_weights.items():
                contributions[target] += score * weight / sum(out_weights.values())
        scores = [0.15 / 5 + 0.85 * value for value in contributions]
    nodes_df = frame(spark, "node int", [(node,) for node in range(5)])
    ranked_df = page_rank(
        nodes_df,
        frame(spark, "source int, target int, weight long", edges),
        iterations=6,
    )
    assert [score for _, score in rows(ranked_df)] == pytest.approx(scores, rel=1e-12)


def assert_top_cooccurrences(spark, baskets, pairs_per_member):
    """Check each item's top three co-occurrences against brute force. Return the number of distinct ordered pairs."""
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    neighbors = defaultdict(list)
    for (item, neighbor), count in pair_counts.items():
        neighbors[item].append((-count, neighbor))
    expected = [
        (item, rank, neighbor, -count)
        for item in sorted(neighbors)
        for rank, (count, neighbor) in enumerate(sorted(neighbors[item])[:3], 1)
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = get_top_cooccurring_items(
        frame(spark, "basket long, item long", basket_items), 3, pairs_per_member
    )
    assert rows(result_df, "item", "place", "partner", "together") == expected
    return len(pair_counts)


@pytest.mark.parametrize("pairs_per_member", [0, 2, 100])
def test_top_cooccurring_items_match_brute_force(spark, pairs_per_member):
    rng = random.Random(pairs_per_member)
    sizes = [1, 2, 2, 3, 4, 6] * 6 + [7, 9, 15, 30, 60, 60]
    baskets = [rng.sample(range(90), size) for size in sizes] + [
        list(range(100, 108)),
        [200, 201],
    ]
    skewed_baskets = [
        {300 + int(rng.paretovariate(0.4)) % 400 for _ in range(size)}
        for size in [4, 9, 90] * 50
    ]
    assert_top_cooccurrences(spark, baskets + skewed_baskets, pairs_per_member)


def test_large_baskets_with_irregular_overlap_materialize_few_pairs(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        cooccurrence,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    rng = random.Random(3)
    num_pairs = assert_top_cooccurrences(
        spark, [rng.sample(range(1000), 400) for _ in range(16)], 16
    )
    assert max(df.count() for df in materialized_dfs) < num_pairs / 10


def test_full_catalog_baskets_are_not_exploded_into_pairs(spark):
    # Enumerating all pairs would produce five billion rows.
    basket_items_df = spark.range(100_000).select(
        (col("id") % 2).alias("basket"), floor(col("id") / 2).alias("item")
    )
    stats_df = get_top_cooccurring_items(basket_items_df, 2).agg(
        F.count("*"), F.max("partner"), F.min("together"), F.max("together")
    )
    assert tuple(stats_df.first()) == (100_000, 2, 2, 2)


def test_containment_join_matches_brute_force(spark):
    rng = random.Random(4)
    words = list("abcdefghij手机")
    queries = [(index, rng.sample(words, rng.randrange(7))) for index in range(80)] + [
        (80, ["a", "unheard"])
    ]
    texts = [(index, rng.sample(words, rng.randrange(12))) for index in range(60)] + [
        (60, None)
    ]
    matches_df = containment_join(
        frame(spark, "query_id int, terms array<string>", queries),
        frame(spark, "id int, tokens array<string>", texts),
    )
    expected = [
        (q, t)
        for q, terms in queries
        for t, tokens in texts
        if terms and set(terms) <= set(tokens or [])
    ]
    assert rows(matches_df, "query_id", "id") == expected


def test_segmentation_agrees_with_forward_maximum_matching(spark):
    rng = random.Random(5)
    chars = "手机壳表𠮷"
    words = {"".join(rng.choices(chars, k=rng.randrange(2, 5))) for _ in range(30)}
    titles = {
        "".join(rng.choices(chars + " ", k=rng.randrange(1, 40))) + "表"
        for _ in range(100)
    }

    def segment_title(title):
        coarse, fine = [], []
        for run in title.split():
            next_start = 0
            for start in range(len(run)):
                matches = sorted(
                    (word for word in words if run.startswith(word, start)),
                    key=len,
                    reverse=True,
                )
                if start == next_start:
                    matches = matches or [run[start]]
                    coarse.append(matches[0])
                    next_start += len(matches[0])
                fine += matches
        return title, coarse, fine

    dictionary_df = frame(
        spark, "word string", [(word,) for word in [*words, *words, None]]
    )
    input_df = frame(
        spark, "title string", [(title,) for title in [*titles, *titles, "", "…", None]]
    )
    assert rows(
        segment(input_df, "title", dictionary_df), "title", "coarse", "fine"
    ) == sorted(map(segment_title, titles))


def test_learned_dictionary_contains_only_whole_words(spark):
    titles = ["新款保温杯促销", "大号保温杯包邮", "保温杯 A", "新款 B", "A 新款", None]
    dictionary_df = learn_dictionary(
        frame(spark, "title string", [(title,) for title in titles]), "title"
    )
    assert rows(dictionary_df, "word") == [("保温杯",), ("新款",)]


def test_word_search_distinguishes_words_from_compounds_and_nonadjacent_characters(
    spark,
):
    titles = [
        (1, "岚舟 PRO手机"),
        (1, "岚舟 PRO手机"),
        (2, "岚舟pro手机壳"),
        (3, "岚舟 pro 手表 相机"),
        (4, "手机"),
        (5, None),
    ]
    lines_df = frame(spark, "id long, sku_name string", titles)
    dictionary_df = frame(
        spark,
        "word string",
        [(word,) for word in ("岚舟", "手机", "手机壳", "手表", "相机")],
    )
    assert rows(
        search_by_words(lines_df, "岚舟手机 Pro", dictionary_df),
        "segmentation",
        "detail_id",
        "words",
    ) == [
        ("coarse", 1, "岚舟 pro 手机"),
        ("fine", 1, "岚舟 pro 手机"),
        ("fine", 2, "岚舟 pro 手机壳 手机"),
    ]
    assert search_by_words(lines_df, "…", dictionary_df).isEmpty()
    with pytest.raises(ValueError):
        search_by_words(lines_df, "手机", dictionary_df, ["medium"])


def test_long_word_is_learned_and_matched_exactly(spark):
    word = "全自动滚筒洗烘一体机"
    lines_df = frame(
        spark,
        "id long, sku_name string",
        [(1, f"新{word}好"), (2, word[::-1]), (3, f"{word} X")],
    )
    assert rows(learn_dictionary(lines_df, "sku_name"), "word") == [(word,)]
    matches_df = search_by_words(
        lines_df,
        word,
        frame(spark, "word string", [(f" {word}\u3000",), ("",)]),
        ["coarse"],
    )
    assert rows(matches_df, "detail_id", "highlight") == [
        (1, f"新<em>{word}</em>好"),
        (3, f"<em>{word}</em> X"),
    ]
