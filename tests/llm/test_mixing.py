"""Test the splitting tree's sampling distribution and exact counts, and verify mixes at the word level."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import create_documents_df, split
from tests.support import frame, rows
from tillstream.llm import mixing
from tillstream.llm.mixing import Mixer, assign_cyclic_weights
from tillstream.llm.splitting_tree import Node, sample_hypergeometric, permuted

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize("scale", [1, 10**9])
def test_hypergeometric_samples_have_exact_totals_and_expected_moments(scale):
    category_sizes = np.array([10, 30, 0, 60]) * scale
    rng = np.random.default_rng(7)
    draws = np.array(
        [
            sample_hypergeometric(category_sizes, 40 * scale, rng)
            for _ in range(3_000 if scale == 1 else 100)
        ]
    )
    variance = 40 * scale * 0.3 * 0.7 * (60 * scale) / (100 * scale - 1)
    assert (
        (draws.sum(axis=1) == 40 * scale).all()
        and (draws >= 0).all()
        and (draws <= category_sizes).all()
    )
    assert draws[:, 1].mean() == pytest.approx(
        12 * scale, abs=4 * (variance / len(draws)) ** 0.5
    )
    assert draws[:, 1].var() == pytest.approx(variance, rel=4 * (2 / len(draws)) ** 0.5)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1_000])
def test_blocks_are_permuted(size):
    order = permuted(
        np.arange(size), np.full(size, size), np.full(size, 3, np.uint64)
    ).tolist()
    assert sorted(order) == list(range(size)) and (size < 10 or order != sorted(order))


def test_shards_are_balanced_and_disjoint():
    shards = list(
        Node(
            0, 13, np.array([[1, 0, 0, 0, 500], [2, 0, 0, 0, 7], [3, 0, 0, 0, 140]])
        ).descendants(9, seed=0)
    )
    draws = [
        [(row[0], row[3] + i) for row in shard.quotas for i in range(row[4])]
        for shard in shards
    ]
    assert {len(shard_draws) for shard_draws in draws} == {49, 50} and len(draws) == 13
    assert sorted(sum(draws, [])) == [
        (key, i) for key, count in ((1, 500), (2, 7), (3, 140)) for i in range(count)
    ]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(8)
    sizes_by_source = {
        "big": [*[40] * 100, 6_000],
        "small": [25] * 20,
        None: [50] * 30,
        "unweighted": [100] * 2,
    }
    doc_specs = enumerate(
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    )
    generated_records = [
        (
            doc_id,
            "".join(f"{doc_id}.{i}" + rng.choice(" \n") for i in range(size)),
            source,
        )
        for doc_id, (source, size) in doc_specs
    ]
    return [
        *generated_records,
        (900, None, "big"),
        (901, " ", "wordless"),
        (None, "", "small"),
    ]


def build_mix_plan(spark, records):
    weights_df = frame(
        spark,
        WEIGHTS_SCHEMA,
        [("big", 6.0), ("small", 3.0), (None, 1.0), ("wordless", 5.0), ("absent", 1.0)],
    )
    return Mixer(share=1.5, block_words=64, shard_blocks=20).plan(
        create_documents_df(spark, records, DOCUMENT_SCHEMA), weights_df
    )


@pytest.fixture(scope="module")
def mix(spark, records):
    return build_mix_plan(spark, records)


def test_source_word_counts_match_capped_targets(mix, records):
    # "small" would get 3/10 of the 18,300-word budget but is capped at 1,000; "big" and null split the rest 6:1.
    targets = {
        "big": 17_300 * 6 / 7,
        "small": 1_000,
        None: 17_300 / 7,
        "unweighted": 0,
        "wordless": 0,
    }
    docs_by_id = {doc_id: fields for doc_id, *fields in records}
    word_counts = Counter()
    report = mix.report().collect()
    for row in report:
        text, source = docs_by_id[row.doc_id]
        assert row["size"] == len(split(text)) and row.taken <= 2 * row["size"]
        assert row.target == pytest.approx(targets[source])
        word_counts[source] += row.taken
    assert len(report) == len(records) and word_counts == {
        source: round(target) for source, target in targets.items()
    }


def test_shards_contain_planned_words_once_per_epoch(mix, records):
    chunks = mix.shards().collect()
    texts = {doc_id: text for doc_id, text, _ in records}
    word_counts, positions_by_shard = Counter(), {}
    for chunk in chunks:
        assert (
            split(chunk.text)
            == split(texts[chunk.doc_id])[chunk.first_word :][: chunk.n_words]
        )
        word_counts[chunk.doc_id] += chunk.n_words
        positions_by_shard.setdefault(chunk.shard, []).append(chunk.position)
    assert word_counts == {
        row.doc_id: row.taken for row in mix.report().collect() if row.taken
    }
    assert (
        max(
            Counter(
                (chunk.epoch, word) for chunk in chunks for word in split(chunk.text)
            ).values()
        )
        == 1
    )
    assert all(
        positions == sorted(positions) and len(set(positions)) in (19, 20)
        for positions in positions_by_shard.values()
    )
    long_doc_chunks = sorted(
        (chunk.first_word, chunk.text)
        for chunk in chunks
        if (chunk.doc_id, chunk.epoch) == (100, 0)
    )
    assert "".join(text for _, text in long_doc_chunks) == texts[100]


def test_mix_is_invariant_to_row_order_duplicates_and_levels_per_stage(
    spark, mix, records, monkeypatch
):
    monkeypatch.setattr(mixing, "LEVELS_PER_STAGE", 2)
    assert rows(
        build_mix_plan(spark, [*reversed(records), *records[:5]]).shards()
    ) == rows(mix.shards())


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    docs = create_documents_df(
        spark,
        [(1, "", source) for source in ("b", None, "B", "😀", "￮", "b")],
        DOCUMENT_SCHEMA,
    )
    assert dict(rows(assign_cyclic_weights(docs, [3, 1, 2]))) == {
        "B": 3,
        "b": 1,
        "￮": 2,
        "😀": 3,
        None: 1,
    }


def test_handles_empty_input(spark):
    mix = build_mix_plan(spark, [])
    assert mix.report().isEmpty() and mix.shards().isEmpty()
