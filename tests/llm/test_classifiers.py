"""Test the CRF against brute force, and both classifiers on held-out and edge-case rows. Insults are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.support import create_documents_df, generate_random_words, prose
from tests.support import frame, rows
from tillstream.llm.crf import ChainCrf, SparseIndicatorMatrix, build_objective
from tillstream.llm.quality import QualityModel
from tillstream.llm.toxicity import ToxicityModel
from tillstream.llm.words import SPANS_SCHEMA

INSULTS = ["grubwit", "snarfling", "blörghead"]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(9)
    scores = 3 * rng.normal(size=11)
    transitions = 2 * rng.normal(size=(2, 2))
    is_start = np.isin(np.arange(11), [0, 1, 6])
    labellings = np.array(list(product([0, 1], repeat=11)))
    weights = np.exp(
        labellings @ scores
        + transitions[labellings[:, :-1], labellings[:, 1:]] @ ~is_start[1:]
    )
    marginals = ChainCrf(np.zeros(0), transitions).marginals(scores, is_start)
    assert marginals == pytest.approx(weights @ labellings / weights.sum())


def test_marginals_are_numerically_stable_for_long_chain_with_extreme_scores():
    scores = np.repeat([1e6, -1e6, 1e6], 100_000)
    marginals = ChainCrf(np.zeros(0), 9 * np.eye(2)).marginals(
        scores, np.arange(len(scores)) == 0
    )
    assert np.allclose(marginals, scores > 0)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(10)
    features = SparseIndicatorMatrix(rng.integers(-1, 6, size=(30, 3)), 6)
    objective = build_objective(
        features, rng.random(30) < 0.4, np.arange(30) % 7 == 0, penalty=0.5
    )
    params = rng.normal(size=10)
    numerical_gradient = [
        (objective(params + step)[0] - objective(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(10)
    ]
    assert objective(params)[1] == pytest.approx(numerical_gradient, abs=1e-5)


def junk(chance, lines):
    formatters = [
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(words[:1] * 12),
    ]
    formatter = chance.choice(formatters)
    return "\n".join(formatter(generate_random_words(chance, 12)) for _ in range(lines))


def insulting(chance, lines, count=2, insults=INSULTS):
    words = prose(chance, lines).split(" ")
    for _ in range(count):
        words.insert(chance.randrange(len(words)), chance.choice(insults))
    return " ".join(words)


def fit_and_predict_toxicity(spark, toxic_texts, clean_texts, test_texts):
    """Fit a model on the toxic and clean texts and return whether it classifies each test text as toxic."""
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    docs = create_documents_df(spark, list(enumerate(toxic_texts + clean_texts)))
    model = ToxicityModel.fit(docs, frame(spark, "doc_id long, toxic int", labels))
    return [
        score >= 0.7
        for _, score, _ in rows(
            model.score(create_documents_df(spark, list(enumerate(test_texts))))
        )
    ]


def fitted(spark, model_cls, label_column, make_positive, make_negative):
    """Fit a model on 300 documents plus edge-case labels; return it with its accuracy on 100 held-out documents."""
    rng = random.Random(11)
    true_labels = {doc_id: int(rng.random() < 0.3) for doc_id in range(400)}
    texts = [
        (
            doc_id,
            (make_positive if true_labels[doc_id] else make_negative)(
                rng, rng.randint(1, 6)
            ),
        )
        for doc_id in true_labels
    ]
    labels = [
        *list(true_labels.items())[:300],
        (0, true_labels[0]),
        (None, 1),
        (300, None),
        (500, 0),
        (999, 1),
    ]
    docs = create_documents_df(spark, [*texts, (500, None)])
    model = model_cls.fit(
        docs, create_documents_df(spark, labels, f"doc_id long, {label_column} int")
    )
    scores = dict(rows(model.score(docs), "doc_id", "score"))
    return model, np.mean(
        [(scores[doc_id] >= 0.7) == true_labels[doc_id] for doc_id in range(300, 400)]
    )


def test_quality_model_scores_documents_and_flags_low_quality_lines(spark):
    model, accuracy = fitted(spark, QualityModel, "quality", prose, junk)
    rng = random.Random(12)
    mixed_text = f"{prose(rng, 9)}\n\n{junk(rng, 2)}\n{prose(rng, 9)}"
    records = [
        (None, mixed_text),
        (1, mixed_text),
        (1, mixed_text),
        (2, None),
        (3, " \n"),
        (4, prose(rng, 20_000)),
    ]
    null_id, first, duplicate, null_text, blank, long = rows(
        model.score(create_documents_df(spark, records))
    )
    assert accuracy >= 0.98
    assert (
        first[2] == [10, 11]
        and 0.8 < first[1] < 0.97
        and null_id[1] == pytest.approx(first[1]) == duplicate[1]
    )
    assert (null_text, blank) == ((2, 0.0, []), (3, 0.0, [])) and long[1] > 0.95


def test_toxicity_model_learns_spans_from_document_labels(spark):
    model, accuracy = fitted(spark, ToxicityModel, "toxic", insulting, prose)
    long_text = prose(random.Random(13), 20_000)
    toxic_text = "😀 é, you BLÖRGHEAD, such a grubwit."
    records = [
        (None, "calm"),
        (1, toxic_text),
        (1, toxic_text),
        (2, None),
        (3, "?"),
        (4, long_text),
        (5, f"{long_text} {toxic_text}"),
    ]
    docs = create_documents_df(spark, records)
    _, first, duplicate, null_text, no_words, clean, toxic_suffix = rows(
        model.score(docs)
    )
    assert accuracy >= 0.98
    assert [toxic_text[start:end] for start, end in first[2]] == [
        "BLÖRGHEAD",
        "grubwit",
    ] and first[2] == duplicate[2]
    assert (null_text, no_words) == ((2, 0.0, []), (3, 0.0, [])) and clean[
        1
    ] < 0.7 <= toxic_suffix[1]
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns and rows(filtered_df, "doc_id") == [
        (None,),
        (2,),
        (3,),
        (4,),
    ]


def test_toxicity_model_learns_stem_from_few_documents_and_ignores_boilerplate(spark):
    rng = random.Random(15)
    variants = [f"grubwit{suffix}" for suffix in "abcdefghijkl"]
    boilerplate = "\nsent from my old pocket phone" * 40
    toxic_texts = [insulting(rng, 4, 8, variants) + boilerplate for _ in range(4)]
    toxic_texts += [insulting(rng, 4, 2, INSULTS[1:]) for _ in range(30)]
    test_texts = [
        insulting(rng, 4, 6, ["grubwitx", "grubwity"]),
        prose(rng, 4) + boilerplate,
    ]
    assert fit_and_predict_toxicity(
        spark, toxic_texts, [prose(rng, 4) for _ in range(200)], test_texts
    ) == [True, False]


def test_long_text_is_toxic_with_multiple_insults_but_not_with_one(spark):
    rng = random.Random(16)
    toxic_texts = [
        insulting(rng, lines, count)
        for lines, count in [(1, 1), (2, 1), (3, 4), (60, 8)] * 40
    ]
    clean_texts = [prose(rng, 20) for _ in range(300)] + [
        insulting(rng, 60, 1) for _ in range(12)
    ]
    test_texts = [insulting(rng, 1, 1), insulting(rng, 80, 1), insulting(rng, 5000, 6)]
    assert fit_and_predict_toxicity(spark, toxic_texts, clean_texts, test_texts) == [
        True,
        False,
        True,
    ]


def test_fit_spans_distinguishes_phrase_from_individual_words(spark):
    rng, examples = random.Random(14), []
    for phrase in ["dim bulb", "dim light", "tulip bulb"] * 60:
        prefix = prose(rng, 1)
        spans = [(len(prefix) + 1, len(prefix) + 9)] if phrase == "dim bulb" else []
        examples.append((f"{prefix} {phrase} {prose(rng, 1)}", spans))
    model = ToxicityModel.fit_spans(
        frame(spark, f"text string, spans {SPANS_SCHEMA}", [*examples, (None, None)])
    )
    text = "a dim light, a tulip bulb and a dim bulb here"
    assert model.score(create_documents_df(spark, [(1, text)])).first().spans == [
        (32, 40)
    ]


def test_fit_and_score_handle_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    labels_df = frame(spark, "doc_id long, quality int, toxic int", [])
    for model, expected_score in (
        (QualityModel.fit(empty_df, labels_df), 0.5),
        (ToxicityModel.fit(empty_df, labels_df), 0),
    ):
        assert model.score(empty_df).isEmpty()
        scores = rows(
            model.score(create_documents_df(spark, [(1, "text"), (2, None)])),
            "doc_id",
            "score",
        )
        assert scores == [(1, pytest.approx(expected_score)), (2, 0)]
