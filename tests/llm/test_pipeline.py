"""Test the pipeline end to end on a small corpus with a case for each stage. Insults are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    prose,
)
from tests.support import frame, rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(16)
    data_dir = tmp_path_factory.mktemp("corpus")
    base_words = generate_random_words(rng, 200)
    benchmark_text = " ".join(generate_random_words(rng, 20))
    texts = {doc_id: prose(rng, 3) for doc_id in range(150)}
    texts |= {
        doc_id: f"{prose(rng, 1)} grubwit {prose(rng, 1)} snarfling"
        for doc_id in range(150, 190)
    }
    texts |= {
        200: texts[0].replace(" ", ""),
        201: texts[1],
        202: None,
        203: "",
        204: prose(rng, 5_000),
    }
    texts |= {
        210: " ".join(base_words),
        211: " ".join(apply_random_edits(rng, base_words, 2)),
        220: f"{prose(rng, 4)} {benchmark_text}",
    }
    records = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": create_documents_df(
            spark,
            [*records, records[5], (None, "No id here.", None, "a", 11)],
            DOCUMENT_SCHEMA,
        ),
        "labels": frame(
            spark,
            "doc_id long, toxic int",
            [(doc_id, int(doc_id >= 150)) for doc_id in range(180)],
        ),
        "benchmark": frame(spark, "item_id long, text string", [(1, benchmark_text)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, corpus, monkeypatch):
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append((docs.dtypes, rows(docs, "doc_id")))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, corpus)
    schemas, ids = zip(*stage_inputs)
    assert all(schema == schemas[0] for schema in schemas)
    dropped_ids = [
        sorted(doc_id for (doc_id,) in set(before) - set(after))
        for before, after in zip(ids, ids[1:])
    ]
    assert dropped_ids == [list(range(150, 190)), [200, 201, 203], [211], [220]]
    assert len(ids[-1]) == len(set(ids[-1])) and {(204,)} <= set(
        rows(result_df, "doc_id")
    ) <= set(ids[-1])


def test_every_stage_handles_empty_input(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, create_documents_df(spark, [], DOCUMENT_SCHEMA), corpus
        ).isEmpty()
