"""From raw documents to a shuffled training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark``
tables, and processes the full output of the previous stage. The first four only filter documents
and preserve every column, regardless of its name. Every stage handles texts of any length without
truncation and returns an empty DataFrame for empty input.

    spark-submit --properties-file conf/cluster.conf corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.corpus import read_corpus, read_documents
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.exact_dedup import drop_exact_duplicates
from tillstream.llm.jaccard_join import JaccardJoin
from tillstream.llm.queries import (
    DECISION_THRESHOLD,
    plan_training_mix,
    train_toxicity_model,
)
from tillstream.session import build_session, materialize, workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity tagger on the labelled documents and drop the documents it classifies as toxic.

    A score equal to the threshold counts as toxic. Rows with null or empty text or a null id are kept,
    null labels are excluded from training, and rows that share an id are kept or dropped together.
    """
    return train_toxicity_model(docs, read_corpus(spark, sf_dir, "labels")).drop_toxic(
        docs, DECISION_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Keep the longest, breaking ties by smallest id.

    Null and empty texts count as duplicates of each other, as do repeated rows. Null ids sort last in a tie.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by shingle Jaccard similarity >= 0.8.

    Rows with null text, no words or a null id never match and are kept. Rows that share an id are kept
    or dropped together.
    """
    return JaccardJoin().keep_one(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark, since the text around a match may leak the answer.

    Rows with null text, no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources according to their target weights and return document chunks in shuffled shards.

    Null is treated as a regular source or id value. Rows with null text or no words produce no chunks,
    and rows are deduplicated on id, source and text.
    """
    return plan_training_mix(docs).shards()


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with workspace(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
