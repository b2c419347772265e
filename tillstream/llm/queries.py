"""Predefined queries that run each operator on a full corpus with production settings."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    transform,
    trim,
)

from tillstream.llm.corpus import read_corpus, read_documents
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.exact_dedup import WHITESPACE, find_exact_duplicates
from tillstream.llm.expressions import text_or_empty
from tillstream.llm.jaccard_join import JaccardJoin
from tillstream.llm.labelled import in_fold
from tillstream.llm.mixing import Mix, Mixer, assign_cyclic_weights
from tillstream.llm.pii_formats import FORMATS
from tillstream.llm.pseudonyms import pseudonymize
from tillstream.llm.quality import QualityModel
from tillstream.llm.secret_ledger import SecretLedger
from tillstream.llm.secret_rules import BASE_RULES
from tillstream.llm.substring_dedup import remove_duplicate_spans
from tillstream.llm.toxicity import ToxicityModel
from tillstream.session import create_scratch_dir

DECISION_THRESHOLD = 0.7
# The labels held out from training each model, as (number of folds, fold index).
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (3, 1)
SOURCE_WEIGHTS = (3, 1, 2)
PSEUDONYM_KEY_SETTING = "spark.tillstream.pseudonyms.secret"
# For experimentation only: anyone can reverse pseudonyms generated with this key.
PUBLIC_PSEUDONYM_KEY = "public-example-key"


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and its PII counts by kind.

    The key is read from the ``spark.tillstream.pseudonyms.secret`` session config and defaults to a public key.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, PUBLIC_PSEUDONYM_KEY)
    counts = [
        _count_kind(col("pii_kinds"), kind)
        for kind in dict.fromkeys(fmt.kind for fmt in FORMATS)
    ]
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, key).select("doc_id", "text", *counts)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group (Jaccard similarity >= 0.8)."""
    return JaccardJoin().groups(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words :func:`plan_training_mix` samples from each document, with its source's target."""
    return plan_training_mix(read_documents(spark, data_dir)).report()


def plan_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5 times the corpus size, with at most two epochs and source weights cycling through 3, 1, 2."""
    return Mixer(share=1.5, max_epochs=2).plan(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    docs = read_documents(spark, data_dir)
    is_holdout = in_fold(*QUALITY_HOLDOUT)
    model = QualityModel.fit(
        docs, read_corpus(spark, data_dir, "labels").where(~is_holdout)
    )
    return _select_predictions(model.score(docs), is_holdout, "bad_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using the model from :func:`train_toxicity_model`."""
    docs = read_documents(spark, data_dir)
    scores_df = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels")
    ).score(docs)
    return _select_predictions(
        scores_df.withColumn("spans", _format_spans("spans")),
        in_fold(*TOXICITY_HOLDOUT),
        "spans",
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity tagger on the labels outside the holdout fold."""
    return ToxicityModel.fit(docs, labels.where(~in_fold(*TOXICITY_HOLDOUT)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarize the matched items."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return word counts and a hash of the remaining text."""
    deduped_df = remove_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    spaced_text = reduce(
        lambda text, char: replace(text, lit(char), lit(" ")),
        WHITESPACE[1:],
        text_or_empty(),
    )
    normalized_text = trim(regexp_replace(spaced_text, "  +", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for the base rules.

    Pass a ``ledger`` directory to make subsequent scans incremental.
    """

    def format_secrets(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    base_secrets = F.filter("secrets", lambda secret: secret["kind"].isin(kinds))
    scanned_df = SecretLedger(spark, ledger or create_scratch_dir(spark)).scan(
        read_corpus(spark, data_dir, "documents")
    )
    return scanned_df.select(
        "doc_id",
        *(_count_kind(col("secrets.kind"), kind) for kind in kinds),
        sha2(format_secrets(base_secrets), 256).alias("base_sha256"),
        format_secrets(col("secrets")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    duplicates_df = find_exact_duplicates(read_corpus(spark, data_dir, "documents"))
    return duplicates_df.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def _select_predictions(
    scores_df: DataFrame, is_holdout: Column, evidence_col: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    evidence = array_join(col(evidence_col).cast("array<string>"), ",").alias(
        evidence_col
    )
    return scores_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, evidence
    )


def _format_spans(spans: str) -> Column:
    return transform(spans, lambda span: concat_ws(":", span["start"], span["end"]))


def _count_kind(kinds: Column, kind: str) -> Column:
    return size(F.filter(kinds, lambda x: x == kind)).cast("long").alias(f"n_{kind}")
