"""Compare the built-in corpus queries with reference SQL and evaluate the classifiers on the holdout set."""

import hashlib

import duckdb
import pytest

from tests.llm.support import create_documents_df
from tests.support import assert_matches_sql, rows
from tillstream.llm import queries, queries_sql
from tillstream.llm.__main__ import main
from tillstream.llm.corpus import read_corpus

REFERENCE_SQL = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_root}/sf0.01/{name}.parquet')"
        )
    assert_matches_sql(
        query(spark, f"{data_root}/sf0.01"), connection, REFERENCE_SQL[query]
    )


def held_out(spark, data_root, query):
    data_dir = f"{data_root}/sf0.1"
    scores_pdf = (
        query(spark, data_dir)
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    return scores_pdf


def test_quality_classifier_on_holdout_set(spark, data_root):
    positive_rate = (
        held_out(spark, data_root, queries.quality_scores)
        .groupby("quality")
        .predicted.mean()
    )
    assert positive_rate[1] >= 0.98 and positive_rate[0] <= 0.05


def test_toxicity_classifier_on_holdout_set(spark, data_root):
    positive_rate = (
        held_out(spark, data_root, queries.toxicity_scores)
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rate[1] >= 0.8 and positive_rate[0] <= 0.02


def test_cli_writes_query_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillstream.llm.__main__.build_session", lambda: spark)
    # These credentials are fake.
    create_documents_df(
        spark, [(1, f"token = '{'0a' * 16}' ftp://me:word@host")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    main(["secret_findings", str(tmp_path), "--out", f"{tmp_path}/found"])
    base_findings = "assign:0:41,hex:9:41"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(base_findings.encode()).hexdigest(),
        f"{base_findings},url_password:52:56",
    )
    assert rows(spark.read.parquet(f"{tmp_path}/found")) == [expected]


def test_source_mix_meets_per_source_targets(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    mix_pdf = (
        queries.source_mix(spark, data_dir)
        .join(read_corpus(spark, data_dir, "documents"), "doc_id")
        .toPandas()
    )
    source_stats = mix_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (source_stats["size"] == source_stats.source_size).all() and (
        mix_pdf.taken <= 2 * mix_pdf["size"]
    ).all()
    assert source_stats.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (source_stats.taken - source_stats.target).abs().max() <= 0.5
