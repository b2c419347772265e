"""Run a predefined corpus query: ``python -m tillstream.llm QUERY DATA_DIR [--out FOLDER]``."""

import argparse
from collections.abc import Sequence

from tillstream.llm import queries
from tillstream.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.pseudonymized_documents,
        queries.secret_findings,
        queries.exact_duplicates,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.benchmark_contamination,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.source_mix,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its first rows, or write the full result to Parquet."""
    parser = argparse.ArgumentParser(
        "tillstream.llm", description="Apply an operator to a whole corpus."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, and labels or benchmark where needed",
    )
    parser.add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](build_session(), args.data_dir)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
