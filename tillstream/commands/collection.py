"""Commands for reading and writing a document collection. ``schema`` defaults to the film schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillstream.operators import search as searching
from tillstream.operators.records import create_values_df
from tillstream.plans.documents import build_request_schema
from tillstream.schemas import FILM
from tillstream.warehouse.collection import Collection


def load(
    spark: SparkSession, target: str, documents: str, schema: StructType = FILM
) -> None:
    """Upsert documents from a Parquet table by ID. Input IDs must be unique."""
    Collection(spark, target, schema).load(spark.read.schema(schema).parquet(documents))


def write(
    spark: SparkSession,
    target: str,
    requests: str,
    batch: str,
    schema: StructType = FILM,
) -> DataFrame:
    """Apply put, post, update and delete requests from a Parquet table, and return the failed requests.

    Rerunning with the same batch name is idempotent.
    """
    collection = Collection(spark, target, schema)
    requests_df = spark.read.schema(build_request_schema(schema)).parquet(requests)
    collection.apply(requests_df, batch=batch)
    collection.append(requests_df, batch)
    return collection.failures.read_batch(batch)


def replace(
    spark: SparkSession,
    target: str,
    field: str,
    term: str,
    value: str,
    schema: StructType = FILM,
) -> list[str]:
    """Set a field to a value where it exactly matches a term, and report the number of updated documents."""
    return [
        f"updated: {Collection(spark, target, schema).replace_term(field, term, value).count}"
    ]


def get(
    spark: SparkSession, target: str, ids: Sequence[str], schema: StructType = FILM
) -> DataFrame:
    """Fetch documents by ID, flagging IDs that were not found."""
    return Collection(spark, target, schema).by_id(create_values_df(spark, "id", ids))


def search(
    spark: SparkSession,
    target: str,
    phrase: str,
    field: str = "name",
    match_all: bool = False,
    where: str | None = None,
    sort_by: str | None = None,
    skip: int = 0,
    size: int = 10,
    schema: StructType = FILM,
) -> searching.SearchResult:
    """Return one page of documents matching a phrase and an optional SQL filter, with matches highlighted."""
    documents = Collection(spark, target, schema).read()
    condition = expr(where) if where else None
    return searching.search(
        documents, "id", field, phrase, match_all, condition, sort_by, skip, size
    )
