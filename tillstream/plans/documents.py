"""Write and search operations on a document collection keyed by ``id``.

Each request has ``seq`` (its sequence number), ``op``, ``id``, the document fields and ``set_fields``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillstream.functions import text
from tillstream.operators.joins import as_of_join, lookup
from tillstream.operators.ranking import (
    descending_sort_keys,
    with_global_row_number,
    paginate,
)
from tillstream.operators.search import (
    SearchResult,
    relevance_sort_keys,
    mean_per_term,
    search_bm25,
    search,
)
from tillstream.schemas import LONG, STRING, build_schema
from tillstream.session import materialize

KEYED_WRITE_OPS = ("put", "update", "delete")
FAILURE_SCHEMA = build_schema(seq=LONG, op=STRING, id=STRING, reason=STRING)


def build_request_schema(document_schema: StructType) -> StructType:
    """Build the request schema for the given document schema."""
    return build_schema(
        build_schema(seq=LONG, op=STRING), document_schema, set_fields=ArrayType(STRING)
    )


def compute_net_changes(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute the net effect per id of applying keyed writes in sequence order.

    Returns the resulting document, whether it ``existed`` before and ``exists`` after, and the
    number of ``requests``. The last put or delete determines whether it exists, and each field is
    last-write-wins. Both are plain aggregates, so the requests for a hot key are partially
    aggregated across tasks instead of being replayed in a single task.
    """
    fields = [name for name in stored.columns if name != "id"]
    op = col("op")

    def get_latest_value(field: str) -> Column:
        sets_field = (op == "put") | (
            (op == "update") & array_contains("set_fields", field)
        )
        # Wrap the value in a struct to distinguish an explicit null from an unset field.
        return max_by(struct(field), when(sets_field, col("seq"))).alias(
            f"_set_{field}"
        )

    writes_by_id = requests.where(col("id").isNotNull()).groupBy("id")
    net_writes = writes_by_id.agg(
        count("*").alias("requests"),
        max_by(op == "put", when(op != "update", col("seq"))).alias("_left_present"),
        *map(get_latest_value, fields),
    )
    existed = col("_stored").isNotNull()
    merged_values = (
        coalesce(f"_set_{field}", struct(field))[field].alias(field) for field in fields
    )
    return net_writes.join(
        stored.withColumn("_stored", lit(True)), "id", "left"
    ).select(
        "id",
        *merged_values,
        existed.alias("existed"),
        coalesce("_left_present", existed).alias("exists"),
        "requests",
    )


def find_writes_without_id(requests: DataFrame) -> DataFrame:
    """Return failure records for keyed writes with a null ``id``."""
    return requests.where(col("id").isNull()).select(
        "seq", "op", "id", lit("no_id").alias("reason")
    )


def find_updates_to_missing_documents(
    requests: DataFrame, stored: DataFrame, mixed: bool = True
) -> DataFrame:
    """Return failure records for updates whose document does not exist at that point in the sequence.

    Pass ``mixed=False`` if the requests contain no puts or deletes, in which case order does not matter.
    """
    keyed_requests = requests.where(col("id").isNotNull()).select("seq", "op", "id")
    updates = keyed_requests.where(col("op") == "update")
    exists_after_prior_write = lit(None)
    if mixed:
        updates = as_of_join(
            updates,
            keyed_requests.where(col("op") != "update"),
            ["id"],
            ["seq"],
            "before",
        )
        exists_after_prior_write = col("before.op") == "put"
    joined = lookup(updates, stored.select("id", lit(True).alias("stored")), "id")
    failed_updates = joined.where(
        ~coalesce(exists_after_prior_write, "stored", lit(False))
    )
    return failed_updates.select("seq", "op", "id", lit("not_found").alias("reason"))


def with_generated_ids(requests: DataFrame, batch_name: str) -> DataFrame:
    """Generate a document id for each request from the batch name and its ``seq``.

    Unlike random ids, these are deterministic across task retries.
    """
    return requests.withColumn(
        "id", concat(lit(f"{batch_name}-"), col("seq").cast("string"))
    )


def fetch_by_id(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up each request by ``id``, adding a ``found`` flag and the document's fields."""
    return lookup(
        requests, documents.select(lit(True).alias("found"), "*"), "id"
    ).fillna({"found": False})


def update_matching_documents(
    documents: DataFrame,
    condition: str | Column,
    assignments: Mapping[str, str | Column],
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Update and return the documents matching ``condition``. All assignments use the pre-update values.

    Expressions are columns or Spark SQL strings, and reference parameters as ``params.name``.
    Parameters are bound as literals, so their values are never parsed as SQL.
    """
    invalid_fields = [
        name for name in assignments if name == "id" or name not in documents.columns
    ]
    if invalid_fields:
        raise ValueError(f"cannot assign to {invalid_fields}")

    def to_column(expression: str | Column) -> Column:
        return expr(expression) if isinstance(expression, str) else expression

    param_literals = struct(
        *(lit(value).alias(name) for name, value in (params or {}).items())
    )
    matched = documents.withColumn("params", param_literals).where(to_column(condition))
    return matched.select(
        *(
            (
                to_column(assignments[f.name]).cast(f.dataType).alias(f.name)
                if f.name in assignments
                else f.name
            )
            for f in documents.schema
        )
    )


def search_films(
    films: DataFrame, query: str, min_score: float, skip: int, size: int
) -> SearchResult:
    """Return one page of films that match any query term and score at least ``min_score``, highest score first."""
    projected = films.select("id", "name", "score")
    meets_min_score = col("score") >= min_score
    page = search(
        projected,
        "id",
        "name",
        query,
        where=meets_min_score,
        sort_by="score",
        skip=skip,
        size=size,
    )
    return SearchResult(
        page.rows.select("hit_rank", *projected.columns, "highlight", "total"),
        page.total,
    )


def rank_films(films: DataFrame, query: str) -> DataFrame:
    """Rank all films that match any query term by BM25 relevance."""
    terms = text.tokenize_query(films.sparkSession, query)
    hits = search_bm25(films.select("id", "name"), "name", terms, match_all=False)
    return with_global_row_number(
        materialize(hits.rows), relevance_sort_keys("id")
    ).select("hit_rank", "id", "name", "relevance")


def get_top_rated_actors(films: DataFrame, limit: int = 10) -> DataFrame:
    """Return the actors with the highest mean film score. Actor names are deduplicated within each film."""
    actors = mean_per_term(films, col("actor_list.name"), "score").toDF(
        "actor", "film_count", "mean_score"
    )
    top_actors = paginate(
        actors,
        [*descending_sort_keys(F.round("mean_score", 6)), col("actor")],
        0,
        limit,
        "place",
    )
    return top_actors.select(col("place").cast("int"), *actors.columns)


def with_actor_names(films: DataFrame) -> DataFrame:
    """Flatten ``actor_list`` into ``actor_names``, a ``|``-delimited string of names."""
    flattened = films.withColumn("actor_list", array_join("actor_list.name", "|"))
    return flattened.withColumnRenamed("actor_list", "actor_names")
