"""Queries on the film collection and its read and write requests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillstream.plans import documents
from tillstream.plans.documents import with_actor_names
from tillstream.queries.defaults import FILM_PHRASE
from tillstream.schemas import FILM
from tillstream.session import create_scratch_dir
from tillstream.sources.tables import read_table
from tillstream.streaming.document_writes import start_document_writes
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import AVAILABLE_NOW_TRIGGER, await_termination
from tillstream.warehouse.collection import Collection, UpdateResult

_log = logging.getLogger(__name__)


def _read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_requests")


def _load_film_collection(spark: SparkSession, data_dir: str) -> Collection:
    return Collection(spark, create_scratch_dir(spark), FILM).load(
        _read_films(spark, data_dir)
    )


def _read_with_updated_flag(films: Collection, updated: UpdateResult) -> DataFrame:
    _log.info("updated %d documents", updated.count)
    return (
        films.read()
        .join(updated.ids.withColumn("updated", lit(True)), "id", "left")
        .fillna({"updated": False})
    )


def bulk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all put requests by ID (last write wins) and return the collection with each document's outcome."""
    films = _load_film_collection(spark, data_dir)
    write_results = films.apply(_read_requests(spark, data_dir), ["put"])
    outcomes = write_results.select(
        "id", when(col("existed"), "replaced").otherwise("created").alias("outcome")
    )
    return (
        with_actor_names(films.read())
        .join(outcomes, "id", "left")
        .fillna({"outcome": "kept"})
    )


def append_auto_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert posted documents with generated IDs and return the collection; ``seq`` identifies each insert request."""
    films = _load_film_collection(spark, data_dir)
    inserted_ids = films.append(_read_requests(spark, data_dir))
    films_df = with_actor_names(films.read())
    old_id = when(col("seq").isNull(), col("id")).alias("old_id")
    return films_df.join(inserted_ids, "id", "left").select(
        old_id, "seq", *films_df.columns
    )


def update_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all partial updates and return the collection with the update request count per document."""
    films = _load_film_collection(spark, data_dir)
    update_counts = films.apply(_read_requests(spark, data_dir), ["update"]).select(
        "id", col("requests").alias("updates")
    )
    return (
        with_actor_names(films.read())
        .join(update_counts, "id", "left")
        .fillna({"updates": 0})
    )


def delete_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all delete requests and return the remaining documents."""
    films = _load_film_collection(spark, data_dir)
    films.apply(_read_requests(spark, data_dir), ["delete"])
    return with_actor_names(films.read())


def update_by_query(
    spark: SparkSession,
    data_dir: str,
    field: str = "name",
    term: str = "untitled draft",
    value: str = "待定片名",
) -> DataFrame:
    """Set ``field`` to ``value`` where it exactly matches ``term`` and return the collection."""
    films = _load_film_collection(spark, data_dir)
    return with_actor_names(
        _read_with_updated_flag(films, films.replace_term(field, term, value))
    )


def expression_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection after parameterised expressions boost scores and suffix titles of well-rated films."""
    films = _load_film_collection(spark, data_dir)
    updated = films.update_where(
        "score >= params.low",
        {
            "score": "least(score * params.factor, params.cap)",
            "name": "concat(name, params.suffix)",
        },
        {"low": 5.0, "factor": 1.1, "cap": 10.0, "suffix": " (critic's pick)"},
    )
    return _read_with_updated_flag(films, updated).drop("actor_list")


def get_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup result for each get request, including those with no matching document."""
    get_requests = (
        _read_requests(spark, data_dir).where(col("op") == "get").select("seq", "id")
    )
    return with_actor_names(
        documents.fetch_by_id(get_requests, _read_films(spark, data_dir))
    )


def stream_document_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stream of puts, updates and deletes in order and return the collection."""
    films = _load_film_collection(spark, data_dir)
    replay = Replay({"requests": _read_requests(spark, data_dir)}, clock=col("seq"))
    source = replay.source("requests")
    checkpoint_dir = f"{films.path}/progress"
    replay.run(
        lambda: await_termination(
            start_document_writes(
                spark, source, films.path, checkpoint_dir, trigger=AVAILABLE_NOW_TRIGGER
            )
        )
    )
    return with_actor_names(films.read())


def filtered_search(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 5.0,
    phrase: str = FILM_PHRASE,
    skip: int = 0,
    size: int = 1,
) -> DataFrame:
    """Return a sorted, highlighted page of films that score at least ``min_score`` and match any term in ``phrase``."""
    return documents.search_films(
        _read_films(spark, data_dir), phrase, min_score, skip, size
    ).rows


def relevance_rank(
    spark: SparkSession, data_dir: str, phrase: str = FILM_PHRASE
) -> DataFrame:
    """Return all films that match any term in ``phrase``, ranked by BM25."""
    return documents.rank_films(_read_films(spark, data_dir), phrase)


def top_actors_by_score(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Return the actors with the highest mean film score."""
    return documents.get_top_rated_actors(_read_films(spark, data_dir), rows)
