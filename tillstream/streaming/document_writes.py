"""Streaming job that applies write requests to a document collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.plans.documents import build_request_schema
from tillstream.schemas import FILM
from tillstream.session import cached
from tillstream.sources.streams import Source, open_stream
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start_job
from tillstream.warehouse.collection import Collection


def start_document_writes(
    spark: SparkSession,
    source: Source,
    target: str,
    progress: str,
    schema: StructType = FILM,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Apply puts, updates and deletes to the collection at ``target``. Requests must arrive in ``seq`` order."""
    collection = Collection(spark, target, schema).create()

    def process_batch(requests: DataFrame, batch_id: str) -> None:
        with cached(requests):
            collection.apply(requests, batch=batch_id)

    stream = open_stream(spark, source, build_request_schema(schema), in_order=True)
    return start_job("document-writes", stream, process_batch, progress, trigger)
