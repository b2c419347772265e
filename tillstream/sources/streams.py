"""Read a source location as a stream with an explicit schema."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, shiftleft
from pyspark.sql.types import StructType

from tillstream.operators.records import parse_json_to_schema, conform_to_schema
from tillstream.schemas import TIMESTAMP, LONG, MESSAGE, PAGE_VIEW, build_schema
from tillstream.session import get_parallelism
from tillstream.sources import folders, kafka

Source = str | DataFrame

# Approximate input size per task in each micro-batch when processing a file backlog.
BATCH_BYTES_PER_TASK = 256 * 2**20
# How far rows may be out of arrival order, e.g. when topic partitions are consumed at different rates.
OUT_OF_ORDER_TOLERANCE = timedelta(hours=1)
# Name prefix of compacted files. They only contain rows from earlier files, so streams skip them.
COMPACTED_FILE_PREFIX = "@"
_UNCOMPACTED_FILE_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": f"[!{COMPACTED_FILE_PREFIX}]*",
}
_PARTITION_BITS = 16
_PAGE_VIEW_WITH_OFFSET = build_schema(PAGE_VIEW, partition_id=LONG, msg_offset=LONG)


def open_stream(
    spark: SparkSession, source: Source, schema: StructType, in_order: bool = False
) -> DataFrame:
    """Read a source as a streaming DataFrame with the given ``schema``.

    A source is a topic of JSON messages (``kafka://host:port/name`` or ``<folder>/topic=name``), any
    other Parquet directory or file, or an existing streaming DataFrame.

    A backlog is processed in size-limited batches, oldest files first. Jobs with expiring state
    pass ``in_order``. If their files were not written in row arrival order, as in an archive, the
    whole backlog is read in a single batch instead, so that no row is processed before an earlier one.
    """
    if isinstance(source, DataFrame):
        return source
    if source.startswith(kafka.SCHEME):
        return decode_messages(kafka.read_kafka_stream(spark, source), schema)
    if source.rstrip("/").rpartition("/")[2].startswith("topic="):
        return decode_messages(
            _read_file_stream(spark, source, MESSAGE, in_order), schema
        )
    return _read_file_stream(spark, source, schema, in_order)


def resume_topic(
    spark: SparkSession,
    source: Source,
    offsets: Mapping[int, int],
    partitions: int = 1,
    schema: StructType = MESSAGE,
) -> DataFrame:
    """Stream a topic from the given offsets. Partitions without one start at the earliest offset.

    Kafka seeks to the offsets, and needs the number of ``partitions`` if the last one has no offset.
    For file sources, the offset filter is pushed down so that the scan skips fully consumed data.
    """
    if isinstance(source, str) and source.startswith(kafka.SCHEME):
        return kafka.read_kafka_stream(
            spark, source, kafka.get_starting_offsets(offsets, partitions)
        ).select(*schema.names)
    messages = (
        source
        if isinstance(source, DataFrame)
        else _read_file_stream(spark, source, schema, in_order=True)
    )
    offset_predicates = [
        f"(partition_id != {partition:d} OR msg_offset >= {offset:d})"
        for partition, offset in offsets.items()
    ]
    return messages.where(" AND ".join(offset_predicates) or "true")


def _read_file_stream(
    spark: SparkSession, path: str, schema: StructType, in_order: bool
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(**_UNCOMPACTED_FILE_OPTIONS)
    max_batch_bytes = BATCH_BYTES_PER_TASK * get_parallelism(spark)
    if (
        not in_order
        or folders.size(spark, path) <= max_batch_bytes
        or _files_in_arrival_order(spark, path)
    ):
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    if folders.is_file(spark, path):
        # The file source only accepts directories and globs; braces turn the file name into a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def _files_in_arrival_order(spark: SparkSession, path: str) -> bool:
    """Check that no row arrived ``OUT_OF_ORDER_TOLERANCE`` or more before a row in another file written no later."""
    arrivals = (
        spark.read.schema(build_schema(arrived_at=TIMESTAMP))
        .options(**_UNCOMPACTED_FILE_OPTIONS)
        .parquet(path)
    )
    file_ranges = arrivals.groupBy(
        "_metadata.file_path", "_metadata.file_modification_time"
    ).agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    preceding_files = Window.orderBy(
        "file_modification_time", desc("last")
    ).rowsBetween(Window.unboundedPreceding, -1)
    is_out_of_order = col("first") + OUT_OF_ORDER_TOLERANCE <= F.max("last").over(
        preceding_files
    )
    return (
        file_ranges.select(is_out_of_order.alias("overtaken"))
        .where("overtaken")
        .isEmpty()
    )


def decode_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode messages to ``schema``, keeping its message columns and parsing the rest from the JSON payload."""
    payload_schema = StructType(
        [field for field in schema if field.name not in MESSAGE.names]
    )
    if payload_schema:
        messages = parse_json_to_schema(
            messages, "payload", payload_schema, keep=MESSAGE.names
        )
    return messages.select(*schema.names)


def open_page_views(
    spark: SparkSession, source: Source, in_order: bool = False
) -> DataFrame:
    """Stream page views from a page view table or from the log splitter's output."""
    if isinstance(source, DataFrame):
        return source
    return to_page_views(open_stream(spark, source, _PAGE_VIEW_WITH_OFFSET, in_order))


def to_page_views(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform rows to the page view schema, deriving a missing ``log_id`` from the message offset and partition."""
    views = conform_to_schema(
        rows, build_schema(_PAGE_VIEW_WITH_OFFSET, rows.select(*keep).schema)
    )
    fallback_id = shiftleft("msg_offset", _PARTITION_BITS).bitwiseXOR(
        col("partition_id")
    )
    zero_filled = {name: coalesce(name, lit(0)) for name in ("ts", "during_time")}
    return views.withColumns(
        {"log_id": coalesce("log_id", fallback_id), **zero_filled}
    ).select(*PAGE_VIEW.names, *keep)
