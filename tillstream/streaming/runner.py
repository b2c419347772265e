"""Helpers for starting micro-batch jobs: triggers, checkpoints and state store configuration."""

import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.calendar import epoch_ms_to_date
from tillstream.operators.joins import KEYS_PER_LIST
from tillstream.session import cached, configured, is_local_mode
from tillstream.sources import folders

Trigger = Mapping[str, object]
BatchHandler = Callable[[DataFrame, str], None]


def every(seconds: float) -> Trigger:
    """Return a processing-time trigger. If a batch overruns the interval, the next starts as soon as it ends."""
    return {"processingTime": f"{round(seconds * 1000)} milliseconds"}


BATCH_SECONDS = 5
LIVE_TRIGGER = every(BATCH_SECONDS)
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Defaults for settings the session leaves unset. RocksDB keeps state off-heap, changelog checkpointing
# uploads only each batch's changes, and disabling row tracking avoids a key lookup on every write.
# Batches are cached for only seconds, so skip compression and avoid many tiny partitions.
_DEFAULTS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_LIST),
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, Hadoop already writes checksums and spawns a process for most file operations.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def start_job(
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger: Trigger,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_name)`` for each micro-batch and then commits it.

    A batch retried after a failure has the same rows and the same name, which enables
    exactly-once writes. Batch names are never reused, even if the checkpoint directory is lost.
    Each name starts with the date, in the shop's time zone, on which the batch first ran.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_date = epoch_ms_to_date(
            _read_batch_metadata(spark, checkpoint_dir, batch_id)["batchTimestampMs"]
        )
        handler(batch_df, f"{batch_date}_{batch_id:010d}_{query_id[:13]}")

    with configured(
        spark, {**_get_unset_defaults(spark, checkpoint_dir), **(settings or {})}
    ):
        return (
            stream.writeStream.queryName(
                f"{name}-{zlib.crc32(checkpoint_dir.encode()):08x}"
            )
            .option("checkpointLocation", checkpoint_dir)
            .outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def start_stateful_job(
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger: Trigger,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
    wanted: Callable[[str], Column] = lambda batch_name: lit(True),
) -> StreamingQuery:
    """Like :func:`start_job`, for stateful streams. Each batch is filtered by ``wanted`` and skipped if empty."""

    def process_cached_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Cache the batch, because every action would otherwise update the state again. Spark disables
        # adaptive query execution for stateful operators, but the handler's joins need it to handle skew.
        with cached(batch_df.where(wanted(batch_name))) as filtered_df:
            if filtered_df.count():
                with configured(
                    filtered_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    handler(filtered_df, batch_name)

    partition_settings = {
        "spark.sql.shuffle.partitions": str(
            _get_state_partition_count(stream.sparkSession)
        )
    }
    return start_job(
        name,
        stream,
        process_cached_batch,
        checkpoint_dir,
        trigger,
        mode,
        {**partition_settings, **(settings or {})},
    )


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate and raise if it failed. An ``AVAILABLE_NOW_TRIGGER`` query stops on its own."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_late_event_watermark(
    spark: SparkSession, checkpoint_dir: str, batch_name: str
) -> Column:
    """Return the previous batch's watermark, which this batch's stateful operators use to drop late rows."""
    batch_id = int(batch_name.split("_")[1])
    return timestamp_millis(
        lit(
            _read_batch_metadata(spark, checkpoint_dir, batch_id - 1)[
                "batchWatermarkMs"
            ]
            if batch_id
            else 0
        )
    )


def _read_batch_metadata(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> dict:
    """Read the metadata that Spark wrote to the offset log before first running the batch."""
    return folders.read_json_value(
        spark, f"{checkpoint_dir}/offsets/{batch_id}", line=1
    )


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at the core count in local mode as each has its own state store."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else num_partitions
    )


def _get_unset_defaults(spark: SparkSession, checkpoint_dir: str) -> dict[str, str]:
    defaults = _DEFAULTS | (
        _LOCAL_DISK_DEFAULTS if folders.is_local(spark, checkpoint_dir) else {}
    )
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) in (
        None,
        _DEFAULTS[_STATE_STORE_PROVIDER_KEY],
    ):
        # With RocksDB, a join can use one state store per partition instead of four.
        defaults["spark.sql.streaming.join.stateFormatVersion"] = "3"
    # Cap file listing parallelism, or Spark would launch one task per directory when listing many.
    defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
        spark.sparkContext.defaultParallelism
    )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
