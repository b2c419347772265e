"""Log the progress of each micro-batch, and warn when the watermark drops late rows."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

_log = logging.getLogger(__name__)

# Spark delivers listener events asynchronously, so wait up to this long for the final ones.
_LISTENER_DRAIN_SECONDS = 10


@contextmanager
def batches_logged(spark: SparkSession) -> Iterator[None]:
    """Log the progress of the session's streaming jobs while the block runs."""
    listener = _BatchLoggingListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        deadline = time.monotonic() + _LISTENER_DRAIN_SECONDS
        while listener.running and time.monotonic() < deadline:
            time.sleep(0.05)
        spark.streams.removeListener(listener)


class _BatchLoggingListener(StreamingQueryListener):
    def __init__(self):
        self.running = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.running[event.runId] = event.name
        _log.info("%s started", event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        _log.info(
            "%s batch %d: %d rows in %.1f s, watermark %s",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration / 1000,
            progress.eventTime.get("watermark", "none"),
        )
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped_count:
            _log.warning(
                "%s batch %d dropped %d rows that came too late",
                progress.name,
                progress.batchId,
                dropped_count,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        name = self.running.get(event.runId, event.id)
        if event.exception:
            _log.error("%s failed: %s", name, event.exception)
        else:
            _log.info("%s stopped", name)
        self.running.pop(event.runId, None)
