"""Replay archived rows through a streaming job in their original arrival order.

Jobs that evict old state need ordered input, but archive files are unordered. A replay partitions
the rows, unchanged, into consecutive time ranges ("deliveries") and processes them one at a time,
so the job's state never holds much more than one delivery.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_micros

from tillstream.operators.buckets import with_bucket
from tillstream.session import (
    run_concurrently,
    configured,
    create_scratch_dir,
    get_parallelism,
)
from tillstream.sources import folders

# Target number of rows per task in a delivery. This bounds both batch size and state size.
DELIVERY_ROWS_PER_TASK = 2_000_000
# Above this many deliveries, rebalance before writing so that each task does not write a small file per delivery.
_FILES_PER_TASK = 8


class Replay:
    """A single-use, time-aligned replay of archived ``feeds``, staged in a scratch directory.

    Args:
        clock: an integer column that orders the rows of all feeds. Defaults to the arrival time.
        num_deliveries: the number of time ranges to split into. Defaults to two, or more for a large archive.
    """

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        clock: Column | None = None,
        num_deliveries: int | None = None,
    ):
        self.feeds = dict(feeds)
        self.clock = unix_micros("arrived_at") if clock is None else clock
        self.deliveries = num_deliveries
        self.spark = next(iter(self.feeds.values())).sparkSession
        self._folder = create_scratch_dir(self.spark)

    def source(self, feed: str) -> str:
        """Return the source path from which a job reads ``feed``."""
        return f"{self._folder}/delivered/{feed}"

    def run(
        self, catch_up: Callable[[], None], at_end: Callable[[], None] | None = None
    ) -> None:
        """Publish each delivery and call ``catch_up`` to run the job from its checkpoint until idle.

        ``at_end`` is called after the last delivery is published and before the job's final run.
        The scratch copy of the archive is deleted afterwards.
        """
        num_deliveries = self._stage()
        for index in range(num_deliveries):
            self._deliver(index)
            should_finalize = at_end is not None and index == num_deliveries - 1
            if should_finalize:
                at_end()
            # No-data micro-batches are only needed at the end; until then, the next delivery evicts state anyway.
            with configured(
                self.spark,
                {
                    "spark.sql.streaming.noDataMicroBatches.enabled": str(
                        should_finalize
                    ).lower()
                },
            ):
                catch_up()
        folders.remove_owned_dir(self.spark, self._folder)

    def _deliver(self, index: int) -> None:
        for feed in self.feeds:
            staged_path = f"{self._staged(feed)}/delivery={index}"
            if folders.exists(self.spark, staged_path):
                folders.rename(
                    self.spark, staged_path, f"{self.source(feed)}/delivery={index}"
                )

    def _staged(self, feed: str) -> str:
        return f"{self._folder}/staged/{feed}"

    def _stage(self) -> int:
        """Write the feeds partitioned into similarly sized deliveries and return the number of deliveries."""
        clock_df = reduce(
            DataFrame.union,
            (df.select(self.clock.alias("clock")) for df in self.feeds.values()),
        )
        num_deliveries = self.deliveries or max(
            2,
            math.ceil(
                clock_df.count() / DELIVERY_ROWS_PER_TASK / get_parallelism(self.spark)
            ),
        )
        boundaries = clock_df.approxQuantile(
            "clock",
            [index / num_deliveries for index in range(num_deliveries)],
            0.1 / num_deliveries,
        )[1:]

        def stage_feed(feed: str) -> None:
            folders.create(self.spark, self.source(feed))
            bucketed_df = with_bucket(
                self.feeds[feed], "delivery", self.clock.cast("double"), boundaries
            )
            if num_deliveries > _FILES_PER_TASK:
                bucketed_df = bucketed_df.hint("rebalance", "delivery")
            bucketed_df.write.partitionBy("delivery").parquet(self._staged(feed))

        run_concurrently(
            self.spark, *(partial(stage_feed, feed) for feed in self.feeds)
        )
        return num_deliveries
