"""Daily maintenance for append-only tables: compact small files in closed date partitions and archive old ones.

Maintenance runs independently of the jobs, which can keep appending. A *swap* rewrites partitions
to a hidden staging directory and saves a manifest before moving any directories::

    <table>/_upkeep/<swap_id>.json     manifest of a pending or partially applied swap
    <table>/_replaced/<swap_id>/       small files replaced by the swap

Each run completes pending swaps first, so an interrupted run can be retried without data loss or
duplicates. Nothing is deleted: cleanup of ``_replaced`` is left to the storage retention policy.
"""

import math
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    shiftright,
    split_part,
    xxhash64,
)

from tillstream.functions.calendar import day_or_today
from tillstream.session import configured
from tillstream.sources import folders
from tillstream.sources.streams import COMPACTED_FILE_PREFIX

_DATE_PARTITION_PATTERN = r"\w+=\d{4}-\d\d-\d\d"
_REPORT_SCHEMA = "day string, state string, files_before long, files_after long"
# Each task writes one file. Allowing a second concurrent writer lets Spark skip the sort before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class _StorageStats(NamedTuple):
    files: int
    bytes: int


def close_days(
    spark: SparkSession,
    table: str,
    archive: str,
    as_of: str | date | None = None,
    keep_days: int = 30,
    file_megabytes: float = 128,
) -> DataFrame:
    """Compact a table's date partitions before ``as_of`` and archive those older than ``keep_days``.

    Each closed partition ends up with at most ``ceil(size in MB / file_megabytes)`` files; later
    partitions are unchanged. The archive uses the same layout as the table. Returns one row per stored
    ``day`` with its ``state`` (``open``, ``merged`` or ``archived``) and file counts before and after.

    Streaming readers skip compacted files, so close a partition only after all downstream jobs have processed it.
    """
    if keep_days < 0 or file_megabytes <= 0:
        raise ValueError(
            f"expected days from 0 up and a positive file size, got {keep_days} and {file_megabytes}"
        )
    if not folders.exists(spark, table):
        raise FileNotFoundError(f"no table at {table}")
    if f"{folders.qualify_path(spark, archive)}/".startswith(
        f"{folders.qualify_path(spark, table)}/"
    ):
        raise ValueError("the archive must lie outside the table")
    cutoff_date = day_or_today(as_of)
    live_table, archive_table = (
        _DayTable(spark, path.rstrip("/"), math.ceil(file_megabytes * 2**20))
        for path in (table, archive)
    )

    def get_state(folder: str) -> str:
        if _day(folder) >= str(cutoff_date):
            return "open"
        return (
            "merged"
            if _day(folder) >= str(cutoff_date - timedelta(keep_days))
            else "archived"
        )

    live_table.finish_swaps()
    archive_table.finish_swaps()
    stats_before = live_table.days(), archive_table.days()
    live_table.rewrite(
        {
            folder: stats
            for folder, stats in stats_before[0].items()
            if get_state(folder) == "archived"
        },
        archive_table,
    )
    stats_after = live_table.merge_before(cutoff_date), archive_table.merge_before(
        cutoff_date
    )

    def count_files(
        table_stats: tuple[Mapping[str, _StorageStats], ...], folder: str
    ) -> int:
        return sum(
            partitions[folder].files
            for partitions in table_stats
            if folder in partitions
        )

    partition_dirs = sorted(
        {folder for partitions in stats_before for folder in partitions}
    )
    report = [
        (
            _day(folder),
            get_state(folder),
            count_files(stats_before, folder),
            count_files(stats_after, folder),
        )
        for folder in partition_dirs
    ]
    return spark.createDataFrame(report, _REPORT_SCHEMA)


def _day(folder: str) -> str:
    return folder.partition("=")[2]


@dataclass(frozen=True)
class _DayTable:
    """A date-partitioned Parquet table with the layout ``<path>/<column>=<day>/batch=<name>/``."""

    spark: SparkSession
    path: str
    file_bytes: int

    def days(self) -> dict[str, _StorageStats]:
        """Return the file count and total size of each non-empty date partition, keyed by directory name."""
        if not folders.exists(self.spark, self.path):
            return {}
        files_df = self.spark.read.load(
            self.path,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )
        folder = split_part("path", lit("/"), lit(-3))
        stats_rows = files_df.groupBy(folder).agg(count("*"), F.sum("length")).collect()
        partition_dirs = {
            name
            for name in folders.find(self.spark, self.path, "*=*")
            if re.fullmatch(_DATE_PARTITION_PATTERN, name)
        }
        return {
            name: _StorageStats(*stats)
            for name, *stats in stats_rows
            if name in partition_dirs
        }

    def merge_before(self, cutoff_date: date) -> dict[str, _StorageStats]:
        """Compact partitions before ``cutoff_date`` and return the updated statistics from :meth:`days`.

        Repeats until no partition exceeds its target file count: compacted data compresses better,
        so a partition may need fewer files than first estimated.
        """
        while True:
            partitions = self.days()
            closed = {
                folder: stats
                for folder, stats in partitions.items()
                if _day(folder) < str(cutoff_date)
            }
            to_compact = {
                folder: stats
                for folder, stats in closed.items()
                if stats.files > math.ceil(stats.bytes / self.file_bytes)
            }
            if not to_compact:
                return partitions
            self.rewrite(to_compact, self)

    def rewrite(
        self, partitions: Mapping[str, _StorageStats], target: "_DayTable"
    ) -> None:
        """Replace the current batches of the given partitions with compacted files in ``target``."""
        if not partitions:
            return
        swap_id = uuid.uuid4().hex
        partition_col = next(iter(partitions)).partition("=")[0]
        batches = [
            batch
            for batch in folders.find(self.spark, self.path, "*=*/batch=*")
            if batch.split("/")[0] in partitions
        ]
        reader = self.spark.read.options(basePath=self.path, mergeSchema=True)
        source_df = reader.parquet(*(f"{self.path}/{batch}" for batch in batches))

        def lookup_by_date(values: list[int]) -> Column:
            return map_from_arrays(lit(list(map(_day, partitions))), lit(values))[
                col(partition_col).cast("string")
            ]

        file_counts = [
            max(1, stats.bytes // self.file_bytes) for stats in partitions.values()
        ]
        *task_offsets, num_tasks = accumulate(file_counts, initial=0)
        file_index = pmod(
            xxhash64("_metadata.file_path", shiftright("_metadata.row_index", 10)),
            lookup_by_date(file_counts),
        )
        repartitioned_df = source_df.withColumn(
            "_task", (lookup_by_date(task_offsets) + file_index).cast("int")
        ).repartitionById(num_tasks, "_task")
        compacted_df = repartitioned_df.drop("_task").withColumn(
            "batch", lit(f"merged-{swap_id}")
        )
        staging_dir = f"{target.path}/_upkeep/{swap_id}"
        with configured(self.spark, _UNSORTED_WRITE_CONF):
            compacted_df.write.partitionBy(partition_col, "batch").parquet(staging_dir)

        staged_files = (
            f"{staging_dir}/{path}".rpartition("/")
            for path in folders.find(self.spark, staging_dir, "*/*/*.parquet")
        )
        renames = {
            f"{parent}/{name}": f"{parent}/{COMPACTED_FILE_PREFIX}{name}"
            for parent, _, name in staged_files
        }
        folders.rename_all(self.spark, renames)
        folders.read_or_init_json_value(
            self.spark,
            f"{self.path}/_upkeep/{swap_id}.json",
            {"target": target.path, "batches": batches},
        )
        self.finish_swaps()

    def finish_swaps(self) -> None:
        """Complete all pending swaps from their manifests. Each step is idempotent."""
        for name in folders.find(self.spark, f"{self.path}/_upkeep", "*.json"):
            swap_id, manifest = name.removesuffix(".json"), folders.read_json_value(
                self.spark, f"{self.path}/_upkeep/{name}"
            )
            replaced_dir = f"{self.path}/_replaced/{swap_id}"
            staging_dir = f"{manifest['target']}/_upkeep/{swap_id}"
            # Move batches individually, as a late batch may have arrived in the partition since the manifest was saved.
            for folder in {batch.split("/")[0] for batch in manifest["batches"]}:
                folders.create(self.spark, f"{replaced_dir}/{folder}")
            folders.move_missing_partitions(
                self.spark, self.path, replaced_dir, manifest["batches"]
            )
            folders.move_missing_partitions(
                self.spark,
                staging_dir,
                manifest["target"],
                folders.find(self.spark, staging_dir, "*=*/batch=*"),
            )
            # A job may still replay its last batch. An empty directory with that name makes the replay a no-op.
            for last_batch in {
                batch.split("/")[0]: batch
                for batch in manifest["batches"]
                if "=merged-" not in batch
            }.values():
                folders.create(self.spark, f"{self.path}/{last_batch}")
            folders.rename(
                self.spark, f"{self.path}/_upkeep/{name}", f"{replaced_dir}/_plan.json"
            )
