"""Merge-on-read upserts on plain Parquet.

An upsert appends the new rows, and a read deduplicates by key. The cost of a five-second batch
therefore scales with the batch rather than the whole day, and a failed write cannot corrupt stored rows::

    <path>/dt=2024-06-18/writes=0-16/     the first sixteen writes, compacted
    <path>/dt=2024-06-18/writes=16-17/    the seventeenth write

A table supports one writer at a time and any number of readers.
"""

import re
import time
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when
from pyspark.sql.types import StructType

from tillstream.operators.joins import build_key_pushdown_filter
from tillstream.operators.ranking import first_per_key
from tillstream.operators.records import create_empty_df, select_schema
from tillstream.schemas import BOOLEAN, LONG, STRING, build_schema
from tillstream.sources import folders

COMPACT_EVERY = 16
# Merges of at least this many writes run in the background to avoid blocking the current batch.
LARGE_MERGE = 256
# How long superseded directories are retained so that in-flight reads can finish.
READ_GRACE_SECONDS = 30 * 60
# Parquet page row limit for sorted tables. A lookup reads one page per key and file.
ROWS_PER_PAGE = 1000

_DIR_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,63}"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition column values, or None for all partitions.
Partitions = Collection[str | None] | None


class _WriteRange(NamedTuple):
    """The range of write IDs stored in one directory, from ``after + 1`` to ``upto`` inclusive."""

    after: int
    upto: int

    def __str__(self) -> str:
        return f"{self.after}-{self.upto}"


def _drop_superseded_ranges(ranges: Iterable[_WriteRange]) -> list[_WriteRange]:
    """Drop write ranges that are fully covered by another range."""
    active_ranges: list[_WriteRange] = []
    for write_range in sorted(ranges, key=lambda r: (-r.upto, r.after)):
        if not active_ranges or write_range.after < active_ranges[-1].after:
            active_ranges.append(write_range)
    return active_ranges


def _get_partition_dir_name(value: str | None) -> str:
    return value if re.fullmatch(_DIR_NAME_PATTERN, value or "") else _NULL_PARTITION


class KeyedTable:
    """A Parquet-backed table with one row per ``key``.

    Args:
        partition: string column to partition by, usually the date. Keys are unique
            within a partition.
        prefer: sort order for deduplicating rows with the same key. The first row is kept, and ties
            go to the latest write. With an order based on the data, replaying old rows has no effect.
        sorted_by: integer or string column used for lookups. Files are sorted by it so that
            :meth:`matching` can skip most non-matching data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition: str | None = None,
        prefer: Sequence[Column] = (),
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.partition = partition
        self.prefer = list(prefer)
        self.sorted_by = sorted_by
        self._stored_schema = build_schema(
            schema, _write=LONG, _deleted=BOOLEAN, _odd_partition=STRING
        )
        self._made_here: set[str] = set()
        self._superseded_at: dict[str, float] = {}
        self._merger = ThreadPoolExecutor(1)
        self._merges: list[Future] = []

    def exists(self) -> bool:
        """Return whether the table exists."""
        return folders.exists(self.spark, self._counter)

    def create(self) -> "KeyedTable":
        """Create an empty table if it does not exist."""
        if not folders.find(self.spark, self._counter, "[0-9]*"):
            folders.create(self.spark, f"{self._counter}/0")
        return self

    def upsert(self, rows: DataFrame, deleted: Column | None = None) -> None:
        """Insert or fully replace ``rows``, which must have unique keys. Other partitions are unchanged.

        Rows for which ``deleted`` is true delete their key instead. They are stored as tombstones, so
        a row that ranks lower under ``prefer`` cannot restore the key.
        """
        write_id = self._next_write()
        self._publish(
            self._stamped(rows, write_id, deleted), _WriteRange(write_id - 1, write_id)
        )
        self._compact_if_due(write_id)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, which must have unique keys."""
        write_id = self._next_write()
        self._publish(self._stamped(rows, write_id, None), _WriteRange(0, write_id))
        self._compact_if_due(write_id)

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read a snapshot of the table; later writes are not visible in the result.

        Only the given ``partitions`` are listed and read. A missing partition is treated as empty,
        while a missing table raises ``FileNotFoundError``.
        """
        return self._read(partitions)

    def matching(
        self,
        wanted: DataFrame,
        on: Sequence[str] | None = None,
        partitions: Partitions = None,
    ) -> DataFrame:
        """Look up rows by key with a null-safe semi join against ``wanted``, which must have unique keys.

        ``on`` can specify other join columns, provided they never change for a key. Only the given
        ``partitions`` are read, by default those present in ``wanted``. Non-matching rows are dropped
        during the scan, so the table is not shuffled when ``wanted`` is small.
        """
        join_keys = list(on or self.key)
        if partitions is None and self.partition in wanted.columns:
            partitions = [
                row[0] for row in wanted.select(self.partition).distinct().collect()
            ]
        lookup_df = wanted.select(
            *(col(name).alias(f"_wanted_{name}") for name in join_keys)
        )
        join_conditions = [
            col(name).eqNullSafe(col(f"_wanted_{name}")) for name in join_keys
        ]
        get_pushdown_filter = cache(
            lambda: (
                build_key_pushdown_filter(wanted, self.sorted_by)
                if self.sorted_by in join_keys
                else lit(True)
            )
        )
        return self._read(
            partitions,
            lambda rows: rows.where(get_pushdown_filter()).join(
                lookup_df, join_conditions, "left_semi"
            ),
        )

    def compact(self, partitions: Partitions = None) -> None:
        """Compact each partition into a single directory. Recommended once a day's data is complete."""
        self._merge(partitions, _WriteRange(0, self._next_write()))

    def await_merges(self) -> None:
        """Wait for background merges triggered by earlier writes, and raise if one failed."""
        while self._merges:
            self._merges.pop(0).result()

    def superseded_folders(self) -> list[str]:
        """List directories that new reads no longer need. A running job deletes only those it wrote itself."""
        return [
            f"{partition_dir}/writes={write_range}"
            for partition_dir, ranges in self._listing().items()
            for write_range in sorted(
                set(ranges) - set(_drop_superseded_ranges(ranges))
            )
        ]

    @property
    def _counter(self) -> str:
        return f"{self.path}/_writes"

    def _next_write(self) -> int:
        self.create()
        last_write_id = max(map(int, folders.find(self.spark, self._counter, "[0-9]*")))
        folders.rename(
            self.spark,
            f"{self._counter}/{last_write_id}",
            f"{self._counter}/{last_write_id + 1}",
        )
        return last_write_id + 1

    def _stamped(
        self, rows: DataFrame, write_id: int, deleted: Column | None
    ) -> DataFrame:
        metadata_cols = {
            "_write": lit(write_id),
            "_deleted": lit(False) if deleted is None else deleted,
        }
        return select_schema(
            rows.withColumns(metadata_cols),
            build_schema(self.schema, _write=LONG, _deleted=BOOLEAN),
        )

    def _publish(
        self, rows: DataFrame, write_range: _WriteRange, disjoint_files: bool = False
    ) -> None:
        partition_cols = [self.partition] if self.partition else []
        if self.partition:
            # Store values that are not valid directory names, such as empty strings, in a separate column.
            value = col(self.partition)
            is_valid = value.rlike(rf"\A{_DIR_NAME_PATTERN}\z")
            rows = rows.withColumns(
                {
                    "_odd_partition": when(~is_valid, value),
                    self.partition: when(is_valid, value),
                }
            )
        sort_cols = [*partition_cols, self.sorted_by] if self.sorted_by else []
        output_df = (
            rows.repartitionByRange(*sort_cols)
            if sort_cols and disjoint_files
            else rows.hint("rebalance", *partition_cols)
        )
        output_df = output_df.withColumn("writes", lit(str(write_range)))
        options = {}
        if sort_cols:
            output_df = output_df.sortWithinPartitions(
                *partition_cols, "writes", self.sorted_by
            )
            options = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
        self._made_here.update(
            folders.publish(
                output_df, self.path, [*partition_cols, "writes"], **options
            )
        )

    def _read(
        self,
        partitions: Partitions,
        filter_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no keyed table at {self.path}")
        partition_filter = lit(True)
        if partitions is not None:
            value = col(self.partition)
            partition_filter = value.isin(list(set(partitions) - {None})) | (
                value.isNull() & lit(None in partitions)
            )
        compacted_paths, uncompacted_paths = [], []
        for partition_dir, ranges in self._listing(partitions).items():
            paths = [
                f"{partition_dir}/writes={write_range}"
                for write_range in _drop_superseded_ranges(ranges)
            ]
            (compacted_paths if len(paths) == 1 else uncompacted_paths).extend(paths)
        # A partition stored in a single directory already has unique keys, so it is read without a shuffle.
        rows = (
            filter_rows(self._scan(compacted_paths).where(partition_filter))
            if compacted_paths
            else self._scan([])
        )
        if uncompacted_paths:
            rows = rows.unionByName(
                self._winners(
                    filter_rows(self._scan(uncompacted_paths).where(partition_filter))
                )
            )
        return rows.where(~col("_deleted")).select(*self.schema.names)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self._stored_schema)
        rows = (
            self.spark.read.schema(self._stored_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if self.partition:
            rows = rows.withColumn(
                self.partition, coalesce(self.partition, "_odd_partition")
            )
        return rows.select(*self._stored_schema.names)

    def _winners(self, rows: DataFrame) -> DataFrame:
        dedup_keys = (
            self.key
            if self.partition in (None, *self.key)
            else [*self.key, self.partition]
        )
        return first_per_key(rows, dedup_keys, [*self.prefer, desc("_write")])

    def _listing(self, partitions: Partitions = None) -> dict[str, list[_WriteRange]]:
        """Map each existing partition directory to the write ranges it contains."""
        if not self.partition:
            patterns = ["writes=*"]
        else:
            dir_names = (
                {"*"}
                if partitions is None
                else set(map(_get_partition_dir_name, partitions))
            )
            patterns = [f"{self.partition}={name}/writes=*" for name in dir_names]
        ranges_by_dir = defaultdict(list)
        for relative_path in folders.find(self.spark, self.path, *patterns):
            partition_dir, _, range_str = f"{self.path}/{relative_path}".rpartition(
                "/writes="
            )
            ranges_by_dir[partition_dir].append(
                _WriteRange(*map(int, range_str.split("-")))
            )
        return ranges_by_dir

    def _compact_if_due(self, write_id: int) -> None:
        """Run tiered compaction: every 16th write merges the last 16, every 256th the last 256, and so on.

        Both the directory count per partition and write amplification grow only logarithmically with
        the number of writes.
        """
        while self._merges and self._merges[0].done():
            self._merges.pop(0).result()
        merge_size = 1
        while write_id % (merge_size * COMPACT_EVERY) == 0:
            merge_size *= COMPACT_EVERY
        if merge_size >= LARGE_MERGE:
            self._merges.append(
                self._merger.submit(
                    self._merge, None, _WriteRange(write_id - merge_size, write_id)
                )
            )
        elif merge_size > 1:
            self._merge(None, _WriteRange(write_id - merge_size, write_id))
            self._remove_own_superseded()

    def _remove_own_superseded(self) -> None:
        now = time.monotonic()
        for path in self._made_here.intersection(self.superseded_folders()):
            if now - self._superseded_at.setdefault(path, now) >= READ_GRACE_SECONDS:
                folders.remove_owned_dir(self.spark, path)
                self._made_here.remove(path)
                del self._superseded_at[path]

    def _merge(self, partitions: Partitions, target_range: _WriteRange) -> None:
        paths = []
        for partition_dir, ranges in self._listing(partitions).items():
            covered_ranges = [
                r
                for r in _drop_superseded_ranges(ranges)
                if target_range.after <= r.after < r.upto <= target_range.upto
            ]
            if len(covered_ranges) > 1:
                paths += [
                    f"{partition_dir}/writes={write_range}"
                    for write_range in covered_ranges
                ]
        if paths:
            # For large merges, keeping each key in one file is worth the sampling cost of range partitioning.
            self._publish(
                self._winners(self._scan(paths)),
                target_range,
                target_range.upto - target_range.after >= LARGE_MERGE,
            )
