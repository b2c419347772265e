"""Skew-resistant window functions for keys too large for one task.

A window partitioned by device sends all views of a placeholder device ID to one task. This module
uses sampling to detect such hot keys and split them into contiguous ranges, called pieces, each
windowed by its own task. The state carried between pieces is one summary row per piece.
Other keys are not split, and the result never depends on the choice of split points.

For example, to number the seven rows of one hot key::

    piece                       0        1     2
    count within the piece      1 2 3    1 2   1 2     a window per piece
    offset from prior pieces    0        3     5       a window over one row per piece
    result                      1 2 3    4 5   6 7
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillstream.operators.buckets import with_bucket
from tillstream.session import materialize, get_parallelism

MAX_SPLIT_POINTS = 16_384
MIN_PIECE_ROWS = 20_000
_SPLIT_POINTS_PER_TASK = 8
_SAMPLES_PER_SPLIT_POINT = 32


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``key`` and sorted ascending by the ``order`` columns, which must have no ties."""

    pieces: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    hot_hashes: tuple[int, ...]
    has_copies: bool = False
    hot_pieces: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        copies: bool = False,
        sample_from: DataFrame | None = None,
    ) -> "Sequences":
        """Split the hot keys of ``rows`` into pieces; an empty ``key`` treats all rows as one hot key.

        A key is hot if it has over an eighth of a task's share of the rows, and at least
        ``MIN_PIECE_ROWS``.

        Args:
            copies: whether to drop exact duplicate rows. Deduplication reuses the scan's sort,
                unless one row has enough duplicates to fill a piece, in which case it runs up front.
            sample_from: a cheaper DataFrame with the same key distribution. Only its key and order
                columns are read.
        """
        key_hash = _key_hash(key)
        point = struct(key_hash.alias("_hash"), *order)
        points = (rows if sample_from is None else sample_from).select(
            point.alias("point")
        )
        split_points = _select_split_points(points, MIN_PIECE_ROWS if key else 1)
        hot_hashes = tuple(sorted({hot_hash for hot_hash, _ in split_points}))
        has_duplicate_splits = len(set(split_points)) < len(split_points)
        if copies and has_duplicate_splits:
            rows, copies = rows.distinct(), False

        def parse_points(json_points: list[str]) -> Column:
            return from_json(
                lit(f"[{','.join(json_points)}]"),
                ArrayType(points.schema["point"].dataType),
            )

        hot_point = when(key_hash.isin(list(hot_hashes)), point)
        pieces = with_bucket(
            rows,
            "_piece",
            hot_point,
            [json_point for _, json_point in split_points],
            parse_points,
        )
        return cls(pieces, tuple(key), tuple(order), hot_hashes, copies)

    @property
    def rows(self) -> DataFrame:
        """The rows, with every column added so far."""
        return self._without_copies(self.pieces).drop("_piece")

    def where(self, condition: Column) -> "Sequences":
        """Filter the rows, so that later scans see only those matching ``condition``."""
        return self._mapped(lambda pieces: pieces.where(condition))

    def with_hot_keys_stored(self) -> "Sequences":
        """Materialize the rows of any hot keys. Call this before chaining several scans.

        Each scan then computes the state carried between pieces from the materialized rows.
        Otherwise every scan doubles the number of times the input is read.
        """
        return (
            replace(self, hot_pieces=materialize(self.pieces.where(self._is_hot)))
            if self.hot_hashes
            else self
        )

    def scan(
        self,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
    ) -> "Sequences":
        """Add window columns. Consecutive scans share one shuffle and one sort.

        Args:
            previous: the previous row's value (lag); null on a key's first row.
            following: the next row's value (lead); null on a key's last row.
            latest: the last non-null value up to and including the current row (forward fill).
            totals: the running sum up to and including the current row, treating null as 0.
        """
        measures = [
            *(
                _AdjacentValue(name, value, -1)
                for name, value in (previous or {}).items()
            ),
            *(
                _AdjacentValue(name, value, 1)
                for name, value in (following or {}).items()
            ),
            *(_LastNonNull(name, value) for name, value in (latest or {}).items()),
            *(_RunningSum(name, value) for name, value in (totals or {}).items()),
        ]
        carry_df = None
        if self.hot_hashes:
            source = self.pieces if self.hot_pieces is None else self.hot_pieces
            # Duplicates only affect totals. The broadcast has one row per hot-key piece, at most 2 * MAX_SPLIT_POINTS.
            carry_df = broadcast(
                self._carried(
                    self._without_copies(source) if totals else source, measures
                )
            )

        def add_measures(pieces: DataFrame) -> DataFrame:
            local_cols = {m.name: m.within_piece(self._within_piece) for m in measures}
            df, carry_cols = self._without_copies(pieces).withColumns(
                local_cols
            ), dict.fromkeys(local_cols, lit(None))
            if carry_df is not None:
                condition = [
                    col(name).eqNullSafe(col(f"_carried.{name}"))
                    for name in (*self.key, "_piece")
                ]
                df = df.join(carry_df, condition, "left")
                carry_cols = {name: col(f"_carried.{name}") for name in local_cols}
            combined = {
                m.name: m.combine(col(m.name), carry_cols[m.name]) for m in measures
            }
            return df.withColumns(combined).drop("_carried")

        return replace(self._mapped(add_measures), has_copies=False)

    def _mapped(self, transform: Callable[[DataFrame], DataFrame]) -> "Sequences":
        hot_pieces = None if self.hot_pieces is None else transform(self.hot_pieces)
        return replace(self, pieces=transform(self.pieces), hot_pieces=hot_pieces)

    @property
    def _is_hot(self) -> Column:
        return _key_hash(self.key).isin(*self.hot_hashes)

    @property
    def _within_piece(self) -> WindowSpec:
        return Window.partitionBy(*self.key, "_piece").orderBy(*self.order)

    def _without_copies(self, pieces: DataFrame) -> DataFrame:
        if not self.has_copies:
            return pieces
        position = struct(*self.order)
        flagged = pieces.withColumn(
            "_copy", lag(position).over(self._within_piece).eqNullSafe(position)
        )
        return flagged.where(~col("_copy")).drop("_copy")

    def _carried(self, pieces: DataFrame, measures: Sequence["_Measure"]) -> DataFrame:
        """Compute the state carried into each piece of a hot key from the key's other pieces."""
        hot_rows = pieces.where(self._is_hot)
        position = struct(*self.order)
        summaries = hot_rows.groupBy(*self.key, "_piece").agg(
            F.min(_key_hash(self.key)).alias("_hash"),
            *(m.of_piece(position).alias(m.name) for m in measures),
        )
        window = Window.partitionBy("_hash", *self.key).orderBy("_piece")
        carry_cols = (
            m.across_pieces(col(m.name), window).alias(m.name) for m in measures
        )
        return summaries.select(
            struct(*self.key, "_piece", *carry_cols).alias("_carried")
        )


def _key_hash(key: Sequence[str]) -> Column:
    return xxhash64(lit(0), *key)


def _select_split_points(
    points: DataFrame, min_piece_rows: int
) -> list[tuple[int, str]]:
    """Return every 32nd sampled point per key as sorted (key hash, JSON) pairs, up to ``MAX_SPLIT_POINTS``."""
    total_rows = points.count()
    num_tasks = get_parallelism(points.sparkSession)
    rows_per_piece = max(
        total_rows / min(num_tasks * _SPLIT_POINTS_PER_TASK, MAX_SPLIT_POINTS // 2),
        min_piece_rows,
        _SAMPLES_PER_SPLIT_POINT,
    )
    if total_rows < rows_per_piece:
        return []
    sample = points.sample(_SAMPLES_PER_SPLIT_POINT / rows_per_piece, seed=0)
    row_number = F.row_number().over(Window.partitionBy("point._hash").orderBy("point"))
    split_points = sample.withColumn("nth", row_number).where(
        col("nth") % _SAMPLES_PER_SPLIT_POINT == 0
    )
    return (
        split_points.orderBy("point")
        .select("point._hash", to_json("point"))
        .take(MAX_SPLIT_POINTS)
    )


@dataclass(frozen=True)
class _Measure(ABC):
    """A window function over ``value`` that can be computed per piece and merged into the column ``name``."""

    name: str
    value: Column

    @abstractmethod
    def within_piece(self, window: WindowSpec) -> Column:
        """Compute a row's local result, using only its own piece."""

    @abstractmethod
    def of_piece(self, position: Column) -> Column:
        """Aggregate a piece into the summary that other pieces need."""

    @abstractmethod
    def across_pieces(self, summary: Column, window: WindowSpec) -> Column:
        """Compute the value carried into a piece from the summaries of the key's other pieces."""

    @abstractmethod
    def combine(self, local: Column, carry: Column) -> Column:
        """Merge the local result and the carried value into a row's final result."""


@dataclass(frozen=True)
class _AdjacentValue(_Measure):
    """A lag or lead value, wrapped in a struct to distinguish a null value from a missing row."""

    offset: int

    def within_piece(self, window: WindowSpec) -> Column:
        return lead(self._boxed(), self.offset).over(window)

    def of_piece(self, position: Column) -> Column:
        return (max_by if self.offset < 0 else min_by)(self._boxed(), position)

    def across_pieces(self, summary: Column, window: WindowSpec) -> Column:
        return lead(summary, self.offset).over(window)

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, carry)["value"]

    def _boxed(self) -> Column:
        return struct(self.value.alias("value"))


class _LastNonNull(_Measure):
    """The last non-null value (forward fill)."""

    def within_piece(self, window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def of_piece(self, position: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), position))

    def across_pieces(self, summary: Column, window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, carry)


class _RunningSum(_Measure):
    """A running sum."""

    def within_piece(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def of_piece(self, position: Column) -> Column:
        return F.sum(self.value)

    def across_pieces(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, lit(0)) + coalesce(carry, lit(0))
