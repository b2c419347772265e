"""Top-k per key, global ranking and pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.operators.sequences import Sequences

# For ranks up to this threshold, Spark applies the per-group limit in each task before the shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000
# Pages that end within this many rows use a top-k; deeper pages use a distributed ranking.
_MAX_SHALLOW_PAGE_ROWS = 10_000


def top_k_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``rank_col``.

    Each task keeps only its local top ``k`` per key before the shuffle (``WindowGroupLimit`` in the
    plan), so even a hot key shuffles at most ``k`` rows per task.
    """
    if k < 1:
        raise ValueError(f"the number of rows must be at least 1, got {k}")

    def keep_top_k(candidates: DataFrame, *partition_cols: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).where(col(rank_col) <= k)

    if k > _WINDOW_GROUP_LIMIT_THRESHOLD:
        df = keep_top_k(df, *key, pmod(xxhash64(*df.columns), 256))
    return keep_top_k(df, *key)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key by ``order``, reducing within each task before the shuffle."""
    return top_k_per_key(df, key, order, 1, "_place").drop("_place")


def descending_sort_keys(value: Column) -> list[Column]:
    """Return ascending sort keys that order a numeric column from highest to lowest, nulls last."""
    return [value.isNull(), -value]


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], rank_col: str = "hit_rank"
) -> DataFrame:
    """Add consecutive row numbers from 1 by ascending ``order``, avoiding a single-partition sort.

    ``order`` must have no ties. ``df`` is read more than once, so materialize it if it is expensive.
    """
    sort_keys = {f"_order{index}": column for index, column in enumerate(order)}
    ranked = Sequences.of(df.withColumns(sort_keys), [], list(sort_keys)).scan(
        totals={rank_col: lit(1)}
    )
    return ranked.rows.drop(*sort_keys)


def paginate(
    df: DataFrame,
    order: Sequence[Column],
    skip: int,
    size: int,
    rank_col: str = "hit_rank",
) -> DataFrame:
    """Return rows ``skip + 1`` to ``skip + size`` by ascending ``order``, each with its global rank."""
    if skip < 0 or size < 1:
        raise ValueError(
            f"a page needs skip >= 0 and size >= 1, got skip {skip} and size {size}"
        )
    end = skip + size
    if end > _MAX_SHALLOW_PAGE_ROWS:
        return with_global_row_number(df, order, rank_col).where(
            col(rank_col).between(skip + 1, end)
        )
    sort_keys = [column.alias(f"_order{index}") for index, column in enumerate(order)]
    sorted_rows = sort_array(
        collect_list(struct(*sort_keys, struct(*df.columns).alias("row")))
    )
    top_rows = df.orderBy(*order).limit(end).agg(sorted_rows.alias("rows"))
    page = top_rows.select(posexplode("rows.row").alias("index", "row")).where(
        col("index") >= skip
    )
    return page.select("row.*", (col("index") + 1).cast("long").alias(rank_col))
