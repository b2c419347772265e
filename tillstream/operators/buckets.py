"""Dealing rows into the ranges between sorted bounds."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when


def with_bucket(
    rows: DataFrame,
    name: str,
    point: Column,
    bounds: list,
    as_array: Callable[[list], Column] = lit,
) -> DataFrame:
    """Add how many of the sorted ``bounds`` lie at or before each row's point; 0 for a null point.

    This is a binary search with one projection per step, which keeps it in generated code. Each
    step finds one more bit of the count. ``as_array`` turns some of the bounds into a constant array.
    """
    rows = rows.withColumns({"_point": point, name: lit(0)})
    so_far = col(name)
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = as_array(bounds[2**bit - 1 :: 2 ** (bit + 1)])
        rows = rows.withColumn(
            name,
            2 * so_far + when(get(pivots, so_far) <= col("_point"), 1).otherwise(0),
        )
    return rows.drop("_point")
