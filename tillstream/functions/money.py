"""Monetary helpers. Amounts are summed in whole cents so that totals do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def to_cents(amount_col: str) -> Column:
    """Convert an amount column to whole cents, leaving precision headroom for sums.

    Null amounts become 0. Results over 24 digits overflow to null.
    """
    return F.round(coalesce(col(amount_col), lit(0.0)) * 100).try_cast("decimal(24, 0)")


def money_sum(amount_col: str) -> Column:
    """Return an aggregate expression for the exact sum of an amount column, or 0 for empty input.

    Amounts that overflow :func:`to_cents` are too large to have cent precision, so they are summed as is.
    """
    exact_sum = F.sum(to_cents(amount_col)).cast("double") / 100
    overflow_sum = F.sum(when(to_cents(amount_col).isNull(), col(amount_col)))
    return coalesce(exact_sum, lit(0.0)) + coalesce(overflow_sum, lit(0.0))
