"""Exactly-once counting for jobs whose deduplication state must outlive any watermark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstream.sources.keyed_table import KeyedTable


class SeenIds:
    """A persistent set of processed keys, used to detect duplicates no matter how late they arrive.

    ``key`` is the schema of the key columns and must include a numeric ``id``.
    """

    def __init__(self, spark: SparkSession, path: str, key: StructType):
        self._table = KeyedTable(spark, path, key, key.names, sorted_by="id").create()

    def seen(self, df: DataFrame) -> DataFrame:
        """Return the keys in ``df`` that are already recorded. Only the data pages around those ids are read."""
        return self._table.matching(df)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys have not been recorded. The keys in ``df`` must be unique."""
        return df.join(self.seen(df), self._table.key, "left_anti")

    def add(self, df: DataFrame) -> None:
        """Record the keys in ``df``. This must be the batch's last write, or a retry would skip its rows."""
        self._table.upsert(df)


def compute_updated_totals(
    increments: DataFrame,
    totals_table: KeyedTable,
    batch_name: str,
    *aggregations: Column
) -> DataFrame:
    """Return the rows to upsert into ``totals_table`` to add a batch's ``increments`` exactly once.

    Each row's ``batch`` column holds the name of the last batch that updated it, so a retried
    batch skips the rows it has already updated.
    """
    combined_df = increments.unionByName(
        totals_table.matching(increments), allowMissingColumns=True
    )
    totals_df = combined_df.groupBy(*totals_table.key).agg(
        *aggregations, F.max("batch").alias("batch")
    )
    return totals_df.where(~col("batch").eqNullSafe(batch_name)).withColumn(
        "batch", lit(batch_name)
    )
