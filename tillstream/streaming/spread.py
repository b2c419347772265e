"""Key salting for one-to-many stream-stream joins, where Spark cannot handle skew automatically."""

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from tillstream.session import get_parallelism
from tillstream.sources import folders

MIN_SLOT_ROWS = 5_000
_SALT_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class Spread:
    """Salting configuration: the number of salt buckets (slots) for each join key.

    Each row on the "many" side goes to one bucket, and the row on the "one" side is replicated to all of them.

    Args:
        usual: the default bucket count, used for keys not listed in ``hot``.
        hot: ``(key, bucket count)`` pairs for hot keys.
    """

    usual: int
    hot: tuple[tuple[int, int], ...] = ()

    def __post_init__(self):
        if self.usual < 1:
            raise ValueError(f"a key needs at least one slot, got {self.usual}")

    @classmethod
    def fitted(cls, archive: DataFrame, key: str) -> "Spread":
        """Build a configuration that salts only the hot keys in ``archive``, in proportion to their row counts.

        Only the largest keys are listed, up to eight per task. A key beyond that limit holds less than
        an eighth of a task's share of the rows.
        """
        limit = _SALT_BUCKETS_PER_TASK * get_parallelism(archive.sparkSession)
        key_counts = (
            archive.dropna(subset=key)
            .groupBy(key)
            .count()
            .where(col("count") > MIN_SLOT_ROWS)
        )
        hot_keys = key_counts.orderBy(desc("count"), key).take(limit)
        return cls(
            1,
            tuple(
                (key_value, min(math.ceil(row_count / MIN_SLOT_ROWS), limit))
                for key_value, row_count in hot_keys
            ),
        )

    def pinned(self, spark: SparkSession, progress: str) -> "Spread":
        """Return the configuration saved in the checkpoint directory ``progress``, saving this one on the first run.

        Changing the salting after a restart would make rows already in the join state miss their matches.
        """
        default_buckets, hot_key_buckets = folders.read_or_init_json_value(
            spark, f"{progress}/spread.json", astuple(self)
        )
        return Spread(default_buckets, tuple(map(tuple, hot_key_buckets)))

    def slot_count(self, key: Column) -> Column:
        """Return the number of salt buckets for ``key``."""
        if not self.hot:
            return lit(self.usual)
        hot_keys, bucket_counts = map(list, zip(*self.hot))
        bucket_count_by_key = map_from_arrays(
            lit(hot_keys).cast("array<long>"), lit(bucket_counts)
        )
        return when(key.isin(hot_keys), bucket_count_by_key[key]).otherwise(self.usual)

    def one_slot(self, key: Column, row_id: Column) -> Column:
        """Return the salt for a row on the "many" side. Null keys never match, so they can take any salt."""
        return when(key.isNull(), F.hash(row_id)).otherwise(
            pmod(F.hash(row_id), self.slot_count(key))
        )

    def every_slot(self, key: Column) -> Column:
        """Explode a row on the "one" side into one row per salt bucket of its key."""
        return explode(sequence(lit(0), self.slot_count(key) - 1))
