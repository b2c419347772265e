"""An append-only Parquet table that writes each named batch exactly once."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillstream.operators.records import create_empty_df, select_schema
from tillstream.schemas import drop_fields
from tillstream.sources import folders

# Partition column derived from the batch name's date prefix, so callers need not supply it.
BATCH_DATE = "batch_date"


@dataclass(frozen=True)
class AppendTable:
    """A table stored in ``<path>/[<column>=<value>/...]batch=<name>/`` that other jobs can read as a stream.

    If the schema includes ``batch``, reads return each row's batch name in that column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def create(self) -> "AppendTable":
        """Create an empty table if it does not exist."""
        folders.create(self.spark, self.path)
        return self

    def holds(self, batch: str) -> bool:
        """Return whether ``batch`` has been committed. For unpartitioned tables only."""
        return folders.exists(self.spark, f"{self.path}/batch={batch}")

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df`` under the name ``batch``. Appending the same batch again is a no-op."""
        if not re.fullmatch("[A-Za-z0-9_-]+", batch):
            raise ValueError(
                f"a batch name consists of letters, digits, - and _, got {batch!r}"
            )
        batch_df = select_schema(df, drop_fields(self.schema, "batch")).withColumn(
            "batch", lit(batch)
        )
        if BATCH_DATE in self.partition_by:
            batch_df = batch_df.withColumn(BATCH_DATE, lit(batch[:10]).try_cast("date"))
        folders.publish(batch_df, self.path, [*self.partition_by, "batch"])

    def seal(self, batch: str) -> None:
        """Mark ``batch`` as committed, even if empty, so replays are ignored. For unpartitioned tables only."""
        folders.create(self.spark, f"{self.path}/batch={batch}")

    def read(self) -> DataFrame:
        """Read all rows appended so far. Raise ``FileNotFoundError`` if the table does not exist."""
        if not folders.exists(self.spark, self.path):
            raise FileNotFoundError(f"no table at {self.path}")
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Read one batch without listing the files of other batches."""
        pattern = "/".join(
            [*(f"{column}=*" for column in self.partition_by), f"batch={batch}"]
        )
        paths = [
            f"{self.path}/{relative_path}"
            for relative_path in folders.find(self.spark, self.path, pattern)
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)
