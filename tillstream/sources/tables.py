"""Read the warehouse's input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.records import ensure_parallelism
from tillstream.schemas import INPUT_TABLES, MESSAGE_ID_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archived topic with enough partitions to parse its messages on all cores."""
    return ensure_parallelism(read_table(spark, data_dir, name), MESSAGE_ID_COLUMNS)
