"""Commands that run dashboard queries against the serving tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.search import SearchResult
from tillstream.plans.sales import PAGE_SIZE
from tillstream.warehouse.serving import Dashboard


def activity(spark: SparkSession, target: str, day: str) -> DataFrame:
    """Return active device counts by hour for the given day and the previous day."""
    return Dashboard(spark, target).activity(day)


def sales(
    spark: SparkSession, target: str, day: str, phrase: str, grouping: str
) -> DataFrame:
    """Return a day's revenue from order lines matching a phrase, grouped by gender or age band."""
    return Dashboard(spark, target).sales(day, phrase, grouping)


def sales_by_fields(
    spark: SparkSession, target: str, day: str, phrase: str, fields: Sequence[str]
) -> DataFrame:
    """Return a day's revenue from order lines matching a phrase, grouped by each given wide table column."""
    return Dashboard(spark, target).sales_by_fields(day, phrase, *fields)


def search(
    spark: SparkSession,
    target: str,
    day: str,
    phrase: str,
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
) -> SearchResult:
    """Return one page of a day's matching order lines and the total hit count."""
    return Dashboard(spark, target).search(day, phrase, page_no, page_size)


def search_words(
    spark: SparkSession,
    target: str,
    day: str,
    phrase: str,
    dictionary: str,
    segmentation: str = "fine",
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
) -> SearchResult:
    """Return one page of a day's order lines matching the phrase's whole words, tokenized with a Parquet dictionary."""
    dictionary_df = spark.read.parquet(dictionary)
    return Dashboard(spark, target).search_words(
        day, phrase, dictionary_df, segmentation, page_no, page_size
    )
