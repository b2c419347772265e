"""Queries that search order lines by product title."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.search import count_terms
from tillstream.operators.segmentation import learn_dictionary
from tillstream.plans import sales
from tillstream.plans.dimensions import Dimensions
from tillstream.queries.defaults import AS_OF, CATEGORY_PHRASE, ITEM_PHRASE, SALE_DAY
from tillstream.session import materialize, create_scratch_dir
from tillstream.sources import folders
from tillstream.sources.tables import table_path
from tillstream.warehouse.backfill import backfill_wide_orders
from tillstream.warehouse.inputs import read_input, read_inputs
from tillstream.warehouse.serving import Dashboard


def _build_dashboard(
    spark: SparkSession, data_dir: str, day: str | date, *dimension_tables: str
) -> Dashboard:
    """Backfill a wide order table for ``day`` and return a dashboard that reads from it."""
    target = create_scratch_dir(spark)
    headers, lines, *dimensions = read_inputs(
        spark, data_dir, "order_info", "order_detail", *dimension_tables
    )
    backfill_wide_orders(headers, lines, target, Dimensions(*dimensions), AS_OF, day)
    return Dashboard(spark, target)


def sales_by_gender(
    spark: SparkSession,
    data_dir: str,
    day: str | date = SALE_DAY,
    phrase: str = ITEM_PHRASE,
) -> DataFrame:
    """Return one day's revenue from order lines matching ``phrase``, grouped by buyer gender."""
    return _build_dashboard(spark, data_dir, day, "user_info").sales(
        day, phrase, "gender"
    )


def sales_by_age_band(
    spark: SparkSession,
    data_dir: str,
    day: str | date = SALE_DAY,
    phrase: str = ITEM_PHRASE,
) -> DataFrame:
    """Return one day's revenue from order lines matching ``phrase``, grouped into three buyer age bands."""
    return _build_dashboard(spark, data_dir, day, "user_info").sales(day, phrase, "age")


def sales_by_field(
    spark: SparkSession,
    data_dir: str,
    day: str | date = SALE_DAY,
    phrase: str = CATEGORY_PHRASE,
    fields: Sequence[str] = ("sku_id", "user_id", "province_id"),
) -> DataFrame:
    """Return one day's revenue from matching order lines for each field's top 100 values by line count."""
    return _build_dashboard(
        spark, data_dir, day, "user_info", "base_province"
    ).sales_by_fields(day, phrase, *fields)


def detail_by_item(
    spark: SparkSession,
    data_dir: str,
    day: str | date = SALE_DAY,
    phrase: str = ITEM_PHRASE,
    page_no: int = 1,
    page_size: int = sales.PAGE_SIZE,
) -> DataFrame:
    """Return one page of a day's matching order lines by relevance, with highlights and the exact hit count."""
    return (
        _build_dashboard(spark, data_dir, day, "user_info", "base_province")
        .search(day, phrase, page_no, page_size)
        .rows
    )


def item_hits_export(
    spark: SparkSession, data_dir: str, phrase: str = ITEM_PHRASE
) -> DataFrame:
    """Return every page of an order line search across all days, sorted by price and highlighted."""
    return sales.paginate_matching_lines(
        read_input(spark, data_dir, "order_detail"), phrase
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and total occurrences of each token in the order line titles."""
    lines = (
        read_input(spark, data_dir, "order_detail").select("id", "sku_name").distinct()
    )
    return count_terms(lines, "sku_name").withColumnRenamed("row_count", "line_count")


def search_phrase_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user search phrase with the count and revenue of its matching order lines."""
    return sales.compare_searches_with_sales(
        *read_inputs(spark, data_dir, "page_log", "order_detail")
    )


def dictionary_word_search(
    spark: SparkSession,
    data_dir: str,
    phrase: str = "岚舟手机",
    dictionary: str | None = None,
) -> DataFrame:
    """Search order lines using coarse- and fine-grained Chinese word segmentation.

    ``dictionary`` is the path to a Parquet table with a ``word`` column. It defaults to the input
    table ``word_list``. If that table does not exist, the dictionary is learned from the titles.
    """
    lines = read_input(spark, data_dir, "order_detail")
    word_list_path = table_path(data_dir, "word_list")
    if dictionary or folders.exists(spark, word_list_path):
        return sales.search_by_words(
            lines, phrase, spark.read.parquet(dictionary or word_list_path)
        )
    return sales.search_by_words(
        lines, phrase, materialize(learn_dictionary(lines, "sku_name"))
    )
