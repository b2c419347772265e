"""Serving layer that answers live dashboard queries from the warehouse tables.

Each query reads only the date partitions it needs. A missing partition is treated as empty; a
missing table, any other read failure or an invalid argument raises an exception.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.calendar import parse_day
from tillstream.operators.search import SearchResult
from tillstream.plans import activity, orders, sales
from tillstream.plans.sales import PAGE_SIZE
from tillstream.warehouse.tables import daily_active_table, wide_order_table

GROUPINGS = {"gender": sales.by_gender, "age": sales.by_age_band}


@dataclass(frozen=True)
class Dashboard:
    """Dashboard queries over the daily-active and wide order tables under ``target``."""

    spark: SparkSession
    target: str

    def actives(self, *days: str | date) -> DataFrame:
        """Return the daily-active rows for the given days."""
        partitions = [str(parse_day(day)) for day in days]
        return daily_active_table(self.spark, self.target).read(partitions)

    def order_lines(self, day: str | date) -> DataFrame:
        """Return the wide rows for orders placed on ``day``."""
        return self._stored_lines(day).drop("missing")

    def activity(self, day: str | date) -> DataFrame:
        """Return the active device count for ``day``, with 24 hourly counts for it and for the previous day."""
        report_date = parse_day(day)
        return activity.compare_with_previous_day(
            self.actives(report_date, report_date - timedelta(days=1)), report_date
        )

    def sales(self, day: str | date, phrase: str, grouping: str) -> DataFrame:
        """Return the day's revenue from order lines matching ``phrase``, grouped by ``gender`` or ``age`` band."""
        if grouping not in GROUPINGS:
            raise ValueError(
                f"the grouping is one of {sorted(GROUPINGS)}, got {grouping!r}"
            )
        return GROUPINGS[grouping](sales.matching(self.order_lines(day), phrase))

    def sales_by_fields(self, day: str | date, phrase: str, *fields: str) -> DataFrame:
        """Like :meth:`sales`, but group by any wide order columns and return the top 100 values by line count.

        An order line with a missing source value is excluded from that field's aggregation.
        """
        return sales.aggregate_by_fields(
            sales.matching(orders.with_nulls_restored(self._stored_lines(day)), phrase),
            fields,
        )

    def search(
        self, day: str | date, phrase: str, page_no: int = 1, page_size: int = PAGE_SIZE
    ) -> SearchResult:
        """Return a page of the day's matching order lines. A page past the end is empty but still reports the total."""
        return sales.get_detail_page(self.order_lines(day), phrase, page_no, page_size)

    def search_words(
        self,
        day: str | date,
        phrase: str,
        dictionary_df: DataFrame,
        segmentation: str = "fine",
        page_no: int = 1,
        page_size: int = PAGE_SIZE,
    ) -> SearchResult:
        """Like :meth:`search`, but match whole Chinese words from the dictionary's ``word`` column, newest line first."""
        return sales.get_word_search_page(
            self.order_lines(day),
            phrase,
            dictionary_df,
            segmentation,
            page_no,
            page_size,
        )

    def _stored_lines(self, day: str | date) -> DataFrame:
        partitions = [str(parse_day(day))]
        return wide_order_table(self.spark, self.target).read(partitions)
