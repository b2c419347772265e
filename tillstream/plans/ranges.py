"""Dashboard reporting periods: the last 1, 7 or 30 days before a given date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, explode, lit

from tillstream.functions.calendar import (
    SHOP_TIMEZONE,
    day_or_today,
    day_start_ms,
    parse_date_prefix,
    local_date,
)
from tillstream.operators.records import create_values_df
from tillstream.plans.activity import filter_by_date_range

DEFAULT_DAYS = 7

Days = int | Sequence[int | None] | None


@dataclass(frozen=True)
class Ranges:
    """Reporting periods of ``spans`` days, all ending on the day before ``as_of``.

    A row's ``age`` is the number of days from its date to ``as_of``. Reports aggregate by age first and
    then fan out to the periods, so multiple periods need only one scan of the longest.
    """

    as_of: date
    spans: tuple[int, ...]
    zone: str = SHOP_TIMEZONE

    @classmethod
    def before(
        cls, as_of: str | date | None, days: Days = None, zone: str = SHOP_TIMEZONE
    ) -> "Ranges":
        """Create one or more periods. A length that is missing or below 1 defaults to seven days."""
        requested_spans = (
            days if isinstance(days, Sequence) and days else [days or None]
        )
        spans = {
            span if span is not None and span >= 1 else DEFAULT_DAYS
            for span in requested_spans
        }
        return cls(day_or_today(as_of, zone), tuple(sorted(spans)), zone)

    @property
    def first_day(self) -> date:
        """The first day of the longest period."""
        return self.as_of - timedelta(days=max(self.spans))

    @property
    def last_day(self) -> date:
        """The last day of every period."""
        return self.as_of - timedelta(days=1)

    @property
    def start_ms(self) -> int:
        """The start of the longest period, in epoch milliseconds."""
        return day_start_ms(self.first_day, self.zone)

    def age(self, day: Column) -> Column:
        """Return the number of days from ``day`` to ``as_of``."""
        return datediff(lit(self.as_of), day)

    def age_at(self, ts: Column) -> Column:
        """Return the age in days of the local date of ``ts`` (epoch milliseconds)."""
        return self.age(local_date(ts, self.zone))

    def views(self, views: DataFrame) -> DataFrame:
        """Filter views to the longest period and add an ``age`` column."""
        return filter_by_date_range(
            views, self.first_day, self.last_day, self.zone
        ).withColumn("age", self.age_at(col("ts")))

    def orders(self, headers: DataFrame) -> DataFrame:
        """Filter headers to the longest period by the date prefix of ``create_time`` and add an ``age`` column."""
        create_time = col("create_time")
        headers_in_range = headers.where(
            (create_time >= str(self.first_day)) & (create_time < str(self.as_of))
        )
        return headers_in_range.withColumn(
            "age", self.age(parse_date_prefix(create_time))
        ).where(col("age").isNotNull())

    def each(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per period, adding the period length as ``days``."""
        return df.withColumn("days", explode(lit(list(self.spans))))

    def fan_out(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every period that includes its ``age``."""
        return self.each(df).where(col("age").between(1, col("days")))

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per period, so reports can include periods with no data."""
        return create_values_df(spark, "days", self.spans)
