"""Approximate active device counts over any period, using one small HyperLogLog sketch per day."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType

from tillstream.functions.calendar import SHOP_TIMEZONE, local_date
from tillstream.operators.records import create_single_row_df
from tillstream.plans.activity import filter_entry_views
from tillstream.schemas import build_schema
from tillstream.sources.keyed_table import KeyedTable

# 2^15 registers: at most 32 KiB a day, for a standard error of about 0.6%.
_REGISTER_BITS = 15
PERIODS = {"dau": 1, "wau": 7, "mau": 30}


class ActiveDeviceSketches:
    """Daily HyperLogLog sketches of active devices, stored under ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        schema = build_schema(day=DateType(), sketch=BinaryType())
        self._table = KeyedTable(
            spark, f"{target}/active_sketches", schema, ["day"]
        ).create()

    def add(self, views_df: DataFrame, timezone: str = SHOP_TIMEZONE) -> None:
        """Merge page views into the daily sketches. Adding the same devices again does not double-count them."""
        # Hash the id because the sketch ignores empty strings, which are valid device ids.
        sketch_agg = hll_sketch_agg(xxhash64("mid"), _REGISTER_BITS).alias("sketch")
        new_sketches_df = (
            filter_entry_views(views_df)
            .groupBy(local_date(col("ts"), timezone).alias("day"))
            .agg(sketch_agg)
        )
        combined_df = new_sketches_df.withColumn("fresh", lit(True)).unionByName(
            self._table.read(), allowMissingColumns=True
        )
        merged_df = combined_df.groupBy("day").agg(
            hll_union_agg("sketch").alias("sketch"), bool_or("fresh").alias("fresh")
        )
        self._table.upsert(merged_df.where("fresh"))

    def rolling(
        self, start_date: date, end_date: date, periods: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Estimate active devices over each trailing window for every day from ``start_date`` through ``end_date``."""
        periods = periods or PERIODS
        day_offset = explode(sequence(lit(0), lit(max(periods.values()) - 1)))
        exploded_df = (
            self._table.read()
            .withColumn("ahead", day_offset)
            .withColumn("end", date_add("day", col("ahead")))
        )
        estimates = (
            hll_sketch_estimate(
                hll_union_agg(when(col("ahead") < window_days, col("sketch")), True)
            ).alias(name)
            for name, window_days in periods.items()
        )
        counts_df = (
            exploded_df.where(col("end").between(start_date, end_date))
            .groupBy("end")
            .agg(*estimates)
        )
        date_spine_df = create_single_row_df(self._table.spark).select(
            explode(sequence(lit(start_date), lit(end_date))).alias("end")
        )
        return (
            date_spine_df.join(counts_df, "end", "left")
            .select(col("end").cast("string").alias("dt"), *periods)
            .fillna(0)
        )
