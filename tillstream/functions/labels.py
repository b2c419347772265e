"""Names and labels that the shop's dashboards and downstream consumers expect."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, upper, when

# Chart labels: female, male, the three age bands (under 20, 20 to 29, 30 and over) and "other".
FEMALE, MALE = "女", "男"
AGE_BANDS = ("20岁以下", "20到29岁", "30岁以上")
OTHER = "其他"


def gender_label(gender: Column) -> Column:
    """Map ``F`` and ``M`` (exact match) to chart labels, leaving other values unchanged."""
    return when(gender == "F", FEMALE).when(gender == "M", MALE).otherwise(gender)


def age_band(age: Column) -> Column:
    """Return the age band's chart label, or null if the age is null."""
    under_twenty, twenties, thirty_plus = AGE_BANDS
    return (
        when(age < 20, under_twenty)
        .when(age < 30, twenties)
        .when(age >= 30, thirty_plus)
    )


def fact_output_name(table: Column, op: Column) -> Column:
    """Build the output name that a fact table change is routed to, such as ``DWD_ORDER_INFO_I``."""
    return concat(lit("DWD_"), upper(table), lit("_"), op)


def dimension_key(table: Column, row_id: Column) -> Column:
    """The key of a dimension entry, such as ``DIM:USER_INFO:7``; null without an id."""
    return concat(lit("DIM:"), upper(table), lit(":"), row_id)
