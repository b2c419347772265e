"""Reports on the raw behaviour log. Records are deduplicated by payload."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    inline_outer,
    lit,
    sha2,
    struct,
    transform,
    try_add,
    unhex,
    when,
)

from tillstream.functions.calendar import MINUTE_MS
from tillstream.operators.joins import as_of_join, lookup
from tillstream.plans.logs import (
    filter_valid_with_section,
    parse_integer_or_zero,
    parse_logs,
)
from tillstream.session import materialize

PRODUCT_PAGE = "good_detail"


def _deduplicate_by_payload(logs: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` once per distinct payload, shuffling its SHA-256 digest instead of the full text."""
    digest = unhex(sha2("payload", 256)).alias("_digest")
    return (
        logs.select(digest, *(value.alias(name) for name, value in columns.items()))
        .distinct()
        .drop("_digest")
    )


def _references_sku(element: Column) -> Column:
    return (element["item_type"] == "sku_id") & element["item"].isNotNull()


def compute_error_rates(messages: DataFrame) -> DataFrame:
    """Compute the percentage of records that report an error, per app version and operating system."""
    logs = parse_logs(messages, ["common"])
    parseable_logs = logs.where(
        ~coalesce("reason", lit("")).isin("empty", "not_object")
    )
    is_error = col("reason").eqNullSafe("error")
    records = _deduplicate_by_payload(
        parseable_logs,
        version_code=col("common.vc"),
        operate_system=col("common.os"),
        failed=is_error,
        failing_device=when(is_error, col("common.mid")),
    )
    return records.groupBy("version_code", "operate_system").agg(
        count("*").alias("records"),
        count_if("failed").alias("errors"),
        (100.0 * count_if("failed") / count("*")).alias("error_pct"),
        count_distinct("failing_device").alias("error_devices"),
    )


def summarize_launch_ads(messages: DataFrame) -> DataFrame:
    """Aggregate launches, devices, skips and mean loading time per launch ad and entry point."""
    launches = _deduplicate_by_payload(
        filter_valid_with_section(parse_logs(messages, ["common", "start"]), "start"),
        open_ad_id=col("start.open_ad_id"),
        entry=col("start.entry"),
        mid=col("common.mid"),
        skipped=parse_integer_or_zero(col("start.open_ad_skip_ms")) > 0,
        loading_ms=parse_integer_or_zero(col("start.loading_time")),
    )
    return launches.groupBy("open_ad_id", "entry").agg(
        count("*").alias("launches"),
        count_distinct("mid").alias("devices"),
        count_if("skipped").alias("skipped"),
        avg("loading_ms").alias("mean_loading_ms"),
    )


def compute_click_through_rates(
    messages: DataFrame, attribution_window_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Compute the click-through rate per display type and position.

    An impression counts as clicked if the same device's latest view of the product, as of the end
    of the attribution window, is later than the impression. This needs a single as-of join, whereas
    a range join would pair all impressions and views of a high-traffic device.
    """
    logs = parse_logs(messages, ["common", "page", "displays"])
    attributable_logs = filter_valid_with_section(logs, "page").where(
        col("common.mid").isNotNull() & col("ts").isNotNull()
    )
    records = materialize(
        _deduplicate_by_payload(
            attributable_logs,
            mid=col("common.mid"),
            ts=col("ts"),
            opened=when(col("page.page_id") == PRODUCT_PAGE, col("page.item")),
            shown=F.filter("displays", _references_sku),
        )
    )
    window_end = coalesce(try_add("ts", lit(attribution_window_ms)), lit(2**63 - 1))
    impressions = records.select("mid", "ts", inline("shown")).select(
        "mid",
        "item",
        window_end.alias("at"),
        "ts",
        "display_type",
        col("order").alias("display_order"),
    )
    product_views = records.select(
        "mid", col("opened").alias("item"), col("ts").alias("at"), "ts"
    )
    joined = as_of_join(impressions, product_views, ["mid", "item"], ["at"], "opening")
    click_count = count_if(col("opening.ts") > col("ts"))
    return joined.groupBy("display_type", "display_order").agg(
        count("*").alias("impressions"),
        click_count.alias("clicked"),
        (100.0 * click_count / count("*")).alias("click_pct"),
    )


def compute_product_engagement(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Count impressions, product page views, cart adds and favourites per product."""

    def extract_events(
        elements: Column, get_measure: Callable[[Column], Column]
    ) -> Column:
        sku_elements = F.filter(elements, _references_sku)
        events = transform(
            sku_elements,
            lambda e: struct(e["item"].alias("item"), get_measure(e).alias("measure")),
        )
        return coalesce(events, array())

    def get_action_measure(action: Column) -> Column:
        action_id = action["action_id"]
        return when(action_id == "cart_add", "cart_adds").when(
            action_id == "favor_add", "favourites"
        )

    record_events = concat(
        extract_events(col("displays"), lambda _: lit("impressions")),
        extract_events(
            array("page"), lambda page: when(page["page_id"] == PRODUCT_PAGE, "views")
        ),
        extract_events(col("actions"), get_action_measure),
    )
    measures = ("impressions", "views", "cart_adds", "favourites")
    logs = parse_logs(messages, ["page", "displays", "actions"])
    counts = (
        _deduplicate_by_payload(
            filter_valid_with_section(logs, "page"), events=record_events
        )
        .select(inline_outer("events"))
        .where(col("measure").isNotNull())
        .groupBy("item")
        .agg(*(count_if(col("measure") == name).alias(name) for name in measures))
    )
    brands = products.select(
        col("id").cast("string").alias("item"), col("tm_name").alias("brand")
    )
    return lookup(counts, brands, "item").select("item", "brand", *measures)
