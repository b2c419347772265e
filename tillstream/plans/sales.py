"""Search order lines and aggregate the revenue of matching lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sha2,
    size,
    sort_array,
    unhex,
    when,
)

from tillstream.functions import labels, text
from tillstream.functions.money import money_sum
from tillstream.operators.containment import containment_join
from tillstream.operators.joins import lookup
from tillstream.operators.ranking import (
    descending_sort_keys,
    with_global_row_number,
    paginate,
    top_k_per_key,
)
from tillstream.operators.records import create_values_df
from tillstream.operators.search import SearchResult, search
from tillstream.operators.segmentation import segment
from tillstream.session import materialize

MAX_GROUPS = 100
PAGE_SIZE = 20
# Columns returned for each line in order search results.
DETAIL_COLUMNS = (
    "create_time",
    "order_price",
    "province_name",
    "sku_name",
    "sku_num",
    "total_amount",
    "user_age",
    "user_gender",
)
SEGMENTATIONS = ("coarse", "fine")


def matching(lines: DataFrame, phrase: str) -> DataFrame:
    """Return the lines whose title contains every token of the phrase."""
    return lines.where(
        text.holds_all(col("sku_name"), text.tokenize_query(lines.sparkSession, phrase))
    )


def by_gender(wide: DataFrame, groups: int = MAX_GROUPS) -> DataFrame:
    """Aggregate revenue for the top gender labels by line count. Lines with a null gender are excluded."""
    label = labels.gender_label(col("user_gender"))
    grouped = wide.where(col("user_gender").isNotNull()).groupBy(label.alias("name"))
    totals = grouped.agg(
        count("*").alias("lines"), money_sum("split_total_amount").alias("amount")
    )
    return totals.orderBy(desc("lines"), "name").limit(groups).drop("lines")


def by_age_band(wide: DataFrame) -> DataFrame:
    """Return revenue for each of the three age bands, or no rows if no line has a user age."""
    band = labels.age_band(col("user_age"))
    totals = (
        wide.where(band.isNotNull())
        .groupBy(band.alias("band"))
        .agg(money_sum("split_total_amount").alias("amount"))
    )
    all_bands = totals.withColumn("name", explode(lit(list(labels.AGE_BANDS))))
    band_amount = when(col("name") == col("band"), col("amount")).otherwise(0.0)
    return all_bands.groupBy("name").agg(F.sum(band_amount).alias("amount"))


def aggregate_by_fields(
    wide: DataFrame, fields: Sequence[str], groups: int = MAX_GROUPS
) -> DataFrame:
    """Aggregate line count and revenue for the most frequent values of each field, in a single pass.

    Ties are broken by ascending value in the field's original data type. Null values are excluded.
    """
    unknown_fields = [field for field in fields if field not in wide.columns]
    if unknown_fields or not fields:
        raise ValueError(
            f"cannot group by {unknown_fields or 'nothing'}; the fields are {wide.columns}"
        )
    projected = wide.select(
        *(col(name).alias(f"_{name}") for name in fields), "split_total_amount"
    )
    keys = [f"_{name}" for name in fields]
    totals = projected.groupingSets([[key] for key in keys], *keys).agg(
        count("*").alias("line_count"), money_sum("split_total_amount").alias("amount")
    )
    labeled_totals = totals.withColumns(
        {
            "field": coalesce(
                *(when(col(key).isNotNull(), name) for key, name in zip(keys, fields))
            ),
            "term": coalesce(*(col(key).cast("string") for key in keys)),
        }
    )
    top_values = top_k_per_key(
        labeled_totals.dropna(subset="field"),
        ["field"],
        [desc("line_count"), *keys],
        groups,
    )
    return top_values.select("field", "term", "place", "line_count", "amount")


def get_detail_page(
    wide: DataFrame, phrase: str, page_no: int = 1, page_size: int = PAGE_SIZE
) -> SearchResult:
    """Return one page of matching lines, most relevant first, with matches highlighted."""
    lines = wide.select("detail_id", *DETAIL_COLUMNS)
    offset = _get_page_offset(page_no, page_size)
    page = search(
        lines,
        "detail_id",
        "sku_name",
        phrase,
        match_all=True,
        skip=offset,
        size=page_size,
    )
    highlighted = page.rows.withColumn("sku_name", col("highlight"))
    return SearchResult(
        highlighted.select(
            "hit_rank", "detail_id", "total", "relevance", *DETAIL_COLUMNS
        ),
        page.total,
    )


def paginate_matching_lines(
    lines: DataFrame, phrase: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Rank all matching lines by descending price, adding the page number and highlighted title."""
    if page_size < 1:
        raise ValueError(f"the page size starts at 1, got {page_size}")
    terms = text.tokenize_query(lines.sparkSession, phrase)
    matches = lines.where(text.holds_all(col("sku_name"), terms))
    hits = materialize(
        matches.select(
            col("id").alias("detail_id"), "order_price", "sku_name"
        ).distinct()
    )
    return with_global_row_number(
        hits, [*descending_sort_keys(col("order_price")), col("detail_id")]
    ).select(
        "detail_id",
        "hit_rank",
        ceil(col("hit_rank") / page_size).alias("page_no"),
        "order_price",
        text.highlight(col("sku_name"), terms).alias("highlight"),
    )


def compare_searches_with_sales(views: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the search count, matching line count and matching revenue for each search phrase.

    Lines are pre-aggregated by title and phrases are deduplicated by token set before the join, so
    its cost scales with catalogue and vocabulary size rather than with order and traffic volume.
    """
    searches = views.where(
        (col("page_item_type") == "keyword") & col("page_item").isNotNull()
    )
    search_counts = searches.groupBy(col("page_item").alias("phrase")).agg(
        count_distinct("log_id").alias("searches")
    )
    tokenized = search_counts.withColumn(
        "terms", sort_array(array_distinct(text.tokens(col("phrase"))))
    )
    phrases = materialize(
        tokenized.withColumn("query_id", unhex(sha2(array_join("terms", " "), 256)))
    )

    distinct_lines = lines.select(
        "id", "sku_name", col("split_total_amount").alias("amount")
    ).distinct()
    revenue = money_sum("amount").alias("amount")
    title_totals = distinct_lines.groupBy("sku_name").agg(
        count("*").alias("lines"), revenue
    )
    matches = containment_join(
        phrases.select("query_id", "terms").distinct(),
        title_totals.select(
            array_distinct(text.tokens(col("sku_name"))).alias("tokens"),
            "lines",
            "amount",
        ),
    )
    sales = matches.groupBy("query_id").agg(F.sum("lines").alias("line_count"), revenue)
    return (
        lookup(phrases, sales, "query_id")
        .select("phrase", "searches", "line_count", "amount")
        .fillna(0)
    )


def search_by_words(
    lines: DataFrame,
    phrase: str,
    dictionary: DataFrame,
    modes: Sequence[str] = SEGMENTATIONS,
) -> DataFrame:
    """Return lines whose title contains every dictionary word of the phrase, once per matching mode.

    Character-level matching finds 手机 (phone) in any title with 手表 (watch) and 相机 (camera).
    ``coarse`` matches only the exact word, while ``fine`` also matches compounds such as 手机壳 (phone case).
    ``words`` contains the segmented title, and ``highlight`` marks the query terms.
    """
    if not modes or set(modes) - set(SEGMENTATIONS):
        raise ValueError(f"the segmentation is one of {SEGMENTATIONS}, got {modes}")
    segmented_query = (
        segment(
            create_values_df(lines.sparkSession, "phrase", [phrase]),
            "phrase",
            dictionary,
        )
        .select("coarse")
        .first()
    )
    terms = segmented_query.coarse if segmented_query else []
    required_terms = lit(terms or None).cast("array<string>")
    # Prefilter by character, which is much cheaper: a title containing the words must contain their characters.
    candidates = (
        matching(lines, phrase)
        .select(col("id").alias("detail_id"), "sku_name")
        .distinct()
    )
    titles = segment(candidates, "sku_name", dictionary).unpivot(
        "sku_name", list(modes), "segmentation", "words"
    )
    matches = titles.where(size(array_except(required_terms, "words")) == 0).withColumn(
        "words", array_join("words", " ")
    )
    highlighted = matches.withColumn(
        "highlight", text.highlight(col("sku_name"), terms)
    )
    hits = lookup(candidates, highlighted, "sku_name", "inner")
    return hits.select("segmentation", "detail_id", "sku_name", "words", "highlight")


def get_word_search_page(
    wide: DataFrame,
    phrase: str,
    dictionary: DataFrame,
    segmentation: str,
    page_no: int,
    page_size: int,
) -> SearchResult:
    """Return one page of :func:`search_by_words` results, newest first, with matches highlighted."""
    offset = _get_page_offset(page_no, page_size)
    matches = search_by_words(
        wide.withColumnRenamed("detail_id", "id"), phrase, dictionary, [segmentation]
    )
    hits = materialize(matches.select("detail_id", "highlight"))
    page = paginate(
        hits, descending_sort_keys(col("detail_id")), offset, page_size
    ).join(wide, "detail_id")
    highlighted = page.withColumn("sku_name", col("highlight")).select(
        "hit_rank", "detail_id", *DETAIL_COLUMNS
    )
    return SearchResult(highlighted.orderBy("hit_rank"), hits.count())


def _get_page_offset(page_no: int, page_size: int) -> int:
    if page_no < 1 or page_size < 1:
        raise ValueError(
            f"page number and size start at 1, got page {page_no} of size {page_size}"
        )
    return (page_no - 1) * page_size
