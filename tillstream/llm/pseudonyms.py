"""Replace PII with format-preserving pseudonyms.

Each validated value is permuted within its format using a secret key. The mapping is therefore
deterministic across documents and runs, collision-free, and reversible by anyone with the key.
It runs as a single column expression, with no lookup table and no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    raise_error,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillstream.llm.expressions import bind
from tillstream.llm.feistel import Feistel
from tillstream.llm.pii_formats import FORMATS, PiiFormat
from tillstream.operators.records import with_column_evaluated_once

# Every PII value contains one of these characters, and checking for them is far cheaper than full matching.
_PII_PREFILTER_PATTERN = "[0-9@]"


def pseudonymize(
    docs: DataFrame, key: str | Column, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list the kind of each replaced value in ``pii_kinds``.

    Rows are processed independently, so null ids, duplicate rows and empty tables need no special
    handling. Null text stays null, and text length is always preserved. Values that fail validation
    are left unchanged. Other columns pass through, but an existing ``pii_kinds`` is overwritten.

    A ``key`` passed as a string is visible in query plans. To avoid that, pass a column, such as
    ``spark.read.text(key_file).scalar()``.
    """
    return _transform_documents(docs, lit(key), formats, inverse=False)


def depseudonymize(
    docs: DataFrame, key: str | Column, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same key and formats."""
    return _transform_documents(docs, lit(key), formats, inverse=True)


def _transform_documents(
    docs: DataFrame, key: Column, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    valid_key = when(key != "", key).otherwise(
        raise_error("the pseudonym key is empty")
    )
    keyed_df = with_column_evaluated_once(
        docs.drop("pii_kinds").select(struct("*").alias("row")), "key", valid_key
    )
    result = _replace_pii(col("row.text"), Feistel(col("key"), inverse), formats)
    result_df = keyed_df.select("row", inline(array(result)))
    updated_row = (
        col("row")
        .withField("text", col("rewritten"))
        .withField("pii_kinds", col("kinds"))
    )
    return result_df.select(updated_row.alias("row")).select("row.*")


def _replace_pii(text: Column, cipher: Feistel, formats: Sequence[PiiFormat]) -> Column:
    pattern = "|".join(fmt.pattern for fmt in formats)

    def replace_match(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            kind = lit(fmt.kind)
            replacement = struct(
                fmt.permuted(value, cipher.tweaked(kind)).alias("text"),
                kind.alias("kind"),
            )
            return when(
                value.rlike(f"^(?:{fmt.shape})$"),
                when(fmt.is_valid(value), replacement),
            )

        unchanged_match = struct(
            value.alias("text"), lit(None).cast("string").alias("kind")
        )
        return coalesce(*map(try_format, formats), unchanged_match)

    def rebuild_text(matches: Column) -> Column:
        parts = zip_with(
            split(text, pattern),
            matches["text"],
            lambda gap, value: concat_ws("", gap, value),
        )
        return struct(
            array_join(parts, "").alias("rewritten"),
            array_compact(matches["kind"]).alias("kinds"),
        )

    replacements = transform(regexp_extract_all(text, lit(pattern), 0), replace_match)
    unchanged_text = struct(
        text.alias("rewritten"), array().cast("array<string>").alias("kinds")
    )
    return when(
        text.rlike(_PII_PREFILTER_PATTERN), bind(replacements, rebuild_text)
    ).otherwise(unchanged_text)
