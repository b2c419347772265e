"""Remove word spans from documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from tillstream.llm.bloom import bloom_join
from tillstream.llm.words import (
    WordRule,
    Words,
    iter_chunks,
    list_array,
    not_whitespace,
    concat_ranges,
)

_RESULT_SCHEMA = "struct<text: string, n_words: long, n_removed: long>"


def remove_spans(
    docs: DataFrame, removals_df: DataFrame, word_rule: WordRule = not_whitespace
) -> DataFrame:
    """Remove the words covered by each document's ``spans``, and add ``n_words`` and ``n_removed``.

    ``removals_df`` must be materialised, with at most one row of disjoint ``spans`` per ``doc_id``.
    Each word is removed with its trailing separators. The remaining text is preserved byte for byte,
    and null text stays null. Other columns pass through, but existing ``n_words`` and ``n_removed``
    columns are replaced.
    """

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts, "spans": spans})])
        return pa.concat_arrays(
            [
                _remove_spans_arrow(chunk["text"], chunk["spans"], word_rule)
                for chunk in chunks
            ]
        )

    packed_df = docs.drop("n_words", "n_removed").select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    result = arrow_udf(remove_from_batch, _RESULT_SCHEMA)("row.text", "spans")
    joined_df = bloom_join(
        packed_df, removals_df.select("doc_id", "spans"), "doc_id"
    ).select("row", result.alias("outcome"))
    row = col("row")
    for name in ("text", "n_words", "n_removed"):
        row = row.withField(name, col("outcome")[name])
    return joined_df.select(row.alias("row")).select("row.*")


def _remove_spans_arrow(
    texts: pa.Array, spans: pa.Array, word_rule: WordRule
) -> pa.Array:
    words = Words.of(texts, word_rule)
    doc_indices = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.minimum(bounds.to_numpy(), words.counts[doc_indices])
        for bounds in spans.flatten().flatten()
    )
    is_removed = np.zeros(len(words), bool)
    is_removed[concat_ranges(words.offsets[doc_indices] + starts, ends - starts)] = True

    starts, ends = words.runs(is_removed)
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    text_ends = words.text_starts[1:] - 1
    resume_offsets = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[doc_indices]
    )
    # Keep the segments before the first removed span, between spans, and after the last span.
    segment_starts = np.sort(np.concatenate([words.text_starts[:-1], resume_offsets]))
    segment_ends = np.sort(np.concatenate([words.starts[starts], text_ends]))
    segments = list_array(
        np.searchsorted(segment_starts, words.text_starts),
        words.slices(segment_starts, segment_ends),
    )
    cleaned_texts = pc.if_else(texts.is_valid(), pc.binary_join(segments, ""), None)
    n_removed = np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64)
    return pa.StructArray.from_arrays(
        [cleaned_texts, words.counts, n_removed], ["text", "n_words", "n_removed"]
    )
