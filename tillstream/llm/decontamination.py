"""Find benchmark passages in training documents, using one FM-index per training shard.

Each task splits its documents into shards of bounded size and indexes them locally. It finds the
benchmark windows in each index by backward search, locates their occurrences, and merges the
matched words into removal spans. No text is shuffled.

Words are delimited by ASCII punctuation, whitespace and control characters, and A to Z are
lowercased. A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    sort_array,
    xxhash64,
)

from tillstream.llm.bloom import exclude_doc_ids
from tillstream.llm.corpus import select_texts
from tillstream.llm.cutting import remove_spans
from tillstream.llm.expressions import total_span_length, merge_spans
from tillstream.llm.fm_index import FmIndex
from tillstream.llm.words import (
    SPANS_SCHEMA,
    Words,
    alphanumeric,
    iter_chunks,
    list_array,
    concat_ranges,
    span_array,
)
from tillstream.session import materialize, workspace

SHARD_BYTES = 2 << 20
# Caps the broadcast size. Larger benchmarks are searched one block at a time.
BLOCK_CHARACTERS = 16 << 20
_FINDING_SCHEMA = f"doc_id long, text_hash long, n_words long, spans {SPANS_SCHEMA}, items array<string>"
# Separates documents and never occurs in a search pattern. Word ids start at the next value.
_BOUNDARY_MARKER = 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return each document's benchmark overlap as ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` contains the merged word ranges that match a window, and ``items`` the sorted string
    ids of the matching benchmark items. ``benchmark`` must have ``item_id`` and ``text`` columns.

    Texts are searched in full regardless of length. Null text in either table matches nothing.
    A null ``item_id`` is reported as an empty string, and a null ``doc_id`` is passed through.
    Duplicate rows in either table count once, and all items that share a window are listed.
    An empty ``docs`` produces no rows, and an empty ``benchmark`` produces no hits.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    spark = docs.sparkSession
    texts_df = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    with workspace(spark) as materializer:
        block_results = []
        for block in _blocks(benchmark):
            items = spark.sparkContext.broadcast(block)
            block_results.append(
                materializer(
                    texts_df.mapInArrow(
                        partial(_search_shards, items, window), _FINDING_SCHEMA
                    )
                )
            )
            items.unpersist()
        findings_by_doc = reduce(DataFrame.union, block_results).groupBy(
            "doc_id", "text_hash", "n_words"
        )
        merged_df = findings_by_doc.agg(
            merge_spans(flatten(collect_set("spans"))).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
        )
        return materialize(
            merged_df.select(
                "doc_id",
                "n_words",
                total_span_length(col("spans")).alias("n_hit"),
                "spans",
                "items",
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents whose id has a benchmark match, keeping all columns and rows with a null id."""
    return exclude_doc_ids(
        docs, find_contamination(docs, benchmark, window).where(col("n_hit") > 0)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return all documents with contaminated spans removed by :func:`~tillstream.llm.cutting.remove_spans`."""
    contaminated_df = find_contamination(docs, benchmark, window).where(
        col("n_hit") > 0
    )
    removals_df = contaminated_df.groupBy("doc_id").agg(
        merge_spans(flatten(collect_set("spans"))).alias("spans")
    )
    return remove_spans(docs, materialize(removals_df), alphanumeric)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """Yield the items in one or more blocks. Only a block's last item can take it over ``BLOCK_CHARACTERS``."""
    block, size = [], 0
    for item_id, text in (
        benchmark.select(col("item_id").cast("string"), "text")
        .fillna("")
        .toLocalIterator()
    ):
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(item_id) + len(text) + 1
    yield block


class _BenchmarkWindows:
    """Sliding windows over benchmark items, stored as slices of their word hashes."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = Words.of(
            pc.ascii_lower(pa.array([text for _, text in items], pa.string())),
            alphanumeric,
        )
        window_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        self.words = pa.array(words.hashes())
        self.starts = concat_ranges(words.offsets[:-1], window_counts)
        self.lengths = np.repeat(np.minimum(words.counts, window), window_counts)
        self.items = np.repeat(np.arange(len(items)), window_counts)


def _search_shards(
    items: Broadcast, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    windows = _BenchmarkWindows(items.value, window)
    return (_search(shard, windows) for shard in iter_chunks(batches, SHARD_BYTES))


def _search(shard: pa.RecordBatch, windows: _BenchmarkWindows) -> pa.RecordBatch:
    words = Words.of(pc.ascii_lower(shard["text"]), alphanumeric)
    encoded = pa.array(words.hashes()).dictionary_encode()
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _BOUNDARY_MARKER + 1,
            words.offsets[1:],
            _BOUNDARY_MARKER,
        )
    )
    symbols = (
        pc.add(pc.index_in(windows.words, encoded.dictionary), _BOUNDARY_MARKER + 1)
        .fill_null(0)
        .to_numpy()
    )
    rows, counts = index.search(symbols, windows.starts, windows.lengths)

    # Identical windows map to the same index rows, so deduplicate them and locate each only once.
    matches = pd.DataFrame(
        {"row": rows, "rows": counts, "length": windows.lengths, "item": windows.items}
    )[counts > 0]
    phrases = matches.drop(columns="item").drop_duplicates()
    occurrences = phrases.loc[phrases.index.repeat(phrases["rows"])]
    positions = index.locate(phrases["row"].to_numpy(), phrases["rows"].to_numpy())
    doc_indices = (
        np.searchsorted(words.offsets + np.arange(len(shard) + 1), positions, "right")
        - 1
    )

    is_hit = np.zeros(len(words), bool)
    is_hit[concat_ranges(positions - doc_indices, occurrences["length"].to_numpy())] = (
        True
    )
    starts, ends = words.runs(is_hit)
    doc_offsets = words.offsets[np.searchsorted(words.offsets, starts, "right") - 1]

    doc_items = (
        occurrences.assign(owner=doc_indices)
        .drop_duplicates()
        .merge(matches.drop_duplicates())
    )
    doc_items = doc_items[["owner", "item"]].drop_duplicates().sort_values("owner")
    item_offsets = np.searchsorted(
        doc_items["owner"].to_numpy(), np.arange(len(shard) + 1)
    )
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"],
            "text_hash": shard["text_hash"],
            "n_words": words.counts,
            "spans": list_array(
                np.searchsorted(starts, words.offsets),
                span_array(starts - doc_offsets, ends - doc_offsets),
            ),
            "items": list_array(
                item_offsets, windows.item_ids.take(doc_items["item"].to_numpy())
            ),
        }
    )
