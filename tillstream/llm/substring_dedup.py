"""Deduplicate long substrings across documents using recompression, keeping them in the earliest document.

1. Recompression assigns each window an anchor, a high-level symbol shared by identical windows.
   Consecutive windows with the same anchor form a *run*, giving roughly one row per dozen words.
2. Runs with a repeated anchor are duplicate candidates. The rest are dropped before the shuffle.
3. A run that appears in full in an earlier document is verified with a single fingerprint.
   This handles exact copies and the interior of shared passages, however many documents have them.
4. Runs that share an anchor but differ lie on the boundary of a duplicate span. Only the first
   document of each variant is compared window by window.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from tillstream.llm.bloom import BloomFilter, bloom_join
from tillstream.llm.corpus import select_texts
from tillstream.llm.cutting import remove_spans
from tillstream.llm.expressions import merge_spans, span
from tillstream.llm.recompression import Fingerprints, Stretches
from tillstream.llm.words import Words, iter_chunks, concat_ranges
from tillstream.operators.joins import lookup
from tillstream.session import Materializer, materialize, workspace

_FINGERPRINT_COLUMNS = ["high", "low"]
_WINDOWS_SCHEMA = "doc_id long, start long, windows long, high long, low long"


def find_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return the merged word ``spans`` that duplicate an earlier document, one row per affected ``doc_id``.

    A word is a duplicate if it lies in a sequence of ``window`` words that also occurs in a document with
    a smaller id. Words are split on ASCII whitespace and compared as is, using 128-bit fingerprints.

    Texts are never truncated. Null and short texts have no windows, and duplicates within a single
    document are ignored. Rows with a null id are skipped, and rows with the same id share their
    spans. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    docs = select_texts(docs).where(col("doc_id").isNotNull())
    with workspace(docs.sparkSession) as store:
        with workspace(docs.sparkSession) as temp_store:
            runs = temp_store(
                docs.mapInArrow(
                    partial(_fingerprint_window_runs, window),
                    f"{_WINDOWS_SCHEMA}, anchor long",
                )
            )
            candidates = store(
                _with_first_doc_id(
                    _filter_duplicate_candidates(runs, "anchor", temp_store)
                )
            )

        first_occurrences = candidates.where(col("doc_id") == col("first_holder"))
        anchors = first_occurrences.groupBy("anchor").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("contested")
        )
        boundary_runs = lookup(
            first_occurrences, anchors.where("contested"), "anchor", "left_semi"
        )
        boundary_docs = bloom_join(
            docs,
            store(_merge_spans_per_document(boundary_runs, overhang=0)),
            "doc_id",
            "inner",
        )
        windows = store(
            boundary_docs.mapInArrow(
                partial(_fingerprint_windows, window), _WINDOWS_SCHEMA
            )
        )

        occurrences = candidates.drop("anchor").unionByName(_with_first_doc_id(windows))
        return materialize(
            _merge_spans_per_document(
                occurrences.where(col("doc_id") > col("first_holder")), window - 1
            )
        )


def remove_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return all documents with :func:`find_duplicate_spans` matches removed by :func:`~tillstream.llm.cutting.remove_spans`."""
    return remove_spans(docs, find_duplicate_spans(docs, window))


def _filter_duplicate_candidates(
    df: DataFrame, key: str, store: Materializer
) -> DataFrame:
    return BloomFilter.of_repeats(df, key, store).hits(df, key)


def _with_first_doc_id(df: DataFrame) -> DataFrame:
    return lookup(
        df,
        df.groupBy(_FINGERPRINT_COLUMNS).agg(F.min("doc_id").alias("first_holder")),
        _FINGERPRINT_COLUMNS,
    )


def _merge_spans_per_document(df: DataFrame, overhang: int) -> DataFrame:
    """Extend each range of window start positions by ``overhang`` words and merge the ranges per document."""
    word_span = span(
        col("start").cast("int"), (col("start") + col("windows") + overhang).cast("int")
    )
    return df.groupBy("doc_id").agg(merge_spans(collect_list(word_span)).alias("spans"))


def _fingerprint_window_runs(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        runs = Stretches.of(words, window)
        positions = _get_document_positions(chunk, words, runs.firsts)
        yield pa.record_batch(
            {
                **positions,
                "windows": runs.windows,
                **runs.fingerprints,
                "anchor": runs.anchors,
            }
        )


def _fingerprint_windows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one fingerprint row for each window that starts within its document's ``spans``."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        doc_indices = np.repeat(
            np.arange(len(chunk)), chunk["spans"].value_lengths().to_numpy()
        )
        window_counts = np.maximum(words.counts - window + 1, 0)[doc_indices]
        starts, ends = (
            np.minimum(bounds.to_numpy(), window_counts)
            for bounds in chunk["spans"].flatten().flatten()
        )
        window_starts = concat_ranges(
            words.offsets[doc_indices] + starts, ends - starts
        )
        fingerprints = Fingerprints(words.hashes()).of(
            window_starts, window_starts + window
        )
        yield pa.record_batch(
            {
                **_get_document_positions(chunk, words, window_starts),
                "windows": np.ones_like(window_starts),
                **fingerprints,
            }
        )


def _get_document_positions(
    chunk: pa.RecordBatch, words: Words, word_indices: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    doc_indices = np.searchsorted(words.offsets, word_indices, "right") - 1
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "start": word_indices - words.offsets[doc_indices],
    }
