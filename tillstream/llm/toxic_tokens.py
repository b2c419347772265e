"""Tokenization, feature extraction and weak token labels for toxicity tagging.

When only document-level labels are available, *cues* are the words and stems that occur in toxic
documents significantly more often than expected by chance. A token is labelled toxic if it matches
a cue and its document is toxic. There is no built-in word list.

A word used in ``n`` distinct contexts within a document counts as ``1 + log(n)`` *mentions*. This
sublinear scaling lets a cue be learned from a few labelled documents, while discounting the topic
words that any text repeats.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length

from tillstream.llm.words import (
    SPANS_SCHEMA,
    Words,
    alphanumeric,
    iter_chunks,
    list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_run_boundaries,
    span_array,
)

STEM_BYTES = (4, 5, 6, 7, 8)
# Maximum number of candidate cues collected and sent to tasks, ranked by mention count.
MAX_CANDIDATES = 1 << 18
_SNIPPET_TOKENS = 8
# Keep one in this many snippets without a cue as negative training examples.
_NEGATIVE_SNIPPETS = 48
_MIN_CONTEXTS = 3
_MIN_PRECISION = 0.6
# Approximate number of false positive cues to allow; determines the significance threshold.
_FALSE_CUE_RATE = 0.05


@dataclass(frozen=True)
class Tokens:
    """Lowercased tokens for a batch of texts. Features are computed once per distinct word (*type*)."""

    words: Words
    types: np.ndarray
    features: np.ndarray
    """One row per type: the word hash followed by its stem hashes, with 0 where the word is too short."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts by splitting on non-alphanumeric ASCII characters."""
        words = Words.of(pc.utf8_lower(texts), alphanumeric)
        encoded = pa.array(words.hashes()).dictionary_encode()
        types = encoded.indices.to_numpy()
        type_to_token = np.empty(len(encoded.dictionary), np.int64)
        type_to_token[types] = np.arange(len(types))
        starts = words.starts[type_to_token]
        lengths = (words.ends - words.starts)[type_to_token]
        features = np.zeros((len(type_to_token), 1 + len(STEM_BYTES)), np.uint64)
        features[:, 0] = encoded.dictionary.to_numpy()
        type_ids, stem_indices = np.nonzero(lengths[:, None] > STEM_BYTES)
        features[type_ids, 1 + stem_indices] = ~words.hash_bytes(
            starts[type_ids], starts[type_ids] + np.take(STEM_BYTES, stem_indices)
        )
        return cls(words, types, features.view(np.int64))

    def code_points(
        self, doc_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self.words.data >> 6 == 2)
        text_starts = self.words.text_starts[doc_indices]
        return (
            byte_offsets
            - text_starts
            - np.searchsorted(continuations, byte_offsets)
            + np.searchsorted(continuations, text_starts)
        )


def lookup_feature_indices(vocabulary: pd.Index, features: np.ndarray) -> np.ndarray:
    """Return the index of each feature in ``vocabulary``, or -1 if it is missing."""
    return vocabulary.get_indexer(features.ravel()).reshape(features.shape)


def build_weak_labels(sample: DataFrame) -> DataFrame:
    """Build ``text`` snippets with toxic ``spans`` from a materialized table of ``text`` and boolean ``label``.

    Keeps every snippet with a cue, including those from clean documents, and a sample of the rest.
    """
    return sample.mapInArrow(
        partial(_extract_snippets, _find_cues(sample)),
        f"text string, spans {SPANS_SCHEMA}",
    )


def _find_cues(sample: DataFrame) -> np.ndarray:
    """Find cues in two passes: over all toxic documents, then over those still unmatched to detect rarer cues."""
    toxic_docs = sample.where("label")
    clean_docs = sample.where(~col("label"))
    mentions = _find_candidate_features(toxic_docs)
    partial_counts = clean_docs.mapInArrow(
        partial(_count_candidate_mentions, mentions.index.to_numpy()),
        "feature long, tenths long",
    )
    clean_mentions = _sum_mentions(partial_counts.groupBy("feature").sum("tenths"))
    clean_length = _total_text_length(clean_docs)
    llr_threshold = np.log1p(len(mentions) / _FALSE_CUE_RATE)

    def select_significant(mentions: pd.Series, toxic_length: int) -> np.ndarray:
        """Select features using the log-likelihood ratio of their toxic rate against the base rate for all text."""
        clean_counts = clean_mentions.reindex(mentions.index, fill_value=0)
        base_rate = (toxic_length + 1) / (toxic_length + clean_length + 2)
        toxic_rate = mentions / (mentions + clean_counts)
        llr = mentions * np.log(toxic_rate / base_rate) + clean_counts * np.log(
            np.maximum(1 - toxic_rate, 1e-12) / (1 - base_rate)
        )
        return mentions.index[
            (toxic_rate >= base_rate + _MIN_PRECISION * (1 - base_rate))
            & (llr >= llr_threshold)
        ].to_numpy()

    cues = select_significant(mentions, _total_text_length(toxic_docs))
    unmatched_docs = toxic_docs.mapInArrow(
        partial(_drop_texts_with_cues, cues), toxic_docs.schema
    )
    rare_mentions = _find_candidate_features(unmatched_docs)
    return np.union1d(
        cues,
        select_significant(
            rare_mentions[rare_mentions.index.isin(mentions.index)],
            _total_text_length(unmatched_docs),
        ),
    )


def _find_candidate_features(texts: DataFrame) -> pd.Series:
    """Return mention counts for frequent features. Texts that first use a feature in the same context count once."""
    occurrences = texts.mapInArrow(
        _extract_feature_occurrences, "feature long, context long, tenths long"
    )
    context_counts = occurrences.groupBy("feature", "context").agg(
        F.max("tenths").alias("tenths")
    )
    feature_counts = context_counts.groupBy("feature").agg(
        F.sum("tenths").alias("tenths"), count("*").alias("contexts")
    )
    frequent_features = feature_counts.where(col("contexts") >= _MIN_CONTEXTS).drop(
        "contexts"
    )
    return _sum_mentions(
        frequent_features.orderBy(desc("tenths"), "feature").limit(MAX_CANDIDATES)
    )


def _sum_mentions(counts: DataFrame) -> pd.Series:
    """Collect mention totals by feature. Totals are summed as integer tenths so they do not depend on summation order."""
    features, tenths = (column.to_numpy() for column in counts.toArrow().columns)
    return pd.Series(tenths / 10, features)


def _total_text_length(texts: DataFrame) -> int:
    return texts.agg(F.sum(length("text"))).first()[0] or 0


def _cue_mask(tokens: Tokens, cues: np.ndarray) -> np.ndarray:
    return (lookup_feature_indices(pd.Index(cues), tokens.features) >= 0).any(axis=1)[
        tokens.types
    ]


def _drop_texts_with_cues(
    cues: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk["text"])
        yield chunk.filter(
            np.bincount(
                tokens.words.owners[_cue_mask(tokens, cues)], minlength=len(chunk)
            )
            == 0
        )


def _count_values_per_text(
    doc_indices: np.ndarray, values: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the count (or sum of ``weights``) of each distinct (text, value) pair."""
    codes, _ = pd.factorize(
        mix64(doc_indices.astype(np.uint64)) + values.astype(np.uint64)
    )
    return find_run_boundaries(np.maximum.accumulate(codes))[:-1], np.bincount(
        codes, weights
    )


def _hash_context(tokens: Tokens, direction: int) -> np.ndarray:
    """Hash the two words before (``direction=-1``) or after (``direction=1``) each token."""
    doc_indices = tokens.words.owners
    hashes = tokens.features[tokens.types, 0].view(np.uint64)
    context = np.zeros_like(hashes)
    for shift in (direction, 2 * direction):
        neighbours = np.arange(len(hashes)) + shift
        in_bounds = (neighbours >= tokens.words.offsets[doc_indices]) & (
            neighbours < tokens.words.offsets[doc_indices + 1]
        )
        context = mix64(context + np.roll(hashes, -shift) * in_bounds)
    return context.view(np.int64)


def _extract_feature_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text and feature, with the context of its first occurrence and its mention count in tenths."""
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk["text"])
        doc_indices, left_context, right_context = (
            tokens.words.owners,
            _hash_context(tokens, -1),
            _hash_context(tokens, 1),
        )
        contexts = 3 * left_context + right_context
        # Both contexts must be new; otherwise the first and last words of a repeated line would count for every copy.
        first_by_context = (
            _count_values_per_text(doc_indices, context + tokens.types)[0]
            for context in (left_context, right_context)
        )
        deduped_indices = np.intersect1d(*first_by_context, assume_unique=True)
        first_by_type, counts = _count_values_per_text(
            doc_indices[deduped_indices], tokens.types[deduped_indices]
        )
        rows, columns = np.nonzero(
            tokens.features[tokens.types[deduped_indices[first_by_type]]]
        )
        token_indices = deduped_indices[first_by_type[rows]]
        features = tokens.features[tokens.types[token_indices], columns]
        first_by_feature, counts = _count_values_per_text(
            doc_indices[token_indices], features, counts[rows]
        )
        tenths = np.rint(10 + 10 * np.log(counts)).astype(np.int64)
        yield pa.record_batch(
            {
                "feature": features[first_by_feature],
                "context": contexts[token_indices[first_by_feature]],
                "tenths": tenths,
            }
        )


def _count_candidate_mentions(
    candidates: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each candidate's mentions over one partition, in tenths."""
    vocabulary = pd.Index(candidates)
    tenths = np.zeros(len(candidates), np.int64)
    for occurrences in _extract_feature_occurrences(batches):
        indices = lookup_feature_indices(vocabulary, occurrences["feature"].to_numpy())
        np.add.at(
            tenths,
            indices[indices >= 0],
            occurrences["tenths"].to_numpy()[indices >= 0],
        )
    yield pa.record_batch(
        {"feature": candidates[tenths > 0], "tenths": tenths[tenths > 0]}
    )


def _extract_snippets(
    cues: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk["text"])
        words, doc_indices = tokens.words, tokens.words.owners
        has_cue = _cue_mask(tokens, cues)
        snippet_starts = np.flatnonzero(
            (np.arange(len(words)) - words.offsets[doc_indices]) % _SNIPPET_TOKENS == 0
        )
        snippet_hashes = np.add.reduceat(
            tokens.features[tokens.types, 0], snippet_starts
        )
        is_selected = np.logical_or.reduceat(has_cue, snippet_starts) | (
            snippet_hashes % _NEGATIVE_SNIPPETS == 0
        )
        snippet_starts, lengths = (
            snippet_starts[is_selected],
            np.diff(snippet_starts, append=len(words))[is_selected],
        )

        token_indices = concat_ranges(snippet_starts, lengths)
        is_toxic = (
            has_cue[token_indices]
            & chunk["label"].to_numpy(zero_copy_only=False)[doc_indices[token_indices]]
        )
        toxic_indices, snippet_offsets = (
            token_indices[is_toxic],
            words.starts[np.repeat(snippet_starts, lengths)[is_toxic]],
        )
        byte_offsets = (
            snippet_offsets,
            words.starts[toxic_indices],
            words.ends[toxic_indices],
        )
        base_offset, start, end = (
            tokens.code_points(doc_indices[toxic_indices], offsets)
            for offsets in byte_offsets
        )
        spans = span_array(start - base_offset, end - base_offset)
        texts = words.slices(
            words.starts[snippet_starts], words.ends[snippet_starts + lengths - 1]
        )
        yield pa.record_batch(
            {
                "text": texts,
                "spans": list_array(
                    counts_to_offsets(is_toxic)[counts_to_offsets(lengths)], spans
                ),
            }
        )
