"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

The model uses shape features rather than vocabulary, so it works for any language with
space-delimited words. It also uses the features of the previous and next lines. A document's score
is the length-weighted mean of its lines' forward-backward probabilities of being good.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm.crf import ChainCrf
from tillstream.llm.labelled import sample_by_hash, sample_labelled_texts, sanitize_utf8
from tillstream.llm.words import (
    Words,
    alphanumeric,
    iter_chunks,
    list_array,
    mix64,
    counts_to_offsets,
    find_run_boundaries,
)

# For training, documents are split into passages of at most this many lines.
PASSAGE_LINES = 16
_NUM_SHAPE_FEATURES = 20
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:'\"()-"))
_SENTENCE_END = np.isin(np.arange(256), list(b'.?"'))


@dataclass(frozen=True)
class QualityModel:
    """A fitted line classifier."""

    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 20_000,
        max_passages: int = 8_000,
    ) -> "QualityModel":
        """Fit on ``labels`` with ``doc_id`` and ``quality`` (1 is good). Lines inherit their document's label.

        Reads at most ``max_documents`` labelled documents and collects at most ``max_passages`` of
        their passages. Passages are concatenated in pairs so that the training data includes
        transitions from good to bad text. With no labels, every line gets a probability of 0.5.
        """
        sample = sample_labelled_texts(docs, labels, "quality", max_documents)
        passages = sample_by_hash(
            sample.mapInArrow(_split_passages, "shapes binary, label boolean"),
            max_passages,
        ).collect()
        features = np.frombuffer(
            b"".join(passage.shapes for passage in passages), np.float32
        ).reshape(-1, _NUM_SHAPE_FEATURES)
        line_counts = np.array(
            [len(passage.shapes) // (4 * _NUM_SHAPE_FEATURES) for passage in passages],
            np.int64,
        )
        is_start = np.zeros(len(features), bool)
        is_start[counts_to_offsets(line_counts)[:-1:2]] = True
        line_labels = np.repeat(
            np.array([passage.label for passage in passages], bool), line_counts
        )
        return cls(
            ChainCrf.fit(
                _with_neighbour_features(features, is_start),
                line_labels,
                is_start,
                penalty=0.1,
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1, and ``bad_lines`` as zero-based line numbers.

        Rows of any length are scored independently without a shuffle, so null ids and duplicate rows
        need no special handling. Blank lines are skipped, and null or blank text scores 0. A line
        with a probability of exactly 0.5 is not flagged. Empty input returns no rows.
        """
        return sanitize_utf8(docs).mapInArrow(
            self._scores, "doc_id long, score double, bad_lines array<long>"
        )

    def _scores(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            lines = _Lines.of(chunk["text"])
            p_good = self.crf.marginals(self._line_scores(lines), lines.opening)
            weighted, total = (
                np.bincount(lines.owners, lines.lengths * factor, len(chunk))
                for factor in (p_good, 1)
            )
            is_bad = p_good < 0.5
            bad_lines = list_array(
                np.searchsorted(lines.owners[is_bad], np.arange(len(chunk) + 1)),
                lines.numbers[is_bad],
            )
            score = np.minimum(weighted / np.maximum(total, 1), 1)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": score, "bad_lines": bad_lines}
            )

    def _line_scores(self, lines: "_Lines") -> np.ndarray:
        """Compute ``_with_neighbour_features(...) @ weights`` without materializing the wide matrix."""
        current, previous, following = (
            self.crf.weights.reshape(3, _NUM_SHAPE_FEATURES) @ lines.shapes.T
        )
        return (
            current
            + np.roll(previous, 1) * ~lines.opening
            + np.roll(following * ~lines.opening, -1)
        )


@dataclass(frozen=True)
class _Lines:
    """The document index, line number, first-line flag, character count and features of each non-blank line."""

    owners: np.ndarray
    numbers: np.ndarray
    opening: np.ndarray
    lengths: np.ndarray
    shapes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        words = Words.of(texts)
        data = words.data
        hashes = words.hashes()
        newlines = np.flatnonzero(words.data == ord("\n"))
        word_line_ids = np.repeat(
            np.arange(len(newlines)),
            np.diff(np.searchsorted(words.starts, newlines), prepend=0),
        )
        bounds = find_run_boundaries(word_line_ids)
        first_words = bounds[:-1]
        last_words = bounds[1:] - 1
        n_words = np.diff(bounds)

        def sum_over_bytes(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, words.starts[first_words], dtype=np.int32)

        def sum_over_words(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, first_words, dtype=np.int64)

        lengths = sum_over_words(words.ends - words.starts) - sum_over_bytes(
            data >> 6 == 2
        )
        is_alnum = alphanumeric(data)
        is_punct = _PUNCTUATION[data]
        is_upper = data - np.uint8(ord("A")) < 26
        sorted_word_keys = np.sort(
            word_line_ids.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32)
        )
        line_word_hashes = mix64(word_line_ids.astype(np.uint64)) + hashes
        ratios = [
            sum_over_bytes(is_upper) / lengths,
            sum_over_bytes(data - np.uint8(ord("0")) < 10) / lengths,
            sum_over_bytes(is_punct) / lengths,
            sum_over_bytes(~is_alnum & ~is_punct & (data > ord(" "))) / lengths,
            sum_over_words(~is_alnum[words.starts]) / n_words,
            sum_over_words(_equals_previous(line_word_hashes)) / n_words,
            sum_over_words(_equals_previous(sorted_word_keys)) / n_words,
        ]
        other_features = [
            np.ones(len(first_words)),
            np.minimum(np.log1p(n_words), 6) / 6,
            np.minimum(lengths / n_words, 20) / 10,
            sum_over_words(words.ends - words.starts <= 3) / n_words,
            is_upper[words.starts[first_words]],
            _SENTENCE_END[data[words.ends[last_words] - 1]],
        ]
        features = np.column_stack(
            [*ratios, *map(np.sqrt, ratios), *other_features]
        ).astype(np.float32)
        doc_indices = np.searchsorted(words.offsets, first_words, "right") - 1
        line_numbers = (
            word_line_ids[first_words]
            - np.searchsorted(newlines, words.text_starts)[doc_indices]
        )
        return cls(
            doc_indices, line_numbers, words.opening[first_words], lengths, features
        )


def _equals_previous(values: np.ndarray) -> np.ndarray:
    is_repeat = values == np.roll(values, 1)
    is_repeat[:1] = False
    return is_repeat


def _with_neighbour_features(features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features to each line, zero-padded at sequence boundaries."""
    has_prev = ~is_start[:, None]
    return np.hstack(
        [
            features,
            np.roll(features, 1, axis=0) * has_prev,
            np.roll(features * has_prev, -1, axis=0),
        ],
        dtype=float,
    )


def _split_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        lines = _Lines.of(chunk["text"])
        positions = np.arange(len(lines.owners)) - np.searchsorted(
            lines.owners, lines.owners
        )
        starts = np.flatnonzero(positions % PASSAGE_LINES == 0)
        features = pa.array(
            [passage.tobytes() for passage in np.split(lines.shapes, starts)[1:]],
            pa.binary(),
        )
        yield pa.record_batch(
            {"shapes": features, "label": chunk["label"].take(lines.owners[starts])}
        )
