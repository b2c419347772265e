"""Score toxicity with a conditional random field (CRF) that tags toxic token spans.

A token's features are its word, its stems and the adjacent words. The forward-backward algorithm
computes each token's probability of being toxic. Runs of likely toxic tokens become spans, and the
document score is the probability that at least one suspect token is toxic. With document labels,
the score is calibrated by how often documents with similar evidence and length were labelled toxic,
since longer texts are more likely to contain a cue by chance.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.llm.bloom import exclude_doc_ids
from tillstream.llm.crf import ChainCrf, SparseIndicatorMatrix
from tillstream.llm.labelled import sample_by_hash, sample_labelled_texts, sanitize_utf8
from tillstream.llm.toxic_tokens import (
    Tokens,
    lookup_feature_indices,
    build_weak_labels,
)
from tillstream.llm.words import (
    SPANS_SCHEMA,
    iter_chunks,
    list_array,
    mix64,
    concat_ranges,
    span_array,
)
from tillstream.session import workspace

# Maximum length in tokens of the sequences that texts are split into for training.
SEQUENCE_TOKENS = 32
# Token probabilities below this threshold are not accumulated; otherwise every long text would score as toxic.
_SUSPECT_THRESHOLD = 0.1
_BIAS = 1
_MIN_OCCURRENCES = 2
_EVIDENCE_COLUMNS = ["certainty", "expected", "tokens"]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted tagger: hashed ``features``, their ``crf`` weights, and an optional ``severity`` calibration model."""

    features: np.ndarray
    crf: ChainCrf
    severity: ChainCrf | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 20_000,
        max_sequences: int = 30_000,
    ) -> "ToxicityModel":
        """Fit on document labels (``doc_id``, ``toxic``), inferring token labels from at most ``max_documents`` documents."""
        with workspace(docs.sparkSession) as store:
            sample = store(sample_labelled_texts(docs, labels, "toxic", max_documents))
            tagger = cls.fit_spans(build_weak_labels(sample), max_sequences)
            flagged_docs = tagger._scored(sample, "label boolean").where(
                col("score") >= 0.5
            )
            calibration_data = flagged_docs.select(
                "label", *_EVIDENCE_COLUMNS
            ).toPandas()
        if calibration_data.empty:
            return tagger
        # A linear-chain CRF on sequences of length one reduces to logistic regression.
        calibration_data = calibration_data.sort_values(list(calibration_data))
        features = _build_evidence_features(**calibration_data[_EVIDENCE_COLUMNS])
        is_start = np.ones(len(calibration_data), bool)
        return replace(
            tagger,
            severity=ChainCrf.fit(
                features, calibration_data["label"].to_numpy(), is_start, penalty=0.3
            ),
        )

    @classmethod
    def fit_spans(
        cls, labelled_texts: DataFrame, max_sequences: int = 30_000
    ) -> "ToxicityModel":
        """Fit on rows of ``text`` and toxic ``spans`` (``start`` and ``end`` in code points).

        Collects at most ``max_sequences`` sequences. If they have no toxic tokens, the model never predicts any.
        """
        schema = "features binary, toxic binary"
        sequences = sample_by_hash(
            labelled_texts.select("text", "spans").mapInArrow(
                _build_training_sequences, schema
            ),
            max_sequences,
        ).toArrow()
        raw_features, raw_labels = (column.to_pylist() for column in sequences.columns)
        is_toxic = np.frombuffer(b"".join(raw_labels), bool)
        if not is_toxic.any():
            return cls(
                np.array([_BIAS]), ChainCrf(np.array([-np.inf]), np.zeros((2, 2)))
            )
        features = np.frombuffer(b"".join(raw_features), np.int64).reshape(
            len(is_toxic), -1
        )
        is_start = (
            concat_ranges(
                np.zeros(len(raw_labels), np.int64),
                np.array([len(labels) for labels in raw_labels]),
            )
            == 0
        )

        unique_features, counts = np.unique(features, return_counts=True)
        vocabulary = unique_features[
            (unique_features == _BIAS)
            | (unique_features != 0) & (counts >= _MIN_OCCURRENCES)
        ]
        indicators = SparseIndicatorMatrix(
            lookup_feature_indices(pd.Index(vocabulary), features), len(vocabulary)
        )
        return cls(
            vocabulary, ChainCrf.fit(indicators, is_toxic, is_start, penalty=0.1)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and toxic ``spans`` in code points.

        Rows of any length are scored independently without a shuffle, so null ids and duplicate rows
        need no special handling. A text that is null or has no words scores 0. Spans cover tokens
        with a toxicity probability of at least 0.5. Empty input returns no rows.
        """
        return self._scored(sanitize_utf8(docs), "doc_id long").select(
            "doc_id", "score", "spans"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Drop documents whose id scores at least ``threshold``, preserving all columns and rows with null ids."""
        return exclude_doc_ids(docs, self.score(docs).where(col("score") >= threshold))

    def _scored(self, df: DataFrame, passthrough_schema: str) -> DataFrame:
        score_schema = f"score double, certainty double, expected double, tokens long, spans {SPANS_SCHEMA}"
        return df.mapInArrow(self._scores, f"{passthrough_schema}, {score_schema}")

    def _scores(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(self.features)
        weights = np.append(self.crf.weights, 0)
        for chunk in iter_chunks(batches):
            tokens = Tokens.of(chunk["text"])
            words = tokens.words
            type_scores = (
                weights[lookup_feature_indices(vocabulary, group)].sum(
                    axis=1, keepdims=True
                )
                for group in _build_type_features(tokens)
            )
            marginals = self.crf.marginals(
                sum(_expand_to_tokens(tokens, *type_scores)).ravel(), words.opening
            )

            starts, ends = words.runs(marginals >= 0.5)
            doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
            spans = span_array(
                *(
                    tokens.code_points(doc_indices, offsets)
                    for offsets in (words.starts[starts], words.ends[ends - 1])
                )
            )
            passthrough_columns = {
                name: chunk[name] for name in chunk.schema.names if name != "text"
            }
            spans = list_array(np.searchsorted(starts, words.offsets), spans)
            yield pa.record_batch(
                {
                    **passthrough_columns,
                    **self._per_text(marginals, words.owners, len(chunk)),
                    "spans": spans,
                }
            )

    def _per_text(
        self, marginals: np.ndarray, doc_indices: np.ndarray, num_texts: int
    ) -> dict[str, np.ndarray]:
        """Compute each text's score, token count, ``expected`` toxic tokens and ``certainty``, or -log P(no toxic token)."""
        max_marginal, certainty, expected = np.zeros((3, num_texts))
        is_suspect = marginals >= _SUSPECT_THRESHOLD
        np.maximum.at(max_marginal, doc_indices, marginals)
        np.add.at(
            certainty,
            doc_indices[is_suspect],
            -np.log(np.maximum(1 - marginals[is_suspect], 1e-12)),
        )
        np.add.at(expected, doc_indices[is_suspect], marginals[is_suspect])
        score = np.maximum(max_marginal, -np.expm1(-certainty))
        evidence = dict(
            zip(
                _EVIDENCE_COLUMNS,
                (certainty, expected, np.bincount(doc_indices, minlength=num_texts)),
            )
        )
        if self.severity:
            score *= self.severity.marginals(
                _build_evidence_features(**evidence) @ self.severity.weights,
                np.ones(num_texts, bool),
            )
        return {"score": score, **evidence}


def _build_evidence_features(
    certainty: np.ndarray, expected: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Build saturating features, so evidence or length beyond the training range has little effect.

    Length only discounts weak evidence, so padding a text cannot hide multiple toxic tokens.
    """
    scaled_expected = np.tanh(expected / 3)
    scaled_features = (
        np.tanh(certainty / 8),
        scaled_expected,
        2 * np.tanh(tokens / 500) * (1 - scaled_expected),
    )
    return np.column_stack(
        [np.ones(len(expected)), 4 * np.column_stack(scaled_features)]
    )


def _build_type_features(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word type's features when it appears as the current, previous and next token."""
    word_hashes = tokens.features[:, :1].astype(np.uint64)
    as_previous, as_next = (
        mix64(word_hashes + np.uint64(salt)).view(np.int64) for salt in (1, 2)
    )
    return (
        np.column_stack([tokens.features, np.full(len(word_hashes), _BIAS)]),
        as_previous,
        as_next,
    )


def _expand_to_tokens(
    tokens: Tokens, as_current: np.ndarray, as_previous: np.ndarray, as_next: np.ndarray
) -> list[np.ndarray]:
    """Expand per-type rows to per-token rows, zero-padding neighbours at text boundaries."""
    has_previous = ~tokens.words.opening[:, None]
    previous_rows = as_previous[tokens.types]
    next_rows = as_next[tokens.types]
    return [
        as_current[tokens.types],
        np.roll(previous_rows, 1, axis=0) * has_previous,
        np.roll(next_rows * has_previous, -1, axis=0),
    ]


def _build_training_sequences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit serialized token features and labels per sequence. A token is labelled toxic if it overlaps a span."""
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk["text"])
        words, doc_indices, spans = (
            tokens.words,
            tokens.words.owners,
            chunk["spans"].flatten(),
        )
        starts, ends = (
            (doc_indices << 32) + tokens.code_points(doc_indices, offsets)
            for offsets in (words.starts, words.ends)
        )
        base_offsets = (
            np.repeat(
                np.arange(len(chunk)),
                chunk["spans"].value_lengths().fill_null(0).to_numpy(),
            )
            << 32
        )
        span_starts = np.searchsorted(
            ends, base_offsets + spans.field("start").to_numpy(), "right"
        )
        span_ends = np.searchsorted(
            starts, base_offsets + spans.field("end").to_numpy()
        )
        is_toxic = np.zeros(len(words), bool)
        is_toxic[concat_ranges(span_starts, np.maximum(span_ends - span_starts, 0))] = (
            True
        )

        sequence_starts = np.flatnonzero(
            (np.arange(len(words)) - words.offsets[doc_indices]) % SEQUENCE_TOKENS == 0
        )
        columns = {
            "features": np.hstack(
                _expand_to_tokens(tokens, *_build_type_features(tokens))
            ),
            "toxic": is_toxic,
        }
        serialized = {
            name: [part.tobytes() for part in np.split(rows, sequence_starts)[1:]]
            for name, rows in columns.items()
        }
        yield pa.record_batch(
            {name: pa.array(parts, pa.binary()) for name, parts in serialized.items()}
        )
