"""Text quality scoring by ordinal regression with a cumulative logit link (McCullagh, JRSS B 1980).

A single weight vector over hashed text features gives each document a latent score, which ordered
thresholds map to grades: P(grade >= g) = sigmoid(latent_score - threshold[g]). The features are
words, word shapes, and shape bigrams with a flag for immediately repeated words. Each is weighted
by the square root of its relative frequency, so document length alone does not affect the score.

The model is trained on a bounded sample. Scoring reads each text in full and requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import (
    TokenizedBatch,
    to_binary_array,
    hash_strings,
    marks,
    segment_ids,
    splitmix64,
    to_utf8_buffers,
)
from ledgerloom.llm.corpus import chunk_batches, map_texts
from ledgerloom.llm.training import SampleBound, minimise, sigmoid

_FEATURE_BITS = 17
_WORD_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100)),
        b"a" * 26 + b"A" * 26 + b"9" * 10 + b"a" * 0x80,
    ),
    np.uint8,
)


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model with shared weights and ascending thresholds for grades 1 and up."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, sample: pa.Table, num_grades: int, l2_penalty: float = 0.01
    ) -> QualityModel:
        """Fit on `text, label` by maximising the log-likelihood minus `l2_penalty * ||w||^2 / 2`.

        One featureless pseudo-observation per grade keeps the thresholds finite and distinct, even
        if a grade is missing or the sample is empty.
        """
        row_ids, feature_ids, values = _sample_features(sample)
        labels = np.append(sample["label"].to_numpy(), np.arange(num_grades)).astype(
            np.int64
        )
        num_features = 2**_FEATURE_BITS

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:num_features]
            thresholds = _to_ordered_thresholds(params[num_features:])
            latent_scores = np.bincount(
                row_ids, weights[feature_ids] * values, len(labels)
            )
            bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
            p_at_least = sigmoid(latent_scores - bounds[labels])
            p_above = sigmoid(latent_scores - bounds[labels + 1])
            likelihood = np.maximum(p_at_least - p_above, 1e-300)
            lower = p_at_least * (1 - p_at_least) / likelihood
            upper = p_above * (1 - p_above) / likelihood

            weight_grad = (
                np.bincount(
                    feature_ids, (upper - lower)[row_ids] * values, num_features
                )
                + l2_penalty * weights
            )
            threshold_grad = (
                np.bincount(labels, lower)[1:] - np.bincount(labels, upper)[:-1]
            )
            raw_threshold_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
                1, sigmoid(params[num_features + 1 :])
            )
            loss = l2_penalty * np.square(weights).sum() / 2 - np.log(likelihood).sum()
            return loss / len(labels), np.append(weight_grad, raw_threshold_grad) / len(
                labels
            )

        best_params = minimise(
            objective, np.zeros(num_features + num_grades - 1), steps=60
        )
        return cls(
            best_params[:num_features].astype(np.float32),
            _to_ordered_thresholds(best_params[num_features:]),
        )

    def tail_chances(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= g) for each text and each g from 0. Texts without words get grade 0."""
        row_ids, feature_ids, values = _extract_features(texts)
        latent_scores = np.bincount(
            row_ids, self.weights[feature_ids] * values, len(texts)
        )
        tail_probs = (
            sigmoid(latent_scores[:, None] - self.thresholds)
            * marks(row_ids, len(texts))[:, None]
        )
        return np.column_stack([np.ones(len(texts)), tail_probs])


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    num_grades: int,
    limits: SampleBound = SampleBound(1_200, 3_000_000),
) -> QualityModel:
    """Train a model on `ratings` (`doc_id, grade`), sampling documents up to `limits` per grade.

    Grades range from 0 (worst) to `num_grades - 1`. Null and out-of-range ratings are ignored.
    """
    valid_ratings = ratings.filter(f"grade >= 0 AND grade < {num_grades}")
    labels = valid_ratings.selectExpr("doc_id", "grade AS label")
    return QualityModel.fit(limits.draw(docs, labels), num_grades)


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_cols`, `expected_grade` and `score`, the probability of `min_grade` or higher.

    Texts are not truncated. A null or blank text has grade 0 with probability 1. Rows are processed
    independently, so null and duplicate ids pass through. Other columns are ignored, and empty
    input returns an empty result.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        tail_probs = model.tail_chances(texts)
        return [tail_probs[:, 1:].sum(axis=1), tail_probs[:, min_grade]]

    return map_texts(
        docs, score_batch, "expected_grade double, score double", keep_cols
    )


def select_documents(
    docs: DataFrame, model: QualityModel, min_grade: int = 1, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows with a `grade_documents` score of at least `min_score`, keeping all columns."""
    temp_cols = [f"_{i}" for i in range(len(docs.columns))]
    graded = grade_documents(docs, model, min_grade, docs.columns).toDF(
        *temp_cols, "grade", "score"
    )
    return (
        graded.filter(graded.score >= min_score).select(temp_cols).toDF(*docs.columns)
    )


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained values to ascending thresholds: the first as is, then softplus increments."""
    return np.cumsum(np.append(raw_thresholds[0], np.logaddexp(0, raw_thresholds[1:])))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix with unit-norm rows as COO `(row, feature, value)` arrays."""
    words = TokenizedBatch.split(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.ids]
    shape_hashes = splitmix64(hash_strings(_word_shapes(words.vocabulary)))[words.ids]
    context_hashes = np.roll(shape_hashes, 1) + (np.roll(word_hashes, 1) == word_hashes)
    context_hashes[marks(words.offsets, len(shape_hashes) + 1)[:-1]] = 0
    hashes = np.stack(
        [
            word_hashes,
            shape_hashes,
            splitmix64(context_hashes * np.uint64(3) + shape_hashes),
        ]
    )

    features = (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)
    packed_keys, counts = np.unique_counts(
        segment_ids(words.offsets) << _FEATURE_BITS | features
    )
    row_ids = packed_keys >> _FEATURE_BITS
    feature_ids = packed_keys & (2**_FEATURE_BITS - 1)
    return (
        row_ids,
        feature_ids,
        np.sqrt(counts / (len(hashes) * np.diff(words.offsets)[row_ids])),
    )


def _sample_features(sample: pa.Table) -> list[np.ndarray]:
    parts = [_extract_features(pa.array([], pa.string()))]
    row_offset = 0
    for chunk in chunk_batches(sample.to_batches(), "text"):
        row_ids, feature_ids, values = _extract_features(chunk["text"])
        parts.append((row_ids + row_offset, feature_ids, values))
        row_offset += len(chunk)
    return [np.concatenate(column) for column in zip(*parts)]


def _word_shapes(words: pa.Array) -> pa.Array:
    """Collapse runs of lowercase, uppercase, digits or the same symbol: `Hello!!` becomes `Aa!`."""
    data, offsets = to_utf8_buffers(words)
    shapes = _WORD_SHAPE_TABLE[data]
    run_starts = np.flatnonzero(
        marks(offsets, len(data) + 1)[:-1] | (shapes != np.roll(shapes, 1))
    )
    return to_binary_array(shapes[run_starts], np.searchsorted(run_starts, offsets))
