"""Toxic span detection with a linear-chain conditional random field (Lafferty et al., ICML 2001).

Each word is tagged as clean or toxic. The emission score of a toxic tag comes from hashed features
of the word, its prefix and its suffix. Two consecutive toxic tags add a pairwise score, which is all
a transition matrix can express with two tags. Forward-backward gives each word's marginal
probability of being toxic. A logistic regression maps a document's top-k probabilities to its
score, so the labels determine whether one borderline word is enough, and toxic words carry the same
weight regardless of document length.

The CRF is trained on labelled spans from a size-limited sample. When only document-level labels are
available, `infer_toxic_spans` derives span labels first. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import (
    LETTER,
    TokenizedBatch,
    characters,
    hash_strings,
    to_struct_list_array,
    marks,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
    splitmix64,
    to_utf8_buffers,
)
from ledgerloom.llm.corpus import chunk_batches, map_texts
from ledgerloom.llm.training import Adam, SampleBound, minimise, sigmoid

SPANS = "array<struct<start: long, end: long>>"

_FEATURE_BITS = 18
_BATCH_SIZE = 64
_MIN_TOXIC_TEXTS = 4
# How many top word probabilities score a document, and the epsilon that clips them away from 0 and 1.
_PEAKS, _LEAST_DOUBT = 3, 1e-4


class _Tokens(NamedTuple):
    """The alphanumeric tokens of a batch. Positions are code point offsets from the batch start."""

    words: TokenizedBatch
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        data, offsets = to_utf8_buffers(texts)
        character_offsets, classes = characters(data)
        in_word = classes >= LETTER
        text_offsets = np.searchsorted(character_offsets, offsets)
        words = TokenizedBatch.select(
            data, offsets, np.repeat(in_word, np.diff(character_offsets))
        )
        lowercased = pc.utf8_lower(words.vocabulary)
        word_hash = hash_strings(lowercased)
        prefix_hash = hash_strings(pc.utf8_slice_codeunits(lowercased, 0, 5))
        suffix_hash = hash_strings(pc.utf8_slice_codeunits(lowercased, -4))
        # The full word gets three weights, so one hash collision with a toxic word does not flag it.
        hashes = np.stack([word_hash, prefix_hash, suffix_hash, word_hash, word_hash])
        hashes = splitmix64(hashes + np.arange(len(hashes), dtype=np.uint64)[:, None])
        return cls(words, hashes, *runs(in_word, text_offsets), text_offsets)

    def chain(self) -> _SequenceFeatures:
        features = (self.hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)
        has_previous = ~marks(self.words.offsets, len(self.starts) + 1)
        return _SequenceFeatures(
            features, self.words.ids, has_previous, self.words.offsets
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Convert a token mask to spans of consecutive tokens, with offsets relative to each text."""
        start_token, end_token = runs(mask, self.words.offsets)
        offsets = np.searchsorted(start_token, self.words.offsets)
        text_start = self.text_offsets[segment_ids(offsets)]
        return to_struct_list_array(
            offsets,
            start=self.starts[start_token] - text_start,
            end=self.ends[end_token - 1] - text_start,
        )

    def flags(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the tokens that overlap any of their text's `spans`."""
        text_ids = pc.list_parent_indices(spans).to_numpy()
        flat_spans = spans.flatten()
        text_start = self.text_offsets[text_ids]
        text_end = self.text_offsets[text_ids + 1]
        start, end = (
            np.clip(
                text_start + flat_spans.field(name).fill_null(0).to_numpy(),
                text_start,
                text_end,
            )
            for name in ("start", "end")
        )
        start_token = np.searchsorted(self.ends, start, "right")
        end_token = np.searchsorted(self.starts, end)
        return marks(
            concat_ranges(start_token, np.maximum(end_token - start_token, 0)),
            len(self.starts),
        )


class _SequenceFeatures(NamedTuple):
    """CRF input: features per distinct word, each token's word id, and whether it has a predecessor."""

    features: np.ndarray
    ids: np.ndarray
    follows: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class ToxicityTagger:
    """A CRF word tagger with a document-level classifier.

    `weights` has one entry per hashed feature. `transitions` holds the toxic tag's bias and pairwise
    weight. `verdict` holds the classifier's coefficients for the top word log-odds, then its bias.
    """

    weights: np.ndarray
    transitions: np.ndarray
    verdict: np.ndarray

    @classmethod
    def fit(cls, examples: pa.Table, steps: int = 120) -> ToxicityTagger:
        """Fit the CRF on the `spans` of each `text`, then the document classifier on its `label`."""
        prior_weights = np.eye(_PEAKS + 1)[0]
        weights = np.zeros(2**_FEATURE_BITS, np.float32)
        tagger = cls(weights, np.array([-6.0, 0.0]), prior_weights)
        train_batches = []
        for batch in examples.to_batches(_BATCH_SIZE):
            tokens = _Tokens.of(batch["text"])
            train_batches.append((tokens.chain(), tokens.flags(batch["spans"])))
        if not train_batches:
            return tagger
        optimiser = Adam([tagger.weights, tagger.transitions], 0.2, steps, damping=0.01)
        for chain, is_toxic in islice(cycle(train_batches), steps):
            optimiser.step(tagger._gradients(chain, is_toxic))

        top_logits = np.vstack(
            [
                _top_log_odds(tagger._marginals(c)[0], c.offsets)
                for c, _ in train_batches
            ]
        )
        classifier_weights = _fit_document_classifier(
            top_logits, examples["label"].to_numpy(), prior_weights
        )
        return replace(tagger, verdict=classifier_weights)

    def tag(self, texts: pa.Array) -> list:
        """Return each text's score, expected fraction of toxic words, and toxic spans.

        The score is floored at that fraction, so a text consisting of a single toxic word is toxic.
        """
        tokens = _Tokens.of(texts)
        (probs, _), offsets = self._marginals(tokens.chain()), tokens.words.offsets
        lengths = np.diff(offsets)
        toxic_share = np.bincount(segment_ids(offsets), probs, len(texts)) / np.maximum(
            lengths, 1
        )
        score = sigmoid(_top_log_odds(probs, offsets) @ self.verdict) * (lengths > 0)
        return [np.maximum(score, toxic_share), toxic_share, tokens.spans(probs >= 0.5)]

    def _marginals(self, chain: _SequenceFeatures) -> tuple[np.ndarray, np.ndarray]:
        bias, pairwise_weight = self.transitions
        scores = self.weights[chain.features].sum(axis=0, dtype=np.float64) + bias
        return compute_chain_marginals(
            scores[chain.ids], pairwise_weight * chain.follows
        )

    def _gradients(
        self, chain: _SequenceFeatures, is_toxic: np.ndarray
    ) -> list[np.ndarray]:
        """Return the feature and transition gradients: expected minus observed counts."""
        token_probs, pair_probs = self._marginals(chain)
        word_grads = np.bincount(
            chain.ids, token_probs - is_toxic, chain.features.shape[1]
        )
        tiled_grads = np.tile(word_grads, len(chain.features))
        feature_grads = np.bincount(
            chain.features.ravel(), tiled_grads, len(self.weights)
        )
        pair_grads = (pair_probs - (is_toxic[:-1] & is_toxic[1:]))[chain.follows[1:-1]]
        return [
            feature_grads.astype(np.float32),
            np.array([word_grads.sum(), pair_grads.sum()]),
        ]


def train_on_spans(
    examples: DataFrame, limits: SampleBound = SampleBound()
) -> ToxicityTagger:
    """Fit a tagger on `doc_id, text, spans`, sampling rows with and without spans up to `limits` each."""
    labels = examples.selectExpr("doc_id", "size(spans) > 0 AS label")
    return ToxicityTagger.fit(limits.draw(examples, labels, "spans"))


def train_on_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleBound = SampleBound()
) -> ToxicityTagger:
    """Fit a tagger from document-level `doc_id, toxic` labels, sampling up to `limits` per class.

    Null labels are ignored. A tagger trained without any toxic documents detects nothing.
    """
    sample = limits.draw(docs, labels.selectExpr("doc_id", "boolean(toxic) AS label"))
    return ToxicityTagger.fit(sample.append_column("spans", infer_toxic_spans(sample)))


def score_toxicity(
    docs: DataFrame, tagger: ToxicityTagger, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_cols` plus each document's `score`, `toxic_share` of words, and toxic `spans`.

    Spans are `start, end` code point offsets with an exclusive end. Texts are not truncated, and a
    text that is null or has no words scores 0. Rows are scored independently, so null and duplicate
    ids are passed through. Other columns are ignored, and empty input gives an empty result.
    """
    return map_texts(
        docs, tagger.tag, f"score double, toxic_share double, spans {SPANS}", keep_cols
    )


def infer_toxic_spans(
    sample: pa.Table, iterations: int = 4, min_attribution: float = 0.04
) -> pa.ChunkedArray:
    """Infer, for each `text`, the spans of the words that explain a positive `label`.

    A word is a candidate if it, or its prefix, occurs in several toxic texts and almost no clean
    ones. Each toxic text distributes one unit of attribution across its candidates, in proportion to
    each candidate's mean attribution over the texts containing it. Iterating filters out rare words
    that merely co-occur with a toxic word.
    """
    batches = [
        _Tokens.of(chunk["text"])
        for chunk in chunk_batches(sample.to_batches(), "text")
    ]
    if not batches:
        return pa.chunked_array(
            [], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )
    batch_offsets = lengths_to_offsets(
        [len(tokens.text_offsets) - 1 for tokens in batches]
    )
    text_id_chunks, hash_chunks = [], []
    for tokens, batch_offset in zip(batches, batch_offsets):
        pairs = np.unique(segment_ids(tokens.words.offsets) << 32 | tokens.words.ids)
        text_id_chunks.append((pairs >> 32) + batch_offset)
        hash_chunks.append(tokens.hashes[:2, pairs & 0xFFFFFFFF])
    text_ids, is_toxic = np.concatenate(text_id_chunks), sample["label"].to_numpy()
    (vocab_hashes, word_ids), (_, prefix_ids) = map(
        np.unique_inverse, np.concatenate(hash_chunks, axis=1)
    )

    def count_toxic_support(feature_ids: np.ndarray) -> np.ndarray:
        toxic_counts = np.bincount(feature_ids, is_toxic[text_ids])
        total_counts = np.bincount(feature_ids)
        return np.where(
            toxic_counts / total_counts > 0.75 + is_toxic.mean() / 4, toxic_counts, 0
        )[feature_ids]

    word_support = count_toxic_support(word_ids)
    support = np.maximum(word_support, count_toxic_support(prefix_ids))
    doc_freq = np.bincount(word_ids)
    is_candidate = (
        (word_support > 0) & (support >= _MIN_TOXIC_TEXTS) & is_toxic[text_ids]
    )
    text_ids, word_ids, weights = (
        text_ids[is_candidate],
        word_ids[is_candidate],
        support[is_candidate] ** 2,
    )
    for _ in range(iterations):
        attribution = np.bincount(
            word_ids,
            weights / np.bincount(text_ids, weights)[text_ids],
            len(vocab_hashes),
        )
        attribution = attribution / (doc_freq + 1)
        weights = attribution[word_ids]

    toxic_hashes = vocab_hashes[attribution >= min_attribution]
    spans = []
    for tokens, batch_offset in zip(batches, batch_offsets):
        is_toxic_word = np.isin(tokens.hashes[0], toxic_hashes)[tokens.words.ids]
        spans.append(
            tokens.spans(
                is_toxic_word
                & is_toxic[segment_ids(tokens.words.offsets) + batch_offset]
            )
        )
    return pa.chunked_array(spans)


def compute_chain_marginals(
    scores: np.ndarray, pair_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on binary tags, returning P(1) per position and P(1, 1) per adjacent pair.

    A tag sequence scores `scores[t]` for a 1 at `t`, and `pair_scores[t]` for ones at both `t - 1`
    and `t`. `pair_scores` is one entry longer than `scores`. Zeros in it, such as those at both ends,
    separate independent chains.
    """
    odds = np.exp(np.clip(scores, -30, 30))
    pair_potentials = np.exp(pair_scores)
    forward = _compute_forward_odds(odds, pair_potentials[:-1])
    backward = _compute_forward_odds(odds[::-1], pair_potentials[:0:-1])[::-1]
    token_odds = forward * backward / odds
    pair_odds = forward[:-1] * backward[1:] * pair_potentials[1:-1]
    return token_odds / (1 + token_odds), pair_odds / (
        1 + forward[:-1] + backward[1:] + pair_odds
    )


def _top_log_odds(probs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row per text: the log-odds of its top `probs`, descending, then a 1 for the bias."""
    text_ids = segment_ids(offsets)
    remaining = probs.copy()
    top_probs = np.zeros((_PEAKS, len(offsets) - 1))
    for maxima in top_probs:
        np.maximum.at(maxima, text_ids, remaining)
        max_positions = np.flatnonzero(remaining == maxima[text_ids])
        remaining[max_positions[np.diff(text_ids[max_positions], prepend=-1) > 0]] = 0
    top_probs = top_probs.clip(_LEAST_DOUBT, 1 - _LEAST_DOUBT)
    return np.column_stack(
        [*np.log(top_probs / (1 - top_probs)), np.ones(len(offsets) - 1)]
    )


def _fit_document_classifier(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with L2 regularisation towards `prior`.

    All weights except the bias are parameterised as squares, so an additional toxic word never
    lowers a score.
    """
    powers = np.append(np.full(_PEAKS, 2), 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params**powers
        logits = (features * weights).sum(axis=1)
        prior_delta = weights - prior
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + np.square(
            prior_delta
        ).sum() / 2
        weight_grads = (features.T * (sigmoid(logits) - labels)).sum(
            axis=1
        ) + prior_delta
        return loss, weight_grads * powers * params ** (powers - 1)

    return minimise(objective, np.full(_PEAKS + 1, 0.5), steps=100) ** powers


def _compute_forward_odds(odds: np.ndarray, pair_potentials: np.ndarray) -> np.ndarray:
    """Return the odds of a 1 at each position, given the chain up to that position.

    The chain is reshaped into a square matrix so that NumPy can vectorise across its blocks. Each
    block is run from both initial tags to get its transfer matrix, and those matrices are then
    chained to find each block's actual initial odds.
    """
    block_size = math.isqrt(len(odds)) + 1
    unary, pairwise = (
        np.resize(np.append(v, 1.0), (block_size, block_size)).T.copy()
        for v in (odds, pair_potentials)
    )
    forward_0, forward_1 = np.empty((2, block_size, 2, block_size))
    alpha_0, alpha_1 = np.eye(2)[:, :, None]
    for step in range(block_size):
        alpha_0, alpha_1 = alpha_0 + alpha_1, unary[step] * (
            alpha_0 + pairwise[step] * alpha_1
        )
        forward_0[step], forward_1[step] = alpha_0, alpha_1 = (
            alpha_0 / alpha_0[0],
            alpha_1 / alpha_0[0],
        )

    initial_odds = [0.0]
    for from_0, from_1, scale in zip(
        *forward_1[-1, :, :-1].tolist(), forward_0[-1, 1].tolist()
    ):
        initial_odds.append(
            (from_0 + from_1 * initial_odds[-1]) / (1 + scale * initial_odds[-1])
        )
    filtered_odds = (forward_1[:, 0] + forward_1[:, 1] * initial_odds) / (
        1 + forward_0[:, 1] * initial_odds
    )
    return filtered_odds.T.ravel()[: len(odds)]
