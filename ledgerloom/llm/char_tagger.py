"""A character-level BiLSTM-CRF tagger (Lample et al., NAACL 2016), implemented in NumPy.

Tag 0 is the background class. Text windows are batched along the last axis of every array, so each
time step is a single matrix product over hundreds of windows and both directions. The gates use
the softsign activation, `x / (1 + |x|)`, which NumPy computes five times as fast as `tanh`.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import (
    characters,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_utf8_buffers,
)
from ledgerloom.llm.training import Adam

# Each window tags `_CORE` characters, with `_MARGIN` characters of context on either side.
_CORE, _MARGIN = 448, 32
_WINDOWS_PER_BATCH = 640
_LESSON_LENGTH, _LESSONS_PER_STEP = 56, 64
_LEARNING_RATE = 0.04

# Character groups that are normalized to one symbol. Other ASCII characters map to themselves,
# and non-ASCII characters map to a symbol for their class: other, space, letter or number.
_EQUIVALENT_CHARS = {
    "0": string.digits,
    "A": string.ascii_uppercase,
    " ": string.whitespace,
}
_CLASS_SYMBOLS = np.frombuffer(b"~ e0", np.uint8)
_PADDING = ord(" ")


def encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each code point as a symbol and return the symbols and per-text offsets."""
    lookup = np.arange(0x100, dtype=np.uint8)
    for symbol, chars in _EQUIVALENT_CHARS.items():
        lookup[list(chars.encode())] = ord(symbol)
    data, offsets = to_utf8_buffers(texts)
    starts, classes = characters(data)
    symbols = lookup[data[starts[:-1]]]
    non_ascii_idx = np.flatnonzero(symbols >= 0x80)
    symbols[non_ascii_idx] = _CLASS_SYMBOLS[classes[non_ascii_idx]]
    return symbols, np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class CharTagger:
    """A BiLSTM-CRF model. The first axis of `gates` and `outputs` is the LSTM direction."""

    embedding: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, n_tags: int, hidden: int = 8, embedded: int = 6, seed: int = 0
    ) -> CharTagger:
        """Create a randomly initialized model that tags everything as background."""
        rng = np.random.default_rng(seed)
        gates = rng.normal(0, 0.4, (2, 4 * hidden, hidden + embedded + 1))
        gates[:, hidden : 2 * hidden, -1] += 2
        embedding = rng.normal(0, 0.3, (embedded, 0x80))
        params = (
            embedding,
            gates,
            np.zeros((2, n_tags, hidden)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def learn(
        self, symbols: np.ndarray, tags: np.ndarray, steps: int, seed: int = 0
    ) -> None:
        """Train the model in place on short windows sampled from one long tagged sequence.

        Most windows are centered on tagged characters, balanced equally across tags. The rest are
        centered on untagged digits and special characters, or sampled uniformly.
        """
        rng = np.random.default_rng(seed)
        symbols = np.pad(symbols, _LESSON_LENGTH, constant_values=_PADDING)
        tags = np.pad(tags, _LESSON_LENGTH)
        pools = _build_sampling_pools(symbols, tags)
        optimizer = Adam(self.parameters(), _LEARNING_RATE, steps)
        for _ in range(steps if tags.any() else 0):
            centers = np.concatenate(
                [rng.choice(pool, n_samples) for pool, n_samples in pools]
            )
            positions = (
                centers + np.arange(_LESSON_LENGTH)[:, None] - _LESSON_LENGTH // 2
            )
            gradients = self.gradients(symbols[positions], tags[positions])
            norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            optimizer.step([gradient / max(norm, 100) for gradient in gradients])

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.gates, self.outputs, self.transitions]

    def tag(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict a tag for every symbol in texts of any length.

        Each text is split into overlapping windows that are decoded independently. If adjacent
        windows disagree at their boundary, the span between their midpoints is decoded again using
        each window's scores for its own half, so the whole text gets one consistent path.
        """
        lengths = np.diff(offsets)
        window_offsets = lengths_to_offsets(-(-lengths // _CORE))
        text_ids = segment_ids(window_offsets)
        starts = (
            offsets[text_ids]
            + (np.arange(len(text_ids)) - window_offsets[text_ids]) * _CORE
        )
        core_tags = np.zeros((len(text_ids), _CORE), np.uint8)
        relative_positions = np.arange(-_MARGIN, _CORE + _MARGIN)[:, None]
        # Batches overlap by one window so that every pair of adjacent windows shares a batch.
        for batch_start in range(0, len(text_ids), _WINDOWS_PER_BATCH - 1):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            positions = starts[batch] + relative_positions
            in_bounds = (positions >= offsets[text_ids[batch]]) & (
                positions < offsets[text_ids[batch] + 1]
            )
            scores = self.scores(
                np.where(in_bounds, symbols.take(positions, mode="clip"), _PADDING)
            )
            paths = self._reconciled(scores, text_ids[batch])
            if batch_start:
                paths[: _CORE // 2, 0] = core_tags[batch_start, : _CORE // 2]
            core_tags[batch] = paths.T
        return core_tags.ravel()[concat_ranges(window_offsets[:-1] * _CORE, lengths)]

    def scores(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores with shape (position, tag, window).

        If given, `cache` collects the activations needed for backpropagation.
        """
        (length, batch_size), (_, n_tags, hidden) = windows.shape, self.outputs.shape
        inputs = np.ones((2, self.gates.shape[2], batch_size), self.gates.dtype)
        inputs[:, :hidden] = cell = np.zeros((2, hidden, batch_size), self.gates.dtype)
        scores = np.empty((length, 2, n_tags, batch_size), self.gates.dtype)
        for step in range(length):
            for direction, position in enumerate((step, -1 - step)):
                self.embedding.take(
                    windows[position], 1, inputs[direction, hidden:-1], "clip"
                )
            gates = _softsign(self.gates @ inputs)
            gates[:, : 3 * hidden] *= 0.5
            gates[:, : 3 * hidden] += 0.5
            in_gate, forget_gate, out_gate, candidate = gates.reshape(
                2, 4, hidden, batch_size
            ).swapaxes(0, 1)
            prev_cell = cell
            cell = forget_gate * cell + in_gate * candidate
            cell_activation = _softsign(cell)
            if cache is not None:
                cache.append(
                    (
                        inputs.copy(),
                        in_gate,
                        forget_gate,
                        out_gate,
                        candidate,
                        prev_cell,
                        cell_activation,
                    )
                )
            np.multiply(out_gate, cell_activation, out=inputs[:, :hidden])
            np.matmul(self.outputs, inputs[:, :hidden], out=scores[step])
        return scores[:, 0] + scores[::-1, 1]

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Compute negative log-likelihood gradients for `tags` by backpropagation through time."""
        cache: list = []
        scores = self.scores(windows, cache)
        d_scores, d_transitions = _crf_gradients(scores, self.transitions, tags)
        (
            inputs,
            in_gate,
            forget_gate,
            out_gate,
            candidate,
            prev_cell,
            cell_activation,
        ) = map(np.stack, zip(*cache))
        (length, batch_size), hidden = windows.shape, self.outputs.shape[2]
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(self.gates.dtype)
        d_lstm_out = self.outputs.swapaxes(1, 2) @ d_scores

        d_hidden_d_cell = out_gate * _softsign_derivative(cell_activation)
        gate_operands = [
            (in_gate, candidate),
            (forget_gate, prev_cell),
            (out_gate, cell_activation),
        ]
        local_grads = [
            operand * _softsign_derivative(2 * gate - 1) / 2
            for gate, operand in gate_operands
        ]
        d_gates = np.stack(
            [*local_grads, in_gate * _softsign_derivative(candidate)], axis=2
        )
        d_inputs = np.empty_like(inputs)
        d_hidden_next = d_cell_next = 0
        for step in reversed(range(length)):
            d_hidden = d_lstm_out[step] + d_hidden_next
            d_cell = d_hidden * d_hidden_d_cell[step] + d_cell_next
            d_gates[step] *= np.stack([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_inputs[step] = self.gates.swapaxes(1, 2) @ d_gates[step].reshape(
                2, -1, batch_size
            )
            d_hidden_next = d_inputs[step, :, :hidden]
            d_cell_next = d_cell * forget_gate[step]

        symbols = np.stack([windows, windows[::-1]], axis=1).ravel()
        d_embedded = d_inputs[:, :, hidden:-1].transpose(2, 0, 1, 3)
        return [
            np.stack(
                [
                    np.bincount(symbols, row.ravel(), self.embedding.shape[1])
                    for row in d_embedded
                ]
            ),
            (d_gates.reshape(length, 2, -1, batch_size) @ inputs.swapaxes(2, 3)).sum(
                axis=0
            ),
            (d_scores @ (out_gate * cell_activation).swapaxes(2, 3)).sum(axis=0),
            d_transitions,
        ]

    def _reconciled(self, scores: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Decode consecutive windows and resolve conflicts at their boundaries.

        Returns tags with shape (position, window), excluding the margins.
        """
        paths = viterbi_decode(scores, self.transitions)
        half = _CORE // 2
        boundary = np.array([_MARGIN - 1, _MARGIN])
        has_conflict = (paths[boundary + _CORE, :-1] != paths[boundary, 1:]).any(axis=0)
        left = np.flatnonzero(has_conflict & (text_ids[:-1] == text_ids[1:]))
        core_tags = paths[_MARGIN:-_MARGIN]
        scores = scores[_MARGIN:-_MARGIN]
        if len(left):
            span_scores = np.concatenate(
                [scores[half:, :, left], scores[:half, :, left + 1]]
            )
            tags = np.arange(len(self.transitions))[:, None]
            for end, fixed_tags in (
                (0, core_tags[half, left]),
                (-1, core_tags[half - 1, left + 1]),
            ):
                span_scores[end] = np.where(tags == fixed_tags, 0, -np.inf)
            span_tags = viterbi_decode(span_scores, self.transitions)
            core_tags[half:, left], core_tags[:half, left + 1] = (
                span_tags[:half],
                span_tags[half:],
            )
        return core_tags


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode (position, tag, window) `scores` into the best tag paths, as (position, window)."""
    best = scores.copy()
    for step in range(1, len(best)):
        best[step] += (best[step - 1][:, None] + transitions[:, :, None]).max(axis=0)
    paths = np.empty((len(best), best.shape[2]), np.uint8)
    paths[-1] = best[-1].argmax(axis=0)
    for step in reversed(range(len(best) - 1)):
        paths[step] = (best[step] + transitions.take(paths[step + 1], axis=1)).argmax(
            axis=0
        )
    return paths


def _build_sampling_pools(
    symbols: np.ndarray, tags: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """Return pools of training window centers, each with its number of samples per step."""
    is_digit = symbols == ord("0")
    is_prose = np.isin(symbols, list(f"{string.ascii_letters} .,".encode()))
    entity_tags = np.unique(tags[tags > 0])
    weighted_pools = [
        *(
            (np.flatnonzero(tags == tag), 3 / 4 / len(entity_tags))
            for tag in entity_tags
        ),
        (np.flatnonzero(is_digit & (tags == 0)), 1 / 8),
        (np.flatnonzero(~is_digit & ~is_prose & (tags == 0)), 1 / 16),
        (np.arange(_LESSON_LENGTH, len(tags) - _LESSON_LENGTH), 1 / 16),
    ]
    return [
        (pool, math.ceil(weight * _LESSONS_PER_STEP))
        for pool, weight in weighted_pools
        if len(pool)
    ]


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts using forward-backward."""
    exp_scores = np.exp((scores - scores.max(axis=1, keepdims=True)).astype(np.float64))
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = exp_scores.copy()
    for step in range(1, len(exp_scores)):
        forward[step] *= exp_transitions.T @ (
            forward[step - 1] / forward[step - 1].sum(axis=0)
        )
        backward[-1 - step] *= exp_transitions @ (
            backward[-step] / backward[-step].sum(axis=0)
        )
    marginals = forward * backward / exp_scores
    normalizers = (forward[:-1] * (exp_transitions @ backward[1:])).sum(
        axis=1, keepdims=True
    )
    expected_pairs = exp_transitions * (
        (forward[:-1] / normalizers) @ backward[1:].swapaxes(1, 2)
    ).sum(axis=0)
    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_pairs = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    return (
        marginals / marginals.sum(axis=1, keepdims=True) - one_hot,
        expected_pairs - observed_pairs,
    )


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activations))
