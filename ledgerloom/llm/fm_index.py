"""An FM-index over sequences of word ids (Ferragina and Manzini, FOCS 2000), with batched search.

Only the Burrows-Wheeler transform is stored, compressed in a wavelet tree; the text and its suffix
array are discarded after construction. All searches are vectorized over arrays of patterns.
"""

from __future__ import annotations

import numpy as np

from ledgerloom.llm.arrays import segment_ids


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = (np.cumsum(popcounts) - popcounts).astype(np.uint32)
        self.size = len(bits)
        self.zeros = len(bits) - int(popcounts.sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        preceding_bits = self._words.take(word_idx) & ~(-1 << (positions & 63)).view(
            np.uint64
        )
        return self._before.take(word_idx).astype(np.int64) + np.bitwise_count(
            preceding_bits
        )


class WaveletTree:
    """A sequence stored as one bit vector per level, within one bit per symbol of its entropy.

    Frequent symbols have short codes. The nodes are laid out without pointers, as in "The Wavelet
    Matrix" (Information Systems, 2015): on each level the zeros of all nodes precede the ones, and
    leaf nodes come last.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        counts = np.bincount(symbols, minlength=alphabet_size)
        weights = np.maximum(counts, 1)
        self._lengths = np.maximum(np.ceil(np.log2(weights.sum() / weights)), 1).astype(
            np.int8
        )
        self._codes = np.zeros(alphabet_size, np.int32)
        nodes = np.zeros(1, np.int32)
        for level in range(self._lengths.max()):
            leaf_symbols = np.flatnonzero(self._lengths == level + 1)
            nodes = np.concatenate([nodes, nodes | 1 << level])
            nodes, self._codes[leaf_symbols] = np.split(
                nodes, [len(nodes) - len(leaf_symbols)]
            )

        self.levels, codes = [], self._codes[symbols]
        for level, size in enumerate(self._reaching(symbols)):
            bits = (codes := codes[:size]) & (1 << level) != 0
            self.levels.append(BitVector(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        leaf_offsets = self._descend(
            np.arange(alphabet_size), np.zeros((1, alphabet_size), np.int64)
        )[0]
        self._shifts = np.cumsum(counts) - counts - leaf_offsets

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the rank at each position.

        `positions` has one column per symbol.
        """
        return self._descend(symbols, positions) + self._shifts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        deepest_first = np.argsort(-self._lengths[symbols], kind="stable")
        codes = self._codes[symbols[deepest_first]]
        cursors = positions.take(deepest_first, axis=1)
        for level, (bits, size) in enumerate(zip(self.levels, self._reaching(symbols))):
            ranks, is_set = (
                bits.rank(active := cursors[:, :size]),
                codes[:size] & (1 << level) != 0,
            )
            active[:] = np.where(is_set, ranks + bits.zeros, active - ranks)
        leaf_positions = np.empty_like(cursors)
        leaf_positions[:, deepest_first] = cursors
        return leaf_positions

    def _reaching(self, symbols: np.ndarray) -> list[int]:
        """Return the number of symbols that have a code bit at each level."""
        return (len(symbols) - np.cumsum(np.bincount(self._lengths[symbols])))[
            :-1
        ].tolist()


class FMIndex:
    """Counts phrase occurrences in the indexed sequences. Matches never span two sequences."""

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        vocab_size: int,
        is_duplicated: np.ndarray,
    ) -> None:
        """Index sequences of ids below `vocab_size`. Those flagged `is_duplicated` count twice."""
        sequence_ids = segment_ids(offsets + np.arange(len(offsets)))
        text = np.insert(ids + 1, offsets[1:], 0)
        suffixes = _suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1], vocab_size + 1)
        self._doubled = BitVector(is_duplicated[sequence_ids[suffixes]])

    def matching_statistics(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, occurrences: int
    ) -> np.ndarray:
        """Return the length of the longest matching suffix of each `ids[start:end]`.

        A suffix matches if it occurs at least `occurrences` times. Backward search narrows the
        suffix array range one word at a time, until too few occurrences remain.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(ends > starts)
        bounds = np.repeat([[0], [self._size]], len(active), axis=1)
        while len(active):
            positions = ends[active] - lengths[active] - 1
            bounds = self._transform.sorted_place(ids[positions] + 1, bounds)
            low, high = bounds + self._doubled.rank(bounds)
            matched = high - low >= occurrences
            lengths[active] += matched
            can_extend = matched & (positions > starts[active])
            active = active[can_extend]
            bounds = bounds.compress(can_extend, axis=1)
        return lengths

    def matches(
        self, ids: np.ndarray, offsets: np.ndarray, min_length: int, occurrences: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of maximal matches of at least `min_length` words.

        A match must occur at least `occurrences` times. A match that ends later never starts
        earlier, so matching statistics are only needed at a few end positions: the interval between
        two of them is bisected only while it could contain another sufficiently long match.
        """
        seq_start, high = offsets[:-1], offsets[1:]
        low = seq_start + min_length - 1
        low_start = seq_start
        high_start = high - self.matching_statistics(ids, seq_start, high, occurrences)
        spans = [np.stack([high_start, high])]
        intervals = np.stack([seq_start, low, low_start, high, high_start])
        while intervals.size:
            _, low, low_start, high, high_start = intervals
            needs_split = (
                (high - low > 1)
                & (low_start < high_start)
                & (high - low_start > min_length)
            )
            seq_start, low, low_start, high, high_start = intervals[:, needs_split]
            end = (low + high) // 2
            start = end - self.matching_statistics(ids, seq_start, end, occurrences)
            spans.append(np.stack([start, end]))
            halves = [seq_start, low, low_start, end, start], [
                seq_start,
                end,
                start,
                high,
                high_start,
            ]
            intervals = np.concatenate(halves, axis=1)

        starts, ends = np.concatenate(spans, axis=1)
        candidates = np.flatnonzero(ends - starts >= min_length)
        candidates = candidates[np.argsort(ends[candidates])]
        maximal = candidates[np.diff(starts[candidates], append=-1) != 0]
        return starts[maximal], ends[maximal]


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each 0 is a unique end-of-sequence sentinel."""
    keys = np.where(text == 0, np.arange(len(text)), text.astype(np.int64) + len(text))
    suffixes = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied, prefix_length = np.arange(len(text)), 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[sorted_suffixes] = np.maximum.accumulate(
            np.where(is_boundary[:-1], tied, 0)
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        keys = ranks[suffixes[tied]] * len(text) + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
