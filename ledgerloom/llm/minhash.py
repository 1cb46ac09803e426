"""b-bit MinHash of word shingles (Li and König, WWW 2010), with exact Jaccard verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    PhraseHasher,
    TokenizedBatch,
    marks,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

SKETCH_SCHEMA = "n_shingles long, signature array<long>, buckets array<long>"

# One in 100,000 pairs at the threshold is underestimated by this many standard deviations.
_DEVIATIONS = 4.5


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the MinHash LSH sketch used to find candidate pairs.

    Each text is represented by its distinct shingles of `shingle_words` words, after ASCII
    lowercasing; a shorter text is a single shingle. Two texts are near duplicates if their Jaccard
    similarity is at least `percent` percent. With the defaults, LSH banding misses one in 50,000
    pairs at 75% similarity, and one in 8 million at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    hashes: int = 256
    bits: int = 2
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if 32 % self.bits or self.hashes * self.bits % 64:
            raise ValueError(
                "The signature must fill whole 64-bit words with whole minima."
            )
        if self.bands * self.band_rows > self.hashes:
            raise ValueError("The bands need more minima than there are hashes.")

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
        words = TokenizedBatch.split(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        widths = np.minimum(lengths, self.shingle_words)
        counts = np.where(lengths > 0, lengths - widths + 1, 0)
        hashes = PhraseHasher(words)(
            concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        unique_idx = np.flatnonzero(
            marks(offsets, len(hashes) + 1)[:-1] | (hashes != np.roll(hashes, 1))
        )
        return hashes[unique_idx], np.searchsorted(unique_idx, offsets)

    def sketch(self, texts: pa.Array) -> list:
        """Return `SKETCH_SCHEMA` columns: shingle count, packed signature, one bucket per band."""
        shingles, offsets = self.shingles(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        salts = splitmix64(np.arange(self.hashes) + self.seed * self.hashes)
        min_hashes = np.zeros((len(texts), self.hashes), np.uint64)
        for i, multiplier in enumerate(salts.astype(np.uint32) | 1):
            min_hashes[non_empty, i] = np.minimum.reduceat(values * multiplier, starts)
        # Rehash, because the low bits of a product are not random enough to use directly.
        min_hashes = splitmix64(min_hashes ^ salts)

        low_bits = (min_hashes & np.uint64(2**self.bits - 1)).reshape(
            -1, 64 // self.bits
        )
        signatures = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=1
        )
        buckets = (
            min_hashes[:, : self.bands * self.band_rows]
            .reshape(-1, self.band_rows)
            .sum(axis=1)
        )
        return [
            np.diff(offsets),
            _to_list_array(signatures, len(texts)),
            _to_list_array(buckets, len(texts)),
        ]

    def estimate(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for b-bit collisions."""
        diff_bits = (first ^ second).view(np.uint64)
        for power in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(2**power)
        low_bit_mask = np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
        mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1)
        return 1 - mismatches / (self.hashes * (1 - 0.5**self.bits))

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity at which a candidate pair is verified."""
        threshold = self.percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.hashes) / (
            1 - collision_prob
        )
        return threshold - _DEVIATIONS * stddev

    def links(self, tile: pa.Table) -> pa.Table:
        """Return spanning forest edges `src, dst` between groups with near duplicates in `tile`.

        Each row has its group's `root`, a `signature` and a `text`. Query rows (`asks`) are
        compared with reference rows (`answers`) in three stages: signature estimate, hashed shingle
        overlap, and exact verification on the words.
        """
        signatures = (
            pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1)
        )
        roots = tile["root"].to_numpy().copy()
        texts = tile["text"].combine_chunks()
        ref_rows = np.flatnonzero(tile["answers"].to_numpy())
        min_estimate = self.least_estimate()
        ref_signatures = signatures[ref_rows]
        intersector = None
        edges = []
        for row in np.flatnonzero(tile["asks"].to_numpy()):
            candidates = ref_rows[
                self.estimate(signatures[row], ref_signatures) >= min_estimate
            ]
            if not len(candidates := candidates[roots[candidates] != roots[row]]):
                continue
            intersector = intersector or _SetIntersector(*self.shingles(texts))
            candidates = candidates[self._suffices(*intersector.count(row, candidates))]
            while len(candidates):
                if self.are_linked(texts[row].as_py(), texts[candidates[0]].as_py()):
                    edges.append((roots[row], roots[candidates[0]]))
                    roots[roots == roots[row]] = roots[candidates[0]]
                candidates = candidates[1:][roots[candidates[1:]] != roots[row]]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
        )

    def are_linked(self, first: str, second: str) -> bool:
        """Return whether two non-blank texts are near duplicates, comparing unhashed shingles."""
        first_set = self._exact_set(first.encode())
        second_set = self._exact_set(second.encode())
        return self._suffices(
            len(first_set & second_set), len(first_set) + len(second_set)
        )

    def _suffices(
        self, intersection_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def _exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )


class _SetIntersector:
    """Intersects one set of hashes with many others."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray) -> None:
        unique_hashes, self._ids = np.unique_inverse(hashes)
        self._held = np.zeros(len(unique_hashes), np.int32)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)

    def count(self, row: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's intersection size with `row`, and the sum of both set sizes."""
        query_ids = self._ids[self._starts[row] :][: self._sizes[row]]
        sizes = self._sizes[candidates]
        self._held[query_ids] = 1
        hits = self._held[self._ids[concat_ranges(self._starts[candidates], sizes)]]
        self._held[query_ids] = 0
        return np.add.reduceat(
            hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        ), sizes + len(query_ids)


def _to_list_array(values: np.ndarray, num_rows: int) -> pa.Array:
    offsets = np.arange(num_rows + 1) * (len(values) // num_rows)
    return pa.LargeListArray.from_arrays(offsets, values.view(np.int64))
