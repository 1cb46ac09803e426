"""Batches of texts as flat numpy arrays, for the work that tasks do on them.

Many sequences lie end to end in one array. Their `offsets` say where each begins, and have one
more entry for the end of the last.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, SPACE, LETTER, NUMBER = range(4)

# The code points that have Unicode's White_Space property.
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of sequences with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the sequence it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def marks(places: np.ndarray, size: int) -> np.ndarray:
    """`size` flags that are set at `places`."""
    flags = np.zeros(size, bool)
    flags[places] = True
    return flags


def runs(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of equal non-zero values. No run leaves its sequence."""
    cut = marks(offsets, len(values) + 1)
    cut[1:-1] |= values[1:] != values[:-1]
    inside = values.astype(bool, copy=False)
    return np.flatnonzero(inside & cut[:-1]), np.flatnonzero(inside & cut[1:]) + 1


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of integers, by the SplitMix64 generator's output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings that are not null."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `utf8`, as byte strings."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """One list of structs per sequence."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.LargeListArray.from_arrays(offsets, structs)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """64-bit hashes: the sum of a pseudorandom number for each byte at its place."""
    data, offsets = to_utf8_buffers(strings)
    places = concat_ranges(np.zeros(len(strings), np.int64), np.diff(offsets))
    sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(splitmix64(places * 256 + data))]
    )
    return splitmix64(np.diff(sums[offsets]))


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte offsets of the characters in UTF-8 `data`, and the class of each."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    first_bytes = data[starts]
    beyond_ascii = data[data >= 0x80].tobytes().decode().encode("utf-32-le")
    points, which = np.unique(np.frombuffer(beyond_ascii, "<u4"), return_inverse=True)
    distinct = pa.array(map(chr, [*range(0x100), *points.tolist()]), pa.string())
    tests = [
        pc.match_substring_regex(distinct, _WHITE_SPACE),
        pc.utf8_is_alpha(distinct),
        pc.utf8_is_numeric(distinct),
    ]
    table = np.select(
        list(map(np.asarray, tests)), [SPACE, LETTER, NUMBER], OTHER
    ).astype(np.uint8)
    classes = table[first_bytes]
    classes[first_bytes >= 0x80] = table[0x100 + which]
    return np.append(starts, len(data)), classes


class TokenizedBatch(NamedTuple):
    """The words of a batch of texts, as indices into the batch's own vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedBatch:
        """The runs of anything but ASCII white space."""
        data, offsets = to_utf8_buffers(texts)
        return cls.select(
            data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def select(
        cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
    ) -> TokenizedBatch:
        """The runs of the bytes flagged `in_word`."""
        starts, ends = runs(in_word, offsets)
        coded = to_binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        vocabulary = coded.dictionary.view(pa.large_string())
        return cls(
            vocabulary, coded.indices.to_numpy(), np.searchsorted(starts, offsets)
        )

    def joined(self, places: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The words at `places`, as one string per sequence with single spaces between."""
        groups = pa.LargeListArray.from_arrays(
            offsets, self.vocabulary.take(self.ids[places])
        )
        return pc.binary_join(groups, pa.scalar(" ", pa.large_string()))


class PhraseHasher:
    """Hashes any run of consecutive words in constant time, from polynomial prefix sums."""

    _BASE = 0xD1342543DE82EF95

    def __init__(self, words: TokenizedBatch) -> None:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(words.ids), base, np.uint64))

        terms = hash_strings(words.vocabulary)[words.ids] * powers(self._BASE)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self._inverses = powers(pow(self._BASE, -1, 2**64))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + lengths] - self._sums[starts]
        return splitmix64(sums * self._inverses[starts])
