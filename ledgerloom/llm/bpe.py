"""Byte-level BPE encoding and decoding using batched merge rounds.

Each task splits a batch of texts into words and stores the symbols of all distinct words in one
flat array. In each round, every word merges all occurrences of its lowest-ranked pair. Ranks come
from a binary search over the sorted pair keys, and only pairs adjacent to a merge are looked up
again. No shuffle is needed, and only the vocabulary is sent to the executors.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm.arrays import (
    SPACE,
    to_binary_array,
    characters,
    marks,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffers,
)
from ledgerloom.llm.corpus import map_column, map_texts

# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Bytes that a vocabulary file stores as is. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE tokenizer that stores its vocabulary and merge rules as arrays."""

    token_bytes: np.ndarray
    token_offsets: np.ndarray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(
        cls, filename: str = "byte_bpe_50k.json", directory: str | None = None
    ) -> BytePairTokenizer:
        """Load a `tokenizers` JSON file from `directory`, which defaults to `$TOKENIZER_DIR`.

        Ignores truncation and padding. Raises ValueError if the file is not plain byte-level BPE.
        """
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        spec = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        to_latin_1 = {0x100 + index: byte for index, byte in enumerate(unprintable)}
        vocabulary = spec["model"]["vocab"]
        ids = {
            token.translate(to_latin_1).encode("latin-1"): n
            for token, n in vocabulary.items()
        }
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        tokens = {n: token for token, n in [*ids.items(), *special_ids.items()]}
        data, offsets = to_utf8_buffers(
            pa.array([tokens.get(n, b"") for n in range(max(tokens) + 1)])
        )

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        keys = np.array(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64
        )
        order = np.argsort(keys)
        within_token = ~marks(offsets, len(data) + 1)[1:-1]
        return cls(
            token_bytes=data,
            token_offsets=offsets,
            byte_ids=np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, _NO_MERGE).astype(np.int32),
            merged_ids=np.array([vocabulary[a + b] for a, b in pairs], np.int32),
            joinable=marks(_byte_pairs(data)[within_token], 2**16),
            special_ids=special_ids,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Special token strings map to their own ids."""
        data, offsets = to_utf8_buffers(texts)
        special_starts, special_ends, special_ids = self._special_tokens(data, offsets)
        is_boundary = _find_word_boundaries(
            data, np.concatenate([offsets, special_starts, special_ends])
        )
        is_boundary[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        ids, id_offsets = self._encode_words(*to_utf8_buffers(words.dictionary))
        word_idx = words.indices.to_numpy()
        starts = id_offsets[word_idx]
        counts = np.diff(id_offsets)[word_idx]
        special_idx = np.searchsorted(word_offsets, special_starts)
        starts[special_idx], counts[special_idx] = (
            len(ids) + np.arange(len(special_idx)),
            1,
        )
        ids = np.concatenate([ids, special_ids.astype(np.int32)])[
            concat_ranges(starts, counts)
        ]
        text_offsets = lengths_to_offsets(counts)[
            np.searchsorted(word_offsets, offsets)
        ]
        return pa.LargeListArray.from_arrays(text_offsets, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.token_offsets) - 1)
        ids = np.where(in_vocab, ids, 0)
        sizes = np.diff(self.token_offsets)[ids] * in_vocab
        data = self.token_bytes[concat_ranges(self.token_offsets[ids], sizes)].tobytes()
        offsets = lengths_to_offsets(sizes)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            data[start:end].decode(errors="replace") for start, end in pairwise(offsets)
        ]
        return pa.array(texts, pa.large_string())

    def _special_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of special tokens, using leftmost-longest matching."""
        raw, spans = data.tobytes(), []
        if any(token in raw for token in self.special_ids):
            longest_first = sorted(self.special_ids, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            matches = (
                m
                for bounds in pairwise(offsets)
                for m in pattern.finditer(raw, *bounds)
            )
            spans = [(*match.span(), self.special_ids[match[0]]) for match in matches]
        return np.array(spans, np.int64).reshape(-1, 3).T

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the merge rounds and return the flattened token ids and per-word offsets."""
        # A merge cannot span two bytes that are never adjacent in any token. Splitting words there
        # gives the same result and avoids most of the merge rounds for very long words.
        is_last = marks(offsets, len(data) + 1)[1:]
        is_last[:-1] |= ~self.joinable[_byte_pairs(data)]
        symbols = self.byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        ranks = np.full(len(data), _NO_MERGE, np.int32)
        final_ids = np.full(len(data), -1, np.int32)
        stale_idx = np.flatnonzero(~is_last)
        while len(symbols):
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
            bounds = np.concatenate([[0], np.flatnonzero(is_last) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            active = min_ranks != _NO_MERGE
            final_ids[positions[~active]] = symbols[~active]

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & active)
            )
            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            ranks[merge_idx], is_last[merge_idx], active[merge_idx + 1] = (
                _NO_MERGE,
                is_last[merge_idx + 1],
                False,
            )
            active_idx = np.flatnonzero(active)
            changed = marks(merge_idx, len(symbols))[active_idx]
            symbols = symbols[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            is_last = is_last[active_idx]
            stale_idx = np.flatnonzero((changed[:-1] | changed[1:]) & ~is_last[:-1])
        token_starts = np.flatnonzero(final_ids >= 0)
        return final_ids[token_starts], np.searchsorted(token_starts, offsets)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        pair_idx = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[pair_idx] == keys, self.pair_ranks[pair_idx], _NO_MERGE
        )


def encode_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    keep_cols: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row, returning `keep_cols`, `ids` and, if `decode` is set, the `decoded` text.

    Texts are never truncated, and a null or empty text yields no token ids. Rows are encoded
    independently, so null and duplicate document ids pass through. Other columns are ignored, and
    empty input produces an empty result.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)] if decode else [ids]

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return map_texts(docs, encode_batch, schema, keep_cols)


def decode_documents(
    encoded_df: DataFrame,
    tokenizer: BytePairTokenizer,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_cols` and the `text` decoded from `ids`. Null lists and ids decode as empty."""
    return map_column(
        encoded_df,
        col("ids"),
        lambda ids: [tokenizer.decode(ids)],
        "text string",
        keep_cols,
    )


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where byte-level BPE pre-tokenization splits words.

    A word is a contraction or a run of letters, numbers, whitespace or other characters. The last
    whitespace character before a non-whitespace word is split off, and becomes that word's prefix
    if it is a space.
    """
    offsets, classes = characters(data)
    first_bytes = data[offsets[:-1]]
    is_text_bound = marks(np.searchsorted(offsets, text_bounds), len(offsets))
    before_word = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_bound[1:-1]
    )
    is_boundary = is_text_bound.copy()
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & ~(
        before_word & (first_bytes[:-1] == ord(" "))
    )
    is_boundary[:-2] |= before_word

    apostrophes = np.flatnonzero((first_bytes == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_bound[matches + distance]]
            matches = matches[first_bytes[matches + distance] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return marks(offsets[is_boundary], len(data) + 1)


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in each consecutive run (as in `aaaa`), starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pairs, prepend=-2) != 1, pairs, 0)
    )
    return pairs[(pairs - run_starts) & 1 == 0]


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.int32) << 8 | data[1:]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    variants = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    matching_rules = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(variant) for variant in variants)
        and not any(
            token.get(rule) for token in spec["added_tokens"] for rule in matching_rules
        )
    )
