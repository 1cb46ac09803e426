import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.fm_index import FMIndex, WaveletTree
from ledgerloom.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.samples import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "text")
SEQUENCES = st.lists(st.text("abc", min_size=1, max_size=25), min_size=1, max_size=6)


def by_brute_force(records, window=35) -> Counter:
    tokenized_docs = [(record[0], split_words(record[1])) for record in records]
    doc_ngrams = [
        list(zip(*(words[offset:] for offset in range(window))))
        for _, words in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    expected = Counter()
    for (doc_id, words), ngrams in zip(tokenized_docs, doc_ngrams):
        duplicate_mask = np.zeros(len(words), bool)
        for start, ngram in enumerate(ngrams):
            duplicate_mask[start : start + window] |= ngram_counts[ngram] > 1
        deduped_text = " ".join(
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        )
        expected[doc_id, len(words), duplicate_mask.sum(), deduped_text] += 1
    return expected


def encode_sequences(sequences):
    ids = np.array(["abc".index(symbol) for symbol in "".join(sequences)])
    return ids, lengths_to_offsets(list(map(len, sequences)))


@settings(max_examples=200, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 5), st.integers(1, 3))
def test_fm_index_returns_exactly_the_maximal_matches(
    indexed_texts, query_texts, min_length, min_occurrences
):
    texts = [*indexed_texts, indexed_texts[0]]
    substring_counts = Counter(
        t[a:b] for t in texts for a in range(len(t)) for b in range(a + 1, len(t) + 1)
    )
    expected = [
        (offset + a, offset + b)
        for text, offset in zip(query_texts, encode_sequences(query_texts)[1])
        for a in range(len(text))
        for b in range(a + min_length, len(text) + 1)
        if substring_counts[text[a:b]] >= min_occurrences
        if min_occurrences
        > max(
            substring_counts[f"^{text}"[a : b + 1]],
            substring_counts[f"{text}$"[a : b + 1]],
        )
    ]
    index = FMIndex(
        *encode_sequences(indexed_texts), 3, np.arange(len(indexed_texts)) == 0
    )
    assert (
        list(
            zip(
                *index.matches(
                    *encode_sequences(query_texts), min_length, min_occurrences
                )
            )
        )
        == expected
    )


def test_wavelet_tree_ranks_symbols_within_entropy_space_bound():
    symbols = np.random.default_rng(0).zipf(1.5, 20_000) % 5000
    tree = WaveletTree(symbols, 5000)
    probabilities = np.bincount(symbols)[symbols] / len(symbols)
    assert sum(level.size for level in tree.levels) < (1 - np.log2(probabilities)).sum()
    (positions,) = tree.sorted_place(symbols, np.arange(len(symbols))[None])
    assert (np.argsort(positions) == np.argsort(symbols, kind="stable")).all()


def test_handles_edge_cases_and_window_length_boundary(spark):
    records = [
        *make_edge_case_rows(),
        *((20 + n, f"before{n} {generate_text(1, 35)} after{n}") for n in range(2)),
        *((30 + n, f"before{n} {generate_text(2, 34)} after{n}") for n in range(2)),
        (40, f"{generate_text(3, 40)} between {generate_text(3, 40)}"),
        (41, "echo " * 35),
        (42, "ohce " * 36),
        (43, generate_text(1, 35).upper()),
    ]
    rows = remove_duplicate_substrings(documents(records)).collect()
    assert Counter(row[:4] for row in rows) == by_brute_force(records)
    removed_spans = {row.doc_id: list(map(tuple, row.removed)) for row in rows}
    assert [removed_spans[n] for n in (20, 30, 40, 41, 42, 43)] == [
        *([(1, 36)], [], [(0, 40), (41, 81)], [], [(0, 36)], [])
    ]


@pytest.mark.parametrize("window, crowd", [(14, 8192), (14, 3), (5, 8192)])
def test_small_vocabulary_matches_brute_force(spark, window, crowd):
    rng = random.Random(window)
    alphabet = "ab" if window > 5 else "abcdefg"
    records = [
        (n, " ".join(rng.choices(alphabet, k=rng.randrange(90)))) for n in range(90)
    ]
    result_df = remove_duplicate_substrings(documents(records), window, crowd)
    assert collect_multiset(result_df, *COLUMNS) == by_brute_force(records, window)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents([])).collect() == []
