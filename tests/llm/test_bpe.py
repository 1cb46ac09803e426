import os
import random
import string
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import bpe, queries
from tests.llm.samples import collect_multiset, documents, make_edge_case_rows, sha256
from tests.support import make_df, rows

TOKENIZER = bpe.BytePairTokenizer.load()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
)
EDGE_CASE_FRAGMENTS = [
    *"' \n\tstmd1.!é世 　\x1c\x85²",
    "re",
    "ve",
    "ll",
    "'S",
    "<|endoftext|>",
    "<|",
    "aaa",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
)


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(texts):
    ids = TOKENIZER.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert TOKENIZER.decode(ids).to_pylist() == texts


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text(), max_size=8))
def test_encode_matches_reference_on_arbitrary_text(texts):
    assert_encoding_matches_reference(texts)


def test_encode_matches_reference_on_sample_documents(data_dir):
    assert_encoding_matches_reference(
        pq.read_table(data_dir / "sf0.001/documents.parquet")["text"].to_pylist()
    )


def test_encode_matches_reference_on_very_long_words():
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=100_000))
    assert_encoding_matches_reference(
        [letters, "=" * 100_001, " " * 50_000 + "x", "ab" * 30_000]
    )


def test_special_token_does_not_span_documents():
    assert_encoding_matches_reference(["it'", "s <|endof", "text|>", "<|endoftext|>"])


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
def test_decode_matches_reference_on_arbitrary_ids(ids):
    decoded = TOKENIZER.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
    ]


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer.load("word_bpe_49k.json")


def test_encode_with_digests_handles_edge_case_rows(spark):
    expected = Counter(
        (
            doc_id,
            len(ids := library_ids(text)),
            sha256(",".join(map(str, ids))),
            sha256(text or ""),
        )
        for doc_id, text, _ in make_edge_case_rows()
    )
    actual = queries.encode_with_digests(documents(make_edge_case_rows()))
    assert (
        collect_multiset(actual, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_decode_documents_skips_null_and_invalid_ids(spark):
    encoded = make_df(
        "doc_id bigint, ids array<int>", (1, [15496, None, 995]), (2, None), (3, [-1])
    )
    assert rows(bpe.decode_documents(encoded, TOKENIZER)) == [
        (1, "Hello world"),
        (2, ""),
        (3, ""),
    ]


def test_encode_documents_handles_empty_input(spark):
    assert bpe.encode_documents(documents([]), TOKENIZER).collect() == []
