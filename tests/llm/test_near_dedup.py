import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.minhash import MinHash
from ledgerloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.samples import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def by_brute_force(records) -> Counter:
    records = sorted(records, key=lambda record: (record[0] is None, record[0]))
    shingle_sets, roots = [shingles(record[1]) for record in records], list(
        range(len(records))
    )
    for (m, a), (n, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (
            len(a) + len(b) - overlap
        ):
            min_root, max_root = sorted([roots[m], roots[n]])
            roots = [min_root if root == max_root else root for root in roots]
    return Counter(
        (record[0], len(shingle_sets[n]), records[roots[n]][0], roots[n] == n)
        for n, record in enumerate(records)
    )


def make_numbered_words(first: int, length: int) -> str:
    return " ".join(f"w{n}" for n in range(first, first + length))


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist()
    expected = by_brute_force((row["doc_id"], row["text"]) for row in rows)
    assert (
        collect_multiset(queries.near_dedup(spark, str(data_dir / "sf0.001")), *COLUMNS)
        == expected
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    chain = [(100 - n, make_numbered_words(10 * n, 104)) for n in range(12)]
    at_threshold = [
        (200, make_numbered_words(1000, 79)),
        (201, make_numbered_words(1000, 104)),
    ]
    below_threshold = [
        (202, make_numbered_words(2000, 78)),
        (203, make_numbered_words(2000, 104)),
    ]
    short_records = [(300, "Two words"), (301, "two\nWORDS"), (302, "two words too")]
    short_records += [(303, "É"), (304, "é")]
    records = [
        *make_edge_case_rows(),
        *chain,
        *at_threshold,
        *below_threshold,
        *short_records,
    ]
    actual = collect_multiset(find_near_duplicates(documents(records)), *COLUMNS)
    assert actual == by_brute_force(records)
    assert {
        (100, 100, 89, False),
        (201, 100, 200, False),
        (203, 100, 203, True),
    } <= set(actual)


def test_finds_all_duplicates_in_skewed_buckets(spark):
    def make_variant(seed):
        rng = random.Random(seed)
        words = make_numbered_words(0, 120).split()
        for _ in range(rng.randint(1, 7)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(3)}"
        return " ".join(words)

    boilerplate = [
        f"{make_numbered_words(500, 100)} {generate_text(n // 2, 30)} {n}"
        for n in range(80)
    ]
    records = list(enumerate([*map(make_variant, range(200)), *boilerplate]))
    records += [
        (1000 + n, f"{make_numbered_words(500, 100)} {generate_text(-n, 50)}")
        for n in range(80)
    ]
    result_df = find_near_duplicates(documents(records), tile_rows=8)
    assert collect_multiset(result_df, *COLUMNS) == by_brute_force(records)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_minhash_estimates_correct_for_random_collisions(bits):
    minhash, shifts = MinHash(bits=bits), (0, 20, 100)
    texts = [
        make_numbered_words(1000 * n + shift, 104)
        for shift in shifts
        for n in range(60)
    ]
    signatures = np.reshape(minhash.sketch(pa.array(texts))[1].to_pylist(), (3, 60, -1))
    estimates = minhash.estimate(signatures[0], signatures)
    assert estimates.mean(axis=1) == pytest.approx([1, 80 / 120, 0], abs=0.025)


@pytest.mark.parametrize("size", [4, 400])
def test_pairs_at_threshold_share_lsh_bucket(size):
    texts = [
        make_numbered_words(1000 * n, num_shingles + 4)
        for n in range(1000)
        for num_shingles in (size, size * 3 // 4)
    ]
    buckets = np.array(MinHash().sketch(pa.array(texts))[2].to_pylist())
    shared_bucket_counts = (buckets[::2] == buckets[1::2]).sum(axis=1)
    assert shared_bucket_counts.min() > 0
    assert shared_bucket_counts.mean() == pytest.approx(40 * 0.75**5, rel=0.05)


def test_handles_empty_input(spark):
    deduped_df = drop_near_duplicates(documents([]))
    assert (deduped_df.columns, deduped_df.collect()) == (documents([]).columns, [])
