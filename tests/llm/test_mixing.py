from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

from ledgerloom.llm import mixing, queries
from tests.llm.samples import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    split_words,
)

RECORDS = [
    (
        n,
        "\n".join(f"{n}:{position}" for position in range(n * 7 % 40)),
        "aaaabbc"[n % 7],
    )
    for n in range(140)
]


@pytest.fixture(scope="module")
def mix(spark):
    docs = documents(RECORDS).withColumn("n_chars", length("text").cast("long"))
    weight = mixing.weights_by_source({"a": 1, "b": 1, "c": 5})
    return mixing.mix_sources(
        docs, weight, 1.1, max_epochs=2, block_tokens=16, shard_blocks=5
    )


def collect_usage_by_source(usage_df) -> dict:
    """Return the total, target and sampled word counts for each source."""
    totals = usage_df.groupBy("source", "source_size", "target").sum("taken").collect()
    return {source: tuple(word_counts) for source, *word_counts in totals}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_is_bijective_and_depends_on_key(size):
    indices = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    first, second = (
        mixing.permute_indices(indices, sizes, np.full(size + 1, k, np.uint64))
        for k in (1, 9)
    )
    assert sorted(first) == sorted(second) == list(indices) and first[-1] == size
    assert size < 16 or list(first) != list(second) != list(indices)


def test_redistributes_shortfall_of_capped_sources_by_weight(spark):
    sizes = {"B": 10, "a": 400, "b": 190, "é": 0, None: 400}
    docs = documents(
        (n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())
    )
    assert collect_usage_by_source(queries.build_training_mix(docs).usage()) == {
        "B": (10, 20, 20),
        "a": (400, 550, 550),
        "b": (190, 380, 380),
        "é": (0, 0, 0),
        None: (400, 550, 550),
    }


def test_blocks_contain_sampled_words(mix):
    blocks = mix.blocks().collect()
    usage = mix.usage().collect()
    token_counts = Counter(token for block in blocks for token in block.tokens)
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert tokens_per_doc == {row.doc_id: row.taken for row in usage if row.taken}
    assert max(token_counts.values()) == 2
    assert max(Counter(b.source for b in blocks if len(b.tokens) != 16).values()) <= 2

    shards = defaultdict(list)
    for block in blocks:
        shards[block.shard].append(block)
    for shard in shards.values():
        assert sorted(block.position for block in shard) == list(range(len(shard)))
    assert max(map(len, shards.values())) == 5
    assert (
        len({tuple(sorted(b.source for b in shard)) for shard in shards.values()}) > 5
    )


def test_documents_are_repeated_or_trimmed_to_match_blocks(mix):
    mixed_df = mix.documents()
    rows = mixed_df.collect()
    assert mixed_df.dtypes == mix.docs.dtypes
    expected = Counter(
        token for block in mix.blocks().collect() for token in block.tokens
    )
    assert Counter(word for row in rows for word in split_words(row.text)) == expected
    assert all(row.n_chars == len(row.text) and " " not in row.text for row in rows)
    expected_upsampled = Counter(
        {record: 2 for record in RECORDS if record[1] and record[2] == "c"}
    )
    assert Counter(row[:3] for row in rows if row.source == "c") == expected_upsampled


def test_mixing_edge_cases_is_independent_of_partitioning(spark, small_slices):
    first_df, second_df = (
        queries.build_training_mix(
            documents(make_edge_case_rows(), num_partitions)
        ).usage()
        for num_partitions in (1, 4)
    )
    actual = collect_multiset(first_df, "doc_id", "size", "taken")
    assert actual == collect_multiset(second_df, "doc_id", "size", "taken")
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in make_edge_case_rows()
    )
    assert Counter(row[:2] for row in actual.elements()) == expected_sizes
    assert all(sampled <= 2 * size for _, size, sampled in actual)
    assert all(
        abs(sampled - target) <= 0.5
        for _, target, sampled in collect_usage_by_source(first_df).values()
    )


def test_excludes_sources_without_weight(spark):
    mix = mixing.mix_sources(documents(RECORDS), mixing.weights_by_source({"b": 0.3}))
    epochs = {
        source: sampled / size
        for source, (size, _, sampled) in collect_usage_by_source(mix.usage()).items()
    }
    assert epochs == {"a": 0, "b": 1, "c": 0}


def test_handles_empty_input(spark):
    assert queries.build_training_mix(documents([])).usage().collect() == []
