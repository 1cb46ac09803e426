import re
from collections import Counter, defaultdict
from ledgerloom.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.samples import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    sha256,
)
from tests.support import setting

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def by_brute_force(records) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in records:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        expected.update(
            (i, ids[0], len(ids), rank == 0, sha256(text)) for rank, i in enumerate(ids)
        )
    return expected


def test_edge_cases_match_brute_force(spark):
    assert collect_multiset(
        find_exact_duplicates(documents(make_edge_case_rows())), *COLUMNS
    ) == by_brute_force(make_edge_case_rows())


def test_resolves_hash_collisions_by_comparing_bytes(spark):
    records = [(n, generate_text(n % 70 if n % 3 else 0, 8)) for n in range(300)]
    index = HashIndex.build(documents(records), key_bits=1)
    assert index.entries.select("key").distinct().count() == 2
    assert collect_multiset(index.groups(), *COLUMNS) == by_brute_force(records)


def test_splits_oversized_buckets_and_distributes_duplicates_across_pages(spark):
    records = [(n, generate_text(n if n % 3 else 0, 20)) for n in range(1500)]
    index = HashIndex.build(documents(records), bucket_bytes=5000)
    assert index.directory.count() == 2**index.depth
    assert index.directory.select("local_depth").distinct().count() > 1
    page_counts = (
        index.entries.filter("doc_id % 3 = 0").groupBy("page").count().collect()
    )
    assert max(row["count"] for row in page_counts) < 250
    assert collect_multiset(index.groups(), *COLUMNS) == by_brute_force(records)


def test_keeps_one_complete_row_per_distinct_text(spark):
    docs = documents(
        [*((2, "a  b", source) for source in "xyx"), (3, "a b"), (None, "c")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id", "text", "source") == Counter(
        [(2, "a  b", "x"), (None, "c", None)]
    )


def test_dedup_join_shuffles_text_once(spark):
    docs = documents([(1, "a")])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = (
            drop_exact_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
        )
    assert (
        plan.count("Exchange hashpartitioning(row_id") == 2
    ), "one for each side of the join"


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents([])).collect() == []
