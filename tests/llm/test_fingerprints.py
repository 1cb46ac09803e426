from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col, lit

from ledgerloom.llm import fingerprints
from ledgerloom.llm.fingerprints import fingerprint, fingerprint_documents, likeness
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
)
from tests.support import column, make_df


def measure_pairs(metric, *pairs) -> list:
    pairs_df = make_df(
        "n int, a string, b string", *((n, *pair) for n, pair in enumerate(pairs))
    )
    result_df = pairs_df.withColumn(
        "value", metric(fingerprint(col("a")), fingerprint(col("b")))
    )
    return column(result_df, "value", "n")


def test_fingerprint_ignores_paragraph_order_but_not_repetition(spark):
    pairs = [("a\nb\nc", "c\n\na\nb\n"), ("a\nb", "a\nb\nb"), ("a b", "b a")]
    pairs += [(None, "\n"), ("", " ")]
    assert measure_pairs(lambda a, b: a == b, *pairs) == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_stored_fingerprint_supports_incremental_updates(spark):
    stored_df = fingerprint_documents(documents([(1, "a\nb\nb\nc")]))
    vector = fingerprints.from_hex(col("fingerprint"))
    after_delete = fingerprints.delete(vector, fingerprint(lit("b\na")))
    after_insert = fingerprints.insert(after_delete, fingerprint(lit("d\ne")))
    assert stored_df.select(after_insert == fingerprint(lit("b\nc\nd\ne"))).first()[0]


def test_lanes_wrap_on_overflow(spark):
    near_overflow = fingerprints.from_hex(lit("7fffffffffffffff"))
    ones = array(lit(1), lit(1))
    total = fingerprints.to_hex(fingerprints.insert(near_overflow, ones))
    assert spark.range(1).select(total).first()[0] == "8000000000000000"


def test_likeness_approximates_paragraph_jaccard_similarity(spark):
    def make_text(start_seed):
        return "\n".join(
            generate_text(seed, 9) for seed in range(start_seed, start_seed + 30)
        )

    for shift, expected in ((0, 1), (10, 0.5), (30, 0)):
        similarities = measure_pairs(
            likeness,
            *((make_text(n), make_text(n + shift)) for n in range(0, 2000, 100))
        )
        assert all(0 <= value <= 1 for value in similarities)
        assert sum(similarities) / len(similarities) == pytest.approx(
            expected, abs=0.06
        )
    assert measure_pairs(likeness, (None, ""), ("", "a")) == [1, 0]


def test_handles_edge_case_rows(spark):
    records = [(n, text) for n, (_, text, _) in enumerate(make_edge_case_rows())]
    result_df = fingerprint_documents(
        documents([*records, (None, "one"), (None, "one")])
    )
    ids_by_fingerprint = defaultdict(set)
    ids_by_text = defaultdict(set)
    for doc_id, value in result_df.collect():
        ids_by_fingerprint[value].add(doc_id)
    for doc_id, text in [*records, (None, "one")]:
        ids_by_text[text or ""].add(doc_id)
    assert set(map(frozenset, ids_by_fingerprint.values())) == set(
        map(frozenset, ids_by_text.values())
    )
    assert ids_by_fingerprint["0" * 8 * fingerprints.LANES] == ids_by_text[""]
    assert result_df.count() == len(records) + 2 and not uses_python_udf(result_df)


def test_handles_empty_input(spark):
    assert fingerprint_documents(documents([])).collect() == []
