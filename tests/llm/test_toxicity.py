"""Tests for toxicity scoring. Nonsense words stand in for real insults."""

import itertools
import zlib

import numpy as np
import pytest

from ledgerloom.llm import queries, toxicity
from tests.llm.samples import (
    read_column_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df

INSULTS = ("zorblat", "Quux snarfle", "vrexnid")


def example(seed):
    prefix = generate_text(seed, 30) + " "
    suffix = ", " + generate_text(-seed, 30)
    insult = INSULTS[seed % 12] if seed % 12 < len(INSULTS) else ""
    spans = [{"start": len(prefix), "end": len(prefix + insult)}] if insult else []
    return seed, prefix + insult + suffix, spans


@pytest.fixture(scope="module", params=["spans", "documents"])
def tagger(request, spark):
    schema = f"doc_id bigint, text string, spans {toxicity.SPANS}"
    examples = make_df(
        schema, *map(example, range(1, 400)), (None, None, None), (0, None, [])
    )
    if request.param == "spans":
        return toxicity.train_on_spans(examples)
    labels = examples.selectExpr("doc_id", "size(spans) AS toxic")
    return toxicity.train_on_documents(examples, labels)


@pytest.mark.parametrize("length", [0, 1, 2, 4, 9, 11])
def test_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    couplings = rng.normal(0, 2, length + 1) * (rng.random(length + 1) < 0.8)
    couplings[[0, -1]] = 0
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=length)))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = np.exp(tag_sequences @ scores + pairs @ couplings[1:-1])
    unary_marginals, pairwise_marginals = toxicity.compute_chain_marginals(
        scores, couplings
    )
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_detects_toxic_spans_at_any_position(tagger):
    texts = [
        "😀 é ZORBLAT!",
        generate_text(1, 40_000) + " quux snarfle",
        "vrexnid",
        "vrexnid lo zorblat",
    ]
    rows = (
        toxicity.score_toxicity(documents(enumerate(texts)), tagger)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.score > 0.5 for row in rows)
    assert [
        [texts[row.doc_id][span.start : span.end] for span in row.spans] for row in rows
    ] == [*(["ZORBLAT"], ["quux snarfle"], ["vrexnid"], ["vrexnid", "zorblat"])]


def test_labels_determine_whether_single_toxic_word_flags_document(spark):
    def make_text(seed, num_insults):
        return " zorblat ".join(
            generate_text(10 * seed + part, 15) for part in range(num_insults + 1)
        )

    insult_counts = {n: 1 if n % 100 == 1 else 0 if n % 4 else 3 for n in range(800)}
    labels = make_df(
        "doc_id bigint, toxic int",
        *((n, int(count > 1)) for n, count in insult_counts.items()),
    )
    docs = documents((n, make_text(n, count)) for n, count in insult_counts.items())
    unseen_docs = documents(
        enumerate([make_text(900, 0), make_text(901, 1), make_text(902, 3), "zorblat"])
    )
    scored_df = toxicity.score_toxicity(
        unseen_docs, toxicity.train_on_documents(docs, labels)
    )
    predictions = [
        (row.score >= 0.5, len(row.spans))
        for row in scored_df.orderBy("doc_id").collect()
    ]
    assert predictions == [(False, 0), (False, 1), (True, 3), (True, 1)]


def test_detects_no_toxicity_in_edge_case_rows(tagger):
    rows = toxicity.score_toxicity(documents(make_edge_case_rows()), tagger).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.toxic_share <= row.score < 0.5 and row.spans == [] for row in rows
    )
    assert [row.score for row in rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]


def test_handles_empty_input(spark):
    tagger = toxicity.train_on_documents(
        documents([]), make_df("doc_id bigint, toxic int")
    )
    assert toxicity.score_toxicity(documents([]), tagger).collect() == []
    assert (
        toxicity.score_toxicity(documents([(1, "zorblat")]), tagger).first().score < 0.5
    )


def test_held_out_accuracy(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    labels = read_column_by_id(corpus_dir / "labels.parquet", "toxic")
    rows = queries.toxicity_scores(spark, str(corpus_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.995), (1, 0.9)):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= min_recall
