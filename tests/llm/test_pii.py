"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import char_tagger, pii, queries
from ledgerloom.llm.char_tagger import CharTagger
from tests.llm.samples import (
    read_column_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    sha256,
)
from tests.support import make_df

PII_TEMPLATES = (
    "jo.##@mail#.example.org",
    "1#.#.1##.##",
    "+1 (###) 555-01##",
    "#" * 16,
)
FRAGMENTS = [*"a1.@_+- (", "b.c", "@d.e", "1.2.3", "55"]


def fill_template(template: str, seed: int) -> str:
    rng = random.Random(seed)
    return re.sub("#", lambda _: rng.choice("0123456789"), template)


def generate_text_with_pii(seed: int) -> str:
    return f"{generate_text(seed, 50)} {fill_template(PII_TEMPLATES[seed % 4], seed)} {generate_text(-seed, 50)}"


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_on_rules(
        documents([(n, generate_text_with_pii(n)) for n in range(400)])
    )


def collect_spans(texts, tagger) -> list[list[tuple]]:
    rows = (
        pii.detect_pii(documents(enumerate(texts)), tagger).orderBy("doc_id").collect()
    )
    return [
        [(s.kind, texts[n][s.start : s.end], s.by_rule) for s in spans]
        for n, spans in rows
    ]


def score_all_paths(scores, transitions) -> dict:
    """Return the score of every possible tag sequence for a single window."""
    return {
        path: scores[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in itertools.product(range(len(transitions)), repeat=len(scores))
    }


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_rule_matches_equal_plain_regex_matches(text):
    for rule in pii.RULES.values():
        expected = [match.span() for match in re.finditer(rule.pattern, text)]
        assert [match.span() for match in rule.matches(text)] == expected


def test_rules_drop_invalid_matches_without_retrying(spark):
    texts = [
        "é a@b.c_d@e.f",
        "1.2.3.255 1.2.3.256 999.1.2.3.4 " + "0" * 5000 + "1.1.1.1",
        "4111-1111-1111-1111, 4111 1111 1111 1112, 4111111111111111 0000",
        "+1 (555) 010-0199, +1 555 01",
    ]
    assert collect_spans(texts, CharTagger.untrained(5)) == [
        [("email", "a@b.c", True), ("email", "_d@e.f", True)],
        [("ip", "1.2.3.255", True), ("ip", "0" * 5000 + "1.1.1.1", True)],
        [("card", "4111-1111-1111-1111", True)],
        [("phone", "+1 (555) 010-0199", True)],
    ]


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    for window, path in enumerate(char_tagger.viterbi_decode(scores, transitions).T):
        path_scores = score_all_paths(scores[:, :, window], transitions)
        assert tuple(path) == max(path_scores, key=path_scores.get)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [
        parameter.shape
        for parameter in CharTagger.untrained(3, hidden=2, embedded=2).parameters()
    ]
    network = CharTagger(*(rng.normal(size=shape) for shape in shapes))
    windows = rng.integers(0, 4, (4, 2))
    tags = rng.integers(0, 3, (4, 2))

    def compute_loss() -> float:
        path_scores = [
            score_all_paths(s.T, network.transitions) for s in network.scores(windows).T
        ]
        return sum(
            np.logaddexp.reduce([*s.values()]) - s[tuple(path)]
            for s, path in zip(path_scores, tags.T)
        )

    for parameter, gradient in zip(
        network.parameters(), network.gradients(windows, tags)
    ):
        base_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=parameter.shape)
        parameter += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_reconciles_conflicting_tags_at_window_boundary():
    class PlusMinusTagger(CharTagger):
        def scores(self, windows, trace=None):
            emissions = np.select(
                [windows == ord("+"), windows == ord("-")], [90, -90], 0.01
            )
            return np.stack([np.zeros(windows.shape), emissions], axis=1)

    # The first window contains only the "+" and the second only the "-", which outweighs the small bias
    # toward tag 1. Decoded separately, the tag would change at the window boundary; jointly, at the "-".
    stub_tagger = PlusMinusTagger(None, None, None, np.array([[0, -20.0], [-20, 0]]))
    text = "x" * 300 + "+" + "x" * 299 + "-" + "x" * 200
    tags = stub_tagger.tag(*char_tagger.encode_symbols(pa.array([text] * 700)))
    assert (tags.reshape(700, -1) == (np.arange(len(text)) < text.index("-"))).all()


def test_tagger_detects_pii_missed_by_rules(tagger):
    expected_spans = [
        ("card", "4111 1111 1111 1112", False),
        ("phone", "(415) 555-0134", False),
        ("email", "someone@example.org", True),
        ("email", "kim[at]example[dot]net", False),
    ]
    texts = [
        f"{generate_text(n, 20)} {value} {generate_text(-n, 20)}"
        for n, (_, value, _) in enumerate(expected_spans)
    ]
    non_pii_text = "re 2019 lo 15% the $120 an 10:30 ga 1.2.3 " + generate_text(7, 5000)
    assert collect_spans([*texts, non_pii_text], tagger) == [
        *([span] for span in expected_spans),
        [],
    ]


@pytest.mark.parametrize(
    "sample", [range(12), range(100, 160), range(500, 1000)], ids=len
)
def test_distinguishes_pii_variants_from_other_numbers_across_training_samples(
    spark, sample
):
    trained_tagger = pii.train_on_rules(
        documents([(n, generate_text_with_pii(n)) for n in sample])
    )
    kind_by_template = {
        "###-###-####": "phone",
        "###.###.####": "phone",
        "0## #### ####": "phone",
        "51##-####-####-####": "card",
        "1##[.]##[.]1##[.]##": "ip",
        "jo.ann [at] example.org": "email",
        "lee @ example.org": "email",
        "1#/0#/20##": None,
        "19##-20##": None,
        "3.#########": None,
    }
    unseen_seeds = range(5000, 5040)
    for template, kind in kind_by_template.items():
        values = [fill_template(template, n) for n in unseen_seeds]
        texts = [
            f"{generate_text(n, 20)} {value} {generate_text(2 * n, 20)}"
            for n, value in zip(unseen_seeds, values)
        ]
        predictions = [
            [span[:2] for span in spans]
            for spans in collect_spans(texts, trained_tagger)
        ]
        is_correct = [
            spans == ([(kind, value)] if kind else [])
            for spans, value in zip(predictions, values)
        ]
        assert np.mean(is_correct) >= 0.9, template


def test_email_span_excludes_adjacent_words():
    class AlwaysEmailTagger(CharTagger):
        def tag(self, symbols, offsets):
            return np.ones(len(symbols), np.uint8)

    texts = ["re lo kim [at] example.net ga", "fi " + "x" * 200_000]
    predictions = pii._detect_spans(
        pa.array(texts), AlwaysEmailTagger(None, None, None, None)
    )
    assert [
        [(span["start"], span["end"]) for span in spans] for spans in predictions
    ] == [[(6, 26)], []]


@pytest.mark.parametrize(
    "text, tags, expected",
    [
        ("at 415-555-0134.", "0003333333333330", ["phone"]),
        ("4111 1111 1111 1112", "4444444444444444444", ["card"]),
        ("no 4155550134", "0003333333333", []),
        ("on 2019-01-12", "0004444444444", []),
        ("2019-01-12 10:30", "4444444444444000", []),
        ("978-3-161-48410-1", "44444444444444444", []),
        ("978-3-161-48410-1", "44444444444444400", []),
        ("3.1415926535", "004444444444", []),
    ],
)
def test_validates_tagged_numbers_by_digits_and_context(text, tags, expected):
    class StubTagger(CharTagger):
        def tag(self, symbols, offsets):
            return np.array(list(tags), np.uint8)

    (spans,) = pii._detect_spans(pa.array([text]), StubTagger(None, None, None, None))
    assert [span["kind"] for span in spans] == expected


def test_ignores_long_numbers_without_card_network_prefix(tagger):
    numbers = ["9807915762804491", "1000 4111 1111 1112", "0000000000000001"]
    texts = [
        f"{generate_text(n, 20)} {number} {generate_text(-n, 20)}"
        for n, number in enumerate(numbers)
    ]
    assert collect_spans(texts, tagger) == [[], [], []]


def test_detects_full_span_across_window_boundaries(tagger):
    texts = [
        f"{generate_text(0, 200)[:prefix_len]} 4111111111111112 {generate_text(1, 30)}"
        for prefix_len in range(400, 470)
    ]
    texts.append(f"{generate_text(2, 70_000)} 4111111111111112")
    assert collect_spans(texts, tagger) == [
        [("card", "4111111111111112", False)]
    ] * len(texts)


def test_trains_on_labelled_spans(spark):
    def make_example(seed):
        prefix = generate_text(seed, 20) + " "
        number = f"0{seed:03}/{seed * 7919 % 10**6:06}"
        span = {"kind": "phone", "start": len(prefix), "end": len(prefix + number)}
        return (
            seed,
            f"{prefix}{number} {generate_text(-seed, 20)}",
            [span, {"kind": "name"}, None],
        )

    examples = make_df(
        f"doc_id bigint, text string, spans {pii.SPANS_TYPE}",
        *map(make_example, range(100)),
    )
    trained_tagger = pii.train_on_spans(examples, steps=120)
    assert collect_spans(["fi der 0555/123456 ho ga"], trained_tagger) == [
        [("phone", "0555/123456", False)]
    ]


def test_redaction_replaces_pii_with_placeholders(tagger):
    docs = documents(
        [(1, "😀 re 10.0.0.1@example.org lo 4111 1111 1111 1112 ho"), (2, None)]
    )
    rows = pii.detect_pii(docs, tagger, redact=True).orderBy("doc_id").collect()
    assert [row.redacted for row in rows] == ["😀 re [EMAIL] lo [CARD] ho", ""]


def test_detects_no_pii_in_edge_case_rows(tagger):
    rows = pii.detect_pii(documents(make_edge_case_rows()), tagger).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(row.spans == [] for row in rows)


def test_handles_empty_input(spark):
    assert (
        pii.detect_pii(documents([]), pii.train_on_rules(documents([]))).collect() == []
    )


def test_sample_corpus_matches_regex_baseline(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    texts = read_column_by_id(corpus_dir / "documents.parquet", "text")
    for row in queries.personal_data(spark, str(corpus_dir)).collect():
        rule_spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, rule in pii.RULES.items()
            for match in re.finditer(rule.pattern, texts[row.doc_id])
            if rule.accepts(match[0])
        ]
        assert row.base_sha256 == sha256(",".join(rule_spans))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(rule_spans)
        assert set(rule_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", texts[row.doc_id]) or not row.spans
