"""Tests for the CLI commands. All texts, insults, addresses and chat turns are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from ledgerloom.llm.commands import main
from tests.llm.samples import collect_multiset, documents, generate_text
from tests.support import make_df


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command on named input tables, writing to tmp_path/<command>."""

    def run_command(command, *options, **tables):
        for name, df in tables.items():
            df.write.mode("ignore").parquet(path := f"{tmp_path}/{command}-{name}")
            options = *options, f"--{name}", path
        main([command, *map(str, options), "--output", f"{tmp_path}/{command}"])
        return spark.read.parquet(f"{tmp_path}/{command}")

    return run_command


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("dedup-exact", "doc_id", [1, 3, 4]),
        ("dedup-near", "doc_id", [1, 4]),
        ("dedup-substrings --window 51", "n_removed", [0, 60, 60, 60]),
        ("fingerprint", "doc_id", [1, 2, 3, 4]),
        ('mix --weights {"books":1} --max-epochs 2', "doc_id", [4, 4]),
        ("encode", "doc_id", [1, 2, 3, 4]),
    ],
)
def test_command_writes_expected_output(run, command, column, expected):
    text = generate_text(1, 60)
    docs = documents(
        [(1, text, "a"), (2, text, "a"), (3, text + " x", "a"), (4, "y z", "books")]
    )
    assert (
        sorted(row[column] for row in run(*command.split(), docs=docs).collect())
        == expected
    )


def test_saved_quality_model_filters_unseen_corpus(run, tmp_path):
    docs = documents(
        (n, generate_text(n, 30) if n % 2 else "$$$ ### " * 9) for n in range(60)
    )
    ratings = docs.selectExpr("doc_id", "doc_id % 2 AS grade")
    run("train-quality", "--grades", 2, docs=docs, ratings=ratings)
    unseen_docs, model_path = (
        documents([(1, "### $$$"), (2, generate_text(99, 30))]),
        tmp_path / "train-quality",
    )
    assert collect_multiset(
        run("filter-quality", "--model", model_path, docs=unseen_docs), "doc_id"
    ) == {(2,): 1}
    with pytest.raises(ValueError, match="holds no CharTagger"):
        run("redact", "--model", model_path, docs=unseen_docs)


def test_saved_toxicity_model_scores_unseen_corpus(run, tmp_path):
    docs = documents(
        (n, generate_text(n, 30) + " zorblat" * (n % 4 == 0)) for n in range(200)
    )
    run(
        "train-toxicity",
        docs=docs,
        labels=docs.selectExpr("doc_id", "doc_id % 4 = 0 AS toxic"),
    )
    unseen_docs = documents([(1, "lo zorblat re an"), (2, "lo re an")])
    scored_df = run(
        "score-toxicity", "--model", tmp_path / "train-toxicity", docs=unseen_docs
    )
    assert collect_multiset(scored_df.filter("score >= 0.5"), "doc_id") == {(1,): 1}


def test_saved_tagger_redacts_unseen_corpus(run, tmp_path):
    run("train-redaction", docs=documents([(1, generate_text(1, 30))]))
    unseen_docs = documents([(1, "re jo@example.org lo")])
    redacted_df = run(
        "redact", "--model", tmp_path / "train-redaction", docs=unseen_docs
    )
    assert redacted_df.first().redacted == "re [EMAIL] lo"


def test_formats_plain_messages_and_fails_if_output_exists(run):
    messages = make_df(
        "conv_id long, turn long, role string, text string", (1, 0, "user", "a<b")
    )
    assert (
        run("format-chats", messages=messages).first().text
        == "<turn>user<body>a&lt;b</turn>\n"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("format-chats", messages=messages)
