"""CLI for the corpus operators. Each command reads Parquet and requires a new output directory."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from ledgerloom.llm import bpe, chat, mixing, pii, quality, toxicity
from ledgerloom.llm.char_tagger import CharTagger
from ledgerloom.llm.exact_dedup import drop_exact_duplicates
from ledgerloom.llm.fingerprints import fingerprint_documents
from ledgerloom.llm.near_dedup import drop_near_duplicates
from ledgerloom.llm.substring_dedup import remove_duplicate_substrings
from ledgerloom.llm.training import load_model, save_model
from ledgerloom.session import build_session

_TABLES = {
    "docs": "Parquet table with doc_id and text",
    "ratings": "Parquet table of doc_id and grade",
    "labels": "Parquet table of doc_id and toxic",
    "messages": "Parquet table of conv_id, turn, role, and either parts or text",
}
_OPTIONS = {
    **{
        name: {"required": True, "help": help_text}
        for name, help_text in _TABLES.items()
    },
    "output": {"required": True, "help": "new folder for the result"},
    "model": {"required": True, "help": "folder that the matching train command wrote"},
    "grades": {
        "type": int,
        "required": True,
        "help": "number of grades, of which 0 is the worst",
    },
    "min_grade": {
        "type": int,
        "default": 1,
        "help": "lowest grade to keep; default: 1",
    },
    "window": {
        "type": int,
        "default": 35,
        "help": "words in the shortest repeat; default: 35",
    },
    "weights": {
        "type": json.loads,
        "required": True,
        "help": 'like {"books": 3, "web": 1}',
    },
    "volume": {
        "type": float,
        "default": 1.0,
        "help": "size of the mix, times the corpus's",
    },
    "max_epochs": {
        "type": int,
        "default": 1,
        "help": "most uses of a document; default: 1",
    },
}


def dedup_exact(docs: DataFrame) -> DataFrame:
    """Remove exact duplicates, keeping one row per distinct text."""
    return drop_exact_duplicates(docs)


def dedup_near(docs: DataFrame) -> DataFrame:
    """Remove near-duplicates, keeping one row per cluster."""
    return drop_near_duplicates(docs)


def dedup_substrings(docs: DataFrame, window: int) -> DataFrame:
    """Remove duplicated substrings from the documents."""
    return remove_duplicate_substrings(docs, window)


def fingerprint(docs: DataFrame) -> DataFrame:
    """Compute an order-independent hash of each document's paragraphs."""
    return fingerprint_documents(docs)


def train_quality(
    docs: DataFrame, ratings: DataFrame, grades: int
) -> quality.QualityModel:
    """Train a quality model on rated documents."""
    return quality.train_quality(docs, ratings, grades)


def filter_quality(docs: DataFrame, model: str, min_grade: int) -> DataFrame:
    """Keep the documents predicted to meet a minimum quality grade."""
    quality_model = load_model(docs.sparkSession, quality.QualityModel, model)
    return quality.select_documents(docs, quality_model, min_grade)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityTagger:
    """Train a toxicity model on labeled documents."""
    return toxicity.train_on_documents(docs, labels)


def score_toxicity(docs: DataFrame, model: str) -> DataFrame:
    """Score each document for toxicity and list its toxic spans."""
    tagger = load_model(docs.sparkSession, toxicity.ToxicityTagger, model)
    return toxicity.score_toxicity(docs, tagger)


def train_redaction(docs: DataFrame) -> CharTagger:
    """Train a PII tagger on labels generated by the strict rules."""
    return pii.train_on_rules(docs)


def redact(docs: DataFrame, model: str) -> DataFrame:
    """List the PII in each document and replace it with placeholders."""
    tagger = load_model(docs.sparkSession, CharTagger, model)
    return pii.detect_pii(docs, tagger, redact=True)


def mix(
    docs: DataFrame, weights: dict[str, float], volume: float, max_epochs: int
) -> DataFrame:
    """Upsample, truncate or drop documents to match the given source weights."""
    return mixing.mix_sources(
        docs, mixing.weights_by_source(weights), volume, max_epochs
    ).documents()


def format_chats(messages: DataFrame) -> DataFrame:
    """Format conversations as training text, with loss spans and attachments."""
    if "parts" not in messages.columns:
        messages = messages.withColumn(
            "parts", array(chat.part("text", text=col("text")))
        )
    return chat.format_chats(messages)


def encode(docs: DataFrame) -> DataFrame:
    """Encode each document as token ids using the vocabulary in TOKENIZER_DIR."""
    return bpe.encode_documents(docs, bpe.BytePairTokenizer.load())


COMMANDS = (
    *(dedup_exact, dedup_near, dedup_substrings, fingerprint),
    *(
        train_quality,
        filter_quality,
        train_toxicity,
        score_toxicity,
        train_redaction,
        redact,
    ),
    *(mix, format_chats, encode),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and save the resulting table or model."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    spark = SparkSession.getActiveSession() or build_session()
    tables = {
        name: spark.read.parquet(options[name]) for name in options.keys() & _TABLES
    }
    result = command(**options | tables)
    if isinstance(result, DataFrame):
        result.write.parquet(output)
    else:
        save_model(spark, result, output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in [*inspect.signature(command).parameters, "output"]:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser
