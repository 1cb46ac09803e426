"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import queries
from ledgerloom.llm.corpus import read_corpus
from ledgerloom.llm.exact_dedup import drop_exact_duplicates
from ledgerloom.llm.near_dedup import drop_near_duplicates
from ledgerloom.llm.quality import select_documents
from ledgerloom.session import build_session
from ledgerloom.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents using a model trained on the labels in `sf_dir`."""
    return select_documents(docs, queries.quality_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Blank texts never match and are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop rows so each source, including null, meets its target weight."""
    return queries.build_training_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids with digests of the ids and the decoded text. Null text has no tokens."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in `sf_dir`, writing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the encoded corpus"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.tables).write.parquet(options.output)
