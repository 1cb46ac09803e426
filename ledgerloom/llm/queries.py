"""Queries that run the corpus operators on a folder of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from ledgerloom.llm import bpe, mixing, pii, quality, toxicity
from ledgerloom.llm.corpus import read_corpus
from ledgerloom.llm.exact_dedup import find_exact_duplicates
from ledgerloom.llm.near_dedup import find_near_duplicates
from ledgerloom.llm.substring_dedup import remove_duplicate_substrings
from ledgerloom.llm.training import held_out
from ledgerloom.sources.tables import repartition_small_scan

# Grades derived from the two labels: 0 = badly written, 1 = well written but toxic, 2 = good.
GRADES = 3
GRADE = "CASE WHEN quality = 0 THEN 0 WHEN quality > 0 THEN IF(toxic > 0, 1, 2) END"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its canonical copy and the number of copies."""
    return find_exact_duplicates(_read_documents(spark, folder)).drop("text_key")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_digests(_read_documents(spark, folder)).drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training split and return each document's toxicity score and toxic spans."""
    labels = _read_training_labels(spark, folder)
    tagger = toxicity.train_on_documents(read_corpus(spark, folder), labels)
    scored = toxicity.score_toxicity(_read_documents(spark, folder), tagger)
    return scored.select(
        *_prediction_columns(),
        "toxic_share",
        _format_spans(col("spans")).alias("spans"),
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is kept."""
    return find_near_duplicates(_read_documents(spark, folder)).drop("text_key")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    tagger = pii.train_on_rules(read_corpus(spark, folder))
    detections = pii.detect_pii(_read_documents(spark, folder), tagger)
    with_rule_spans = detections.withColumn(
        "ruled", expr("filter(spans, span -> span.by_rule)")
    )
    return with_rule_spans.select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(ruled, s -> s.kind = '{k}'))) AS n_{k}")
            for k in pii.KINDS
        ),
        sha2(_format_spans(col("ruled"), "kind"), 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade and the probability that it is well written."""
    graded = quality.grade_documents(
        _read_documents(spark, folder), quality_model(spark, folder)
    )
    return graded.select(
        *_prediction_columns(), expr("score >= 0.5 AS kept"), "expected_grade"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(_read_documents(spark, folder)).usage()


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages and return each document's word counts and cleaned text digest."""
    cleaned = remove_duplicate_substrings(_read_documents(spark, folder))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train a quality model on the training split of the documents in `folder`."""
    ratings = _read_training_labels(spark, folder).selectExpr(
        "doc_id", f"{GRADE} AS grade"
    )
    return quality.train_quality(read_corpus(spark, folder), ratings, GRADES)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return `doc_id, n_tokens, ids_sha256, decoded_sha256, ids` using the default tokenizer."""
    encoded = bpe.encode_documents(docs, bpe.BytePairTokenizer.load(), decode=True)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def build_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Build a training mix 1.5 times the corpus size, using each document at most twice."""
    return mixing.mix_sources(
        docs, mixing.cycling_weights(SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read_corpus(spark, folder), "doc_id")


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(spark, folder, "labels").filter(~held_out())


def _prediction_columns() -> list[Column]:
    predicted = expr("int(score >= 0.5) AS predicted")
    return [col("doc_id"), held_out().alias("held_out"), col("score"), predicted]


def _format_spans(spans: Column, *prefix_fields: str) -> Column:
    """Format spans as comma-separated `start:end` entries, each preceded by any `prefix_fields`."""
    fields = [*prefix_fields, "start", "end"]
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")
