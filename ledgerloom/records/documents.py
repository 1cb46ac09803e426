"""Prepare and validate rows for the document table, which stores large texts and binary files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.constraints import validate_inserts
from ledgerloom.operators.refusals import (
    NOT_FOUND,
    get_accepted_rows,
    get_rejected_rows,
)
from ledgerloom.records.specs import DOCUMENTS
from ledgerloom.sources.files import read_binary_files
from ledgerloom.sources.scratch import materialize


def add_text_documents(
    existing: DataFrame | None, texts: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Validate `doc_id, doc_name, doc_content` rows as documents, setting `error_code` if rejected."""
    return validate_inserts(texts, DOCUMENTS, existing, now=now)


def load_binary_documents(
    spark: SparkSession,
    existing: DataFrame | None,
    input_dir: str,
    manifest: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Validate `doc_id, doc_name` rows and join the accepted ones to their files in `input_dir`.

    A missing or empty file is rejected as `NOT_FOUND`. Validation uses only the directory listing,
    so each file is read once, and its content is not shuffled if the manifest is small.
    """
    files = read_binary_files(spark, input_dir).toDF("doc_name", "doc_file")
    joined = manifest.join(
        files.selectExpr("doc_name", "true AS found"), "doc_name", "left"
    )
    incoming = joined.selectExpr(
        *manifest.columns, f"IF(found, NULL, '{NOT_FOUND}') AS error_code"
    )
    validated = materialize(validate_inserts(incoming, DOCUMENTS, existing, now=now))
    loaded = get_accepted_rows(validated).drop("doc_file").join(files, "doc_name")
    return get_rejected_rows(validated).unionByName(loaded, allowMissingColumns=True)
