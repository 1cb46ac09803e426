"""Corpus table schemas and the row conventions shared by all operators.

A documents table has `doc_id` and `text` columns. Ids may be null or duplicated, so rows are keyed
by id and text hash. Operators select the columns they need before adding their own, which avoids
name collisions with any other input columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["row_id", "row_hash"]

# Tasks process text in chunks of this size so that their arrays fit in the CPU cache.
_CHUNK_BYTES = 2**20
_ROW_BYTES = 64


def read_corpus(
    spark: SparkSession, directory: str, table_name: str = "documents"
) -> DataFrame:
    """Read `<directory>/<table_name>.parquet`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{directory}/{table_name}.parquet"
    )


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def text_key() -> Column:
    """Hash the text to distinguish rows that share a `doc_id`."""
    return xxhash64(sanitized_text()).alias("text_key")


def row_key(text_hash: Column) -> list[Column]:
    """Build the `ROW_KEY` columns from `doc_id` and the given `text_key` hash.

    The key is two non-null numeric columns rather than a struct, because Spark adds an extra
    shuffle when joining on a struct even if the rows are already partitioned by it.
    """
    row_id = coalesce(col("doc_id").try_cast("bigint"), xxhash64("doc_id"))
    return [row_id.alias("row_id"), xxhash64("doc_id", text_hash).alias("row_hash")]


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def join_dedup_decisions(
    docs: DataFrame, decisions_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate `docs` to one `row` struct per `doc_id, text_key` and join `decisions_df` on it.

    Among rows with the same id and text, keep the one whose other columns sort first as a string.
    """
    other_cols = [quoted_col(name) for name in docs.columns if name != "text"]
    tiebreaker = struct(*other_cols).cast("string").alias("tie")
    packed_df = docs.select(*row_key(text_key()), tiebreaker, struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy("tie"))
    deduped_df = packed_df.withColumn("tie", row_number).where("tie = 1").drop("tie")
    keyed_df = decisions_df.select(*row_key(col("text_key")), "*").drop(
        "doc_id", "text_key"
    )
    return deduped_df.join(keyed_df, ROW_KEY, how)


def select_kept_rows(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `doc_id, text_key` marked as `kept`."""
    kept_keys_df = decisions_df.where("kept").select("doc_id", "text_key")
    return join_dedup_decisions(docs, kept_keys_df, "left_semi").select("row.*")


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: str,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply `map_column` to the full sanitized text of each document."""
    return map_column(docs, sanitized_text(), batch_fn, schema, keep_cols)


def map_column(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return `keep_cols`, then the `schema` columns that `batch_fn` computes from `input_col`.

    If a passthrough column has the same name as a computed column, both are returned.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(computed_schema).types
    input_df = df.select(
        *(quoted_col(name).alias(f"_{i}") for i, name in enumerate(keep_cols)),
        input_col,
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *computed_schema.fields])
    output_names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, len(keep_cols)):
            *passthrough, values = chunk.columns
            computed = [
                pa.array(column, dtype)
                for column, dtype in zip(batch_fn(values), arrow_types)
            ]
            yield pa.record_batch([*passthrough, *computed], output_names)

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *keep_cols, *computed_schema.names
    )


def chunk_batches(
    batches: Iterator[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about 1 MB of data in `column`."""
    for batch in batches:
        chunk_ids = np.cumsum(_sizes(batch[column]) + _ROW_BYTES) // _CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _sizes(values: pa.Array) -> np.ndarray:
    """Return each value's size: bytes for strings, length for lists, summed fields for structs."""
    if pa.types.is_struct(values.type):
        return sum(map(_sizes, values.flatten()))
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)
