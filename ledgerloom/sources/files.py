"""Readers for JSON-lines feeds and whole binary files."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    struct,
    substring_index,
)
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.sources.filesystem import FileSystem
from ledgerloom.sources.scratch import materialize

# A line's source position: file path, byte offset of its split, and a sequential id within the split.
POSITION_TYPE = "struct<part: string, split: bigint, place: bigint>"

_SPLIT_POSITION_EXPR = "struct(_metadata.file_path AS part, _metadata.file_block_start AS split) AS position"
_PARTITION_PREFIX = "file_name="
_BINARY_BYTES_PER_TASK = 32 * 2**20
# Marker, metadata and temporary paths that writers create alongside data files.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging.*|\..*\.crc"
)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under `folder` as one `file_name, landed_at, raw_data, position` row per line.

    `landed_at` is the file's modification time. A large delivery may arrive as part files in a
    `file_name=<name>` subfolder, the layout written by Spark's `partitionBy`.
    Names starting with `_` or `.` are skipped; use `list_skipped_paths` to find them.
    """
    return with_line_positions(_load_lines(spark.read, folder, _SPLIT_POSITION_EXPR))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines with a 1-based `line_no` per file. Materializes the lines to scratch first."""
    lines = materialize(read_lines(spark, folder))
    numbered_df = with_line_numbers(lines, materialize(compute_split_offsets(lines)))
    return numbered_df.select("file_name", "line_no", "landed_at", "raw_data")


def stream_lines(
    spark: SparkSession, folder: str, positions: bool = False
) -> DataFrame:
    """Stream lines as files arrive. With `positions`, call `with_line_positions` on each batch."""
    return _load_lines(
        spark.readStream, folder, *([_SPLIT_POSITION_EXPR] if positions else [])
    )


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add a row id to `position`. The lines must still be in their original read order."""
    row_id = monotonically_increasing_id().alias("place")
    return lines.withColumn(
        "position", struct("position.part", "position.split", row_id)
    )


def compute_split_offsets(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the per-split offset that converts `position.place` to a line number.

    `lines` must contain all stored lines of each file. `group_cols` distinguish same-named files.
    """
    split_stats = lines.groupBy(
        *group_cols, "file_name", "position.part", "position.split"
    ).agg(count("*").alias("lines"), F.max("position.place").alias("last"))
    running_count = F.sum("lines").over(
        Window.partitionBy(*group_cols, "file_name").orderBy("part", "split")
    )
    return split_stats.select(
        "part", "split", (running_count - col("last")).alias("offset")
    )


def with_line_numbers(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Set `line_no` using offsets from `compute_split_offsets`. Works on any subset of the lines."""
    joined_df = lines.join(
        offsets, F.expr("position.part = part AND position.split = split"), "left"
    )
    return joined_df.withColumn("line_no", F.expr("position.place + offset")).drop(
        *offsets.columns
    )


def list_skipped_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the hidden paths under `folder` that Spark skips, excluding markers and empty files."""
    filesystem, skipped = FileSystem(spark, folder), []
    while filesystem.has_match(f"{folder}/*"):
        skipped += [
            path
            for path, size in _list_hidden_entries(filesystem, folder).items()
            if size != 0
        ]
        folder += "/[^_.]*"
    return sorted(
        path
        for path in skipped
        if not _MARKER_FILE_PATTERN.fullmatch(path.rpartition("/")[2])
    )


def _list_hidden_entries(filesystem: FileSystem, folder: str) -> dict[str, int | None]:
    """Map each path that Spark's readers treat as hidden to its size, or None for a folder."""
    entries = filesystem.matches(f"{folder}/[_.]*").items()
    return {
        path: size for path, size in entries if not re.search("/_[^/]*=[^/]*$", path)
    }


def _load_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, *extra_exprs: str
) -> DataFrame:
    lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "substring_index(_metadata.file_path, '/', -2) AS file_name",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS landed_at",
        "value AS raw_data",
        *extra_exprs,
    )
    # Paths are URI-encoded, and partition values are escaped a second time, so decode those twice.
    partition_value = (
        f"substr(substring_index(file_name, '/', 1), {len(_PARTITION_PREFIX) + 1})"
    )
    file_name_expr = f"""IF(startswith(file_name, '{_PARTITION_PREFIX}'),
                  {_url_decode_sql(partition_value)}, substring_index(file_name, '/', -1))"""
    named_df = lines.withColumn("file_name", F.expr(file_name_expr))
    return named_df.withColumn("file_name", F.expr(_url_decode_sql("file_name")))


def _url_decode_sql(expr: str) -> str:
    return f"IF(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"


def read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file directly inside `folder` as a `file_name, content` row."""
    files_df = spark.read.format("binaryFile").load(folder).filter("length > 0")
    # Spark packs only a few dozen files per task, however small. Coalesce to avoid tiny output files.
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BINARY_BYTES_PER_TASK
    )
    df = files_df.select(substring_index("path", "/", -1).alias("file_name"), "content")
    hidden_df = _read_hidden_binary_files(spark, folder)
    return (
        df.coalesce(num_partitions)
        if hidden_df is None
        else df.coalesce(num_partitions).union(hidden_df)
    )


def _read_hidden_binary_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read hidden files with Arrow on the executors, as Spark skips them even given explicit paths."""
    filesystem = FileSystem(spark, folder)
    names = [
        (path.rpartition("/")[2],)
        for path, size in _list_hidden_entries(filesystem, folder).items()
        if size
    ]
    if not names:
        return None
    uri = filesystem.uri(folder)

    def read_files(batches):
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with arrow_fs.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                yield pa.record_batch({"file_name": [name], "content": [stream.read()]})

    names_df = spark.createDataFrame(names, "file_name string")
    return names_df.mapInArrow(read_files, "file_name string, content binary")
