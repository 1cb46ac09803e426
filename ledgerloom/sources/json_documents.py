"""Split JSON files into documents, which may span multiple lines or share a line.

JSON strings cannot contain line breaks, so each line can be tokenized independently. The running
bracket depth then identifies document boundaries. To compute it, files are partitioned into blocks
of lines, and one summary row per block carries the depth forward. Each task processes a bounded
number of blocks regardless of file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lag,
    lit,
    posexplode,
    regexp_extract_all,
    when,
    zeroifnull,
)

from ledgerloom.operators.sizing import (
    repartition_by_keys,
    rows_per_task,
    estimate_task_count,
)
from ledgerloom.sources.scratch import materialize

UNBALANCED = "UNBALANCED"

_BLOCK_KEYS = ("block", "file_name")
# Blocks are hash-partitioned, so use many small blocks per task to limit skew from collisions.
_BLOCKS_PER_TASK = 64
# Accounts for several in-memory copies of the text: tokens, assembled document and parsed value.
_TEXT_BYTES_PER_ROW = 25
# A single sort key equivalent to ordering by (line_no, token_no).
_TOKEN_POSITION_EXPR = f"CAST(line_no AS decimal(19,0)) * {2**31} + token_no"

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\n]++|\\.)*+"'
_NON_BRACKET_PATTERN = rf'(?:{_STRING_PATTERN}|[^"{{}}\[\]]++)*+'
# A flat object, or the members up to the next bracket, is one token: no document can start inside it.
_TOKEN_PATTERNS = (
    rf"\{{{_NON_BRACKET_PATTERN}\}}",
    rf"(?:{_STRING_PATTERN}{_WHITESPACE_PATTERN}:|,){_NON_BRACKET_PATTERN}",
    _STRING_PATTERN,
    r'[{}\[\]"]',
    r'[^{}\[\]" \t\r\n]++',
)


def split_documents(lines: DataFrame) -> DataFrame:
    """Split numbered lines into one row per JSON document.

    Returns `file_name, landed_at, doc_no, line_no, raw_data, reason`. `doc_no` is 1-based per file,
    and `line_no` is the document's first line. JSON validation is left to the parser. Starting at an
    unclosed bracket (as in a truncated file) or an unmatched closing bracket, the rest of the file
    becomes a single `UNBALANCED` row with null `raw_data`.
    """
    pattern = lit(f"(?:{'|'.join(_TOKEN_PATTERNS)}){_WHITESPACE_PATTERN}")
    line_tokens = regexp_extract_all(concat("raw_data", lit("\n")), pattern, 0)
    depth_delta = r"""CASE btrim(token, ' \t\r\n') WHEN '{' THEN 1 WHEN '[' THEN 1
                    WHEN '}' THEN -1 WHEN ']' THEN -1 ELSE 0 END"""
    tokens = lines.select(
        "file_name",
        "landed_at",
        "line_no",
        posexplode(line_tokens).alias("token_no", "token"),
    ).withColumn("step", expr(depth_delta))

    num_partitions, lines_per_block = _plan_partitioning(lines)
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no", "token_no")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_tokens = tokens.withColumn("block", expr(f"line_no div {lines_per_block}"))
    depths_df = repartition_by_keys(
        block_tokens, num_partitions, *_BLOCK_KEYS
    ).withColumn("level", F.sum("step").over(running_window))

    # A hash join preserves the tokens' partitioning and order, so both windows share one sort.
    block_stats = materialize(_summarize_blocks(depths_df)).hint("shuffle_hash")
    running_doc_count = F.sum(expr("int(opening + level = step)")).over(running_window)
    numbered_df = depths_df.join(block_stats, list(_BLOCK_KEYS)).withColumns(
        {
            "doc_no": col("docs_before") + running_doc_count,
            "last_landed": lag("landed_at").over(block_window),
        }
    )
    balanced_doc_no = expr(
        f"IF(rest IS NULL OR {_TOKEN_POSITION_EXPR} < rest, doc_no, NULL)"
    )
    # An unbalanced tail needs only its start and landing time, so drop most of it before the shuffle.
    filtered_df = numbered_df.withColumn("whole", balanced_doc_no).filter(
        f"rest IS NULL OR {_TOKEN_POSITION_EXPR} <= rest OR landed_at IS DISTINCT FROM last_landed"
    )
    sorted_tokens = "sort_array(collect_list((line_no, token_no, token)) FILTER (WHERE whole IS NOT NULL))"
    return (
        repartition_by_keys(filtered_df, num_partitions, "whole", "file_name")
        .groupBy("whole", "file_name")
        .agg(
            *(F.min(name).alias(name) for name in ("landed_at", "doc_no", "line_no")),
            expr(f"array_join({sorted_tokens}.token, '') AS raw_data"),
        )
        .withColumn("raw_data", expr(r"nullif(btrim(raw_data, ' \t\r\n'), '')"))
        .withColumn("reason", when(isnull("whole"), UNBALANCED))
        .drop("whole")
    )


def _plan_partitioning(lines: DataFrame) -> tuple[int | None, int]:
    """Estimate the partition count and lines per block from the row count and byte size of `lines`."""
    spark = lines.sparkSession
    line_count, total_bytes = lines.selectExpr(
        "count(*)", "nvl(sum(octet_length(raw_data)), 0)"
    ).first()
    effective_rows = line_count + total_bytes // _TEXT_BYTES_PER_ROW + 1
    return (
        estimate_task_count(spark, effective_rows),
        line_count * rows_per_task(spark) // (effective_rows * _BLOCKS_PER_TASK) + 1,
    )


def _summarize_blocks(depths_df: DataFrame) -> DataFrame:
    """Return each block's `opening` depth, `docs_before` count and unbalanced tail start (`rest`).

    A token's `level` is its depth relative to the start of its block. A document starts where the
    level before a token plus the opening depth is zero, so tokens are aggregated by that level.
    `rest` is the same for all blocks of a file.
    """
    level_stats = materialize(
        depths_df.groupBy(*_BLOCK_KEYS, expr("level - step AS level_before")).agg(
            expr("sum(step) AS net"),
            expr("count(*) AS starts"),
            expr(f"min(IF(step < 0, {_TOKEN_POSITION_EXPR}, NULL)) AS first_closer"),
            expr(f"max({_TOKEN_POSITION_EXPR}) AS last_start"),
        )
    )
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opening_depths = (
        level_stats.groupBy(*_BLOCK_KEYS)
        .agg(F.sum("net").alias("net"))
        .withColumn("opening", zeroifnull(F.sum("net").over(preceding_window)))
        .withColumn("level_before", -col("opening"))
    )
    unclosed_start = when(
        F.sum("net").over(file_window) > 0, F.max("last_start").over(file_window)
    )
    return opening_depths.join(
        level_stats.drop("net"), [*_BLOCK_KEYS, "level_before"], "left"
    ).select(
        *_BLOCK_KEYS,
        "opening",
        zeroifnull(F.sum("starts").over(preceding_window)).alias("docs_before"),
        coalesce(F.min("first_closer").over(file_window), unclosed_start).alias("rest"),
    )
