"""Exact substring deduplication using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content. A
window's anchor is its minimizer: the word n-gram in it with the lowest hash (Roberts et al.,
"Reducing Storage Requirements for Biological Sequence Comparison", 2004). Consecutive windows with
the same anchor form a passage, and passages are partitioned by anchor. Identical windows are
therefore co-located in one shard, regardless of their source document. Each shard builds an index,
queries it with its own passages, and emits the intervals whose matching statistics reach the window
length.

Only passages whose anchor occurs at least twice are sent to a shard, after being deduplicated and
flagged if they have copies. A hot anchor with many distinct passages, such as a boilerplate line,
would skew its shard, so its windows are keyed by a hash of the whole window instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    sequence,
    struct,
)

from ledgerloom.llm.arrays import (
    PhraseHasher,
    TokenizedBatch,
    to_struct_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)
from ledgerloom.llm.corpus import (
    ROW_KEY,
    chunk_batches,
    map_column,
    row_key,
    text_key,
    sanitized_text,
)
from ledgerloom.llm.fm_index import FMIndex
from ledgerloom.operators.barrier import add_pushdown_barrier
from ledgerloom.operators.joins import lookup_join
from ledgerloom.session import use_eager_shuffle_cleanup
from ledgerloom.sources.scratch import materialize, new_scratch_path, scratch_scope

_ANCHOR_WORDS = 8
# Hot anchors are detected from a sample sized to hold about this many passages of an anchor that is
# right at the threshold.
_SAMPLES_PER_HOT_KEY = 64
_MAX_HOT_ANCHORS = 1_000_000
_PASSAGE_SCHEMA = "anchor long, content long"
_RESULT_SCHEMA = "n_words long, n_removed long, text string, removed array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, skew_threshold: int = 8192
) -> DataFrame:
    """Remove repeated substrings, returning `doc_id, n_words, n_removed, text, removed` per row.

    Words are delimited by ASCII whitespace. A word is removed if it is part of a sequence of
    `window` words that also starts at any other position in the input, including in the same text.
    All occurrences are removed, so a duplicate row loses all its windows. `text` holds the remaining
    words joined by single spaces, and `removed` holds the `start, end` of each removed span as
    0-based word offsets with an exclusive end.

    Texts are not truncated, and a null or blank text has no words. Null and duplicate ids are passed
    through. Other columns are ignored, and empty input gives an empty result. `skew_threshold` is the
    number of distinct passages above which an anchor is split; it never affects the result.
    """
    keyed_docs = docs.select("doc_id", sanitized_text(), *row_key(text_key()))
    candidates = _find_candidate_passages(
        keyed_docs.drop("doc_id"), window, skew_threshold
    )

    # Both joins below read the same columns of `texts`, so Spark shuffles it only once.
    first_aggs = (first(name).alias(name) for name in ("doc_id", "text"))
    texts = keyed_docs.groupBy(ROW_KEY).agg(*first_aggs, count("*").alias("rows"))
    texts = add_pushdown_barrier(texts, "doc_id", "text", "rows")
    intervals = (
        _deduplicate_passages(candidates, texts)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, window), f"{_PASSAGE_SCHEMA}, first long, last long"
        )
    )
    spans = (
        candidates.join(intervals, ["anchor", "content"])
        .groupBy(ROW_KEY)
        .agg(
            expr("collect_set((start + first AS start, start + last AS end)) AS spans")
        )
    )
    marked = texts.join(spans, ROW_KEY, "left")
    cleaned = map_column(
        marked,
        struct("text", "spans"),
        _remove_spans,
        _RESULT_SCHEMA,
        ["doc_id", "rows"],
    )
    return _replicate_rows(cleaned, "rows")


def _find_candidate_passages(
    keyed_docs: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    """Return the passages from `_build_passages` whose anchor occurs more than once."""
    spark = keyed_docs.sparkSession
    path = new_scratch_path(spark, "suspects")
    with scratch_scope(spark), use_eager_shuffle_cleanup(spark):
        passages = materialize(
            _build_passages(
                keyed_docs,
                window,
                _find_hot_anchors(keyed_docs, window, skew_threshold),
            )
        )
        anchor_counts = passages.groupBy("anchor").agg(F.sum("uses").alias("uses"))
        repeated_anchors = anchor_counts.filter("uses > 1").select("anchor")
        return materialize(
            lookup_join(passages.drop("uses"), repeated_anchors, "anchor", "left_semi"),
            path,
        )


def _build_passages(
    keyed_docs: DataFrame, window: int, crowded: np.ndarray
) -> DataFrame:
    """Return each passage's row key, `anchor`, `start`, `length` and `content` hash.

    `crowded` is the sorted array of hot anchors. `uses` counts the positions at which the passage's
    windows are anchored, which can be more than one in repetitive text.
    """
    schema = f"row_id long, row_hash long, {_PASSAGE_SCHEMA}, start int, length int, uses int"
    return keyed_docs.mapInArrow(partial(_find_passages, window, crowded), schema)


def _find_hot_anchors(
    keyed_docs: DataFrame, window: int, skew_threshold: int
) -> np.ndarray:
    """Return the anchors estimated to have more than `skew_threshold` distinct passages.

    The result is capped at the `_MAX_HOT_ANCHORS` anchors with the most passages.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / skew_threshold)
    sample = _build_passages(
        keyed_docs.sample(fraction, seed=0), window, np.empty(0, np.int64)
    )
    sizes = sample.groupBy("anchor").agg(count_distinct("content").alias("size"))
    hot_anchors = sizes.filter(col("size") > skew_threshold * fraction).orderBy(
        desc("size")
    )
    return np.sort(hot_anchors.limit(_MAX_HOT_ANCHORS).toArrow()["anchor"].to_numpy())


def _find_passages(
    window: int, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_size = min(_ANCHOR_WORDS, window)
    ngrams_per_window = window - ngram_size + 1
    for chunk in chunk_batches(batches, "text"):
        words = TokenizedBatch.split(chunk["text"])
        window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        if not len(starts):
            continue
        hasher = PhraseHasher(words)
        ngram_hashes = hasher(
            np.arange(len(words.ids) - ngram_size + 1), ngram_size
        ).view(np.int64)
        positions = _find_minimizer_positions(ngram_hashes, ngrams_per_window)[starts]
        anchors = ngram_hashes[positions]
        if len(crowded):
            is_hot = (
                crowded.take(np.searchsorted(crowded, anchors), mode="clip") == anchors
            )
            anchors[is_hot] = hasher(starts[is_hot], window).view(np.int64)
            positions[is_hot] = ~starts[is_hot]

        anchor_changed = anchors != np.roll(anchors, 1)
        anchor_changed[lengths_to_offsets(window_counts)[:-1][window_counts > 0]] = True
        # Repetitive text can keep one anchor indefinitely, so split it into normal-length passages.
        offset_in_run = starts - np.maximum.accumulate(
            np.where(anchor_changed, starts, 0)
        )
        is_passage_start = offset_in_run % ngrams_per_window == 0
        first_window = np.flatnonzero(is_passage_start)
        start = starts[first_window]
        length = np.diff(first_window, append=len(starts)) + window - 1
        row = np.searchsorted(words.offsets, start, "right") - 1
        columns = {
            **{name: chunk[name].take(row) for name in ROW_KEY},
            "anchor": anchors[first_window],
            "content": hasher(start, length).view(np.int64),
            "start": (start - words.offsets[row]).astype(np.int32),
            "length": length.astype(np.int32),
            "uses": np.add.reduceat(
                is_passage_start | (positions != np.roll(positions, 1)),
                first_window,
                dtype=np.int32,
            ),
        }
        yield pa.record_batch(columns)


def _find_minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the argmin of each sliding window, comparing the upper 32 bits. Ties go to the first."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & 0xFFFFFFFF


def _deduplicate_passages(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return `anchor, content, has_copies, text` per distinct passage, from its first occurrence."""
    distinct_passages = candidates.groupBy("anchor", "content").agg(
        (count("*") > 1).alias("has_copies"),
        F.min(struct(*ROW_KEY, "start", "length")).alias("at"),
    )
    passages_by_doc = distinct_passages.groupBy("at.row_id", "at.row_hash").agg(
        expr(
            "collect_list((anchor, content, has_copies, at.start, at.length)) AS passages"
        )
    )
    joined = texts.join(passages_by_doc, ROW_KEY).select("text", "passages")
    return joined.mapInArrow(
        _extract_passage_text, f"{_PASSAGE_SCHEMA}, has_copies boolean, text string"
    )


def _extract_passage_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text"):
        words = TokenizedBatch.split(chunk["text"])
        row = pc.list_parent_indices(chunk["passages"])
        *metadata, start, length = chunk["passages"].flatten().flatten()
        positions = concat_ranges(
            words.offsets[row.to_numpy()] + start.to_numpy(), length.to_numpy()
        )
        text = words.joined(positions, lengths_to_offsets(length.to_numpy())).cast(
            pa.string()
        )
        yield pa.record_batch(
            [*metadata, text], ["anchor", "content", "has_copies", "text"]
        )


def _search_shards(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        words = TokenizedBatch.split(shard["text"])
        has_copies = np.asarray(shard["has_copies"])
        index = FMIndex(words.ids, words.offsets, len(words.vocabulary), has_copies)
        # Every passage matches itself, so a duplicate needs two occurrences.
        starts, ends = index.matches(words.ids, words.offsets, window, occurrences=2)
        row = np.searchsorted(words.offsets, starts, "right") - 1
        columns = {name: shard[name].take(row) for name in ("anchor", "content")}
        base_offset = words.offsets[row]
        yield pa.record_batch(
            {**columns, "first": starts - base_offset, "last": ends - base_offset}
        )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted passages into shards of about 1 MB, keeping each anchor in one shard."""
    pending: list[pa.RecordBatch] = []
    for chunk in chunk_batches(batches, "text"):
        anchors = chunk["anchor"].to_numpy()
        if split_index := int(np.searchsorted(anchors, anchors[-1])):
            yield pa.concat_batches([*pending, chunk.slice(0, split_index)])
            pending = []
        pending.append(chunk.slice(split_index))
    if pending:
        yield pa.concat_batches(pending)


def _remove_spans(marked: pa.Array) -> list:
    texts, spans = marked.flatten()
    words = TokenizedBatch.split(texts)
    base_offset = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    start_counts, end_counts = (
        np.bincount(base_offset + bound.to_numpy(), minlength=len(words.ids) + 1)
        for bound in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    retained_positions = np.flatnonzero(~is_removed)
    retained_offsets = np.searchsorted(retained_positions, words.offsets)

    starts, ends = runs(is_removed, words.offsets)
    span_offsets = np.searchsorted(starts, words.offsets)
    base_offset = words.offsets[segment_ids(span_offsets)]
    return [
        np.diff(words.offsets),
        np.diff(words.offsets - retained_offsets),
        words.joined(retained_positions, retained_offsets),
        to_struct_list_array(
            span_offsets, start=starts - base_offset, end=ends - base_offset
        ),
    ]


def _replicate_rows(
    df: DataFrame, count_col: str, block_size: int = 65536
) -> DataFrame:
    """Repeat each row `count_col` times, exploding in blocks to avoid building one large array."""
    blocks = explode(sequence(col(count_col), lit(1), lit(-block_size)))
    copies = explode(sequence(lit(1), least(col(count_col), lit(block_size))))
    return (
        df.withColumn(count_col, blocks).withColumn(count_col, copies).drop(count_col)
    )
