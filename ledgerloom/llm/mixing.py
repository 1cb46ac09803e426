"""Mix sources to target weights, as fixed-length blocks distributed across output shards.

Each source's documents are concatenated and packed into blocks; a token here is a word. Every
output shard samples its number of blocks per source from a multinomial distribution. A source's
slots are mapped to its blocks through a pseudorandom permutation that changes every epoch, and
the blocks are joined to the slots by index.

Sampling is weighted by each source's remaining quota, and a source's last slot is truncated, so
every source meets its token target exactly. Planning shuffles no text, and never collects the
sources or the shards on a single node.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.llm.arrays import concat_ranges, splitmix64
from ledgerloom.llm.corpus import (
    BLANK,
    WORD,
    text_key,
    sanitized_text,
    join_dedup_decisions,
)
from ledgerloom.operators.barrier import add_pushdown_barrier
from ledgerloom.operators.ordering import (
    Ordering,
    assign_keys,
    nulls_last,
    running_total,
)
from ledgerloom.sources.scratch import materialize

# Each task samples this many shards from an equal share of every source's slots.
_SHARDS_PER_DRAW = 16
_FEISTEL_ROUNDS = 4
_MIN_SLICE_ROWS = 2000
_SLOT_SCHEMA = (
    "shard long, position long, source_no long, epoch long, block long, allowed long"
)


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Return a column that looks up weights by source name. Unlisted sources are excluded."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0))


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""
    return get(array(*map(lit, weights)), (col("source_no") % len(weights)).cast("int"))


@dataclass(frozen=True)
class MixPlan:
    """A plan that maps token spans of the input documents to output blocks.

    `sources` has `source_no, source, source_size, target`. `rows` has a `row_no` and `size` for
    each input row. Each row of `placements` maps `length` tokens of an input row, beginning at
    token `start`, to token `offset` of block `position` in `shard`, for one `epoch` of the source.
    """

    docs: DataFrame
    sources: DataFrame
    rows: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, source` for every input row."""
        token_counts = self.placements.groupBy("row_no").agg(
            F.sum("length").alias("taken")
        )
        return _join_sources(
            self.rows.join(token_counts, "row_no", "left"), self.sources
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples any of its tokens.

        If an epoch samples only some of a row's blocks, the text is trimmed to those blocks and
        the `n_chars` column, if present, is updated to match.
        """
        doc_spans = self.placements.groupBy(
            "row_no", "doc_id", "text_key", "source", "epoch"
        ).agg(
            expr(
                "IF(sum(length) < max(size), sort_array(collect_list((start, length))), NULL)"
            ).alias("cuts")
        )
        sampled_docs = self._with_rows(doc_spans)
        trimmed_text = array_join(_slice_tokens(col("row.text"), col("cuts")), "")
        text = when(isnull("cuts"), col("row.text")).otherwise(trimmed_text)
        row = (
            col("row").withField("text", col("text")).withField("source", col("source"))
        )
        if dict(self.docs.dtypes).get("n_chars") in ("int", "bigint"):
            row = row.withField(
                "n_chars", expr("IF(cuts IS NULL, row.n_chars, length(text))")
            )
        return (
            sampled_docs.withColumn("text", text).withColumn("row", row).select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks as `shard, position, source, epoch, tokens, doc_ids`.

        `shard` and `position` give the training order. Only the last block of a source's epoch, or
        of its share of the mix, may be partial.
        """
        span = struct(
            "shard", "position", "source", "epoch", "offset", "start", "length"
        )
        doc_spans = self.placements.groupBy("row_no", "doc_id", "text_key").agg(
            collect_list(span).alias("pieces")
        )
        excerpts = _slice_tokens(col("row.text"), col("pieces")).alias("excerpt")
        spans = self._with_rows(doc_spans).select(
            "row.doc_id", inline(arrays_zip(col("pieces").alias("piece"), excerpts))
        )
        tokens = regexp_extract_all("excerpt", lit(WORD), 0).alias("tokens")
        content = sort_array(collect_list(struct("piece.offset", "doc_id", tokens)))
        return (
            spans.groupBy(
                "piece.shard", "piece.position", "piece.source", "piece.epoch"
            )
            .agg(content.alias("content"))
            .withColumn("tokens", flatten("content.tokens"))
            .withColumn("doc_ids", col("content.doc_id"))
            .drop("content")
        )

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        return join_dedup_decisions(self.docs, doc_spans.drop("row_no"))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    token_ratio: float = 1.0,
    max_epochs: int = 1,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `doc_id, text, source` rows with `token_ratio` times their total token count.

    `weight` is an expression over `source`, `source_no` and `source_size`, such as
    `weights_by_source`. Each source is capped at `max_epochs` times its size, and any shortfall is
    redistributed to the others by weight. The result is deterministic for the same rows and `seed`,
    regardless of partitioning.

    Null is treated as a regular source. A null or blank text has no tokens and is never sampled,
    and a long one spans multiple blocks. Rows with null or duplicate ids are separate documents.
    Other columns are ignored, and empty input produces an empty mix.
    """
    token_count = regexp_count(sanitized_text(), lit(WORD)).cast("long").alias("size")
    rows = materialize(
        docs.select("doc_id", text_key(), "source", token_count).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    source_sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    indexed_sources = assign_keys(
        source_sizes, "source_no", nulls_last("source"), start=0
    )
    weighted_sources = materialize(
        indexed_sources.withColumn("weight", greatest(weight, lit(0.0)))
    )
    sources = _with_token_targets(weighted_sources, token_ratio, max_epochs)

    spans = _join_sources(
        _pack_into_blocks(rows.filter("size > 0"), block_tokens, seed), sources
    )
    slots = _sample_slots(sources, block_tokens, shard_blocks, seed)
    # Force a sort-merge join: Spark estimates `slots` as small as `sources` and would broadcast it.
    placements = (
        spans.join(slots.hint("merge"), ["source_no", "block"])
        .withColumn("length", expr("least(length, allowed - offset)"))
        .filter("length > 0")
        .select(
            *rows.columns, "epoch", "shard", "position", "offset", "start", "length"
        )
    )
    return MixPlan(docs, sources, rows, placements)


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = sources.withColumnRenamed("source", "_source")
    return (
        add_pushdown_barrier(df, "source")
        .join(source_lookup, expr("source <=> _source"))
        .drop("_source")
    )


def _slice_tokens(text: Column, spans: Column) -> Column:
    """Extract each `start, length` token span from `text`, preserving trailing whitespace."""
    tokens = regexp_extract_all(make_valid_utf8(text), lit(f"{WORD}{BLANK}*"), 0)

    def extract_spans(all_tokens: Column) -> Column:
        return transform(
            spans,
            lambda s: array_join(F.slice(all_tokens, s["start"] + 1, s["length"]), ""),
        )

    # Bind the tokens to a lambda argument to tokenize once per text instead of once per span.
    return transform(array(tokens), extract_spans)[0]


def _with_token_targets(
    sources: DataFrame, token_ratio: float, max_epochs: int
) -> DataFrame:
    """Add each source's token `target` by water-filling, so uncapped sources absorb the excess."""
    size = col("source_size")
    weight = col("weight")
    max_tokens = size * max_epochs
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > max_tokens
        remaining_budget = F.sum(size) * token_ratio - F.sum(
            when(is_capped, max_tokens).otherwise(0)
        )
        next_tokens_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", least(weight * tokens_per_weight, max_tokens)
            ).drop("weight")
        tokens_per_weight = next_tokens_per_weight


def _pack_into_blocks(df: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Explode each row into one row per block it spans, adding `block, offset, start, length`."""
    sort_keys = [
        xxhash64(lit(seed), "doc_id", "text_key"),
        "doc_id",
        "text_key",
        "row_no",
    ]
    ordering = Ordering.fit(df, sort_keys, "source", min_slice_rows=_MIN_SLICE_ROWS)
    with_offsets = ordering.scan(df, stop=running_total(col("size")))
    block_range_sql = (
        f"sequence((stop - size) DIV {block_tokens}, (stop - 1) DIV {block_tokens})"
    )
    return (
        with_offsets.withColumn("block", explode(expr(block_range_sql)))
        .withColumn("lead", expr(f"stop - size - block * {block_tokens}"))
        .selectExpr(
            *df.columns,
            "block",
            "greatest(lead, 0) AS offset",
            "greatest(-lead, 0) AS start",
            f"least(lead + size, {block_tokens}) - greatest(lead, 0) AS length",
        )
    )


def _sample_slots(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per output block, with its source block and token limit (`allowed`)."""
    quotas = sources.withColumn("tokens", F.round("target").cast("long")).filter(
        "tokens > 0"
    )
    num_slots_sql = f"""(tokens DIV source_size) * ceil(source_size / {block_tokens})
        + ceil(tokens % source_size / {block_tokens})"""
    quotas = quotas.withColumn("slots", expr(num_slots_sql))
    total_slots = quotas.agg(F.sum("slots")).first()[0] or 0
    draws = max(1, math.ceil(total_slots / (shard_blocks * _SHARDS_PER_DRAW)))

    # Split each source evenly across the draws, or across as many as it has slots. Offset the first
    # draw by a hash of the source so that small sources do not cluster in the same draws.
    shares = (
        quotas.withColumn("shares", least("slots", lit(draws)))
        .withColumn("share", expr("explode(sequence(0, shares - 1))"))
        .selectExpr(
            f"pmod(share * {draws} DIV shares + hash(source_no), {draws}) AS draw",
            *("source_no", "source_size", "tokens"),
            "share * slots DIV shares AS first_slot",
            "(share + 1) * slots DIV shares - share * slots DIV shares AS quota",
        )
    )
    assign_slots = partial(
        _assign_slots_to_shards, draws, block_tokens, shard_blocks, seed
    )
    return shares.groupBy("draw").applyInArrow(
        lambda table: assign_slots(table), _SLOT_SCHEMA
    )


def _assign_slots_to_shards(
    draws: int, block_tokens: int, shard_blocks: int, seed: int, shares: pa.Table
) -> pa.Table:
    """Distribute each source's `quota` of slots across the shards of a single draw."""
    draw, source_no, source_size, target_tokens, next_slot, remaining = (
        np.array(column, np.int64) for column in shares.sort_by("source_no").columns
    )
    rng = np.random.default_rng([seed, draw[0]])
    shards = []
    while remaining.any():
        counts = np.zeros_like(remaining)
        while shortfall := min(shard_blocks, remaining.sum()) - counts.sum():
            available = remaining - counts
            counts += np.minimum(
                rng.multinomial(shortfall, available / available.sum()), available
            )
        shard_ids = np.full(counts.sum(), len(shards) * draws + draw[0])
        source_idx = np.repeat(np.arange(len(counts)), counts)
        shards.append(
            (
                shard_ids,
                rng.permutation(len(source_idx)),
                source_idx,
                concat_ranges(next_slot, counts),
            )
        )
        next_slot = next_slot + counts
        remaining = remaining - counts
    shard, position, source_idx, slot = map(np.concatenate, zip(*shards))

    source_no = source_no[source_idx]
    source_size = source_size[source_idx]
    epoch, index = np.divmod(slot, -(-source_size // block_tokens))
    token_limit = target_tokens[source_idx] - epoch * source_size - index * block_tokens
    keys = splitmix64(
        splitmix64(splitmix64(source_no) ^ np.uint64(seed)) ^ epoch.astype(np.uint64)
    )
    # Leave a source's final partial block in place so that every slot's token offset is known.
    block = permute_indices(index, source_size // block_tokens, keys)
    columns = [
        shard,
        position,
        source_no,
        epoch,
        block,
        np.minimum(token_limit, block_tokens),
    ]
    return pa.table(
        columns, ["shard", "position", "source_no", "epoch", "block", "allowed"]
    )


def permute_indices(
    index: np.ndarray, size: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` selected by `keys`.

    Indices at or above `size` are unchanged. A Feistel network permutes a domain rounded up to the
    next power of four, with cycle walking until the result is in range (Black and Rogaway, "Ciphers
    with Arbitrary Finite Domains", 2002).
    """
    result = index.astype(np.uint64)
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    active = np.flatnonzero(index < size)
    while len(active):
        bits = half_bits[active]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = result[active] >> bits
        low = result[active] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            round_hash = splitmix64(
                splitmix64(keys[active] + np.uint64(round_no)) ^ low
            )
            high, low = low, high ^ (round_hash & mask)
        result[active] = high << bits | low
        active = active[result[active].astype(np.int64) >= size[active]]
    return result.astype(np.int64)
