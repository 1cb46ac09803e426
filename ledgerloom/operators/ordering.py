"""Skew-tolerant window calculations: row numbers, running totals and previous or next values.

A plain window sends each group to one task, or the whole table if there is no partition key.
Here, a group larger than the average task size is range-partitioned into consecutive slices. Each
slice is windowed independently, and one summary row per slice carries totals and values across
slice boundaries. The choice of boundaries affects only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    from_json,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.operators.barrier import add_pushdown_barrier
from ledgerloom.operators.sizing import (
    MAX_TASKS,
    repartition_by_keys,
    estimate_task_count,
)
from ledgerloom.sources.scratch import get_row_count

SLICE = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.ledgerloom.minSliceRows"

_MIN_SLICE_ROWS = 100_000
# Slices are hash-partitioned, so each task gets several small ones to even out collisions.
_SLICES_PER_TASK = 4
_SAMPLES_PER_TASK = 80
# The low bits of a monotonically increasing id, which hold the row's offset within its partition.
_PARTITION_OFFSET_MASK = 2**33 - 1


class WindowMeasure(NamedTuple):
    """A window calculation that `Ordering.scan` evaluates for each row.

    `accumulate` runs over the rows of a slice, and again over the slices of a group once
    `summarize` has reduced each to one value. `combine` merges the two results.
    """

    value: Column
    summarize: Callable[[Column, Column], Column]
    accumulate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = False
    backwards: bool = False


def running_total(value: Column) -> WindowMeasure:
    """Build a measure that sums `value` up to and including each row. Nulls count as zero."""
    return WindowMeasure(
        coalesce(value, lit(0)),
        summarize=lambda values, _: F.sum(values),
        accumulate=F.sum,
        combine=lambda local_sum, carryover: coalesce(local_sum + carryover, local_sum),
        includes_own_row=True,
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null `value` before each row.

    Wrap the value in a struct to propagate nulls too.
    """
    return _nearest_non_null(value, max_by, backwards=False)


def next_non_null(value: Column) -> WindowMeasure:
    """Build a measure for the first non-null `value` after each row."""
    return _nearest_non_null(value, min_by, backwards=True)


def _nearest_non_null(
    value: Column, agg_func: Callable[[Column, Column], Column], backwards: bool
) -> WindowMeasure:
    return WindowMeasure(
        value,
        summarize=lambda values, sort_key: agg_func(
            values, when(values.isNotNull(), sort_key)
        ),
        accumulate=lambda values: last(values, ignorenulls=True),
        combine=coalesce,
        backwards=backwards,
    )


def nulls_last(column: str) -> list[Column]:
    """Return sort expressions that order `column` ascending with nulls last."""
    return [isnull(column), col(column)]


@dataclass(frozen=True)
class Ordering:
    """A sort order within each `key`, and the boundaries (`cuts`) at which large groups are split.

    `by` sorts ascending with nulls first and must be unique within a group. Without a key, the
    whole table is split, as in `assign_keys`. `tasks` is the result of `estimate_task_count`.
    """

    key: str | None
    by: tuple[Column, ...]
    cuts: Column | None = None
    cut_keys: tuple = ()
    tasks: int | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        by: Sequence[str | Column],
        key: str | None = None,
        min_slice_rows: int = _MIN_SLICE_ROWS,
    ) -> Ordering:
        """Choose slice boundaries from a sample of `rows`.

        Pass the cheapest DataFrame with the right distribution, such as the stored log. The
        ordering can then be applied to anything derived from it. Use a low `min_slice_rows` for
        wide rows.
        """
        sort_cols = tuple(col(term) if isinstance(term, str) else term for term in by)
        row_count = get_row_count(rows)
        unsplit_ordering = cls(
            key, sort_cols, tasks=estimate_task_count(rows.sparkSession, row_count)
        )
        slices_per_task = 1 if key is None else _SLICES_PER_TASK
        task_rows = row_count // _task_count(rows.sparkSession, row_count) + 1
        min_rows = int(
            rows.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(min_slice_rows))
        )
        slice_rows = max(min_rows, task_rows // slices_per_task)
        if row_count < 2 * slice_rows:
            return unsplit_ordering

        step = min(_SAMPLES_PER_TASK // slices_per_task, slice_rows)
        sample_df = rows.sample(step / slice_rows, seed=0)
        return unsplit_ordering._cut_at_every(
            step, sample_df, least_size=step * task_rows // slice_rows
        )

    def _cut_at_every(
        self, step: int, sample_df: DataFrame, least_size: int
    ) -> Ordering:
        """Set a boundary every `step` sampled rows in groups with at least `least_size` samples."""
        key = lit(0) if self.key is None else col(self.key)
        candidates_df = sample_df.select(
            key.alias("key"), self.position().alias("position")
        )
        ranked_df = add_pushdown_barrier(
            candidates_df.filter("position IS NOT NULL"), "key"
        ).selectExpr(
            "struct(key, position) AS point",
            "row_number() OVER (PARTITION BY key ORDER BY position) AS place",
            "count(*) OVER (PARTITION BY key) AS size",
        )
        boundaries_df = ranked_df.filter(
            f"size >= {least_size} AND place % {step} = 0 AND size - place > {step // 2}"
        ).selectExpr("sort_array(collect_set(point)) AS cuts")
        # A JSON round trip passes the boundaries back to Spark as one literal with exact types.
        boundaries_json, boundary_keys = boundaries_df.selectExpr(
            "to_json(cuts)", "cuts.key"
        ).first()
        boundaries = from_json(lit(boundaries_json), boundaries_df.schema[0].dataType)
        return replace(self, cuts=boundaries, cut_keys=tuple(boundary_keys))

    def position(self) -> Column:
        """Return a single sort key equivalent to `by`."""
        return self.by[0] if len(self.by) == 1 else struct(*_alias_sort_terms(self.by))

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE`: the number of boundaries at or before each row, found by binary search."""
        if not self.cut_keys:
            return rows.withColumn(SLICE, lit(0))
        key = "0" if self.key is None else f"`{self.key}`"
        rows = rows.withColumns(
            {SLICE: lit(0), "_cuts": self.cuts, "_position": self.position()}
        )
        for bit in reversed(range(len(self.cut_keys).bit_length())):
            probe = f"{SLICE} + {2**bit}"
            boundary_key, boundary = (
                f"get(_cuts.{field}, {probe} - 1)" for field in ("key", "position")
            )
            reached_boundary = f"""CASE WHEN {probe} > {len(self.cut_keys)} THEN false
                              WHEN {boundary_key} <=> {key} THEN {boundary} <= _position
                              ELSE {boundary_key} IS NULL OR {boundary_key} < {key} END"""
            rows = rows.withColumn(
                SLICE, expr(f"IF({reached_boundary}, {probe}, {SLICE})")
            )
        # Hide the key from the planner, or later steps would reuse a partitioning by key alone.
        return add_pushdown_barrier(
            rows.drop("_cuts", "_position"), SLICE, *filter(None, [self.key])
        )

    def is_cut(self) -> Column:
        """Return a predicate that is true for rows whose group has more than one slice."""
        split_keys = set(self.cut_keys)
        is_split = col(self.key).isin(list(split_keys - {None}))
        return is_split | isnull(self.key) if None in split_keys else is_split

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. Rows in split groups are computed twice."""
        partition_cols = [self.key, SLICE] if self.cut_keys else [self.key]
        local_cols = {
            name: measure.accumulate(measure.value).over(
                _window(
                    partition_cols, self.by, measure.backwards, measure.includes_own_row
                )
            )
            for name, measure in measures.items()
        }
        if not self.cut_keys:
            return (
                repartition_by_keys(rows, self.tasks, *partition_cols)
                if self.tasks
                else rows
            ).withColumns(local_cols)

        carryover_df = self._carried(rows, measures)
        join_condition = " AND ".join(
            f"`{name}` <=> `_carried_{name}`" for name in partition_cols
        )
        combined_cols = {
            name: measure.combine(col(name), col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
        return (
            repartition_by_keys(self.sliced(rows), self.tasks, *partition_cols)
            .withColumns(local_cols)
            .join(broadcast(carryover_df), expr(join_condition), "left")
            .withColumns(combined_cols)
            .drop(SLICE, *carryover_df.columns)
        )

    def number(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Number the rows of each group consecutively from 1."""
        return self.scan(rows, **{output_col: running_total(lit(1))})

    def _carried(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the values carried into each slice from the other slices of its group.

        The result has at most two rows per boundary.
        """
        sort_key = self.position()
        slice_summaries = (
            self.sliced(rows.filter(self.is_cut()))
            .groupBy(self.key, SLICE)
            .agg(
                *(
                    m.summarize(m.value, sort_key).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        carryover_cols = [
            m.accumulate(col(name)).over(
                _window([self.key], [col(SLICE)], m.backwards, False)
            )
            for name, m in measures.items()
        ]
        aliases = [f"_carried_{name}" for name in (self.key, SLICE, *measures)]
        return slice_summaries.select(self.key, SLICE, *carryover_cols).toDF(*aliases)


def assign_keys(
    rows: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    start: int = 1,
    *,
    where: Column | None = None,
    like: DataFrame | None = None,
    compute_once: bool = False,
) -> DataFrame:
    """Assign consecutive surrogate keys in the given order, like a database sequence.

    Rows that fail `where` get a null and do not consume an id. `like` is a cheaper DataFrame with
    the same distribution of `order_by` as `rows`, such as their source log.

    Counting the rows per slice recomputes `rows`, reading only what the ordering needs. When column
    pruning saves nothing, as after a Python UDF, set `compute_once` to reuse the shuffle instead.
    """
    ordering = Ordering.fit(rows if like is None else like, order_by)
    needs_id = lit(True) if where is None else where
    partitioned_df = ordering.sliced(rows).repartitionById(
        len(ordering.cut_keys) + 1, SLICE
    )
    if compute_once:
        # Block column pruning so both consumers have an identical shuffle, which Spark reuses.
        partitioned_df = add_pushdown_barrier(partitioned_df, *rows.columns)

    sort_cols = (
        ordering.by
        if where is None
        else [when(where, ordering.position()).asc_nulls_last()]
    )
    # Each partition is one totally ordered slice, so offsets are deterministic on task retry.
    row_offset = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    indexed_df = partitioned_df.sortWithinPartitions(*sort_cols).withColumn(
        id_col, row_offset
    )
    surrogate_key = col(id_col) + start
    if ordering.cut_keys:
        preceding_slices = _window([col(SLICE) >= 0], [col(SLICE)], False, False)
        slice_offsets = (
            partitioned_df.groupBy(SLICE)
            .agg(count_if(needs_id).alias("size"))
            .select(
                SLICE, zeroifnull(F.sum("size").over(preceding_slices)).alias("_offset")
            )
        )
        # Safe to broadcast: one row per slice, so at most about `MAX_TASKS` rows.
        indexed_df = indexed_df.join(broadcast(slice_offsets), SLICE, "left")
        surrogate_key += col("_offset")
    return indexed_df.select(*rows.columns, when(needs_id, surrogate_key).alias(id_col))


def split_into_ranges(rows: DataFrame, column: str, num_ranges: int) -> list[DataFrame]:
    """Split `rows` into similarly sized DataFrames by ranges of the non-null `column`."""
    fractions = [index / num_ranges for index in range(num_ranges)]
    quantiles = percentile_approx(column, fractions).cast("array<string>")
    lower_bounds = rows.agg(quantiles).first()[0] or []
    return split_at(
        rows,
        column,
        [lit(bound).cast(rows.schema[column].dataType) for bound in lower_bounds[1:]],
    )


def split_at(
    rows: DataFrame, column: str, boundaries: Sequence[Column]
) -> list[DataFrame]:
    """Split `rows` into consecutive ranges of `column`, starting a new range at each boundary."""
    predicates = [
        lit(False),
        *(col(column) < boundary for boundary in boundaries),
        lit(True),
    ]
    return [
        rows.filter(below_upper & ~below_lower)
        for below_lower, below_upper in pairwise(predicates)
    ]


def _task_count(spark: SparkSession, row_count: int) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_tasks = estimate_task_count(spark, row_count) or 0
    # The cap limits the sample, boundaries and broadcast slice summaries regardless of input size.
    return min(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism, required_tasks),
        MAX_TASKS,
    )


def _alias_sort_terms(terms: Sequence[Column]) -> list[Column]:
    return [term.alias(f"by_{index}") for index, term in enumerate(terms)]


def _window(
    partition_cols: Sequence[str | Column],
    order_by: Sequence[Column],
    backwards: bool,
    include_current_row: bool,
) -> WindowSpec:
    # Look ahead with a preceding frame in reverse order, because Spark recomputes an unbounded
    # following frame for every row.
    sort_cols = [term.desc() for term in order_by] if backwards else order_by
    frame_end = Window.currentRow if include_current_row else -1
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
