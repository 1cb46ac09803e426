"""Compute running balances, skipping any change that would leave the balance negative.

Each skipped change affects which later ones succeed, so this cannot be expressed as a running sum
or any other window function. The changes are shuffled once, sorted and folded as arrays, so a task
holds only one batch and one balance at a time.

Skewed accounts are split into slices that are folded in parallel. This requires each slice's
opening balance in advance, which is found by simulation. Folding a slice from an estimate gives
the full range of opening balances that skip the same changes. If the balance is depleted, a lookup
table of closing balances is also built for all low opening balances. This usually resolves all
slices in one pass. Unresolved slices are simulated again with a better estimate, which takes two
or three passes for large amounts that are depleted or withdrawn in fixed lot sizes. In the worst
case, a pass resolves one slice per account. The data collected to the driver per pass has a fixed
upper bound.
"""

from __future__ import annotations

import math
import sys
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, isnotnull, isnull, raise_error

from ledgerloom.operators.folds import (
    FoldSummary,
    compute_running_balances,
    running_sums,
    simulate_fold,
)
from ledgerloom.operators.ordering import SLICE, Ordering
from ledgerloom.operators.sizing import repartition_by_keys

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reduce the lookahead after this many passes, since simulating far ahead is no longer effective.
_EAGER_PASSES = 4
_ROWS_PER_FOLD = 100_000
# Maximum number of closing balances collected per pass across all slices (two bytes each).
_MAX_TABLE_ENTRIES = 2**25
_SCALAR_FIELDS = FoldSummary._fields[:-1]


def compute_guarded_balances(
    changes: DataFrame,
    accounts: DataFrame,
    key: str,
    order: str = "seq",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `has_account` and `balance`, the account's balance just before each change.

    `changes` has a signed `amount`; `accounts` has one `amount` per key, its opening balance.
    Amounts are integers or decimals of up to 18 digits. A null amount makes all later balances of
    that account null. Changes without an account get a null balance. `order` must not be null, and
    `is_tied` flags a change with the same `order` as the previous one. See `assign_keys` for
    `like`.
    """
    ordering = Ordering.fit(changes if like is None else like, [order], key)
    # A null `order` is reserved for opening balances, so they sort first within their slice.
    checked_order = coalesce(order, raise_error(f"A change has no {order}."))
    checked_changes = changes.withColumn(order, checked_order)
    entries = checked_changes.unionByName(
        accounts.select(key, "amount"), allowMissingColumns=True
    )
    amount_type = entries.schema["amount"].dataType
    scale_factor = 10 ** getattr(amount_type, "scale", 0)
    entries = entries.withColumn("amount", (col("amount") * scale_factor).cast("long"))
    sliced = ordering.sliced(entries)
    if ordering.cut_keys:
        slice_openings = _compute_slice_openings(entries, ordering, order)
        sliced = sliced.unionByName(slice_openings, allowMissingColumns=True)

    partitioned = repartition_by_keys(sliced, ordering.tasks, key, SLICE)
    sorted_entries = partitioned.sortWithinPartitions(key, SLICE, order).drop(SLICE)
    output_template = sorted_entries.selectExpr(
        "*",
        "boolean(NULL) AS has_account",
        "bigint(NULL) AS balance",
        "boolean(NULL) AS is_tied",
    )
    balances = sorted_entries.mapInArrow(
        partial(_fold_balances, key, order), output_template.schema
    )
    if scale_factor == 1:
        return balances
    decimal_type = f"decimal(19,{amount_type.scale})"
    scaled = {
        name: col(name).cast("decimal(19,0)") / scale_factor
        for name in ("amount", "balance")
    }
    return balances.withColumns(
        {name: value.cast(decimal_type) for name, value in scaled.items()}
    )


def _fold_balances(
    key: str, order: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    prev_balance = prev_account = prev_order = None
    for batch in _coalesce_batches(batches):
        is_opening = batch[order].is_null()
        accounts = pc.fill_null_forward(
            pc.if_else(is_opening, batch[key], None)
        ).fill_null(prev_account)
        has_account = pc.equal(accounts, batch[key]).fill_null(False)
        # Carry over the closing balance from the previous batch.
        amounts = _prepend(prev_balance, pc.if_else(has_account, batch["amount"], None))
        starts = np.append(0, np.flatnonzero(is_opening) + 1)
        is_null = running_sums(np.asarray(amounts.is_null()), starts) > 0
        raw_balances = compute_running_balances(
            np.where(is_null, 0, amounts.fill_null(0)), starts
        )
        balances = pa.array(raw_balances.astype(np.int64), mask=is_null)
        is_tied = pc.equal(_prepend(prev_order, batch[order])[:-1], batch[order])
        prev_balance = balances[-1]
        prev_account = accounts[-1]
        prev_order = batch[order][-1]
        yield (
            batch.append_column("has_account", has_account)
            .append_column("balance", pc.if_else(has_account, balances[:-1], None))
            .append_column("is_tied", pc.and_(has_account, is_tied.fill_null(False)))
            .filter(pc.invert(is_opening))
        )


def _prepend(first: pa.Scalar | None, values: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([first], values.type), values])


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches so the fold can be vectorised across many accounts."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        if (row_count := row_count + len(batch)) >= _ROWS_PER_FOLD:
            yield pa.concat_batches(pending)
            pending, row_count = [], 0
    if row_count:
        yield pa.concat_batches(pending)


class _SliceSimulation(NamedTuple):
    """Result of folding a slice from `opening`. Openings in `[low, high)` skip the same changes."""

    opening: int
    closing: int
    low: float
    high: float


@dataclass
class _SliceState:
    """Accumulated simulation results for the slice preceding one split point."""

    number: int
    trials: list[_SliceSimulation] = field(default_factory=list)
    ends_null: bool = False
    closings: Sequence[int] = ()
    net: int = 0
    step: int = 0

    def learn(self, opening: int, summary: FoldSummary | None) -> None:
        self.ends_null = summary is None
        if not self.ends_null:
            closing, slack, shortfall, step, self.net, min_sum, closings = summary
            low = -math.inf if slack is None else opening - slack
            high = math.inf if shortfall is None else opening + shortfall
            no_skip_trial = _SliceSimulation(
                -min_sum, self.net - min_sum, -min_sum, math.inf
            )
            self.trials += [
                _SliceSimulation(opening, closing, low, high),
                no_skip_trial,
            ]
            self.closings = array("H", closings) or self.closings
            self.step = math.gcd(self.step, step)

    def closing(self, opening: int | None) -> tuple[int | None, bool]:
        """Return the closing balance and whether it is exact rather than estimated."""
        if opening is None or self.ends_null:
            return None, True
        if 0 <= opening < len(self.closings):
            return self.closings[opening], True
        for trial in self.trials:
            if trial.low <= opening < trial.high:
                return trial.closing + opening - trial.opening, True
        return (self._guess(opening) if self.trials else opening), False

    def _guess(self, opening: int) -> int:
        """Estimate the closing balance by interpolating between trials.

        Skipped changes are multiples of `step`, so they do not affect the balance modulo `step`.
        """
        step = self.step or 1
        candidates = [
            t for t in self.trials if (t.opening - opening) % step == 0
        ] or self.trials
        lower = max(
            (t for t in candidates if t.opening < opening), default=min(candidates)
        )
        upper = min((t for t in candidates if t.opening > opening), default=lower)
        closing_delta = upper.closing - lower.closing
        opening_delta = upper.opening - lower.opening
        estimate = lower.closing + round(
            closing_delta * (opening - lower.opening) / (opening_delta or 1)
        )
        return estimate + (opening + self.net - estimate) % step


def _compute_slice_openings(
    entries: DataFrame, ordering: Ordering, order: str
) -> DataFrame:
    """Return an opening balance row for each slice that follows a split point."""
    key = ordering.key
    split_entries = ordering.sliced(entries.filter(ordering.is_cut()))
    initial_balances = dict(
        split_entries.filter(isnull(order)).select(key, "amount").collect()
    )
    account_slices: dict[object, list[_SliceState]] = {
        account: [] for account in initial_balances
    }
    for slice_id, account in enumerate(ordering.cut_keys):
        if account in account_slices:
            account_slices[account].append(_SliceState(slice_id))

    precedes_split = get(ordering.cuts, col(SLICE))["key"] == col(key)
    amounts = (
        split_entries.filter(precedes_split & isnotnull(order))
        .repartitionById(len(ordering.cut_keys), SLICE)
        .sortWithinPartitions(SLICE, order)
        .select(SLICE, "amount")
        .persist()
    )
    try:
        for pass_index in count():
            lookahead = max(
                1, len(ordering.cut_keys) >> max(0, pass_index - _EAGER_PASSES)
            )
            openings, guesses = _propagate_openings(
                account_slices, initial_balances, lookahead
            )
            if not guesses:
                break
            summaries = _run_trials(amounts, guesses)
            for state in (
                state for states in account_slices.values() for state in states
            ):
                if state.number in guesses:
                    state.learn(guesses[state.number], summaries[state.number])
    finally:
        amounts.unpersist()
    schema = split_entries.select(key, SLICE, "amount").schema.toNullable()
    return entries.sparkSession.createDataFrame(openings, schema)


def _propagate_openings(
    account_slices: dict[object, list[_SliceState]],
    initial_balances: dict,
    lookahead: int,
) -> tuple[list[tuple], dict[int, int]]:
    """Return each slice's best opening estimate and the next guesses for unresolved slices."""
    openings, guesses = [], {}
    for account, states in account_slices.items():
        balance = initial_balances[account]
        unresolved = []
        for state in states:
            if not unresolved and balance is not None and balance >= 2**63:
                raise OverflowError(f"The balance of {account} is too large.")
            closing, is_exact = state.closing(balance)
            if not is_exact:
                unresolved.append((state.number, min(balance, 2**63 - 1)))
            openings.append((account, state.number + 1, closing))
            balance = closing
        guesses.update(unresolved[:lookahead])
    return openings, guesses


def _run_trials(
    amounts: DataFrame, guesses: dict[int, int]
) -> dict[int, FoldSummary | None]:
    """Simulate the slices in `guesses` on the executors. Slices with a null amount map to None."""
    scalar_ddl = ", ".join(f"{name} decimal(38,0)" for name in _SCALAR_FIELDS)
    trial_amounts = amounts.filter(f"{SLICE} IN ({', '.join(map(str, guesses))})")
    schema = f"slice int, {scalar_ddl}, closings binary"
    summaries = {}
    results = trial_amounts.mapInArrow(partial(_simulate_slice, guesses), schema)
    for slice_id, *scalars, closings in results.collect():
        int_values = (None if value is None else int(value) for value in scalars)
        summaries[slice_id] = (
            None if closings is None else FoldSummary(*int_values, closings)
        )
    empty_ids = guesses.keys() - summaries.keys()
    return summaries | {
        slice_id: simulate_fold(guesses[slice_id], np.empty(0, np.int64), 0)
        for slice_id in empty_ids
    }


def _simulate_slice(
    guesses: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Simulate the single slice in this partition, holding only its amounts in memory."""
    if not (batch_list := list(batches)):
        return
    slice_ids, amounts = pa.Table.from_batches(batch_list).columns
    row = {"slice": slice_ids[0].as_py()}
    if not amounts.null_count:
        table_size = _MAX_TABLE_ENTRIES // len(guesses)
        row |= simulate_fold(
            guesses[row["slice"]], amounts.to_numpy(), table_size
        )._asdict()
    scalar_fields = [(name, pa.decimal128(38)) for name in _SCALAR_FIELDS]
    schema = pa.schema(
        [("slice", pa.int32()), *scalar_fields, ("closings", pa.binary())]
    )
    yield pa.RecordBatch.from_pylist([row], schema)
