"""NumPy routines for computing guarded balances within a single task.

A *segment* is an opening balance followed by its changes, in order. Segments are concatenated into
one array, and `starts` holds the index of each opening balance.
"""

from __future__ import annotations

import sys
from array import array
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_VECTORISED_RUNS = 32
_BLOCK_SIZE = 128
_BALANCE_TABLE_SIZE = 2**14


class FoldSummary(NamedTuple):
    """Statistics from one fold, used to infer the results for other opening balances.

    `slack` is the minimum balance after an applied change, and `shortfall` is the smallest
    overdraft a skipped change would have caused. `step` is the GCD of the skipped changes. `net`
    and `dip` are the final and minimum running sums with nothing skipped. `closings` is a prefix of
    the `closing_table` for the changes.
    """

    closing: int
    slack: int | None
    shortfall: int | None
    step: int
    net: int
    dip: int
    closings: bytes


def running_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the inclusive cumulative sum within each segment."""
    sums = np.cumsum(values)
    return sums - np.repeat(
        (sums - values)[starts], np.diff(starts, append=len(values))
    )


def compute_running_balances(amounts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the balance after each entry, skipping changes that would leave it negative.

    Each segment is a cumulative sum up to its first overdraft. From there, processing is vectorised
    across segments, one change per step, and the few longest segments are finished individually.
    """
    amounts = _copy_overflow_safe(amounts)
    sums = running_sums(amounts, starts)
    overdrawn = np.flatnonzero(sums < 0)
    segment_ids, first_indices = np.unique(
        np.searchsorted(starts, overdrawn, "right") - 1, return_index=True
    )
    offsets = np.maximum(overdrawn[first_indices], starts[segment_ids] + 1)
    ends = np.append(starts, len(sums))[segment_ids + 1]

    longest_first = np.argsort(offsets - ends)
    offsets = offsets[longest_first]
    ends = ends[longest_first]
    balances = sums[offsets - 1]
    lengths = (ends - offsets).tolist()
    step = 0
    while len(lengths) >= _MIN_VECTORISED_RUNS:
        if lengths[-1] == step:
            lengths.pop()
            continue
        indices = offsets[: len(lengths)] + step
        active_balances = balances[: len(lengths)]
        amounts[indices] = applied = np.where(
            active_balances + amounts[indices] < 0, 0, amounts[indices]
        )
        active_balances += applied
        step += 1
    for offset, end, balance, _ in zip(
        offsets + step, ends, balances.tolist(), lengths
    ):
        _clear_overdrafts(amounts[offset:end], balance)
    return running_sums(amounts, starts)


def simulate_fold(opening: int, changes: np.ndarray, table_size: int) -> FoldSummary:
    """Fold `changes` from `opening` and report the margins for applied and skipped changes."""
    entries = _copy_overflow_safe(np.append(np.int64(opening), changes))
    balances = compute_running_balances(entries, np.zeros(1, int))
    changes = entries[1:]
    tentative_balances = balances[:-1] + changes
    sums = np.append(0, np.cumsum(changes))
    skipped = tentative_balances < 0
    is_depleted = skipped.any() and balances[-1] < _BALANCE_TABLE_SIZE
    return FoldSummary(
        closing=int(balances[-1]),
        slack=None if skipped.all() else int(tentative_balances[~skipped].min()),
        shortfall=-int(tentative_balances[skipped].max()) if skipped.any() else None,
        step=abs(int(np.gcd.reduce(changes[skipped], initial=0))),
        net=int(sums[-1]),
        dip=int(sums.min()),
        closings=closing_table(changes)[:table_size].tobytes() if is_depleted else b"",
    )


def closing_table(changes: np.ndarray) -> array:
    """Build a lookup table of exact closing balances, indexed by opening balance.

    Only openings whose balances stay low are covered. The changes are processed in reverse, with
    opening balance 0 at the end of the table. A deposit of n removes the last n entries. A
    withdrawal of n repeats them, since openings below n skip it and keep the same closing balance.
    Computing all openings therefore costs about as much as computing one.
    """
    withdrawal_indices = np.flatnonzero(changes < 0)
    cumulative_deposits = np.append(0, np.cumsum(np.maximum(changes, 0)))
    deposits = np.diff(
        cumulative_deposits[np.append(withdrawal_indices, len(changes))], prepend=0
    )
    table = array("H", reversed(range(_BALANCE_TABLE_SIZE)))
    withdrawals = [0, *changes[withdrawal_indices].tolist()]
    for deposit, withdrawal in zip(reversed(deposits.tolist()), reversed(withdrawals)):
        del table[max(len(table) - deposit, 0) :]
        if not table:
            break
        if 0 < -withdrawal <= len(table):
            table += table[withdrawal:]
        if len(table) > 2 * _BALANCE_TABLE_SIZE:
            del table[:-_BALANCE_TABLE_SIZE]
    return table[::-1]


def _clear_overdrafts(changes: np.ndarray, balance: int) -> None:
    """Zero a segment's skipped changes in place, applying overdraft-free blocks in one step."""
    blocks = np.append(
        changes, np.zeros(-len(changes) % _BLOCK_SIZE, changes.dtype)
    ).reshape(-1, _BLOCK_SIZE)
    sums, skipped = np.cumsum(blocks, axis=1), []
    for block_index, (net, min_sum) in enumerate(
        zip(sums[:, -1].tolist(), sums.min(axis=1).tolist())
    ):
        if balance + min_sum >= 0:
            balance += net
            continue
        start = block_index * _BLOCK_SIZE
        for index, change in enumerate(
            changes[start : start + _BLOCK_SIZE].tolist(), start
        ):
            if balance + change < 0:
                skipped.append(index)
            else:
                balance += change
    changes[skipped] = 0


def _copy_overflow_safe(amounts: np.ndarray) -> np.ndarray:
    """Copy `amounts` as int64, or as Python integers if a sum could overflow."""
    is_safe = np.abs(amounts.astype(np.float64)).sum() < 2**62
    return amounts.astype(np.int64 if is_safe else object)
