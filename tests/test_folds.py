import random
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.operators import folds

AMOUNTS = st.integers(-30, 20) | st.sampled_from([-(10**6), 20_000, -(2**62)])


def compute_reference_balances(run):
    return list(
        accumulate(run, lambda acc, change: acc if acc + change < 0 else acc + change)
    )


def compute_folded_balances(runs):
    start_offsets = np.cumsum([0, *map(len, runs[:-1])])
    return folds.compute_running_balances(np.concatenate(runs), start_offsets).tolist()


@settings(deadline=None)
@given(
    st.lists(st.lists(AMOUNTS, min_size=1, max_size=12), min_size=1),
    st.sampled_from([1, 40]),
)
def test_running_balances_match_reference_for_arbitrary_runs(runs, copies):
    assert (
        compute_folded_balances(runs * copies)
        == [balance for run in runs for balance in compute_reference_balances(run)]
        * copies
    )


def test_running_balances_match_reference_for_skewed_run_lengths():
    rng = random.Random(0)
    lengths = [3000, *(rng.randint(1, 60) for _ in range(200)), 1000]
    runs = [[rng.randint(-10, 11) for _ in range(length)] for length in lengths]
    assert compute_folded_balances(runs) == [
        balance for run in runs for balance in compute_reference_balances(run)
    ]


def test_runs_without_overdrafts_use_vectorized_fast_path(monkeypatch):
    monkeypatch.delattr(folds, "_clear_overdrafts")
    monkeypatch.delattr(folds, "closing_table")
    assert compute_folded_balances([[5, -5, 3], [0, 1]]) == [5, 0, 3, 0, 1]
    assert folds.simulate_fold(5, np.array([-5, 3]), 10).closing == 3


@settings(deadline=None)
@given(st.lists(AMOUNTS, max_size=25))
def test_closing_table_matches_reference_across_opening_balances(changes):
    closing_by_opening = folds.closing_table(np.array(changes, np.int64))
    openings = range(len(closing_by_opening))
    for opening in [*openings[:60], *openings[-60:]]:
        assert (
            closing_by_opening[opening]
            == compute_reference_balances([opening, *changes])[-1]
        )


@settings(deadline=None)
@given(st.integers(-5, 40), st.lists(AMOUNTS, max_size=25), st.integers(-40, 40))
def test_simulated_fold_is_valid_for_opening_balances_within_bounds(
    opening, changes, offset
):
    result = folds.simulate_fold(opening, np.array(changes, np.int64), 0)
    assert result.closing == compute_reference_balances([opening, *changes])[-1]
    meets_lower_bound = result.slack is None or offset >= -result.slack
    if meets_lower_bound and (result.shortfall is None or offset < result.shortfall):
        assert (
            compute_reference_balances([opening + offset, *changes])[-1]
            == result.closing + offset
        )
