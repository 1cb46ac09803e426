import random
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.operators import balances
from ledgerloom.operators.balances import compute_guarded_balances
from tests.support import make_df, rows, setting

pytestmark = pytest.mark.usefixtures("small_slices")


def compute_reference_balances(openings, changes):
    current_balances, expected = dict(openings), []
    for seq, (account, amount) in enumerate(changes):
        balance = current_balances.get(account)
        expected.append((seq, account in current_balances, balance))
        if balance is not None and (amount is None or balance + amount >= 0):
            current_balances[account] = None if amount is None else balance + amount
    return expected


def compute_spark_balances(openings, changes, amount_type="bigint"):
    accounts_df = make_df(f"account bigint, amount {amount_type}", *openings.items())
    records = [(seq, *change) for seq, change in enumerate(changes)]
    changes_df = make_df(
        f"seq bigint, account bigint, amount {amount_type}", *reversed(records)
    )
    return rows(
        compute_guarded_balances(changes_df, accounts_df, "account"),
        "seq",
        "has_account",
        "balance",
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the number of slices simulated in each pass."""
    slice_counts = []
    original_run_trials = balances._run_trials

    def run_trials_spy(amounts, opening_estimates):
        slice_counts.append(len(opening_estimates))
        return original_run_trials(amounts, opening_estimates)

    monkeypatch.setattr(balances, "_run_trials", run_trials_spy)
    return slice_counts


@pytest.mark.parametrize(
    ("opening", "amounts", "most_passes"),
    [
        pytest.param(
            10, [-11, -7, -4, -3, -2, -1, 9], 3, id="runs dry again and again"
        ),
        pytest.param(10**7, [-11, -7, -4, 9], 1, id="never runs dry"),
        pytest.param(
            500, [-(10**9), -4, -1, 9, 30], 2, id="grows, with absurd withdrawals"
        ),
        pytest.param(3, [-20, -10, -10, 10], 2, id="keeps a remainder for ever"),
    ],
)
def test_skewed_account_converges_in_few_parallel_passes(
    passes, opening, amounts, most_passes
):
    rng = random.Random(1)
    changes = [(1, rng.choice(amounts)) for _ in range(20_000)]
    assert compute_spark_balances({1: opening}, changes) == compute_reference_balances(
        {1: opening}, changes
    )
    assert passes[0] > 20
    assert len(passes) <= most_passes


@pytest.mark.parametrize("partitions", ["8", "75"])
@pytest.mark.parametrize(("unit", "most_passes"), [(1, 1), (1000, 3)])
def test_small_deposits_and_large_withdrawals_converge_regardless_of_slice_count(
    spark, passes, partitions, unit, most_passes
):
    rng = random.Random(4)
    changes = [
        (1, rng.choice([rng.randint(unit, 5 * unit), -100 * unit]))
        for _ in range(60_000)
    ]
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        assert compute_spark_balances({1: 7}, changes) == compute_reference_balances(
            {1: 7}, changes
        )
    assert passes[0] > 3 * int(partitions)
    assert len(passes) <= most_passes


def test_balances_that_depend_on_full_history_are_exact(passes):
    rng = random.Random(2)
    changes = [
        (rng.choice([1, n, n]), rng.randrange(-(10**9), 10**8)) for n in range(9000)
    ]
    assert compute_spark_balances({1: 5}, changes) == compute_reference_balances(
        {1: 5}, changes
    )
    assert len(passes) <= passes[0]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    openings=st.dictionaries(st.integers(1, 3), st.none() | st.integers(-5, 20)),
    changes=st.lists(
        st.tuples(
            st.sampled_from([None, 1, 1, 2, 3]),
            st.sampled_from([None, *range(-20, 15)]),
        ),
        min_size=12,
        max_size=40,
    ),
)
def test_balances_match_reference_for_arbitrary_changes(openings, changes):
    assert compute_spark_balances(openings, changes) == compute_reference_balances(
        openings, changes
    )


def test_balance_is_carried_across_arrow_batches(spark):
    rng = random.Random(3)
    changes = [(rng.randrange(60), rng.randrange(-9, 9)) for _ in range(600)]
    openings = {account: account for account in range(0, 60, 2)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert compute_spark_balances(openings, changes) == compute_reference_balances(
            openings, changes
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_decimals_and_large_integers_keep_precision():
    openings = {1: Decimal("0.3")}
    changes = [(1, Decimal("-0.1"))] * 5
    assert compute_spark_balances(
        openings, changes, "decimal(10,3)"
    ) == compute_reference_balances(openings, changes)
    openings = {1: 2**62 + 1}
    changes = [(1, -1), (1, None), (1, 1)]
    assert compute_spark_balances(openings, changes) == compute_reference_balances(
        openings, changes
    )


def test_balance_overflow_raises():
    with pytest.raises(Exception, match="too large"):
        compute_spark_balances({1: 2**63 - 1}, [(1, 1), (1, 0)])
