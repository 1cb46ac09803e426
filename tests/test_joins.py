from ledgerloom.operators.joins import (
    many_to_many_join,
    null_safe_semi_join,
    filter_by_key_range,
    null_safe_anti_join,
)
from tests.support import column, make_df, rows


def test_many_to_many_join_matches_inner_join(spark):
    users = make_df(
        "role string, user int", *zip(["all"] * 30 + ["few", "none", None], range(33))
    )
    rights = make_df(
        "role string, right int", *zip(["all"] * 20 + ["few", None], range(22))
    )
    assert rows(many_to_many_join(users, rights, "role", block_rows=3)) == rows(
        users.join(rights, "role")
    )


def test_null_safe_joins_match_null_keys(spark):
    df = make_df("id int", (1,), (2,), (None,))
    keys = make_df("id int", (2,), (None,))
    assert column(null_safe_semi_join(df, keys), "id") == [None, 2]
    assert column(null_safe_anti_join(df, keys), "id") == [1]


def test_key_range_filter_returns_no_rows_for_empty_keys(spark):
    df = make_df("id int", (1,), (2,), (3,), (None,))
    assert column(filter_by_key_range(df, make_df("id int")), "id") == []
    assert column(filter_by_key_range(df, make_df("id int", (2,), (9,))), "id") == [
        2,
        3,
    ]
