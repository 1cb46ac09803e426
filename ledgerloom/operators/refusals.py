"""Error handling for requests that fail validation.

Validation adds an `error_code` column that is null for accepted rows. With `on_error="raise"`, the
first rejection fails the whole batch before anything is written. With `"quarantine"`, rejected
rows are kept alongside the accepted ones, with their error code and without a generated id.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

OnError = Literal["raise", "quarantine"]

NOT_FOUND = "NOT_FOUND"
MISSING_PARENT = "FK"
LATE = "LATE"


class Refused(Exception):
    """Raised when a request is rejected. `position` is its log position or the requested id."""

    def __init__(self, error_code: str, position: object) -> None:
        super().__init__(f"Request {position} was refused: {error_code}")
        self.error_code = error_code
        self.position = position


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without `error_code`."""
    return validated_df.filter("error_code IS NULL").drop("error_code")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their `error_code`."""
    return validated_df.filter("error_code IS NOT NULL")


def enforce_error_policy(
    validated_df: DataFrame, on_error: OnError, order_col: str = "seq"
) -> DataFrame:
    """Apply the `on_error` policy and return `validated_df` unchanged.

    In "raise" mode, raise `Refused` for the first rejected row, if any.
    """
    if on_error not in ("raise", "quarantine"):
        raise ValueError(f"on_error must be 'raise' or 'quarantine', not {on_error!r}.")
    if on_error == "raise":
        first_rejected = (
            get_rejected_rows(validated_df)
            .select(order_col, "error_code")
            .orderBy(order_col)
            .first()
        )
        if first_rejected is not None:
            raise Refused(first_rejected["error_code"], first_rejected[order_col])
    return validated_df


def select_parents(parents: DataFrame, key: str, parent_id: int | None) -> DataFrame:
    """Filter `parents` to `parent_id`, if given. An unknown id is rejected with `NOT_FOUND`."""
    if parent_id is None:
        return parents
    matched_df = parents.filter(col(key) == parent_id)
    if matched_df.isEmpty():
        raise Refused(NOT_FOUND, parent_id)
    return matched_df
