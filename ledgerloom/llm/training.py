"""Shared training utilities for text models: holdout split, sampling, optimisers and persistence."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from ledgerloom.llm.corpus import sanitized_text

# Each label is sampled in this many independent hash buckets, so no single task ranks all its rows.
_MAX_TEXT_CHARS_DIVISOR = 16


def held_out() -> Column:
    """Return whether a row's id is in the 20% evaluation holdout. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


@dataclass(frozen=True)
class SampleBound:
    """Per-label limits on the rows and total characters in a training sample.

    Texts longer than 1/16 of the character limit are excluded from training.
    """

    rows: int = 2_000
    characters: int = 6_000_000

    def __post_init__(self) -> None:
        if min(self.rows, self.characters) < _MAX_TEXT_CHARS_DIVISOR:
            raise ValueError(
                f"A bound below {_MAX_TEXT_CHARS_DIVISOR} rows or characters would draw nothing."
            )

    def draw(self, docs: DataFrame, labels: DataFrame, *extra_cols: str) -> pa.Table:
        """Collect `text, label` and the `extra_cols` of `docs` for a hash-based sample of ids.

        `labels` has `doc_id, label`. Null ids and labels are ignored. An id with multiple labels
        uses the highest, and an id with multiple texts uses the first in sort order.
        """
        id_hash = xxhash64("doc_id")
        bucket_window = Window.partitionBy(
            "label", pmod(id_hash, _MAX_TEXT_CHARS_DIVISOR)
        ).orderBy(id_hash, "doc_id")
        sampled_ids = (
            labels.filter("label IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
            .withColumn("place", row_number().over(bucket_window))
            .filter(col("place") <= self.rows // _MAX_TEXT_CHARS_DIVISOR)
        )
        chars_per_bucket = self.characters // _MAX_TEXT_CHARS_DIVISOR
        return (
            docs.select("doc_id", sanitized_text(), *extra_cols)
            .join(broadcast(sampled_ids), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min(struct("text", *extra_cols)).alias("row"))
            .filter(length("row.text") <= chars_per_bucket)
            .withColumn("so_far", F.sum(length("row.text")).over(bucket_window))
            .filter(col("so_far") <= chars_per_bucket)
            .select("row.*", "label", id_hash.alias("rank"))
            .toArrow()
            .sort_by("rank")
            .drop_columns("rank")
        )


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a model's arrays to a new Parquet directory at `path`, for scoring other corpora."""
    rows = [
        (name, str(array.dtype), list(array.shape), array.ravel().tolist())
        for name, array in vars(model).items()
    ]
    schema = "name string, dtype string, shape array<int>, numbers array<double>"
    spark.createDataFrame(rows, schema).repartition(1).write.parquet(path)


def load_model[Model](spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a model written by `save_model`. Raises ValueError if its fields don't match `model_cls`."""
    arrays = {
        row.name: np.array(row.numbers, row.dtype).reshape(row.shape)
        for row in spark.read.parquet(path).collect()
    }
    if arrays.keys() != {field.name for field in fields(model_cls)}:
        raise ValueError(f"{path} holds no {model_cls.__name__}.")
    return model_cls(**arrays)


class Adam:
    """Adam optimiser (Kingma and Ba, ICLR 2015) whose learning rate decays to 0 over `steps` steps."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rate: float,
        steps: int,
        damping: float = 1e-8,
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._damping = damping
        self._moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place."""
        learning_rate = self._rate * min(1.0, 2 * (1 - self._taken / self._steps))
        self._taken += 1
        learning_rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for parameter, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self._damping)
            )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS to minimise a smooth `objective` that returns its value and gradient."""
    value, gradient = objective(params)
    history: deque = deque(maxlen=8)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        slope, step_size = _dot(direction, gradient), 1.0
        if slope > -1e-9:
            break
        while (trial := objective(params + step_size * direction))[
            0
        ] > value + step_size * slope / 1e4:
            step_size /= 2
        param_delta = step_size * direction
        grad_delta = trial[1] - gradient
        if (curvature := _dot(param_delta, grad_delta)) > 1e-12:
            history.append((param_delta, grad_delta, curvature))
        params, (value, gradient) = params + param_delta, trial
    return params


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    result, alphas = gradient.copy(), []
    for param_delta, grad_delta, curvature in reversed(history):
        alphas.append(_dot(param_delta, result) / curvature)
        result -= alphas[-1] * grad_delta
    if history:
        _, grad_delta, curvature = history[-1]
        result *= curvature / _dot(grad_delta, grad_delta)
    for (param_delta, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
        result += (alpha - _dot(grad_delta, result) / curvature) * param_delta
    return result


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    # Avoid multithreaded BLAS, which would make the result depend on the number of cores.
    return float(np.einsum("i,i", a, b))
