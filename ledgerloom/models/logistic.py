"""Logistic regression trained with MLlib and scored with a native column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, exp, expr, isnull, lit

_INTERCEPT = "(intercept)"
# Round off floating-point noise, which varies with the order in which tasks sum their gradients.
_DECIMALS = 6


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit a model that predicts the boolean `label_col` from non-null double `feature_cols`."""
        observed = examples.select(
            col(label_col).cast("double"), array(*feature_cols), lit(1.0)
        )
        # A weak prior for each class keeps the fit finite when the data has one class or is empty.
        prior = examples.sparkSession.range(0, 2, 1, 1).select(
            col("id").cast("double"),
            array_repeat(lit(0.0), len(feature_cols)),
            lit(0.5),
        )
        training_data = observed.union(prior).toDF("label", "features", "weight")
        estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
        model = estimator.fit(
            training_data.withColumn("features", array_to_vector("features"))
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticModel:
        weights = dict(table.select("feature", "weight").collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one `feature, weight` row per term, to store alongside the scores."""
        terms = {_INTERCEPT: self.intercept, **self.weights}
        table = pa.table({"feature": list(terms), "weight": list(terms.values())})
        return spark.createDataFrame(table)

    def probability(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return F.round(1 / (1 + exp(-sum(terms, lit(self.intercept)))), _DECIMALS)


def quality(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row of ROC AUC, calibration and Brier score for `probability` against `label_col`."""
    # Probabilities are rounded, so this histogram has at most about a million rows.
    histogram = predictions.groupBy("probability").agg(
        expr(f"double(count_if({label_col})) AS hits"),
        expr(f"double(count_if(NOT {label_col})) AS misses"),
    )
    cumulative_window = Window.partitionBy(isnull("probability")).orderBy("probability")
    cumulative_counts = histogram.withColumn(
        "misses_so_far", F.sum("misses").over(cumulative_window)
    )
    return cumulative_counts.selectExpr(
        "bigint(nvl(sum(hits + misses), 0)) AS row_count",
        "try_divide(sum(hits * (misses_so_far - misses / 2)), sum(hits) * sum(misses)) AS roc_auc",
        "sum(probability * (hits + misses)) / sum(hits + misses) AS mean_probability",
        "sum(hits) / sum(hits + misses) AS observed_share",
        """sum(hits * pow(1 - probability, 2) + misses * pow(probability, 2))
           / sum(hits + misses) AS brier_score""",
    )
