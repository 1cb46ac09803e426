"""Entry points for training and running models on a folder of input tables.

Each writes its model, predictions and holdout metrics under `models.*`, in the given warehouse or
in a temporary one if none is provided.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.exams.queries import graded
from ledgerloom.functions.dates import REPORTING_TIME
from ledgerloom.models import recommendations
from ledgerloom.models.customer_clusters import (
    assign_clusters,
    build_customer_profiles,
    fit_clusters,
)
from ledgerloom.models.demand_forecast import forecast_demand, evaluate_forecast
from ledgerloom.models.fail_risk import fail_risk
from ledgerloom.models.logistic import LogisticModel, quality
from ledgerloom.models.repeat_purchase import predict_repeat_purchases
from ledgerloom.sales.queries import build_sales_fact, stage_feed
from ledgerloom.sales.staging import TRANSACTIONS
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def customer_clusters(
    spark: SparkSession,
    folder: str,
    as_of_date: date = REPORTING_TIME.date(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each customer's recency, frequency, monetary value (RFM) and assigned segment."""
    warehouse = warehouse or Warehouse.temporary(spark)
    profiles = materialize(
        build_customer_profiles(stage_feed(spark, folder, TRANSACTIONS), as_of_date)
    )
    model = fit_clusters(profiles)
    with warehouse.run() as run:
        run.replace("models.customer_clusters.model", model)
        run.replace("models.customer_clusters", assign_clusters(profiles, model))
    return warehouse.read("models.customer_clusters")


def repeat_purchase_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2023, 12, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict each customer's purchase probability for the quarter starting at `cutoff`."""
    model, scores = predict_repeat_purchases(
        stage_feed(spark, folder, TRANSACTIONS), cutoff
    )
    return _publish_scores(
        warehouse, "models.repeat_purchase", model, scores, "bought_again"
    )


def exam_fail_risk(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = datetime(2023, 10, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict the failure probability of each exam attempt on or after `cutoff`."""
    model, scores = fail_risk(graded(spark, folder), cutoff)
    return _publish_scores(warehouse, "models.fail_risk", model, scores, "failed")


def category_demand_forecast(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2024, 2, 2),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return forecast and actual daily units per category for the four weeks from `start_date`."""
    warehouse = warehouse or Warehouse.temporary(spark)
    with warehouse.run() as run:
        run.replace(
            "models.demand",
            forecast_demand(build_sales_fact(spark, folder), start_date),
        )
        run.replace(
            "models.demand.quality", evaluate_forecast(run.read("models.demand"))
        )
    return _log_metrics_and_read_output(warehouse, "models.demand").drop(
        "baseline_units"
    )


def product_recommendations(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2023, 12, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Recommend ten new products to each customer with a purchase before `cutoff`."""
    warehouse = warehouse or Warehouse.temporary(spark)
    purchases = materialize(
        recommendations.get_distinct_purchases(
            stage_feed(spark, folder, TRANSACTIONS), cutoff
        )
    )
    history = purchases.filter("is_history").drop("is_history")
    holdout = purchases.filter("NOT is_history")
    with warehouse.run() as run:
        run.replace("models.offers.model", recommendations.cluster_products(history))
        clusters = run.read("models.offers.model")
        run.replace(
            "models.offers", recommendations.recommend_products(history, clusters)
        )
        hits = recommendations.count_recommendation_hits(
            run.read("models.offers"), holdout
        )
        run.replace("models.offers.quality", hits)
    return _log_metrics_and_read_output(warehouse, "models.offers")


def _publish_scores(
    warehouse: Warehouse | None,
    name: str,
    model: LogisticModel,
    scores: DataFrame,
    label_col: str,
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(scores.sparkSession)
    with warehouse.run() as run:
        run.replace(f"{name}.model", model.to_table(run.spark))
        run.replace(name, scores)
        run.replace(f"{name}.quality", quality(run.read(name), label_col))
    return _log_metrics_and_read_output(warehouse, name)


def _log_metrics_and_read_output(warehouse: Warehouse, name: str) -> DataFrame:
    """Log the holdout metrics of the published model `name` and return its output."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s on held-out data: %s", name, warehouse.read(f"{name}.quality").first()
        )
    return warehouse.read(name)
