"""Tests for each model's quality on holdout data and for data leakage into training."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from ledgerloom.audit.anomalies import find_anomalous_changes
from ledgerloom.exams.queries import graded
from ledgerloom.models import queries, recommendations
from ledgerloom.models.customer_clusters import FEATURES, assign_clusters, fit_clusters
from ledgerloom.models.demand_forecast import forecast_demand
from ledgerloom.models.fail_risk import fail_risk
from ledgerloom.models.logistic import LogisticModel
from ledgerloom.models.repeat_purchase import predict_repeat_purchases
from ledgerloom.sales.queries import stage_feed
from ledgerloom.sales.staging import TRANSACTIONS
from tests.support import NOW, column, make_df, rows

QUARTER = date(2023, 12, 1)


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


def roc_auc(scores: pd.DataFrame, label: str) -> float:
    positives, negatives = (
        scores.probability[scores[label] == outcome].to_numpy()
        for outcome in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_clusters_are_compact_and_reproducible_from_saved_model(
    spark, folder, warehouse
):
    clustered_df = queries.customer_clusters(spark, folder, warehouse=warehouse)
    customers = clustered_df.toPandas()
    points = np.log1p(customers[list(FEATURES)].astype(float).clip(lower=0))
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(customers.cluster_no).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == customers.cluster_no).mean() >= 0.97
    assert distances[customers.index, customers.cluster_no].sum() <= 0.45 * points.size
    model_df = warehouse.read("models.customer_clusters.model")
    assert rows(assign_clusters(clustered_df.drop("cluster_no"), model_df)) == rows(
        clustered_df
    )


def test_identical_customers_share_one_cluster(spark):
    schema = "customer_id int, recency_days int, transaction_count int, total_value int"
    profiles_df = make_df(schema, (1, -3, 0, -5), (2, -3, 0, -5))
    assert column(
        assign_clusters(profiles_df, fit_clusters(profiles_df)), "cluster_no"
    ) == [0, 0]


def test_repeat_purchase_model_is_accurate_without_leakage(spark, folder, warehouse):
    scored_df = queries.repeat_purchase_model(spark, folder, warehouse=warehouse)
    scores = scored_df.toPandas()
    assert roc_auc(scores, "bought_again") >= 0.75
    assert abs(scores.probability.mean() - scores.bought_again.mean()) <= 0.1
    metrics = warehouse.read("models.repeat_purchase.quality").first()
    assert metrics.roc_auc == pytest.approx(roc_auc(scores, "bought_again"))

    history_df = stage_feed(spark, folder, TRANSACTIONS).where(
        col("transaction_date") < QUARTER
    )
    model, history_scored_df = predict_repeat_purchases(history_df, QUARTER)
    assert rows(history_scored_df, "customer_id", "probability") == rows(
        scored_df, "customer_id", "probability"
    )
    saved_model = LogisticModel.from_table(
        warehouse.read("models.repeat_purchase.model")
    )
    assert saved_model.weights == pytest.approx(model.weights)


def test_fail_risk_model_is_accurate_without_leakage(spark, folder):
    scored_df = queries.exam_fail_risk(spark, folder)
    scores = scored_df.toPandas()
    assert roc_auc(scores, "failed") >= 0.78
    assert abs(scores.probability.mean() - scores.failed.mean()) <= 0.05
    assert scores.probability.between(0, 1).all()

    masked_marks = expr("IF(ts < '2023-10-01', marks, 0)")
    _, masked_scored_df = fail_risk(
        graded(spark, folder).withColumn("marks", masked_marks), datetime(2023, 10, 1)
    )
    assert rows(masked_scored_df, "seq", "probability") == rows(
        scored_df, "seq", "probability"
    )


def test_single_class_training_data_gives_valid_probabilities(spark):
    train_df = make_df("x double, y boolean", (1.0, False), (2.0, False))
    model = LogisticModel.fit(train_df, ["x"], "y")
    assert all(0 <= p < 0.5 for (p,) in train_df.select(model.probability()).collect())


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.1), ("sf0.1", 0.9)])
def test_forecast_rmse_is_within_allowed_ratio_of_baseline(
    spark, data_dir, warehouse, scale, allowed
):
    queries.category_demand_forecast(spark, str(data_dir / scale), warehouse=warehouse)
    metrics = warehouse.read("models.demand.quality").first()
    assert metrics.forecast_rmse <= allowed * metrics.baseline_rmse


def test_forecast_follows_weekly_seasonality_and_ignores_holdout_data(spark):
    start = date(2024, 2, 2)
    history = [("Tools", start - timedelta(weeks=n), 70) for n in range(1, 9)]
    extra_rows = [
        ("Tools", start, 999),
        ("New", start, 5),
        (None, start - timedelta(days=3), 5),
    ]
    fact_df = make_df(
        "category string, sales_date date, quantity_sold bigint", *history, *extra_rows
    )
    forecast_df = forecast_demand(fact_df, start, days=8)
    assert column(forecast_df, "forecast_units", "forecast_date") == [
        70,
        0,
        0,
        0,
        0,
        0,
        0,
        70,
    ]
    assert column(forecast_df, "actual_units", "forecast_date") == [999] + [0] * 7
    assert set(column(forecast_df, "baseline_units")) == {10}


def test_recommendations_beat_best_sellers_without_leakage(spark, folder, warehouse):
    offers_df = queries.product_recommendations(spark, folder, warehouse=warehouse)
    offers = offers_df.toPandas().groupby("customer_id").product_id.agg(set)
    transactions_df = stage_feed(spark, folder, TRANSACTIONS)
    purchases = recommendations.get_distinct_purchases(
        transactions_df, QUARTER
    ).toPandas()
    train = purchases[purchases.is_history]
    holdout = purchases[~purchases.is_history]
    train_items, holdout_items = (
        split.groupby("customer_id").product_id.agg(set) for split in (train, holdout)
    )
    popular = (
        train.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    best_sellers = train_items.map(
        lambda purchased: set([p for p in popular if p not in purchased][:10])
    )

    def count_hits(recommended):
        return sum(
            bool(items & holdout_items.get(c, set()))
            for c, items in recommended.items()
        )

    assert offers.map(len).equals(best_sellers.map(len))
    assert not any(
        offers[customer] & purchased for customer, purchased in train_items.items()
    )
    assert (
        warehouse.read("models.offers.quality").first().hits
        == count_hits(offers)
        > count_hits(best_sellers)
    )

    train_df = make_df(
        "customer_id bigint, product_id bigint", *train.itertuples(index=False)
    )
    assert rows(recommendations.cluster_products(train_df)) == rows(
        warehouse.read("models.offers.model")
    )


def test_recommendations_match_brute_force_ranking(spark):
    rng = np.random.default_rng(0)
    interactions = (
        rng.random((30, 40)) < rng.random(40) * np.linspace(0.1, 1, 30)[:, None]
    )
    interactions[0], interactions[1], interactions[:, 0] = True, np.arange(40) > 3, True
    clusters = np.arange(40) % 5
    buyer_counts = interactions.sum(axis=0)
    expected = []
    for customer, purchased in enumerate(interactions):
        affinity = (
            np.bincount(clusters, purchased) / np.bincount(clusters, buyer_counts)
            + 3 / buyer_counts.sum()
        )
        ranking = np.argsort(-affinity[clusters] * buyer_counts, kind="stable")
        expected += [
            (customer, n, p) for n, p in enumerate(ranking[~purchased[ranking]][:10], 1)
        ]

    purchases_df = make_df(
        "customer_id int, product_id int", *np.argwhere(interactions).tolist()
    )
    products_df = make_df(
        "product_id int, buyers int, taste int", *zip(range(40), buyer_counts, clusters)
    )
    assert (
        rows(recommendations.recommend_products(purchases_df, products_df)) == expected
    )


def test_injected_anomalies_and_their_author_rank_highest(spark):
    # Synthetic audit trails: small changes during office hours, plus four anomalies.
    rng = np.random.default_rng(0)
    noon = NOW + timedelta(hours=12)
    night = NOW + timedelta(hours=3)
    normal_changes = []
    for i in range(3000):
        clerk = f"clerk{i % 5}"
        step = int(rng.integers(1, 9))
        normal_changes += [
            ("salary", i, 50_000, 50_000 + 500 * step, noon, clerk),
            ("marks", i, 50, 50 + step, noon, clerk),
            (
                "stock",
                i % 2,
                9000,
                9000 - (10 + step) * (1 + 99 * (i % 2)),
                noon,
                clerk,
            ),
        ]
    injected_anomalies = {
        ("salary", 1, 50_000, 500_000, noon, "intruder"): "SIZE",
        ("stock", 0, 9000, 7500, noon, "intruder"): "SIZE",
        ("marks", 2, 50, 54, night, "intruder"): "HOUR",
        ("marks", 3, 50, None, noon, "clerk1"): "ERASED",
    }
    changes_df = make_df(
        """audit_id bigint, trail string, record_id bigint, old_value decimal(21,2),
           new_value decimal(21,2), change_date timestamp_ntz, changed_by string""",
        *(
            (i, *change)
            for i, change in enumerate([*injected_anomalies, *normal_changes])
        ),
    )
    anomalies_df = find_anomalous_changes(changes_df)
    assert rows(anomalies_df, "audit_id", "reason") == list(
        enumerate(injected_anomalies.values())
    )
    assert column(anomalies_df, "anomaly_rank") == [1, 2, 3, 4]
    assert column(anomalies_df, "changed_by", "author_rank") == ["intruder"] * 3 + [
        "clerk1"
    ]
