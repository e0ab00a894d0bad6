"""Tests for model quality against simple baselines on held-out data, and for target leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.jobs import learning
from strata.models.churn import churn_scores
from strata.models.failure_risk import failure_risk
from strata.models.forecast import forecast_orders
from strata.queries import estimates, estimates_sql
from strata.queries.snapshot import RUN_TIME, Snapshot
from tests.compare import assert_matches_sql, collect_sorted_tuples

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
MONTH = timedelta(31)
NEW_YEAR = date(2024, 1, 1)
FORECAST_START = date(2024, 12, 4)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def stocked(request, spark, data_root):
    return Snapshot(spark, data_root / request.param).warehouse("silver_orders")


@pytest.fixture
def history(spark, snapshots):
    return Snapshot(spark, snapshots["sample"]).history()


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_model_metrics(warehouse) -> dict:
    return dict(
        collect_sorted_tuples(warehouse.read("model_quality"), "metric", "value")
    )


def assert_same_scores(left_df, right_df, score_col: str) -> None:
    assert sorted(left_df.toPandas()[score_col]) == pytest.approx(
        sorted(right_df.toPandas()[score_col])
    )


def compute_squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_kmeans_cost(points: np.ndarray, seed: int) -> float:
    initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
    while not np.array_equal(
        labels, new_labels := compute_squared_distances(points, labels).argmin(axis=1)
    ):
        labels = new_labels
    return compute_squared_distances(points, labels).min(axis=1).sum()


def test_segmentation_cost_is_close_to_best_kmeans_restart(stocked):
    customers_pdf = learning.train_customer_segments(
        stocked, date(2024, 12, 31)
    ).toPandas()
    log_features = np.log1p(
        customers_pdf[["recency_days", "total_orders", "total_spent"]]
        .clip(0)
        .to_numpy()
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = customers_pdf.segment.to_numpy() - 1
    distances = compute_squared_distances(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    best_cost = min(compute_kmeans_cost(points, seed) for seed in range(20))
    assert distances[np.arange(len(points)), labels].sum() <= 1.1 * best_cost
    assert stocked.read("segment_centres").count() == 12


def test_churn_scores_meet_recency_baseline_auc_and_are_calibrated(stocked):
    scored_pdf = learning.score_churn(stocked, DECEMBER, MONTH, RUN_TIME).toPandas()
    auc = roc_area(scored_pdf.churn_score, scored_pdf.churned)
    assert auc >= roc_area(scored_pdf.recency_days, scored_pdf.churned)
    assert abs(scored_pdf.churn_score.mean() - scored_pdf.churned.mean()) <= 0.07
    assert read_model_metrics(stocked)["roc_area"] == pytest.approx(auc, abs=0.001)


def test_failure_risk_meets_amount_baseline_auc_and_is_calibrated(stocked):
    scored_pdf = learning.score_failure_risk(stocked, NOVEMBER, RUN_TIME).toPandas()
    auc = roc_area(scored_pdf.risk_score, scored_pdf.failed)
    assert auc >= roc_area(scored_pdf.amount, scored_pdf.failed) - 0.01
    assert abs(scored_pdf.risk_score.mean() - scored_pdf.failed.mean()) <= 0.03
    assert read_model_metrics(stocked)["roc_area"] == pytest.approx(auc, abs=0.001)


def test_forecast_outperforms_previous_week_baseline(stocked):
    forecast_pdf = learning.forecast_volume(
        stocked, NEW_YEAR, FORECAST_START, RUN_TIME
    ).toPandas()
    errors = {
        f"{name}_error": (forecast_pdf[f"{name}_orders"] - forecast_pdf.actual_orders)
        .abs()
        .mean()
        for name in ("forecast", "baseline")
    }
    assert errors["forecast_error"] < errors["baseline_error"]
    assert read_model_metrics(stocked) == pytest.approx(errors)


def test_future_orders_do_not_leak_into_churn_scores(history):
    before_cutoff_df = history.where(F.col("order_date") < DECEMBER)
    scores = [churn_scores(df, DECEMBER, MONTH) for df in (history, before_cutoff_df)]
    assert_same_scores(*scores, "churn_score")


def test_scored_order_status_does_not_leak_into_failure_risk(history):
    is_scored = (F.col("order_date") >= NOVEMBER) & (F.col("status") == "completed")
    relabelled_df = history.withColumn(
        "status", F.when(is_scored, "failed").otherwise(F.col("status"))
    )
    scores = (failure_risk(df, NOVEMBER) for df in (history, relabelled_df))
    assert_same_scores(*scores, "risk_score")


def test_forecast_ignores_orders_outside_training_window(history):
    training_df = history.where(
        F.col("order_date").between(NEW_YEAR, FORECAST_START - timedelta(1))
    )
    forecasts = [
        forecast_orders(df, NEW_YEAR, FORECAST_START) for df in (history, training_df)
    ]
    assert_same_scores(*forecasts, "forecast_orders")


@pytest.mark.parametrize("snapshot", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    ("query", "facts", "learned"),
    [
        (
            estimates.customer_segments,
            estimates_sql.SEGMENT_FEATURES,
            "segment BETWEEN 1 AND 4",
        ),
        (
            estimates.customer_churn_scores,
            estimates_sql.CHURN_FEATURES,
            "churn_score BETWEEN 0 AND 1",
        ),
        (
            estimates.order_failure_risk,
            estimates_sql.SCORED_ORDERS,
            "risk_score BETWEEN 0 AND 1",
        ),
        (
            estimates.daily_orders_forecast,
            estimates_sql.DAILY_ACTUALS,
            "forecast_orders >= 0",
        ),
    ],
    ids=["segments", "churn", "failure risk", "forecast"],
)
def test_observed_columns_match_sql_and_predictions_are_in_range(
    spark, snapshots, snapshot, query, facts, learned
):
    result_df = query(spark, snapshots[snapshot])
    assert_matches_sql(result_df, snapshots[snapshot], facts)
    assert result_df.where(learned).count() == result_df.count()
