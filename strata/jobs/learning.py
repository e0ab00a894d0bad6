"""Train models on Silver data and store their outputs and evaluation metrics."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.models.churn import churn_scores
from strata.models.failure_risk import failure_risk
from strata.models.forecast import forecast_errors, forecast_orders
from strata.models.probability import evaluate_scores
from strata.models.segments import segment_customers
from strata.session import create_small_df
from strata.sources.warehouse import Warehouse


def _publish(warehouse: Warehouse, table_name: str, df: DataFrame) -> DataFrame:
    table = warehouse.table(table_name)
    table.replace(df)
    return table.read()


def _log_model_metrics(
    warehouse: Warehouse, model_name: str, metrics_df: DataFrame, run_time: datetime
) -> None:
    unpivoted_df = metrics_df.unpivot([], metrics_df.columns, "metric", "value")
    metadata_columns = {"model": F.lit(model_name), "measured_at": F.lit(run_time)}
    warehouse.table("model_quality").append(unpivoted_df.withColumns(metadata_columns))


def train_customer_segments(warehouse: Warehouse, today: date) -> DataFrame:
    """Publish and return `customer_segments`; write centroids and scaling to `segment_centres`."""
    segmentation = segment_customers(warehouse.read("silver_orders"), today)
    centres_table = warehouse.table("segment_centres")
    centres_table.replace(
        create_small_df(warehouse.spark, segmentation.centres, centres_table.schema())
    )
    return _publish(warehouse, "customer_segments", segmentation.customers)


def score_churn(
    warehouse: Warehouse, cutoff: date, horizon: timedelta, run_time: datetime
) -> DataFrame:
    """Publish and return `churn_scores`; log holdout metrics to `model_quality`."""
    scores_df = churn_scores(warehouse.read("silver_orders"), cutoff, horizon)
    scores_df = _publish(warehouse, "churn_scores", scores_df)
    _log_model_metrics(
        warehouse,
        "churn",
        evaluate_scores(scores_df, "churn_score", "churned"),
        run_time,
    )
    return scores_df


def score_failure_risk(
    warehouse: Warehouse, cutoff: date, run_time: datetime
) -> DataFrame:
    """Publish and return `failure_risks`; log holdout metrics to `model_quality`."""
    scores_df = failure_risk(warehouse.read("silver_orders"), cutoff)
    scores_df = _publish(warehouse, "failure_risks", scores_df)
    _log_model_metrics(
        warehouse,
        "failure_risk",
        evaluate_scores(scores_df, "risk_score", "failed"),
        run_time,
    )
    return scores_df


def forecast_volume(
    warehouse: Warehouse, train_start: date, forecast_start: date, run_time: datetime
) -> DataFrame:
    """Publish and return `order_forecast`; log model and baseline errors to `model_quality`."""
    forecast_df = forecast_orders(
        warehouse.read("silver_orders"), train_start, forecast_start
    )
    forecast_df = _publish(warehouse, "order_forecast", forecast_df)
    _log_model_metrics(
        warehouse, "order_forecast", forecast_errors(forecast_df), run_time
    )
    return forecast_df
