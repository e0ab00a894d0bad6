"""Predict customer churn, defined as placing no orders in the upcoming period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.models.probability import fit_probability
from strata.plans.orders import dated_orders

_FEATURES = ("recency_days", "prior_orders", "tenure_days", "orders_30d", "orders_90d")


def build_churn_features(
    orders: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build customer features from before `cutoff` and a `churned` label for the next `horizon`."""
    days_ago = F.datediff(F.lit(cutoff), "order_date")
    prior_order_age = F.when(days_ago > 0, days_ago)
    return (
        orders.where(F.col("order_date") < cutoff + horizon)
        .groupBy("user_id")
        .agg(
            F.count(prior_order_age).alias("prior_orders"),
            F.min(prior_order_age).alias("recency_days"),
            F.max(prior_order_age).alias("tenure_days"),
            F.count_if(prior_order_age <= 30).alias("orders_30d"),
            F.count_if(prior_order_age <= 90).alias("orders_90d"),
            F.every(days_ago > 0).alias("churned"),
        )
        .where(F.col("prior_orders") > 0)
    )


def churn_scores(history: DataFrame, cutoff: date, horizon: timedelta) -> DataFrame:
    """Return each customer's probability of placing no order within `horizon` from `cutoff`.

    The model is trained with a cutoff one horizon earlier, so orders on or after `cutoff` cannot
    leak into the scores. `churned` is the observed outcome.
    """
    orders = dated_orders(history)
    training_df = build_churn_features(orders, cutoff - horizon, horizon)
    score = fit_probability(
        training_df, [F.log1p(name) for name in _FEATURES], F.col("churned")
    )
    return build_churn_features(orders, cutoff, horizon).select(
        "user_id", "prior_orders", "recency_days", "churned", score.alias("churn_score")
    )
