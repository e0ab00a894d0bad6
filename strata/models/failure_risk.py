"""Order failure risk model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import is_finite
from strata.models.probability import fit_probability
from strata.operators.skew import lookup_join
from strata.plans import orders
from strata.session import materialize

# Smoothing strength: at this many settled orders, a customer's own failure rate and the global
# rate have equal weight.
_PRIOR_ORDERS = 20


def failure_risk(history: DataFrame, cutoff: date) -> DataFrame:
    """Train on completed and failed orders before `cutoff`, then score those on or after it.

    The features are the amount, night and weekend flags, and the customer's smoothed failure rate
    in the training set. Training rows use a leave-one-out rate to prevent target leakage.
    """
    failed = F.col("failed")
    is_train = F.col("order_date") < cutoff
    settled_orders = (
        history.where(
            "is_current AND status IN ('completed', 'failed') AND order_date IS NOT NULL"
        )
        .where(is_finite(F.col("amount")) & (F.col("amount") >= 0))
        .withColumn("failed", orders.has_status("failed"))
    )
    user_stats = materialize(
        settled_orders.where(is_train)
        .groupBy("user_id")
        .agg(F.count("*").alias("seen"), F.count_if(failed).alias("seen_failed"))
    )
    total_orders, total_failures = user_stats.agg(
        F.sum("seen"), F.sum("seen_failed")
    ).first()
    global_rate = ((total_failures or 0) + 1) / ((total_orders or 0) + 2)

    other_orders = F.zeroifnull("seen") - is_train.cast("int")
    other_failures = F.zeroifnull("seen_failed") - (is_train & failed).cast("int")
    features = [
        F.log1p("amount"),
        F.log(
            (other_failures + global_rate * _PRIOR_ORDERS)
            / (other_orders + _PRIOR_ORDERS)
        ),
        F.zeroifnull((F.hour("order_timestamp") < 6).cast("int")),
        (F.weekday("order_date") >= 5).cast("int"),
    ]
    enriched_orders = lookup_join(settled_orders, user_stats, ["user_id"])
    score = fit_probability(enriched_orders.where(is_train), features, failed)
    return enriched_orders.where(~is_train).select(
        *orders.KEY, "valid_from", "amount", failed, score.alias("risk_score")
    )
