"""Daily order volume forecast: a recency-weighted trend with multiplicative weekday seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.union import union_all
from strata.session import materialize

# Growth changes over a year, so training weights decay exponentially with this half-life.
_HALF_LIFE_DAYS = 28


def forecast_orders(
    history: DataFrame, train_from: date, start: date, days: int = 28
) -> DataFrame:
    """Forecast order counts for `days` days from `start`, training on [`train_from`, `start`).

    Each row also has the actual count, which is not used in training, and a seasonal naive
    baseline: the count for the same weekday in the week before `start`.
    """
    offset = (train_from - start).days
    if offset > -7:
        raise ValueError("a forecast needs at least one whole week to learn from")
    day = F.col("day")
    week = F.col("week")
    count = F.col("orders")
    in_range = F.col("order_date").between(
        start + timedelta(offset), start + timedelta(days - 1)
    )
    order_days = history.where(F.col("is_current") & in_range).select(
        F.datediff("order_date", F.lit(start)).alias("day"), F.lit(1).alias("one")
    )
    date_spine = history.sparkSession.range(offset, days, 1, 1).selectExpr(
        "int(id) AS day"
    )
    daily_counts = materialize(
        union_all([order_days, date_spine])
        .groupBy(
            day, F.floor(day / 7).alias("week"), F.pmod(day, F.lit(7)).alias("weekday")
        )
        .agg(F.count("one").alias("orders"))
    )

    train_df = daily_counts.where(day < 0)
    seasonal = F.col("share")
    weekday_stats = train_df.groupBy("weekday").agg(
        F.avg(count).alias("share"), F.max_by(count, day).alias("baseline_orders")
    )
    # Fit the trend by weighted least squares: x is the week, y is the count / its weekday's mean.
    weight = F.pow(2.0, day / _HALF_LIFE_DAYS)
    moments = (seasonal * week, seasonal * week**2, count, count * week)
    means = [
        F.try_divide(F.sum(weight * moment), F.sum(weight * seasonal))
        for moment in moments
    ]
    x, xx, y, xy = (
        train_df.join(weekday_stats, "weekday").agg(*map(F.zeroifnull, means)).first()
    )
    slope = (xy - x * y) / (xx - x * x) if xx - x * x > 1e-9 else 0.0
    intercept = y - slope * x
    forecast = F.greatest(intercept + slope * week, F.lit(0.0)) * seasonal
    return (
        daily_counts.where(day >= 0)
        .join(weekday_stats, "weekday")
        .select(
            F.date_add(F.lit(start), day).alias("order_date"),
            count.alias("actual_orders"),
            "baseline_orders",
            forecast.alias("forecast_orders"),
        )
    )


def forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error (MAE) of the forecast and of the baseline."""

    def mean_absolute_error(name: str) -> Column:
        return F.avg(F.abs(F.col(f"{name}_orders") - F.col("actual_orders"))).alias(
            f"{name}_error"
        )

    return forecast_df.agg(
        mean_absolute_error("forecast"), mean_absolute_error("baseline")
    )
