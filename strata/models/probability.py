"""Binary classifier training, and evaluation of its predicted probabilities on held-out data."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.timeline import Timeline, sum_before
from strata.session import cached


def fit_probability(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    If the training set is empty or has only one class, return the smoothed base rate as a constant.
    """
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    examples = train_df.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    with cached(examples):
        num_rows, num_positive = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if num_positive in (0, num_rows):
            return F.lit((num_positive + 1) / (num_rows + 2))
        # L2 regularization worth about one row keeps coefficients finite under perfect separation.
        model = LogisticRegression(regParam=1 / num_rows, maxIter=50, tol=1e-4).fit(
            examples
        )
    weights = model.coefficients.toArray().tolist()
    terms = (feature * weight for feature, weight in zip(features, weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def evaluate_scores(
    predictions: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Return one row with `roc_area` (ROC AUC), `brier_score`, `mean_score` and `outcome_share`.

    Undefined metrics are null.
    """
    pos, neg = F.col("yes"), F.col("no")
    score_stats = predictions.groupBy(F.col(score_col).alias("step")).agg(
        F.count_if(label_col).cast("double").alias("yes"),
        F.count_if(~F.col(label_col)).cast("double").alias("no"),
        F.sum(score_col).alias("score"),
        F.sum((F.col(score_col) - F.col(label_col).cast("int")) ** 2).alias(
            "squared_error"
        ),
    )
    cumulative = (
        Timeline.of_few_keys(score_stats, [], ["step"])
        .look(lower=sum_before(neg))
        .rows()
    )
    num_rows = F.sum(pos + neg)
    return cumulative.withColumn("outranked", F.col("lower") + neg / 2).agg(
        F.try_divide(F.sum(pos * F.col("outranked")), F.sum(pos) * F.sum(neg)).alias(
            "roc_area"
        ),
        (F.sum("squared_error") / num_rows).alias("brier_score"),
        (F.sum("score") / num_rows).alias("mean_score"),
        (F.sum(pos) / num_rows).alias("outcome_share"),
    )
