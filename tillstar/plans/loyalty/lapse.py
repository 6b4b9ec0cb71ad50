"""Customer lapse (churn) prediction.

The model trains on point-in-time features at several earlier cutoffs, labelled by whether the customer lapsed in the
following period. To prevent leakage, features and training labels use only data from before the scoring cutoff.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    inline,
    lit,
    log1p,
    struct,
    unix_seconds,
    when,
)

from tillstar.functions.times import timestamp_literal
from tillstar.sources.scratch import materialize

FEATURES = (
    "days_away",
    "days_known",
    "visits_last_period",
    "visits_last_three_periods",
)

#: Bin width for training: log-transformed features are rounded to a multiple of this step.
_GRID_STEP = 0.25
_REGULARIZATION = 0.001


def lapse_scores(
    transactions: DataFrame,
    cutoff: datetime,
    horizon: timedelta = timedelta(days=30),
    training_periods: int = 3,
) -> DataFrame:
    """Predict the probability of no purchase in the ``horizon`` after ``cutoff``, for customers who bought before it.

    ``lapsed`` is the observed outcome, which can be used to evaluate the model once the horizon has elapsed.
    """
    snapshots = [
        _build_example_as_of(cutoff - horizon * lag, horizon, lag)
        for lag in range(training_periods + 1)
    ]
    examples = materialize(
        transactions.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(array(*snapshots).alias("views"))
        .select("customer_id", inline("views"))
        .filter(col("days_away").isNotNull())
    )
    probability = _fit_logistic_regression(examples.filter(col("periods_back") > 0))
    return examples.filter(col("periods_back") == 0).select(
        "customer_id", probability.alias("lapse_probability"), "lapsed"
    )


def _build_example_as_of(
    cutoff: datetime, horizon: timedelta, periods_back: int
) -> Column:
    """Build a struct of a customer's log-transformed features as of ``cutoff`` and their ``lapsed`` label."""
    purchase_ts = col("transaction_ts")
    prior_purchase_seconds = when(
        purchase_ts < timestamp_literal(cutoff), unix_seconds(purchase_ts)
    )

    def count_visits(start: datetime, end: datetime) -> Column:
        return count_if(
            (purchase_ts >= timestamp_literal(start))
            & (purchase_ts < timestamp_literal(end))
        )

    feature_values = (
        (cutoff.timestamp() - F.max(prior_purchase_seconds)) / 86_400,
        (cutoff.timestamp() - F.min(prior_purchase_seconds)) / 86_400,
        count_visits(cutoff - horizon, cutoff),
        count_visits(cutoff - 3 * horizon, cutoff),
    )
    return struct(
        lit(periods_back).alias("periods_back"),
        *(
            log1p(value).alias(name)
            for name, value in zip(FEATURES, feature_values, strict=True)
        ),
        (count_visits(cutoff, cutoff + horizon) == 0).alias("lapsed"),
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over the features.

    Examples are first binned and weighted by count. Log-scale bins keep the training set small for any number of
    customers, and fitting in a fixed order makes the model deterministic regardless of input partitioning.
    """
    binned = materialize(
        examples.groupBy(
            *(
                (F.round(col(name) / _GRID_STEP) * _GRID_STEP).alias(name)
                for name in FEATURES
            ),
            "lapsed",
        )
        .count()
        .repartition(1)
        .sortWithinPartitions(*FEATURES, "lapsed")
    )
    label_counts = dict(binned.groupBy("lapsed").sum("count").collect())
    if len(label_counts) < 2:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return lit((label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2))

    training_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(binned)
    model = LogisticRegression(weightCol="count", regParam=_REGULARIZATION).fit(
        training_df.withColumn("label", col("lapsed").cast("double"))
    )
    log_odds = sum(
        (
            col(name) * float(weight)
            for name, weight in zip(FEATURES, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))
