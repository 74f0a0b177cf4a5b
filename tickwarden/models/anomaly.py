"""Anomaly scoring with a model trained on previously accepted and rejected prices."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.series import Series

logger = logging.getLogger(__name__)

FEATURES = ["non_positive", "last_move", "least_move", "earlier_move"]
# Noise floor: relative price moves below this all look alike to the model.
_QUIET_MOVE = 0.01
_GRID_CELL_WIDTH = 0.25
_L2_REG_PARAM = 1e-4


def score_anomalies(
    prices: DataFrame, rejects: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the examples observed before ``cutoff`` and score the rest from 0 to 1."""
    examples = checkpoint(build_labelled_examples(prices, rejects))
    score = fit_score_expression(examples.where(F.col("observed_at") < cutoff))
    return examples.where(F.col("observed_at") >= cutoff).select(
        "rejected", "id", "symbol", score.alias("score")
    )


def build_labelled_examples(prices: DataFrame, rejects: DataFrame) -> DataFrame:
    """Label stored and rejected ticks and compute ``FEATURES`` from strictly earlier stored prices.

    ``least_move`` is the smaller of the moves from the last two prices. It stays low for a valid
    price that follows a bad one from an unvalidated load. ``earlier_move``, the move between those
    two prices, distinguishes a consistently volatile symbol from one that has just jumped.
    """
    columns = ["id", "symbol", "observed_at", "price"]
    ticks = prices.select(*columns, F.lit(True).alias("stored")).unionByName(
        rejects.select(*columns, F.lit(False).alias("stored"))
    )
    price = F.col("price")
    is_valid_history = F.col("stored") & (price > 0)
    with_history = (
        Series.of(ticks, "symbol", "observed_at", "stored", "id")
        .with_previous("last", F.when(is_valid_history, price))
        .with_previous("second_last", F.when(is_valid_history, F.col("last")))
        .to_frame()
    )

    def compute_move(from_col: str, to_col: str = "price") -> Column:
        return F.log1p(F.abs(F.log(to_col) - F.log(from_col)) / _QUIET_MOVE)

    return with_history.select(
        (~F.col("stored")).alias("rejected"),
        "id",
        "symbol",
        "observed_at",
        (price <= 0).cast("double").alias("non_positive"),
        F.zeroifnull(compute_move("last")).alias("last_move"),
        F.zeroifnull(F.least(compute_move("last"), compute_move("second_last"))).alias(
            "least_move"
        ),
        F.zeroifnull(compute_move("second_last", "last")).alias("earlier_move"),
    )


def fit_score_expression(examples: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression over ``FEATURES``.

    Examples are first binned and counted on a feature grid, which the price type limits to about
    40,000 cells. The solver then iterates over the weighted cells rather than over every tick.
    If either class has no examples, every score is 0.5.
    """
    binned_features = [
        (F.rint(F.col(name) / _GRID_CELL_WIDTH) * _GRID_CELL_WIDTH).alias(name)
        for name in FEATURES
    ]
    cell_counts = examples.groupBy(
        F.col("rejected").cast("double").alias("label"), *binned_features
    ).count()
    # A single sorted partition fixes the solver's summation order, making the model deterministic.
    train_df = checkpoint(
        cell_counts.repartition(1).sortWithinPartitions("label", *FEATURES)
    )
    if train_df.select("label").distinct().count() < 2:
        logger.warning("accepted or rejected examples are lacking: every score is 0.5")
        return F.lit(0.5)
    model = LogisticRegression(weightCol="count", regParam=_L2_REG_PARAM, tol=1e-4).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train_df)
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
