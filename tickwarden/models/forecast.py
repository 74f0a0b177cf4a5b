"""Forecast each symbol's daily percent range from its earlier bars."""

import logging
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.operators.bars import compute_range_pct
from tickwarden.plans.scratch import checkpoint
from tickwarden.schemas import BAR_KEY

logger = logging.getLogger(__name__)

FEATURES = ["day_excess", "week_excess"]
_WEEK, _MONTH = 7, 28
_L2_REG_PARAM = 1e-3
# Round weights to this many decimals so that Spark's summation order does not affect them.
_WEIGHT_DECIMALS = 6


def forecast_volatility(bars: DataFrame, cutoff: date) -> DataFrame:
    """Train on bars before ``cutoff`` and forecast each remaining bar that has a previous-day bar.

    The model is a heterogeneous autoregression (Corsi, 2009) on log ranges: a trailing four-week
    baseline (``level``), corrected by how far the previous day and week deviate from it. The
    baseline is a median, so it is robust to occasional outliers. It is left uncorrected only if
    the training set is empty.
    """
    examples = checkpoint(_build_examples(bars))
    correction = _fit_correction(examples.where(F.col("trade_date") < cutoff))
    forecast = F.greatest(F.expm1(F.col("level") + correction), F.lit(0.0))
    return examples.where(F.col("trade_date") >= cutoff).select(
        *BAR_KEY, "actual_pct", "previous_pct", forecast.alias("forecast_pct")
    )


def _build_examples(bars: DataFrame) -> DataFrame:
    symbol_window = Window.partitionBy("symbol").orderBy(F.unix_date("trade_date"))

    def to_log_range(col_name: str) -> Column:
        return F.log1p(F.greatest(col_name, F.lit(0.0)))

    history = compute_range_pct(bars).select(
        *BAR_KEY,
        F.col("range_pct").alias("actual_pct"),
        F.max("range_pct")
        .over(symbol_window.rangeBetween(-1, -1))
        .alias("previous_pct"),
        F.avg(to_log_range("range_pct"))
        .over(symbol_window.rangeBetween(-_WEEK, -1))
        .alias("week"),
        F.percentile(to_log_range("range_pct"), 0.5)
        .over(symbol_window.rangeBetween(-_MONTH, -1))
        .alias("level"),
    )
    level = F.col("level")
    return history.where(F.col("previous_pct").isNotNull()).withColumns(
        {
            "day_excess": to_log_range("previous_pct") - level,
            "week_excess": F.col("week") - level,
            "label": to_log_range("actual_pct") - level,
        }
    )


def _fit_correction(examples: DataFrame) -> Column:
    if examples.isEmpty():
        logger.warning("no bar to train on: the forecast is the level, uncorrected")
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=_L2_REG_PARAM).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    )
    weights = (round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients)
    terms = (F.col(name) * weight for name, weight in zip(FEATURES, weights))
    return sum(terms, F.lit(round(model.intercept, _WEIGHT_DECIMALS)))
