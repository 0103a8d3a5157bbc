"""Regression model that predicts a die's final test value from its prober reading."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    when,
)

from waferline.functions.numeric import is_finite
from waferline.schema import START_TIME_COL, VALUE_COL
from waferline.sources.scratch import checkpoint

# Interquartile range (IQR) multiplier for Tukey's outer fences.
OUTLIER_FENCE = 3.0


class LinearFit(NamedTuple):
    """Coefficients of ``final_value = intercept + slope * probe_value``."""

    intercept: float
    slope: float


def build_die_outcomes(
    probe_df: DataFrame, final_test_df: DataFrame, train_before: datetime
) -> DataFrame:
    """Return the maximum probe and final values and the ``data_split`` per probed serial number.

    Dies are split by first probe time, so the test data is always later than the training data.
    """
    value = col(VALUE_COL)
    probe_df = probe_df.select(
        "serial_number", value.alias("probe_value"), START_TIME_COL
    )
    final_test_df = final_test_df.filter(is_finite(value)).select(
        "serial_number", value.alias("final_value")
    )
    split = (
        when(F.max("final_value").isNull(), "unlabelled")
        .when(F.min(START_TIME_COL) < lit(train_before), "train")
        .otherwise("test")
    )
    return (
        probe_df.unionByName(final_test_df, allowMissingColumns=True)
        .dropna(subset=["serial_number"])
        .groupBy("serial_number")
        .agg(
            split.alias("data_split"),
            F.max("probe_value").alias("probe_value"),
            F.max("final_value").alias("final_value"),
        )
        .filter(col("probe_value").isNotNull())
    )


def fit_resistant_line(dies: DataFrame) -> LinearFit | None:
    """Fit a line that is robust to outliers on either axis. Return ``None`` for empty input.

    Outliers are identified with Tukey's resistant line through the medians of the outer thirds.
    The result is a least-squares fit on the remaining dies.
    """
    probe = col("probe_value")
    final = col("final_value")
    (tertiles,) = dies.agg(percentile_approx(probe, [1 / 3, 2 / 3])).first()
    if tertiles is None:
        return None
    outer_thirds = (probe <= tertiles[0], probe >= tertiles[1])
    medians = (
        percentile_approx(when(cond, v), 0.5)
        for cond in outer_thirds
        for v in (probe, final)
    )
    left_x, left_y, right_x, right_y = dies.agg(*medians).first()
    slope = (right_y - left_y) / (right_x - left_x) if right_x > left_x else 0.0

    offset = final - slope * probe
    ((q1, median, q3),) = dies.agg(percentile_approx(offset, [0.25, 0.5, 0.75])).first()
    inliers = dies.filter(
        offset.between(q1 - OUTLIER_FENCE * (q3 - q1), q3 + OUTLIER_FENCE * (q3 - q1))
    )
    ols_fit = inliers.agg(
        regr_intercept(final, probe), regr_slope(final, probe)
    ).first()
    return LinearFit(median, slope) if None in tuple(ols_fit) else LinearFit(*ols_fit)


def predict_final_values(outcomes: DataFrame) -> DataFrame:
    """Add ``predicted_value`` from a fit on the ``train`` split, or null if that split is empty."""
    outcomes = checkpoint(outcomes)
    fit = fit_resistant_line(outcomes.filter(col("data_split") == "train"))
    prediction = (
        lit(None) if fit is None else fit.intercept + fit.slope * col("probe_value")
    )
    return outcomes.withColumn("predicted_value", prediction.cast("double"))
