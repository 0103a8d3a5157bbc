"""Low-cost approximate quantile and distinct count queries."""

from pyspark.sql import DataFrame, SparkSession

from waferline.operators import estimates
from waferline.queries.inputs import Inputs


def approx_map_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each map's median and central quantile range."""
    return estimates.estimate_map_quantiles(Inputs(spark, data_dir).dies())


def approx_global_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shared greyscale bounds for each chip, excluding outlier dies."""
    return estimates.estimate_robust_bounds(Inputs(spark, data_dir).maps())


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles for every measurement in the source."""
    return estimates.estimate_daily_quantiles(
        Inputs(spark, data_dir).table("measurements")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of tested wafers and dies, per product and month and overall."""
    return estimates.estimate_distinct_counts(
        Inputs(spark, data_dir).table("measurements")
    )
