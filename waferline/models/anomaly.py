"""Anomaly scoring of wafer maps against known-good reference maps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, posexplode, sqrt, zip_with

from waferline.functions.arrays import array_mean
from waferline.sources.scratch import checkpoint

# Prevents a feature with no variance in the reference maps from dominating the score.
MIN_SCALE = 0.005


def compute_anomaly_scores(maps: DataFrame) -> DataFrame:
    """Replace ``features`` with ``anomaly_score``, using ``is_reference`` rows as the baseline.

    Each feature is centred on the reference median and scaled by the reference interdecile range,
    which is robust to a few mislabelled wafers. The score is the root mean square of the scaled
    features, or null if there are no reference rows.
    """
    maps = checkpoint(maps)
    # Safe to collect: one row per feature, regardless of the number of maps.
    quantiles = sorted(
        maps.filter("is_reference")
        .select(posexplode("features").alias("feature", "value"))
        .groupBy("feature")
        .agg(percentile_approx("value", [0.1, 0.5, 0.9]))
        .collect()
    )
    scaling_params = [
        [median, p90 - p10 + MIN_SCALE] for _, (p10, median, p90) in quantiles
    ]
    squared_distances = zip_with(
        "features",
        lit(scaling_params).cast("array<array<double>>"),
        lambda value, params: ((value - params[0]) / params[1]) ** 2,
    )
    return maps.withColumn("anomaly_score", sqrt(array_mean(squared_distances))).drop(
        "features"
    )
