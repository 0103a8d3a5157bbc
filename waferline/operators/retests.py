"""Retest analysis across a wafer's runs. Maps without a wafer name are excluded."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lit,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    when,
)

from waferline.functions.arrays import array_mean
from waferline.functions.instants import elapsed_hours
from waferline.functions.verdict import wafer_status
from waferline.functions.wafer_map import die_differences
from waferline.operators.maps import explode_wafermaps
from waferline.operators.normalize import with_median
from waferline.operators.ordering import add_row_numbers, add_lookback_columns
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL
from waferline.settings import Scoring
from waferline.sources.scratch import checkpoint

WAFER_KEY = ("chip", "wafer_nr")


def run_sort_keys() -> list[Column]:
    """Return sort keys for a wafer's runs: start time, session, series, with null names last."""
    session = col("measurement_session")
    series = col("measurement_series")
    return [col(START_TIME_COL), session.isNull(), session, series.isNull(), series]


def build_retest_history(verdicts: DataFrame) -> DataFrame:
    """Compare the status, mean and start time of each retested wafer's consecutive runs."""
    runs = _with_previous_run(verdicts, "wafer_status", "mean_value")
    return runs.select(
        *MAP_KEY,
        col("ordinal").cast("int").alias("run_number"),
        "wafer_status",
        col("previous.wafer_status").alias("previous_status"),
        (col("mean_value") - col("previous.mean_value")).alias("mean_shift"),
        elapsed_hours(f"previous.{START_TIME_COL}", START_TIME_COL).alias(
            "hours_since"
        ),
    )


def build_drift_chart(
    maps: DataFrame, baseline_runs: int = 20, min_runs: int = 5, sigmas: float = 3.0
) -> DataFrame:
    """Build a control chart of each retested wafer's medians against a trailing baseline."""
    median = col("median_value")
    mean = col("baseline_mean")
    sd = col("baseline_sd")

    def compute_baseline(window: WindowSpec) -> dict[str, Column]:
        trailing = window.rowsBetween(-baseline_runs, -1)
        has_min_runs = col("ordinal") > min_runs
        rolling_sd = stddev_samp(median).over(trailing)
        # Averaging equal values can add rounding error, causing a false alarm at zero variance.
        exact_mean = when(rolling_sd == 0, lag(median).over(window))
        return {
            "baseline_mean": when(
                has_min_runs, exact_mean.otherwise(avg(median).over(trailing))
            ),
            "baseline_sd": when(has_min_runs, rolling_sd),
        }

    runs = _number_retest_runs(with_median(maps), "median_value")
    out_of_control = coalesce(F.abs(median - mean) > sigmas * sd, lit(False))
    return add_lookback_columns(
        runs, WAFER_KEY, baseline_runs, compute_baseline
    ).select(*MAP_KEY, median, mean, sd, out_of_control.alias("out_of_control"))


def retest_repeatability(maps: DataFrame) -> DataFrame:
    """Summarize the per-die differences between each map and its wafer's previous run.

    Runs are paired using only their keys; the die arrays of both maps are joined back
    afterwards.
    """
    maps = checkpoint(
        maps.dropna(subset=list(WAFER_KEY)).select(
            *MAP_KEY, START_TIME_COL, "wafer_map"
        )
    )
    keyed_maps = maps.withColumn("key", struct(*MAP_KEY))
    run_pairs = _with_previous_run(keyed_maps, "key").filter(col("ordinal") > 1)
    die_arrays = keyed_maps.select("key", "wafer_map")
    differences = col("differences")
    return (
        run_pairs.withColumn("previous_key", col("previous.key"))
        .join(die_arrays.toDF("previous_key", "previous_map"), "previous_key")
        .join(die_arrays, "key")
        .withColumn(
            "differences", die_differences(col("previous_map"), col("wafer_map"))
        )
        .select(
            *MAP_KEY,
            col("previous.measurement_session").alias("previous_session"),
            col("previous.measurement_series").alias("previous_series"),
            array_size(differences).cast("long").alias("shared_dies"),
            array_mean(differences).alias("mean_difference"),
            sqrt(array_mean(transform(differences, lambda d: d * d))).alias(
                "rms_difference"
            ),
            array_max(transform(differences, lambda d: F.abs(d))).alias(
                "max_difference"
            ),
        )
    )


def consolidate_runs(
    maps: DataFrame, threshold: float = Scoring.threshold
) -> DataFrame:
    """Merge each wafer's runs into one map of the latest value per die, and add its status.

    Each die holds ``x``, ``y``, ``rh``, its latest run's session and series, and a ``runs`` count.
    """
    run_cols = ("measurement_session", "measurement_series")
    dies = (
        explode_wafermaps(
            maps.dropna(subset=list(WAFER_KEY)), *WAFER_KEY, *run_cols, START_TIME_COL
        )
        .groupBy(*WAFER_KEY, "x", "y")
        .agg(
            F.max(struct(*run_sort_keys(), VALUE_COL)).alias("last"),
            count("*").alias("runs"),
        )
    )
    latest = col("last")
    values = col("wafer_map.rh")
    die = struct(
        "x",
        "y",
        latest[VALUE_COL].alias("rh"),
        *(latest[c].alias(c) for c in run_cols),
        "runs",
    )
    wafers = dies.groupBy(*WAFER_KEY).agg(
        sort_array(collect_list(die)).alias("wafer_map")
    )
    status = wafer_status(array_min(values), array_max(values), threshold)
    return wafers.withColumn("wafer_status", status)


def _number_retest_runs(maps: DataFrame, *extra_cols: str) -> DataFrame:
    runs = maps.dropna(subset=list(WAFER_KEY)).select(
        *MAP_KEY, START_TIME_COL, *extra_cols
    )
    return add_row_numbers(runs, WAFER_KEY, run_sort_keys()).filter(
        col("group_size") > 1
    )


def _with_previous_run(maps: DataFrame, *extra_cols: str) -> DataFrame:
    run = struct(
        "measurement_session", "measurement_series", START_TIME_COL, *extra_cols
    )
    return add_lookback_columns(
        _number_retest_runs(maps, *extra_cols),
        WAFER_KEY,
        1,
        lambda w: {"previous": lag(run).over(w)},
    )
