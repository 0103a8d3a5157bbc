"""Queries for yield over time, by lot and across wafer retests."""

from pyspark.sql import DataFrame, SparkSession

from waferline.operators import retests, yields
from waferline.queries.inputs import Inputs


def daily_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chip's daily and rolling seven-day pass rate."""
    return yields.daily_yield_trend(Inputs(spark, data_dir).verdicts())


def yield_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pass counts and levels by chip, month and session, with subtotals and grand total."""
    return yields.yield_rollup(Inputs(spark, data_dir).verdicts())


def lot_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-pass and final yield per lot, counting each wafer once."""
    return yields.lot_yield(Inputs(spark, data_dir).verdicts())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield, missed defects and false alarms for each pass threshold from 1 to 20."""
    inputs = Inputs(spark, data_dir)
    return yields.threshold_sweep(inputs.verdicts(), inputs.labels())


def duplicate_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the duplicate policy changes the verdict of each map with duplicate dies."""
    return yields.duplicate_policy_impact(Inputs(spark, data_dir).readings())


def worst_maps_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest-scoring maps per chip and week."""
    return yields.worst_maps_per_week(Inputs(spark, data_dir).verdicts())


def wafer_retest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retested wafer's runs in order, with the changes between consecutive runs."""
    return retests.build_retest_history(Inputs(spark, data_dir).verdicts())


def wafer_drift_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a control chart over each retested wafer's runs to detect tester drift."""
    return retests.build_drift_chart(Inputs(spark, data_dir).maps())


def retest_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure repeatability from per-die differences between consecutive runs of a wafer."""
    return retests.retest_repeatability(Inputs(spark, data_dir).maps())
