"""Queries for readings, dies and normalized die values."""

from pyspark.sql import DataFrame, SparkSession

from waferline.operators import maps, normalize
from waferline.operators.selection import project_points, filter_usable_points
from waferline.queries.inputs import Inputs
from waferline.schema import MAP_KEY
from waferline.settings import COMMON_SCALE, Bounds


def select_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the measurements used to build wafer maps, with silver layer column names."""
    return Inputs(spark, data_dir).points().drop("process", "ingested_at")


def resolve_repeated_dies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate dies within a run, with the value each deduplication policy would keep."""
    return maps.find_duplicate_dies(Inputs(spark, data_dir).readings())


def wafer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute die count, mean and range per run for all products, processes and measurements."""
    readings = filter_usable_points(
        project_points(Inputs(spark, data_dir).table("measurements"))
    )
    return maps.wafer_stats(readings, key=(*MAP_KEY, "process", "series_suffix"))


def explode_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored maps into one row per entry, leaving the entries unchanged."""
    versions = Inputs(spark, data_dir).table("stored_maps")
    return maps.explode_wafermaps(versions, "map_id", "wafer_nr", "chip")


def center_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center each die value on its map's median."""
    return normalize.center_by_median(Inputs(spark, data_dir).maps())


def normalize_per_wafer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max normalize each die value to [0, 1] within its map."""
    return normalize.normalize_per_wafer(Inputs(spark, data_dir).maps())


def normalize_fixed_bounds(
    spark: SparkSession, data_dir: str, bounds: Bounds = COMMON_SCALE
) -> DataFrame:
    """Normalize each die value three ways: fixing both bounds, only the lower or only the upper."""
    scales = {
        "both_fixed": bounds,
        "low_fixed": Bounds(low=bounds.low),
        "high_fixed": Bounds(high=bounds.high),
    }
    return normalize.normalize_fixed_bounds(Inputs(spark, data_dir).maps(), scales)


def normalize_global_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each die value using bounds shared by all maps of the same chip."""
    return normalize.normalize_global_bounds(Inputs(spark, data_dir).maps())
