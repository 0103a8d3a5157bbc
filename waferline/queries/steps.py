"""Queries that run each silver layer transformation in isolation to inspect its output."""

from pyspark.sql import DataFrame, SparkSession

from waferline.operators import grid, maps, selection
from waferline.queries.inputs import Inputs
from waferline.schema import MAP_KEY, START_TIME_COL
from waferline.settings import Selection


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop measurements with a missing value."""
    return selection.drop_missing_values(Inputs(spark, data_dir).table("measurements"))


def filter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter measurements to products that have a rule."""
    inputs = Inputs(spark, data_dir)
    return selection.filter_products(inputs.table("measurements"), inputs.rules())


def filter_process_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter measurements to the process and series suffix used to build maps."""
    measurements = Inputs(spark, data_dir).table("measurements")
    return selection.filter_process_step(
        measurements, Selection.process, Selection.series_suffix
    )


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter measurements to runs started since ``Selection.earliest_start``."""
    measurements = Inputs(spark, data_dir).table("measurements")
    return selection.filter_since(measurements, Selection.earliest_start)


def match_product_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements whose name matches their product's rule."""
    inputs = Inputs(spark, data_dir)
    return selection.match_product_measurement(
        inputs.table("measurements"), inputs.rules()
    )


def project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all measurements to the silver layer's column names."""
    return selection.project_points(Inputs(spark, data_dir).table("measurements"))


def assemble_wafermaps(
    spark: SparkSession, data_dir: str, on_duplicate: maps.DuplicatePolicy = "mean"
) -> DataFrame:
    """Assemble maps in one batch and return their entries, averaging duplicates by default."""
    assembled = maps.assemble_wafermaps(Inputs(spark, data_dir).points(), on_duplicate)
    return maps.explode_wafermaps(
        assembled, *MAP_KEY, "measurement_count", START_TIME_COL
    )


def chip_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of each stored map's chip grid."""
    inputs = Inputs(spark, data_dir)
    return grid.build_chip_grid(
        inputs.table("stored_maps"), inputs.limits(), ["map_id"]
    )
