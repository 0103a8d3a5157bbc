"""Queries for spatial pattern and defect analysis of wafer maps."""

from pyspark.sql import DataFrame, SparkSession

from waferline.operators import correlation, defects, similarity, spatial
from waferline.operators.selection import (
    filter_process_step,
    project_points,
    filter_usable_points,
)
from waferline.operators.signatures import compute_map_signatures, explode_signatures
from waferline.queries.inputs import Inputs
from waferline.settings import Selection
from waferline.sources.scratch import checkpoint


def measurement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between prober measurements taken on the same dies."""
    measurements = Inputs(spark, data_dir).table("measurements")
    probed = filter_process_step(
        measurements, Selection.process, Selection.series_suffix
    )
    return correlation.measurement_correlation(
        filter_usable_points(project_points(probed))
    )


def composite_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical deviation at each die position across all maps of a chip."""
    return spatial.composite_map(Inputs(spark, data_dir).maps())


def repeating_defect_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find die positions that are defective on many wafers, indicating a mask or probe fault."""
    return defects.repeating_defect_sites(Inputs(spark, data_dir).maps())


def radial_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each map's radial profile over ten equal-area rings, from centre to edge."""
    inputs = Inputs(spark, data_dir)
    return spatial.radial_profile(inputs.maps(), inputs.limits())


def wafer_tilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each map's gradient and the residual variation after detrending."""
    return spatial.wafer_tilt(Inputs(spark, data_dir).maps())


def outlier_dies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dies whose values are outliers within their map."""
    return defects.outlier_dies(Inputs(spark, data_dir).maps())


def neighbour_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dies whose values are outliers relative to their neighbours."""
    return defects.neighbour_residuals(Inputs(spark, data_dir).maps())


def defect_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent bad dies (scratches and spots), with their size and extent."""
    return defects.find_defect_clusters(Inputs(spark, data_dir).maps())


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each map's statistics and status after removing outliers by sigma clipping."""
    return defects.sigma_clipped_stats(Inputs(spark, data_dir).maps())


def median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each map's row and column effects, which typically indicate probe faults."""
    return spatial.median_polish(Inputs(spark, data_dir).maps())


def fill_map_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing dies in densely probed stored maps, from each hole's boundary inwards."""
    inputs = Inputs(spark, data_dir)
    return spatial.fill_map_holes(inputs.archive(), inputs.limits(), ["map_id"])


def zone_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each map's mean deviation per zone on an 8x8 grid."""
    inputs = Inputs(spark, data_dir)
    return explode_signatures(compute_map_signatures(inputs.maps(), inputs.limits()))


def similar_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours for each of a chip's top ten stored maps by spread."""
    signatures = checkpoint(_compute_archive_signatures(Inputs(spark, data_dir)))
    return similarity.find_exact_neighbours(
        similarity.select_top_maps_by_spread(signatures), signatures
    )


def approx_similar_maps(
    spark: SparkSession, data_dir: str, block_rows: int = similarity.BLOCK_ROWS
) -> DataFrame:
    """Find five approximate nearest neighbours per stored map.

    Avoids an all-pairs comparison on large archives.
    """
    signatures = _compute_archive_signatures(Inputs(spark, data_dir))
    return similarity.find_approximate_neighbours(signatures, block_rows=block_rows)


def _compute_archive_signatures(inputs: Inputs) -> DataFrame:
    return compute_map_signatures(inputs.archive(), inputs.limits(), ["map_id", "chip"])
