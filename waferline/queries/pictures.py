"""Queries for wafer map grids, meshes, images and image quality metrics."""

from pyspark.sql import DataFrame, SparkSession

from waferline.operators import coverage, galleries, grid, images, interpolation
from waferline.operators.per_map import repartition_maps
from waferline.plans import archive
from waferline.plans.tables import COMMON_SCALE_IMAGES, LOT_GALLERIES
from waferline.queries.inputs import Inputs
from waferline.settings import COMMON_SCALE, Bounds
from waferline.sources.namespace import Namespace

_KEY = ("map_id",)


def attach_chip_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored map's grid limits and count of out-of-bounds entries."""
    inputs = Inputs(spark, data_dir)
    return grid.count_out_of_bounds_entries(
        inputs.table("stored_maps"), inputs.limits(), _KEY
    )


def chip_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of unmeasured cells along each stored map's grid lines."""
    inputs = Inputs(spark, data_dir)
    return grid.find_grid_gaps(inputs.archive(), inputs.limits(), _KEY)


def triangulate_dies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Delaunay triangulation of each stored map's dies."""
    maps = repartition_maps(Inputs(spark, data_dir).archive(), _KEY)
    return interpolation.triangulate_maps(maps, _KEY).drop("rh1", "rh2", "rh3")


def interpolate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each stored map's scaled values onto its full chip grid."""
    inputs = Inputs(spark, data_dir)
    return interpolation.interpolate_grid(inputs.archive(), inputs.limits(), _KEY)


def quantize_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored die to a pixel with grey levels on the per-map and common scales."""
    inputs = Inputs(spark, data_dir)
    scales = {"grey_level": Bounds(), "fixed_level": COMMON_SCALE}
    return images.quantize_cells(inputs.archive(), inputs.limits(), _KEY, scales)


def resize_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each stored map's raster of measured dies to 256x256 and return non-zero pixels."""
    inputs = Inputs(spark, data_dir)
    # Repartition by map once so that both resampling passes run without a shuffle.
    maps = repartition_maps(inputs.archive(), _KEY, images.PIXELS_PER_DIE)
    limits = inputs.limits()
    pixels = images.quantize_cells(
        maps, limits, [*_KEY, "chip"], {"grey_level": Bounds()}
    )
    return images.resize_rasters(pixels, limits, _KEY)


def export_png(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Export each stored map's measured dies as a full-size PNG file and return the images."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    output_dir = str(namespace.folder / "pictures")
    exported = archive.export_images(
        namespace, inputs.table("stored_maps"), inputs.limits(), output_dir
    )
    return exported.select(
        "map_id", "chip", "png", "width", "height", "lit_pixels", "level_sum"
    )


def rasterize_fixed_bounds(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    bounds: Bounds = COMMON_SCALE,
) -> DataFrame:
    """Write and return images of the stored maps on a common grey scale for comparing wafers."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    rendered = archive.render_archive_images(
        namespace,
        inputs.table("stored_maps"),
        inputs.limits(),
        bounds,
        COMMON_SCALE_IMAGES,
    )
    return rendered.select("map_id", "raster_png", "has_image", "saturated_dies")


def map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the measured, interpolated and fill-value cells in each map's image."""
    inputs = Inputs(spark, data_dir)
    return coverage.map_coverage(inputs.dies(), inputs.limits())


def probe_plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each grid cell is measured to find cells that are always interpolated."""
    inputs = Inputs(spark, data_dir)
    return coverage.compute_probe_coverage(inputs.dies(), inputs.limits())


def image_contrast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grey range spanned by most of each map's dies and flag low-contrast images."""
    return images.compute_image_contrast(Inputs(spark, data_dir).maps())


def composite_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pixel-wise mean of each chip's stored map images."""
    inputs = Inputs(spark, data_dir)
    maps = inputs.archive().select(*_KEY, "chip", "wafer_map")
    return images.build_composite_images(
        images.rasterize_wafermaps(maps, inputs.limits(), _KEY)
    )


def lot_galleries(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write and return contact sheets of 25 images for visual review of each lot."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    contact_sheets = galleries.lot_galleries(inputs.archive(), inputs.limits())
    return namespace.materialize(LOT_GALLERIES, contact_sheets)


def interpolation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored map's interpolation error by holding out every fifth die."""
    return interpolation.compute_interpolation_error(
        Inputs(spark, data_dir).archive(), _KEY
    )
