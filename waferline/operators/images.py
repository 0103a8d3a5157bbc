"""Greyscale images of wafer maps. The top row is ``ymin`` and the left column is ``xmin``."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    ceil,
    col,
    element_at,
    posexplode,
    sort_array,
    transform,
)

from waferline.functions.arrays import array_count, array_sum
from waferline.functions.geometry import grid_size, is_on_grid
from waferline.functions.numeric import grey_level, integer_divide
from waferline.functions.wafer_map import make_entry, normalize_map
from waferline.kernels.png import decode_png, encode_png
from waferline.kernels.raster import rasterize_grid, resize, resize_lines
from waferline.operators.joins import attach_chip_limits, broadcast_if_small
from waferline.operators.normalize import normalize_fixed_bounds
from waferline.operators.per_map import repartition_maps, apply_per_map
from waferline.schema import LIMIT_COLUMNS, MAP_KEY
from waferline.settings import IMAGE_SIZE, Bounds

# Approximate number of non-zero pixels the ``resize_rasters`` filter produces for an isolated die.
PIXELS_PER_DIE = 16


def quantize_cells(
    maps: DataFrame,
    limits: DataFrame,
    keep_cols: Sequence[str],
    scales: Mapping[str, Bounds],
) -> DataFrame:
    """Convert on-grid dies to pixels, with one grey-level column per entry of ``scales``.

    Out-of-bounds dies produce no pixel but still contribute to their map's median and range.
    """
    maps_with_limits = attach_chip_limits(maps, limits, required=True)
    return (
        normalize_fixed_bounds(maps_with_limits, scales, [*keep_cols, *LIMIT_COLUMNS])
        .filter(is_on_grid(col("x"), col("y")))
        .select(
            *keep_cols,
            (col("y") - col("ymin")).alias("pixel_row"),
            (col("x") - col("xmin")).alias("pixel_col"),
            *(grey_level(col(name)).alias(name) for name in scales),
        )
    )


def resize_rasters(
    pixels: DataFrame, limits: DataFrame, key: Sequence[str], size: int = IMAGE_SIZE
) -> DataFrame:
    """Resize sparse images (one row per pixel) from their ``chip``'s grid to ``size`` x ``size``.

    Missing pixels are black in both input and output. The bilinear filter is widened when
    downsampling. It runs horizontally, then vertically, in integer arithmetic, rounding half up
    after each pass. Each task resizes and emits one image at a time to bound memory use.
    """
    image_key = list(dict.fromkeys([*key, "chip"]))
    pixel_fields = ("pixel_row", "pixel_col", "grey_level")

    def resize_image(image: pa.Table) -> pa.Table:
        rows, columns, levels = (image[name].to_numpy() for name in pixel_fields)
        rows, columns, levels = resize_lines(
            rows, columns, levels, image["_width"][0].as_py(), size
        )
        columns, rows, levels = resize_lines(
            columns, rows, levels, image["_height"][0].as_py(), size
        )
        key_arrays = (pa.repeat(image[name][0], len(levels)) for name in key)
        pixel_arrays = (
            pa.array(field, pa.int32()) for field in (rows, columns, levels)
        )
        return pa.table([*key_arrays, *pixel_arrays], names=[*key, *pixel_fields])

    grid_sizes = limits.select(
        "chip", grid_size("x").alias("_width"), grid_size("y").alias("_height")
    )
    output_template = pixels.select(
        *key, *(col(name).cast("int") for name in pixel_fields)
    )
    return (
        pixels.select(*image_key, *pixel_fields)
        .join(broadcast_if_small(grid_sizes), "chip")
        .filter(col("pixel_col").between(0, col("_width") - 1))
        .filter(col("pixel_row").between(0, col("_height") - 1))
        .fillna(0, "grey_level")
        .groupBy(*image_key)
        .applyInArrow(resize_image, output_template.schema)
    )


def export_png(maps: DataFrame, limits: DataFrame, key: Sequence[str]) -> DataFrame:
    """Render each non-empty map as a PNG with one pixel per grid cell, without interpolation."""

    def render_png(
        columns: np.ndarray,
        rows: np.ndarray,
        levels: np.ndarray,
        width: int,
        height: int,
    ) -> list[list[bytes]]:
        canvas = np.zeros((height, width), np.uint8)
        canvas[rows, columns] = levels
        return [[encode_png(canvas)]]

    def to_pixel(die: Column) -> Column:
        return make_entry(die.x - col("xmin"), die.y - col("ymin"), grey_level(die.rh))

    dies = col("wafer_map")
    on_grid_dies = F.filter(normalize_map(dies), lambda die: is_on_grid(die.x, die.y))
    image_stats = {
        "width": grid_size("x"),
        "height": grid_size("y"),
        "lit_pixels": array_count(dies.rh, lambda level: level > 0),
        "level_sum": array_sum(dies.rh).cast("long"),
    }
    pixels = (
        repartition_maps(attach_chip_limits(maps, limits, required=True), key)
        .withColumn("has_dies", array_size(dies) > 0)
        .withColumn("wafer_map", transform(on_grid_dies, to_pixel))
        .withColumns(image_stats)
    )
    keep_cols = list(dict.fromkeys([*key, "chip", *image_stats]))
    rendered = apply_per_map(
        pixels, render_png, "png binary", [*keep_cols, "has_dies"], ["width", "height"]
    )
    return rendered.filter("has_dies").drop("has_dies")


def rasterize_wafermaps(
    maps: DataFrame,
    limits: DataFrame,
    key: Sequence[str],
    bounds: Bounds = Bounds(),
    size: int = IMAGE_SIZE,
) -> DataFrame:
    """Replace each row's valid dies with a scaled, interpolated and resized ``raster_png``.

    Maps without chip limits, or whose dies span no area, are kept with ``has_image`` false.
    The image matches the output of ``interpolate_grid``, ``grey_level`` and ``resize_rasters``,
    but is rendered in one step to avoid exploding cells into rows. Maps are first repartitioned
    by ``key``; an empty key keeps the existing partitioning.
    """

    def render_png(
        x: np.ndarray, y: np.ndarray, values: np.ndarray, *grid_limits: int | None
    ) -> list[list]:
        levels = (
            None if None in grid_limits else rasterize_grid(x, y, values, *grid_limits)
        )
        return [[None if levels is None else encode_png(resize(levels, size))]]

    maps_with_limits = attach_chip_limits(maps, limits)
    if key:
        maps_with_limits = repartition_maps(maps_with_limits, key)
    scaled = maps_with_limits.withColumn(
        "wafer_map", normalize_map(col("wafer_map"), bounds)
    )
    keep_cols = maps.drop("wafer_map").columns
    rendered = apply_per_map(
        scaled, render_png, "raster_png binary", keep_cols, LIMIT_COLUMNS
    )
    return rendered.withColumn("has_image", col("raster_png").isNotNull())


def with_saturation(maps: DataFrame, bounds: Bounds) -> DataFrame:
    """Add ``saturated_dies``, the number of dies whose scaled value falls outside [0, 1]."""
    scaled = normalize_map(col("wafer_map"), bounds).rh
    return maps.withColumn(
        "saturated_dies", array_count(scaled, lambda v: ~v.between(0, 1))
    )


def compute_image_contrast(maps: DataFrame, min_range: int = 32) -> DataFrame:
    """Compute the 5th and 95th percentile grey levels of each map's dies.

    An image is flagged ``washed_out`` if they differ by less than ``min_range``, which happens
    when a few outlier dies dominate the scale.
    """
    scaled = normalize_map(col("wafer_map")).rh
    levels = col("levels")

    def level_at(ventile: int) -> Column:
        return element_at(levels, ceil(array_size(levels) * ventile / 20).cast("int"))

    return maps.withColumn("levels", sort_array(transform(scaled, grey_level))).select(
        *MAP_KEY,
        array_size(array_distinct(levels)).alias("levels_used"),
        level_at(1).alias("low_level"),
        level_at(19).alias("high_level"),
        (level_at(19) - level_at(1) < min_range).alias("washed_out"),
    )


def build_composite_images(images: DataFrame, size: int = IMAGE_SIZE) -> DataFrame:
    """Compute each chip's mean image, returning one row per pixel.

    Images are pre-aggregated, so only one partial sum per partition and chip is shuffled.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for chip, png in zip(
                batch["chip"].to_pylist(), batch["raster_png"], strict=True
            ):
                count, levels = totals.get(chip, (0, np.int64(0)))
                totals[chip] = (
                    count + 1,
                    levels + decode_png(png.as_py()).astype(np.int64).ravel(),
                )
        for chip, (count, levels) in totals.items():
            yield pa.record_batch(
                {"chip": [chip], "images": [count], "levels": [levels]}
            )

    return (
        images.filter("has_image")
        .select("chip", "raster_png")
        .mapInArrow(
            compute_partial_sums, "chip string, images bigint, levels array<bigint>"
        )
        .select("chip", "images", posexplode("levels").alias("pixel", "level"))
        .groupBy(
            "chip",
            integer_divide(col("pixel"), size).cast("int").alias("pixel_row"),
            (col("pixel") % size).alias("pixel_col"),
        )
        .agg(
            F.sum("images").alias("images"),
            (F.sum("level") / F.sum("images")).alias("mean_level"),
        )
    )
