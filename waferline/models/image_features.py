"""Pattern feature extraction using only wafer images."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, posexplode_outer

from waferline.functions.arrays import array_median
from waferline.functions.numeric import WHITE, integer_divide
from waferline.kernels.png import decode_png
from waferline.models.features import extract_pattern_features

TILES_PER_SIDE = 32
# Images have no measurement unit, so assume the full grey range spans this many deviation units.
GREY_RANGE = 10.0


def extract_image_features(images: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Extract pattern features from the mean grey level of square tiles, for rows with an image.

    Black pixels represent cells outside the probed area, so all-black tiles are excluded.
    """

    @arrow_udf("array<double>")
    def tile_means(pngs: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_tile_means(png.as_py()) for png in pngs], pa.list_(pa.float64())
        )

    tile = col("tile")
    level = col("level")
    median_level = col("typical")
    samples = (
        images.filter("has_image")
        .select(*key_cols, tile_means("raster_png").alias("tiles"))
        .withColumn("typical", array_median(F.filter("tiles", lambda grey: grey > 0)))
        .select(
            *key_cols, median_level, posexplode_outer("tiles").alias("tile", "level")
        )
        .filter((level > 0) | median_level.isNull())
        .select(
            *key_cols,
            ((2 * (tile % TILES_PER_SIDE) + 1) / TILES_PER_SIDE - 1).alias("u"),
            ((2 * integer_divide(tile, TILES_PER_SIDE) + 1) / TILES_PER_SIDE - 1).alias(
                "v"
            ),
            ((level - coalesce(median_level, level)) * GREY_RANGE / WHITE).alias(
                "deviation"
            ),
        )
    )
    return extract_pattern_features(samples, key_cols)


def _compute_tile_means(png: bytes) -> np.ndarray:
    """Return the mean of the non-black pixels in each tile, in row-major order."""
    image = decode_png(png)

    def sum_tiles(pixels: np.ndarray) -> np.ndarray:
        """Sum whole rows one axis at a time, which is much faster than summing tile by tile."""
        for _ in range(2):
            rows = pixels.reshape(TILES_PER_SIDE, -1, pixels.shape[1])
            pixels = np.ascontiguousarray(rows.sum(axis=1, dtype=np.uint32).T)
        return pixels

    return (sum_tiles(image) / np.maximum(sum_tiles(image > 0), 1)).ravel()
