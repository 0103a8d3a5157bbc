"""Tests for per-image resizing of rasters stored as one row per pixel."""

import numpy as np
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.plans import get_grouping_columns
from waferline.kernels.raster import resize
from waferline.operators.images import resize_rasters
from waferline.schema import CHIP_LIMITS_SCHEMA


def run_resize(spark, pixels, width, height, size):
    chip_limits = {
        "chip": "Alder",
        "xmin": 3,
        "xmax": width + 2,
        "ymin": -1,
        "ymax": height - 2,
    }
    schema = "name string, chip string, pixel_row int, pixel_col int, grey_level int"
    pixels_df = spark.createDataFrame(pixels, schema)
    return resize_rasters(
        pixels_df, make_df(spark, [chip_limits], CHIP_LIMITS_SCHEMA), ["name"], size
    )


@pytest.mark.parametrize(("width", "height"), [(1, 1), (5, 43), (16, 16), (70, 9)])
def test_resize_matches_kernel_without_grouping_by_pixel(spark, width, height):
    levels = np.random.default_rng(0).integers(-200, 256, (height, width)).clip(0)
    nonzero_pixels = [
        (row, col, int(level)) for (row, col), level in np.ndenumerate(levels) if level
    ]
    pixels = [
        (name, "Alder", *pixel) for pixel in nonzero_pixels for name in ("a", None)
    ]
    result_df = run_resize(spark, pixels, width, height, 16)
    assert not get_grouping_columns(result_df) & {"pixel_row", "pixel_col"}
    expected = [
        (*position, level)
        for position, level in np.ndenumerate(resize(levels, 16))
        if level
    ]
    assert expected
    assert collect_sorted_rows(result_df) == [
        (name, *pixel) for name in ("a", None) for pixel in expected
    ]


def test_resize_ignores_invalid_and_zero_pixels(spark):
    ignored_pixels = [
        (-1, 0, 255),
        (0, 4, 255),
        (4, 0, 255),
        (None, 0, 255),
        (1, 1, None),
        (2, 2, 0),
    ]
    pixels = [("a", "Alder", *pixel) for pixel in ignored_pixels] + [
        ("b", "Unknown", 0, 0, 255)
    ]
    assert collect_sorted_rows(run_resize(spark, pixels, 4, 4, 16)) == []
