"""Tests for triangulation, grid interpolation and image rendering."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.builders import (
    LIMITS,
    archive,
    make_df,
    collect_sorted_rows,
    make_stored_map,
)
from waferline.functions.numeric import grey_level
from waferline.operators.images import resize_rasters
from waferline.operators.interpolation import (
    interpolate_grid,
    compute_interpolation_error,
    triangulate_maps,
)
from waferline.operators.maps import explode_wafermaps
from waferline.plans.archive import export_images
from waferline.plans.tables import EXPORT_MANIFEST
from waferline.queries import layers, pictures
from waferline.queries.inputs import Inputs
from waferline.schema import CHIP_LIMITS_SCHEMA, STORED_MAPS_SCHEMA
from waferline.settings import COMMON_SCALE, Bounds

KEY = ["map_id"]
CORNERS = [(10, 0, 40.0), (14, 0, 44.0), (10, 4, 48.0)]
UNRENDERABLE_MAP_IDS = {-1, -2, -5, -6, -7, -13, -14}


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="module")
def dies_by_map(inputs):
    maps = defaultdict(dict)
    for map_id, x, y, value in collect_sorted_rows(
        explode_wafermaps(inputs.archive(), "map_id")
    ):
        maps[map_id][x, y] = value
    return dict(maps)


@pytest.fixture(scope="module")
def images(spark, odd_dir):
    return layers.silver_map_images(spark, odd_dir).collect()


def pixels_to_images(pixels_df, shape=(256, 256)):
    rasters = defaultdict(lambda: np.zeros(shape, int))
    for map_id, map_pixels in pixels_df.toPandas().groupby("map_id"):
        rasters[map_id][
            map_pixels.pixel_row, map_pixels.pixel_col
        ] = map_pixels.grey_level
    return rasters


def test_interpolates_linearly_inside_triangle(spark, limits):
    maps_df = archive(spark, [make_stored_map(1, CORNERS)])
    cells = collect_sorted_rows(interpolate_grid(maps_df, limits, KEY, fill=-1))
    assert [cell[1:3] for cell in cells] == [
        (x, y) for x in range(20) for y in range(-2, 14)
    ]
    for _, x, y, source, value in cells:
        is_inside = x >= 10 and y >= 0 and x + y <= 14
        is_measured = (x, y) in {vertex[:2] for vertex in CORNERS}
        assert source == (
            "measured" if is_measured else "interpolated" if is_inside else "fill"
        )
        assert value == ((x - 10) / 8 + y / 4 if is_inside else -1)


def test_interpolation_handles_extreme_int32_coordinates(spark, limits):
    int_max = 2**31 - 1
    maps_df = archive(
        spark,
        [
            make_stored_map(
                1,
                [
                    (-int_max, -int_max, 0.0),
                    (int_max, -int_max, 0.0),
                    (0, int_max, 1.0),
                ],
            )
        ],
    )
    cells = collect_sorted_rows(
        interpolate_grid(maps_df, limits, KEY), "cell_source", "cell_value"
    )
    assert cells == [("interpolated", pytest.approx(0.5))] * 20 * 16


def test_interpolation_matches_brute_force_delaunay(spark, odd_dir, dies_by_map):
    cells = pictures.interpolate_grid(spark, odd_dir).toArrow().to_pandas()
    assert set(cells.map_id) == set(dies_by_map) - UNRENDERABLE_MAP_IDS
    assert not cells.duplicated(["map_id", "x", "y"]).any()
    for map_id in (-3, -4, -9, -10, -11):
        raw_dies = dies_by_map[map_id]
        low, high = min(raw_dies.values()), max(raw_dies.values())
        dies = {
            position: (value - low) / (high - low)
            for position, value in raw_dies.items()
        }
        triangles = brute_force.delaunay_triangles(list(dies))
        map_cells = cells[cells.map_id == map_id]
        assert len(map_cells) == 20 * 16
        for _, x, y, source, value in map_cells.itertuples(index=False):
            candidates = brute_force.get_interpolation_candidates(
                dies, triangles, (x, y)
            )
            unmeasured_source = "interpolated" if candidates else "fill"
            assert source == ("measured" if (x, y) in dies else unmeasured_source)
            assert np.isclose(candidates or [0], value, rtol=0, atol=1e-12).any()


def test_meshes_include_all_dies_and_have_empty_circumcircles(
    spark, odd_dir, dies_by_map
):
    meshes = pictures.triangulate_dies(spark, odd_dir).toPandas()
    assert set(meshes.map_id) == set(dies_by_map) - {-7, -13, -14}
    for map_id, mesh in meshes.groupby("map_id"):
        assert sorted(mesh.triangle_no) == list(range(1, len(mesh) + 1))
        triangles = [
            list(map(tuple, t)) for t in mesh.values[:, 2:].reshape(-1, 3, 2).tolist()
        ]
        positions = set(dies_by_map[map_id])
        assert {vertex for vertices in triangles for vertex in vertices} == positions
        assert all(vertices == sorted(vertices) for vertices in triangles)
        assert all(
            brute_force.has_empty_circumcircle(vertices, positions)
            for vertices in triangles
        )


def test_triangulation_is_independent_of_input_order(spark):
    lattice = [(x, y, 1.0) for x in range(0, 12, 3) for y in range(0, 12, 3)]
    maps_df = archive(
        spark, [make_stored_map(1, lattice), make_stored_map(2, lattice[::-1])]
    )
    triangles = [row[1:] for row in collect_sorted_rows(triangulate_maps(maps_df, KEY))]
    assert triangles[:18] == triangles[18:]


@pytest.mark.parametrize("bounds", [Bounds(), COMMON_SCALE, Bounds(low=-1)])
def test_rasterization_matches_interpolate_quantize_resize(
    spark, odd_dir, inputs, bounds
):
    maps_df = inputs.archive()
    limits_df = inputs.limits()
    pixels_df = (
        interpolate_grid(maps_df, limits_df, ["map_id", "chip"], bounds)
        .join(limits_df, "chip")
        .withColumns(
            {
                "pixel_row": col("y") - col("ymin"),
                "pixel_col": col("x") - col("xmin"),
                "grey_level": grey_level(col("cell_value")),
            }
        )
    )
    expected = pixels_to_images(resize_rasters(pixels_df, limits_df, KEY))
    rendered_df = pictures.rasterize_fixed_bounds(spark, odd_dir, bounds=bounds).where(
        "has_image"
    )
    for image in rendered_df.collect():
        # Allow a difference of 1: a value exactly on a grey level boundary may floor either way.
        assert (
            np.abs(
                brute_force.read_png(image.raster_png) - expected[image.map_id]
            ).max()
            <= 1
        )


def test_unrenderable_maps_are_retained_with_null_image(images, inputs):
    assert len(images) == inputs.table("stored_maps").count()
    assert {
        image.map_id for image in images if not image.has_image
    } == UNRENDERABLE_MAP_IDS
    assert all(image.has_image == (image.raster_png is not None) for image in images)


def test_saturated_dies_are_counted_with_or_without_an_image(
    spark, odd_dir, dies_by_map
):
    for image in pictures.rasterize_fixed_bounds(spark, odd_dir).collect():
        values = np.array(list(dies_by_map.get(image.map_id, {0: 0}).values()))
        assert image.saturated_dies == (np.abs(values - np.median(values)) > 2).sum()


def test_composite_is_pixelwise_mean_per_chip(spark, odd_dir, images):
    composites = pictures.composite_images(spark, odd_dir).toArrow().to_pandas()
    rendered = [image for image in images if image.has_image]
    assert set(composites.chip) == {image.chip for image in rendered}
    for chip, pixels in composites.sort_values(["pixel_row", "pixel_col"]).groupby(
        "chip"
    ):
        rasters = [
            brute_force.read_png(image.raster_png)
            for image in rendered
            if image.chip == chip
        ]
        assert set(pixels.images) == {len(rasters)}
        np.testing.assert_allclose(pixels.mean_level, np.mean(rasters, axis=0).ravel())


def test_exported_pngs_match_quantized_dies(spark, odd_dir, dies_by_map):
    expected = pixels_to_images(pictures.quantize_cells(spark, odd_dir), (500, 500))
    exported = pictures.export_png(spark, odd_dir).collect()
    assert {row.map_id for row in exported} == set(dies_by_map) - {-5, -6}
    for row in exported:
        raster = brute_force.read_png(row.png)
        assert raster.shape == (row.height, row.width)
        assert (raster == expected[row.map_id][: row.height, : row.width]).all()
        assert (row.lit_pixels, row.level_sum) == (
            (raster > 0).sum(),
            expected[row.map_id].sum(),
        )


def test_rerunning_export_leaves_one_complete_file_per_map(spark, namespace, tmp_path):
    chips = ["Alder", "../a b", ""]
    limits_df = make_df(
        spark, [LIMITS[0] | {"chip": chip} for chip in chips], CHIP_LIMITS_SCHEMA
    )
    maps_df = make_df(
        spark,
        [make_stored_map(n, CORNERS, chip) for n, chip in enumerate(chips)],
        STORED_MAPS_SCHEMA,
    )
    output_dir = tmp_path / "wafer pictures"
    export_images(namespace, maps_df, limits_df, str(output_dir))
    (output_dir / "Alder" / "0.png").write_bytes(b"")
    pngs = dict(
        collect_sorted_rows(
            export_images(namespace, maps_df, limits_df, str(output_dir)),
            "map_id",
            "png",
        )
    )

    manifest = collect_sorted_rows(namespace.read(EXPORT_MANIFEST), "map_id", "file")
    files = {map_id: Path(file.removeprefix("file:")) for map_id, file in manifest}
    assert {path for path in tmp_path.rglob("*") if path.is_file()} == set(
        files.values()
    )
    assert {path.parent.parent for path in files.values()} == {output_dir}
    assert {map_id: path.read_bytes() for map_id, path in files.items()} == pngs


def test_holdout_error_is_zero_for_planar_data(spark):
    plane = [(x, y, 2.0 * x - y) for x in range(7) for y in range(7)]
    with_outlier = [(x, y, value + 8 * ((x, y) == (2, 1))) for x, y, value in plane]
    rows = [
        make_stored_map(n, dies)
        for n, dies in enumerate((plane, with_outlier, plane[:7], plane[:4]))
    ]
    assert collect_sorted_rows(
        compute_interpolation_error(archive(spark, rows), KEY)
    ) == [
        (0, 9, 9, 0, 0),
        (1, 9, 9, pytest.approx(8 / 9), 8),
        (2, 1, 0, None, None),
    ]


def test_holdout_error_is_within_brute_force_bounds(spark, odd_dir, dies_by_map):
    dies = dies_by_map[-9]
    holdout = sorted(dies, key=lambda position: position[::-1])[4::5]
    triangles = brute_force.delaunay_triangles(list(dies.keys() - set(holdout)))
    candidates = {
        die: brute_force.get_interpolation_candidates(dies, triangles, die)
        for die in holdout
    }
    errors = [
        np.abs(np.array(values) - dies[die])
        for die, values in candidates.items()
        if values
    ]
    row = pictures.interpolation_error(spark, odd_dir).where("map_id = -9").first()
    assert (row.held_out, row.covered) == (len(holdout), len(errors))
    lower, upper = (
        np.mean([agg_func(error) for error in errors]) for agg_func in (min, max)
    )
    assert lower - 1e-9 <= row.mean_error <= upper + 1e-9
