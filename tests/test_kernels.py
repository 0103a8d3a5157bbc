"""Tests for the NumPy kernels against brute-force reference implementations."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tests import brute_force
from waferline.kernels import raster
from waferline.kernels.delaunay import triangulate
from waferline.kernels.lattice import fill_holes, polish, label_connected_components
from waferline.kernels.png import decode_png, encode_png
from waferline.kernels.raster import rasterize_grid, interpolate_at, resize

settings.register_profile("kernels", deadline=None, derandomize=True, database=None)
settings.load_profile("kernels")

SMALL_COORD_STRATEGY = st.integers(-3, 6)
COORD_STRATEGY = st.one_of(SMALL_COORD_STRATEGY, st.integers(-(2**31), 2**31 - 1))
IMAGE_STRATEGY = arrays(np.uint8, array_shapes(min_dims=2, max_dims=2, max_side=12))
NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]


def maps(coord_strategy=SMALL_COORD_STRATEGY, least=0, most=14):
    positions = st.tuples(coord_strategy, coord_strategy)
    return st.dictionaries(
        positions, st.floats(-0.5, 1.5), min_size=least, max_size=most
    )


def fields(dies):
    positions = np.array(sorted(dies), np.int32).reshape(-1, 2)
    return *positions.T, np.array([dies[position] for position in sorted(dies)], float)


@given(st.one_of(maps(most=40), maps(COORD_STRATEGY)))
@settings(max_examples=300)
def test_triangulation_is_delaunay_and_covers_convex_hull(dies):
    positions = sorted(dies)
    triangles = [[positions[i] for i in row] for row in triangulate(*fields(dies)[:2])]
    if not any(
        brute_force.signed_double_area(positions[0], positions[-1], p)
        for p in positions
    ):
        assert triangles == []
        return
    assert all(brute_force.signed_double_area(*vertices) > 0 for vertices in triangles)
    assert all(
        brute_force.has_empty_circumcircle(vertices, positions)
        for vertices in triangles
    )
    edges = Counter(
        (vertices[n - 1], vertices[n]) for vertices in triangles for n in range(3)
    )
    hull = brute_force.hull_edges(positions)
    assert max(edges.values()) == 1
    assert {(a, b) for a, b in edges if (b, a) not in edges} == set(hull)
    assert len(triangles) == 2 * len(positions) - 2 - len(hull)


@given(maps())
def test_interpolation_matches_brute_force_delaunay(dies):
    triangles = brute_force.delaunay_triangles(list(dies))
    cells = [(x, y) for y in range(-1, 5) for x in range(-2, 6)]
    interpolated = interpolate_at(*fields(dies), *np.array(cells).T)
    image = rasterize_grid(*fields(dies), -2, 5, -1, 4)
    assert (image is None) == (not triangles)
    for index, cell in enumerate(cells):
        candidates = brute_force.get_interpolation_candidates(dies, triangles, cell)
        assert np.isnan(interpolated[index]) == (not candidates)
        assert (
            not candidates
            or np.isclose(candidates, interpolated[index], atol=1e-9).any()
        )
        if triangles:
            intensity = 255 * np.clip(np.nan_to_num(interpolated[index]), 0, 1)
            assert image.flat[index] in (int(intensity - 1e-6), int(intensity + 1e-6))


@given(IMAGE_STRATEGY, st.integers(1, 15))
def test_resize_matches_exact_triangle_filter(image, size):
    resized_rows = np.array([brute_force.resize_line(row, size) for row in image])
    expected = np.array(
        [brute_force.resize_line(column, size) for column in resized_rows.T]
    ).T
    assert (resize(image, size) == expected).all()


@pytest.mark.parametrize(("length", "size"), [(445, 256), (106, 256), (900, 8)])
def test_resize_is_exact_for_long_lines(length, size):
    line = np.random.default_rng(0).integers(256, size=length, dtype=np.uint8)
    assert resize(line[None], size)[0].tolist() == brute_force.resize_line(line, size)


@pytest.mark.parametrize("shape", [(90, 17), (3, 41), (41, 200)])
def test_resize_is_exact_across_row_chunks(shape):
    image = np.random.default_rng(0).integers(256, size=shape, dtype=np.uint8)
    resized_rows = np.array([brute_force.resize_line(row, 41) for row in image])
    expected = np.array(
        [brute_force.resize_line(column, 41) for column in resized_rows.T]
    ).T
    assert (resize(image, 41) == expected).all()


def test_chunked_rasterization_computes_spans_once(monkeypatch):
    rng = np.random.default_rng(0)
    x, y = np.divmod(np.sort(rng.choice(50 * 40, 80, replace=False)), 40)
    raster_args = x, y, rng.random(80), 2, 45, -3, 35
    expected = rasterize_grid(*raster_args)
    calls = []
    original_spans = raster._spans

    def spy_spans(*args):
        calls.append(args)
        return original_spans(*args)

    monkeypatch.setattr(raster, "_spans", spy_spans)
    monkeypatch.setattr(raster, "_CELLS_AT_ONCE", 100)
    assert (rasterize_grid(*raster_args) == expected).all()
    assert len(calls) == 1


def test_resize_widens_filter_when_downsampling():
    assert resize(np.uint8([[0, 255]]), 4)[0].tolist() == [0, 64, 191, 255]
    assert resize(np.uint8([[0, 70, 140, 210]]), 2)[0].tolist() == [50, 160]


@given(IMAGE_STRATEGY)
def test_png_round_trip(image):
    png = encode_png(image)
    assert (brute_force.read_png(png) == image).all()
    assert (decode_png(png) == image).all()


def test_decode_png_rejects_invalid_bytes():
    with pytest.raises(ValueError):
        decode_png(bytes(100))


@given(maps(most=50))
def test_connected_components_match_flood_fill(dies):
    positions = sorted(dies)
    for position, root in zip(
        positions, label_connected_components(*fields(dies)[:2]), strict=True
    ):
        component, frontier = set(), {position}
        while frontier:
            component |= frontier
            frontier = {
                (x + dx, y + dy) for x, y in frontier for dx, dy in NEIGHBOUR_OFFSETS
            } & dies.keys() - component
        assert positions[root] == min(component)


def test_long_serpentine_path_is_single_component():
    rows = {(x, y): 0 for y in range(0, 200, 2) for x in range(200)}
    links = {(199 * (y % 4 == 1), y): 0 for y in range(1, 199, 2)}
    assert not label_connected_components(*fields(rows | links)[:2]).any()


@given(st.one_of(maps(), maps(least=30, most=70)))
def test_fill_holes_matches_iterative_neighbour_mean(dies):
    known, expected = dict(dies), {}
    grid = {(x, y) for x in range(-2, 6) for y in range(-1, 5)}
    for iteration in (1, 2, 3):
        previous = dict(known)
        for x, y in grid - previous.keys():
            values = [
                previous[x + dx, y + dy]
                for dx, dy in NEIGHBOUR_OFFSETS
                if (x + dx, y + dy) in previous
            ]
            if len(values) >= 4:
                known[x, y] = expected[x, y, iteration] = np.mean(values)
    filled = zip(
        *fill_holes(*fields(dies), -2, 5, -1, 4, support=4, rounds=3), strict=True
    )
    assert {
        (x, y, iteration): value for x, y, iteration, value in filled
    } == pytest.approx(expected)


def test_median_polish_recovers_row_and_column_effects():
    dies = {
        (x, y): 40 + 3 * (y == 1) - 2 * (x == 4) for x in range(5) for y in range(5)
    }
    effects = zip(*polish(*fields(dies), sweeps=5), strict=True)
    assert [effect for effect in effects if effect[3]] == [
        ("row", 1, 5, 3),
        ("column", 4, 5, -2),
    ]
