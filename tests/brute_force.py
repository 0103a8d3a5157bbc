"""Brute-force reference implementations of the geometry routines, using exact arithmetic."""

import math
import struct
import zlib
from fractions import Fraction
from itertools import combinations

import numpy as np


def signed_double_area(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def has_empty_circumcircle(vertices, points):
    """Return True if no point lies strictly inside the triangle's circumcircle."""
    a, b, c = vertices
    b = (b[0] - a[0], b[1] - a[1])
    c = (c[0] - a[0], c[1] - a[1])
    bb = b[0] ** 2 + b[1] ** 2
    cc = c[0] ** 2 + c[1] ** 2
    scale = 2 * signed_double_area((0, 0), b, c)
    x = Fraction(c[1] * bb - b[1] * cc, scale)
    y = Fraction(b[0] * cc - c[0] * bb, scale)
    return all(
        (p[0] - a[0] - x) ** 2 + (p[1] - a[1] - y) ** 2 >= x * x + y * y for p in points
    )


def delaunay_triangles(points):
    """Return every triangle that belongs to at least one Delaunay triangulation."""
    triangles = (
        vertices
        for vertices in combinations(points, 3)
        if signed_double_area(*vertices)
    )
    return [
        vertices for vertices in triangles if has_empty_circumcircle(vertices, points)
    ]


def hull_edges(points):
    """Return the counterclockwise edges between consecutive points on the convex hull."""

    def invalidates_edge(a, b, p):
        return signed_double_area(a, b, p) < 0 or (
            signed_double_area(a, b, p) == 0 and min(a, b) < p < max(a, b)
        )

    pairs = ((a, b) for a in points for b in points if a != b)
    return [
        (a, b) for a, b in pairs if not any(invalidates_edge(a, b, p) for p in points)
    ]


def get_interpolation_candidates(dies, triangles, cell):
    """Return one interpolated value per triangle covering the cell (empty outside the hull)."""
    values = []
    for a, b, c in triangles:
        weights = [
            signed_double_area(*edge, cell) / signed_double_area(a, b, c)
            for edge in ((b, c), (c, a), (a, b))
        ]
        if min(weights) >= 0:
            values.append(np.dot(weights, [dies[a], dies[b], dies[c]]))
    return values


def resize_line(pixels, size):
    half = Fraction(1, 2)
    scale = Fraction(len(pixels), size)
    resized = []
    for i in range(size):
        distances = (abs(j + half - (i + half) * scale) for j in range(len(pixels)))
        weights = [max(0, 1 - distance / max(scale, 1)) for distance in distances]
        total = sum(
            weight * int(pixel) for weight, pixel in zip(weights, pixels, strict=True)
        )
        resized.append(math.floor(total / sum(weights) + half))
    return resized


def read_png(png):
    """Decode an 8-bit greyscale PNG, verifying each chunk's checksum."""
    assert png[:8] == bytes([137, 80, 78, 71, 13, 10, 26, 10])
    chunks, offset = {}, 8
    while offset < len(png):
        (length,) = struct.unpack_from(">I", png, offset)
        body = png[offset + 4 : offset + 8 + length]
        assert struct.unpack_from(">I", png, offset + 8 + length) == (zlib.crc32(body),)
        chunks[body[:4]] = body[4:]
        offset += length + 12
    assert list(chunks) == [b"IHDR", b"IDAT", b"IEND"]
    width, height, *format_fields = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    assert format_fields == [8, 0, 0, 0, 0]
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )
    rows = [np.zeros(width, int)]
    for scanline in scanlines:
        rows.append((scanline[1:] + {0: 0, 2: rows[-1]}[scanline[0]]) % 256)
    return np.array(rows[1:])
