"""PNG encoding and decoding for 8-bit greyscale images (RFC 2083)."""

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_HEADER_FORMAT = ">IIBBBBB"
# The Up filter stores the difference from the previous row, so smooth images compress well.
_FILTER_UP = 2


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode a 2D uint8 array as a greyscale PNG."""
    height, width = pixels.shape
    rows = np.full((height, width + 1), _FILTER_UP, np.uint8)
    rows[:, 1:] = pixels
    rows[1:, 1:] -= pixels[:-1]
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return (
        _SIGNATURE
        + _encode_chunk(
            b"IHDR", struct.pack(_HEADER_FORMAT, width, height, 8, 0, 0, 0, 0)
        )
        + _encode_chunk(b"IDAT", compressor.compress(rows) + compressor.flush())
        + _encode_chunk(b"IEND", b"")
    )


def decode_png(png: bytes) -> np.ndarray:
    """Decode an image written by ``encode_png``."""
    width, height, *format_fields = struct.unpack_from(_HEADER_FORMAT, png, 16)
    length, chunk_type = struct.unpack_from(">I4s", png, 33)
    if (
        png.startswith(_SIGNATURE)
        and format_fields == [8, 0, 0, 0, 0]
        and chunk_type == b"IDAT"
    ):
        rows = np.frombuffer(zlib.decompress(png[41 : 41 + length]), np.uint8)
        rows = rows.reshape(height, width + 1)
        if (rows[:, 0] == _FILTER_UP).all():
            return np.cumsum(rows[:, 1:], axis=0, dtype=np.uint8)
    raise ValueError("not a wafer image written by this library")


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )
