"""Contact sheets that tile the wafer images of each lot."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from waferline.functions.geometry import spans_area
from waferline.functions.numeric import integer_divide
from waferline.kernels.png import decode_png, encode_png
from waferline.operators.images import rasterize_wafermaps
from waferline.operators.joins import attach_chip_limits
from waferline.operators.ordering import add_row_numbers
from waferline.operators.yields import extract_lot
from waferline.settings import IMAGE_SIZE

_SHEET_KEY = ("chip", "lot", "sheet_no")
_SCHEMA = "chip string, lot string, sheet_no int, images int, map_ids string, sheet_png binary"


def lot_galleries(
    maps: DataFrame, limits: DataFrame, tiles_per_side: int = 5
) -> DataFrame:
    """Tile renderable maps into square sheets per chip and lot, ordered by wafer and ``map_id``.

    Maps must contain only valid dies. Maps with no wafer name are dropped; unused tiles are black.
    """

    def render_sheet(tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by("ordinal")
        sheet = np.zeros(
            (tiles_per_side, IMAGE_SIZE, tiles_per_side, IMAGE_SIZE), np.uint8
        )
        for index, png in enumerate(tiles["raster_png"].to_pylist()):
            sheet[index // tiles_per_side, :, index % tiles_per_side] = decode_png(png)
        sheet_columns = {
            "images": pa.array([len(tiles)], pa.int32()),
            "map_ids": [",".join(map(str, tiles["map_id"].to_pylist()))],
            "sheet_png": [encode_png(sheet.reshape(tiles_per_side * IMAGE_SIZE, -1))],
        }
        return pa.table({name: tiles[name][:1] for name in _SHEET_KEY} | sheet_columns)

    renderable_maps = (
        attach_chip_limits(maps, limits, required=True)
        .filter(isnotnull("wafer_nr") & spans_area(col("wafer_map")))
        .select("chip", extract_lot(col("wafer_nr")).alias("lot"), "wafer_nr", "map_id")
    )
    sheet_no = (integer_divide(col("ordinal") - 1, tiles_per_side**2) + 1).cast("int")
    numbered_maps = (
        add_row_numbers(
            renderable_maps, ["chip", "lot"], [col("wafer_nr"), col("map_id")]
        )
        .select("chip", "lot", sheet_no.alias("sheet_no"), "ordinal", "map_id")
        .join(maps.select("map_id", "wafer_map"), "map_id")
    )
    images = rasterize_wafermaps(numbered_maps, limits, ["map_id"])
    return images.groupBy(*_SHEET_KEY).applyInArrow(render_sheet, _SCHEMA)
