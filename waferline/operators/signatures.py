"""Zone signatures: 64-dimensional feature vectors of maps, independent of probing density."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    zip_with,
)

from waferline.functions.arrays import array_sum
from waferline.functions.geometry import grid_size, is_on_grid
from waferline.functions.numeric import clamp, integer_divide
from waferline.operators.joins import attach_chip_limits
from waferline.operators.normalize import center_by_median
from waferline.schema import LIMIT_COLUMNS, MAP_KEY, VALUE_COL

ZONES_PER_SIDE = 8
ZONES = ZONES_PER_SIDE**2
# Clip deviations to this magnitude so that a dead die does not dominate its zone's mean.
DEVIATION_CLIP = 10.0


def compute_map_signatures(
    maps: DataFrame, limits: DataFrame, key_cols: Sequence[str] = MAP_KEY
) -> DataFrame:
    """Compute the signature of each map that has at least one die on its chip's grid.

    ``signature`` holds each zone's mean deviation from the map's median in row-major order, with 0
    for empty zones. ``zone_dies`` counts dies per zone and ``spread`` is the range of die values.
    Off-grid dies contribute only to the median.
    """

    def zone_index(axis: str) -> Column:
        return integer_divide(
            ZONES_PER_SIDE * (col(axis) - col(f"{axis}min")), grid_size(axis)
        )

    def to_dense_array(field: str) -> Column:
        zone_ids = sequence(lit(0), lit(ZONES - 1))
        return transform(
            zone_ids, lambda zone: coalesce(col("zones")[zone][field], lit(0))
        )

    zone_stats = (
        center_by_median(
            attach_chip_limits(maps, limits, required=True), [*key_cols, *LIMIT_COLUMNS]
        )
        .filter(is_on_grid(col("x"), col("y")))
        .groupBy(
            *key_cols,
            (zone_index("y") * ZONES_PER_SIDE + zone_index("x"))
            .cast("int")
            .alias("zone"),
        )
        .agg(
            count("*").alias("dies"),
            avg(clamp(col("centered_value"), -DEVIATION_CLIP, DEVIATION_CLIP)).alias(
                "mean"
            ),
            F.min(VALUE_COL).alias("low"),
            F.max(VALUE_COL).alias("high"),
        )
    )
    stats_by_zone = map_from_entries(
        collect_list(struct("zone", struct("dies", "mean")))
    )
    return (
        zone_stats.groupBy(*key_cols)
        .agg(
            stats_by_zone.alias("zones"), (F.max("high") - F.min("low")).alias("spread")
        )
        .withColumns(
            {"signature": to_dense_array("mean"), "zone_dies": to_dense_array("dies")}
        )
        .drop("zones")
    )


def explode_signatures(
    signatures: DataFrame, key_cols: Sequence[str] = MAP_KEY
) -> DataFrame:
    """Explode signatures into one row per map and zone."""
    zone = col("zone")
    return signatures.select(
        "*", posexplode("signature").alias("zone", "zone_value")
    ).select(
        *key_cols,
        integer_divide(zone, ZONES_PER_SIDE).cast("int").alias("zone_row"),
        (zone % ZONES_PER_SIDE).alias("zone_col"),
        col("zone_dies")[zone].alias("dies"),
        "zone_value",
    )


def signature_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two signatures."""
    return sqrt(array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))
