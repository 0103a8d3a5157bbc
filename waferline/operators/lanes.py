"""Salted aggregation of readings by die and by map, with task size independent of input size.

Most dies have a single reading, so map-side aggregation saves nothing and holds a whole input split
in memory. Readings are therefore shuffled first, by map key plus a salt derived from the position.
Each map has one salt bucket per core. This spreads out skewed maps while co-locating enough of each
map for its key to compress well, regardless of the number of partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from waferline.functions.wafer_map import pack_dies, unpack_dies
from waferline.schema import MAP_KEY

SALT = "_lane"


def compute_salt(points: DataFrame) -> Column:
    """Return each point's salt bucket within its map, based on a hash of its position."""
    return pmod(
        xxhash64("y", "x"), lit(points.sparkSession.sparkContext.defaultParallelism)
    )


def repartition_with_salt(
    points: DataFrame, num_partitions: int, key: Sequence[str] = MAP_KEY
) -> DataFrame:
    """Repartition by salted key and add it as ``SALT``. Grouping on it needs no further shuffle."""
    salted_key = xxhash64(*key, compute_salt(points))
    # Recompute the salted key after repartitioning to keep it out of the shuffle data.
    return points.repartition(num_partitions, salted_key).withColumn(SALT, salted_key)


def salted_sort_key() -> Column:
    """Build a numeric sort prefix from the salt and position to avoid most string comparisons.

    It keeps each salt bucket contiguous and its dies nearly sorted, so collecting them is cheap.
    Prefixes can collide, so they must not be used in place of the die key.
    """
    x, y = (coalesce(col(axis).bitwiseAND(0xFFF), lit(0)) for axis in "xy")
    return shiftleft(shiftright(SALT, 24), 24).bitwiseOR(shiftleft(x, 12)).bitwiseOR(y)


def aggregate_salted_positions(
    points: DataFrame,
    num_partitions: int,
    *aggregates: Column,
    key: Sequence[str] = MAP_KEY,
    of_text: bool = False,
) -> DataFrame:
    """Aggregate points by map and position, leaving the result partitioned by ``SALT``.

    Set ``of_text`` for string aggregates: they force a sort, which ``salted_sort_key`` speeds up.
    """
    # Grouping by one struct takes about 20% less time than grouping by its five string columns.
    group_cols = [salted_sort_key()] * of_text + [SALT, "map", "x", "y"]
    salted_points = repartition_with_salt(points, num_partitions, key).withColumn(
        "map", struct(*key)
    )
    positions = salted_points.groupBy(*group_cols).agg(*aggregates)
    return positions.select(
        SALT, "map.*", "x", "y", *positions.columns[len(group_cols) :]
    )


def collect_salted_dies(
    dies: DataFrame,
    num_partitions: int,
    entries: Mapping[str, Column],
    agg_functions: Mapping[str, Callable[[str], Column]],
    key: Sequence[str] = MAP_KEY,
) -> DataFrame:
    """Collect salted dies into one row per map, with a sorted array for each of ``entries``.

    ``agg_functions`` maps column names to aggregates, which must also be able to merge their own
    partial results (e.g. sum or min). Each salt bucket is shuffled as a single row.
    """
    aggregates = [agg_fn(name).alias(name) for name, agg_fn in agg_functions.items()]
    packed_arrays = (
        pack_dies(collect_list(entry)).alias(name) for name, entry in entries.items()
    )
    partials = (
        dies.groupBy(SALT, *key)
        .agg(*packed_arrays, *aggregates)
        .repartition(num_partitions, *key)
    )
    merged_arrays = (
        sort_array(flatten(collect_list(unpack_dies(col(name))))).alias(name)
        for name in entries
    )
    return partials.groupBy(*key).agg(*merged_arrays, *aggregates)
