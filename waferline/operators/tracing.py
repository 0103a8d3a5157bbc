"""Die traceability and map reconciliation across datasets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    transform,
    when,
)

from waferline.functions.arrays import array_count
from waferline.functions.numeric import is_finite
from waferline.functions.wafer_map import die_differences, entries_or_empty
from waferline.operators.joins import join_null_safe
from waferline.schema import MAP_KEY, VALUE_COL

_DIE_KEY = ["chip", "serial_number"]


def locate_final_test_dies(
    final_test_points: DataFrame, prober_points: DataFrame
) -> DataFrame:
    """Return the maximum finite value and the wafer location of each final-test die.

    Uses the final-test location if it is unique, falling back to a unique prober location and then
    to null. ``place_source`` records which was used.
    """
    tested_dies = (
        final_test_points.filter(is_finite(col(VALUE_COL)) & isnotnull("serial_number"))
        .groupBy(*_DIE_KEY)
        .agg(F.max(VALUE_COL).alias("final_value"), _unique_location().alias("own"))
    )
    unlocated = tested_dies.filter(isnull("own")).select(*_DIE_KEY)
    prober_locations = (
        prober_points.join(unlocated, _DIE_KEY, "left_semi")
        .groupBy(*_DIE_KEY)
        .agg(_unique_location().alias("probed"))
    )
    source = when(isnotnull("own"), "final_test").when(isnotnull("probed"), "prober")
    return (
        tested_dies.join(prober_locations, _DIE_KEY, "left")
        .withColumn("place", coalesce("own", "probed"))
        .select(
            *_DIE_KEY,
            "place.*",
            "final_value",
            source.otherwise("unplaced").alias("place_source"),
        )
    )


def reconcile_maps(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare two map tables die by die. Both must have only usable dies and one row per key."""
    source_map = col("ours")
    stored_map = col("theirs")
    differences = col("differences")
    joined = join_null_safe(
        source.select(*MAP_KEY, col("wafer_map").alias("ours")),
        stored.select(*MAP_KEY, col("wafer_map").alias("theirs")),
        MAP_KEY,
        "full",
    )
    shared = array_size(differences).cast("long")
    missing, extra = (
        array_size(entries_or_empty(side)) - shared for side in (source_map, stored_map)
    )
    changed = array_count(differences, lambda difference: difference != 0)
    outcome = (
        when(stored_map.isNull(), "not_stored")
        .when(source_map.isNull(), "no_source")
        .when(missing + extra + changed == 0, "equal")
        .otherwise("differs")
    )
    return joined.withColumn(
        "differences",
        die_differences(entries_or_empty(source_map), entries_or_empty(stored_map)),
    ).select(
        *MAP_KEY,
        outcome.alias("outcome"),
        missing.alias("missing_dies"),
        extra.alias("extra_dies"),
        changed.alias("changed_dies"),
        (shared - changed).alias("equal_dies"),
        array_max(transform(differences, lambda d: F.abs(d))).alias("max_difference"),
    )


def _unique_location() -> Column:
    """Aggregate points to their complete location, or null unless there is exactly one."""
    is_complete = isnotnull("wafer_nr") & isnotnull("x") & isnotnull("y")
    location = when(is_complete, struct("wafer_nr", "x", "y"))
    return when(F.min(location) == F.max(location), F.min(location))
