"""Expressions over a ``wafer_map`` column: an array of ``(x, y, rh)`` entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    concat,
    get,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from waferline.functions.arrays import array_median, bind
from waferline.functions.numeric import is_finite, rescale
from waferline.schema import WAFER_MAP_TYPE
from waferline.settings import Bounds


def make_entry(x: Column, y: Column, value: Column) -> Column:
    """Build an ``(x, y, rh)`` wafer map entry."""
    return struct(x.alias("x"), y.alias("y"), value.alias("rh"))


def entries_or_empty(entries: Column) -> Column:
    """Replace a null wafer map with an empty array."""
    return coalesce(entries, array().cast(WAFER_MAP_TYPE))


def pack_dies(dies: Column) -> Column:
    """Convert dies to a struct of arrays, which greatly reduces shuffle size."""
    return make_entry(dies.x, dies.y, dies.rh)


def unpack_dies(packed: Column) -> Column:
    """Convert the output of ``pack_dies`` back to an array of structs."""
    return arrays_zip(packed.x.alias("x"), packed.y.alias("y"), packed.rh.alias("rh"))


def is_valid_reading(x: Column, y: Column, value: Column) -> Column:
    """Check that a reading has non-null coordinates and a finite value."""
    return x.isNotNull() & y.isNotNull() & is_finite(value)


def max_per_position(entries: Column) -> Column:
    """Keep each position's largest entry (NaN is largest), ordered by x, then y."""

    def keep_last_per_position(sorted_entries: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            next_entry = get(sorted_entries, index + 1)
            same_position = next_entry.x.eqNullSafe(entry.x) & next_entry.y.eqNullSafe(
                entry.y
            )
            return next_entry.isNull() | ~same_position

        return F.filter(sorted_entries, is_last)

    return bind(sort_array(entries), keep_last_per_position)


def get_valid_dies(entries: Column) -> Column:
    """Return valid entries, deduplicated by position. A null map yields an empty array."""
    valid = F.filter(
        entries_or_empty(entries), lambda die: is_valid_reading(die.x, die.y, die.rh)
    )
    return max_per_position(valid)


def position_lookup(dies: Column) -> Column:
    """Build a Spark map from ``(x, y)`` to die value for point lookups."""
    return map_from_entries(
        transform(
            dies, lambda die: struct(struct(die.x.alias("x"), die.y.alias("y")), die.rh)
        )
    )


def entries_to_position_lookup(entries: Column) -> Column:
    """Convert stored entries to a ``position_lookup`` that renders the same image.

    Each position keeps its largest finite value, falling back to its largest non-finite value.
    A null map stays null.
    """

    def to_sort_key(entry: Column) -> Column:
        position = entry.x.alias("x"), entry.y.alias("y")
        return struct(
            *position, is_finite(entry.rh).alias("finite"), entry.rh.alias("rh")
        )

    return position_lookup(
        max_per_position(transform(array_compact(entries), to_sort_key))
    )


def die_differences(earlier: Column, later: Column) -> Column:
    """Compute ``later - earlier`` at each position present in both maps.

    Sorting the concatenated maps makes dies at the same position adjacent.
    """

    def apply_sign(dies: Column, sign: int) -> Column:
        return transform(
            dies,
            lambda d: struct(d.x.alias("x"), d.y.alias("y"), (sign * d.rh).alias("rh")),
        )

    def sum_matching_pairs(dies: Column) -> Column:
        def sum_with_next(die: Column, index: Column) -> Column:
            next_die = get(dies, index + 1)
            return when(
                (next_die.x == die.x) & (next_die.y == die.y), die.rh + next_die.rh
            )

        return array_compact(transform(dies, sum_with_next))

    return bind(
        sort_array(concat(apply_sign(earlier, -1), apply_sign(later, 1))),
        sum_matching_pairs,
    )


def value_scale(dies: Column, bounds: Bounds = Bounds()) -> Column:
    """Compute the struct of parameters that ``apply_scale`` uses to scale a map to 0..1."""

    def build_scale(values: Column, center: Column) -> Column:
        low = (
            array_min(values) - center if bounds.low is None else lit(float(bounds.low))
        )
        high = (
            array_max(values) - center
            if bounds.high is None
            else lit(float(bounds.high))
        )
        return struct(center.alias("center"), low.alias("low"), high.alias("high"))

    # The median cancels out in min-max scaling, so skip it to avoid sorting the values.
    center = lit(0.0) if bounds == Bounds() else array_median(dies.rh)
    return bind(center, lambda bound_center: build_scale(dies.rh, bound_center))


def apply_scale(value: Column, scale: Column) -> Column:
    """Centre and scale a value using the parameters from ``value_scale``."""
    return rescale(value - scale.center, scale.low, scale.high)


def normalize_map(dies: Column, bounds: Bounds = Bounds()) -> Column:
    """Centre die values on the median and scale them using ``bounds``."""
    return bind(
        value_scale(dies, bounds),
        lambda scale: transform(
            dies, lambda die: make_entry(die.x, die.y, apply_scale(die.rh, scale))
        ),
    )
