"""Per-row statistics over numeric array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    get,
    lit,
    shiftright,
    sort_array,
    transform,
    try_divide,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark re-evaluates expressions inside a lambda for every element, so an unbound minimum
    or sort inside ``transform`` or ``filter`` takes quadratic time.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Return the sum of ``func`` applied to each element, or 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def array_mean(values: Column) -> Column:
    """Return the mean, or null for an empty array."""
    return try_divide(array_sum(values), array_size(values))


def array_count(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the number of elements matching ``predicate``, or 0 for a null array."""
    return coalesce(array_size(F.filter(values, predicate)), lit(0)).cast("long")


def array_median(values: Column) -> Column:
    """Return the exact median (mean of the middle two for an even count), or null if empty."""

    def compute_median(sorted_values: Column) -> Column:
        count = array_size(sorted_values)
        lower = get(sorted_values, shiftright(count - 1, 1))
        upper = get(sorted_values, shiftright(count, 1))
        return lower / 2 + upper / 2

    return bind(sort_array(values), compute_median)
