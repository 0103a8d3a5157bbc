"""Scalar arithmetic that handles NaN, infinities and zero-width ranges."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, greatest, least, lit, when

WHITE = 255


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def rescale(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale ``low..high`` to 0..1 without clipping; return 0 if the bounds are equal."""
    return when(high == low, 0.0).otherwise((value - low) / (high - low))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to ``low..high``."""
    return least(greatest(value, lit(low)), lit(high))


def grey_level(scaled: Column) -> Column:
    """Clamp a scaled value to 0..1 and quantize it to an 8-bit grey level, rounding down."""
    return floor(clamp(scaled, 0.0, 1.0) * WHITE).cast("int")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))
