"""Select the source rows for wafer maps. All operators also support streaming DataFrames."""

from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from waferline.functions.wafer_map import is_valid_reading
from waferline.operators.joins import broadcast_if_small
from waferline.schema import START_TIME_COL, VALUE_COL
from waferline.settings import Selection

# Maximum number of rules to inline as a scan filter before falling back to a join.
MAX_INLINE_RULES = 64


def drop_missing_values(measurements: DataFrame) -> DataFrame:
    """Drop rows with a null value. NaN and infinite values are kept."""
    return measurements.filter(col("value_real").isNotNull())


def filter_products(measurements: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep rows whose product has a rule."""
    return _semi_join(measurements, rules.select("product"))


def filter_process_step(
    measurements: DataFrame, process: str | None, series_suffix: str | None
) -> DataFrame:
    """Filter rows by process and series suffix; ``None`` disables the corresponding filter."""
    for column, expected in (("process", process), ("series_suffix", series_suffix)):
        if expected is not None:
            measurements = measurements.filter(col(column) == expected)
    return measurements


def filter_since(measurements: DataFrame, earliest_start: datetime | None) -> DataFrame:
    """Keep rows with a start time >= ``earliest_start``; ``None`` keeps all, including nulls."""
    if earliest_start is None:
        return measurements
    return measurements.filter(col(START_TIME_COL) >= lit(earliest_start))


def match_product_measurement(measurements: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep rows whose product and measurement name match a rule."""
    return _semi_join(measurements, rules.select("product", "measurement_name"))


def project_points(measurements: DataFrame) -> DataFrame:
    """Rename source columns to match the silver layer schema."""
    return measurements.withColumnsRenamed(
        {
            "input_substrate_name": "wafer_nr",
            "product": "chip",
            "x_input_substrate": "x",
            "y_input_substrate": "y",
            "value_real": VALUE_COL,
        }
    )


def select_points(
    measurements: DataFrame, rules: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Apply all selection filters and return points. A null in a filtered column drops the row."""
    filtered = drop_missing_values(measurements)
    filtered = filter_process_step(filtered, selection.process, selection.series_suffix)
    filtered = filter_since(filtered, selection.earliest_start)
    return project_points(match_product_measurement(filtered, rules))


def filter_usable_points(points: DataFrame) -> DataFrame:
    """Keep points that are usable for analysis: those with both coordinates and a finite value."""
    return points.filter(is_valid_reading(col("x"), col("y"), col(VALUE_COL)))


def _semi_join(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Semi-join with ``lookup``, inlining a small one as a filter for predicate pushdown."""
    join_keys = lookup.columns
    lookup_rows = lookup.take(MAX_INLINE_RULES + 1)
    if len(lookup_rows) > MAX_INLINE_RULES:
        return df.join(broadcast_if_small(lookup), join_keys, "left_semi").select(
            df.columns
        )
    predicates = (
        reduce(and_, (col(key) == row[key] for key in join_keys)) for row in lookup_rows
    )
    return df.filter(reduce(or_, predicates, lit(False)))
