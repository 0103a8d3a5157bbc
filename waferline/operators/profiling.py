"""Data quality reports for the input tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    first,
    forall,
    get,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from waferline.functions.arrays import array_mean, bind
from waferline.functions.geometry import is_on_grid
from waferline.functions.instants import (
    elapsed_microseconds,
    elapsed_hours,
    to_microseconds,
)
from waferline.functions.numeric import is_finite
from waferline.operators.joins import attach_chip_limits, broadcast_if_small
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL
from waferline.settings import LATENESS_LIMIT, Selection

# Inclusive upper bounds of the ingestion delay bands; anything above the last is "late".
DELAY_BANDS = {
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(days=7),
    "month": LATENESS_LIMIT,
}
# Maximum absolute difference between a reported statistic and the one recomputed from its map.
STATISTIC_TOLERANCE = 0.001
DUPLICATE = "repeated"


def is_late() -> Column:
    """Return whether a row arrived after the lateness limit, or null if it has no start time."""
    return elapsed_microseconds(START_TIME_COL, "ingested_at") > to_microseconds(
        LATENESS_LIMIT
    )


def selection_funnel(
    measurements: DataFrame, rules: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Count each product's rows by the first selection filter they fail, or as ``kept``."""
    process = selection.process
    suffix = selection.series_suffix
    since = selection.earliest_start
    outcome = _first_failure(
        no_value=col("value_real").isNotNull(),
        product=col("wanted_name").isNotNull(),
        process=lit(process is None) | (col("process") == process),
        suffix=lit(suffix is None) | (col("series_suffix") == suffix),
        measurement_name=col("measurement_name") == col("wanted_name"),
        start_time=lit(since is None) | (col(START_TIME_COL) >= lit(since)),
    )
    expected_names = rules.select(
        "product", col("measurement_name").alias("wanted_name")
    )
    product_total = F.sum("row_count").over(Window.partitionBy("product"))
    return (
        measurements.join(broadcast_if_small(expected_names), "product", "left")
        .groupBy("product", coalesce(outcome, lit("kept")).alias("outcome"))
        .agg(count("*").alias("row_count"))
        .withColumn("product_share", col("row_count") / product_total)
    )


def source_profile(measurements: DataFrame) -> DataFrame:
    """Profile nulls, non-finite values and duplicates per product, process and measurement."""
    value = col("value_real")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def count_any_null(*columns: str) -> Column:
        return count_where(greatest(lit(False), *(isnull(name) for name in columns)))

    return (
        measurements.groupBy(*measurements.drop("ingested_at").columns)
        .count()
        .groupBy("product", "process", "measurement_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_any_null("value_real").alias("null_values"),
            count_where(value.isNotNull() & ~is_finite(value)).alias(
                "nonfinite_values"
            ),
            count_any_null("x_input_substrate", "y_input_substrate").alias(
                "no_position"
            ),
            count_any_null(
                "input_substrate_name", "measurement_session", "measurement_series"
            ).alias("no_key"),
            count_any_null(START_TIME_COL).alias("no_start"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            F.min(when(is_finite(value), value)).alias("min_value"),
            F.max(when(is_finite(value), value)).alias("max_value"),
        )
    )


def audit_features(features: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id`` and list failed checks in ``problems`` (empty if valid)."""

    def is_mismatch(column: str, actual: Column) -> Column:
        reported = col(column)
        is_invalid = ~is_finite(reported) | (
            F.abs(reported - actual) > STATISTIC_TOLERANCE
        )
        return actual.isNotNull() & is_invalid

    def find_problems(values: Column) -> Column:
        die_count = coalesce(array_size("wafer_map"), lit(0))
        is_normalized = forall("wafer_map_normalized", lambda die: die.rh.between(0, 1))
        checks = {
            DUPLICATE: col("copies") > 1,
            "no_substrate": isnull("substrate_id"),
            "no_values": get(values, 0).isNull(),
            "count": ~col("measurement_count").eqNullSafe(die_count),
            "min": is_mismatch("min_value", array_min(values)),
            "max": is_mismatch("max_value", array_max(values)),
            "mean": is_mismatch("mean_value", array_mean(values)),
            "scale": ~is_normalized.eqNullSafe(True),
        }
        return array_compact(
            array(*(when(failed, name) for name, failed in checks.items()))
        )

    return (
        features.groupBy("record_id")
        .agg(
            first(struct(*features.columns)).alias("record"), count("*").alias("copies")
        )
        .select("record.*", "copies")
        .withColumn(
            "problems", bind(F.filter("wafer_map.rh", is_finite), find_problems)
        )
        .drop("copies")
    )


def with_rejection_reason(points: DataFrame, limits: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each point's first failed check, or null if it is valid."""
    x = col("x")
    y = col("y")
    value = col(VALUE_COL)
    reason = _first_failure(
        no_start=col(START_TIME_COL).isNotNull(),
        no_value=value.isNotNull(),
        not_finite=is_finite(value),
        no_position=x.isNotNull() & y.isNotNull(),
        off_grid=is_on_grid(x, y),
        late=~is_late(),
    )
    return attach_chip_limits(points, limits).select(
        *points.columns, reason.alias("reason")
    )


def arrival_lateness(points: DataFrame) -> DataFrame:
    """Return reading counts, map counts and the maximum delay per chip and ingestion delay band."""
    delay = elapsed_microseconds(START_TIME_COL, "ingested_at")
    band = when(delay < 0, "early")
    for name, upper_bound in DELAY_BANDS.items():
        band = band.when(delay <= to_microseconds(upper_bound), name)
    return (
        points.groupBy(*MAP_KEY, band.otherwise("late").alias("delay_band"))
        .agg(
            count("*").alias("rows"),
            F.max(elapsed_hours(START_TIME_COL, "ingested_at")).alias("hours"),
        )
        .groupBy("chip", "delay_band")
        .agg(
            F.sum("rows").alias("readings"),
            count("*").alias("maps"),
            F.max("hours").alias("max_delay_hours"),
        )
    )


def observed_chip_extent(points: DataFrame, limits: DataFrame) -> DataFrame:
    """Return each chip's observed bounding box and off-grid counts (null if it has no limits)."""
    positions = (
        points.dropna(subset=["chip", "x", "y"]).groupBy("chip", "x", "y").count()
    )
    off_grid = (~is_on_grid(col("x"), col("y"))).cast("long")
    return (
        attach_chip_limits(positions, limits)
        .groupBy("chip")
        .agg(
            F.min("x").alias("seen_xmin"),
            F.max("x").alias("seen_xmax"),
            F.min("y").alias("seen_ymin"),
            F.max("y").alias("seen_ymax"),
            count("*").alias("positions"),
            F.sum(off_grid).alias("positions_outside"),
            F.sum(off_grid * col("count")).alias("rows_outside"),
        )
    )


def _first_failure(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return coalesce(
        *(when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
