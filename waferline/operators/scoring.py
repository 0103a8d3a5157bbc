"""Gold layer transformations: scoring input, verdicts and the daily summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    desc_nulls_last,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from waferline.functions.arrays import array_mean
from waferline.functions.instants import utc_date
from waferline.functions.verdict import (
    FAIL,
    PASS,
    count_status,
    mean_score,
    quality_score,
    wafer_status,
)
from waferline.functions.wafer_map import make_entry, is_valid_reading, normalize_map
from waferline.operators.lanes import collect_salted_dies, aggregate_salted_positions
from waferline.operators.maps import (
    DuplicatePolicy,
    deduplicate_into_bundles,
    add_layer_metadata,
)
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL
from waferline.session import estimate_num_partitions
from waferline.settings import Scoring

# Each of these columns is aggregated to its minimum over a map's readings.
_METADATA_COLUMNS = ("serial_number", "series_suffix", START_TIME_COL)


def build_normalized_wafermaps(
    points: DataFrame, on_duplicate: DuplicatePolicy = "max"
) -> DataFrame:
    """Build the scoring input from usable points: raw maps, maps scaled to 0..1 and statistics.

    Statistics are computed on the raw values because the pass threshold uses the same unit.
    """
    metadata_aggs = [F.min(name).alias(name) for name in _METADATA_COLUMNS]
    num_partitions = estimate_num_partitions(points)
    bundles = deduplicate_into_bundles(
        points, num_partitions, on_duplicate, _METADATA_COLUMNS
    ).repartition(num_partitions, *MAP_KEY)
    dies = arrays_zip("x", "y", col(VALUE_COL).alias("rh"))
    wafer_map = sort_array(flatten(collect_list(dies))).alias("wafer_map")
    return build_scoring_input(bundles.groupBy(*MAP_KEY).agg(wafer_map, *metadata_aggs))


def assemble_maps_with_usable_dies(points: DataFrame) -> DataFrame:
    """Build maps from all points, each with a ``usable`` struct for ``build_scoring_input``.

    This lets a single pass feed both layers. ``usable`` is null if a map has no usable readings.
    """
    x = col("x")
    y = col("y")
    reading = col("reading")
    is_usable = is_valid_reading(x, y, col(VALUE_COL))
    num_partitions = estimate_num_partitions(points)
    dies = aggregate_salted_positions(
        points,
        num_partitions,
        F.max(VALUE_COL).alias(VALUE_COL),
        F.min(START_TIME_COL).alias(START_TIME_COL),
        F.max(when(is_usable, col(VALUE_COL))).alias("reading"),
        *(
            F.min(when(is_usable, col(name))).alias(f"usable_{name}")
            for name in _METADATA_COLUMNS
        ),
        of_text=True,
    )
    entries = {
        "wafer_map": make_entry(x, y, col(VALUE_COL)),
        "readings": when(reading.isNotNull(), make_entry(x, y, reading)),
    }
    agg_funcs = dict.fromkeys(
        [START_TIME_COL, *(f"usable_{name}" for name in _METADATA_COLUMNS)], F.min
    )
    metadata_cols = (col(f"usable_{name}").alias(name) for name in _METADATA_COLUMNS)
    usable_struct = struct(col("readings").alias("wafer_map"), *metadata_cols)
    return collect_salted_dies(dies, num_partitions, entries, agg_funcs).select(
        *MAP_KEY,
        "wafer_map",
        array_size("wafer_map").cast("long").alias("measurement_count"),
        START_TIME_COL,
        when(array_size("readings") > 0, usable_struct).alias("usable"),
    )


def build_scoring_input(maps: DataFrame) -> DataFrame:
    """Build the scoring input from usable-die maps with a serial number, suffix and start time."""
    dies = col("wafer_map")
    return maps.select(
        *MAP_KEY,
        "serial_number",
        "series_suffix",
        dies,
        normalize_map(dies).alias("wafer_map_normalized"),
        array_mean(dies.rh).alias("mean_value"),
        array_min(dies.rh).alias("min_value"),
        array_max(dies.rh).alias("max_value"),
        array_size(dies).cast("long").alias("measurement_count"),
        START_TIME_COL,
    ).withColumnRenamed("wafer_nr", "substrate_id")


def with_verdict(stats: DataFrame, threshold: float = Scoring.threshold) -> DataFrame:
    """Add ``spread``, ``wafer_status`` and ``quality_score`` from each row's min and max values."""
    min_value = col("min_value")
    max_value = col("max_value")
    return stats.withColumns(
        {
            "spread": max_value - min_value,
            "wafer_status": wafer_status(min_value, max_value, threshold),
            "quality_score": quality_score(min_value, max_value),
        }
    )


def score_wafers(features: DataFrame, scoring: Scoring = Scoring()) -> DataFrame:
    """Add the verdict, model version and prediction timestamp to every input row."""
    scored = with_verdict(features, scoring.threshold)
    versioned = scored.withColumn("model_version", lit(scoring.model_version))
    return add_layer_metadata(versioned, "gold", "prediction_timestamp", scoring.as_of)


def verdict_counts() -> list[Column]:
    """Return aggregates counting non-null substrate IDs and all passed and failed predictions."""
    return [
        count("substrate_id").alias("total_substrates"),
        count_status(PASS).alias("passed"),
        count_status(FAIL).alias("failed"),
    ]


def build_daily_summary(predictions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute counts, unweighted means and any ``extra_aggs`` per UTC prediction date."""
    return predictions.groupBy(
        utc_date("prediction_timestamp").alias("prediction_date")
    ).agg(
        *verdict_counts(),
        (F.round(mean_score(col("quality_score"))) / 100).alias("avg_quality_score"),
        F.round(avg("mean_value"), 2).alias("avg_measurement_value"),
        F.round(avg("measurement_count")).alias("avg_points_per_wafer"),
        *extra_aggs,
    )


def sort_newest_first(summary: DataFrame) -> DataFrame:
    """Sort a summary for display by descending prediction date, with nulls last."""
    return summary.orderBy(desc_nulls_last("prediction_date"))
