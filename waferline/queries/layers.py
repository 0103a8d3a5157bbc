"""Core pipeline queries: measurements to wafer maps, images, predictions and the daily summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, lit

from waferline.functions.arrays import array_sum
from waferline.operators.maps import explode_wafermaps
from waferline.operators.scoring import sort_newest_first
from waferline.operators.selection import filter_process_step, project_points
from waferline.plans import archive, gold, refresh, tables, wafers
from waferline.queries.inputs import Inputs
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL
from waferline.settings import FINAL_TEST, PROBER, Scoring, Selection
from waferline.sources.namespace import Namespace, Table
from waferline.streaming.maps import stream_wafermaps
from waferline.streaming.silver_update import update_silver

_SILVER_METADATA_COLUMNS = (
    "measurement_count",
    START_TIME_COL,
    "generated_at",
    "layer",
)
_IMAGE_COLUMNS = (*MAP_KEY, "raster_png", "has_image", *_SILVER_METADATA_COLUMNS)
_STATISTIC_COLUMNS = ("mean_value", "min_value", "max_value", "measurement_count")


def silver_wafer_maps(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Stream measurements into the wafer map table and return it exploded to one row per die."""
    namespace = namespace or Namespace.scratch(spark)
    stream_wafermaps(namespace, Inputs(spark, data_dir).point_stream())
    dies = explode_wafermaps(
        namespace.read(tables.WAFER_MAPS), *MAP_KEY, *_SILVER_METADATA_COLUMNS
    )
    return dies.select(*MAP_KEY, "x", "y", VALUE_COL, *_SILVER_METADATA_COLUMNS)


def silver_map_images(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write and return a 256x256 greyscale PNG of each stored map, scaled to its own range."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    images = archive.render_archive_images(
        namespace, inputs.table("stored_maps"), inputs.limits()
    )
    return images.select("map_id", *_IMAGE_COLUMNS)


def silver_update(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Incrementally update the silver maps and images, and return the image table."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    update_silver(
        namespace, inputs.path("measurements"), inputs.rules(), inputs.limits()
    )
    return namespace.read(tables.MAP_IMAGES).select(*_IMAGE_COLUMNS)


def gold_input_features(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write the scoring features and return each map's statistics and normalised value sum."""
    namespace = namespace or Namespace.scratch(spark)
    features = gold.build_features(namespace, Inputs(spark, data_dir).points())
    return features.select(
        "substrate_id",
        *MAP_KEY[1:],
        "serial_number",
        "series_suffix",
        *_STATISTIC_COLUMNS,
        array_sum(col("wafer_map_normalized.rh")).alias("normalized_sum"),
        START_TIME_COL,
    )


def gold_predictions(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write and return a status and quality score for each input feature row."""
    namespace = namespace or Namespace.scratch(spark)
    features = Inputs(spark, data_dir).table("wafer_features")
    return gold.publish_predictions(namespace, features).select(
        "record_id",
        "substrate_id",
        "serial_number",
        "measurement_session",
        "series_suffix",
        "measurement_name",
        "wafer_status",
        "quality_score",
        *_STATISTIC_COLUMNS,
        "model_version",
        "prediction_timestamp",
        "layer",
    )


def gold_daily_summary(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Score input features as of their run start time, then write and return the daily summary."""
    namespace = namespace or Namespace.scratch(spark)
    features = Inputs(spark, data_dir).table("wafer_features")
    gold.publish_predictions(namespace, features, Scoring(as_of=START_TIME_COL))
    return gold.publish_summary(namespace)


def describe_gold_tables(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Publish the prediction and summary tables and return catalog metadata and row counts."""
    namespace = namespace or Namespace.scratch(spark)
    gold_daily_summary(spark, data_dir, namespace)

    def describe_table(dataset: str, table: Table) -> DataFrame:
        table_name = namespace.full_name(table)
        return namespace.read(table).agg(
            lit(dataset).alias("dataset"),
            lit(table_name).alias("table_name"),
            lit(spark.catalog.getTable(table_name).description).alias("description"),
            count("*").alias("row_count"),
        )

    predictions_metadata = describe_table("predictions", tables.PREDICTIONS)
    return predictions_metadata.union(describe_table("summary", tables.DAILY_SUMMARY))


def consolidate_wafer_runs(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write one merged map per wafer and return its dies with their source run and wafer status."""
    namespace = namespace or Namespace.scratch(spark)
    merged_maps = wafers.publish_final_maps(namespace, Inputs(spark, data_dir).maps())
    dies = merged_maps.select("chip", "wafer_nr", inline("wafer_map"), "wafer_status")
    return dies.withColumnRenamed("rh", VALUE_COL)


def final_test_maps(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write maps of the final test results and return each die with its traced wafer position."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    final_test_points = inputs.points(Selection(FINAL_TEST, earliest_start=None))
    probe_points = project_points(
        filter_process_step(inputs.table("measurements"), PROBER, None)
    )
    return wafers.map_final_tests(namespace, final_test_points, probe_points)


def refresh_all_layers(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Rebuild all five tables from the measurements and return the daily summary, newest first."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    refresh.refresh_layers(
        namespace, inputs.path("measurements"), inputs.rules(), inputs.limits()
    )
    return sort_newest_first(namespace.read(tables.DAILY_SUMMARY))
