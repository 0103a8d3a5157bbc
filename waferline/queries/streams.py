"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.functions.arrays import array_sum
from waferline.functions.numeric import is_finite
from waferline.operators import selection
from waferline.plans import learning, tables
from waferline.queries.inputs import Inputs
from waferline.queries.learning import DEFECT_MODEL
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL
from waferline.settings import Selection
from waferline.sources.namespace import BATCH_ID, Namespace
from waferline.sources.replay import MonthlyReplay
from waferline.streaming import maps, monitoring, readings, scoring, strict


def stream_validate_readings(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Split the stream into valid and quarantined readings and return the quarantined rows."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    stream = selection.match_product_measurement(
        inputs.stream("measurements"), inputs.rules()
    )
    stream = selection.filter_process_step(
        stream, Selection.process, Selection.series_suffix
    )
    readings.validate_readings(
        namespace, selection.project_points(stream), inputs.limits()
    )
    rejected = namespace.read(tables.REJECTED_READINGS)
    return rejected.select(
        *MAP_KEY, "x", "y", VALUE_COL, START_TIME_COL, "ingested_at", "reason"
    )


def stream_maps_bounded(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Replay measurements by month with a watermark and return each run's count and value sum."""
    namespace = namespace or Namespace.scratch(spark)
    replay = _build_monthly_replay(Inputs(spark, data_dir).points())
    for _ in replay.deliveries():
        maps.stream_wafermaps_bounded(namespace, replay.stream)
    value_sum = array_sum(F.filter("wafer_map.rh", is_finite)).alias("value_sum")
    return namespace.read(tables.BOUNDED_MAPS).select(
        *maps.RUN_KEY, "measurement_count", value_sum
    )


def stream_closed_maps(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Replay measurements by month and return the verdicts of runs closed by the watermark."""
    namespace = namespace or Namespace.scratch(spark)
    replay = _build_monthly_replay(Inputs(spark, data_dir).readings())
    for _ in replay.deliveries():
        maps.stream_closed_maps(namespace, replay.stream)
    return namespace.read(tables.CLOSED_MAPS).drop(BATCH_ID)


def stream_maps_strict(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Reject maps with duplicate dies and return each map's outcome and first duplicate."""
    namespace = namespace or Namespace.scratch(spark)
    strict.stream_strict_maps(namespace, Inputs(spark, data_dir).point_stream())
    return namespace.read(tables.STRICT_OUTCOMES).drop(tables.BUCKET)


def stream_wafer_status(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Compute each map's running statistics, status and quality score."""
    namespace = namespace or Namespace.scratch(spark)
    points = Inputs(spark, data_dir).point_stream()
    maps.stream_wafer_status(namespace, selection.filter_usable_points(points))
    return namespace.read(tables.WAFER_STATUS).select(
        *MAP_KEY,
        "measurement_count",
        "mean_value",
        "min_value",
        "max_value",
        "wafer_status",
        "quality_score",
        "last_ingested_at",
    )


def stream_daily_summary(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Compute a running daily pass/fail summary of the deduplicated feature records."""
    namespace = namespace or Namespace.scratch(spark)
    scoring.summarize_records(
        namespace, Inputs(spark, data_dir).stream("wafer_features")
    )
    return namespace.read(tables.LIVE_SUMMARY)


def stream_deduplicate(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Deduplicate the selected readings, dropping rows redelivered by the source."""
    namespace = namespace or Namespace.scratch(spark)
    readings.deduplicate_readings(namespace, Inputs(spark, data_dir).point_stream())
    deduplicated = namespace.read(tables.DISTINCT_READINGS)
    return deduplicated.select(
        *MAP_KEY, "serial_number", "x", "y", VALUE_COL, START_TIME_COL
    )


def stream_fail_alerts(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Emit one alert per map when the spread of its readings first reaches the fail threshold."""
    namespace = namespace or Namespace.scratch(spark)
    points = Inputs(spark, data_dir).point_stream()
    monitoring.raise_fail_alerts(namespace, selection.filter_usable_points(points))
    alerts = namespace.read(tables.FAIL_ALERTS)
    return alerts.select(*MAP_KEY, "alert_at", "readings_so_far", "spread")


def stream_ingest_rate(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Compute ingestion volume and health metrics per product over 24-hour sliding windows."""
    namespace = namespace or Namespace.scratch(spark)
    monitoring.monitor_ingest_rate(
        namespace, Inputs(spark, data_dir).stream("measurements")
    )
    return namespace.read(tables.INGEST_RATE)


def stream_arrival_bursts(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Group each session's rows into arrival bursts to detect stalled and resumed uploads."""
    namespace = namespace or Namespace.scratch(spark)
    monitoring.track_arrival_bursts(
        namespace, Inputs(spark, data_dir).stream("measurements")
    )
    bursts = namespace.read(tables.ARRIVAL_BURSTS)
    return bursts.select(
        "measurement_session", "first_at", "last_at", "row_count", "null_values"
    )


def stream_probe_final_pairs(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Join each die's prober readings to its final test readings within the next 30 days."""
    namespace = namespace or Namespace.scratch(spark)
    points = Inputs(spark, data_dir).point_stream(
        Selection(process=None, earliest_start=None)
    )
    readings.pair_probe_and_final(namespace, points)
    return namespace.read(tables.PROBE_FINAL_PAIRS).drop(BATCH_ID)


def stream_classify_maps(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Classify a stream of stored maps with the saved defect model, training it first if needed."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    limits = inputs.limits()
    if not learning.has_model(namespace, DEFECT_MODEL):
        examples = learning.build_labelled_features(
            inputs.maps(), limits, inputs.labels()
        )
        learning.train_model(namespace, examples, DEFECT_MODEL)
    model = learning.load_model(namespace, DEFECT_MODEL)
    scoring.classify_arriving_maps(
        namespace, inputs.stream("stored_maps"), limits, model
    )
    predictions = namespace.read(tables.LIVE_DEFECT_PREDICTIONS)
    return predictions.select(
        "map_id", "dies", "scored", "predicted_class", "confidence"
    )


def _build_monthly_replay(points: DataFrame) -> MonthlyReplay:
    return MonthlyReplay(
        points.select(*MAP_KEY, "x", "y", VALUE_COL, START_TIME_COL, "ingested_at")
    )
