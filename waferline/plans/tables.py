"""Definitions of all output tables, including their keys and partitioning.

Tables upserted by map key are partitioned by a hash bucket of the session. The bucket is derived
from the key and each load contains few sessions, so an update reads and rewrites few buckets, even
for late-arriving rows. Streaming history tables are partitioned by run start date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, pmod, xxhash64

from waferline.functions.instants import utc_date, utc_week
from waferline.schema import MAP_KEY, START_TIME_COL
from waferline.sources.namespace import BATCH_ID, Table

BUCKET = "bucket"
# Append table partition: start date or bucket, optional process, and batch ID, joined by ``_``.
SLICE = "slice"
UNDATED = "undated"

# Approximate number of weeks within the allowed lateness; they share the namespace's buckets.
_OPEN_WEEKS = 5


def _bucket(buckets: int) -> Column:
    return pmod(xxhash64("measurement_session"), lit(buckets)).cast("string")


def _week_and_bucket(buckets: int) -> Column:
    week = coalesce(utc_week(START_TIME_COL).cast("string"), lit(UNDATED))
    return concat_ws("_", week, _bucket(max(1, buckets // _OPEN_WEEKS)))


def _start_date(_: int) -> Column:
    return coalesce(utc_date(START_TIME_COL).cast("string"), lit(UNDATED))


def _start_date_and_process(buckets: int) -> Column:
    return concat_ws("_", _start_date(buckets), "process")


def _bucketed_table(name: str, key: tuple[str, ...] = MAP_KEY) -> Table:
    return Table(name, key, BUCKET, _bucket)


def _run_keyed_table(name: str) -> Table:
    return Table(name, (*MAP_KEY, START_TIME_COL), BUCKET, _week_and_bucket)


def _history_table(name: str) -> Table:
    return Table(name, partition=SLICE, partition_value=_start_date)


# Silver layer
PRODUCT_RULES = Table("product_rules", ("product",))
WAFER_MAPS = _bucketed_table("silver_wafer_maps")
MAP_IMAGES = _bucketed_table("silver_map_images")
DUPLICATE_READINGS = Table("quarantine_repeated_readings")
FINAL_WAFER_MAPS = Table("silver_final_wafer_maps")
FINAL_TEST_MAPS = Table("silver_final_test_maps")
UNLOCATED_DIES = Table("quarantine_unplaced_dies")

# Map version archive
CURRENT_VERSIONS = Table("archive_current_maps")
MERGED_MAPS = _bucketed_table("archive_merged_maps")
ARCHIVE_IMAGES = Table("archive_map_images")
COMMON_SCALE_IMAGES = Table("archive_common_scale_images")
KEYED_MAPS = Table("archive_keyed_maps")
LOT_GALLERIES = Table("archive_lot_galleries")
EXPORT_MANIFEST = Table("archive_export_manifest")

# Gold layer
FEATURES = Table("gold_wafer_features")
VALIDATED_FEATURES = Table("gold_checked_features")
QUARANTINED_FEATURES = Table("quarantine_features")
PREDICTIONS = Table(
    "gold_predictions",
    description="Prediction layer with wafer quality scores and defect classification",
)
PREDICTION_HISTORY = Table(
    "gold_prediction_history", ("record_id", "model_version"), partition="model_version"
)
DAILY_SUMMARY = Table(
    "gold_daily_summary", description="Summary statistics of wafer predictions by date"
)
PUBLISHED_COUNTS = Table("gold_published_counts", ("prediction_date",))

# Model outputs
DEFECT_PREDICTIONS = Table("gold_defect_predictions")
IMAGE_PREDICTIONS = Table("gold_image_predictions")
PATTERN_CLUSTERS = Table("model_pattern_families")
PATTERN_COMPONENTS = Table("model_pattern_components")

# Streaming tables
VALID_READINGS = Table("live_valid_readings", partition=BATCH_ID)
REJECTED_READINGS = Table("quarantine_readings", partition=BATCH_ID)
DISTINCT_READINGS = _history_table("live_distinct_readings")
PAIRING_READINGS = Table(
    "live_pairing_readings", partition=SLICE, partition_value=_start_date_and_process
)
PROBE_FINAL_PAIRS = Table("live_probe_final_pairs", partition=BATCH_ID)
BOUNDED_MAPS = _run_keyed_table("live_bounded_maps")
CLOSING_MAPS = _run_keyed_table("live_closing_maps")
CLOSED_MAPS = Table("live_closed_maps", partition=BATCH_ID)
STRICT_POINTS = Table("live_strict_points", partition=SLICE, partition_value=_bucket)
STRICT_MAPS = _bucketed_table("live_strict_maps")
STRICT_OUTCOMES = _bucketed_table("live_strict_outcomes")
STRICT_QUARANTINE = _bucketed_table("quarantine_strict_points")
WAFER_STATUS = _bucketed_table("live_wafer_status")
RUNNING_SPREADS = _bucketed_table("live_running_spreads")
FAIL_ALERTS = Table("live_fail_alerts", partition=BATCH_ID)
SUMMARY_RECORDS = _history_table("live_summary_records")
LIVE_SUMMARY = Table("live_daily_summary", ("prediction_date",))
INGEST_RATE = Table("live_ingest_rate", ("period_start", "product"))
ARRIVAL_BURSTS = _bucketed_table("live_arrival_bursts", ("measurement_session",))
LIVE_DEFECT_PREDICTIONS = Table("live_defect_predictions", partition=BATCH_ID)
