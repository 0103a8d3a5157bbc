"""Table maintenance queries for changes to data, rules and models.

When a job updates existing tables, its query first builds them in their pre-change state.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode_outer,
    lit,
    map_values,
    when,
)

from waferline.operators.maps import (
    assemble_wafermaps,
    clean_wafermaps,
    get_latest_versions,
    wafer_stats,
)
from waferline.operators.scoring import with_verdict
from waferline.operators.tracing import reconcile_maps
from waferline.plans import archive, gold, maintenance, silver
from waferline.queries.inputs import Inputs
from waferline.schema import MAP_KEY, START_TIME_COL, VALUE_COL
from waferline.settings import Scoring
from waferline.sources.namespace import Namespace

IMAGES_LAST_UPDATED = datetime(2026, 4, 1, tzinfo=UTC)
COUNTS_LAST_PUBLISHED = datetime(2026, 3, 1, tzinfo=UTC)
TIGHTER_SCORING = Scoring(threshold=8.0, model_version="SPREAD_8_V2")


def upsert_map_table(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Upsert new maps into the latest stored maps and report each as inserted, replaced or kept."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    archive.initialize_merged_maps(namespace, inputs.table("stored_maps"))
    merged = archive.upsert_maps(namespace, assemble_wafermaps(inputs.points()))
    return merged.select(
        *MAP_KEY, "outcome", "previous_map_id", "measurement_count", START_TIME_COL
    )


def compact_map_versions(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Write the latest version of each stored map and return it with its version count."""
    namespace = namespace or Namespace.scratch(spark)
    versions = Inputs(spark, data_dir).table("stored_maps")
    latest_maps = archive.compact_versions(namespace, versions)
    entry_count = array_size("wafer_map").cast("long").alias("entries")
    return latest_maps.select(
        *MAP_KEY, "map_id", "generated_at", entry_count, "versions"
    )


def migrate_keyed_maps(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Migrate the archive to a table of position-keyed maps and return one row per position."""
    namespace = namespace or Namespace.scratch(spark)
    keyed = archive.store_keyed_maps(
        namespace, Inputs(spark, data_dir).table("stored_maps")
    )
    map_size = array_size(map_values("wafer_map")).cast("long")
    map_state = (
        when(map_size > 0, "filled").when(map_size == 0, "empty").otherwise("absent")
    )
    summary_cols = {"map_state": map_state, "positions": coalesce(map_size, lit(0))}
    entries = keyed.withColumns(summary_cols).select(
        "*", explode_outer("wafer_map").alias("key", VALUE_COL)
    )
    return entries.select(
        "map_id", "wafer_nr", "chip", *summary_cols, "key.*", VALUE_COL
    )


def reconcile_stored_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest stored maps with their source: equal, different, missing or orphaned."""
    inputs = Inputs(spark, data_dir)
    versions = inputs.table("stored_maps").select(
        *MAP_KEY, "map_id", "generated_at", "wafer_map"
    )
    return reconcile_maps(inputs.maps(), clean_wafermaps(get_latest_versions(versions)))


def refresh_changed_images(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    last_update: datetime = IMAGES_LAST_UPDATED,
) -> DataFrame:
    """Merge readings ingested since ``last_update``; report added, changed and re-rendered maps."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    readings = inputs.readings()
    limits = inputs.limits()
    is_before_update = col("ingested_at") < lit(last_update)
    silver.merge_points(namespace, readings.filter(is_before_update))
    silver.update_images(namespace, limits)
    return maintenance.ingest_points(
        namespace, readings.filter(~is_before_update), limits
    )


def backfill_maps(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Backfill runs before ``Selection.earliest_start`` and return the added and rebuilt maps."""
    namespace = namespace or Namespace.scratch(spark)
    inputs = Inputs(spark, data_dir)
    silver.merge_points(namespace, inputs.points())
    return maintenance.backfill_maps(
        namespace, inputs.table("measurements"), inputs.rules()
    )


def assemble_maps_strict(
    spark: SparkSession, data_dir: str, namespace: Namespace | None = None
) -> DataFrame:
    """Assemble maps, quarantine those with duplicate dies, and return per-map counts."""
    namespace = namespace or Namespace.scratch(spark)
    return maintenance.assemble_without_duplicates(
        namespace, Inputs(spark, data_dir).points()
    )


def rescore_predictions(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    scoring: Scoring = TIGHTER_SCORING,
) -> DataFrame:
    """Add a model version to the prediction history; return each record's old and new verdict."""
    namespace = namespace or Namespace.scratch(spark)
    features = Inputs(spark, data_dir).table("wafer_features")
    gold.record_predictions(namespace, features, Scoring())
    gold.record_predictions(namespace, features, scoring)
    return gold.compare_versions(
        namespace, Scoring.model_version, scoring.model_version
    )


def restate_summary_days(
    spark: SparkSession,
    data_dir: str,
    namespace: Namespace | None = None,
    published_at: datetime = COUNTS_LAST_PUBLISHED,
) -> DataFrame:
    """Restate published pass/fail counts with late-arriving readings; return the changed days."""
    namespace = namespace or Namespace.scratch(spark)
    readings = Inputs(spark, data_dir).readings()
    prior_readings = readings.filter(col("ingested_at") < lit(published_at))
    gold.publish_counts(namespace, with_verdict(wafer_stats(prior_readings)))
    return gold.restate_counts(namespace, with_verdict(wafer_stats(readings)))
