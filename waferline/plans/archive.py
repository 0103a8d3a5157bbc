"""Jobs for the wafer map archive, which has one row and one ``map_id`` per map version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from waferline.functions.wafer_map import entries_to_position_lookup
from waferline.operators.images import export_png, rasterize_wafermaps, with_saturation
from waferline.operators.joins import join_null_safe
from waferline.operators.maps import (
    clean_wafermaps,
    get_latest_versions,
    add_layer_metadata,
)
from waferline.operators.per_map import repartition_maps
from waferline.plans.tables import (
    ARCHIVE_IMAGES,
    CURRENT_VERSIONS,
    EXPORT_MANIFEST,
    KEYED_MAPS,
    MERGED_MAPS,
)
from waferline.schema import MAP_KEY, START_TIME_COL
from waferline.settings import Bounds
from waferline.sources.image_files import write_png_files
from waferline.sources.namespace import Namespace, Table
from waferline.sources.scratch import checkpoint

_MAP_COLUMNS = (
    *MAP_KEY,
    "wafer_map",
    "measurement_count",
    START_TIME_COL,
    "generated_at",
    "layer",
)


def compact_versions(namespace: Namespace, versions: DataFrame) -> DataFrame:
    """Write and return the latest version of each map key, keeping all columns."""
    return namespace.materialize(CURRENT_VERSIONS, get_latest_versions(versions))


def store_keyed_maps(namespace: Namespace, versions: DataFrame) -> DataFrame:
    """Write and return the versions with ``wafer_map`` as a position-to-value map column.

    ``scan_table`` reads this format like the array format, so every archive job accepts it.
    """
    keyed_maps = versions.withColumn(
        "wafer_map", entries_to_position_lookup(col("wafer_map"))
    )
    return namespace.materialize(KEYED_MAPS, keyed_maps)


def initialize_merged_maps(namespace: Namespace, versions: DataFrame) -> None:
    """Initialize the merged map table with the latest version of each map key."""
    latest_maps = get_latest_versions(versions).select(
        *_MAP_COLUMNS,
        col("map_id").alias("previous_map_id"),
        lit("kept").alias("outcome")
    )
    namespace.materialize(MERGED_MAPS, latest_maps)


def upsert_maps(namespace: Namespace, maps: DataFrame) -> DataFrame:
    """Upsert maps by key, fully replacing any existing map, and return the merged table.

    ``outcome`` and ``previous_map_id`` track each row's lineage relative to the archive version
    the table was initialized with.
    """

    def add_lineage(existing: DataFrame, updates: DataFrame) -> DataFrame:
        previous_ids = existing.select(*MAP_KEY, "previous_map_id")
        outcome = when(isnull("previous_map_id"), "inserted").otherwise("replaced")
        joined = join_null_safe(
            updates.select(*_MAP_COLUMNS), previous_ids, MAP_KEY, "left"
        )
        return joined.withColumn("outcome", outcome)

    updates = add_layer_metadata(maps, "silver").withColumn(
        "previous_map_id", lit(None).cast("long")
    )
    namespace.upsert(MERGED_MAPS, updates, add_lineage)
    return namespace.read(MERGED_MAPS)


def render_archive_images(
    namespace: Namespace,
    versions: DataFrame,
    limits: DataFrame,
    bounds: Bounds = Bounds(),
    table: Table = ARCHIVE_IMAGES,
) -> DataFrame:
    """Overwrite an image table with one row per archived version and return it."""
    maps = with_saturation(
        clean_wafermaps(repartition_maps(versions, ["map_id"])), bounds
    )
    images = rasterize_wafermaps(maps, limits, ["map_id"], bounds)
    return namespace.materialize(table, add_layer_metadata(images, "silver"))


def export_images(
    namespace: Namespace, versions: DataFrame, limits: DataFrame, output_dir: str
) -> DataFrame:
    """Export each version's measured dies as a PNG file, write the manifest and return the images.

    The manifest is overwritten only after all files have been written.
    """
    images = export_png(
        clean_wafermaps(repartition_maps(versions, ["map_id"])), limits, ["map_id"]
    )
    exported = checkpoint(write_png_files(images, output_dir))
    namespace.materialize(EXPORT_MANIFEST, exported.drop("png"))
    return exported
