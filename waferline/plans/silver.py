"""Silver layer jobs for the wafer map and map image tables."""

from collections.abc import Sequence
from hashlib import sha256
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from waferline.functions.numeric import integer_divide
from waferline.functions.wafer_map import is_valid_reading, pack_dies, unpack_dies
from waferline.operators.images import rasterize_wafermaps
from waferline.operators.joins import (
    MAX_BROADCAST_ROWS,
    hint_hash_join,
    attach_chip_limits,
    join_null_safe,
)
from waferline.operators.maps import (
    assemble_wafermaps,
    clean_wafermaps,
    merge_wafermaps,
    add_layer_metadata,
)
from waferline.plans.tables import BUCKET, MAP_IMAGES, WAFER_MAPS
from waferline.schema import LIMIT_COLUMNS, MAP_KEY, START_TIME_COL
from waferline.session import get_parallelism
from waferline.settings import Bounds
from waferline.sources.namespace import Namespace, Table
from waferline.sources.scratch import checkpoint

# Columns copied from a map to its image row; ``drawn_from`` is a hash of all rendering inputs.
_IMAGE_METADATA_COLUMNS = (*MAP_KEY, "drawn_from", "measurement_count", START_TIME_COL)
_RENDERED_BUCKETS = "drawn_buckets"
# Limits task size, since each task buffers its images while sorting them by bucket.
_IMAGES_PER_TASK = 2_500


def map_rows(maps: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Convert assembled maps to the map table schema.

    ``dies_hash`` lets the image update detect changed maps without reading their dies.
    """
    valid_dies = F.filter(
        "wafer_map", lambda die: is_valid_reading(die.x, die.y, die.rh)
    )
    rows = maps.select(
        *MAP_KEY, "wafer_map", "measurement_count", START_TIME_COL, *also
    )
    return add_layer_metadata(
        rows.withColumn("dies_hash", xxhash64(valid_dies)), "silver"
    )


def rebuild_maps(namespace: Namespace, maps: DataFrame) -> None:
    """Overwrite the map table with assembled maps, packing the dies for the shuffle by bucket."""
    dies = col("wafer_map")
    rows = namespace.gather(
        WAFER_MAPS, map_rows(maps).withColumn("wafer_map", pack_dies(dies))
    )
    namespace.materialize(
        WAFER_MAPS, rows.withColumn("wafer_map", unpack_dies(dies)), gathered=True
    )


def merge_maps(
    namespace: Namespace, maps: DataFrame, table: Table = WAFER_MAPS
) -> DataFrame:
    """Merge the dies of ``maps`` into the stored maps and return the affected buckets.

    Unchanged maps keep their ``generated_at`` timestamp.
    """

    def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        previous = col("previous")
        is_unchanged = (previous.wafer_map == col("wafer_map")) & previous[
            START_TIME_COL
        ].eqNullSafe(col(START_TIME_COL))
        generated_at = when(is_unchanged, previous.generated_at).otherwise(
            col("generated_at")
        )
        merged = map_rows(
            merge_wafermaps(existing, updates, table.key), also=["previous"]
        )
        return merged.withColumn("generated_at", generated_at).drop("previous")

    return namespace.upsert(table, map_rows(maps), merge_updates)


def merge_points(namespace: Namespace, points: DataFrame) -> None:
    """Merge points into the map table. Merging points that are already stored has no effect."""
    merge_maps(namespace, assemble_wafermaps(points))


def rebuild_images(
    namespace: Namespace, limits: DataFrame, bounds: Bounds = Bounds()
) -> None:
    """Render every map in the map table and overwrite the image table."""
    _render_all_images(
        namespace, _load_maps_to_render(namespace, limits, bounds), limits, bounds
    )


def update_images(
    namespace: Namespace,
    limits: DataFrame,
    bounds: Bounds = Bounds(),
    chips: DataFrame | None = None,
) -> DataFrame:
    """Render the maps whose dies, limits or bounds differ from those of their stored image.

    If ``chips`` is given, only maps with a listed ``chip`` are considered. Pending work is derived
    from the map and image tables, so it survives an interrupted job. Buckets whose files and
    settings are unchanged since the last update are skipped. If only a map's count or start time
    changed, its image and the image's write timestamp are kept. Returns the rendered maps' keys.
    """
    limits = _materialize_if_small(limits)
    (limits_hash,) = limits.agg(bit_xor(xxhash64("chip", *LIMIT_COLUMNS))).first()
    maps = _load_maps_to_render(namespace, limits, bounds)
    if chips is not None:
        maps = maps.join(chips, "chip", "left_semi").select(maps.columns)
    if namespace.exists(MAP_IMAGES):
        saved_digests = namespace.recall(_RENDERED_BUCKETS) or {}
        digests = _compute_bucket_digests(namespace, limits_hash, bounds)
        is_stale = col(BUCKET).isin(
            [
                bucket
                for bucket in digests
                if digests[bucket] != saved_digests.get(bucket)
            ]
        )
        images = namespace.read(MAP_IMAGES).filter(is_stale)
        rendered_keys = _render_stale_images(
            namespace, maps.filter(is_stale), images, limits, bounds
        )
    else:
        _render_all_images(namespace, maps, limits, bounds)
        rendered_keys = maps.select(*MAP_KEY)
    if chips is None:
        namespace.remember(
            _RENDERED_BUCKETS, _compute_bucket_digests(namespace, limits_hash, bounds)
        )
    return rendered_keys


def _materialize_if_small(limits: DataFrame) -> DataFrame:
    """Load the limits into memory for reuse during an update, if small enough to broadcast."""
    head = limits.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return limits
    return limits.sparkSession.createDataFrame(head, limits.schema)


def _compute_bucket_digests(namespace: Namespace, *settings: object) -> dict[str, str]:
    """Hash each bucket's map and image file listings together with the rendering settings."""
    image_files = namespace.files(MAP_IMAGES)
    return {
        bucket: sha256(
            repr((map_files, image_files.get(bucket), settings)).encode()
        ).hexdigest()
        for bucket, map_files in namespace.files(WAFER_MAPS).items()
    }


def _render_all_images(
    namespace: Namespace, maps: DataFrame, limits: DataFrame, bounds: Bounds
) -> None:
    """Render all maps, first repartitioning them in bucket order to avoid shuffling the images."""
    dies = col("wafer_map")
    bucket_counts = dict(maps.groupBy(BUCKET).count().collect())
    num_partitions = max(
        get_parallelism(namespace.spark),
        -(-sum(bucket_counts.values()) // _IMAGES_PER_TASK),
    )
    repartitioned = (
        maps.withColumn("wafer_map", pack_dies(dies))
        .repartitionById(
            num_partitions, _assign_partition_by_bucket(bucket_counts, num_partitions)
        )
        .withColumn("wafer_map", unpack_dies(dies))
    )
    namespace.materialize(
        MAP_IMAGES, _image_rows(repartitioned, limits, bounds, key=()), gathered=True
    )


def _assign_partition_by_bucket(
    bucket_counts: dict[str, int], num_partitions: int
) -> Column:
    """Return each map's partition ID, splitting the bucket-ordered rows into equal ranges.

    Range partitioning would do the same, but needs an extra scan to find the boundaries.
    """
    sizes = (
        bucket_counts.get(str(n), 0)
        for n in range(max(map(int, bucket_counts), default=0) + 1)
    )
    offsets = lit(list(accumulate(sizes, initial=0)))
    bucket = col(BUCKET).cast("int")
    position = offsets[bucket] + pmod(
        xxhash64(*MAP_KEY), offsets[bucket + 1] - offsets[bucket]
    )
    return integer_divide(
        position * num_partitions, sum(bucket_counts.values()) or 1
    ).cast("int")


def _render_stale_images(
    namespace: Namespace,
    maps: DataFrame,
    images: DataFrame,
    limits: DataFrame,
    bounds: Bounds,
) -> DataFrame:
    image_key = (*MAP_KEY, "drawn_from")
    metadata = struct("measurement_count", START_TIME_COL)
    stored_metadata = images.select(*image_key, metadata.alias("stored"))
    stale_maps = checkpoint(
        join_null_safe(
            maps.select(*_IMAGE_METADATA_COLUMNS, BUCKET),
            stored_metadata,
            image_key,
            "left",
        )
        .filter(~metadata.eqNullSafe(col("stored")))
        .select(*_IMAGE_METADATA_COLUMNS, BUCKET, isnotnull("stored").alias("pictured"))
    )
    bucket_counts = dict(stale_maps.groupBy(BUCKET).count().collect())
    stale_buckets = list(bucket_counts)
    stale_count = sum(bucket_counts.values())
    keys_to_render = stale_maps.filter(~col("pictured")).select(*MAP_KEY)
    if not stale_buckets:
        return keys_to_render
    maps, images = (df.filter(col(BUCKET).isin(stale_buckets)) for df in (maps, images))
    maps_to_render = join_null_safe(
        maps, hint_hash_join(keys_to_render, stale_count), MAP_KEY, "left_semi"
    )
    rendered_images = _image_rows(maps_to_render, limits, bounds)
    reusable_images = images.drop("measurement_count", START_TIME_COL, BUCKET)
    updated_metadata = hint_hash_join(
        stale_maps.filter("pictured").select(*_IMAGE_METADATA_COLUMNS), stale_count
    )
    updated_images = join_null_safe(
        updated_metadata, reusable_images, image_key, "inner"
    )
    namespace.upsert(MAP_IMAGES, rendered_images.unionByName(updated_images))
    return keys_to_render


def _load_maps_to_render(
    namespace: Namespace, limits: DataFrame, bounds: Bounds
) -> DataFrame:
    render_hash = xxhash64("dies_hash", *LIMIT_COLUMNS, lit(repr(bounds)))
    maps = attach_chip_limits(namespace.read(WAFER_MAPS), limits)
    return maps.withColumn("drawn_from", render_hash).select(
        *_IMAGE_METADATA_COLUMNS, "wafer_map", BUCKET
    )


def _image_rows(
    maps: DataFrame, limits: DataFrame, bounds: Bounds, key: Sequence[str] = MAP_KEY
) -> DataFrame:
    images = rasterize_wafermaps(
        clean_wafermaps(maps.drop(BUCKET)), limits, key, bounds
    )
    return add_layer_metadata(images, "silver")
