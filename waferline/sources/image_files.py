"""Write images as individual files directly from the executors."""

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from waferline.session import is_local
from waferline.sources.files import SharedPath

_STAGING_DIR = "_drafts"


def write_png_files(images_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each ``png`` to ``<output_dir>/<chip>/<map_id>.png`` and add its path as ``file``.

    Files are written lazily, when the result is evaluated. Each is written to a temporary path and
    then renamed, so task retries and repeated exports leave one complete file per map.
    ``output_dir`` must be on a file system shared by all executors. On a cluster, a ``file:`` path
    is only considered shared if it is within the checkpoint or warehouse directory.
    """
    location = _resolve_shared_path(images_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open(location)
        temp_path = f"{root}/{_STAGING_DIR}/{uuid4().hex}"
        for batch in batches:
            chips = [_escape_folder_name(chip) for chip in batch["chip"].to_pylist()]
            for name in {_STAGING_DIR, *chips}:
                filesystem.create_dir(f"{root}/{name}")
            map_ids = batch["map_id"].to_pylist()
            names = [
                f"{chip}/{map_id}.png"
                for chip, map_id in zip(chips, map_ids, strict=True)
            ]
            for name, png in zip(names, batch["png"], strict=True):
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(png.as_buffer())
                filesystem.move(temp_path, f"{root}/{name}")
            paths = pa.array([f"{location}/{name}" for name in names], pa.string())
            yield batch.append_column("file", paths)

    schema = StructType([*images_df.schema, StructField("file", StringType())])
    return images_df.mapInArrow(write_partition, schema)


def _resolve_shared_path(spark: SparkSession, directory: str) -> str:
    location = str(SharedPath(spark, directory))
    if location.startswith("file:") and not is_local(spark):
        config_keys = ("spark.checkpoint.dir", "spark.sql.warehouse.dir")
        mounts = filter(None, (spark.conf.get(key, None) for key in config_keys))
        if not any(
            f"{location}/".startswith(f"{SharedPath(spark, mount)}/")
            for mount in mounts
        ):
            raise ValueError(f"{location} would be a different folder on each executor")
    return location


def _open(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _escape_folder_name(chip: str) -> str:
    """Encode a chip name as a single path segment, handling slashes, dots and empty strings."""
    return quote(chip, safe="").replace(".", "%2E") or "%00"
