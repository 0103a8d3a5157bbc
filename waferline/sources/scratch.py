"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from waferline.session import is_local
from waferline.sources.files import SharedPath


def get_scratch_dir(spark: SparkSession) -> SharedPath:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may do without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if not current_dir.startswith(f"{SharedPath(spark, configured_dir)}/"):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="waferline-"))
    return SharedPath(spark, sc.getCheckpointDir())


def new_scratch_path(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique path in the shared scratch directory."""
    return get_scratch_dir(spark) / f"{prefix}_{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the scratch directory so later steps can reuse the result."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()
