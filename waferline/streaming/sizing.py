"""Partition sizing for streaming tasks that hold all of their input readings in memory.

A reading is roughly twenty times larger in memory than in Parquet, so Spark's default input splits
are too large. A stream also keeps the shuffle partition count from its first run, regardless of
the size of later batches.
"""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# This much Parquet input takes 100 to 150 MB of task memory.
FILE_BYTES_PER_TASK = 4 << 20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def limit_input_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input size per task for streams started in this context, keeping any lower limits.

    A Parquet row group is always read by a single task, regardless of its size.
    """
    limits = {
        _MAX_PARTITION_BYTES_KEY: FILE_BYTES_PER_TASK,
        # Match Spark's default ratio, which packs up to 32 small files into one task.
        "spark.sql.files.openCostInBytes": FILE_BYTES_PER_TASK // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": FILE_BYTES_PER_TASK * 4,
    }
    current = {
        key: _parse_byte_size(spark, spark.conf.get(key, str(limits[key])))
        for key in limits
    }
    return _with_conf_overrides(
        spark, {key: min(current[key], limits[key]) for key in limits}
    )


def scale_shuffle_partitions(
    spark: SparkSession, inputs: Iterable[DataFrame]
) -> AbstractContextManager[None]:
    """Use at least one shuffle partition per full-size input split within this context."""
    split_bytes = _parse_byte_size(spark, spark.conf.get(_MAX_PARTITION_BYTES_KEY))

    def estimate_num_splits(df: DataFrame) -> int:
        # Cap at the partition count because Spark greatly overestimates unknown sizes.
        return min(
            -(-estimate_size_in_bytes(df) // split_bytes), df.rdd.getNumPartitions()
        )

    min_partitions = sum(map(estimate_num_splits, inputs))
    return _with_conf_overrides(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: max(
                min_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
            )
        },
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on the files it would scan."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def _with_conf_overrides(
    spark: SparkSession, settings: dict[str, int]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
