"""SparkSession setup for the CLI and local development. Jobs accept any session."""

from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site costs about a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Grouping or sorting this many readings uses a few hundred megabytes per task.
READINGS_PER_TASK = 1_000_000
# Approximate size of one reading in a well-compressed Parquet file.
_BYTES_PER_READING = 6


def build_session(
    local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession:
    """Build a session on the ``spark-submit`` master, or locally if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("waferline").config(map=SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.driver.memory": local_memory,
                "spark.sql.shuffle.partitions": str(local_cores),
                # Readings compress well, so even a few megabytes justify a separate task.
                "spark.sql.files.openCostInBytes": "512k",
                # The local file system already writes its own checksums.
                "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
                "spark.ui.showConsoleProgress": "false",
            }
        )
    return builder.getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's default parallelism and shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def estimate_num_partitions(readings: DataFrame, weight: int = 1) -> int:
    """Estimate the partitions needed to fit readings in memory, counting each as ``weight`` rows.

    Spark never adds partitions to an aggregation, so with a fixed partition count the data per
    task grows with the input.
    """
    required_partitions = -(
        -_estimate_reading_count(readings) * weight // READINGS_PER_TASK
    )
    return max(
        readings.sparkSession.sparkContext.defaultParallelism, required_partitions
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _estimate_reading_count(df: DataFrame) -> int:
    """Estimate the reading count from source size statistics, falling back to ``count()``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    if all(
        source.nodeName() in ("LogicalRelation", "LocalRelation") for source in sources
    ):
        size_bytes = sum(int(str(source.stats().sizeInBytes())) for source in sources)
        # Spark reports Long.MaxValue when a table's size is unknown.
        if size_bytes < 2**63 - 1:
            return size_bytes // _BYTES_PER_READING
    return df.count()
