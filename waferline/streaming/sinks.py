"""Streaming sinks that write to namespace tables without data loss or duplicates on restart."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from waferline.session import is_local
from waferline.sources.namespace import MergeFunction, Namespace, Table

# Default configuration for streaming queries. Values set on the session take precedence.
STREAMING_CONF = {
    # Spark's legacy INT96 timestamp encoding has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Partitioned writes sort the readings, which takes ten times their shuffle size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # State can exceed executor memory, so keep it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def write_incremental(
    namespace: Namespace,
    table: Table,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each new micro-batch. The last one may be replayed on restart."""
    _run_streaming_query(
        namespace,
        table,
        stream.writeStream.outputMode(output_mode).foreachBatch(write_batch),
    )


def upsert_stream(namespace: Namespace, table: Table, aggregated_df: DataFrame) -> None:
    """Upsert the groups of a streaming aggregation whenever they change."""

    def write_batch(changed_groups: DataFrame, _: int) -> None:
        namespace.upsert(table, changed_groups)

    write_incremental(namespace, table, aggregated_df, write_batch, "update")


def append_stream(namespace: Namespace, table: Table, stream: DataFrame) -> None:
    """Append each row of a stream exactly once, using Spark's file sink and its commit log."""
    namespace.ensure(table, like=stream)
    path = str(namespace.folder / table.name)
    _run_streaming_query(
        namespace, table, stream.writeStream.format("parquet").option("path", path)
    )


def upsert_batch_idempotently(
    namespace: Namespace,
    table: Table,
    changes: DataFrame,
    merge_fn: MergeFunction,
    batch_id: int,
) -> DataFrame:
    """Upsert a batch with an additive ``merge_fn``, skipping it if it was already applied."""
    last_batch = lit(batch_id).cast("long")

    def merge_with_batch_id(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return merge_fn(stored_df.drop("last_batch"), new_df).withColumn(
            "last_batch", last_batch
        )

    return namespace.upsert(
        table, changes, merge_with_batch_id, unless=col("last_batch") == last_batch
    )


def _run_streaming_query(
    namespace: Namespace, table: Table, writer: DataStreamWriter
) -> None:
    checkpoint_dir = namespace.folder / "_progress" / table.name
    spark = namespace.spark
    settings = dict(STREAMING_CONF)
    if is_local(spark):
        # Spark does not coalesce state partitions, and each one is committed in every batch.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _with_conf_defaults(spark, settings):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=str(checkpoint_dir)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _with_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
