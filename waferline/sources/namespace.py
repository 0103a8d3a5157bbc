"""Overwrite, upsert and append operations for Parquet tables in a catalog namespace.

Parquet has no transactions, so changes to an existing table are first written in full to a staging
directory, then moved into place. An interrupted move is completed the next time the table is
accessed. Only one job at a time may therefore use a table through a ``Namespace``; other jobs
should read it by its catalog name.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from waferline.operators.joins import MAX_BROADCAST_KEYS, hint_hash_join, join_null_safe
from waferline.session import get_parallelism
from waferline.sources.files import SharedPath
from waferline.sources.scratch import new_scratch_path

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

BATCH_ID = "batch_id"

_BUCKETS_FILE = "_buckets"
_SCHEMA_FILE = "_schema.json"
_STAGED_FILE = "_staged.json"
_CLEARED_FILE = "_cleared"
_PUBLISHED_FILE = "_published"
# Files below this size are worth the cost of a shuffle to compact.
_SMALL_FILE_BYTES = 8 << 20


@dataclass(frozen=True)
class Table:
    """A table definition: name, upsert key, string partition column and description.

    ``partition_value`` builds the partition expression from the namespace's bucket count. For keyed
    tables it must depend only on the key, so upserts can find affected partitions without a scan.
    """

    name: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    partition_value: Callable[[int], Column] | None = None
    description: str | None = None


class Namespace:
    """A catalog namespace and the directory for its tables, streaming checkpoints and models."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        buckets: int | None = None,
    ) -> None:
        """Open or create namespace ``name``, in the session's warehouse if ``location`` is unset.

        Upserts read and rewrite entire buckets, so set ``buckets`` high enough to keep them small.
        The count defaults to the session's parallelism and is fixed by the first write.
        """
        if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
            raise ValueError(f"{name!r} is not a namespace or catalog.namespace")
        self.spark = spark
        self.name = name
        self._registered: set[str] = set()
        requested_path = SharedPath(spark, location) if location else None
        location_clause = (
            f"LOCATION {_quote_sql_string(requested_path)}" if requested_path else ""
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} {location_clause}")
        self.folder = SharedPath(
            spark, unquote(spark.catalog.getDatabase(name).locationUri)
        )
        if requested_path and str(requested_path) != str(self.folder):
            raise ValueError(f"namespace {name} already exists, at {self.folder}")
        self._wanted_buckets = buckets or get_parallelism(spark)

    @classmethod
    def scratch(cls, spark: SparkSession, buckets: int | None = None) -> "Namespace":
        """Create an empty namespace in the shared scratch directory."""
        scratch_dir = new_scratch_path(spark, "waferline")
        return cls(spark, scratch_dir.name, str(scratch_dir), buckets)

    def full_name(self, table: Table) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{self.name}.{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written by this or an earlier session.

        Also registers the table in the catalog if needed and completes any interrupted publish.
        """
        schema_file = self.folder / table.name / _SCHEMA_FILE
        if table.name not in self._registered and schema_file.exists():
            self._register(table)
        for staging_dir in self._staging(table).children():
            if (staging_dir / _STAGED_FILE).exists():
                self._publish(table, staging_dir)
        return schema_file.exists()

    def read(self, table: Table) -> DataFrame:
        """Refresh the table and return its current rows."""
        if not self.exists(table):
            raise LookupError(f"{self.full_name(table)} has not been written yet")
        self.spark.catalog.refreshTable(self.full_name(table))
        return self.spark.read.table(self.full_name(table))

    def ensure(self, table: Table, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like`` if it does not exist."""
        if not self.exists(table):
            self._claim(table)
            schema = self._placed(table, like).schema
            (self.folder / table.name / _SCHEMA_FILE).create(schema.json())

    def gather(self, table: Table, rows: DataFrame) -> DataFrame:
        """Rebalance rows by table partition, so callers can shuffle them while still packed."""
        return _gathered(table, self._placed(table, rows))

    def materialize(
        self, table: Table, rows: DataFrame, gathered: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may derive from it, and return its contents.

        Set ``gathered`` to skip the shuffle if the rows are already clustered by partition.
        """
        rows = self._placed(table, rows)
        if not gathered:
            rows = _gathered(table, rows)
        if self.exists(table):
            self._stage_and_publish(table, rows, partitions=None)
        else:
            self._overwrite_table(table, rows)
        return self.read(table)

    def upsert(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: MergeFunction | None = None,
        unless: Column | None = None,
    ) -> DataFrame:
        """Upsert ``updates_df`` into the table using null-safe key matching.

        ``merge_fn(matched_df, updates_df)`` receives the existing rows with matching keys and
        returns their replacements. Each row must stay in the partition of one of its inputs.
        Only affected partitions are rewritten, and the write is skipped if any of their existing
        rows satisfies ``unless``. Returns all rows in the affected partitions.
        """
        updates_df = self._placed(table, updates_df)
        if not self.exists(table):
            initial_df = (
                merge_fn(updates_df.limit(0), updates_df) if merge_fn else updates_df
            )
            return self.materialize(table, initial_df)
        # Read before caching: the table refresh would invalidate cached updates derived from it.
        target_df = self.read(table)
        with _cached(updates_df):
            # count() materializes the cache, so the joins below are planned with accurate sizes.
            if not (count := updates_df.count()):
                return target_df.limit(0)
            keys_df = hint_hash_join(updates_df.select(*table.key), count)
            partitions = self._touched(table, target_df, updates_df)
            is_affected = (
                col(table.partition).isin(partitions) if partitions else lit(True)
            )
            existing_df = target_df.filter(is_affected)
            if unless is not None and not existing_df.filter(unless).isEmpty():
                return existing_df
            replacements_df = updates_df
            if merge_fn:
                matched_df = join_null_safe(
                    existing_df, keys_df, table.key, "left_semi"
                )
                replacements_df = self._placed(table, merge_fn(matched_df, updates_df))
            unchanged_df = join_null_safe(existing_df, keys_df, table.key, "left_anti")
            if count <= MAX_BROADCAST_KEYS and self._is_compact(
                table, partitions or []
            ):
                # Unchanged rows keep their input partitioning, so rewrite them without a shuffle.
                merged_df = unchanged_df.unionByName(_gathered(table, replacements_df))
            else:
                merged_df = _gathered(table, unchanged_df.unionByName(replacements_df))
            self._stage_and_publish(table, merged_df, partitions)
        return self.read(table).filter(is_affected)

    def append_batch(self, table: Table, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, tagged with ``BATCH_ID``, in its own partitions.

        The table is partitioned by that column or by ``<partition_value>_<batch_id>``. Replaying a
        batch overwrites its partitions.
        """
        rows = rows.withColumn(BATCH_ID, lit(str(batch_id)))
        if table.partition_value:
            partition_expr = concat_ws(
                "_", table.partition_value(self._buckets()), BATCH_ID
            )
            rows = _gathered(table, rows.withColumn(table.partition, partition_expr))
        if not self.exists(table):
            self._overwrite_table(table, rows)
        elif table.partition_value:
            self._stage_and_publish(table, rows, partitions=[])
        else:
            self._stage_and_publish(table, rows, [str(batch_id)])

    def files(self, table: Table) -> dict[str, list[str]]:
        """Return file names by partition value. Names change whenever a partition is written."""
        files_by_partition: dict[str, list[str]] = {}
        for path in sorted(self.read(table).inputFiles()):
            *_, partition_dir, name = unquote(path).split("/")
            files_by_partition.setdefault(
                _parse_partition_value(partition_dir), []
            ).append(name)
        return files_by_partition

    def remember(self, name: str, value: object) -> None:
        """Persist a small JSON-serializable value for later runs."""
        (self.folder / "_notes" / name).write_text(json.dumps([value]))

    def recall(self, name: str) -> object:
        """Return the value last saved under ``name``, or None if missing or partially written."""
        state_file = self.folder / "_notes" / name
        try:
            return (
                json.loads(state_file.read_text())[0] if state_file.exists() else None
            )
        except json.JSONDecodeError:
            return None

    def _buckets(self) -> int:
        buckets_file = self.folder / _BUCKETS_FILE
        if not buckets_file.exists():
            buckets_file.create(str(self._wanted_buckets))
        return int(buckets_file.read_text())

    def _placed(self, table: Table, rows: DataFrame) -> DataFrame:
        if table.partition_value is None:
            return rows
        return rows.withColumn(table.partition, table.partition_value(self._buckets()))

    def _touched(
        self, table: Table, target_df: DataFrame, updates_df: DataFrame
    ) -> list[str] | None:
        if not table.partition:
            return None
        partitions_df = updates_df.select(table.partition)
        if table.partition_value is None and table.partition not in table.key:
            matched_df = join_null_safe(
                target_df, updates_df.select(*table.key), table.key, "left_semi"
            )
            partitions_df = partitions_df.union(matched_df.select(table.partition))
        return [value for (value,) in partitions_df.distinct().collect()]

    def _is_compact(self, table: Table, partitions: list[str]) -> bool:
        """Return whether the partitions have enough data in few enough files to skip compaction."""
        selected = set(partitions)
        paths = (self.folder / table.name).children()
        usage = [
            path.usage()
            for path in paths
            if _parse_partition_value(path.name) in selected
        ]
        target_files = sum(size for _, size in usage) // _SMALL_FILE_BYTES
        return target_files > 0 and sum(n for n, _ in usage) <= target_files + 3 * len(
            usage
        )

    def _staging(self, table: Table) -> SharedPath:
        return self.folder / "_staging" / table.name

    def _claim(self, table: Table) -> None:
        """Create the staging directory as an ownership marker; reject data from other writers."""
        if not self._staging(table).exists():
            name = self.full_name(table)
            if (
                self.spark.catalog.tableExists(name)
                or (self.folder / table.name).children()
            ):
                raise FileExistsError(
                    f"{name} exists but was not written by this library"
                )
            self._staging(table).make_folder()

    def _stage_and_publish(
        self, table: Table, rows: DataFrame, partitions: list[str] | None
    ) -> None:
        """Overwrite ``partitions`` and any others in ``rows``, or the whole table if it is None."""
        staging_dir = self._staging(table) / uuid4().hex
        _writer(table, rows).save(str(staging_dir))
        manifest = {"schema": rows.schema.jsonValue(), "partitions": partitions}
        (staging_dir / _STAGED_FILE).create(json.dumps(manifest))
        self._publish(table, staging_dir)
        staging_dir.remove()

    def _publish(self, table: Table, staging_dir: SharedPath) -> None:
        manifest = json.loads((staging_dir / _STAGED_FILE).read_text())
        table_dir = self.folder / table.name
        dir_names = [
            child.name for child in staging_dir.children() if "=" in child.name
        ]
        target_dirs = {
            _parse_partition_value(name): table_dir / name for name in dir_names
        }
        if not (staging_dir / _CLEARED_FILE).exists():
            if manifest["partitions"] is None:
                self._overwrite_table(
                    table, self._no_rows(StructType.fromJson(manifest["schema"]))
                )
            else:
                for value in {*manifest["partitions"], *target_dirs}:
                    if value not in target_dirs or target_dirs[value].exists():
                        self._empty_partition(table, value)
            (staging_dir / _CLEARED_FILE).create("")
        self._move_files(staging_dir, table_dir)
        if target_dirs:
            specs = " ".join(
                _format_partition_spec(table, value) for value in target_dirs
            )
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD IF NOT EXISTS {specs}"
            )
        self.spark.catalog.refreshTable(self.full_name(table))
        (staging_dir / _STAGED_FILE).move_to(staging_dir / _PUBLISHED_FILE)

    def _move_files(self, source: SharedPath, target: SharedPath) -> None:
        target.make_folder()
        for child in source.children():
            if "=" in child.name:
                self._move_files(child, target / child.name)
            elif child.name.startswith("part-"):
                child.move_to(target / child.name)

    def _overwrite_table(self, table: Table, rows: DataFrame) -> None:
        self._claim(table)
        table_dir = self.folder / table.name
        _writer(table, rows).option("path", str(table_dir)).saveAsTable(
            self.full_name(table)
        )
        (table_dir / _SCHEMA_FILE).create(rows.schema.json())
        self._describe(table)
        self._registered.add(table.name)

    def _empty_partition(self, table: Table, value: str) -> None:
        name = self.full_name(table)
        self.spark.sql(
            f"INSERT OVERWRITE {name} {_format_partition_spec(table, value)} SELECT * FROM {{nothing}}",
            nothing=self._no_rows(
                self.spark.read.table(name).drop(table.partition).schema
            ),
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return self.spark.range(0, numPartitions=1).select(*null_columns)

    def _describe(self, table: Table) -> None:
        if table.description:
            name = self.full_name(table)
            self.spark.sql(
                f"COMMENT ON TABLE {name} IS {_quote_sql_string(table.description)}"
            )

    def _register(self, table: Table) -> None:
        """Register the stored table and its partitions; Spark's in-memory catalog starts empty."""
        table_dir = self.folder / table.name
        schema = StructType.fromJson(json.loads((table_dir / _SCHEMA_FILE).read_text()))
        if table.partition and table.partition not in schema.names:
            raise ValueError(
                f"{self.full_name(table)} has an older layout; rebuild it elsewhere"
            )
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({table.partition})" if table.partition else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({columns}) "
            f"USING parquet {partition_clause} LOCATION {_quote_sql_string(table_dir)}"
        )
        if table.partition:
            self.spark.catalog.recoverPartitions(self.full_name(table))
        self._describe(table)
        self._registered.add(table.name)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def _gathered(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance by the partition column for evenly sized files, splitting skewed partitions."""
    return rows.hint("rebalance", table.partition) if table.partition else rows


def _writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    writer = rows.write.format("parquet").mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "static")
    return writer.partitionBy(table.partition) if table.partition else writer


def _parse_partition_value(dir_name: str) -> str:
    return unquote(dir_name.partition("=")[2])


def _format_partition_spec(table: Table, value: str) -> str:
    return f"PARTITION ({table.partition} = {_quote_sql_string(value)})"


def _quote_sql_string(text: object) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"
