"""Batch and streaming readers for input tables.

A *source* is a catalog table name or, if it contains a slash, a Parquet file or directory path.
Readers return exactly the columns in the given schema. Column matching ignores case and
underscores, so ``SerialNumber`` is read as ``serial_number``. A wafer map may also be stored as a
map column keyed by (x, y) structs with any field names.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import MapType

from waferline.schema import WAFER_MAP_TYPE, Schema
from waferline.sources.files import SharedPath


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def scan_table(spark: SparkSession, source: str, schema: Schema) -> DataFrame:
    """Read a snapshot of a source, raising if any column in ``schema`` is missing."""
    df = spark.read.parquet(source) if _is_path(source) else spark.read.table(source)
    return _conform_to_schema(df, source, schema)


def scan_stream(
    spark: SparkSession, source: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source as a stream, raising if any column in ``schema`` is missing.

    A source directory may be empty. ``files_per_batch`` splits a large backlog into micro-batches.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not _is_path(source):
        return _conform_to_schema(reader.table(source), source, schema)

    # Prefer the inferred schema: the declared one would silently read missing columns as nulls.
    try:
        reader = reader.schema(spark.read.parquet(source).schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        reader = reader.schema(
            ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
        )
    path = SharedPath(spark, source)
    # File streams only accept directories and globs, so use braces to glob a single file.
    location = f"{path.parent}/{{{path.name}}}" if path.is_file() else source
    return _conform_to_schema(reader.parquet(location), source, schema)


def _is_path(source: str) -> bool:
    return "/" in source


def _conform_to_schema(df: DataFrame, source: str, schema: Schema) -> DataFrame:
    source_columns = {_normalize_column_name(name): name for name in df.columns}
    missing = [
        name for name in schema if _normalize_column_name(name) not in source_columns
    ]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")

    def build_cast_expr(name: str, dtype: str) -> str:
        source_name = source_columns[_normalize_column_name(name)]
        expr = f"`{source_name}`"
        if dtype == WAFER_MAP_TYPE and isinstance(
            df.schema[source_name].dataType, MapType
        ):
            x, y = df.schema[source_name].dataType.keyType.names
            expr = f"transform(map_entries({expr}), e -> (e.key.`{x}`, e.key.`{y}`, e.value))"
        return f"cast({expr} as {dtype}) as {name}"

    return df.selectExpr(
        *(build_cast_expr(name, dtype) for name, dtype in schema.items())
    )


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()
