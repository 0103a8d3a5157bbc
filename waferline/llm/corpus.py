"""Shared corpus helpers for text selection, tokenization, passthrough columns and checkpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, coalesce, col, lit, split

from waferline.sources.scratch import checkpoint

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return array_remove(split(coalesce(text, lit("")), r"\s"), "")


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except ``doc_id`` and ``text`` to avoid clashes with temporary columns."""
    core_cols = ("doc_id", "text")
    aliases = (
        name if name in core_cols else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    )
    return docs.toDF(*aliases)


def restore_passthrough_columns(
    df: DataFrame, docs: DataFrame, *added_cols: str
) -> DataFrame:
    """Undo ``alias_passthrough_columns`` and drop temporary columns.

    ``added_cols`` are appended and replace any original columns with the same name.
    """
    name_map = dict(
        zip(alias_passthrough_columns(docs).columns, docs.columns, strict=True)
    )
    name_map = {
        alias: name
        for alias, name in name_map.items()
        if name.lower() not in added_cols
    }
    return df.select(*name_map, *added_cols).toDF(*name_map.values(), *added_cols)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and clean up its upstream shuffle files.

    This limits a multi-step job's disk usage to that of its largest step, not the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # The setting is read when a DataFrame is created, so create a new one with select("*").
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
