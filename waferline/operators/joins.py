"""Null-safe joins, join hints and lookup-table joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_KEYS = 300_000


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, key, how)``, but with null-safe equality on the join key."""
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it has at most ``max_rows`` rows.

    A larger DataFrame is returned unchanged and falls back to a shuffle join.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def hint_hash_join(keys: DataFrame, key_count: int) -> DataFrame:
    """Hint ``keys`` as the build side of a hash join, to avoid sorting the other side.

    ``key_count`` is an upper bound. If small enough, the keys are broadcast to also avoid a shuffle.
    """
    return (
        broadcast(keys)
        if key_count <= MAX_BROADCAST_KEYS
        else keys.distinct().hint("shuffle_hash")
    )


def attach_chip_limits(
    maps: DataFrame, limits: DataFrame, required: bool = False
) -> DataFrame:
    """Add chip grid limits. Rows with an unknown chip get nulls, or are dropped if ``required``."""
    return maps.join(
        broadcast_if_small(limits), "chip", "inner" if required else "left"
    )
