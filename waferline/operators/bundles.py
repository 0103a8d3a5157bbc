"""Compute the maximum reading per die without shuffling or buffering one row per reading.

Each reading has a wide key and only a few numeric values. With one row per reading, the shuffle
sort for a single input split can take gigabytes, and the per-die table as much again. A *bundle*
packs readings with the same map key and salt into one row, with one array per field.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, inline, xxhash64

from waferline.operators.lanes import SALT, compute_salt
from waferline.schema import MAP_KEY, VALUE_COL

MinMaxSpec = Mapping[str, Literal["min", "max"]]


def bundle_dies(
    points: DataFrame,
    num_partitions: int,
    key_cols: Sequence[str] = MAP_KEY,
    per_die: MinMaxSpec | None = None,
    per_lane: MinMaxSpec | None = None,
) -> DataFrame:
    """Return one row per map and salt, with arrays of each die's ``x``, ``y`` and maximum value.

    Columns in ``per_die`` become arrays of per-die minima or maxima; columns in ``per_lane`` are
    reduced to one minimum or maximum per salt bucket (lane). Python holds only one batch and one
    bucket's dies in memory, regardless of the number of readings per die. Input need not be sorted.
    """
    per_die, per_lane = dict(per_die or {}), dict(per_lane or {})
    salted_key = [*key_cols, SALT]
    list_aggs = dict.fromkeys(["x", "y", VALUE_COL, *per_die], "list")
    readings = points.select(
        *key_cols, compute_salt(points).alias(SALT), *per_lane, *list_aggs
    )
    schema = readings.withColumns({name: array(name) for name in list_aggs}).schema
    # Spark converts one string array to Arrow faster than the equivalent separate columns.
    string_cols = [
        name for name, dtype in points.select(*key_cols).dtypes if dtype == "string"
    ]
    readings = readings.withColumn(
        "_texts", array(*string_cols).cast("array<string>")
    ).drop(*string_cols)

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            for index, name in enumerate(string_cols):
                table = table.append_column(
                    name, pc.list_element(table["_texts"], index)
                )
            yield from _aggregate_by_key(
                table, salted_key, per_lane | list_aggs
            ).to_batches()

    def merge_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            merged = _merged(
                pa.Table.from_batches([*pending, batch]), salted_key, per_die, per_lane
            )
            yield from merged[:-1].to_batches()
            pending = merged[-1:].to_batches()
        yield from pending

    bundles = readings.mapInArrow(build_bundles, schema).repartition(
        num_partitions, *salted_key
    )
    # Sort by hash first to avoid most string comparisons on the key.
    return bundles.sortWithinPartitions(xxhash64(*salted_key), *salted_key).mapInArrow(
        merge_bundles, schema
    )


def explode_bundle(*per_die: str) -> Column:
    """Explode a bundle into one row per die, with its position, value and ``per_die`` columns."""
    return inline(arrays_zip("x", "y", VALUE_COL, *per_die))


def _merged(
    bundles: pa.Table, salted_key: list[str], per_die: MinMaxSpec, per_lane: MinMaxSpec
) -> pa.Table:
    """Merge consecutive bundles per salted key, deduplicating dies and preserving key order."""
    indexed = bundles.append_column("_first", pa.array(np.arange(len(bundles))))
    groups = _aggregate_by_key(
        indexed, salted_key, {"_first": "min", **per_lane}
    ).sort_by("_first")
    sizes = pc.list_value_length(bundles[VALUE_COL]).to_numpy()
    group_ids = np.arange(len(groups)).repeat(
        np.add.reduceat(sizes, groups["_first"].to_numpy())
    )
    fields = {
        name: pc.list_flatten(bundles[name]) for name in ("x", "y", VALUE_COL, *per_die)
    }

    # Track NaN separately: Arrow's max ignores it, whereas Spark treats it as the largest value.
    nan_values = pc.if_else(pc.is_nan(fields[VALUE_COL]), fields[VALUE_COL], None)
    readings = pa.table({"_owner": group_ids, "_nan": nan_values, **fields})
    dies = _aggregate_by_key(
        readings, ["_owner", "x", "y"], {VALUE_COL: "max", "_nan": "sum", **per_die}
    )
    dies = dies.sort_by([(name, "ascending") for name in ("_owner", "x", "y")])
    fields = {name: dies[name] for name in fields} | {
        VALUE_COL: pc.coalesce(dies["_nan"], dies[VALUE_COL])
    }

    offsets = np.searchsorted(dies["_owner"].to_numpy(), np.arange(len(groups) + 1))
    for name, field in fields.items():
        groups = groups.append_column(
            name, pa.ListArray.from_arrays(offsets, field.combine_chunks())
        )
    return groups.drop_columns("_first").cast(bundles.schema)


def _aggregate_by_key(
    table: pa.Table, key_cols: list[str], aggregates: Mapping[str, str]
) -> pa.Table:
    """Aggregate by key, preserving column names. Runs single-threaded to keep lists aligned."""
    projected = table.select([*key_cols, *aggregates])
    groups = projected.group_by(key_cols, use_threads=False).aggregate(
        list(aggregates.items())
    )
    agg_cols = (f"{name}_{function}" for name, function in aggregates.items())
    return groups.select([*key_cols, *agg_cols]).rename_columns(projected.column_names)
