"""Apply a NumPy function to each map, for logic that column expressions cannot handle."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from waferline.session import get_parallelism, estimate_num_partitions

# Results can be far larger than the input maps, so output batches are limited by die count. Each
# map counts as at least ``_MIN_DIES``, because even a sparse map produces a large image or grid.
_DIES_PER_BATCH = 100_000
_MIN_DIES = 2_000


def repartition_maps(
    maps: DataFrame, key: Sequence[str], rows_per_die: int = 0
) -> DataFrame:
    """Repartition maps across all cores before work that costs far more than the shuffle.

    Spark sizes partitions by input bytes, but a map of a few kilobytes expands to 100,000 cells.
    Set ``rows_per_die`` to the expected fan-out to scale the partition count with the input.
    """
    estimated_partitions = (
        estimate_num_partitions(maps, rows_per_die) if rows_per_die else 0
    )
    return maps.repartition(
        max(get_parallelism(maps.sparkSession), estimated_partitions), *key
    )


def apply_per_map(
    maps: DataFrame,
    func: Callable[..., Sequence[Sequence]],
    result_schema: str,
    keep_cols: Sequence[str],
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Call ``func(x, y, values, *args)`` per map and return its rows along with ``keep_cols``.

    ``wafer_map`` must hold valid dies, sorted by x, then y. ``func`` receives them as three arrays,
    followed by the values of ``arg_cols``, and returns one equal-length sequence per column of
    ``result_schema``.
    """
    result_struct = StructType.fromDDL(result_schema)
    result_types = [to_arrow_type(field.dataType) for field in result_struct]
    schema = StructType(maps.select(*keep_cols).schema.fields + result_struct.fields)

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        arg_values = [batch[name].to_pylist() for name in arg_cols]
        results = [
            func(*(field.to_numpy() for field in dies.values.flatten()), *args)
            for dies, *args in zip(batch["wafer_map"], *arg_values, strict=True)
        ]
        source_indices = np.repeat(
            np.arange(len(batch)), [len(result[0]) for result in results]
        )
        columns = [batch[name].take(source_indices) for name in keep_cols]
        for chunks, data_type in zip(
            zip(*results, strict=True), result_types, strict=True
        ):
            columns.append(
                pa.concat_arrays([pa.array(chunk, data_type) for chunk in chunks])
            )
        return pa.record_batch(columns, names=schema.names)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            die_counts = (
                batch["wafer_map"].value_lengths().to_numpy().clip(min=_MIN_DIES)
            )
            _, starts = np.unique(
                (np.cumsum(die_counts) - die_counts) // _DIES_PER_BATCH,
                return_index=True,
            )
            for start, stop in pairwise([*starts, len(batch)]):
                yield process_batch(batch[start:stop])

    return maps.select(*dict.fromkeys([*keep_cols, *arg_cols, "wafer_map"])).mapInArrow(
        process_partition, schema
    )
