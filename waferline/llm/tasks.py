"""Helpers for running NumPy transforms on size-bounded chunks inside Spark tasks."""

import ctypes
import gc
import pickle
import sys
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from waferline.llm.ragged import chunk_by_size

# A transform needs roughly 30 times the size of its input text in working memory.
MAX_CHUNK_BYTES = 3 << 20

Value = TypeVar("Value")


def text_bytes(texts: pa.Array) -> np.ndarray:
    """Return the size in bytes of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def id_bytes(ids: pa.Array) -> np.ndarray:
    """Return the size in bytes of each list of 32-bit ids, or 0 for nulls."""
    return pc.list_value_length(ids).fill_null(0).to_numpy().astype(np.int64) * 4


def make_chunked_udf(
    transform: Callable[[pa.Array], pa.Array],
    return_type: str,
    size_fn: Callable[[pa.Array], np.ndarray] = text_bytes,
) -> Callable[[Column | str], Column]:
    """Wrap ``transform``, which must return one value per input value, in an Arrow UDF.

    Regardless of Spark's batch size, each call gets at most ``MAX_CHUNK_BYTES`` or a single value.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_size(size_fn(batch), MAX_CHUNK_BYTES):
                yield transform(batch[chunk])

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in a pushed-down filter.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into a single struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def broadcast_object(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object of bounded size, including its code, and return a getter for it.

    Each worker deserialises it once, so anything it caches is reused by that worker's later tasks.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast.value
        if "packed" in cache:
            _release_memory()
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    return get_value


def _release_memory() -> None:
    """Free memory left over from earlier jobs, since Spark reuses Python workers."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))
