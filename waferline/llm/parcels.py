"""Pack a corpus into numbered, size-limited chunks for jobs that make multiple passes over it.

Each chunk (``parcel``) is one row holding a few megabytes of documents as a compressed Arrow batch.
Chunks are built within existing partitions, so key skew cannot inflate them. They are checkpointed,
so every pass sees the same documents in the same order and can refer to them by position.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from waferline.llm.corpus import checkpoint_and_cleanup
from waferline.llm.ragged import chunk_by_size
from waferline.llm.tasks import text_bytes


def pack_documents(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per chunk with its id (``parcel``), text size (``n_bytes``) and ``content``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = text_bytes(batch["text"])
            for chunk in chunk_by_size(sizes, chunk_bytes):
                content = _compress_batch(batch[chunk])
                yield pa.record_batch(
                    {"n_bytes": [sizes[chunk].sum()], "content": [content]}
                )

    chunks = docs.mapInArrow(pack_batches, "n_bytes long, content binary")
    return checkpoint_and_cleanup(
        chunks.withColumn("parcel", monotonically_increasing_id())
    )


def unpack_documents(content: pa.Scalar) -> pa.RecordBatch:
    """Deserialize one chunk into a record batch of documents."""
    return pa.ipc.open_stream(content.as_buffer()).read_next_batch()


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
