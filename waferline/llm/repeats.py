"""Deduplicate passages across documents, keeping those in the document with the smallest id.

The corpus is packed into batches, keyed by the ``parcel`` column, which exchange messages with hash
buckets in two shuffle rounds:

1. Each batch sends its anchors, and the buckets reply with those that also occur in another batch.
2. Each batch extends the shared anchors in both directions and sends the fingerprints of the
   resulting full windows. The buckets reply with those that also occur under a smaller id, and the
   batch removes their words.

A batch sends each anchor or window once, in one array per bucket, and each bucket reduces its
messages incrementally. A passage found in a third of all documents therefore needs no more memory
than any other, and no document pairs are generated. Fingerprints have 96 bits in addition to those
that select the bucket, and the bucket count grows with the corpus, which keeps the false positive
probability at about 2 ** -75 per window.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from waferline.llm import ragged
from waferline.llm.anchors import Anchors, DifferenceCover, CandidateWindows
from waferline.llm.corpus import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    select_id_and_text,
)
from waferline.llm.parcels import pack_documents, unpack_documents
from waferline.llm.tasks import MAX_CHUNK_BYTES
from waferline.llm.words import SPANS_TYPE, TokenizedTexts

WINDOW_WORDS = 13

_BATCHES_PER_BUCKET = 2
# Each message row holds a contiguous slice of the batch's entries, starting at index ``first``.
_ANCHOR_MESSAGE_SCHEMA = "bucket long, parcel long, first long, key array<int>"
_WINDOW_MESSAGE_SCHEMA = (
    f"{_ANCHOR_MESSAGE_SCHEMA}, check array<long>, rank array<long>"
)
_REPLY_SCHEMA = "parcel long, indices array<int>"
_MATCHES_SCHEMA = f"n_words long, n_removed long, spans {SPANS_TYPE}"

Entries = dict[str, np.ndarray]


def find_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, batch_bytes: int = MAX_CHUNK_BYTES
) -> DataFrame:
    """Return the deduplicated ``text``, ``n_words``, ``n_removed`` and the removed ``spans``.

    Words are split on whitespace and compared exactly. A word and its trailing whitespace are
    removed if it is part of ``window`` consecutive words that also occur in a document with a
    smaller id. Windows are matched against the original input. Repeats within a document, or
    between rows with the same id, are kept. Null ids sort last. Null and empty texts have no words
    and are left unchanged, and long texts are not truncated. Empty input produces an empty result.
    ``batch_bytes`` bounds per-task memory and does not affect the result.
    """
    return _remove_duplicate_spans(
        select_id_and_text(docs), DifferenceCover(window), batch_bytes
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, batch_bytes: int = MAX_CHUNK_BYTES
) -> DataFrame:
    """Deduplicate texts as in ``find_repeats`` and drop rows that had all their words removed."""
    deduped_df = _remove_duplicate_spans(
        alias_passthrough_columns(docs), DifferenceCover(window), batch_bytes
    )
    n_removed = col("n_removed")
    return restore_passthrough_columns(
        deduped_df.filter((n_removed == 0) | (n_removed < col("n_words"))), docs
    )


def _remove_duplicate_spans(
    docs: DataFrame, cover: DifferenceCover, batch_bytes: int
) -> DataFrame:
    batches = pack_documents(docs, batch_bytes)
    (n_bytes,) = batches.agg(F.sum("n_bytes")).first()
    processor = _BatchProcessor(
        cover, math.ceil((n_bytes or 1) / batch_bytes / _BATCHES_PER_BUCKET)
    )
    buffer_size = batch_bytes // 4

    def apply_replies(
        replies: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = batches.groupBy("parcel").cogroup(replies.groupBy("parcel"))
        return cogrouped.applyInArrow(
            lambda batch, batch_replies: func(batch, batch_replies), schema
        )

    anchors = batches.mapInArrow(processor.send_anchors, _ANCHOR_MESSAGE_SCHEMA)
    shared_anchors = _reduce_bucket_messages(
        anchors, _find_shared_anchors, buffer_size
    ).withColumn("about", lit("anchors"))
    windows = apply_replies(
        shared_anchors, processor.send_windows, _WINDOW_MESSAGE_SCHEMA
    )
    duplicate_windows = _reduce_bucket_messages(
        windows, _find_duplicate_windows, buffer_size
    ).withColumn("about", lit("windows"))
    schema = StructType(docs.schema.fields + StructType.fromDDL(_MATCHES_SCHEMA).fields)
    return apply_replies(shared_anchors.union(duplicate_windows), processor.cut, schema)


@dataclass(frozen=True)
class _BatchProcessor:
    """Runs the three passes over a batch: emit anchors, emit windows and remove duplicates."""

    cover: DifferenceCover
    n_buckets: int

    def send_anchors(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for batch_id, content in zip(
                record_batch["parcel"], record_batch["content"], strict=True
            ):
                anchors = Anchors(
                    TokenizedTexts(unpack_documents(content)["text"]),
                    self.cover,
                    self.n_buckets,
                )
                yield from _build_bucket_messages(
                    batch_id.as_py(), anchors.keys
                ).to_batches()

    def send_windows(self, batch: pa.Table, replies: pa.Table) -> pa.Table:
        _, windows = self._extend(unpack_documents(batch["content"][0]), replies)
        batch_id = batch["parcel"][0].as_py()
        return _build_bucket_messages(
            batch_id, windows.keys, check=windows.checks, rank=windows.ranks
        )

    def cut(self, batch: pa.Table, replies: pa.Table) -> pa.Table:
        docs = unpack_documents(batch["content"][0])
        words, windows = self._extend(docs, replies)
        removed = windows.repeated_words(_get_reply_indices(replies, "windows"))
        n_removed = words.count(removed)
        deduped_texts = words.without(removed).cast(docs["text"].type)
        output_cols = {
            "text": pc.if_else(n_removed > 0, deduped_texts, docs["text"]),
            "n_words": words.counts,
            "n_removed": n_removed,
            "spans": words.spans(removed),
        }
        return pa.table(
            dict(zip(docs.column_names, docs.columns, strict=True)) | output_cols
        )

    def _extend(
        self, docs: pa.RecordBatch, replies: pa.Table
    ) -> tuple[TokenizedTexts, CandidateWindows]:
        anchors = Anchors(TokenizedTexts(docs["text"]), self.cover, self.n_buckets)
        ranks = (
            docs["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        )
        return anchors.words, CandidateWindows(
            anchors, _get_reply_indices(replies, "anchors"), ranks
        )


def _build_bucket_messages(
    batch_id: int, keys: np.ndarray, **extra_cols: np.ndarray
) -> pa.Table:
    """Build one message row for each bucket in ``keys``, which must be sorted."""
    offsets = ragged.run_offsets(keys >> 32)
    starts = offsets[:-1]
    header = {
        "bucket": keys[starts] >> 32,
        "parcel": np.full(len(starts), batch_id),
        "first": starts,
    }
    entries = {"key": keys.astype(np.int32)} | extra_cols
    return pa.table(
        header
        | {name: ragged.to_list_array(offsets, entries[name]) for name in entries}
    )


def _get_reply_indices(replies: pa.Table, reply_type: str) -> np.ndarray:
    index_lists = replies["indices"].filter(pc.equal(replies["about"], reply_type))
    return index_lists.combine_chunks().flatten().to_numpy()


def _reduce_bucket_messages(
    messages: DataFrame,
    reducer: Callable[[Entries], tuple[np.ndarray, np.ndarray]],
    buffer_size: int,
) -> DataFrame:
    """Reduce each bucket's messages to replies listing the matched entry indices per batch.

    ``reducer`` selects the entries to emit and those to retain as state. It runs each time a bucket
    has buffered about ``buffer_size`` new entries.
    """

    def reduce_bucket(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state: list[Entries] = []
        for incoming in _iter_message_entries(record_batches, buffer_size):
            parts = state + incoming
            entries = {
                name: np.concatenate([part[name] for part in parts])
                for name in parts[0]
            }
            to_emit, to_retain = reducer(entries)
            state = [{name: values[to_retain] for name, values in entries.items()}]
            order = np.argsort(entries["parcel"][to_emit], kind="stable")
            batch_ids = entries["parcel"][to_emit][order]
            indices = entries["index"][to_emit][order]
            offsets = ragged.run_offsets(batch_ids)
            index_lists = ragged.to_list_array(offsets, indices)
            yield pa.record_batch(
                {"parcel": batch_ids[offsets[:-1]], "indices": index_lists}
            )

    return messages.groupBy("bucket").applyInArrow(reduce_bucket, _REPLY_SCHEMA)


def _iter_message_entries(
    record_batches: Iterator[pa.RecordBatch], buffer_size: int
) -> Iterator[list[Entries]]:
    """Yield a bucket's entries with their batch id and index, about ``buffer_size`` at a time."""
    buffer, n_buffered = [], 0
    for record_batch in record_batches:
        sizes = record_batch["key"].value_lengths().to_numpy()
        for chunk in ragged.chunk_by_size(sizes, buffer_size):
            rows, lengths = record_batch[chunk], sizes[chunk]
            list_cols = rows.drop_columns(["bucket", "parcel", "first"])
            entries = {
                name: list_cols[name].flatten().to_numpy()
                for name in list_cols.column_names
            }
            entries["parcel"] = np.repeat(rows["parcel"].to_numpy(), lengths)
            entries["index"] = ragged.concat_ranges(
                rows["first"].to_numpy(), lengths
            ).astype(np.int32)
            buffer.append(entries)
            n_buffered += lengths.sum()
            if n_buffered >= buffer_size:
                yield buffer
                buffer, n_buffered = [], 0
    if buffer:
        yield buffer


def _find_shared_anchors(anchors: Entries) -> tuple[np.ndarray, np.ndarray]:
    """Select anchors found in multiple batches to emit, and one entry per key to retain."""
    unique_indices, group_ids = ragged.distinct(anchors["key"])
    return np.bincount(group_ids)[group_ids] > 1, unique_indices


def _find_duplicate_windows(windows: Entries) -> tuple[np.ndarray, np.ndarray]:
    """Select windows that also occur with a smaller rank to emit, and the rest to retain."""
    unique_indices, group_ids = ragged.distinct(windows["key"], windows["check"])
    min_ranks = windows["rank"][unique_indices]
    np.minimum.at(min_ranks, group_ids, windows["rank"])
    is_duplicate = windows["rank"] > min_ranks[group_ids]
    return is_duplicate, ~is_duplicate
