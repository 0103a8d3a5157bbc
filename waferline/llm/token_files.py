"""Parquet storage for a tokenised corpus, with random access to documents and token ranges.

``tokens/`` has one row per document, sorted by ``doc_id``, with the token ids in a list column. Row
groups and pages are small and indexed, so a filter on ``doc_id`` or ``offset`` skips nearly all of
them, and the other columns can be read without scanning the token ids. Offsets are relative to each
task's partition (``part``). The ``parts/`` manifest holds the global token offset of each partition.
It is written last, so it also serves as the completion marker.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from waferline.llm import ragged
from waferline.llm.corpus import select_id_and_text
from waferline.llm.pieces import (
    ID_TYPE,
    PieceCache,
    read_tokenizer,
    supports_piecewise_encoding,
)
from waferline.llm.tasks import MAX_CHUNK_BYTES, broadcast_object, text_bytes
from waferline.operators.joins import broadcast_if_small

_TOKENS_SCHEMA = "part int, doc_id long, offset long, end_offset long, ids array<int>"
_PARTS_SCHEMA = "part int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"
_MAX_BROADCAST_PARTS = 2_000_000


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout. Token ids use ``dictionary`` or ``delta`` encoding; other columns use delta."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def options(self) -> dict[str, str]:
        """Return the Parquet writer options. Column and offset indexes are written automatically."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )
        use_dictionary = "true" if self.encoding == "dictionary" else "false"
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": use_dictionary,
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # A row has thousands of values, so check the page size more often than every 100 rows.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }


class TokenFiles:
    """A reader for a directory written by ``write_token_files``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
        self._rows = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
        part_offsets_df = broadcast_if_small(
            self.parts.select("part", "start"), _MAX_BROADCAST_PARTS
        )
        return self._rows.join(part_offsets_df, "part").select(
            "doc_id",
            (col("start") + col("offset")).alias("start"),
            (col("end_offset") - col("offset")).alias("n_tokens"),
            "ids",
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at global offsets ``[start, stop)`` as ``doc_id``, ``start`` and ``ids``."""
        part_start, part = col("start"), col("part")
        parts_df = self.parts.filter(
            (part_start < stop) & (part_start + col("n_tokens") > start)
        )
        part_key = struct("part", "start")
        first_part, last_part = parts_df.agg(F.min(part_key), F.max(part_key)).first()
        overlaps_range = lit(False)
        if first_part and start < stop:
            after_start = (part == first_part.part) & (
                col("end_offset") > start - first_part.start
            )
            before_stop = (part == last_part.part) & (
                col("offset") < stop - last_part.start
            )
            overlaps_range = (after_start | (part > first_part.part)) & (
                before_stop | (part < last_part.part)
            )
        part_offsets_df = broadcast_if_small(
            parts_df.select("part", "start"), _MAX_BROADCAST_PARTS
        )
        slice_start = greatest(part_start + col("offset"), lit(start))
        slice_stop = least(part_start + col("end_offset"), lit(stop))
        offset_in_doc = (slice_start - part_start - col("offset")).cast("int")
        ids = F.slice("ids", offset_in_doc + 1, (slice_stop - slice_start).cast("int"))
        tokens_df = self._rows.filter(overlaps_range).join(part_offsets_df, "part")
        return tokens_df.select("doc_id", slice_start.alias("start"), ids.alias("ids"))


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> TokenFiles:
    """Encode full texts with the ``tokenizers`` library, append ``eos_id`` and write to ``path``.

    Null and empty texts are encoded as just ``eos_id``. Every row is written: rows with duplicate
    ids are ordered by text hash, and null ids sort last. An empty corpus produces files with no
    rows. The write fails if ``path`` already contains token files.
    """
    spark = docs_df.sparkSession
    get_encoder = broadcast_object(
        spark, LibraryEncoder(read_tokenizer(spark, tokenizer_file))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for chunk in ragged.chunk_by_size(
                text_bytes(batch["text"]), MAX_CHUNK_BYTES
            ):
                rows = batch[chunk]
                encoded = get_encoder().encode(rows["text"])
                ids = np.insert(
                    encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
                )
                offsets = encoded.offsets.to_numpy() + np.arange(len(rows) + 1)
                columns = {"part": rows["part"], "doc_id": rows["doc_id"]}
                columns |= {
                    "offset": tokens_written + offsets[:-1],
                    "end_offset": tokens_written + offsets[1:],
                }
                yield pa.record_batch(
                    columns | {"ids": ragged.to_list_array(offsets, ids)}
                )
                tokens_written += len(ids)

    sort_keys = (col("doc_id").asc_nulls_last(), xxhash64("text"))
    sorted_df = (
        select_id_and_text(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokens_df = sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
        encode_partition, _TOKENS_SCHEMA
    )
    tokens_df.write.options(**layout.options()).parquet(f"{path}/tokens")
    _build_part_manifest(
        spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    ).write.parquet(f"{path}/parts")
    return TokenFiles(spark, path)


def _build_part_manifest(tokens_df: DataFrame) -> DataFrame:
    """Build one manifest row per file. The unpartitioned window sees only one row per write task."""
    parts_df = tokens_df.groupBy("part").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.max("end_offset").alias("n_tokens"),
    )
    n_tokens = col("n_tokens")
    return parts_df.withColumn(
        "start", F.sum(n_tokens).over(Window.orderBy("part")) - n_tokens
    )


class LibraryEncoder:
    """Encodes Arrow columns with any tokenizer from the ``tokenizers`` library.

    If the tokens map directly to the input bytes, repeated pieces are encoded once and cached.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        affix_attrs = ("end_of_word_suffix", "continuing_subword_prefix")
        preserves_bytes = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
            and not any(getattr(tokenizer.model, attr, None) for attr in affix_attrs)
            and tokenizer.get_vocab().keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        )
        use_cache = preserves_bytes and supports_piecewise_encoding(tokenizer)
        self._cache = PieceCache(self._encode_pieces) if use_cache else None
        token_lengths = {
            id_: len(token) for token, id_ in tokenizer.get_vocab().items()
        }
        for id_, token in tokenizer.get_added_tokens_decoder().items():
            token_lengths[id_] = len(token.content.encode())
        self._widths = np.array(
            [token_lengths.get(id_, 0) for id_ in range(max(token_lengths) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for nulls."""
        if self._cache:
            return self._cache.encode(texts)
        return pa.array(
            map(self._ids, texts.fill_null("").to_pylist()), pa.list_(pa.int32())
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_pieces(self, pieces: Sequence[str]) -> list[bytes]:
        ids = np.array(self._ids("".join(pieces)), ID_TYPE)
        piece_offsets = ragged.lengths_to_offsets(
            [len(piece.encode()) for piece in pieces]
        )
        token_offsets = np.searchsorted(
            ragged.lengths_to_offsets(self._widths[ids]), piece_offsets
        )
        id_buffer = ids.tobytes()
        return [
            id_buffer[start:end]
            for start, end in pairwise((token_offsets * ID_TYPE.itemsize).tolist())
        ]
