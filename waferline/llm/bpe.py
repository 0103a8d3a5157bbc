"""Byte-pair encoding (BPE) and decoding of a corpus using a ``tokenizers`` file.

The file's normaliser and pre-tokenizer split text into words, so every script is classified as the
vocabulary expects. Merging and decoding are handled by ``waferline.llm.transducer``. The tokenizer
is broadcast, and no shuffle is required.
"""

import json
import re
from array import array
from bisect import bisect
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from waferline.llm import ragged
from waferline.llm.corpus import select_id_and_text
from waferline.llm.pieces import (
    CACHE_SLOTS,
    ID_TYPE,
    PieceCache,
    read_tokenizer,
    supports_piecewise_encoding,
)
from waferline.llm.tasks import (
    id_bytes,
    make_chunked_udf,
    broadcast_object,
    to_struct_array,
)
from waferline.llm.transducer import (
    MergeTransducer,
    IncrementalDecoder,
    build_byte_decoder,
)

_ID_BATCH_SIZE = 8192


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    with_decoded: bool = False,
    cache_slots: int = CACHE_SLOTS,
) -> DataFrame:
    """Encode each text as token ``ids``, without adding special tokens, truncating or padding.

    Special tokens that appear literally in a text are mapped to their ids. ``with_decoded`` adds a
    ``decoded`` column in the same pass, showing what is lost in a round trip. Null and empty texts
    have no ids. Rows are encoded independently, so duplicate rows and duplicate or null ``doc_id``
    values are preserved, and an empty corpus yields an empty report. Each worker caches up to
    ``cache_slots`` encoded words at 64 bytes each, trading memory for speed without affecting the
    result.
    """
    spark = docs.sparkSession
    get_codec = broadcast_object(
        spark, Codec(read_tokenizer(spark, tokenizer_file), cache_slots)
    )

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = get_codec().encode(texts)
        return to_struct_array(
            ids=ids, **({"decoded": get_codec().decode(ids)} if with_decoded else {})
        )

    encode_udf = make_chunked_udf(
        encode, "ids array<int>" + (", decoded string" * with_decoded)
    )
    encoded_df = select_id_and_text(docs).select(
        "doc_id", encode_udf("text").alias("coded")
    )
    return encoded_df.select("doc_id", "coded.*")


def decode_ids(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any column of that name.

    Special tokens are included in the output. If the tokenizer file has no decoder, tokens are
    joined with spaces. Null lists decode to empty strings, and null or unknown ids are skipped.
    """
    spark = encoded_df.sparkSession
    get_codec = broadcast_object(spark, Codec(read_tokenizer(spark, tokenizer_file)))
    decode_udf = make_chunked_udf(
        lambda ids: get_codec().decode(ids), "string", id_bytes
    )
    return encoded_df.withColumn("decoded", decode_udf(col("ids")))


class Codec:
    """Encoder and decoder for Arrow arrays that matches the tokenizer in ``tokenizer_json``."""

    def __init__(self, tokenizer_json: str, cache_slots: int = CACHE_SLOTS) -> None:
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model, decoder = spec["model"], spec["decoder"]
        if not (_is_plain_byte_bpe(spec) and supports_piecewise_encoding(tokenizer)):
            raise ValueError(
                "only byte-level BPE tokenizers that split at white space are supported"
            )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.transducer = MergeTransducer(model["vocab"], merges, word_suffix)

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cache = PieceCache(self._encode_pieces, cache_slots)

        vocab = model["vocab"] | self._added
        self._separator, byte_decoder = (
            (b"", build_byte_decoder()) if decoder else (b" ", {})
        )
        self._spellings = np.full(max(vocab.values()) + 1, b"", object)
        for token, id_ in vocab.items():
            is_byte_level = all(symbol in byte_decoder for symbol in token)
            self._spellings[id_] = (
                bytes(map(byte_decoder.get, token)) if is_byte_level else token.encode()
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.encode(texts)

    def decoder(self) -> IncrementalDecoder:
        """Create an incremental decoder for this vocabulary."""
        return IncrementalDecoder(self._spellings, self._separator)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        decoder, texts = self.decoder(), []
        offsets = ragged.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        for ids in np.split(id_lists.flatten().fill_null(-1).to_numpy(), offsets[1:-1]):
            starts = range(0, len(ids), _ID_BATCH_SIZE)
            parts = [
                decoder.feed(ids[start : start + _ID_BATCH_SIZE]) for start in starts
            ]
            texts.append("".join([*parts, decoder.finish()]))
        return pa.array(texts, pa.string())

    def _encode_pieces(self, pieces: Sequence[str]) -> list[bytes]:
        if self._around_added.search("".join(pieces)):
            return [
                b"".join(map(self._encode_part, self._around_added.split(p)))
                for p in pieces
            ]
        return self._encode_plain(pieces)

    def _encode_part(self, part: str) -> bytes:
        if part in self._added:
            return array(ID_TYPE.char, [self._added[part]]).tobytes()
        return self._encode_plain([part])[0]

    def _encode_plain(self, pieces: Sequence[str]) -> list[bytes]:
        if self._normalizer is not None:
            pieces = list(map(self._normalizer.normalize_str, pieces))
        ends = list(accumulate(map(len, pieces)))
        encoded = [array(ID_TYPE.char) for _ in pieces]
        for word, (start, _) in self._splitter.pre_tokenize_str("".join(pieces)):
            encoded[bisect(ends, start)].extend(self.transducer.transduce(word))
        return [ids.tobytes() for ids in encoded]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        model.get("type") == "BPE"
        and not (model.get("continuing_subword_prefix") or model.get("ignore_merges"))
        and model["vocab"].keys() >= build_byte_decoder().keys()
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        == "ByteLevel"
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
        and not any(
            token["normalized"] or token["single_word"]
            for token in spec["added_tokens"]
        )
    )
