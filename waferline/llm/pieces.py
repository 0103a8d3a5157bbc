"""Piecewise tokenization with a cache, so that a repeated piece is encoded only once.

A *piece* starts with a run of whitespace, or with a comma or period after a letter. Common
byte-level tokenizers never merge across these boundaries; ``supports_piecewise_encoding`` checks
this for a given tokenizer.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from waferline.llm import ragged
from waferline.llm.words import build_byte_class_table, hash_windows
from waferline.sources.files import SharedPath

ID_TYPE = np.dtype(np.int32)
CACHE_SLOTS = 1_500_007

_SPACE = build_byte_class_table(rb"[ \t-\r]")
_LETTER = build_byte_class_table(rb"[A-Za-z]")
_PUNCTUATION = build_byte_class_table(rb"[.,]")
_PIECE_BATCH_SIZE = 200
# Each cache slot stores a piece, its length and its token ids: 64 bytes in total.
_KEY_BYTES = 24
_IDS_PER_SLOT = 10


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    if directory is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the folder of the tokenizer files or set TOKENIZER_DIR")
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a ``tokenizers`` JSON file as text. Executors do not need a copy of the file.

    A path without a URI scheme is local to the machine that submits the job.
    """
    return SharedPath(
        spark, path if ":/" in path else f"file:{os.path.abspath(path)}"
    ).read_text()


def supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    """Check that piecewise and whole-text pre-tokenization agree on all character class triples."""

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def split_pieces(text: str) -> list[str]:
        data = text.encode()
        return [
            data[start:end].decode()
            for start, end in pairwise(
                _find_piece_offsets(np.array([0, len(data)]), data)
            )
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.lstrip or token.rstrip or len(split_pieces(f"a{token.content}.")) > 1
        for token in added_tokens
    ):
        return False
    if tokenizer.pre_tokenizer is None or getattr(tokenizer.model, "dropout", None):
        return False
    probe = "".join(map("".join, product("sB1.,'-é \n\xa0", repeat=3)))
    return pre_tokenize(probe) == [
        word for piece in split_pieces(probe) for word in pre_tokenize(piece)
    ]


class PieceCache:
    """Caching text encoder, backed by a function from pieces to token ids as ``ID_TYPE`` bytes.

    Each call to the function receives pieces that would split at the same boundaries if
    concatenated. Short pieces are stored in a direct-mapped cache of ``slots`` slots, where a
    collision evicts the previous entry.
    """

    def __init__(
        self,
        encode_pieces: Callable[[Sequence[str]], Sequence[bytes]],
        slots: int = CACHE_SLOTS,
    ) -> None:
        if slots < 1:
            raise ValueError("the cache needs at least one slot")
        self._encode_pieces = encode_pieces
        self._shape = slots, _KEY_BYTES + _IDS_PER_SLOT * ID_TYPE.itemsize
        self._table: np.ndarray | None = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null."""
        bounds, data = ragged.get_text_buffers(texts)
        piece_offsets = _find_piece_offsets(bounds, data)
        pieces = ragged.to_binary_array(piece_offsets, data).dictionary_encode()
        offsets, ids = ragged.get_text_buffers(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        text_offsets = (
            offsets[np.searchsorted(piece_offsets, bounds)] // ID_TYPE.itemsize
        )
        return ragged.to_list_array(text_offsets, np.frombuffer(ids, ID_TYPE))

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        if self._table is None:
            self._table = np.zeros(self._shape, np.uint8)
        keys, lengths = _pad_to_matrix(pieces, _KEY_BYTES, 0)
        keys[:, -1] = np.minimum(lengths, _KEY_BYTES)
        keys_u64 = keys.view(np.uint64)
        hashes = hash_windows(
            keys_u64.ravel(),
            np.arange(len(keys)) * keys_u64.shape[1],
            keys_u64.shape[1],
        )
        slots = hashes % np.uint64(len(self._table))
        rows = self._table[slots]
        hit = (rows[:, :_KEY_BYTES].view(np.uint64) == keys_u64).all(axis=1)

        ids = rows[hit, _KEY_BYTES:].view(ID_TYPE)
        offsets = ragged.lengths_to_offsets((ids >= 0).sum(axis=1)) * ID_TYPE.itemsize
        cached_ids = ragged.to_binary_array(offsets, ids[ids >= 0].view(np.uint8))
        new_ids = self._encode_new(pieces.filter(~hit))
        values, sizes = _pad_to_matrix(new_ids, _IDS_PER_SLOT * ID_TYPE.itemsize, 0xFF)
        cacheable = (lengths[~hit] < _KEY_BYTES) & (sizes <= values.shape[1])
        self._table[slots[~hit][cacheable]] = np.hstack([keys[~hit], values])[cacheable]
        indices = np.where(hit, np.cumsum(hit), len(cached_ids) + np.cumsum(~hit)) - 1
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        encoded = [b""] * len(texts)
        for group in _group_joinable_pieces(texts):
            for index, ids in zip(
                group, self._encode_pieces([texts[i] for i in group]), strict=True
            ):
                encoded[index] = ids
        return pa.array(encoded, pa.large_binary())


def _pad_to_matrix(
    values: pa.Array, width: int, pad_byte: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of values padded or truncated to ``width`` bytes, and their full lengths."""
    offsets, data = ragged.get_text_buffers(values)
    rows = sliding_window_view(np.frombuffer(data + bytes(width), np.uint8), width)[
        offsets[:-1]
    ]
    lengths = np.diff(offsets)
    return (
        np.where(np.arange(width) < lengths[:, None], rows, np.uint8(pad_byte)),
        lengths,
    )


def _group_joinable_pieces(pieces: Sequence[str]) -> Iterator[list[int]]:
    """Yield batches of indices of pieces that are safe to concatenate.

    Pieces that start with a space or newline and have no trailing whitespace are batched together.
    Every other piece gets its own batch.
    """
    joinable = []
    for index, piece in enumerate(pieces):
        if piece[0] in " \n" and not piece[-1].isspace():
            joinable.append(index)
        else:
            yield [index]
    for start in range(0, len(joinable), _PIECE_BATCH_SIZE):
        yield joinable[start : start + _PIECE_BATCH_SIZE]


def _find_piece_offsets(bounds: np.ndarray, data: bytes) -> np.ndarray:
    """Return the byte offsets of the pieces in a buffer of concatenated texts."""
    is_space, is_letter, is_punctuation = (
        np.frombuffer(data.translate(table), bool)
        for table in (_SPACE, _LETTER, _PUNCTUATION)
    )
    starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # Non-ASCII whitespace has UTF-8 lead byte C2, E1, E2 or E3, and belongs to the adjacent run.
    codes = np.frombuffer(data, np.uint8)
    second_last, third_last = (codes.take(starts - lag, mode="clip") for lag in (2, 3))
    is_ambiguous = (second_last == 0xC2) | ((third_last >= 0xE1) & (third_last <= 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_punctuation[1:]
    is_boundary[starts[~is_ambiguous]] = True
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)
