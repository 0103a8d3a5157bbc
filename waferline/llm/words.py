"""Word tokenisation of a chunk of texts into flat arrays, and hashing of sliding word windows.

Words and windows are indexed by their position among all words in the chunk.
"""

import re

import numpy as np
import pyarrow as pa
import xxhash

from waferline.llm import ragged
from waferline.llm.tasks import to_struct_array

SPANS_TYPE = "array<struct<first_word:long,n_words:long>>"

# 2^64 divided by the golden ratio, the usual multiplier for mixing bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_SPACE = build_byte_class_table(rb"[^ \t-\r]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")


class TokenizedTexts:
    """Texts split into words, the maximal runs of ``word_bytes``. If ``fold``, A-Z is lowercased.

    For each word, ``codes`` holds its index in ``vocabulary`` and ``owners`` the index of its text.
    For each text, ``counts`` holds its word count and ``offsets`` the position of its first word.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_SPACE, fold: bool = False
    ) -> None:
        self._bounds, self._data = ragged.get_text_buffers(texts)
        is_word_byte = np.frombuffer(self._data.translate(word_bytes), bool)
        self._starts, ends = ragged.find_true_runs(is_word_byte, self._bounds)
        lengths = ends - self._starts

        word_data = np.frombuffer(self._data.lower() if fold else self._data, np.uint8)[
            is_word_byte
        ]
        encoded = ragged.to_binary_array(
            ragged.lengths_to_offsets(lengths), word_data
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = np.searchsorted(self._starts, self._bounds)
        self.counts = np.diff(self.offsets)
        self.owners = ragged.lengths_to_segment_ids(self.counts)

    def __len__(self) -> int:
        return len(self.codes)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash per word, stable across chunks. Each seed gives independent hashes."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        hash_fn = xxhash.xxh3_64_intdigest
        return np.array([hash_fn(word, seed) for word in unique_words], np.uint64)[
            self.codes
        ]

    def windows(self, window_size: int) -> np.ndarray:
        """Return the start of every sliding window of ``window_size`` words within a single text."""
        return ragged.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def shingles(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle starts and lengths. A text with too few words, but at least one, is one shingle."""
        shingle_counts = np.maximum(self.counts - window_size + 1, self.counts > 0)
        lengths = np.repeat(np.minimum(self.counts, window_size), shingle_counts)
        return ragged.concat_ranges(self.offsets[:-1], shingle_counts), lengths

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return runs of words selected by ``mask`` as ``SPANS_TYPE``, indexed within each text."""
        run_starts, run_ends = ragged.find_true_runs(mask, self.offsets)
        relative_starts = run_starts - self.offsets[self.owners[run_starts]]
        runs = to_struct_array(
            first_word=relative_starts, n_words=run_ends - run_starts
        )
        return ragged.to_list_array(np.searchsorted(run_starts, self.offsets), runs)

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with the words selected by ``mask`` and their trailing separators removed."""
        run_starts, run_ends = ragged.find_true_runs(mask, self.offsets)
        next_word_starts = np.append(self._starts, len(self._data))[run_ends]
        byte_stops = np.minimum(
            next_word_starts, self._bounds[self.owners[run_starts] + 1]
        )
        byte_starts = self._starts[run_starts]
        offset_shifts = ragged.lengths_to_offsets(byte_stops - byte_starts)[
            np.searchsorted(run_starts, self.offsets)
        ]
        filtered_data = np.frombuffer(self._data, np.uint8)[
            ~ragged.covered(len(self._data), byte_starts, byte_stops)
        ]
        return (
            ragged.to_binary_array(self._bounds - offset_shifts, filtered_data)
            .cast(pa.binary())
            .view(pa.string())
        )


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Combine the word hashes of each window into one order-sensitive 64-bit hash."""
    window_hashes = np.zeros(len(starts), np.uint64)
    if not len(starts):
        return window_hashes
    min_length = np.min(lengths)
    for offset in range(np.max(lengths)):
        mixed = word_hashes[offset:].take(starts, mode="clip")
        mixed += window_hashes
        mixed *= HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
        window_hashes = (
            mixed
            if offset < min_length
            else np.where(offset < lengths, mixed, window_hashes)
        )
    return window_hashes
