"""MinHash signatures and similarity verification for the texts in a block.

Texts whose signatures match on an entire band are candidates. Their signatures are compared one
batch at a time, and a pair is pruned as soon as its posterior probability of reaching the threshold
is negligible. The remaining pairs are verified on their full shingle sets. This is BayesLSH-Lite
(Satuluri and Parthasarathy 2012).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from waferline.llm import ragged
from waferline.llm.tasks import to_struct_array
from waferline.llm.words import TokenizedTexts, hash_windows

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"
BYTES_PER_HASH = 2

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on whitespace, with A-Z lowercased. ``miss_probability`` is the false negative
    rate for a pair exactly at the threshold, and applies to banding and pruning separately. The
    rate drops quickly above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.band_hashes, self.batch_hashes) < 1:
            raise ValueError("shingles, bands and batches cannot be empty")

    @property
    def n_bands(self) -> int:
        """The number of bands needed to meet ``miss_probability`` for a pair at the threshold."""
        mismatch_prob = 1 - self.threshold**self.band_hashes
        return (
            math.ceil(math.log(self.miss_probability, mismatch_prob))
            if mismatch_prob
            else 1
        )

    @property
    def n_batches(self) -> int:
        return math.ceil(self.n_bands * self.band_hashes / self.batch_hashes)

    @property
    def n_hashes(self) -> int:
        return self.n_batches * self.batch_hashes

    def posteriors(self, n_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for each hash match count from 0 to ``n_compared``.

        Under a uniform prior the similarity has a beta posterior, whose tail is a binomial sum.
        """
        trials = n_compared + 1
        p = Fraction(str(self.threshold))
        terms = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        )
        return [float(total) for total in accumulate(terms)]

    def least_matches(self) -> list[int]:
        """Return the minimum hash matches a pair needs after each batch to remain a candidate."""
        batch_miss_prob = self.miss_probability / self.n_batches
        batch_ends = range(self.batch_hashes, self.n_hashes + 1, self.batch_hashes)
        return [
            min(end, int(np.searchsorted(self.posteriors(end), batch_miss_prob)))
            for end in batch_ends
        ]


def compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    """Compute the size, 128-bit digest and MinHash signature of each text's shingle set.

    The digest and signature of an empty set should not be used.
    """
    words = TokenizedTexts(texts, fold=True)
    starts, lengths = words.shingles(similarity.shingle_words)
    hashes = hash_windows(words.hashes(), starts, lengths)
    bounds = np.searchsorted(starts, words.offsets)
    shingle_sets = [
        ragged.sorted_unique(text_hashes)
        for text_hashes in np.split(hashes, bounds[1:-1])
    ]
    # Multiplying by an odd number permutes the 32-bit integers.
    seeds = range(similarity.n_hashes)
    multipliers = np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in seeds], np.uint32
    )
    return to_struct_array(
        n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
        digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        signature=pa.array(
            (_compute_signature(shingles, multipliers) for shingles in shingle_sets),
            pa.binary(),
        ),
    )


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    values = shingles.astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = values[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return (min_hashes >> 1).astype("<u2").tobytes()


class CandidateVerifier:
    """Verifies the candidate pairs in a block and links similar texts."""

    def __init__(self, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self._least_matches = similarity.least_matches()
        self._threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)

    def link(
        self,
        texts: pa.Array,
        signatures: pa.Array,
        labels: np.ndarray,
        skip_keys: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Return updated labels in which connected texts share their minimum label.

        Pairs with equal labels are already connected and are skipped. Pairs that match on any of
        the ``skip_keys`` columns are also skipped, because another block handles them.
        """
        hashes = np.frombuffer(ragged.get_text_buffers(signatures)[1], "<u2").reshape(
            len(labels), -1
        )
        bands, labels = self._bands(hashes), labels.copy()
        shingle_sets = _ShingleSets(texts, self._similarity.shingle_words)
        for text_idx in range(1, len(labels)):
            is_candidate = (bands[:, :text_idx] == bands[:, text_idx, None]).any(axis=0)
            for column in (labels, *skip_keys):
                is_candidate &= column[:text_idx] != column[text_idx]
            candidates = self.survivors(hashes, text_idx, np.flatnonzero(is_candidate))
            if len(candidates):
                intersection, union = shingle_sets.overlaps(text_idx, candidates)
                is_similar = (
                    intersection * self._threshold.denominator
                    >= union * self._threshold.numerator
                )
                merged_labels = np.append(
                    labels[candidates[is_similar]], labels[text_idx]
                )
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return labels

    def survivors(
        self, hashes: np.ndarray, text_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` sharing enough hashes with ``text_idx`` after every batch."""
        matches = np.zeros(len(candidates), np.int64)
        batch_size = self._similarity.batch_hashes
        for batch_idx, min_matches in enumerate(self._least_matches):
            if not len(candidates):
                break
            batch = hashes[:, batch_idx * batch_size : (batch_idx + 1) * batch_size]
            matches += (batch[candidates] == batch[text_idx]).sum(axis=1)
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates

    def _bands(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of bucket ids per band; texts that match on a band share an id."""
        n_bands = self._similarity.n_bands
        width = self._similarity.band_hashes
        bucket_ids = _factorize_rows(hashes[:, : n_bands * width].reshape(-1, width))
        return np.ascontiguousarray(bucket_ids.reshape(-1, n_bands).T)


class _ShingleSets:
    """Exact shingle sets for each text, with shingles identified by their words, not by a hash."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        words = TokenizedTexts(texts, fold=True)
        starts, lengths = words.shingles(shingle_words)
        shingle_codes = np.empty((len(starts), shingle_words), np.int32)
        for offset in range(shingle_words):
            codes = words.codes.take(starts + offset, mode="clip")
            shingle_codes[:, offset] = np.where(offset < lengths, codes, -1)
        text_shingle_pairs = ragged.sorted_unique(
            words.owners[starts] << 32 | _factorize_rows(shingle_codes)
        )
        self._shingles = text_shingle_pairs & 0xFFFFFFFF
        self._sizes = np.bincount(text_shingle_pairs >> 32, minlength=len(texts))
        self._offsets = ragged.lengths_to_offsets(self._sizes)
        self._held = np.zeros(len(starts), bool)

    def overlaps(
        self, text_idx: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of one text's set with each candidate's set."""
        shingles = self._shingles[self._offsets[text_idx] : self._offsets[text_idx + 1]]
        sizes = self._sizes[candidates]
        self._held[shingles] = True
        is_shared = self._held[
            self._shingles[ragged.concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._held[shingles] = False
        intersection = np.add.reduceat(
            is_shared, ragged.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return intersection, sizes + len(shingles) - intersection


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a matrix, giving identical rows the same integer code."""
    offsets = np.arange(len(rows) + 1) * rows.shape[1] * rows.itemsize
    packed = ragged.to_binary_array(
        offsets, np.ascontiguousarray(rows).reshape(-1).view(np.uint8)
    )
    return packed.dictionary_encode().indices.to_numpy()
