"""Difference cover sampling of anchors, and their extension to candidate duplicate windows.

A set of residues is a difference cover if every residue is the difference of two of its members.
For any two copies of a passage, there is an offset smaller than the period at which both are at a
position in the cover (Burkhardt and Kärkkäinen 2003). Identical windows therefore always share an
*anchor* at the same offset, even though only a subset of each text's positions is hashed.
"""

from dataclasses import dataclass

import numpy as np

from waferline.llm import ragged
from waferline.llm.words import TokenizedTexts, hash_windows

# Perfect difference sets (Singer 1938) for the smallest periods.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors produce too many false positives to be worth extending.
_MIN_ANCHOR_WORDS = 7


@dataclass(frozen=True)
class DifferenceCover:
    """The sparsest anchor sampling that detects every duplicate span of ``window`` words."""

    window: int

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a window needs at least one word")

    @property
    def period(self) -> int:
        max_period = max(1, self.window - _MIN_ANCHOR_WORDS + 1)
        return max(period for period in DIFFERENCE_COVERS if period <= max_period)

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, words: TokenizedTexts) -> np.ndarray:
        """Return the start position of each anchor."""
        starts = words.windows(self.anchor_words)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        return starts[
            in_cover[(starts - words.offsets[words.owners[starts]]) % self.period]
        ]

    def extend(self, words: TokenizedTexts, anchors: np.ndarray) -> np.ndarray:
        """Return the start positions of all windows that contain one of the given anchors."""
        has_anchor = ragged.covered(
            len(words), np.maximum(anchors - self.period + 1, 0), anchors + 1
        )
        starts = words.windows(self.window)
        return starts[has_anchor[starts]]


class Anchors:
    """Anchors for a batch of texts. ``keys`` holds their distinct keys in ascending order.

    Each key stores a bucket id below ``n_buckets`` in its upper 32 bits and a hash in its lower 32
    bits. A hash collision only causes an unnecessary extension.
    """

    def __init__(
        self, words: TokenizedTexts, cover: DifferenceCover, n_buckets: int
    ) -> None:
        self.words = words
        self.cover = cover
        self.n_buckets = n_buckets
        self.word_hashes = words.hashes()
        self._starts = cover.anchors(words)
        keys = _make_bucket_keys(
            hash_windows(self.word_hashes, self._starts, cover.anchor_words), n_buckets
        )
        self._examples, self._kinds = ragged.distinct(keys)
        self.keys = keys[self._examples]

    def shared(self, cross_batch_indices: np.ndarray) -> np.ndarray:
        """Return the start positions of anchors that occur in multiple texts.

        ``cross_batch_indices`` identifies the ``keys`` that also occur in other batches.
        """
        is_shared = np.zeros(len(self.keys), bool)
        is_shared[cross_batch_indices] = True
        text_idx = self.words.owners[self._starts]
        is_shared[self._kinds[text_idx != text_idx[self._examples][self._kinds]]] = True
        return self._starts[is_shared[self._kinds]]


class CandidateWindows:
    """Candidate duplicate windows around a batch's shared anchors.

    Each distinct window has a key in ``keys`` and an independent 64-bit hash in ``checks``. Its
    entry in ``ranks`` is the minimum ``text_ranks`` value of the texts that contain it.
    """

    def __init__(
        self, anchors: Anchors, cross_batch_indices: np.ndarray, text_ranks: np.ndarray
    ) -> None:
        words = anchors.words
        self._length = anchors.cover.window
        self._n_words = len(words)
        self._starts = anchors.cover.extend(words, anchors.shared(cross_batch_indices))
        hashes = hash_windows(anchors.word_hashes, self._starts, self._length)
        keys = _make_bucket_keys(hashes, anchors.n_buckets)
        checksums = hash_windows(words.hashes(seed=1), self._starts, self._length).view(
            np.int64
        )
        unique_idx, self._kinds = ragged.distinct(keys, checksums)
        self.keys = keys[unique_idx]
        self.checks = checksums[unique_idx]
        self._own_ranks = text_ranks[words.owners[self._starts]]
        self.ranks = self._own_ranks[unique_idx]
        np.minimum.at(self.ranks, self._kinds, self._own_ranks)

    def repeated_words(self, duplicate_indices: np.ndarray) -> np.ndarray:
        """Return a mask of the words in windows that also occur in a text with a smaller rank.

        ``duplicate_indices`` identifies the ``keys`` that have a smaller rank in another batch.
        """
        is_duplicate = np.zeros(len(self.keys), bool)
        is_duplicate[duplicate_indices] = True
        starts = self._starts[
            is_duplicate[self._kinds] | (self._own_ranks > self.ranks[self._kinds])
        ]
        return ragged.covered(self._n_words, starts, starts + self._length)


def _make_bucket_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    buckets = (hashes >> np.uint64(32)) % np.uint64(n_buckets)
    return (buckets << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).view(np.int64)
