"""Detect and remove benchmark contamination in a training corpus.

Hashes of the benchmark's word windows (n-grams) are broadcast, every document window is looked up
against them, and matches are verified word by word. The corpus is never shuffled. Words are runs of
digits, letters and non-ASCII characters, with A-Z lowercased, so matching ignores punctuation.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_union, coalesce, col, sort_array, struct

from waferline.llm import ragged
from waferline.llm.corpus import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    checkpoint_and_cleanup,
    select_id_and_text,
)
from waferline.llm.tasks import (
    make_chunked_udf,
    broadcast_object,
    to_struct_array,
    text_bytes,
)
from waferline.llm.words import ALPHANUMERIC, SPANS_TYPE, TokenizedTexts, hash_windows

WINDOW_WORDS = 10
# The broadcast index is about eight times the size of the benchmark text it covers.
BROADCAST_TEXT_BYTES = 16 << 20

_MATCHES_SCHEMA = f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>, clean_text string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Return each document's ``n_words``, ``n_hit``, matched ``spans`` and matching ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word is matched if it lies within an
    occurrence of ``window`` consecutive words of an item, or of an entire shorter item. Item ids
    are returned as distinct, sorted strings; an item with a null id can match but is not listed.
    Null and empty texts have no words, and an empty benchmark matches nothing. Rows are processed
    independently, so duplicate rows and duplicate or null ids pass through.

    At most ``broadcast_text_bytes`` of items (or one oversized item) are broadcast at a time. A
    larger benchmark requires multiple scans of the corpus but produces the same result.
    """
    scanned = _scan_for_contamination(
        select_id_and_text(docs), benchmark, window, broadcast_text_bytes
    )
    return scanned.select("doc_id", "n_words", "n_hit", "spans", "item_ids")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = WINDOW_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, or remove only the matched spans.

    Rows without a match are returned unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned = _scan_for_contamination(
        alias_passthrough_columns(docs), benchmark, window, broadcast_text_bytes
    )
    if remove == "documents":
        return restore_passthrough_columns(scanned.filter(col("n_hit") == 0), docs)
    return restore_passthrough_columns(
        scanned.withColumn("text", coalesce("clean_text", "text")), docs
    )


class WindowIndex:
    """Inverted index from distinct word windows, sorted by hash, to the items containing them."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int) -> None:
        words = TokenizedTexts(texts, ALPHANUMERIC, fold=True)
        self._vocabulary = words.vocabulary
        self._codes = words.codes
        starts, lengths = words.shingles(window)
        hashes = hash_windows(words.hashes(), starts, lengths)
        order = np.argsort(hashes)
        starts = starts[order]
        lengths = lengths[order]
        hashes = hashes[order]

        is_first = ragged.run_start_mask(hashes) | ragged.run_start_mask(lengths)
        repeats = np.flatnonzero(~is_first)
        is_first[repeats] = ~self._spelled_alike(
            starts[repeats - 1], words, starts[repeats], lengths[repeats]
        )
        self._hashes = hashes[is_first]
        self._starts = np.int32(starts[is_first])
        self._lengths = np.int32(lengths[is_first])
        self._distinct_lengths = ragged.sorted_unique(lengths)

        self._item_ids = pc.unique(item_ids).drop_null().sort()
        item_indices = pc.index_in(item_ids, self._item_ids).fill_null(-1).to_numpy()
        self._items = item_indices[words.owners[starts]]
        self._item_offsets = np.int32(
            np.append(np.flatnonzero(is_first), len(is_first))
        )

        # A single-hash Bloom filter rejects nearly all corpus windows before the binary search.
        self._slots = np.zeros(16 * len(self._hashes) + 1, bool)
        self._slots[self._hashes % np.uint64(len(self._slots))] = True

    def occurrences(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the starts and ends of verified matches in ``words``, and each text's item ids."""
        word_hashes = words.hashes()
        candidates = [
            self._look_up(words, word_hashes, length)
            for length in self._distinct_lengths
        ]
        starts, entries = np.hstack([np.empty((2, 0), np.int64), *candidates])
        is_match = self._spelled_alike(
            self._starts[entries], words, starts, self._lengths[entries]
        )
        starts = starts[is_match]
        entries = entries[is_match]
        item_ids = self._item_lists(words.owners[starts], entries, len(words.counts))
        return starts, starts + self._lengths[entries], item_ids

    def _look_up(
        self, words: TokenizedTexts, word_hashes: np.ndarray, length: int
    ) -> np.ndarray:
        """Pair the start of each ``length``-word window with every index entry sharing its hash."""
        starts = words.windows(length)
        hashes = hash_windows(word_hashes, starts, length)
        is_candidate = self._slots[hashes % np.uint64(len(self._slots))]
        starts = starts[is_candidate]
        hashes = hashes[is_candidate]
        entry_starts = np.searchsorted(self._hashes, hashes)
        counts = np.searchsorted(self._hashes, hashes, "right") - entry_starts
        entries = ragged.concat_ranges(entry_starts, counts)
        return np.stack([np.repeat(starts, counts), entries])[
            :, self._lengths[entries] == length
        ]

    def _spelled_alike(
        self,
        indexed_starts: np.ndarray,
        words: TokenizedTexts,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for offset in range(lengths.max(initial=0)):
            offsets = np.minimum(offset, lengths - 1)
            indexed_words = self._vocabulary.take(self._codes[indexed_starts + offsets])
            query_words = words.vocabulary.take(words.codes[starts + offsets])
            is_equal &= pc.equal(indexed_words, query_words).to_numpy(
                zero_copy_only=False
            )
        return is_equal

    def _item_lists(
        self, texts: np.ndarray, entries: np.ndarray, n_texts: int
    ) -> pa.Array:
        unique_idx, _ = ragged.distinct(texts, entries)
        item_starts = self._item_offsets[entries[unique_idx]]
        counts = self._item_offsets[entries[unique_idx] + 1] - item_starts
        texts = np.repeat(texts[unique_idx], counts)
        items = self._items[ragged.concat_ranges(item_starts, counts)]
        unique_idx, _ = ragged.distinct(texts, items)
        non_null_idx = unique_idx[items[unique_idx] >= 0]
        offsets = np.searchsorted(texts[non_null_idx], np.arange(n_texts + 1))
        return ragged.to_list_array(offsets, self._item_ids.take(items[non_null_idx]))


def _scan_for_contamination(
    df: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Add the match columns, scanning the corpus once per benchmark block."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    df = df.withColumns(
        {"spans": array().cast(SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for block_idx, (item_ids, texts) in enumerate(
        _iter_benchmark_blocks(benchmark, block_bytes)
    ):
        index = WindowIndex(
            pa.array(item_ids, pa.string()), pa.array(texts, pa.binary()), window
        )
        df = _merge_matches(checkpoint_and_cleanup(df) if block_idx else df, index)
    return df


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[list, list]]:
    """Yield item ids and texts in size-limited blocks, or one empty block if there are no items."""
    items = benchmark.filter(col("text").isNotNull()).select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    item_ids, texts, total_bytes = [], [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(text) + len(item_id or "") + 1
        if texts and total_bytes + item_bytes > block_bytes:
            yield item_ids, texts
            item_ids, texts, total_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        total_bytes += item_bytes
    yield item_ids, texts


def _merge_matches(df: DataFrame, index: WindowIndex) -> DataFrame:
    """Find matches against ``index`` and merge them with the results of previous scans."""
    get_index = broadcast_object(df.sparkSession, index)

    def find_matches(chunk: pa.StructArray) -> pa.StructArray:
        texts, spans = chunk.flatten()
        words = TokenizedTexts(texts, ALPHANUMERIC, fold=True)
        starts, ends, item_ids = get_index().occurrences(words)
        prev_starts, prev_lengths = (
            field.to_numpy() for field in spans.flatten().flatten()
        )
        prev_starts = prev_starts + np.repeat(words.offsets[:-1], spans.value_lengths())
        hit_mask = ragged.covered(
            len(words),
            np.r_[starts, prev_starts],
            np.r_[ends, prev_starts + prev_lengths],
        )
        n_hit = words.count(hit_mask)
        return to_struct_array(
            n_words=words.counts,
            n_hit=n_hit,
            spans=words.spans(hit_mask),
            item_ids=item_ids,
            clean_text=pc.if_else(n_hit > 0, words.without(hit_mask), None),
        )

    match_udf = make_chunked_udf(
        find_matches, _MATCHES_SCHEMA, lambda batch: text_bytes(batch.field("text"))
    )
    updates = {
        name: col("found")[name] for name in ("n_words", "n_hit", "spans", "clean_text")
    }
    updates["item_ids"] = sort_array(array_union("item_ids", "found.item_ids"))
    udf_input = struct(col("text").cast("string").alias("text"), "spans")
    return (
        df.withColumn("found", match_udf(udf_input)).withColumns(updates).drop("found")
    )
