"""A streaming byte pair encoding (BPE) transducer and its incremental decoder.

Applying BPE merges does not require the whole word: later input can only affect a bounded suffix
of the symbols already read (Berglund and van der Merwe 2023). The transducer computes this lookahead
bound and emits every token before it, so memory use is constant regardless of word length.
"""

import codecs
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice, pairwise

import numpy as np

# Sentinel rank, greater than that of any real merge.
_NO_MERGE = 1 << 29


def build_byte_decoder() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents.

    Visible Latin-1 characters map to themselves. Other bytes use code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    remapped = {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


def compute_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return how many trailing symbols of a partial word may be retokenised by later input.

    Consider applying the merges in order to a prefix and to any extension of it. The results agree
    up to a boundary, initially the end of the prefix. The boundary moves left only when a merge
    spans it, and then by the length of the left token. ``lookahead_by_token`` tracks how far it
    can have moved when a given token immediately follows it.
    """
    lookahead_by_token: dict[str, int] = defaultdict(int)
    for left, right in merges:
        if left + right in lookahead_by_token:
            raise ValueError(
                f"{left + right!r} is made twice, or used before it is made"
            )
        lookahead_by_token[left] = max(
            lookahead_by_token[left], lookahead_by_token[right] + len(left)
        )
        lookahead_by_token[left + right] = lookahead_by_token[left]
    return max(lookahead_by_token.values(), default=0)


class MergeTransducer:
    """Encodes a word's symbols as token ids. ``end_of_word_suffix`` is appended to the last symbol."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        self.lookahead = compute_lookahead(merges)
        self.capacity = 2 * self.lookahead + max(map(len, vocabulary)) + 1
        self._inner = {
            token: id_ for token, id_ in vocabulary.items() if len(token) == 1
        }
        self._last = {
            id_: vocabulary[symbol + end_of_word_suffix]
            for symbol, id_ in self._inner.items()
        }
        self._widths = {id_: len(token) for token, id_ in vocabulary.items()}
        self._products = [vocabulary[left + right] for left, right in merges]
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(vocabulary.values()) + 1)
        ]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocabulary[left]][vocabulary[right]] = rank

    def transduce(self, symbols: Iterable[str]) -> Iterator[int]:
        """Yield each token of a word once it is stable, buffering at most ``capacity`` symbols."""
        symbol_ids = map(self._inner.__getitem__, symbols)
        capacity = self.capacity
        buffer = list(islice(symbol_ids, capacity))
        while len(buffer) == capacity:
            yield from self._release(buffer)
            buffer += islice(symbol_ids, capacity - len(buffer))
        if buffer:
            buffer[-1] = self._last[buffer[-1]]
            yield from self._merged(buffer)

    def _release(self, buffer: list[int]) -> Iterator[int]:
        """Yield tokens that end before the lookahead window and remove their symbols from ``buffer``."""
        # Exclude the last symbol: it only confirms that the preceding ones do not end the word.
        for token in self._merged(buffer[:-1]):
            if len(buffer) - self._widths[token] <= self.lookahead:
                return
            del buffer[: self._widths[token]]
            yield token

    def _merged(self, tokens: list[int]) -> list[int]:
        """Apply the lowest-rank merge in place, leftmost first, until none applies."""
        ranks, merged_ids = self._ranks, self._products
        pair_ranks = [
            ranks[left].get(right, _NO_MERGE) for left, right in pairwise(tokens)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
            i = pair_ranks.index(min_rank)
            tokens[i] = merged_id = merged_ids[min_rank]
            del tokens[i + 1], pair_ranks[i]
            if i:
                pair_ranks[i - 1] = ranks[tokens[i - 1]].get(merged_id, _NO_MERGE)
            if i < len(pair_ranks):
                pair_ranks[i] = ranks[merged_id].get(tokens[i + 1], _NO_MERGE)
        return tokens


class IncrementalDecoder:
    """Decodes the token ids of a single text in chunks of any size.

    ``token_bytes`` maps each id to its bytes, and ``separator`` is inserted between tokens. The
    decoder tracks whether it has seen a token and buffers up to three bytes of an incomplete UTF-8
    sequence. Invalid bytes are replaced with U+FFFD.
    """

    def __init__(self, token_bytes: np.ndarray, separator: bytes = b"") -> None:
        self._spellings = token_bytes
        self._separator = separator
        self._started = False
        self._unfinished = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode ``ids`` and return the completed characters. Out-of-vocabulary ids are skipped."""
        ids = np.asarray(ids, np.int64)
        tokens = self._spellings[
            ids[(ids >= 0) & (ids < len(self._spellings))]
        ].tolist()
        if not tokens:
            return ""
        data = self._separator.join(
            [self._unfinished, *tokens] if self._started else tokens
        )
        text, bytes_consumed = codecs.utf_8_decode(data, "replace", False)
        self._started, self._unfinished = True, data[bytes_consumed:]
        return text

    def finish(self) -> str:
        """Flush any incomplete UTF-8 sequence as U+FFFD and reset the decoder."""
        remainder = self._unfinished.decode(errors="replace")
        self._started, self._unfinished = False, b""
        return remainder
