"""Split a batch of texts into words and compute 64-bit hashes of word n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

from tallyhouse.llm.arrays import (
    sliding_uint64_view,
    concat_texts,
    segment_ids,
    hash_pairs,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are rare enough to be hashed individually.
_LONG_WORD_BYTES = 48


class WordBatch:
    """Texts split on whitespace. Word ``i`` is ``buffer[starts[i]:ends[i]]``; text ``t`` starts at word ``offsets[t]``."""

    def __init__(self, texts: Sequence[bytes]):
        self.buffer, self.text_starts = concat_texts(texts, b" " * 8)
        # Unsigned subtraction wraps, so one comparison covers tab (9) to carriage return (13).
        self.in_word = (self.buffer != 32) & (self.buffer - 9 > 4)
        boundaries = np.flatnonzero(self.in_word[1:] != self.in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed over all its bytes."""
        chunks = sliding_uint64_view(self.buffer)
        lengths = self.ends - self.starts
        hashes = hash_pairs(
            lengths, chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = hash_pairs(
                hashes[pending],
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)],
            )
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.buffer[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and first word index of each n-gram of ``length`` words within a text."""
        hashes = self.hashes()
        for step in doubling_steps(1, length):
            hashes = hash_pairs(hashes[:-step], hashes[step:])
        window_counts = np.maximum(self.counts - length + 1, 0)
        window_starts = concat_ranges(self.offsets[:-1], window_counts)
        return hashes[window_starts], segment_ids(window_counts), window_starts


def doubling_steps(length: int, target: int) -> Iterator[int]:
    """Yield the increase in window length at each doubling. The final halves may overlap to stop at ``target``."""
    while length < target:
        step = min(length, target - length)
        yield step
        length += step
