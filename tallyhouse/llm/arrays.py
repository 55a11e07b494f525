"""NumPy helpers for ragged data: texts, words or lists concatenated into flat arrays."""

from __future__ import annotations

from collections.abc import Sequence, Sized

import numpy as np


def get_lengths(items: Sequence[Sized]) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys that occur more than once, grouped by key."""
    order = np.argsort(keys)
    is_start = is_run_start(keys[order])
    return order[~(is_start & np.roll(is_start, -1))]


def concat_texts(
    texts: Sequence[bytes], separator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into one buffer, with ``separator`` between them and at both ends.

    Returns the buffer and an array of the texts' start offsets followed by the buffer length.
    """
    buffer = np.frombuffer(separator.join([b"", *texts, b""]), np.uint8)
    return buffer, offsets_of(get_lengths(texts) + len(separator)) + len(separator)


def sliding_uint64_view(buffer: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 at byte offset ``i``."""
    return np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair, using the SplitMix64 constants."""
    hashes = left.astype(np.uint64, copy=False) * 0x9E3779B97F4A7C15
    hashes += right.astype(np.uint64, copy=False)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes
