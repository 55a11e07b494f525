"""A word-level encoding cache for tokenizers whose tokens never cross word boundaries.

Most words in a batch have appeared in an earlier one, and a cache lookup is much cheaper than encoding the word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import get_lengths, offsets_of

# Returns the token ids of each text, encoded with a leading space.
Encoder = Callable[[Sequence[bytes]], pa.ListArray]

# SentencePiece's whitespace marker, which it also treats as a space in its input.
SPACE_MARK = "\u2581"
MAX_CACHE_BYTES = 32 << 20

_SPACES = [SPACE_MARK, *filter(str.isspace, map(chr, range(ord("\u3000") + 1)))]
_IS_WHITESPACE_FINAL_BYTE = np.isin(
    np.arange(256), [space.encode()[-1] for space in _SPACES]
)


class WordCache:
    """A per-task cache of words and their token ids. It is cleared when its size exceeds ``max_bytes``."""

    def __init__(self, encoders: Sequence[Encoder], max_bytes: int = MAX_CACHE_BYTES):
        self._encoders = encoders
        self._most_bytes = max_bytes
        self._forget()

    @property
    def n_bytes(self) -> int:
        return sum(column.nbytes for column in (self._words, *self._ids))

    def encode(self, texts: Sequence[bytes]) -> list[pa.ListArray]:
        """Return each encoder's token ids for ``texts``, identical to encoding the full texts directly."""
        words, word_offsets = _split_space_prefixed_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        ids_by_word = [
            ids.take(cache_indices).take(dict_encoded.indices) for ids in self._ids
        ]
        if self.n_bytes > self._most_bytes:
            self._forget()
        return [
            pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)
            for ids in ids_by_word
        ]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of every word. ``words`` must be distinct."""
        cache_indices = np.full(len(words), -1)
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        unprefixed_words = [
            word[1:] for word in words.take(misses).to_numpy(zero_copy_only=False)
        ]
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = [
            pa.concat_arrays([ids, encode(unprefixed_words)])
            for ids, encode in zip(self._ids, self._encoders)
        ]
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = [pa.array([], pa.list_(pa.int32())) for _ in self._encoders]


def _split_space_prefixed_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each text and return its words, with leading spaces kept, and per-text word offsets."""
    data = np.frombuffer(b" ".join([b"", *texts]), np.uint8)
    text_offsets = offsets_of(get_lengths(texts) + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data == ord(" "))
    # Do not split a run of whitespace, since its tokenization depends on where it ends.
    is_boundary[space_positions] = ~_IS_WHITESPACE_FINAL_BYTE[data[space_positions - 1]]
    # Keep a trailing space with the preceding word, since SentencePiece adds no prefix space to an empty text.
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.searchsorted(boundaries, text_offsets)
