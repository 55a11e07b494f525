"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches". The L longest lists are set aside. A set that appears in T lists must appear in at least T - L of the short
ones, so a heap merge of those yields the candidates. The long lists are then probed for them by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush, heapreplace

import numpy as np

from tallyhouse.llm.arrays import (
    get_lengths,
    offsets_of,
    is_run_start,
    segment_ids,
    concat_ranges,
)

# The paper's coefficient in L = T / (mu * log2(longest list) + 1).
_MU = 0.0085
_PROBE_BATCH_SIZE = 1 << 15
# A binary search costs about as much as scanning this many posting list entries.
_PROBE_COST = 8
_MAX_BITMAP_WORDS = 32


class InvertedIndex:
    """An index from each token to its posting list: the ascending ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.n_sets = len(sets)
        self.heads = np.flatnonzero(is_run_start(tokens[order]))
        self.tokens = tokens[order[self.heads]]
        self.lengths = np.diff(self.heads, append=len(tokens))
        self.members = segment_ids(get_lengths(sets))[order]
        # Store all posting lists in one sorted array so that a single binary search can probe any of them.
        self.entries = segment_ids(self.lengths) * self.n_sets + self.members

    def search(
        self, query: np.ndarray, required: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Return the ids of ``eligible`` sets whose overlap with ``query`` meets their ``required`` count (>= 1)."""
        empty_result = np.empty(0, np.int64)
        if not eligible.any():
            return empty_result
        threshold = int(required[eligible].min())
        list_ids = np.searchsorted(self.tokens, query)
        list_ids = list_ids[self.tokens.take(list_ids, mode="clip") == query]
        if len(list_ids) < threshold:
            return empty_result
        list_ids = list_ids[np.argsort(self.lengths[list_ids], kind="stable")]
        n_long = min(
            threshold - 1,
            int(threshold / (_MU * math.log2(self.lengths[list_ids[-1]]) + 1)),
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - n_long])

        candidates, overlaps = merge_skip(
            *self._narrowed(short_lists, eligible), threshold - n_long
        )
        while True:
            can_match = overlaps + len(long_lists) >= required[candidates]
            candidates = candidates[can_match]
            overlaps = overlaps[can_match]
            if not len(candidates) or not len(long_lists):
                return candidates
            probe_batch, long_lists = np.split(
                long_lists, [_PROBE_BATCH_SIZE // len(candidates) + 1]
            )
            overlaps += self._probe(probe_batch, candidates).sum(axis=0)

    def _narrowed(
        self, list_ids: np.ndarray, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated eligible postings and their count per list, by the cheaper of probing or scanning."""
        set_ids = np.flatnonzero(eligible)
        lengths = self.lengths[list_ids]
        if len(set_ids) * len(list_ids) * _PROBE_COST < lengths.sum():
            is_member = self._probe(list_ids, set_ids)
            return np.broadcast_to(set_ids, is_member.shape)[is_member], is_member.sum(
                axis=1
            )
        postings = self.members[concat_ranges(self.heads[list_ids], lengths)]
        is_eligible = eligible[postings]
        return postings[is_eligible], np.bincount(
            segment_ids(lengths)[is_eligible], minlength=len(list_ids)
        )

    def _probe(self, list_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Check whether each posting list contains each set id, using binary search."""
        probe_keys = list_ids[:, None] * self.n_sets + set_ids
        return (
            self.entries.take(np.searchsorted(self.entries, probe_keys), mode="clip")
            == probe_keys
        )


class BitmapFilter:
    """Compact per-set bitmaps that give an upper bound on pairwise overlap, following Sandes, Teodoro and Melo.

    Tokens that occur in only one set are excluded. Each bit that differs between two bitmaps implies at least one
    more token that the two sets do not share.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        _, tokens, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = frequencies[tokens] > 1
        set_ids = segment_ids(get_lengths(sets))[is_shared]
        tokens = tokens[is_shared]
        self.sizes = np.bincount(set_ids, minlength=len(sets))
        bits = np.zeros(
            (
                len(sets),
                64 * min(len(tokens) // (48 * len(sets)) + 1, _MAX_BITMAP_WORDS),
            ),
            bool,
        )
        # Assign bits by frequency rank so that the most frequent tokens do not collide with each other.
        ranks = np.empty_like(frequencies)
        ranks[np.argsort(-frequencies)] = np.arange(len(ranks))
        bits[set_ids, ranks[tokens] % bits.shape[1]] = True
        self.words = np.packbits(bits, axis=1).view(np.uint64).T.copy()

    def most_overlap(self, set_id: int, n_others: int) -> np.ndarray:
        """Return an upper bound on the overlap between set ``set_id`` and each of the first ``n_others`` sets."""
        size = self.sizes[set_id]
        other_sizes = self.sizes[:n_others]
        hamming_distances = np.bitwise_count(
            self.words[:, :n_others] ^ self.words[:, [set_id]]
        ).sum(axis=0, dtype=np.int16)
        return np.minimum(
            np.minimum(other_sizes, size), (other_sizes + size - hamming_distances) >> 1
        )


def merge_skip(
    postings: np.ndarray, lengths: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set ids that appear in at least ``threshold`` posting lists, and their occurrence counts.

    ``postings`` must be the concatenation of at least ``threshold`` lists, each sorted in ascending order.
    """
    # Each heap entry packs a set id and its position into one integer. Every list ends with a sentinel above all ids.
    sentinel = int(postings.max(initial=0)) + 1
    postings = np.insert(postings, np.cumsum(lengths), sentinel)
    offsets = offsets_of(lengths + 1)
    stride = len(postings)
    entries = (postings * stride + np.arange(stride)).tolist()
    list_end = np.repeat(offsets[1:] - 1, lengths + 1)
    heap = [entries[position] for position in offsets[:-1].tolist()]
    heapify(heap)

    matches = []
    while (set_id := heap[0] // stride) < sentinel:
        count, next_id_key = 0, (set_id + 1) * stride
        while (top := heap[0]) < next_id_key:
            heapreplace(heap, entries[top % stride + 1])
            count += 1
        if count >= threshold:
            matches.append((set_id, count))
            continue
        # No id below the threshold-th smallest head can appear in enough lists, so skip the lagging lists ahead to it.
        lagging_positions = [heappop(heap) % stride for _ in range(threshold - 1)]
        target = heap[0] // stride * stride
        for position in lagging_positions:
            heappush(
                heap,
                entries[bisect_left(entries, target, position, list_end[position])],
            )
    return tuple(np.array(matches, np.int64).reshape(-1, 2).T)
