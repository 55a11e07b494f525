"""Similarity digests built from a text's statistically improbable features, following Roussev.

Every 32-byte window is ranked by how far its entropy deviates from that of typical prose. Each run of 32 consecutive
windows votes for its rarest, and a window with at least 8 votes becomes a feature. Selection is local, so a passage
yields the same features regardless of its position. Features are inserted into a sequence of small Bloom filters in
text order, and similarity measures how far the bit overlap of two digests' filters exceeds that expected by chance.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    sliding_uint64_view,
    concat_texts,
    offsets_of,
    is_run_start,
    hash_pairs,
)
from tallyhouse.llm.batches import to_utf8_bytes, with_arrow_columns

# Digest format parameters. Digests are only comparable if they were built with the same values.
WINDOW_BYTES = 32
MIN_VOTES = 8
FILTER_BYTES = 256
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
# Window entropy in bits per byte. Separator lines and padding, which unrelated texts share, fall below WEAK_ENTROPY.
TYPICAL_ENTROPY, WEAK_ENTROPY = 3.7, 1.5

_FILTER_BITS = 8 * FILTER_BYTES
# Fraction of the range between chance overlap and full overlap that is still treated as noise.
_NOISE_MARGIN = 0.1
_SEGMENT_BYTES = 1 << 16
# These bytes never occur in valid UTF-8. _GAP separates texts, and _FILLER pads a short text to one window.
_GAP, _FILLER = b"\xff", b"\xfe"
# Entropy is summed in fixed point so that the result is exact regardless of a text's position in the batch.
_UNITS_PER_BIT = 1 << 16
_MAX_ENTROPY = int(np.log2(WINDOW_BYTES)) * _UNITS_PER_BIT
_COUNTS = np.arange(WINDOW_BYTES + 1)
# Entry n is the decrease in a window's entropy when the count of one byte value rises from n - 1 to n.
_ENTROPY_LOSS = np.diff(
    np.rint(
        _COUNTS * np.log2(np.maximum(_COUNTS, 1)) * _UNITS_PER_BIT / WINDOW_BYTES
    ).astype(np.int64),
    prepend=0,
)


def with_fingerprint(
    docs: DataFrame, text: Column | str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add the base64 digest of ``text`` as column ``name``. For long texts it is about a tenth of the input size.

    A digest depends only on its own text. A text shorter than one window, including null or empty text, yields a
    single feature and therefore only matches itself.
    """
    return with_arrow_columns(
        docs,
        lambda texts: (compute_digests(to_utf8_bytes(texts)),),
        [text],
        f"`{name}` string",
    )


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two digests: 1 for equal texts, about 0 for unrelated ones, null if either is null."""

    def compare_all(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(to_utf8_bytes(left_digests), to_utf8_bytes(right_digests))
        return pa.array(
            [compare_digests(*pair) if all(pair) else None for pair in pairs],
            pa.float64(),
        )

    return F.arrow_udf(compare_all, "double")(left, right)


def compute_digests(texts: Sequence[bytes]) -> list[bytes]:
    """Compute the base64-encoded similarity digest of each text."""
    padded = [
        text.replace(_GAP, _FILLER).ljust(WINDOW_BYTES, _FILLER) for text in texts
    ]
    buffer, starts = concat_texts(padded, _GAP * WINDOW_BYTES)
    feature_offsets = _find_feature_offsets(buffer)
    hashes = np.zeros(len(feature_offsets), np.uint64)
    uint64_view = sliding_uint64_view(buffer)
    for offset in range(0, WINDOW_BYTES, 8):
        hashes = hash_pairs(hashes, uint64_view[feature_offsets + offset])
    text_ids = np.searchsorted(starts, feature_offsets, side="right") - 1
    first_seen = np.sort(np.unique(hash_pairs(text_ids, hashes), return_index=True)[1])
    hashes = hashes[first_seen]
    text_ids = text_ids[first_seen]

    n_features = np.bincount(text_ids, minlength=len(texts))
    filter_offsets = offsets_of(-(-n_features // FILTER_FEATURES))
    filter_ids = (
        filter_offsets[text_ids]
        + (np.arange(len(text_ids)) - offsets_of(n_features)[text_ids])
        // FILTER_FEATURES
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, _FILTER_BITS)
        bits[filter_ids, bit_idx] = True
    return [
        b64encode(filters)
        for filters in np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])
    ]


def compare_digests(left: bytes, right: bytes) -> float:
    """Score each Bloom filter against its best match in the other digest, and return the mean weighted by set bits."""
    filters_a, filters_b = sorted(
        (_decode_bloom_filters(left), _decode_bloom_filters(right)), key=len
    )
    bit_counts_a = _count_set_bits(filters_a)
    bit_counts_b = _count_set_bits(filters_b)
    total_score_a = 0.0
    best_scores_b = np.zeros(len(filters_b))
    for bloom, n_bits in zip(filters_a, bit_counts_a):
        max_overlap = np.minimum(n_bits, bit_counts_b)
        expected_overlap = n_bits * bit_counts_b / _FILTER_BITS
        cutoff = expected_overlap + _NOISE_MARGIN * (max_overlap - expected_overlap)
        scores = max_overlap * np.maximum(
            (_count_set_bits(bloom & filters_b) - cutoff) / (max_overlap - cutoff), 0
        )
        total_score_a += scores.max()
        np.maximum(best_scores_b, scores, out=best_scores_b)
    return float(
        (total_score_a + best_scores_b.sum())
        / (bit_counts_a.sum() + bit_counts_b.sum())
    )


def _decode_bloom_filters(digest: bytes) -> np.ndarray:
    return np.frombuffer(b64decode(digest), np.uint64).reshape(-1, FILTER_BYTES // 8)


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)


def _find_feature_offsets(buffer: np.ndarray) -> np.ndarray:
    """Return each feature's start offset. Segments overlap by the full voting range, so boundaries have no effect."""
    offsets_by_segment = []
    for start in range(0, len(buffer) - WINDOW_BYTES, _SEGMENT_BYTES):
        context_start = max(start - WINDOW_BYTES, 0)
        offsets = (
            _select_feature_windows(
                _rank_windows(
                    buffer[context_start : start + _SEGMENT_BYTES + 2 * WINDOW_BYTES]
                )
            )
            + context_start
        )
        offsets_by_segment.append(
            offsets[(start <= offsets) & (offsets < start + _SEGMENT_BYTES)]
        )
    return np.concatenate(offsets_by_segment)


def _rank_windows(data: np.ndarray) -> np.ndarray:
    """Rank each window: at most 0 by rarity (lower is rarer), 1 if low-entropy, 2 if it overlaps a text separator."""
    # Count each byte's value in the window that starts at that byte and in the window that ends at it.
    forward_counts, backward_counts = np.ones((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        forward_counts[:-distance] += is_equal
        backward_counts[distance:] += is_equal
    loss_added = offsets_of(_ENTROPY_LOSS.take(backward_counts))
    loss_removed = offsets_of(_ENTROPY_LOSS.take(forward_counts))
    entropy = _MAX_ENTROPY - (loss_added[WINDOW_BYTES:] - loss_removed[:-WINDOW_BYTES])

    ranks = -np.abs(entropy - int(TYPICAL_ENTROPY * _UNITS_PER_BIT))
    ranks[entropy < int(WEAK_ENTROPY * _UNITS_PER_BIT)] = 1
    # A separator is one window long, so any window that overlaps it must start or end inside it.
    is_separator = data == _GAP[0]
    ranks[is_separator[: len(ranks)] | is_separator[WINDOW_BYTES - 1 :]] = 2
    return ranks


def _select_feature_windows(ranks: np.ndarray) -> np.ndarray:
    """Return the windows that rank lowest in at least ``MIN_VOTES`` runs of consecutive windows (leftmost on ties)."""
    rolling_min = (ranks << 32) + np.arange(len(ranks))
    width = 1
    while width < WINDOW_BYTES:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    run_starts = np.flatnonzero(is_run_start(rolling_min))
    selected = (
        rolling_min[
            run_starts[np.diff(run_starts, append=len(rolling_min)) >= MIN_VOTES]
        ]
        & 0xFFFFFFFF
    )
    return selected[ranks[selected] < 2]
