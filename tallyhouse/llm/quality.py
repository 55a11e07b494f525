"""Document quality filters based on word counts, repetition and compression ratio.

Text that zstandard compresses far better than prose is repetitive; text that barely compresses is encoded data
or noise. Longer texts compress better, so thresholds depend on length. Fixed-size chunks are also checked,
because a text that is half repetition and half noise has a normal overall ratio.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    get_lengths,
    segment_ids,
    hash_pairs,
    find_duplicate_indices,
)
from tallyhouse.llm.batches import to_utf8_bytes, with_arrow_columns
from tallyhouse.llm.words import WordBatch

SYMBOLS = b"#*$%&|<>"
# Growth factor between the starting text lengths of consecutive fitted bands.
_BAND_GROWTH = math.sqrt(2)


class CompressionBand(NamedTuple):
    """Accepted range of compression ratios (compressed / raw size) for texts of at least ``from_bytes`` bytes."""

    from_bytes: int
    low: float
    high: float


# Latin-script prose falls well inside each band: about 0.65 at 256 bytes and 0.4 at 64 KiB.
PROSE_BANDS = (
    CompressionBand(0, 0.35, 1.15),
    CompressionBand(256, 0.30, 0.90),
    CompressionBand(512, 0.26, 0.80),
    CompressionBand(1_024, 0.22, 0.74),
    CompressionBand(4_096, 0.18, 0.66),
    CompressionBand(16_384, 0.14, 0.58),
    CompressionBand(65_536, 0.10, 0.55),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds a document must meet. The bands are calibrated for the given compression ``level``."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_odd_chunk_percent: int = 40
    level: int = 3

    def __post_init__(self):
        starts = [band.from_bytes for band in self.bands]
        if starts[:1] != [0] or starts != sorted(set(starts)) or self.chunk_bytes < 1:
            raise ValueError(
                "bands must ascend from 0 bytes, and chunks have at least one byte"
            )

    def limits(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        starts, lows, highs = np.array(self.bands).T
        band_index = np.searchsorted(starts, n_bytes, side="right") - 1
        return lows[band_index], highs[band_index]


_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, reject_reason string, compression_ratio double, n_chunks long, n_odd_chunks long"""


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and a pass/fail result to each document.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words and :data:`SYMBOLS` characters.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``compression_ratio``, ``n_chunks`` and ``n_odd_chunks`` (chunks outside their band). The last chunk is aligned
      to the end of the text, so it may overlap the previous one. A text shorter than one chunk has no chunks.
    - ``kept`` and, for rejected documents, the first applicable ``reject_reason``: ``too_short``,
      ``repeated_words``, ``repetitive``, ``incompressible`` or ``odd_chunks``. A value equal to a threshold passes.

    A null or empty text has zero counts and a null ratio, and is rejected as too short.
    """
    return with_arrow_columns(
        docs,
        lambda texts: _evaluate_quality(to_utf8_bytes(texts), rules),
        ["text"],
        _RESULT_SCHEMA,
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, unchanged."""
    return (
        judge_quality(docs.select("text", F.struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )


def fit_bands(
    reference_docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tail: float = 0.005,
    margin: float = 0.03,
    min_documents: int = 20,
) -> QualityRules:
    """Return ``rules`` with compression bands fitted to trusted ``reference_docs``, one per length bucket.

    The default bands must accept any prose, so they also accept menus and symbol spam that compress only slightly
    better. Fitted bands reject those, but apply only to the languages and styles of the reference documents.

    Each band spans the ``tail`` to ``1 - tail`` quantiles of the ratio, widened by the fraction ``margin``.
    Documents that fail the base rules are excluded, and duplicate rows are counted separately. Buckets with fewer
    than ``min_documents`` keep their existing thresholds, so an empty input changes nothing.
    """
    if not 0 <= tail < 0.5 or margin < 0:
        raise ValueError("tail must be from 0 to below a half, and margin not negative")
    valid_df = judge_quality(reference_docs.select("text"), rules).filter(
        "NOT base_failed"
    )
    # Round the ratios so that each bucket's histogram stays small regardless of the document count.
    ratio_bounds = F.percentile(
        F.round("compression_ratio", 3), [float(tail), 1.0 - tail]
    )
    buckets_df = valid_df.groupBy(
        F.floor(F.log(_BAND_GROWTH, F.octet_length("text")))
    ).agg(ratio_bounds, F.count("*").alias("n"))

    bands = rules.bands
    for bucket, (low, high), _ in sorted(
        buckets_df.filter(F.col("n") >= min_documents).collect()
    ):
        start, end = (math.floor(_BAND_GROWTH**power) for power in (bucket, bucket + 1))
        fitted_band = CompressionBand(start, low * (1 - margin), high * (1 + margin))
        next_band = CompressionBand(end, *map(float, rules.limits(end)))
        if start < end:
            bands = [
                *(band for band in bands if not start <= band.from_bytes <= end),
                fitted_band,
                next_band,
            ]
    return replace(rules, bands=tuple(sorted(bands)))


def _evaluate_quality(texts: list[bytes], rules: QualityRules) -> tuple:
    words = WordBatch(texts)
    is_char_start = words.buffer & 0xC0 != 0x80
    word_chars = np.add.reduceat(
        words.in_word & is_char_start, words.text_starts[:-1], dtype=np.int32
    )
    n_symbols = [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
    n_dup_lines = list(map(_count_duplicate_lines, texts))
    n_repeat_words = _count_repeated_words(words)
    ratios, n_chunks, n_outlier_chunks = _compute_compression_stats(texts, rules)
    low, high = rules.limits(get_lengths(texts))

    failures = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratios < low,
        "incompressible": ratios > high,
        "odd_chunks": 100 * n_outlier_chunks > rules.max_odd_chunk_percent * n_chunks,
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    passed = reasons == ""
    base_failed = failures["too_short"] | failures["repeated_words"]
    base_metrics = (
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )
    return (
        *base_metrics,
        passed,
        pa.array(reasons, mask=passed),
        pa.array(ratios, mask=np.isnan(ratios)),
        n_chunks,
        n_outlier_chunks,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    hashes, text_indices, window_starts = words.windows(3)
    duplicate_starts = window_starts[
        find_duplicate_indices(hash_pairs(text_indices, hashes))
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(3):
        is_repeated[duplicate_starts + offset] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.offsets))


def _compute_compression_stats(
    texts: list[bytes], rules: QualityRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    chunk_size = rules.chunk_bytes
    ratios = np.array(
        [len(compress(text)) / len(text) if text else np.nan for text in texts]
    )
    lengths = get_lengths(texts)
    n_chunks = np.where(lengths < chunk_size, 0, -(-lengths // chunk_size))
    chunks = (
        (
            text[start : start + chunk_size]
            if start + chunk_size <= len(text)
            else text[-chunk_size:]
        )
        for text, count in zip(texts, n_chunks.tolist())
        for start in range(0, count * chunk_size, chunk_size)
    )
    chunk_ratios = np.fromiter(map(len, map(compress, chunks)), float) / chunk_size
    low, high = rules.limits(chunk_size)
    is_outlier = (chunk_ratios < low) | (chunk_ratios > high)
    return (
        ratios,
        n_chunks,
        np.bincount(segment_ids(n_chunks)[is_outlier], minlength=len(texts)),
    )
