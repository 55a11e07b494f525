"""Align the output of two tokenizers and count token id co-occurrences across a corpus.

Both tokenizers encode the text with a leading space. A *group* ends at every byte offset where they share a token
boundary, and every token from the first, A, is *linked* to every token from the second, B, in the same group. The
*count* of an id pair is its document frequency: the number of documents in which it is linked.

Duplicates are common and tokenization is expensive, so rows are deduplicated by shuffling on the full text. Each
distinct text is aligned once, its pairs are weighted by its row count, and its metrics are joined back to the documents.

A text has no tokens if it is null or empty, or if it fails to round-trip through either tokenizer, as happens with
normalised characters and invalid UTF-8. Special tokens that appear in a text are treated as plain text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    get_lengths,
    offsets_of,
    is_run_start,
    segment_ids,
    concat_ranges,
)
from tallyhouse.llm.batches import iter_slices, to_utf8_bytes, with_arrow_columns
from tallyhouse.llm.bpe import BytePairTokenizer
from tallyhouse.llm.word_memory import SPACE_MARK, WordCache
from tallyhouse.llm.workspace import workspace
from tallyhouse.operators.rows import join_skewed_lookup
from tallyhouse.session import checkpoint_df

# Broadcast up to this many of the most frequent pairs (34 MB at most).
MAX_BROADCAST_PAIRS = 2_000_000
# A task flushes its partial counts once it has buffered more pairs than this.
_MAX_BUFFERED_PAIRS = 1_000_000
# Link arrays are large relative to the input text, so use smaller slices than the default.
_SLICE_BYTES = 1 << 20
# An id pair is packed into one integer. Within a batch, the text index occupies the bits above the two ids.
_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1
_PAIR_MASK = (1 << 2 * _ID_BITS) - 1
# Groups with more links than this (e.g. a long run of one letter) are pre-aggregated by id before the cross product.
_LARGE_GROUP_SIZE = 64
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class Tokenizer(Protocol):
    """Tokenizer interface for alignment: the bytes of each token id, and an encoder that adds a leading space.

    ``by_word`` guarantees that a word, including its leading spaces, encodes to the same ids in any context. If both
    tokenizers set it, each task encodes a word once and caches the result.
    """

    spellings: pa.BinaryArray
    by_word: bool

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray: ...


class PrefixSpaceBpeTokenizer:
    """A byte-level BPE tokenizer, loaded from a ``tokenizers`` JSON file, that prepends a space to each text.

    ``by_word`` is safe if the tokenizer splits on the standard byte-level pattern and does not normalise text.
    """

    def __init__(self, path: str | Path, by_word: bool = False):
        self._tokenizer = BytePairTokenizer(path, read_specials=False)
        self.spellings = self._tokenizer.spellings.fill_null(b"")
        self.by_word = by_word

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        return self._tokenizer.encode([b" " + text for text in texts])


class SentencePieceTokenizer:
    """A wrapper for a SentencePiece model that adds its own leading space. The model is serialised with the job.

    ``by_word`` is safe for a BPE model without normalisation: merges cannot cross word boundaries unless a piece does.
    """

    def __init__(self, path: str | Path, by_word: bool = False):
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=str(path))

        def get_token_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )

        self.spellings = pa.array(map(get_token_bytes, range(len(model))), pa.binary())
        self.by_word = by_word
        if by_word and any(
            b" " in piece.lstrip(b" ") for piece in self.spellings.to_pylist()
        ):
            raise ValueError(
                f"{path} has pieces that span words, and cannot be encoded by word"
            )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        return pa.array(
            self._model.encode(list(texts), num_threads=1), pa.list_(pa.int32())
        )


def align_tokens(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Add a ``groups`` column with the ``a`` and ``b`` token ids of each group, in order. Does not shuffle."""
    aligner = _Aligner(a, b)

    def compute_groups(texts: pa.Array) -> tuple:
        aligned = aligner.align(to_utf8_bytes(texts))
        ids = [
            pa.ListArray.from_arrays(offsets_of(side.per_group), side.ids)
            for side in (aligned.a, aligned.b)
        ]
        return (
            pa.ListArray.from_arrays(
                offsets_of(aligned.n_groups),
                pa.StructArray.from_arrays(ids, ["a", "b"]),
            ),
        )

    return with_arrow_columns(
        docs,
        compute_groups,
        ["text"],
        "groups array<struct<a: array<int>, b: array<int>>>",
        _SLICE_BYTES,
    )


def count_aligned_pairs(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Return one row per linked ``a_id`` and ``b_id``, with its ``count`` and an ``is_best`` flag.

    ``is_best`` marks the highest count for each A id, including ties. Those rows map one vocabulary onto the other,
    e.g. for embedding transfer. Duplicate input rows are each counted.
    """
    pair_counts = _count_pairs(_align_distinct_texts(docs, a, b))
    return pair_counts.selectExpr(
        f"int(pair >> {_ID_BITS}) AS a_id",
        f"int(pair & {_ID_MASK}) AS b_id",
        "count",
        "is_best",
    )


def measure_alignment(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return ``doc_id`` and alignment metrics for every row of ``docs``, including duplicates and null ids.

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: token, group and link counts; 0 without tokens, as are the next two.
    - ``n_best``: the number of links whose pair has the highest count for its A id, including ties.
    - ``count_sum``: the sum of pair counts over all links; null on bigint overflow.
    - ``groups``: the token ids, formatted as ``a1,a2|b1;a3|b2,b3``; empty without tokens.

    Args:
        keep_groups: Transform applied to ``groups`` before it is stored and joined. The raw column is about four
            times the size of the text.
        max_broadcast_pairs: Maximum number of pairs to broadcast. Less frequent pairs are joined instead, so this
            affects performance but not the result.
    """
    with workspace(docs.sparkSession) as materialise:
        aligned_df = materialise(
            _align_distinct_texts(docs, a, b).withColumn(
                "groups", keep_groups(F.col("groups"))
            )
        )
        scores = _score_texts(
            aligned_df, materialise(_count_pairs(aligned_df)), max_broadcast_pairs
        )
        metrics = aligned_df.drop("copies", "links").join(scores, "text_id")
        joined_df = join_skewed_lookup(
            docs.select("doc_id", _text_id()), metrics, ["text_id"]
        )
        return checkpoint_df(joined_df.select("doc_id", *_METRIC_COLUMNS, "groups"))


def _text_id() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_id")


def _align_distinct_texts(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Return one aligned row per distinct text. With map-side aggregation, a hot text is shuffled once per task."""
    aligner = _Aligner(a, b)

    def align_batch(texts: pa.Array) -> tuple:
        aligned = aligner.align(to_utf8_bytes(texts))
        n_links = _sum_segments(
            aligned.a.per_group * aligned.b.per_group, aligned.n_groups
        )
        sizes = aligned.a.per_text, aligned.b.per_text, aligned.n_groups, n_links
        return *sizes, aligner.written(aligned), _BatchLinks.of(aligned).packed()

    distinct_df = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(
        F.count("*").alias("copies")
    )
    schema = (
        "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
    )
    return with_arrow_columns(
        distinct_df.select("*", _text_id()), align_batch, ["text"], schema, _SLICE_BYTES
    ).drop("text")


def _count_pairs(aligned_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pa.table(
            {"pair": np.zeros(0, np.int64), "count": np.zeros(0, np.int64)}
        )
        for batch, links in _unpack_links(batches):
            batch_counts = pa.table(
                {
                    "pair": links.pairs,
                    "count": np.repeat(batch["copies"].to_numpy(), links.per_text),
                }
            )
            grouped = pa.concat_tables([counts, batch_counts]).group_by(
                "pair", use_threads=False
            )
            counts = grouped.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            )
            if len(counts) > _MAX_BUFFERED_PAIRS:
                yield from counts.to_batches()
                counts = counts[:0]
        yield from counts.to_batches()

    partial_counts = aligned_df.select("copies", "links").mapInArrow(
        count_partition, "pair long, count long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    # Each window partition holds one A id, so its size is bounded by B's vocabulary size.
    max_count = F.max("count").over(Window.partitionBy(F.shiftright("pair", _ID_BITS)))
    return counts.withColumn("is_best", F.col("count") == max_count)


def _score_texts(
    aligned_df: DataFrame, pair_counts: DataFrame, max_broadcast_pairs: int
) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` per text. Frequent pairs are broadcast to avoid shuffling hot keys."""
    broadcast_pairs = aligned_df.sparkSession.sparkContext.broadcast(
        _collect_frequent_pairs(pair_counts, max_broadcast_pairs)
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_pairs, counts, is_best = broadcast_pairs.value
        for batch, links in _unpack_links(batches):
            indices = np.searchsorted(frequent_pairs, links.pairs)
            # Texts whose sum could overflow int64 also fall back to the join, which sums as decimal.
            fits_int64 = (
                _sum_segments(links.times, links.per_text) * float(counts.max())
                < 2.0**62
            )
            is_resolved = (frequent_pairs[indices] == links.pairs) & np.repeat(
                fits_int64, links.per_text
            )
            weights = links.times * is_resolved
            unresolved = np.flatnonzero(~is_resolved)
            unresolved_links = pa.StructArray.from_arrays(
                [links.pairs[unresolved], links.times[unresolved]], ["pair", "times"]
            )
            scores = {
                "n_best": _sum_segments(weights * is_best[indices], links.per_text),
                "count_sum": _sum_segments(weights * counts[indices], links.per_text),
                "others": pa.ListArray.from_arrays(
                    np.searchsorted(unresolved, offsets_of(links.per_text)),
                    unresolved_links,
                ),
            }
            yield pa.record_batch({"text_id": batch["text_id"], **scores})

    schema = "text_id binary, n_best long, count_sum long, others array<struct<pair: long, times: long>>"
    partial_scores = aligned_df.select("text_id", "links").mapInArrow(
        score_partition, schema
    )
    # Keep partial scores only on each text's first row. Texts with no unresolved pairs get a non-matching join key.
    exploded_df = partial_scores.selectExpr(
        "* EXCEPT (others)", "posexplode_outer(others) AS (place, other)"
    ).selectExpr(
        "text_id",
        "IF(place > 0, 0, n_best) AS n_best",
        "IF(place > 0, 0, count_sum) AS count_sum",
        "coalesce(other.pair, ~(xxhash64(text_id) >>> 1)) AS pair",
        "other.times",
    )
    agg_exprs = (
        "sum(n_best + IF(is_best, times, 0)) AS n_best",
        "try_cast(sum(count_sum + coalesce(CAST(times AS DECIMAL(19)) * count, 0)) AS BIGINT) AS count_sum",
    )
    return (
        exploded_df.join(pair_counts, "pair", "left")
        .groupBy("text_id")
        .agg(*map(F.expr, agg_exprs))
    )


def _collect_frequent_pairs(
    pair_counts: DataFrame, max_pairs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect up to ``max_pairs`` of the most frequent pairs, thresholding on the bit length of their counts.

    Returns the ``pair``, ``count`` and ``is_best`` arrays, sorted by pair and each ending in a sentinel.
    """
    bit_length = F.length(F.bin("count"))
    min_bits = 64
    n_pairs = 0
    for n_bits, bucket_size in sorted(
        pair_counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (n_pairs := n_pairs + bucket_size) <= max_pairs:
            min_bits = n_bits
    frequent_pairs = (
        pair_counts.filter(bit_length >= min_bits).toArrow().sort_by("pair")
    )
    sentinel = {"pair": _PAIR_MASK + 1, "count": 0, "is_best": False}
    return tuple(
        np.append(frequent_pairs[name].to_numpy(), value)
        for name, value in sentinel.items()
    )


class _TokenizedBatch(NamedTuple):
    """One tokenizer's flattened ids for a batch, with token counts per text and per group."""

    ids: np.ndarray
    per_text: np.ndarray
    per_group: np.ndarray


class _AlignedBatch(NamedTuple):
    a: _TokenizedBatch
    b: _TokenizedBatch
    n_groups: np.ndarray


class _Aligner:
    def __init__(self, a: Tokenizer, b: Tokenizer):
        self._tokenizers = (a, b)
        self._n_ids = max(len(a.spellings), len(b.spellings))
        if self._n_ids > _ID_MASK:
            raise ValueError(f"a vocabulary may have at most {_ID_MASK:,} ids")
        self._words = (
            WordCache([a.encode, b.encode]) if a.by_word and b.by_word else None
        )

    def align(self, texts: Sequence[bytes]) -> _AlignedBatch:
        prefixed, is_valid = (
            pa.array([b" " + text for text in texts], pa.binary()),
            get_lengths(texts) > 0,
        )
        encoded = (
            self._words.encode(texts)
            if self._words
            else [tokenizer.encode(texts) for tokenizer in self._tokenizers]
        )
        for tokenizer, ids in zip(self._tokenizers, encoded):
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(
                    ids.offsets, tokenizer.spellings.take(ids.values)
                ),
                b"",
            )
            is_valid &= pc.equal(decoded, prefixed).to_numpy(zero_copy_only=False)

        # After filtering, both sides decode to the same bytes, so offsets can accumulate across the whole batch.
        valid_ids = [ids.filter(is_valid).flatten().to_numpy() for ids in encoded]
        token_lengths = (
            pc.binary_length(tokenizer.spellings).to_numpy()
            for tokenizer in self._tokenizers
        )
        end_offsets = [
            np.cumsum(lengths[ids], dtype=np.int64)
            for lengths, ids in zip(token_lengths, valid_ids)
        ]
        boundary_counts = np.zeros(end_offsets[0][-1:].sum() + 1, np.uint8)
        for offsets in end_offsets:
            boundary_counts[offsets] += 1
        group_ends = [
            np.flatnonzero(boundary_counts[offsets] == 2) for offsets in end_offsets
        ]
        a, b = (
            _TokenizedBatch(
                ids,
                id_lists.value_lengths().to_numpy() * is_valid,
                np.diff(ends, prepend=-1),
            )
            for ids, id_lists, ends in zip(valid_ids, encoded, group_ends)
        )
        return _AlignedBatch(
            a, b, np.diff(np.searchsorted(group_ends[0], offsets_of(a.per_text)))
        )

    def written(self, aligned: _AlignedBatch) -> pa.StringArray:
        """Format each text's groups as a string, using a lookup table of ids with their trailing delimiters."""
        a, b, _ = aligned
        a_starts, b_starts, text_starts = map(
            offsets_of, (a.per_group, b.per_group, a.per_text + b.per_text)
        )
        lookup_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        lookup_indices[
            np.arange(len(a.ids)) + np.repeat(b_starts[:-1], a.per_group)
        ] = (4 * a.ids)
        lookup_indices[np.arange(len(b.ids)) + np.repeat(a_starts[1:], b.per_group)] = (
            4 * b.ids
        )
        lookup_indices[a_starts[1:] + b_starts[:-1] - 1] += 1
        lookup_indices[a_starts[1:] + b_starts[1:] - 1] += 2
        lookup_indices[text_starts[1:][a.per_text > 0] - 1] += 1
        return pc.binary_join(
            pa.ListArray.from_arrays(
                text_starts, self._marked_ids.take(lookup_indices)
            ),
            "",
        )

    @cached_property
    def _marked_ids(self) -> pa.StringArray:
        return pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(self._n_ids)
                for sep in (",", "|", ";", "")
            ]
        )


class _BatchLinks(NamedTuple):
    """The flattened distinct id pairs of each text in a batch; ``times`` is each pair's link count in its text."""

    pairs: np.ndarray
    times: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, aligned: _AlignedBatch) -> _BatchLinks:
        a, b, n_groups = aligned
        a_keys = (
            segment_ids(a.per_text) << 2 * _ID_BITS | a.ids.astype(np.int64) << _ID_BITS
        )
        a_starts = offsets_of(a.per_group)
        b_starts = offsets_of(b.per_group)
        is_small = a.per_group * b.per_group <= _LARGE_GROUP_SIZE
        fanout = np.repeat(b.per_group * is_small, a.per_group)
        linked_b_ids = b.ids[
            concat_ranges(np.repeat(b_starts[:-1], a.per_group), fanout)
        ]
        keys, counts = np.unique(
            np.repeat(a_keys, fanout) | linked_b_ids, return_counts=True
        )

        large_group_links = []
        for group in np.flatnonzero(~is_small):
            a_unique, a_counts = np.unique(
                a_keys[a_starts[group] : a_starts[group + 1]], return_counts=True
            )
            b_unique, b_counts = np.unique(
                b.ids[b_starts[group] : b_starts[group + 1]], return_counts=True
            )
            large_group_links.append(
                (
                    (a_unique[:, None] | b_unique).ravel(),
                    np.outer(a_counts, b_counts).ravel(),
                )
            )
        if large_group_links:
            keys, counts = map(np.concatenate, zip((keys, counts), *large_group_links))
            order = np.argsort(keys, kind="stable")
            run_starts = np.flatnonzero(is_run_start(keys[order]))
            keys = keys[order[run_starts]]
            counts = np.add.reduceat(counts[order], run_starts)
        return cls(
            keys & _PAIR_MASK,
            counts,
            np.bincount(keys >> 2 * _ID_BITS, minlength=len(n_groups)),
        )

    def packed(self) -> list[bytes]:
        """Compress each text's links to about three bytes per pair, using byte planes since most are constant."""
        planes = np.column_stack([self.pairs, self.times]).view(np.uint8).T
        compress = zstandard.ZstdCompressor(level=1).compress
        starts = offsets_of(self.per_text).tolist()
        return [
            compress(planes[:, start:end].tobytes())
            for start, end in zip(starts, starts[1:])
        ]


def _unpack_links(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _BatchLinks]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["links"], 2 * _SLICE_BYTES)
    ):
        planes = [
            np.frombuffer(decompress(packed), np.uint8).reshape(16, -1)
            for packed in chunk["links"].to_pylist()
        ]
        pairs, counts = np.ascontiguousarray(np.hstack(planes).T).view(np.int64).T
        yield chunk, _BatchLinks(
            pairs.copy(), counts.copy(), np.array([plane.shape[1] for plane in planes])
        )


def _sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive segments of the given lengths."""
    return np.diff(offsets_of(values)[offsets_of(lengths)])
