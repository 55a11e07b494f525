"""Cross-document substring deduplication using prefix doubling.

A long window can be a duplicate only if both its halves are. Short windows are therefore compared across the
corpus first; those shared with another document are doubled and compared again, until they reach the target
length or no candidates remain. A doubled window's hash is derived from the hashes of its halves, as in
Karp-Miller-Rosenberg, so only the first level reads text and later levels scale with the amount of duplication.
Hashes are 64-bit. At the last level, where a collision would remove unrelated words, both half hashes must match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm import postings as post
from tallyhouse.llm.arrays import is_run_start, hash_pairs
from tallyhouse.llm.batches import (
    to_string_array,
    columns_except,
    to_utf8_bytes,
    with_arrow_columns,
)
from tallyhouse.llm.words import WordBatch, doubling_steps
from tallyhouse.llm.workspace import workspace
from tallyhouse.session import checkpoint_df

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_REMOVALS_SCHEMA = f"doc long, version int, spans {_SPANS_TYPE}"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, first_window: int = 16
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are matched exactly, by hash, against the original input rather than the partially deduplicated text.
    Retained text keeps its whitespace. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``
    (word offsets, end exclusive). ``first_window`` is the initial window size; it affects cost, not the result.

    Passages repeated only within one document are retained, as are texts shorter than a window; a null text becomes
    empty. Rows with the same id are never deduplicated against each other, whether or not their texts match.
    Rows with a null id are excluded from matching.
    """
    if min(window, first_window) < 1:
        raise ValueError("windows have at least one word")
    n_bytes, has_duplicate_ids = docs.agg(
        F.sum(F.octet_length("text")), F.count("doc_id") > F.count_distinct("doc_id")
    ).first()
    # Distinguish texts that share an id. If ids are unique, a constant suffices and adds no shuffle payload.
    version = F.hash(docs["text"]) if has_duplicate_ids else F.lit(0)
    texts_df = docs.select(
        docs["doc_id"].cast("long").alias("doc"), version.alias("version"), "text"
    ).dropna(subset="doc")
    removals_df = _find_removal_spans(
        texts_df,
        (n_bytes or 0) // post.BYTES_PER_WORD,
        min(first_window, window),
        window,
    )

    joined_df = docs.join(
        removals_df,
        (docs["doc_id"] == removals_df["doc"]) & (version == removals_df["version"]),
        "left",
    )
    spans = F.coalesce(removals_df["spans"], F.array().cast(_SPANS_TYPE)).alias(
        "removed_spans"
    )
    joined_df = joined_df.select(*columns_except(docs, "removed_spans"), spans)
    return with_arrow_columns(
        joined_df,
        _remove_spans,
        ["text", "removed_spans"],
        "text string, n_words long, n_removed long",
    )


def _find_removal_spans(
    texts_df: DataFrame, n_windows: int, first_window: int, window: int
) -> DataFrame:
    """Return the spans to remove for each document that has any."""
    with workspace(texts_df.sparkSession) as materialise:
        hash_exchange, doc_exchange = _create_exchanges(n_windows)
        windows_df = hash_exchange.send_texts(
            texts_df, partial(_build_window_postings, length=first_window)
        )
        candidates_df = materialise(
            _find_shared_windows(hash_exchange.buckets(windows_df), doc_exchange)
        )
        steps = list(doubling_steps(first_window, window))
        for level, step in enumerate(steps, 1):
            n_candidates = candidates_df.agg(F.sum("n_postings")).first()[0]
            if not n_candidates:
                break
            candidates_by_doc = doc_exchange.buckets(candidates_df)
            hash_exchange, doc_exchange = _create_exchanges(n_candidates)
            extended_df = _extend_windows(
                candidates_by_doc, step, hash_exchange, is_last=level == len(steps)
            )
            candidates_df = materialise(
                _find_shared_windows(hash_exchange.buckets(extended_df), doc_exchange)
            )
        return checkpoint_df(
            _merge_duplicate_windows(doc_exchange.buckets(candidates_df), window)
        )


def _create_exchanges(n_windows: int) -> tuple[post.Exchange, post.Exchange]:
    """Create one level's two shuffles: by window hash to find matches, then by document to regroup them."""
    return post.Exchange(n_windows, post.by_name), post.Exchange(
        n_windows, post.by_document
    )


def _build_window_postings(rows: pa.RecordBatch, length: int) -> np.ndarray:
    texts_by_key = dict(
        zip(
            zip(rows["doc"].to_pylist(), rows["version"].to_pylist()),
            to_utf8_bytes(rows["text"]),
        )
    )
    doc_ids, versions = np.array(list(texts_by_key), np.int64).T
    words = WordBatch(list(texts_by_key.values()))
    hashes, text_indices, window_starts = words.windows(length)
    return post.create_postings(
        name=hashes,
        doc=doc_ids[text_indices],
        version=versions[text_indices],
        place=window_starts - words.offsets[text_indices],
    )


def _find_shared_windows(
    windows_by_hash: GroupedData, doc_exchange: post.Exchange
) -> DataFrame:
    """Find the windows that occur in multiple documents and serialise them for the shuffle by document."""

    def filter_bucket(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shared_postings in post.iter_shared_postings(bucket):
            yield doc_exchange.send(
                shared_postings[list(post.POSTING.names)].astype(
                    post.POSTING, copy=False
                )
            )

    return windows_by_hash.applyInArrow(filter_bucket, post.PARCELS)


def _extend_windows(
    candidates_by_doc: GroupedData,
    step: int,
    hash_exchange: post.Exchange,
    is_last: bool,
) -> DataFrame:
    """Extend windows by ``step`` words, keeping only those whose sub-windows are all candidates."""

    def extend_bucket(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings, positions = _sort_distinct_postings(bucket)
        left_indices = np.flatnonzero(positions[step:] - positions[:-step] == step)
        fields = {
            field: postings[field][left_indices]
            for field in ("doc", "version", "place")
        }
        left_hashes = postings["name"][left_indices]
        right_hashes = postings["name"][left_indices + step]
        fields |= {"second_name": right_hashes} if is_last else {}
        yield hash_exchange.send(
            post.create_postings(name=hash_pairs(left_hashes, right_hashes), **fields)
        )

    return candidates_by_doc.applyInArrow(extend_bucket, post.PARCELS)


def _merge_duplicate_windows(candidates_by_doc: GroupedData, window: int) -> DataFrame:
    """Merge the windows that also occur in an earlier document into contiguous word spans."""

    def merge_bucket(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings, positions = _sort_distinct_postings(bucket)
        is_duplicate = postings["standing"] == post.LATER
        postings = postings.compress(is_duplicate)
        positions = positions[is_duplicate]
        is_span_start = np.diff(positions, prepend=-window - 1) > window
        first_postings = postings.compress(is_span_start)
        last_postings = postings.compress(np.roll(is_span_start, -1))
        spans = pa.StructArray.from_arrays(
            [first_postings["place"].copy(), last_postings["place"] + window],
            ["start", "end"],
        )
        doc_starts = np.flatnonzero(
            is_run_start(first_postings["doc"], first_postings["version"])
        )
        spans_by_doc = pa.ListArray.from_arrays(
            np.append(doc_starts, len(spans)), spans
        )
        yield pa.record_batch(
            {
                "doc": first_postings["doc"][doc_starts],
                "version": first_postings["version"][doc_starts],
                "spans": spans_by_doc,
            }
        )

    return candidates_by_doc.applyInArrow(merge_bucket, _REMOVALS_SCHEMA)


def _sort_distinct_postings(
    bucket: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a bucket's postings and sort them by document and word offset.

    Also returns their positions, with the document index in the high 32 bits so that documents are never adjacent.
    """
    postings = post.deserialise_postings(bucket)
    _, doc_indices = np.unique(post.by_document(postings), return_inverse=True)
    positions = (doc_indices << 32) + postings["place"]
    order = np.argsort(positions)
    order = order[is_run_start(positions[order])]
    return postings.take(order), positions[order]


def _remove_spans(column: pa.Array, removed_spans: pa.Array) -> tuple:
    texts = to_utf8_bytes(column)
    words = WordBatch(texts)
    n_removed = np.zeros(len(texts), np.int64)
    for i, spans in enumerate(removed_spans.to_pylist()):
        if spans:
            # Remove each span together with its trailing whitespace.
            word_starts = (
                words.starts[words.offsets[i] : words.offsets[i + 1]]
                - words.text_starts[i]
            )
            byte_offsets = np.append(word_starts, len(texts[i]))[
                [span[field] for span in spans for field in ("start", "end")]
            ]
            boundaries = [0, *byte_offsets.tolist(), None]
            texts[i] = b"".join(
                texts[i][start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            n_removed[i] = sum(span["end"] - span["start"] for span in spans)
    return to_string_array(texts), words.counts, n_removed
