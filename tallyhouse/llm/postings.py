"""Find word n-grams that occur in more than one document across a corpus.

A *posting* is one occurrence of an n-gram. There is one per word, too many to store as individual Spark rows, so
they are shuffled as compressed chunks (the ``parcel`` column), one per batch and bucket. The number of buckets
scales with the corpus, which keeps the bucket size bounded.

Duplicates within a batch are detected before the shuffle. Only the batch's first document containing an n-gram
sends it to that n-gram's bucket; the other postings are known duplicates and are partitioned by document. This
limits skew: an n-gram that occurs in every document adds one posting per batch to its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tallyhouse.llm.arrays import is_run_start, hash_pairs, find_duplicate_indices
from tallyhouse.llm.batches import iter_slices

POSTING = np.dtype(
    [
        ("name", "<u8"),
        ("doc", "<i8"),
        ("version", "<i4"),
        ("place", "<i4"),
        ("standing", "u1"),
    ]
)
# A posting whose n-gram is identified by a 128-bit hash.
WIDE_POSTING = np.dtype([*POSTING.descr, ("second_name", "<u8")])
_LAYOUTS = {layout.itemsize: layout for layout in (POSTING, WIDE_POSTING)}
# A posting's duplicate status so far: its n-gram is in no other document, only in later ones, or in an earlier one.
ALONE, FIRST, LATER = 0, 1, 2

PARCELS = "bucket long, n_postings long, parcel binary"
BUCKET_POSTINGS = 1 << 20
# Splitting a batch into more than 2 ** 14 chunks would leave too few postings in each.
MAX_HOP_BITS = 14
# A low estimate for prose, so that buckets sized from a byte count stay small enough.
BYTES_PER_WORD = 4


def create_postings(**fields: np.ndarray) -> np.ndarray:
    postings = np.zeros(
        len(fields["name"]), WIDE_POSTING if "second_name" in fields else POSTING
    )
    for field, values in fields.items():
        postings[field] = values
    return postings


def by_document(postings: np.ndarray) -> np.ndarray:
    """Return partition keys that co-locate the postings of each document."""
    return hash_pairs(postings["doc"], postings["version"])


def by_name(postings: np.ndarray) -> np.ndarray:
    """Return partition keys that co-locate the postings of each n-gram. Known duplicates are keyed by document."""
    partition_keys = _update_duplicate_status(postings)["name"].copy()
    duplicate_indices = np.flatnonzero(postings["standing"] == LATER)
    partition_keys[duplicate_indices] = by_document(postings.take(duplicate_indices))
    return partition_keys


class Exchange:
    """Shuffle about ``n_postings`` postings into buckets chosen by the low bits of the keys from ``partitioner``.

    Very large bucket counts need additional shuffle stages (hops). Each hop fixes some bits of the bucket id, while
    the higher bits separate postings from different senders, so no intermediate bucket is larger than a final one.
    """

    def __init__(
        self, n_postings: int, partitioner: Callable[[np.ndarray], np.ndarray]
    ):
        bits = (n_postings // BUCKET_POSTINGS).bit_length()
        hops = math.ceil(bits / MAX_HOP_BITS) or 1
        self.route = partitioner
        self.masks = [
            (1 << math.ceil(bits * hop / hops)) - 1 for hop in range(1, hops + 1)
        ]

    def send(self, postings: np.ndarray) -> pa.RecordBatch:
        """Partition postings into compressed chunks for the first hop."""
        return self._parcels(
            postings, int(postings["name"].sum()) & self.masks[-1], self.masks[0]
        )

    def send_texts(
        self, texts: DataFrame, build_postings: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Build and serialise the postings for each batch of ``texts``, whose other columns identify a ``text``.

        A posting's bucket depends on its batch. Rows are therefore sorted within each partition, so that a task
        retried after executor loss routes every posting the same way.
        """

        def serialise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_slices(batch["text"]):
                    yield self.send(build_postings(batch[row_slice]))

        return texts.sortWithinPartitions(*texts.drop("text").columns).mapInArrow(
            serialise_batches, PARCELS
        )

    def buckets(self, chunks: DataFrame) -> GroupedData:
        """Shuffle the chunks through any remaining hops and group them by bucket."""
        for mask in self.masks[1:]:
            chunks = self._relayed(chunks, mask)
        return chunks.groupBy("bucket")

    def _relayed(self, chunks: DataFrame, mask: int) -> DataFrame:
        def repartition(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield self._parcels(deserialise_postings(batches), key[0].as_py(), mask)

        return chunks.groupBy("bucket").applyInArrow(repartition, PARCELS)

    def _parcels(self, postings: np.ndarray, sender: int, mask: int) -> pa.RecordBatch:
        low_bits = (self.route(postings) & mask).astype(np.min_scalar_type(mask))
        order = np.argsort(low_bits, kind="stable")
        starts = np.flatnonzero(is_run_start(low_bits[order]))
        counts = np.diff(starts, append=len(order))
        # Byte planes compress well: they are nearly constant for every field except the hash ("name").
        planes = postings.take(order).view(np.uint8).reshape(-1, postings.itemsize).T
        compress = zstandard.ZstdCompressor(level=1).compress
        chunks = [
            compress(planes[:, start : start + n].copy())
            for start, n in zip(starts.tolist(), counts.tolist())
        ]
        buckets = low_bits[order[starts]].astype(np.int64) | (sender & ~mask)
        return pa.record_batch(
            {
                "bucket": buckets,
                "n_postings": counts,
                "parcel": pa.array(chunks, pa.binary()),
            }
        )


def deserialise_postings(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Decompress batches of chunks into a single array of postings."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = (
        pair
        for batch in batches
        for pair in zip(batch["parcel"].to_pylist(), batch["n_postings"].to_pylist())
    )
    planes = np.hstack(
        [
            np.frombuffer(decompress(chunk), np.uint8).reshape(-1, n)
            for chunk, n in chunks
        ]
    )
    return np.ascontiguousarray(planes.T).view(_LAYOUTS[len(planes)]).ravel()


def iter_shared_postings(
    bucket: Iterable[pa.RecordBatch], room: int = 2 * BUCKET_POSTINGS
) -> Iterator[np.ndarray]:
    """Yield postings whose n-gram also occurs in another document, from a bucket partitioned with :func:`by_name`.

    If a frequent n-gram pushes the buffer beyond ``room`` postings, it is compacted incrementally as batches arrive.
    """
    pending = []
    for batch in bucket:
        pending.append(deserialise_postings([batch]))
        if sum(map(len, pending)) > room:
            postings = _update_duplicate_status(np.unique(np.concatenate(pending)))
            is_duplicate = postings["standing"] == LATER
            yield postings.compress(is_duplicate)
            pending = [postings.compress(~is_duplicate)]
            room = max(room, 2 * len(pending[0]))
    postings = _update_duplicate_status(np.concatenate(pending))
    yield postings.compress(postings["standing"] != ALONE)


def _update_duplicate_status(postings: np.ndarray) -> np.ndarray:
    """Update each posting's duplicate status in place based on the others in the array, never downgrading it."""
    indices = find_duplicate_indices(np.ascontiguousarray(postings["name"]))
    is_start = is_run_start(postings["name"][indices])
    if (
        postings.dtype == WIDE_POSTING
        and (is_run_start(postings["second_name"][indices]) > is_start).any()
    ):
        indices = indices[
            np.lexsort((postings["second_name"][indices], postings["name"][indices]))
        ]
        is_start |= is_run_start(postings["second_name"][indices])
    docs = postings["doc"][indices]
    starts = np.flatnonzero(is_start)
    group_ids = np.cumsum(is_start) - 1
    min_doc = np.minimum.reduceat(docs, starts)[group_ids]
    max_doc = np.maximum.reduceat(docs, starts)[group_ids]
    status = np.select([docs > min_doc, max_doc > min_doc], [LATER, FIRST], ALONE)
    postings["standing"][indices] = np.maximum(postings["standing"][indices], status)
    return postings
