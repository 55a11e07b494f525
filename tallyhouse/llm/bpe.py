"""Byte-pair encoding (BPE) and decoding, with merges vectorised across each batch in numpy.

The symbols of all distinct pre-tokens in a batch are stored in one flat array. In each merge round, every pre-token
merges all occurrences of its lowest-ranked pair; ranks are looked up by binary search over the sorted pair keys.
Pre-tokens are split between adjacent symbols that can never be merged, and the segments are processed independently.
This keeps the number of merge rounds low even for a very long unbroken word.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import offsets_of, is_run_start, segment_ids, concat_ranges
from tallyhouse.llm.batches import to_utf8_bytes, with_arrow_columns
from tallyhouse.llm.pieces import PreTokenizer, bytes_to_unicode


def encode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library without added special tokens, truncation or padding.

    Special tokens that appear in the text are encoded as their ids. Null or empty text yields an empty list, and
    invalid UTF-8 bytes are read as the replacement character.
    """
    return with_arrow_columns(
        docs,
        lambda texts: (tokenizer.encode(to_utf8_bytes(texts)),),
        ["text"],
        "token_ids array<int>",
    )


def decode(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens.

    A byte-level decoder restores the encoded text. If the tokenizer file has no decoder, tokens are joined with
    spaces. Null and unknown ids are skipped, and a null list yields an empty string.
    """
    return with_arrow_columns(
        df, lambda ids: (tokenizer.decode(ids),), ["token_ids"], "decoded string"
    )


def encode_and_decode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one Python worker, processing each distinct text once per batch."""

    def round_trip_batch(texts: pa.Array) -> tuple:
        distinct = texts.fill_null("").dictionary_encode()
        ids = tokenizer.encode(to_utf8_bytes(distinct.dictionary))
        return ids.take(distinct.indices), pa.array(tokenizer.decode(ids)).take(
            distinct.indices
        )

    return with_arrow_columns(
        docs, round_trip_batch, ["text"], "token_ids array<int>, decoded string"
    )


class BytePairTokenizer:
    """A byte-level BPE tokenizer loaded from the JSON format of the ``tokenizers`` library.

    The file is read on the driver, and its lookup tables are shipped to the executors. Unsupported features that
    would change the ids are rejected. If ``read_specials`` is false, special tokens that appear in the text are
    encoded as ordinary text.
    """

    def __init__(self, path: str | Path, read_specials: bool = True):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_supported_features(config)
        model = config["model"]
        vocabulary = model["vocab"]
        alphabet = bytes_to_unicode()
        self.splitter = PreTokenizer(config)
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(
            self.specials if read_specials else (), key=len, reverse=True
        )
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        word_suffix = model.get("end_of_word_suffix") or ""
        self.byte_ids = np.array(
            [vocabulary[character] for character in alphabet], np.int32
        )
        self.last_byte_ids = np.array(
            [vocabulary[character + word_suffix] for character in alphabet], np.int32
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = MergeRules(
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in pairs
            ]
        )

        self.restores_bytes = config["decoder"] is not None
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocabulary | self.specials).items()
        }
        if self.restores_bytes:
            regular_tokens = {
                token: token_id
                for token, token_id in vocabulary.items()
                if token not in self.specials
            }
            id_to_bytes |= {
                token_id: token.translate(self.splitter.to_bytes).encode("latin-1")
                for token, token_id in regular_tokens.items()
            }
        # The trailing null is the placeholder for out-of-vocabulary ids.
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokens = []
        special_ids = []
        pre_token_offsets = [0]
        for text in texts:
            parts = self.special_pattern.split(text.decode(errors="replace"))
            pre_tokens += self.splitter.pieces(parts[0])
            for special_token, plain_text in zip(parts[1::2], parts[2::2]):
                special_ids.append(self.specials[special_token])
                pre_tokens += [None, *self.splitter.pieces(plain_text)]
            pre_token_offsets.append(len(pre_tokens))
        pre_tokens = pa.array(pre_tokens, pa.string()).dictionary_encode()
        ids, lengths = self._encode_distinct(pre_tokens.dictionary)

        # Treat each special token occurrence as an extra distinct pre-token with a single id.
        indices = pre_tokens.indices.fill_null(-1).to_numpy(
            zero_copy_only=False, writable=True
        )
        indices[indices < 0] = len(lengths) + np.arange(len(special_ids))
        ids = np.concatenate([ids, np.array(special_ids, np.int32)])
        lengths = np.pad(lengths, (0, len(special_ids)), constant_values=1)
        ordered_ids = ids[concat_ranges(offsets_of(lengths)[indices], lengths[indices])]
        return pa.ListArray.from_arrays(
            offsets_of(lengths[indices])[pre_token_offsets], ordered_ids
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to a string."""
        unknown_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self.spellings.take(
            np.where((0 <= ids) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = offsets_of(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                offsets_of(tokens.is_valid().to_numpy(zero_copy_only=False))[offsets],
            )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens),
            b"" if self.restores_bytes else b" ",
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _encode_distinct(
        self, pre_tokens: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = pc.binary_length(pre_tokens).to_numpy()
        data = np.frombuffer(pre_tokens.buffers()[2], np.uint8, count=lengths.sum())
        last_positions = np.cumsum(lengths[lengths > 0]) - 1
        symbols = self.byte_ids[data]
        symbols[last_positions] = self.last_byte_ids[data[last_positions]]
        return self.merges.apply(symbols, lengths)


class MergeRules:
    """BPE merge rules in rank order, each given as ``(left_id, right_id, merged_id)``."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left_ids, right_ids, self.products = np.array(rules, np.int32).reshape(-1, 3).T
        self.no_rank = len(rules)
        last_rank_by_id = {
            merged_id: rank for rank, (_, _, merged_id) in enumerate(rules)
        }
        # Without this check, merging one occurrence of a pair could require another merge before its next occurrence.
        if any(
            last_rank_by_id.get(input_id, -1) >= rank
            for rank, rule in enumerate(rules)
            for input_id in rule[:2]
        ):
            raise ValueError("a merge ranks before a merge that makes one of its parts")
        self.sorted_keys = np.append(
            self._joinable_keys(left_ids, right_ids), np.iinfo(np.int64).max
        )
        self.sorted_ranks = np.full(len(self.sorted_keys), self.no_rank, np.int32)
        self.sorted_ranks[
            np.searchsorted(self.sorted_keys, self._keys(left_ids, right_ids))
        ] = np.arange(len(rules))

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to concatenated words, and return their symbols and lengths in the same layout."""
        offsets = offsets_of(lengths)
        output_ids = np.full(len(symbols), -1, np.int32)
        symbols, source_positions = symbols.copy(), np.arange(
            len(symbols), dtype=np.int32
        )
        is_end = np.zeros(len(symbols), bool)
        is_end[offsets[1:][lengths > 0] - 1] = True
        # Cache the rank of the pair starting at each symbol. Only pairs adjacent to a merge are looked up again.
        ranks, is_new = np.empty(len(symbols), np.int32), np.ones(len(symbols), bool)

        while len(symbols):
            stale_idx = np.flatnonzero((is_new | np.roll(is_new, -1)) & ~is_end)
            ranks[stale_idx], is_end[stale_idx] = self._look_up(
                symbols[stale_idx], symbols[stale_idx + 1]
            )
            end_idx = np.flatnonzero(is_end)
            ranks[end_idx] = self.no_rank
            segment_sizes = np.diff(end_idx, prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, end_idx + 1 - segment_sizes), segment_sizes
            )

            is_active = min_ranks < self.no_rank
            done_idx = np.flatnonzero(~is_active)
            output_ids[source_positions[done_idx]] = symbols[done_idx]
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx], is_end[merge_idx] = (
                self.products[ranks[merge_idx]],
                is_end[merge_idx + 1],
            )
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_idx], is_active[merge_idx + 1] = True, False
            active_idx = np.flatnonzero(is_active)
            symbols, source_positions, is_end, ranks, is_new = (
                x[active_idx]
                for x in (symbols, source_positions, is_end, ranks, is_new)
            )

        positions = np.flatnonzero(output_ids >= 0)
        return output_ids[positions], np.diff(np.searchsorted(positions, offsets))

    def _look_up(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's rank and a mask of the pairs that can never merge, whose ranks are undefined."""
        keys = self._keys(left_ids, right_ids)
        positions = np.searchsorted(self.sorted_keys, keys)
        return self.sorted_ranks[positions], self.sorted_keys[positions] != keys

    def _joinable_keys(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the sorted keys of all symbol pairs that can merge, directly or after merges on their outer sides.

        The pairs are found by starting from each rule's pair and undoing the merges that produced either side.
        """
        merged_id_order = np.argsort(self.products)

        def find_producing_rules(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            start, end = (
                np.searchsorted(self.products[merged_id_order], symbols, side)
                for side in ("left", "right")
            )
            return (
                segment_ids(end - start),
                merged_id_order[concat_ranges(start, end - start)],
            )

        levels = [self._keys(left_ids, right_ids)]
        while len(levels[-1]):
            left, right = np.divmod(levels[-1], 1 << 32)
            pair_idx, rule_idx = find_producing_rules(left)
            left_split_keys = self._keys(right_ids[rule_idx], right[pair_idx])
            pair_idx, rule_idx = find_producing_rules(right)
            levels.append(
                _sorted_unique(
                    left_split_keys, self._keys(left[pair_idx], left_ids[rule_idx])
                )
            )
        return _sorted_unique(*levels)

    @staticmethod
    def _keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) << 32 | right_ids


def _sorted_unique(*keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(np.concatenate(keys))
    return sorted_keys[is_run_start(sorted_keys)]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in ``aaaa``), starting from the left."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(indices * is_run_start(positions - indices))
    return positions[(indices - run_start) & 1 == 0]


def _validate_supported_features(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            option
            for option in ("single_word", "lstrip", "rstrip", "normalized")
            if token[option]
        ]
    if model["type"] != "BPE":
        unsupported.append(f"model {model['type']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"decoder {decoder['type']}")
    if unsupported:
        raise ValueError(f"unsupported tokenizer features: {', '.join(unsupported)}")
