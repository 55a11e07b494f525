"""Test digest feature selection against its definition, and similarity scores against known text overlap."""

import base64
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import fingerprints
from tallyhouse.llm.arrays import hash_pairs
from tallyhouse.llm.fingerprints import (
    MIN_VOTES,
    TYPICAL_ENTROPY,
    WINDOW_BYTES,
    compare_digests,
    compute_digests,
)
from tests.llm.plain import EDGE_CASE_TEXTS, generate_words
from tests.support import rows


def generate_text_bytes(n_words, seed):
    return " ".join(generate_words(n_words, seed)).encode()


def fingerprint_similarity(left, right):
    return compare_digests(*compute_digests([left, right]))


def test_windows_are_ranked_by_entropy_and_selected_by_vote_count():
    text = generate_text_bytes(300, 0)
    ranks = fingerprints._rank_windows(np.frombuffer(text, np.uint8))
    for start, rank in enumerate(ranks):
        probabilities = [
            count / WINDOW_BYTES
            for count in Counter(text[start : start + WINDOW_BYTES]).values()
        ]
        entropy = -sum(p * math.log2(p) for p in probabilities)
        assert -rank / fingerprints._UNITS_PER_BIT == pytest.approx(
            abs(entropy - TYPICAL_ENTROPY), abs=1e-3
        )
    starts = range(len(ranks) - WINDOW_BYTES + 1)
    votes = Counter(
        start + ranks[start : start + WINDOW_BYTES].argmin() for start in starts
    )
    assert fingerprints._select_feature_windows(ranks).tolist() == [
        window for window, count in votes.items() if count >= MIN_VOTES
    ]


def plain_chain(text):
    """Build a reference Bloom filter chain one feature at a time and return each filter's set bits."""
    padded = b"\xff" * WINDOW_BYTES + text + b"\xff" * WINDOW_BYTES
    offsets = fingerprints._select_feature_windows(
        fingerprints._rank_windows(np.frombuffer(padded, np.uint8))
    )
    chain = []
    for index, feature in enumerate(
        dict.fromkeys(padded[offset : offset + WINDOW_BYTES] for offset in offsets)
    ):
        feature_hash = np.zeros(1, np.uint64)
        for word in np.frombuffer(feature, "<u8").reshape(-1, 1):
            feature_hash = hash_pairs(feature_hash, word)
        if index % 160 == 0:
            chain.append(set())
        chain[-1] |= {
            int(feature_hash[0]) >> 11 * hash_index & 2047 for hash_index in range(5)
        }
    return chain


def test_bloom_filter_chains_and_similarity_match_set_based_reference():
    def score_overlap(left, right):
        max_overlap = min(len(left), len(right))
        expected_overlap = len(left) * len(right) / 2048
        cutoff = 0.9 * expected_overlap + 0.1 * max_overlap
        return max_overlap * max(len(left & right) - cutoff, 0) / (max_overlap - cutoff)

    texts = [
        generate_text_bytes(60, 1),
        generate_text_bytes(3_000, 1),
        generate_text_bytes(1_000, 2) + generate_text_bytes(2_000, 1),
        2 * generate_text_bytes(14_000, 2),
    ]
    chains = list(map(plain_chain, texts))
    digests = compute_digests(texts)
    for chain, digest in zip(chains, digests):
        bits = np.unpackbits(np.frombuffer(base64.b64decode(digest), np.uint8)).reshape(
            -1, 2048
        )
        assert [set(np.flatnonzero(bloom)) for bloom in bits] == chain
        for other_chain, other_digest in zip(chains, digests):
            directions = ((chain, other_chain), (other_chain, chain))
            overlap = sum(
                max(score_overlap(bloom, other) for other in target)
                for source, target in directions
                for bloom in source
            )
            assert compare_digests(digest, other_digest) == pytest.approx(
                overlap / sum(map(len, chain + other_chain))
            )


def test_digest_is_independent_of_batch_position():
    texts = [generate_text_bytes(n, n) for n in (30_000, 3, 8, 500, 12_000)] + [
        b"",
        b"=" * 5_000,
        b"ab" * 40,
    ]
    assert (
        compute_digests(texts)
        == [compute_digests([text])[0] for text in texts]
        == compute_digests(texts[::-1])[::-1]
    )
    assert len(set(compute_digests(texts))) == len(texts)


@pytest.mark.parametrize("n_words", [150, 600, 20_000])
def test_similarity_increases_with_text_overlap(n_words):
    text = generate_text_bytes(n_words, 1)
    other = generate_text_bytes(n_words, 2)
    scores = [
        fingerprint_similarity(text, text[:split] + other[split:])
        for split in (0, len(text) // 3, 2 * len(text) // 3)
    ]
    assert (
        scores[0] < 0.03
        and 0.1 < scores[1] < 0.45 < scores[2] < 0.8
        and fingerprint_similarity(text, text) == 1
    )
    assert (
        fingerprint_similarity(text, other[:101] + text)
        == fingerprint_similarity(other[:101] + text, text)
        > 0.75
    )


def test_changing_end_of_very_long_text_lowers_similarity():
    text = generate_text_bytes(100_000, 3)
    assert (
        0.99
        < fingerprint_similarity(text, text[:-500] + generate_text_bytes(80, 4))
        < 1
    )


def test_edge_case_texts_match_only_themselves(corpus):
    fingerprinted_df = fingerprints.with_fingerprint(corpus(EDGE_CASE_TEXTS))
    empty_digest = F.lit(compute_digests([b""])[0].decode())
    null_digest = F.lit(None).cast("string")
    comparisons = {"own": "fingerprint", "empty": empty_digest, "missing": null_digest}
    scored_df = fingerprinted_df.withColumns(
        {
            name: fingerprints.digest_similarity("fingerprint", digest)
            for name, digest in comparisons.items()
        }
    )
    assert rows(scored_df, "doc_id", *comparisons) == [
        (doc_id, 1, int(not text), None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
