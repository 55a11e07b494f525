"""Test substring deduplication against a brute-force set of all windows, and the underlying postings exchange."""

import random

import numpy as np
import pytest

from tallyhouse.llm import postings as post
from tallyhouse.llm.substrings import remove_repeated_passages
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    remove_duplicate_windows,
    generate_words,
    words_of,
)
from tests.support import rows


def assert_dedup_matches_reference(corpus, texts, window, **options):
    deduplicated = rows(
        remove_repeated_passages(corpus(texts), window, **options),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    for (_, actual_text, n_words, n_removed), text, expected_words in zip(
        deduplicated, texts, remove_duplicate_windows(texts, window), strict=True
    ):
        assert (words_of(actual_text), n_words, n_removed) == (
            expected_words,
            len(words_of(text)),
            n_words - len(expected_words),
        )
    return [n_removed for *_, n_removed in deduplicated]


def test_removes_only_repeats_of_at_least_window_length(corpus):
    passage = generate_words(120, 0)
    long_words = generate_words(800_000, 1)
    documents = [
        passage,
        ["before", *passage[:49], "after"],
        ["before", *passage[:50], "after"],
        [*passage[:60], "between", *passage[61:]],
        [word.upper() for word in passage],
        2 * generate_words(70, 2),
        long_words + passage[10:70],
        long_words[-55:],
    ]
    removed_counts = assert_dedup_matches_reference(
        corpus, [*map(" ".join, documents), *EDGE_CASE_TEXTS], 50
    )
    assert removed_counts[:8] == [0, 0, 51, 119, 0, 0, 60, 55]


@pytest.mark.parametrize(("window", "first_window"), [(11, 3), (6, 16), (200, 16)])
def test_dedup_matches_reference_on_two_word_vocabulary(corpus, window, first_window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(["a", "b"], k=rng.randrange(60))) for _ in range(60)]
    assert_dedup_matches_reference(corpus, texts, window, first_window=first_window)


def test_dedup_matches_reference_with_multi_hop_exchange(corpus, monkeypatch):
    monkeypatch.setattr(post, "BUCKET_POSTINGS", 20)
    monkeypatch.setattr(post, "MAX_HOP_BITS", 3)
    assert post.Exchange(2_000, post.by_name).masks == [7, 31, 127]
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["yes", "no"], k=rng.randrange(80))) for _ in range(60)
    ]
    assert any(assert_dedup_matches_reference(corpus, texts, 14, first_window=7))


def test_preserves_whitespace_and_keeps_first_occurrence_by_doc_id(corpus):
    texts = [
        "x\n\na b  c\ty\n",
        "a b c",
        "a b c",
        "z a b c",
        "a b c",
        "k l m",
        "k l m",
        "q k l m a b c",
    ]
    deduplicated = remove_repeated_passages(
        corpus(texts, ids=[7, -3, -3, -3, None, None, 9, 7]), window=3, first_window=2
    )
    assert rows(deduplicated, "doc_id", "text") == [
        *(
            (None, "a b c"),
            (None, "k l m"),
            (-3, "a b c"),
            (-3, "a b c"),
            (-3, "z a b c"),
        ),
        *((7, "q k l m "), (7, "x\n\ny\n"), (9, "")),
    ]


def test_hot_window_is_distributed_across_buckets():
    hot_postings = post.create_postings(
        name=np.full(8_000, 5, np.uint64), doc=np.arange(8_000)
    )
    sizes = (
        post.Exchange(7 * post.BUCKET_POSTINGS, post.by_name)
        .send(hot_postings)["n_postings"]
        .to_pylist()
    )
    assert len(sizes) == 8 and max(sizes) < 1_200


def test_oversized_bucket_yields_same_postings_in_chunks():
    def make_batch(doc_id):
        return post.Exchange(0, post.by_name).send(
            post.create_postings(name=np.array([5, 100 + doc_id]), doc=doc_id)
        )

    chunks = list(
        post.iter_shared_postings(map(make_batch, reversed(range(40))), room=10)
    )
    shared = np.sort(np.concatenate(chunks))
    assert len(chunks) > 2 and shared["doc"].tolist() == list(range(40))
    assert shared["standing"].tolist() == [post.FIRST] + 39 * [post.LATER]


def test_secondary_hash_resolves_primary_hash_collisions():
    colliding_postings = post.create_postings(
        name=np.full(5, 7), second_name=np.array([1, 2, 3, 2, 1]), doc=np.arange(5)
    )
    (shared,) = post.iter_shared_postings(
        [post.Exchange(0, post.by_name).send(colliding_postings)]
    )
    expected = {0: post.FIRST, 1: post.FIRST, 3: post.LATER, 4: post.LATER}
    assert dict(zip(shared["doc"].tolist(), shared["standing"].tolist())) == expected
