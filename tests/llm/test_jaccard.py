"""Test the Jaccard join against a brute-force reference, and its search and connected-components steps in isolation."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import jaccard
from tallyhouse.llm.arrays import get_lengths
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.divide_skip import BitmapFilter, InvertedIndex, merge_skip
from tallyhouse.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_join,
    compute_shingle_sets,
)
from tallyhouse.llm.workspace import workspace
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    brute_force_jaccard,
    generate_words,
    shingle_set,
)
from tests.support import rows


def make_near_duplicate_clusters(seed):
    """Generate clusters in which each text is an edit of an earlier member, so many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(4):
        members = [generate_words(40, cluster_id)]
        for _ in range(30):
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    ["un", "deux"], k=rng.randint(0, 2)
                )
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 25)), min_size=1, max_size=9), st.data())
def test_merge_skip_matches_naive_count(lists, data):
    threshold = data.draw(st.integers(1, len(lists)))
    flat = np.array(
        [member for members in lists for member in sorted(members)], np.int64
    )
    members, counts = merge_skip(flat, get_lengths(lists), threshold)
    assert dict(zip(members, counts)) == {
        member: n for member, n in Counter(flat).items() if n >= threshold
    }


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(-6, 6), min_size=1), st.integers(1, 7), st.booleans()
        ),
        min_size=2,
    )
)
def test_search_returns_eligible_sets_with_required_overlap(cases):
    (query, _, _), *indexed = cases
    sets, required, eligible = zip(*indexed)
    index = InvertedIndex([np.array(sorted(tokens)) for tokens in sets])
    matches = index.search(
        np.array(sorted(query)), np.array(required), np.array(eligible)
    )
    assert list(matches) == [
        i
        for i, (tokens, min_overlap, is_eligible) in enumerate(indexed)
        if is_eligible and len(tokens & query) >= min_overlap
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n\u00a0", max_size=40), min_size=2, max_size=5))
def test_hashing_shingles_preserves_overlap(texts):
    hashed = [
        set(shingles)
        for shingles in compute_shingle_sets([text.encode() for text in texts], 3)
    ]
    unhashed = [shingle_set(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.integers(0, 400), min_size=1, max_size=60), min_size=1, max_size=40
    )
)
def test_bitmap_filter_never_underestimates_overlap(sets):
    bitmaps = BitmapFilter([np.array(sorted(tokens)) for tokens in sets])
    for i, query in enumerate(sets):
        assert all(
            bitmaps.most_overlap(i, i) >= [len(query & other) for other in sets[:i]]
        )


def test_search_finds_sparse_eligible_sets_in_long_posting_lists():
    rng = np.random.default_rng(0)
    sets = [np.flatnonzero(rng.random(50) < 0.8) for _ in range(300)]
    matches = InvertedIndex(sets).search(
        sets[0], np.full(300, 32), np.arange(300) % 20 == 1
    )
    expected = [
        i for i in range(1, 300, 20) if len(np.intersect1d(sets[0], sets[i])) >= 32
    ]
    assert list(matches) == expected and 0 < len(expected) < 15


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(10, 40)), (7, 7)]
    with workspace(spark) as store:
        roots = rows(
            connected_components(
                spark.createDataFrame(edges, "node long, root long"), store
            )
        )
    assert roots == [
        *((node, 10) for node in [*range(11, 40), 50]),
        *((node, 100) for node in range(101, 160)),
    ]


def test_join_handles_threshold_boundary_casing_and_extreme_lengths(corpus):
    long_words = generate_words(60_000, 1)
    texts = [
        *(
            "a b c d e f g",
            "A b c d e f g h",
            "a b c d e f g h i",
            "p q r s t u",
            "p q r s t u v",
        ),
        *("just three words", "JUST\tthree\n words", "just three", "É 😀 ß".lower()),
        *(
            " ".join(long_words),
            " ".join(long_words[:46_000]),
            " ".join(long_words[:30_000] + generate_words(30_000, 2)),
        ),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    joined = rows(jaccard_join(corpus(texts), count_links=True))
    assert joined[:5] == [
        (0, 3, 0, 1),
        (1, 4, 0, 2),
        (2, 5, 0, 1),
        (3, 2, 3, 0),
        (4, 3, 4, 0),
    ]
    assert joined == brute_force_jaccard(texts)
    assert rows(jaccard_join(corpus(texts))) == [row[:3] for row in joined]


@pytest.mark.parametrize(("words", "similarity"), [(5, "0.75"), (2, "0.8")])
def test_tiling_does_not_drop_or_duplicate_links(corpus, words, similarity):
    texts = make_near_duplicate_clusters(words)
    join_settings = JoinSettings(words, float(similarity), block_sets=4)
    expected = brute_force_jaccard(texts, words, similarity)
    assert (
        rows(jaccard_join(corpus(texts), join_settings, count_links=True)) == expected
    )
    representatives = [
        (doc_id,) for doc_id, _, component_id, _ in expected if doc_id == component_id
    ]
    assert (
        rows(drop_near_duplicates(corpus(texts), join_settings), "doc_id")
        == representatives
    )


def make_edited_copies(words, n_edits, n_texts):
    """Yield texts that each replace ``n_edits`` randomly chosen words with unique new ones."""
    rng = random.Random(n_edits)
    for i in range(n_texts):
        positions = rng.sample(range(len(words)), n_edits)
        yield " ".join(
            f"new-{n_edits}-{i}-{pos}" if pos in positions else word
            for pos, word in enumerate(words)
        )


def test_hot_group_links_are_exact_on_both_sides_of_core_bound(corpus):
    # With single-word shingles, up to 5 edits in 70 words guarantee a link; two texts with 6 edits may not link.
    words, other_words = ([f"{letter}{i}" for i in range(70)] for letter in "ab")
    texts = [
        text
        for n_edits in (0, 1, 4, 5, 6, 9)
        for text in make_edited_copies(words, n_edits, 12)
    ]
    texts += [
        *texts[::5],
        *make_edited_copies(words[:62] + other_words[:8], 1, 20),
        *make_edited_copies(other_words, 2, 20),
    ]
    assert rows(
        jaccard_join(corpus(texts), JoinSettings(1, block_sets=8), count_links=True)
    ) == brute_force_jaccard(texts, 1)


def test_lightly_edited_copies_skip_pairwise_search(corpus, monkeypatch):
    searched_group_counts = []
    search = jaccard._search

    def search_spy(members, *args, **kwargs):
        searched_group_counts.append(
            members.filter("is_open")
            .groupBy("anchor")
            .count()
            .filter("count > 1")
            .count()
        )
        return search(members, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_search", search_spy)
    joined = jaccard_join(
        corpus(list(make_edited_copies(generate_words(200, 3), 2, 2_000))),
        count_links=True,
    )
    assert set(rows(joined, "component_id", "n_links")) == {(0, 1_999)}
    assert searched_group_counts == [0]


def make_boilerplate_pages(n_pages, n_lines=60, lines_per_page=10):
    rng = random.Random(0)
    lines = [" ".join(generate_words(20, seed)) for seed in range(n_lines)]
    return ["\n".join(rng.sample(lines, lines_per_page)) for _ in range(n_pages)]


@pytest.fixture
def searches(monkeypatch):
    """Record, per search pass, the largest group's size and how many of its sets were compared with all the others."""

    def search_spy(members, *args, search=jaccard._search):
        passes.append(
            max(
                rows(
                    members.groupBy("anchor")
                    .agg(F.count("*"), F.count_if("is_open"))
                    .drop("anchor")
                )
            )
        )
        return search(members, *args)

    passes = []
    monkeypatch.setattr(jaccard, "_search", search_spy)
    return passes


def test_multi_pass_search_finds_sparse_links_in_heavy_edits_and_boilerplate(
    corpus, searches
):
    texts = [
        *make_edited_copies(generate_words(200, 3), 4, 600),
        *make_boilerplate_pages(300, n_lines=12),
    ]
    expected = [row[:3] for row in brute_force_jaccard(texts)]
    assert rows(jaccard_join(corpus(texts), JoinSettings(block_sets=8))) == expected
    assert (
        len(searches) > 2
        and 50 < len({component_id for *_, component_id in expected}) < 800
    )


def test_shared_boilerplate_line_does_not_create_hot_group(corpus, searches):
    assert (
        jaccard_join(corpus(make_boilerplate_pages(4_000)))
        .filter("doc_id != component_id")
        .count()
        == 0
    )
    ((max_group_size, _),) = searches
    pages_per_line = 4_000 * 10 / 60
    assert max_group_size < pages_per_line / 2


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(corpus):
    text_a, text_b, text_c = (" ".join(generate_words(30, seed)) for seed in range(3))
    docs = corpus(
        [text_a, text_a, text_b, text_a, text_c, None, None],
        ids=[5, 5, 5, None, None, 8, 8],
    )
    joined = rows(
        jaccard_join(docs, count_links=True), "doc_id", "component_id", "n_links"
    )
    assert joined == [
        (None, None, 0),
        (None, 5, 2),
        (5, 5, 0),
        (5, 5, 2),
        (5, 5, 2),
        (8, 8, 0),
        (8, 8, 0),
    ]
    deduplicated = rows(drop_near_duplicates(docs), "doc_id", "text")
    assert Counter(deduplicated) == Counter(
        [(None, text_c), (5, text_a), (5, text_b), (8, None)]
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        JoinSettings(similarity=0)
