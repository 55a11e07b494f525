"""Test source targets against an exact-fraction reference, and how closely sampling meets them."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import MixSettings, mix_sources, plan_mix
from tallyhouse.llm.queries import cycling_weights, source_mix
from tests.llm.plain import water_filling_targets, words_of
from tests.support import rows


def test_sources_approximate_targets_with_cascading_epoch_caps(corpus):
    rng = random.Random(0)
    counts = {"Big": 400, "a": 200, "b": 4, "blank": 2, "c": 62, "é": 130, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = [
        None if source == "blank" else "word " * rng.randint(0, 40)
        for source in sources
    ]
    sizes = Counter()
    for source, text in zip(sources, texts):
        sizes[source] += len(words_of(text))
    targets = water_filling_targets(sizes, dict(zip(counts, [1, 2, 3, 1, 2, 3, 1])), 3)
    assert [source for source in counts if targets[source] == 3 * sizes[source]] == [
        "b",
        "blank",
        "c",
    ]

    docs = corpus(texts, sources=sources)
    columns = ("doc_id", "source", "size", "source_size", "target", "copies")
    plan = rows(plan_mix(docs, cycling_weights(docs)), *columns)
    sampled_sizes = Counter()
    for doc_id, source, size, source_size, target, copies in plan:
        assert (size, source_size) == (len(words_of(texts[doc_id])), sizes[source])
        assert target == pytest.approx(targets[source]) and copies <= 3
        assert copies - target // max(source_size, 1) in (0, 1)
        sampled_sizes[source] += copies * size
    assert len(plan) == len(texts) and all(
        abs(sampled_sizes[source] - targets[source]) <= 20 for source in counts
    )
    assert rows(plan_mix(docs.repartition(5), cycling_weights(docs)), *columns) == plan


def test_budget_above_caps_upsamples_rows_and_excludes_unweighted_sources(corpus):
    docs = corpus(
        ["a b", "a b", "c", "d", "e"],
        ids=[1, 1, None, 3, 4],
        sources=["x", "x", None, "zero", "unlisted"],
    )
    mixed = mix_sources(
        docs,
        {"x": 1, None: 0.5, "zero": 0, "absent": 9},
        MixSettings(max_epochs=2, budget=1_000),
    )
    assert rows(mixed) == 2 * [(None, "c", None)] + 4 * [(1, "a b", "x")]


def test_seed_changes_sample_but_not_total_size(corpus):
    docs = corpus(200 * ["one two"])
    first, second = (
        rows(mix_sources(docs, {"web": 1}, MixSettings(budget=100, seed=seed)))
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 50 and len(set(first) & set(second)) < 25


@pytest.mark.parametrize("seed", range(2))
def test_skips_documents_exceeding_remaining_budget(corpus, seed):
    docs = corpus(30 * ["long " * 1_000] + 300 * ["one two three"])
    plan = plan_mix(docs, {"web": 1}, MixSettings(budget=2_500, seed=seed))
    assert abs(plan.selectExpr("sum(copies * size)").first()[0] - 2_500) <= 1


def test_small_sources_in_sample_data_approximate_targets(spark, data_root):
    sources = source_mix(spark, str(data_root / "sf0.01")).groupBy("source", "target")
    assert all(
        sampled_size == pytest.approx(target, rel=0.02)
        for _, target, sampled_size in rows(sources.sum("taken"))
    )
