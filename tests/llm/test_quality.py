"""Test quality metrics against a reference implementation, and each reject reason with an example document."""

import base64
import random

import pytest
import zstandard

from tallyhouse.llm.quality import (
    CompressionBand,
    QualityRules,
    drop_low_quality,
    fit_bands,
    judge_quality,
)
from tests.llm.plain import EDGE_CASE_TEXTS, base_measures, generate_words
from tests.support import rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_base85_noise(n_lines):
    """Generate synthetic lines of Base85-encoded random bytes."""
    rng = random.Random(n_lines)
    return "\n".join(
        base64.b85encode(rng.randbytes(40)).decode() for _ in range(n_lines)
    )


def test_base_metrics_match_reference(corpus):
    rng = random.Random(0)
    tokens = ["a", "b", "é#", "<😀>", " ", " ", "\n", "\r\n", "\t"]
    distinct_words = [f"w{i}" for i in range(100)]
    texts = [
        *(" ".join(distinct_words[:n]) for n in (49, 50)),
        *(" ".join(distinct_words[: 100 - n] + distinct_words[:n]) for n in (25, 26)),
        *("".join(rng.choices(tokens, k=rng.randrange(300))) for _ in range(100)),
        " ".join(generate_words(200_000, 0)),
        *EDGE_CASE_TEXTS,
    ]
    metrics = [
        row[1:] for row in rows(judge_quality(corpus(texts)), "doc_id", *BASE_COLUMNS)
    ]
    assert [failed for *_, failed in metrics[:4]] == [True, False, False, True]
    assert metrics == list(map(base_measures, texts))


def test_assigns_reject_reasons_and_keeps_prose_of_varying_length(corpus):
    template = " ".join(f"item_number_{i:06}_is_out_of_stock" for i in range(300))
    reasons = {
        **{
            " ".join(generate_words(n_words, n_words)): None
            for n_words in (50, 100, 400, 3_000, 30_000)
        },
        None: "too_short",
        "buy it now " * 40: "repeated_words",
        template: "repetitive",
        make_base85_noise(100): "incompressible",
        template + make_base85_noise(200): "odd_chunks",
    }
    docs = corpus(list(reasons))
    verdicts = rows(judge_quality(docs), "doc_id", "kept", "reject_reason")
    assert verdicts == [
        (doc_id, reason is None, reason)
        for doc_id, reason in enumerate(reasons.values())
    ]
    assert rows(drop_low_quality(docs)) == rows(docs)[:5]


def test_compression_limits_are_length_dependent_and_inclusive(corpus):
    text = " ".join(generate_words(100, 0))
    n_bytes = len(text.encode())
    ratio = len(zstandard.ZstdCompressor(level=3).compress(text.encode())) / n_bytes
    rules = QualityRules(
        bands=(CompressionBand(0, ratio, ratio), CompressionBand(n_bytes + 1, 0.9, 1))
    )
    actual = rows(
        judge_quality(corpus([text, text + "!", ""]), rules),
        "doc_id",
        "reject_reason",
        "compression_ratio",
    )
    assert actual == [
        (0, None, ratio),
        (1, "repetitive", pytest.approx(ratio, abs=0.02)),
        (2, "too_short", None),
    ]


def test_fitted_bands_reject_held_out_low_quality_documents(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled = docs.join(labels, "doc_id").selectExpr(
        "text", "quality", "xxhash64(text) > 0 AS held_out"
    )
    rules = fit_bands(labelled.filter("quality = 1 AND NOT held_out"))
    evaluated = judge_quality(labelled.filter("held_out"), rules).filter(
        "NOT base_failed"
    )
    keep_rates = dict(
        rows(
            evaluated.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.35


def test_fit_bands_keeps_defaults_for_lengths_with_too_few_documents(corpus):
    common_text, rare_text = (
        " ".join(generate_words(n_words, 0)) for n_words in (200, 3_000)
    )
    default = QualityRules()
    fitted = fit_bands(corpus(20 * [common_text, *EDGE_CASE_TEXTS] + 19 * [rare_text]))
    (default_low, default_high), (low, high) = (
        rules.limits(len(common_text.encode())) for rules in (default, fitted)
    )
    assert default_low < low < high < default_high
    assert all(
        fitted.limits(n) == default.limits(n)
        for n in (0, 1, 700, 3_000, len(rare_text.encode()), 10**9)
    )
    assert fit_bands(corpus([])) == default
