"""Test byte-pair encoding against the tokenizers library, and token statistics against a sorted list of lengths."""

import json
import math
import random
import sys
import unicodedata
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, token_counts
from tests.llm.plain import EDGE_CASE_TEXTS, generate_words
from tests.support import rows

TOKENIZER_EDGE_CASES = [
    "It's 1984; they'LL say 'twas ''s!'re",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ e\u0301 \u212b ½ ٣",
    "a<|endoftext|><|startoftext|>b <|ENDOFTEXT|> <|endoftext",
    "a" * 1_001 + " " + "=" * 333 + "   x  \n\n y ",
    "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=5_000)),
    " ".join(generate_words(100_000, 0)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    path = tokenizer_dir / request.param
    return bpe.BytePairTokenizer(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected_ids = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode([text.encode() for text in texts])
    assert [
        text
        for text, actual, expected in zip(texts, ids.to_pylist(), expected_ids)
        if actual != expected
    ] == []
    assert tokenizer.decode(ids) == reference.decode_batch(
        expected_ids, skip_special_tokens=False
    )


def test_dataframe_encode_and_decode_match_reference(corpus, both):
    tokenizer, reference = both
    texts = [*TOKENIZER_EDGE_CASES, *EDGE_CASE_TEXTS]
    results = rows(
        bpe.decode(bpe.encode(corpus(texts), tokenizer), tokenizer),
        "doc_id",
        "token_ids",
        "decoded",
    )
    for text, (_, ids, decoded) in zip(texts, results, strict=True):
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert decoded == (
            (text or "")
            if tokenizer.restores_bytes
            else reference.decode(ids, skip_special_tokens=False)
        )


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text("aAs'tl 1\n.é\u0301Σ")))
def test_arbitrary_texts_match_reference(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_assigned_characters_match_reference_next_to_letters_marks_and_spaces(both):
    characters = (chr(code_point) for code_point in range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    test_chars = [
        c
        for c in assigned
        if not unicodedata.name(c, "").startswith(("CJK UNIFIED", "HANGUL SYLLABLE"))
    ]
    assert_matches_reference_tokenizer(both, [f"a{c}\u0323 {c}!" for c in test_chars])


@pytest.mark.parametrize(
    "letters",
    [
        "abcdefghijklmnopqrstuvwxyz",
        "acgt",
        "日本語の文章中国人大学",
        "абвгдеиклмнопрст",
    ],
)
def test_very_long_word_needs_few_merge_rounds(both, letters):
    merges = both[0].merges
    with mock.patch.object(merges, "_look_up", wraps=merges._look_up) as lookup_spy:
        assert_matches_reference_tokenizer(
            both, ["".join(random.Random(0).choices(letters, k=100_000))]
        )
    assert lookup_spy.call_count < 500


def test_decode_skips_invalid_ids_and_handles_truncated_characters(spark, both):
    tokenizer, reference = both
    token_ids_df = spark.createDataFrame(
        [(0, None), (1, [None, -1, 64, 10**6, 127])],
        "doc_id long, token_ids array<int>",
    )
    assert rows(bpe.decode(token_ids_df, tokenizer), "doc_id", "decoded") == [
        (0, ""),
        (1, reference.decode([64, 127])),
    ]


def test_merges_apply_by_rank_left_to_right_within_words():
    merges = bpe.MergeRules([(1, 1, 5), (2, 1, 6), (5, 1, 7)])
    symbols, lengths = merges.apply(
        np.array([2, 1, 1, 1, 1, 2, 1], np.int32), np.array([4, 0, 1, 2])
    )
    assert (symbols.tolist(), lengths.tolist()) == ([2, 7, 1, 6], [2, 0, 1, 1])
    with pytest.raises(ValueError):
        bpe.MergeRules([(5, 1, 7), (1, 1, 5)])


def test_merged_tokens_merge_again_regardless_of_which_rule_produced_them():
    merges = bpe.MergeRules([(1, 2, 10), (3, 4, 10), (5, 6, 11), (10, 11, 12)])
    symbols, lengths = merges.apply(
        np.array([1, 2, 5, 6, 9, 3, 4, 5, 6], np.int32), np.array([9])
    )
    assert (symbols.tolist(), lengths.tolist()) == ([12, 9, 12], [3])


def test_rejects_tokenizer_with_unsupported_features(tokenizer_dir, tmp_path):
    config = json.loads(
        (tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BytePairTokenizer(tmp_path / "changed.json")


def test_token_counts_match_encoding_lengths(corpus, both):
    tokenizer, reference = both
    counts = rows(
        token_counts.with_token_count(corpus(EDGE_CASE_TEXTS), tokenizer),
        "doc_id",
        "n_tokens",
    )
    assert counts == [
        (doc_id, len(reference.encode(text or "")))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_histogram_suffix_sums_give_totals_quantiles_and_truncation_stats(spark):
    input_lengths = [
        None,
        0,
        3_000_000_000,
        *random.Random(0).choices([1, 2, 5, 9, 30], k=97),
    ]
    lengths = sorted(length or 0 for length in input_lengths)
    histogram_df = token_counts.length_histogram(
        spark.createDataFrame([(n,) for n in input_lengths], "n_tokens long")
    )

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(n):
        suffix = [length for length in lengths if length >= n]
        cumulative_fraction = sum(length <= n for length in lengths) / 100
        return (
            n,
            lengths.count(n),
            len(suffix),
            sum(suffix),
            count_retained_tokens(n),
            cumulative_fraction,
            100,
            sum(lengths),
        )

    assert rows(histogram_df) == [build_expected_row(n) for n in sorted(set(lengths))]
    limits = [*range(32), 10**10]
    assert rows(token_counts.truncation_report(histogram_df, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(lengths) - count_retained_tokens(limit),
            count_retained_tokens(limit),
        )
        for limit in limits
    ]
    probabilities = [Fraction(percent, 100) for percent in range(101)]
    quantiles = dict(
        rows(
            token_counts.length_quantiles(histogram_df, list(map(float, probabilities)))
        )
    )
    assert quantiles == {
        float(p): lengths[max(math.ceil(100 * p), 1) - 1] for p in probabilities
    }
