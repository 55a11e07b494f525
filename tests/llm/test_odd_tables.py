"""Test every operator on an empty table and on a table with conflicting column names."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, token_counts
from tallyhouse.llm.fingerprints import with_fingerprint
from tallyhouse.llm.jaccard import drop_near_duplicates, jaccard_join
from tallyhouse.llm.mixing import mix_sources, plan_mix
from tallyhouse.llm.quality import drop_low_quality, judge_quality
from tallyhouse.llm.queries import URL_RULES, cycling_weights, load_word_tokenizer
from tallyhouse.llm.secret_scan import find_secrets, redact_secrets
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.urls import judge_urls
from tests.llm.plain import generate_words

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    key copy row doc version spans band start total draw epochs last_draw weight new_0 text_id set_id root col a.b
    size target copies shard slot n_words n_tokens kept secrets host rule fingerprint token_ids removed_spans
""".split()

# Each operator that passes rows through, paired with the conflicting columns that its output overwrites.
OPERATORS = {
    "drop_near_duplicates": (drop_near_duplicates, ""),
    "judge_urls": (lambda docs: judge_urls(docs, URL_RULES, url="text"), "host rule"),
    "plan_mix": (
        lambda docs: plan_mix(docs, cycling_weights(docs)),
        "size target copies",
    ),
    "mix_sources": (lambda docs: mix_sources(docs, {"web": 1}), ""),
    "encode": (
        lambda docs: bpe.decode(
            bpe.encode(docs, load_word_tokenizer()), load_word_tokenizer()
        ),
        "token_ids",
    ),
    "remove_repeated_passages": (remove_repeated_passages, "n_words removed_spans"),
    "with_fingerprint": (with_fingerprint, "fingerprint"),
    "judge_quality": (judge_quality, "n_words kept"),
    "drop_low_quality": (drop_low_quality, ""),
    "assign_shards": (lambda docs: assign_shards(docs, 4), "shard slot"),
    "find_secrets": (find_secrets, "secrets"),
    "redact_secrets": (redact_secrets, ""),
    "with_token_count": (
        lambda docs: token_counts.with_token_count(docs, load_word_tokenizer()),
        "n_tokens",
    ),
}


@pytest.fixture
def crowded(corpus):
    docs = corpus([" ".join(generate_words(80, seed)) for seed in range(2)])
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_unless_overwritten_by_output(crowded, name):
    operator, replaced = OPERATORS[name]
    result = operator(crowded)
    assert len(set(result.columns)) == len(result.columns)
    first_row, _ = result.collect()
    assert [
        column for column in CONFLICTING_COLUMN_NAMES if first_row[column] != "mine"
    ] == replaced.split()


def test_jaccard_join_ignores_extra_columns(crowded):
    assert sorted(
        row.component_id for row in jaccard_join(crowded, count_links=True).collect()
    ) == [0, 1]
    assert sorted(jaccard_join(crowded).collect()) == [(0, 76, 0), (1, 76, 1)]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(corpus, name):
    assert OPERATORS[name][0](corpus([])).collect() == []


def test_empty_input_returns_empty_summaries(corpus):
    histogram = token_counts.length_histogram(
        token_counts.with_token_count(corpus([]), load_word_tokenizer())
    )
    reports = token_counts.truncation_report(
        histogram, [8]
    ), token_counts.length_quantiles(histogram, [0.5])
    assert [
        summary.collect() for summary in (jaccard_join(corpus([])), histogram, *reports)
    ] == 4 * [[]]


def test_operators_tolerate_invalid_utf8(corpus):
    # Synthetic text that is deliberately invalid UTF-8.
    docs = corpus(["x"]).withColumn("text", F.expr("CAST(X'FF6120C3FE62FF' AS STRING)"))
    for name in (
        "judge_urls",
        "encode",
        "with_fingerprint",
        "judge_quality",
        "find_secrets",
        "redact_secrets",
    ):
        docs = OPERATORS[name][0](docs)
    assert (
        docs.filter("n_words = 2 AND fingerprint != '' AND size(token_ids) > 0").count()
        == 1
    )
