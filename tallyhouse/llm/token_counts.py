"""Exact corpus token statistics, computed from a histogram of document lengths.

The corpus is tokenized once. Totals, quantiles and the effect of any context limit are then derived from suffix
sums over the histogram. The histogram is small: k distinct lengths require at least k * (k - 1) / 2 tokens, so even
10^13 tokens produce fewer than five million bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_utf8_bytes, with_arrow_columns
from tallyhouse.llm.bpe import BytePairTokenizer


def with_token_count(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add ``n_tokens``, which is 0 for a null or empty text. Token ids stay local to the task."""

    def count_tokens(texts: pa.Array) -> tuple:
        return (tokenizer.encode(to_utf8_bytes(texts)).value_lengths(),)

    return with_arrow_columns(docs, count_tokens, ["text"], "n_tokens long")


def length_histogram(token_counts_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, treating null as 0 and counting duplicate rows separately.

    - ``n_docs``: documents of that length; ``docs_at_least`` and ``tokens_at_least``: totals for that length or more.
    - ``truncated_tokens``: tokens retained if every document is truncated to that length.
    - ``quantile``: the fraction of documents of that length or shorter.
    - ``total_docs`` and ``total_tokens``: corpus-wide totals.
    """
    length = F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")
    bins_df = token_counts_df.groupBy(length).agg(F.count("*").alias("n_docs"))
    suffix_window = Window.orderBy(F.desc("n_tokens"))
    full_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(F.col("n_docs") * F.col("n_tokens"))
    totals_df = bins_df.withColumns(
        {
            "docs_at_least": doc_sum.over(suffix_window),
            "tokens_at_least": token_sum.over(suffix_window),
            "total_docs": doc_sum.over(full_window),
            "total_tokens": token_sum.over(full_window),
        }
    )
    return totals_df.selectExpr(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_docs",
        "total_tokens",
    )


def truncation_report(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut`` (truncated documents), ``tokens_lost`` and ``tokens_kept`` for each ``context_limit``."""
    if any(limit < 0 for limit in context_limits):
        raise ValueError("a context limit cannot be negative")
    exploded_df = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(context_limits)).cast("array<long>"))
    )
    over_limit_df = exploded_df.groupBy("context_limit", "total_tokens").agg(
        F.expr("max(if(n_tokens > context_limit, docs_at_least, 0)) AS docs_cut"),
        F.expr("max(if(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens"),
    )
    tokens_lost = F.expr("their_tokens - context_limit * docs_cut")
    tokens_kept = F.col("total_tokens") - tokens_lost
    return over_limit_df.select(
        "context_limit",
        "docs_cut",
        tokens_lost.alias("tokens_lost"),
        tokens_kept.alias("tokens_kept"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` covering at least that fraction of documents."""
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("give one or more shares from 0 to 1")
    fractions = {
        float(p): Fraction(p).limit_denominator(1_000_000) for p in probabilities
    }
    structs_sql = ", ".join(
        f"({p!r}D, {fraction.numerator}, {fraction.denominator})"
        for p, fraction in fractions.items()
    )
    exploded_df = histogram.selectExpr(
        "*", f"inline(array({structs_sql})) AS (share, above, below)"
    )
    candidates_df = exploded_df.filter(
        "below * (total_docs - docs_at_least + n_docs) >= above * total_docs"
    )
    return candidates_df.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))
