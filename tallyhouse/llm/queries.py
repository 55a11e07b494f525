"""Corpus operators exposed as ``(spark, data_dir)`` queries, configured for the sample corpus.

Large outputs such as texts and token ids are reported as SHA-256 digests, so that runs are cheap to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.llm import bpe, chat
from tallyhouse.llm.alignment import (
    SentencePieceTokenizer,
    PrefixSpaceBpeTokenizer,
    measure_alignment,
)
from tallyhouse.llm.jaccard import jaccard_join
from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.quality import CompressionBand, QualityRules, judge_quality
from tallyhouse.llm.secret_scan import GENERIC_RULES, find_secrets
from tallyhouse.llm.sharding import assign_shards, shard_for_key
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.token_counts import length_histogram, with_token_count
from tallyhouse.llm.urls import ALLOW, BLOCK, UrlRule, judge_urls
from tallyhouse.llm.whitening import fit_whitening, whiten
from tallyhouse.llm.workspace import workspace
from tallyhouse.operators.rows import with_row_number, filter_without_pushdown

URL_RULES = (
    UrlRule(BLOCK, "net/"),
    UrlRule(ALLOW, "example.net/en/"),
    UrlRule(BLOCK, "example.com/de/"),
    UrlRule(ALLOW, "org/fr/"),
)
# Compression bands for the sample corpus. The lower bounds from 362 to 8,192 bytes come from running ``fit_bands`` on
# half of the documents labelled as good; the rest are extrapolated. Refit the bands for any other corpus.
CORPUS_QUALITY_RULES = QualityRules(
    bands=(
        CompressionBand(0, 0.35, 1.15),
        CompressionBand(362, 0.535, 0.90),
        CompressionBand(512, 0.534, 0.80),
        CompressionBand(724, 0.503, 0.80),
        CompressionBand(1_024, 0.485, 0.74),
        CompressionBand(1_448, 0.468, 0.74),
        CompressionBand(2_048, 0.455, 0.74),
        CompressionBand(2_896, 0.444, 0.74),
        CompressionBand(4_096, 0.431, 0.66),
        CompressionBand(5_792, 0.420, 0.66),
        CompressionBand(8_192, 0.417, 0.66),
        CompressionBand(11_585, 0.400, 0.66),
        CompressionBand(16_384, 0.385, 0.58),
        CompressionBand(32_768, 0.360, 0.58),
        CompressionBand(65_536, 0.345, 0.55),
        CompressionBand(131_072, 0.10, 0.55),
    )
)
VOCABULARY_FILE = "word_bpe_49k.json"
ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
N_SHARDS = 8
N_COMPONENTS = 16
# Scale (steps per unit) and zero point used to quantise embeddings to fixed point before whitening.
CODE_STEPS, CODE_ZERO = 64, 1_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_word_tokenizer(tokenizer_dir: str | None = None) -> bpe.BytePairTokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.BytePairTokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def load_alignment_tokenizers(
    tokenizer_dir: str | None = None,
) -> tuple[PrefixSpaceBpeTokenizer, SentencePieceTokenizer]:
    """Load the two tokenizers to align from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    bpe_path, sentencepiece_path = (
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
        for name in ALIGNMENT_TOKENIZER_FILES
    )
    return PrefixSpaceBpeTokenizer(bpe_path), SentencePieceTokenizer(sentencepiece_path)


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3 round-robin to the sources, ordered by name with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source")), "place"
    )
    return sources.selectExpr("source", "(place - 1) % 3 + 1 AS weight")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of at least 0.75 over five-word shingles."""
    return jaccard_join(read_documents(spark, data_dir))


def url_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block decision and matching rule for each page's URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, capped at three epochs per source."""
    docs = read_documents(spark, data_dir)
    plan_df = plan_mix(docs, cycling_weights(docs))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), load_word_tokenizer()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by dropping passages of 50+ words found in an earlier document."""
    deduplicated_df = remove_repeated_passages(read_documents(spark, data_dir))
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and compression metrics, and whether it passes the filter."""
    return judge_quality(
        read_documents(spark, data_dir).select("doc_id", "text"), CORPUS_QUALITY_RULES
    ).drop("text")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards by id, and report its shard after a ninth is added."""
    docs = read_documents(spark, data_dir).fillna({"text": ""})
    docs = docs.selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(docs, N_SHARDS).withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), N_SHARDS + 1)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the generic rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with each length's quantile and the tokens retained if truncated to it."""
    return length_histogram(
        with_token_count(read_documents(spark, data_dir), load_word_tokenizer())
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project quantised embeddings onto the top 16 principal components, scaled to unit variance.

    The components are fitted on the ``n`` distinct quantised vectors. ``deviation`` is a vector's squared distance
    from the mean, multiplied by ``n`` squared. It is exact, or null on bigint overflow. Vectors are dropped if they
    have an unexpected dimension or an element that is null, non-finite or too large to quantise.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    quantise_sql = f"IF(abs(entry) < 1e17, floor({CODE_STEPS} * double(entry)) + {CODE_ZERO}, NULL)"
    quantised_df = embeddings.select(
        "vec_id",
        *aliased_columns(code=f"transform(embedding, entry -> {quantise_sql})"),
    )
    # Drop vectors containing nulls: array_contains returns null if the value is absent and any element is null.
    quantised_df = filter_without_pushdown(
        quantised_df, f"NOT array_contains(code, {2**63 - 1})"
    )
    with workspace(spark) as materialise:
        distinct_df = materialise(quantised_df.select("code").distinct())
        model = fit_whitening(distinct_df, N_COMPONENTS, "code")
        elements_df = distinct_df.filter(F.size("code") == len(model.origin)).select(
            F.posexplode("code")
        )
        sums = [
            total
            for _, total in sorted(
                elements_df.groupBy("pos").agg(F.try_sum("col")).collect()
            )
        ]

    def to_sql_array(values: list, element_type: str) -> str:
        return (
            f"CAST(array({', '.join(map(literal, values))}) AS array<{element_type}>)"
        )

    diffs_sql = f"zip_with(code, {to_sql_array(sums, 'bigint')}, (x, total) -> try_subtract(try_multiply({model.n}L, x), total))"
    deviation_sql = f"aggregate({diffs_sql}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    whitened_df = whiten(quantised_df, model, "code").select(
        "vec_id", "whitened", *aliased_columns(deviation=deviation_sql)
    )
    return (
        whitened_df.selectExpr("vec_id", "deviation", "posexplode_outer(whitened)")
        .filter("pos IS NOT NULL")
        .select(
            "vec_id",
            *aliased_columns(
                component="pos + 1",
                n=f"{model.n}L",
                deviation="deviation",
                whitened="col",
            ),
            *aliased_columns(
                explained=f"get({to_sql_array(model.explained.tolist(), 'double')}, pos)"
            ),
            *aliased_columns(identity_error=literal(model.identity_error)),
        )
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash the parsed turns and the text selected by the loss mask."""
    formatted = F.col("formatted")
    parsed_df = chat.format_conversations(conversations).withColumns(
        {
            "turns": chat.parse_turns(formatted),
            "learnt": F.array_join(
                chat.extract_loss_texts(formatted, F.col("loss_spans")), ""
            ),
        }
    )
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(learnt)) AS loss_chars",
        "sha2(learnt, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "n_escaped",
        "round_trips",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's token alignment between two tokenizers, and how common its pairings are in the corpus."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups != "", F.sha2(groups, 256)).otherwise("")

    metrics_df = measure_alignment(
        read_documents(spark, data_dir),
        *load_alignment_tokenizers(),
        keep_groups=hash_groups,
    )
    return metrics_df.withColumnRenamed("groups", "groups_sha256")
