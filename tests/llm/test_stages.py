"""Test each pipeline stage in isolation, on rows that upstream stages would have filtered out."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.plain import generate_words
from tests.llm.test_odd_tables import CONFLICTING_COLUMN_NAMES
from tests.support import rows

SHORT, LONG = (" ".join(generate_words(n_words, n_words)) for n_words in (55, 60_000))
# Fake credential for testing.
TEXT_WITH_SECRET = "é token=made-up-value"
ROWS = [
    (None, SHORT),
    (1, SHORT),
    (1, SHORT),
    (1, LONG),
    (2, None),
    (2, None),
    (3, ""),
    (4, " \n"),
    (5, TEXT_WITH_SECRET),
]


@pytest.fixture
def apply(spark):
    """Provide a function that runs a stage, checks its columns and empty-input handling, and returns rows as dicts."""
    ids, texts = zip(*ROWS)
    nulls = pa.nulls(len(ROWS), pa.string())
    table = pa.table(
        {
            "doc_id": ids,
            "text": texts,
            "lang": nulls,
            "source": nulls,
            "n_chars": len(ROWS) * [-1],
        }
    )
    docs = spark.createDataFrame(table).select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )

    def run_stage(stage, replaced=()):
        result = stage(spark, docs, "")
        assert replaced or result.dtypes == docs.dtypes
        assert stage(spark, docs.filter("doc_id < 0"), "").collect() == []
        records = [row.asDict() for row in result.collect()]
        assert all(
            row[name] == "mine"
            for row in records
            for name in CONFLICTING_COLUMN_NAMES
            if name not in replaced
        )
        return records

    return run_stage


def counted(records, *columns):
    return Counter(
        tuple(row[name] for name in columns or ("doc_id", "text")) for row in records
    )


def test_quality_rules(apply):
    assert counted(apply(corpus_pipeline.keep_prose)) == Counter(ROWS[:4])


def test_near_duplicates(apply):
    assert counted(apply(corpus_pipeline.deduplicate)) == Counter(set(ROWS[1:]))


def test_secret_scan(apply):
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in [*ROWS[:-1], (5, "é [REDACTED]")]
    ]
    assert counted(
        apply(corpus_pipeline.redact), "doc_id", "text", "n_chars"
    ) == Counter(expected)


def test_source_mix(apply):
    assert counted(apply(corpus_pipeline.mix)) == Counter(ROWS)


def test_bpe_encoding(apply):
    records = apply(corpus_pipeline.tokenize, replaced=("token_ids", "n_tokens"))
    has_words = Counter((doc_id, bool(text and text.strip())) for doc_id, text in ROWS)
    for column in ("token_ids", "n_tokens", "decoded"):
        assert (
            Counter(
                (row["doc_id"], bool(row[column]))
                for row in records
                if row[column] is not None
            )
            == has_words
        )
    assert (
        records[0] | {"doc_id": 1} == records[1] == records[2]
        and "text" not in records[0]
    )


def test_shuffle_separates_copies_of_same_document(
    spark, corpus, tmp_path, monkeypatch
):
    corpus(600 * ["text"], ids=sorted(3 * [*range(200)])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    (path,) = corpus_pipeline.run_with_checkpoints(
        spark, str(tmp_path), f"{tmp_path}/prepared", n_shards=2
    ).values()
    ordered_ids = [
        doc_id
        for *_, doc_id in rows(spark.read.parquet(path), "shard", "slot", "doc_id")
    ]
    assert Counter(ordered_ids) == dict.fromkeys(range(200), 3)
    assert (
        sum(doc_id == next_id for doc_id, next_id in zip(ordered_ids, ordered_ids[1:]))
        < 15
    )
