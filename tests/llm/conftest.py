"""Fixtures for small corpora and the tokenizer files."""

import os
from pathlib import Path

import pyarrow as pa
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus(spark):
    """``corpus(texts)`` builds a DataFrame of documents, with sequential IDs from 0 unless ``ids`` is given."""

    def make_corpus_df(texts, ids=None, sources=None):
        columns = {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(sources or ["web"] * len(texts), pa.string()),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(3)

    return make_corpus_df
