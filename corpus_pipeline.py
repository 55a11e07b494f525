"""Five-stage pipeline that turns raw documents into training tokens, writing a Parquet table per stage.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the same columns as ``docs``. Stages never truncate text, return empty output for empty input, and pass other
columns through regardless of name or value, unless the stage documents that it overwrites them.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.files import Folder
from tallyhouse.llm import bpe
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import (
    CORPUS_QUALITY_RULES,
    cycling_weights,
    read_documents,
    load_word_tokenizer,
)
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.sharding import create_shuffled_shard_writer
from tallyhouse.llm.workspace import write_persistent_table, workspace
from tallyhouse.session import build_session
from tallyhouse.warehouse.versions import list_current_parts, write_version


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible.

    Null and blank texts count as too short. Duplicate rows get the same result, and values equal to a threshold pass.
    """
    return drop_low_quality(docs, CORPUS_QUALITY_RULES)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null and blank texts never match and are kept. Rows with the same id and text are reduced to one, while distinct
    texts tied for the lowest id are all kept. A row with a null id is dropped if it matches a row that has an id.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` if that column exists.

    All rows are kept, including duplicates. A null text stays null and gets a null ``n_chars``.
    """
    redacted_df = redact_secrets(docs)
    length_type = dict(docs.dtypes).get("n_chars")
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast(length_type))
        if length_type
        else redacted_df
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the word count.

    Null is treated as its own source. Null and blank texts count as zero words and are upsampled with their source;
    sources with no words are dropped. Rows with the same id and text are sampled together.
    """
    return mix_sources(docs, cycling_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its ``token_ids``, the token count ``n_tokens``, and the round-tripped ``decoded`` text.

    Existing columns with those names are overwritten. Null and blank texts have no tokens and decode to empty strings.
    All rows are kept; duplicates created by upsampling are encoded only once.
    """
    encoded_df = bpe.encode_and_decode(docs, load_word_tokenizer())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final table is retained in the shared folder."""
    *intermediate_stages, (final_name, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with workspace(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_persistent_table(final_stage(spark, docs, sf_dir), final_name)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str, n_shards: int | None = None
) -> dict[str, str]:
    """Like :func:`run`, but checkpoint every stage under ``output`` and return the table paths by stage name.

    Stages with a completed checkpoint are skipped, so an interrupted job resumes where it left off.
    Use a separate ``output`` per corpus. If ``n_shards`` is set, a final step shuffles the tokens into that many shards.
    """
    docs, paths = read_documents(spark, sf_dir), {}

    def get_or_create_checkpoint(
        name: str, writer_factory: Callable[[], DataFrameWriter]
    ) -> DataFrame:
        table_dir = Folder(spark, output) / name
        if not list_current_parts(table_dir):
            write_version(table_dir, writer_factory())
        paths[name] = list_current_parts(table_dir)[0].path
        return spark.read.parquet(paths[name])

    for name, stage in STAGES:
        docs = get_or_create_checkpoint(name, lambda: stage(spark, docs, sf_dir).write)
    if n_shards and not docs.isEmpty():
        get_or_create_checkpoint(
            f"shards_{n_shards}", lambda: create_shuffled_shard_writer(docs, n_shards)
        )
    return paths


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="a folder for the stages' tables; give it again to resume a stopped job",
    )
    parser.add_argument(
        "--shards", type=int, help="also shuffle the tokens into this many shards"
    )
    options = parser.parse_args()
    spark = build_session()
    for name, path in run_with_checkpoints(
        spark, options.data_dir, options.output, options.shards
    ).items():
        print(f"{name}: {spark.read.parquet(path).count():,} rows in {path}")


if __name__ == "__main__":
    main()
