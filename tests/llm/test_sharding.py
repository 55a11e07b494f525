"""Test rendezvous hashing: key distribution, rebalancing between layouts, slot assignment and output files."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.support import rows


def test_distribution_follows_weights_and_keys_move_only_to_or_from_changed_shard(
    spark,
):
    layouts = {
        "base": [1, 2, 5],
        "grown": [1, 2, 5, 2],
        "retired": [1, 0, 5],
        "heavier": [3, 2, 5],
    }
    keys = spark.range(20_000).withColumns(
        {name: shard_for_key(F.col("id"), shards) for name, shards in layouts.items()}
    )
    assigned = rows(
        keys.withColumn(
            "narrow", shard_for_key(F.col("id").cast("int"), layouts["base"])
        ),
        *layouts,
        "narrow",
    )
    for weights, shards in zip(layouts.values(), zip(*assigned)):
        counts = Counter(shards)
        shares = [counts[shard] / len(assigned) for shard in range(len(weights))]
        assert shares == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.012
        )
    for base, grown, retired, heavier, narrow in assigned:
        assert grown in (base, 3) and heavier in (base, 0) and narrow == base
        assert retired != 1 and (retired == base or base == 1)


def test_assigns_each_key_to_highest_scoring_shard(corpus):
    def score(key, shard):
        hash_value = 42
        for part in (
            seed.to_bytes(4, "little"),
            *([] if key is None else [key.encode()]),
            shard.to_bytes(4, "little"),
        ):
            hash_value = xxhash.xxh64_intdigest(part, hash_value)
        return weights[shard] / -math.log(((hash_value >> 12) + 0.5) / 2**52)

    seed = 5
    weights = [1, 0, 2.5, 1, 7]
    keys = [None, "", "é😀", *map(str, range(2_000))]
    assigned = rows(
        assign_shards(corpus(keys), weights, key="text", seed=seed), "doc_id", "shard"
    )
    assert assigned == [
        (doc_id, max(range(5), key=lambda shard: score(key, shard)))
        for doc_id, key in enumerate(keys)
    ]


def test_handles_missing_doc_id_column_and_empty_table(spark, tmp_path):
    assigned = assign_shards(spark.range(50).toDF("page_id"), 1, key="page_id")
    assert rows(assigned, "slot") == [(slot,) for slot in range(50)]
    write_shards(assigned.limit(0), str(tmp_path / "shards"))
    assert not list(tmp_path.glob("shards/shard=*"))


def test_slots_are_contiguous_and_independent_of_partitioning(corpus):
    ids = [*range(-1_000, 9_000), None, None, 7, 7, 2**63 - 1]
    docs = corpus([None] * len(ids), ids)
    assigned = rows(assign_shards(docs, 3), "shard", "slot", "doc_id")
    sizes = Counter(shard for shard, _, _ in assigned)
    assert [row[:2] for row in assigned] == [
        (shard, slot) for shard in range(3) for slot in range(sizes[shard])
    ]
    assert Counter(doc_id for *_, doc_id in assigned) == Counter(ids)
    assert (
        rows(assign_shards(docs.repartition(7), 3), "shard", "slot", "doc_id")
        == assigned
    )


def test_documents_with_same_key_share_a_shard(corpus):
    assigned = rows(
        assign_shards(corpus(300 * ["copy"] + ["other", None]), 8, key="text"),
        "text",
        "shard",
        "slot",
    )
    assert len({shard for text, shard, _ in assigned if text == "copy"}) == 1
    assert len({row[1:] for row in assigned}) == 302


def test_writes_shards_in_slot_order(corpus, tmp_path):
    write_shards(assign_shards(corpus(500 * ["text"]), 2), str(tmp_path / "shards"))
    shard_dirs = sorted(tmp_path.glob("shards/shard=*"))
    slots = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        for shard_dir in shard_dirs
    ]
    assert (
        len(slots) == 2
        and sum(map(len, slots)) == 500
        and all(s == list(range(len(s))) for s in slots)
    )


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_layouts(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), shards)
