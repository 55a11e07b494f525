"""Mix sources to target weights using capped water-filling.

A word budget is allocated across sources by weight. A source that would be read more than ``max_epochs`` times is
capped at that limit, and its shortfall is redistributed among the others until all targets can be met.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import columns_except, to_utf8_bytes, with_arrow_columns
from tallyhouse.llm.ranking import with_exclusive_running_total
from tallyhouse.llm.words import WordBatch
from tallyhouse.llm.workspace import Store, workspace
from tallyhouse.session import checkpoint_df

Weights = Mapping[str | None, float] | DataFrame
# Broadcast the per-source quota table if its estimated size is at most this many bytes.
BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class MixSettings:
    """Mixing options. ``budget`` is the output size in words and defaults to the corpus size."""

    max_epochs: float = 3
    budget: int | None = None
    seed: int = 0

    def __post_init__(self):
        if self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError("max_epochs must be above 0, and the budget not below")


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add the word counts ``size``, ``source_size`` and per-source ``target``, and each document's ``copies``.

    ``weights`` maps each ``source`` to its weight, or is a DataFrame of ``source`` and ``weight``. Every document
    gets one copy per full epoch of its source. The remaining partial epoch is sampled in a seeded random order, up
    to the first document that does not fit. Any quota left is filled with the shortest unsampled documents, so a
    source misses its target by at most half the size of its shortest unsampled document.

    Null is treated as a regular source. A source with no words or no positive weight gets no copies. If the budget
    exceeds the total capacity, every source is capped. Rows with the same id and text are sampled together.
    """
    spark = docs.sparkSession
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = spark.createDataFrame(weight_rows, "source string, weight double")
    sized = with_arrow_columns(docs, _count_words, ["text"], "size long")
    source_key = _null_safe_key(sized)
    sample_key = F.xxhash64(
        F.lit(settings.seed), sized["doc_id"].cast("long"), sized["text"]
    )

    with workspace(spark) as store:
        candidates = store(
            sized.select(source_key.alias("key"), sample_key.alias("draw"), "size")
        )
        sizes = candidates.groupBy("key").agg(F.sum("size").alias("source_size"))
        grouped_weights = weights.filter("weight > 0").groupBy(
            _null_safe_key(weights).alias("key")
        )
        sources = store(
            sizes.join(
                grouped_weights.agg(F.sum("weight").cast("double").alias("weight")),
                "key",
                "left",
            )
        )
        quotas = checkpoint_df(
            _compute_quotas(_with_target_sizes(sources, settings), candidates, store)
        )

    (n_bytes,) = quotas.selectExpr(
        "sum(100 + coalesce(octet_length(key.source), 0))"
    ).first()
    quotas = F.broadcast(quotas) if (n_bytes or 0) <= BROADCAST_BYTES else quotas
    is_sampled = (sample_key <= quotas["last_draw"]) | (
        F.struct(sized["size"], sample_key.alias("draw")) <= quotas["last_filler"]
    )
    new_cols = {
        "source_size": quotas["source_size"],
        "target": quotas["target"],
        "copies": quotas["epochs"] + F.when(is_sampled, 1).otherwise(0),
    }
    planned = sized.join(quotas, source_key == quotas["key"])
    return planned.select(
        *columns_except(sized, *new_cols),
        *(value.alias(name) for name, value in new_cols.items()),
    )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the number of copies that :func:`plan_mix` assigns to it."""
    planned = plan_mix(
        docs.select("doc_id", "text", "source", F.struct("*").alias("row")),
        weights,
        settings,
    )
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _null_safe_key(df: DataFrame) -> Column:
    """Wrap ``source`` in a struct so that nulls match each other in joins."""
    return F.struct(df["source"].cast("string").alias("source"))


def _count_words(texts: pa.Array) -> tuple:
    return (WordBatch(to_utf8_bytes(texts)).counts,)


def _with_target_sizes(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target`` by raising the water level (words per unit weight) until no more sources are capped.

    Each iteration collects only three aggregates to the driver, so this scales to any number of sources.
    """
    weight = F.coalesce("weight", F.lit(0.0))
    capacity = F.col("source_size") * float(settings.max_epochs)
    budget = F.sum("source_size") if settings.budget is None else F.lit(settings.budget)
    level, n_capped = 0.0, -1
    while True:
        capped = weight * level >= capacity
        count, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(capped),
            budget - F.sum(F.when(capped, capacity).otherwise(0)),
            F.sum(F.when(~capped, weight)),
        ).first()
        if count == n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * level, capacity))
        level = max(level, remaining_budget / uncapped_weight)
        n_capped = count


def _compute_quotas(
    targets: DataFrame, candidates: DataFrame, store: Store
) -> DataFrame:
    """Compute each source's full ``epochs`` and the ``last_draw`` and ``last_filler`` cutoffs for an extra copy."""
    targets = targets.withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    targets = targets.withColumn("room", F.expr("target - epochs * source_size"))
    units = candidates.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    running_totals = with_exclusive_running_total(
        units, "before", units["size"], units["key"], units["draw"]
    )
    within_quota = running_totals.join(targets, "key").filter(
        "before < room AND before + size <= room"
    )
    cutoffs = within_quota.groupBy("key").agg(
        F.max("draw").alias("last_draw"), F.sum("size").alias("used")
    )
    targets = store(
        targets.join(cutoffs, "key", "left").withColumn(
            "room", F.expr("room - coalesce(used, 0)")
        )
    )
    unsampled = units.join(targets, "key").filter(
        "last_draw IS NULL OR draw > last_draw"
    )
    filler_candidates = store(
        unsampled.filter("size < 2 * room").select("key", "draw", "size", "room")
    )
    return targets.join(_find_filler_cutoffs(filler_candidates), "key", "left")


def _find_filler_cutoffs(units: DataFrame) -> DataFrame:
    """Find the last sampling unit, ordered by ``size`` and ``draw``, that brings each source closer to its target."""
    sizes = units.groupBy("key", "size").agg(F.sum("size").alias("total"))
    sizes = sizes.selectExpr(
        "key",
        "size",
        "sum(total) OVER (PARTITION BY key ORDER BY size) - total AS shorter",
    )
    partition_key = F.struct(units["key"], units["size"])
    running_totals = with_exclusive_running_total(
        units, "before", units["size"], partition_key, units["draw"]
    )
    fillers = running_totals.join(sizes, ["key", "size"]).filter(
        "shorter + before + size / 2 < room"
    )
    return fillers.groupBy("key").agg(
        F.max(F.struct("size", "draw")).alias("last_filler")
    )
