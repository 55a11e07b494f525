"""Run configuration and shared query helpers for the sample app."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.ads import get_latest_records
from tallyhouse.plans.analyses import Analysis
from tallyhouse.plans.loads import Load, read_ad_records
from tallyhouse.session import run_in_parallel, new_scratch_path
from tallyhouse.settings import Exclusions, Run
from tallyhouse.sources.ad_networks import NETWORKS, AdNetwork
from tallyhouse.sources.event_shards import FINAL, shards
from tallyhouse.sources.landing import Landing
from tallyhouse.warehouse.spec import CREATED_AT
from tallyhouse.warehouse.table import Warehouse

LATEST_NIGHTLY_RUN = Run(
    target_date=date(2025, 4, 30),
    app_id="70042",
    exclusions=Exclusions(
        cities=("Rackfield",), countries=("Testmark",), users=("QA-DEVICE-01",)
    ),
    started_at=datetime(2025, 5, 1, 2, tzinfo=UTC),
)
FULL_HISTORY_RUN = replace(LATEST_NIGHTLY_RUN, lookback_days=None)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset from the landing zone."""
    return Landing(spark, data_dir).read(name)


def read_final_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from all final shards."""
    return shards(read(spark, data_dir, "app_events"), FINAL)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_loaded_warehouse(
    spark: SparkSession, data_dir: str, *loads: Load, run: Run = LATEST_NIGHTLY_RUN
) -> Warehouse:
    """Create a warehouse and populate it by running ``loads`` in parallel."""
    landing = Landing(spark, data_dir)
    warehouse = create_warehouse(spark)
    run_in_parallel(spark, [partial(load, landing, warehouse, run) for load in loads])
    return warehouse


def loaded(
    spark: SparkSession, data_dir: str, load: Load, run: Run = LATEST_NIGHTLY_RUN
) -> DataFrame:
    """Run ``load`` against a new warehouse and read back its target table."""
    return (
        create_loaded_warehouse(spark, data_dir, load, run=run)[load.spec]
        .read()
        .drop(CREATED_AT)
    )


def build_batch(spark: SparkSession, data_dir: str, load: Load) -> DataFrame:
    """Build the batch for ``load`` without writing it, for reports that do not need a persisted table."""
    return load.batch(Landing(spark, data_dir), LATEST_NIGHTLY_RUN)


def read_current_ad_records(
    spark: SparkSession, data_dir: str, *networks: AdNetwork
) -> DataFrame:
    """Read ad records for ``networks`` (all by default), excluding those restated by a later fetch."""
    return get_latest_records(
        read_ad_records(
            Landing(spark, data_dir), LATEST_NIGHTLY_RUN, networks or NETWORKS
        )
    )


def run_analysis(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis,
    run: Run = LATEST_NIGHTLY_RUN,
) -> DataFrame:
    """Run an analysis with a new warehouse for its intermediate data and return the result."""
    return analysis(Landing(spark, data_dir), create_warehouse(spark), run)
