"""App store report queries, from raw report rows to the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import store
from tallyhouse.plans import loads
from tallyhouse.plans.analyses import audit_store_instances
from tallyhouse.queries.sample import (
    LATEST_NIGHTLY_RUN,
    loaded,
    read,
    create_loaded_warehouse,
)
from tallyhouse.sources.landing import Landing


def store_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store first-time downloads, impressions and page views per day, with restated days merged."""
    return loaded(spark, data_dir, loads.store_daily)


def store_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize report rows to a common schema and flag those that belong to the configured app."""
    return store.report_rows(
        read(spark, data_dir, "store_segments"), LATEST_NIGHTLY_RUN.app_id
    )


def store_report_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the source report and instance for downloads and for engagement on each processing date."""
    return store.select_report(
        store.aggregate_instances(read(spark, data_dir, "store_segments"))
    )


def store_instance_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-time downloads on the newest data day of each download report instance."""
    segments = read(spark, data_dir, "store_segments")
    return store.first_time_downloads(
        store.aggregate_downloads(segments, LATEST_NIGHTLY_RUN.app_id)
    )


def store_instance_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum impressions and page views per engagement report instance, skipping columns with invalid values."""
    segments = read(spark, data_dir, "store_segments")
    return store.engagement_totals(
        store.aggregate_engagement(segments, LATEST_NIGHTLY_RUN.app_id)
    )


def store_instance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store reports and audit whether each instance's metrics were stored, and if not, why."""
    warehouse = create_loaded_warehouse(spark, data_dir, loads.store_daily)
    return audit_store_instances(
        Landing(spark, data_dir), warehouse, LATEST_NIGHTLY_RUN
    )


def store_download_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the download types on each instance's latest report date and flag those counted as first-time."""
    return store.download_types(
        read(spark, data_dir, "store_segments"), LATEST_NIGHTLY_RUN.app_id
    )


def store_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's header names, when they were seen, and whether the load recognizes them."""
    return store.header_drift(read(spark, data_dir, "store_segments"))


def store_traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's impressions, page views and first-time downloads by territory, device and source type."""
    return store.traffic_sources(
        read(spark, data_dir, "store_segments"), LATEST_NIGHTLY_RUN.app_id
    )
