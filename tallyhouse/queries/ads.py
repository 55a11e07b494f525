"""Loads, data quality checks and spend performance reports for the four ad networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import ads, paid
from tallyhouse.plans import analyses, loads
from tallyhouse.queries.sample import (
    LATEST_NIGHTLY_RUN,
    run_analysis,
    build_batch,
    read_current_ad_records,
    loaded,
    read,
)
from tallyhouse.sources.ad_networks import APPLE, GOOGLE, META, REDDIT
from tallyhouse.sources.landing import Landing


def search_keywords_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load search ad metrics for listed campaigns by date and keyword."""
    return loaded(spark, data_dir, loads.search_keywords)


def google_campaigns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily metrics for enabled Google campaigns, converting cost from micros to currency units."""
    return loaded(spark, data_dir, loads.google_campaigns)


def meta_campaigns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily Meta campaign metrics from paginated reports that encode numbers as strings."""
    return loaded(spark, data_dir, loads.meta_campaigns)


def reddit_campaigns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily campaign metrics for listed Reddit accounts from overlapping seven-day reports."""
    return loaded(spark, data_dir, loads.reddit_campaigns)


def top_keywords_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 keyword records by impressions for each search campaign and date."""
    return ads.top_keywords_per_campaign(
        read_current_ad_records(spark, data_dir, APPLE)
    )


def ad_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all landed responses by outcome: failed, unreadable, empty or containing records."""
    return ads.page_audit(read(spark, data_dir, "ad_pages"))


def ad_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much later fetches restated each channel's daily metrics from the values first reported."""
    return ads.restatements(
        loads.read_ad_records(Landing(spark, data_dir), LATEST_NIGHTLY_RUN)
    )


def campaign_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate Meta records, reporting reject reasons and which batches pass. Rejected records are quarantined."""
    return run_analysis(spark, data_dir, analyses.check_campaign_batches)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions, clicks, spend and installs by date and paid channel."""
    return paid.daily_metrics(read_current_ad_records(spark, data_dir))


def spend_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid channel's total spend and its share of overall spend."""
    return paid.spend_by_channel(read_current_ad_records(spark, data_dir))


def keyword_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search keyword's totals, tap rate, unit costs and outcome over the whole period."""
    return paid.keyword_efficiency(build_batch(spark, data_dir, loads.search_keywords))


def campaign_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's totals, click rate and unit costs over the whole period."""
    return paid.campaign_efficiency(
        read_current_ad_records(spark, data_dir, GOOGLE, META, REDDIT)
    )
