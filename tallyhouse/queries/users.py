"""User analytics queries over the event log: profiles, funnels, retention, and the models trained on them."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import activation, churn
from tallyhouse.operators import behavior, paths, retention
from tallyhouse.plans import analyses, loads
from tallyhouse.queries.sample import (
    LATEST_NIGHTLY_RUN,
    FULL_HISTORY_RUN,
    run_analysis,
    build_batch,
    read_final_events,
    loaded,
    create_warehouse,
    read,
)
from tallyhouse.sources.landing import Landing
from tallyhouse.warehouse.catalog import USER_BEHAVIOR
from tallyhouse.warehouse.spec import CREATED_AT


def user_behavior_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each non-test user's profile, funnel stage and status from the last 31 days of intraday events."""
    return loaded(spark, data_dir, loads.user_behavior)


def user_behavior_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles over two nightly runs, updating returning users and leaving other rows unchanged."""
    landing = Landing(spark, data_dir)
    warehouse = create_warehouse(spark)
    for target_date in (date(2025, 4, 9), LATEST_NIGHTLY_RUN.target_date):
        loads.user_behavior(
            landing, warehouse, LATEST_NIGHTLY_RUN.as_scheduled(target_date)
        )
    profiles = warehouse[USER_BEHAVIOR].read()
    return profiles.selectExpr(
        *(
            "user_pseudo_id",
            "first_seen_date",
            "last_seen_date",
            "days_actually_active",
            "total_events",
        ),
        *(
            "total_sessions",
            "journey_stage",
            "current_status",
            f"{CREATED_AT} AS updated_at",
        ),
    )


def churn_by_funnel_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and churned users per funnel stage, defining churn as a week without events."""
    profiles = build_batch(spark, data_dir, loads.user_behavior)
    return behavior.churn_by_stage(
        profiles, active_since=LATEST_NIGHTLY_RUN.run_date - timedelta(days=7)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and retained users per daily cohort by days since first seen."""
    return retention.cohort_retention(read(spark, data_dir, "app_events"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct user counts per day and over the trailing 7 and 30 days."""
    return retention.rolling_active_users(read(spark, data_dir, "app_events"))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and estimate trailing 1-, 7- and 30-day active users from the sketches alone."""
    return run_analysis(
        spark, data_dir, analyses.estimate_rolling_users, FULL_HISTORY_RUN
    )


def ordered_activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who complete each of the five activation steps in order, with the mean time per step."""
    return paths.ordered_funnel(read(spark, data_dir, "app_events"))


def session_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's end time, event count and number of distinct features used."""
    return paths.session_depth(read_final_events(spark, data_dir))


def activation_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each event name, the probability that a user reaches full activation after that event."""
    return activation.activation_probability(read_final_events(spark, data_dir))


def behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into up to five segments by their feature usage mix."""
    return run_analysis(spark, data_dir, analyses.segment_users)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn at the latest cutoff with known outcomes, holding those outcomes out of training."""
    cutoff = LATEST_NIGHTLY_RUN.target_date - timedelta(days=churn.HORIZON_DAYS)
    return run_analysis(
        spark,
        data_dir,
        analyses.predict_churn,
        replace(LATEST_NIGHTLY_RUN, target_date=cutoff),
    )
