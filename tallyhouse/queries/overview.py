"""Cross-channel queries: the nightly run, overview reports, dashboard datasets and attribution."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.files import Folder
from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.models.response import download_response
from tallyhouse.operators import overview
from tallyhouse.operators.events import SESSION_START
from tallyhouse.operators.playbacks import daily_video_installs
from tallyhouse.operators.rows import create_literal_df, with_row_number, union_by_name
from tallyhouse.plans import loads, reports
from tallyhouse.plans.nightly import refresh, refresh_or_raise
from tallyhouse.plans.publish import SOURCE_TABLES, publish
from tallyhouse.plans.upkeep import maintain_tables
from tallyhouse.queries.events import daily_activity
from tallyhouse.queries.sample import (
    LATEST_NIGHTLY_RUN,
    FULL_HISTORY_RUN,
    build_batch,
    read_current_ad_records,
    create_warehouse,
    read,
    create_loaded_warehouse,
)
from tallyhouse.session import run_in_parallel, new_scratch_path
from tallyhouse.settings import ONE_DAY
from tallyhouse.sources.ad_networks import APPLE
from tallyhouse.sources.landing import Landing
from tallyhouse.warehouse.catalog import EVENT_COUNTS, STORE_DAILY, USER_BEHAVIOR
from tallyhouse.warehouse.versions import Retention


def daily_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 19 loads and report each table's row count, or null if its load failed."""
    outcomes = refresh(
        Landing(spark, data_dir), create_warehouse(spark), LATEST_NIGHTLY_RUN
    )
    rows = [(outcome.job, outcome.stored_rows) for outcome in outcomes]
    return create_literal_df(spark, {"job": "string", "stored_rows": "bigint"}, rows)


def warehouse_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two consecutive nightly refreshes and report the second run's inserts and updates per table."""
    warehouse = create_warehouse(spark)
    previous_run = LATEST_NIGHTLY_RUN.as_scheduled(
        LATEST_NIGHTLY_RUN.target_date - ONE_DAY
    )
    refresh_or_raise(
        Landing(spark, data_dir, fetched_by=previous_run.run_date),
        warehouse,
        previous_run,
    )
    refresh_or_raise(
        Landing(spark, data_dir),
        warehouse,
        replace(LATEST_NIGHTLY_RUN, log_changes=True),
    )
    return reports.nightly_changes(warehouse, LATEST_NIGHTLY_RUN.target_date)


def warehouse_upkeep_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and maintain three tables for the last five nights, reporting row counts, metric totals and rows on disk.

    All five runs share one job, so it can vacuum every superseded version. The last run uses thorough maintenance.
    """
    metric_by_load = {
        loads.event_counts: "event_count",
        loads.user_behavior: "total_events",
        loads.user_journey: "total_logs",
    }
    warehouse = replace(create_warehouse(spark), retention=Retention(timedelta.max))
    rows = []
    for days_ago in reversed(range(5)):
        run = LATEST_NIGHTLY_RUN.as_scheduled(
            LATEST_NIGHTLY_RUN.target_date - days_ago * ONE_DAY
        )
        landing = Landing(spark, data_dir, fetched_by=run.run_date)
        refresh_or_raise(
            landing, warehouse, run, [load.name for load in metric_by_load]
        )
        for load, stats in zip(
            metric_by_load,
            maintain_tables(
                warehouse, [load.spec for load in metric_by_load], thorough=not days_ago
            ),
        ):
            (total,) = (
                warehouse[load.spec].read().agg(F.sum(metric_by_load[load])).first()
            )
            rows.append(
                (
                    run.run_date,
                    load.name,
                    stats.stored_rows,
                    total or 0,
                    stats.rows_on_disk,
                )
            )
    count_schema = dict.fromkeys(["stored_rows", "total", "rows_on_disk"], "bigint")
    return create_literal_df(
        spark, {"run_date": "date", "job": "string"} | count_schema, rows
    )


def dashboard_publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard's source tables, publish its 11 datasets as JSON, and return the files' row counts and totals."""
    landing = Landing(spark, data_dir)
    warehouse = create_warehouse(spark)
    run_by_load = {
        load: LATEST_NIGHTLY_RUN for load in loads.LOADS if load.spec in SOURCE_TABLES
    } | {loads.event_counts: FULL_HISTORY_RUN}
    run_in_parallel(
        spark,
        [partial(load, landing, warehouse, run) for load, run in run_by_load.items()],
    )
    return publish(
        warehouse,
        landing.read("video_playbacks"),
        Folder(spark, new_scratch_path(spark, "site")),
    ).summary()


def stored_table_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four table reads with different filters, sort orders and limits, numbering the rows of each result."""
    warehouse = create_loaded_warehouse(
        spark, data_dir, loads.user_behavior, loads.event_counts, loads.store_daily
    )
    profiles, counts, store = (
        warehouse[spec] for spec in (USER_BEHAVIOR, EVENT_COUNTS, STORE_DAILY)
    )
    activity_order = [F.desc("days_actually_active"), F.desc("total_events")]
    event_count_columns = ("date", "event_name", "event_count")
    requests = {
        "profiles": (
            profiles.fetch(order=activity_order),
            "date(NULL)",
            "user_pseudo_id",
            "total_events",
        ),
        "event_counts": (
            counts.fetch(order=[F.desc("event_count")]),
            *event_count_columns,
        ),
        "sessions": (
            counts.fetch(f"event_name = {literal(SESSION_START)}", ["date"]),
            *event_count_columns,
        ),
        "newest_store_days": (
            store.fetch(order=[F.desc("date")], limit=90),
            "date",
            "string(NULL)",
            "downloads",
        ),
    }
    return union_by_name(
        with_row_number(df, "no").select(
            *aliased_columns(
                request=literal(request),
                row_no="no",
                date=date_expr,
                name=name_expr,
                value=value_expr,
            )
        )
        for request, (df, date_expr, name_expr, value_expr) in requests.items()
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``daily_summary`` view: store traffic, video reach, sessions and ad spend per day."""
    required_loads = (loads.store_daily, loads.channel_daily, loads.event_counts)
    required_loads += (loads.meta_campaigns, loads.google_campaigns)
    reports.create_views(
        create_loaded_warehouse(spark, data_dir, *required_loads, run=FULL_HISTORY_RUN),
        ["daily_summary"],
    )
    return spark.table("daily_summary")


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main chart's series: sessions, active devices and video views for the earliest 90 days of store data."""
    required_loads = (loads.store_daily, loads.channel_daily, loads.event_counts)
    return reports.dashboard_series(
        create_loaded_warehouse(spark, data_dir, *required_loads, run=FULL_HISTORY_RUN)
    )


def dashboard_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 daily keyword rows by impressions, with outcome, percent of maximum and currency labels."""
    return reports.dashboard_keywords(
        create_loaded_warehouse(spark, data_dir, loads.search_keywords)
    )


def dashboard_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top 10 catalog videos by views, with CTR tier and publish date label."""
    return reports.dashboard_videos(
        create_loaded_warehouse(spark, data_dir, loads.video_catalog)
    )


def paid_organic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily store impressions into paid search and the organic remainder."""
    return overview.paid_organic_daily(
        _store_daily_batch(spark, data_dir),
        read_current_ad_records(spark, data_dir, APPLE),
    )


def paid_organic_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the period's total store impressions into paid search and the organic remainder."""
    return overview.paid_organic_total(
        _store_daily_batch(spark, data_dir),
        read_current_ad_records(spark, data_dir, APPLE),
    )


def download_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period's first-time downloads, attributed to search ads, videos and the organic rest."""
    return overview.download_attribution(
        _store_daily_batch(spark, data_dir),
        read_current_ad_records(spark, data_dir, APPLE),
        daily_video_installs(read(spark, data_dir, "video_playbacks")),
    )


def download_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of daily downloads as a function of each paid channel's spend."""
    return download_response(
        _store_daily_batch(spark, data_dir), read_current_ad_records(spark, data_dir)
    )


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate downloads and sessions by week, with weeks starting on Tuesday."""
    return overview.weekly_rollup(
        _store_daily_batch(spark, data_dir), daily_activity(spark, data_dir)
    )


def acquisition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six-stage funnel from ad impressions through store visits and downloads to day-7 active users."""
    return overview.acquisition_funnel(
        read_current_ad_records(spark, data_dir),
        _store_daily_batch(spark, data_dir),
        daily_activity(spark, data_dir),
        build_batch(spark, data_dir, loads.user_behavior),
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness and the number of missing days for each daily source."""
    tables = {
        "store": _store_daily_batch(spark, data_dir),
        "events": daily_activity(spark, data_dir),
        "video": build_batch(spark, data_dir, loads.channel_daily),
        "page": build_batch(spark, data_dir, loads.page_daily),
        "short_video": build_batch(spark, data_dir, loads.short_video_accounts),
    }
    return overview.compute_freshness(
        tables, read_current_ad_records(spark, data_dir), LATEST_NIGHTLY_RUN.target_date
    )


def _store_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_batch(spark, data_dir, loads.store_daily)
