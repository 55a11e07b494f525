"""Analyses that read raw exports because the warehouse tables are not granular enough."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.models import activation, churn, segments
from tallyhouse.operators import (
    ads,
    behavior,
    content,
    events,
    journey,
    overview,
    paths,
    playbacks,
    retention,
    sketches,
    store,
)
from tallyhouse.plans.loads import read_ad_records, visible_events
from tallyhouse.session import checkpoint_df
from tallyhouse.settings import Run
from tallyhouse.sources.ad_networks import APPLE, META
from tallyhouse.sources.event_shards import FINAL, shards
from tallyhouse.sources.landing import Landing
from tallyhouse.warehouse import catalog
from tallyhouse.warehouse.table import Warehouse
from tallyhouse.warehouse.validation import refused

Analysis = Callable[[Landing, Warehouse, Run], DataFrame]


def check_campaign_batches(
    landing: Landing, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Validate each Meta campaign record and its batch, and quarantine rejected records."""
    flagged_records = ads.flag_duplicate_keys(
        checkpoint_df(read_ad_records(landing, run, [META]))
    )
    quarantine = warehouse[catalog.quarantine_of(catalog.META_CAMPAIGNS)]
    quarantine.upsert(refused(flagged_records, "response_id"), run.started_at)
    return ads.validate_batches(flagged_records)


def estimate_rolling_users(
    landing: Landing, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Upsert daily sketches for the lookback window, then estimate all rolling windows from the stored sketches."""
    recent_events = visible_events(landing, run).filter(
        run.recent_days.covers_micros("event_timestamp")
    )
    table = warehouse[catalog.DAILY_USER_SKETCHES]
    table.upsert(sketches.daily_user_sketches(recent_events), run.started_at)
    return sketches.approx_rolling_users(table.read())


def segment_users(landing: Landing, warehouse: Warehouse, run: Run) -> DataFrame:
    """Assign each user to a segment and overwrite the stored segment means."""
    user_segments, segment_means = segments.fit_segments(
        _read_normalized_final_events(landing, run)
    )
    warehouse[segments.SEGMENT_MEANS].replace(segment_means, run.started_at)
    return user_segments


def predict_churn(landing: Landing, warehouse: Warehouse, run: Run) -> DataFrame:
    """Train on events up to the target date, save the model, and score that date's users with it."""
    normalized_events = _read_normalized_events(landing, run)
    model_path = f"{warehouse.root}/_models/churn-{run.target_date}-{run.started_at:%Y%m%dT%H%M%S%f}"
    churn.train_churn_model(normalized_events, run.target_date, model_path)
    return churn.score_churn(normalized_events, run.target_date, model_path)


def attribute_downloads(landing: Landing, warehouse: Warehouse, run: Run) -> DataFrame:
    """Attribute stored downloads to search ads and videos, treating the remainder as organic."""
    return overview.download_attribution(
        warehouse[catalog.STORE_DAILY].read(),
        warehouse[catalog.SEARCH_KEYWORDS].read(),
        playbacks.daily_video_installs(landing.read("video_playbacks")),
    )


def audit_store_instances(
    landing: Landing, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Report whether each instance recorded by the store load has its metrics in the daily table, and if not, why."""
    records = warehouse[catalog.STORE_INSTANCES].read()
    store_segments = landing.read("store_segments", run.report_days)
    return store.audit_instances(records, store_segments, run.app_id).filter(
        run.report_days.covers("processing_date")
    )


def _read_final_events(landing: Landing, run: Run) -> DataFrame:
    return shards(visible_events(landing, run), FINAL)


def _read_normalized_events(landing: Landing, run: Run) -> DataFrame:
    """Read events with normalized names for milestone and feature analyses, whose results also use those names."""
    return behavior.normalise_event_names(
        visible_events(landing, run), run.event_pattern
    )


def _read_normalized_final_events(landing: Landing, run: Run) -> DataFrame:
    return shards(_read_normalized_events(landing, run), FINAL)


def _read_keyword_records(landing: Landing, run: Run) -> DataFrame:
    return ads.get_latest_records(read_ad_records(landing, run, [APPLE]))


def _make_analysis(
    operator: Callable[..., DataFrame], *inputs: str | Callable[[Landing, Run], object]
) -> Analysis:
    """Wrap ``operator`` as an analysis. Each input is a landing dataset name or a callable returning the argument."""

    def run_analysis(landing: Landing, warehouse: Warehouse, run: Run) -> DataFrame:
        return operator(
            *(
                (
                    source(landing, run)
                    if callable(source)
                    else landing.read(source, run.report_days)
                )
                for source in inputs
            )
        )

    return run_analysis


ANALYSES: dict[str, Analysis] = {
    "cohort_retention": _make_analysis(retention.cohort_retention, visible_events),
    "rolling_active_users": _make_analysis(
        retention.rolling_active_users, visible_events
    ),
    "ordered_activation_funnel": _make_analysis(
        paths.ordered_funnel, _read_normalized_events
    ),
    "session_depth": _make_analysis(paths.session_depth, _read_final_events),
    "session_event_counts": _make_analysis(
        events.session_event_counts, _read_final_events
    ),
    "user_property_counts": _make_analysis(
        events.user_property_counts, _read_final_events
    ),
    "journey_stage_transitions": _make_analysis(
        journey.stage_transitions, "journey_records"
    ),
    "top_keywords_per_campaign": _make_analysis(
        ads.top_keywords_per_campaign, _read_keyword_records
    ),
    "video_window_totals": _make_analysis(
        playbacks.video_window_totals, "video_playbacks", lambda _, run: run.recent_days
    ),
    "audience_retention": _make_analysis(
        playbacks.audience_retention, "video_playbacks"
    ),
    "audience_age_bands": _make_analysis(
        playbacks.audience_age_bands, "video_playbacks"
    ),
    "recent_posts": _make_analysis(
        content.recent_posts, "social_posts", "short_video_pages"
    ),
    "download_attribution": attribute_downloads,
    "approx_event_users": _make_analysis(
        sketches.approx_event_users, _read_final_events
    ),
    "approx_heavy_users": _make_analysis(sketches.heavy_users, _read_final_events),
    "approx_watch_time_quantiles": _make_analysis(
        playbacks.watch_time_quantiles, "video_playbacks"
    ),
    "approx_rolling_active_users": estimate_rolling_users,
    "activation_probability": _make_analysis(
        activation.activation_probability, _read_normalized_final_events
    ),
    "behavior_segments": segment_users,
    "churn_prediction": predict_churn,
    "excluded_traffic_report": _make_analysis(
        events.excluded_traffic, visible_events, lambda _, run: run.exclusions
    ),
    "intraday_final_reconciliation": _make_analysis(
        events.reconcile_shards, visible_events
    ),
    "event_landing_delays": _make_analysis(events.landing_delays, _read_final_events),
    "ad_page_audit": _make_analysis(ads.page_audit, "ad_pages"),
    "ad_restatements": _make_analysis(ads.restatements, read_ad_records),
    "campaign_batch_validation": check_campaign_batches,
    "store_instance_audit": audit_store_instances,
    "store_header_drift": _make_analysis(store.header_drift, "store_segments"),
    "store_traffic_sources": _make_analysis(
        store.traffic_sources, "store_segments", lambda _, run: run.app_id
    ),
    "store_download_types": _make_analysis(
        store.download_types, "store_segments", lambda _, run: run.app_id
    ),
}
