"""Warehouse table specs: the single source of truth for the types, defaults and keys that loads use."""

from dataclasses import replace

from tallyhouse.warehouse.spec import (
    Precedence,
    ConflictPolicy,
    TableSpec,
    metrics,
    optional,
    required,
)


def _latest_fetch_precedence(source_id: str) -> Precedence:
    """Build a rule that prefers the most recently fetched row, breaking ties by the highest ``source_id``."""
    return Precedence(
        (*optional("timestamp", "fetched_at"), *optional("bigint", source_id))
    )


EVENT_COUNTS = TableSpec(
    "event_counts",
    key=("date", "event_name"),
    dated_by="date",
    fields=(
        *required("date", "date"),
        *required("string", "event_name"),
        *metrics("bigint", "event_count", "unique_users"),
    ),
)

USER_PROPERTIES = TableSpec(
    "user_properties",
    key=("date", "property", "value"),
    dated_by="date",
    fields=(
        *required("date", "date"),
        *required("string", "property", "value"),
        *metrics("bigint", "user_count"),
    ),
)

USER_BEHAVIOR = TableSpec(
    "user_behavior",
    key=("user_pseudo_id",),
    precedence=(Precedence(optional("date", "target_date")),),
    unlogged=("city", "region", "country"),
    fields=(
        *required("string", "user_pseudo_id"),
        *optional("string", "city", "region", "country"),
        *optional("date", "first_seen_date", "last_seen_date"),
        *metrics(
            "bigint",
            "total_day_span",
            "days_actually_active",
            "total_events",
            "unique_features_used",
        ),
        *metrics(
            "bigint",
            "total_sessions",
            "onboarding_events",
            "login_events",
            "otp_events",
        ),
        *metrics(
            "bigint",
            "health_profile_events",
            "today_tab_visits",
            "peak_flow_logs",
            "symptom_logs",
        ),
        *metrics("bigint", "sleep_logs", "treatment_views", "progress_views"),
        *optional("string", "journey_stage", "current_status"),
    ),
)

USER_JOURNEY = TableSpec(
    "user_journey",
    key=("user_id",),
    precedence=(_latest_fetch_precedence("record_id"),),
    fields=(
        *required("string", "user_id"),
        *optional("timestamp", "signed_up_at", "first_log_at", "last_log_at"),
        *optional("timestamp", "last_meep_at", "last_login_at"),
        *required("boolean", "profile_about_you", "profile_symptoms", default=False),
        *required(
            "boolean", "profile_root_causes", "profile_medication", default=False
        ),
        *metrics("bigint", "inhalers", "medications", "supplements"),
        *metrics(
            "bigint", "hd_food", "hd_hydration", "hd_sleep", "hd_activity", "hd_stress"
        ),
        *metrics(
            "bigint",
            "hi_symptoms",
            "hi_flareups",
            "hi_peak_flow",
            "hi_vitals",
            "hi_surveys",
        ),
        *metrics(
            "bigint",
            "mdric_meeps",
            "mdric_weekly",
            "mdric_monthly",
            "mdric_report",
            "mdric_memories",
        ),
        *required("boolean", "has_session", default=False),
        *optional(
            "string", "session_country", "city", "region", "auth_platform", "app_source"
        ),
        *optional(
            "string",
            "device_type",
            "os_version",
            "app_version",
            "language",
            "device_country",
        ),
        *optional("string", "journey_stage"),
        *required("string", "current_status", default="inactive"),
        *metrics("bigint", "days_active", "total_logs"),
        *optional("timestamp", "updated_at"),
    ),
)

_ENGAGEMENT_COLUMNS = (
    "impressions",
    "impressions_unique",
    "page_views",
    "page_views_unique",
)

STORE_DAILY = TableSpec(
    "store_daily",
    key=("date",),
    precedence=(
        Precedence(optional("date", "downloads_processed")),
        Precedence(
            optional("date", "engagement_processed"), decides=_ENGAGEMENT_COLUMNS
        ),
    ),
    fields=(
        *required("date", "date"),
        *metrics("bigint", *_ENGAGEMENT_COLUMNS),
        *metrics("bigint", "downloads", "redownloads"),
    ),
)

# The store load's outcome for each report instance, with exact totals for the instances it read.
STORE_INSTANCES = TableSpec(
    "store_instances",
    key=("report_name", "processing_date", "instance_no"),
    fields=(
        *required("string", "report_name"),
        *required("date", "processing_date"),
        *required("int", "instance_no"),
        *optional("string", "as_downloads", "as_engagement"),
        *optional("date", "date"),
        *optional("decimal(38,0)", "downloads", *_ENGAGEMENT_COLUMNS),
    ),
)

SEARCH_KEYWORDS = TableSpec(
    "search_keywords",
    key=("date", "keyword"),
    dated_by="date",
    fields=(
        *required("date", "date"),
        *required("string", "keyword"),
        *metrics("bigint", "impressions", "taps", "installs"),
        *metrics("decimal(18,2)", "spend", "cpt"),
    ),
)

GOOGLE_CAMPAIGNS = TableSpec(
    "google_campaigns",
    key=("date", "campaign"),
    dated_by="date",
    fields=(
        *required("date", "date"),
        *required("string", "campaign"),
        *metrics("bigint", "impressions", "clicks"),
        *metrics("decimal(10,2)", "spend"),
        *metrics("bigint", "conversions"),
    ),
)

META_CAMPAIGNS = TableSpec(
    "meta_campaigns",
    key=("date", "campaign"),
    precedence=(_latest_fetch_precedence("response_id"),),
    dated_by="date",
    fields=(
        *required("date", "date"),
        *required("string", "campaign"),
        *metrics("bigint", "impressions", "clicks"),
        *metrics("decimal(10,2)", "spend"),
        *metrics("bigint", "reach"),
        *metrics("decimal(10,2)", "cpm"),
    ),
)

REDDIT_CAMPAIGNS = TableSpec(
    "reddit_campaigns",
    key=("date", "campaign_id"),
    precedence=(_latest_fetch_precedence("response_id"),),
    dated_by="date",
    fields=(
        *required("date", "date"),
        *required("string", "campaign_id"),
        *required("string", "campaign_name", default=""),
        *metrics("bigint", "impressions", "clicks"),
        *metrics("decimal(10,2)", "spend_usd"),
        *metrics("decimal(10,4)", "cpm", "cpc"),
    ),
)

CHANNEL_DAILY = TableSpec(
    "channel_daily",
    key=("channel_id", "date"),
    precedence=(_latest_fetch_precedence("response_id"),),
    dated_by="date",
    fields=(
        *required("string", "channel_id"),
        *required("date", "date"),
        *metrics("bigint", "views", "impressions"),
        *metrics("decimal(6,2)", "ctr"),
        *metrics("decimal(12,1)", "watch_time_min"),
        *metrics("bigint", "subscribers"),
    ),
)

VIDEO_CATALOG = TableSpec(
    "video_catalog",
    key=("video_id",),
    # Every run reads all descriptions, so its titles are never older than the stored ones.
    precedence=(
        replace(
            _latest_fetch_precedence("response_id"), decides=("channel_id", "views")
        ),
    ),
    fields=(
        *required("string", "video_id", "channel_id"),
        *optional("string", "title"),
        *metrics("bigint", "views", "impressions"),
        *metrics("decimal(6,2)", "ctr"),
        *optional("timestamp", "published_at"),
    ),
)

# Each row holds totals for the window ending on its date. Never sum this table across dates.
VIDEO_SNAPSHOTS = TableSpec(
    "video_snapshots",
    key=("video_id", "date"),
    dated_by="date",
    fields=(
        *required("string", "video_id"),
        *required("date", "date"),
        *required("string", "channel_id"),
        *optional("string", "title"),
        *metrics("bigint", "views"),
        *metrics("decimal(12,1)", "watch_time_min"),
        *metrics("bigint", "impressions"),
        *metrics("decimal(6,2)", "ctr"),
        *metrics("bigint", "likes", "comments"),
        *metrics("decimal(8,1)", "avg_view_duration"),
        *metrics("decimal(6,2)", "avg_view_pct"),
    ),
)

PAGE_DAILY = TableSpec(
    "page_daily",
    key=("page_id", "date"),
    dated_by="date",
    fields=(
        *required("string", "page_id"),
        *required("date", "date"),
        *metrics("bigint", "reach", "impressions", "engaged_users", "page_views"),
    ),
)

POST_INSIGHTS = TableSpec(
    "post_insights",
    key=("post_id", "date"),
    precedence=(
        Precedence(
            (
                *_latest_fetch_precedence("record_id").fields,
                *optional("date", "run_date"),
            )
        ),
    ),
    # When two platforms share a post ID, the later run wins. Within the same run, Instagram wins.
    rivalry=ConflictPolicy("platform", won_by=("run_date", "platform")),
    dated_by="date",
    fields=(
        *required("string", "post_id", "platform"),
        *required("date", "date"),
        *optional("string", "post_type", "message"),
        *metrics(
            "bigint",
            "impressions",
            "reach",
            "likes",
            "comments",
            "shares",
            "saves",
            "engagement",
        ),
        *metrics(
            "bigint",
            "clicks",
            "video_views",
            "video_view_time_ms",
            "video_complete_views",
        ),
        *metrics("bigint", "reels_avg_watch_time_ms", "reels_total_watch_time_ms"),
    ),
)

# Both short-video tables hold lifetime totals as of each date. Never sum them across dates.
SHORT_VIDEO_ACCOUNTS = TableSpec(
    "short_video_accounts",
    key=("account_id", "date"),
    dated_by="date",
    fields=(
        *required("string", "account_id"),
        *required("date", "date"),
        *metrics("bigint", "followers", "total_likes", "video_count"),
    ),
)

SHORT_VIDEO_INSIGHTS = TableSpec(
    "short_video_insights",
    key=("video_id", "date"),
    dated_by="date",
    fields=(
        *required("string", "video_id"),
        *required("date", "date"),
        *required("string", "account_id"),
        *optional("string", "title"),
        *metrics("bigint", "views", "likes", "comments", "shares", "play_count"),
    ),
)

STUDIO_TOTALS = TableSpec(
    "studio_totals",
    key=("channel_id", "period"),
    precedence=(_latest_fetch_precedence("file_id"),),
    fields=(
        *required("string", "channel_id", "period"),
        *metrics("bigint", "engaged_views"),
    ),
)

STUDIO_CHART = TableSpec(
    "studio_chart",
    key=("channel_id", "period", "video_id"),
    precedence=(_latest_fetch_precedence("file_id"),),
    fields=(
        *required("string", "channel_id", "period", "video_id"),
        *optional("string", "video_title", "publish_time"),
        *optional("bigint", "duration_seconds"),
        *metrics("bigint", "engaged_views"),
    ),
)

STUDIO_VIDEO_STATS = TableSpec(
    "studio_video_stats",
    key=("channel_id", "video_id"),
    precedence=(_latest_fetch_precedence("file_id"),),
    fields=(
        *required("string", "channel_id", "video_id"),
        *optional("string", "video_title", "publish_time"),
        *optional("bigint", "duration_seconds", "engaged_views"),
        *optional("string", "avg_view_duration"),
        *optional("decimal(6,2)", "avg_pct_viewed", "stayed_to_watch_pct"),
        *optional("bigint", "unique_viewers"),
        *optional("decimal(6,4)", "avg_views_per_viewer"),
        *optional(
            "bigint",
            "new_viewers",
            "returning_viewers",
            "casual_viewers",
            "regular_viewers",
        ),
        *optional("bigint", "subs_gained", "likes", "dislikes"),
        *optional("decimal(6,2)", "likes_vs_dislikes_pct"),
        *optional("bigint", "shares", "comments_added"),
        *optional("decimal(10,4)", "playlist_watch_time_hrs"),
        *optional("bigint", "views_from_playlist", "post_subscribers", "views"),
        *optional("decimal(10,4)", "watch_time_hours"),
        *optional("bigint", "subscribers", "impressions"),
        *optional("decimal(6,2)", "impressions_ctr_pct"),
    ),
)

DAILY_USER_SKETCHES = TableSpec(
    "daily_user_sketches",
    key=("date",),
    fields=(*required("date", "date"), *required("binary", "sketch")),
)

# Analysis result tables. Each is named after its analysis and fully overwritten on every run.
ACTIVATION_FUNNEL = TableSpec(
    "ordered_activation_funnel",
    key=("step_no",),
    fields=(
        *required("int", "step_no"),
        *required("string", "event_name"),
        *required("bigint", "users"),
        *optional("double", "conversion", "mean_seconds"),
    ),
)
ACTIVATION_PROBABILITY = TableSpec(
    "activation_probability",
    key=("event_name",),
    fields=(
        *required("string", "event_name"),
        *required("bigint", "visits"),
        *required("double", "probability"),
    ),
)
BEHAVIOR_SEGMENTS = TableSpec(
    "behavior_segments",
    key=("user_pseudo_id",),
    fields=(
        *required("string", "user_pseudo_id"),
        *required("bigint", "feature_events"),
        *required("int", "segment"),
        *required("double", "distance"),
    ),
)
CHURN_PREDICTION = TableSpec(
    "churn_prediction",
    key=("user_pseudo_id",),
    fields=(
        *required("string", "user_pseudo_id"),
        *required("int", "days_idle"),
        *required("boolean", "churned"),
        *required("double", "churn_probability"),
    ),
)
ANALYSIS_RESULTS = (
    ACTIVATION_FUNNEL,
    ACTIVATION_PROBABILITY,
    BEHAVIOR_SEGMENTS,
    CHURN_PREDICTION,
)


def quarantine_of(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec for input rejected while loading ``spec``.

    ``date`` is the fetch date and ``source_id`` is the ID of the response, file or record.
    ``record_no`` is the 1-based position within that source, or 0 for the entire source. For a store report, these
    columns hold the processing date, a hash of the instance and the index of the sum, respectively.
    """
    return TableSpec(
        f"{spec.name}_quarantine",
        key=("date", "source_id", "record_no"),
        dated_by="date",
        fields=(
            *required("date", "date"),
            *required("bigint", "source_id"),
            *required("int", "record_no"),
            *required("string", "reason"),
            *optional("string", "payload"),
        ),
    )
