"""Transformations for social pages, posts, media items and their metrics.

Each response contains all metrics for its object, so they are extracted into columns on the same row. No explode
or pivot is needed, and only a few numbers per response are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.lists import last_index_of
from tallyhouse.functions.numbers import parse_bigint, truncated_sum, widened
from tallyhouse.functions.sql import (
    any_of,
    first_matching_label,
    literal,
    aliased_columns,
    is_in,
    struct_of,
)
from tallyhouse.functions.text import first_non_empty
from tallyhouse.functions.times import leading_date
from tallyhouse.operators.rows import (
    latest_per_key,
    union_by_name,
    filter_without_pushdown,
)
from tallyhouse.sources.json_pages import parse_valid_responses
from tallyhouse.warehouse.validation import SUM_OVERFLOW, refused

FACEBOOK, INSTAGRAM = "facebook", "instagram"
# Captions and titles are truncated to this many characters in the stored tables.
CAPTION_LENGTH = 200
REEL_TYPES = ("video", "reel", "reels")

# Output column names mapped to the platform's metric names, per object kind.
PAGE_METRICS = {
    "reach": "page_total_media_view_unique",
    "impressions": "page_media_view",
    "engaged_users": "page_post_engagements",
    "page_views": "page_views_total",
}
POST_METRICS = {
    "impressions": "post_impressions",
    "reach": "post_reach",
    "likes": "post_reactions_by_type_total",
    "shares": "post_shares",
    "engagement": "post_engaged_users",
    "clicks": "post_clicks",
}
VIDEO_POST_METRICS = {
    "video_views": "post_video_views",
    "video_view_time_ms": "post_video_view_time",
    "video_complete_views": "post_video_complete_video_views",
}
MEDIA_METRICS = {
    "impressions": "views",
    "reach": "reach",
    "likes": "likes",
    "comments": "comments",
    "shares": "shares",
    "saves": "saved",
    "engagement": "total_interactions",
}
REEL_METRICS = {
    "reels_avg_watch_time_ms": "ig_reels_avg_watch_time",
    "reels_total_watch_time_ms": "ig_reels_video_view_total_time",
}

_ENGAGEMENT_PARTS = ("likes", "comments", "shares", "saves")
_OBJECT_KEY = ("object_id", "run_date")
_RESPONSE_ORDER = ("fetched_at", "response_id")
LISTING_ORDER = ("fetched_at", "record_id")
_ENTRIES_SCHEMA = (
    "array<struct<name: string, value: variant, values: array<struct<value: variant>>>>"
)


def _parse_responses(insights: DataFrame, object_kind: str) -> DataFrame:
    return parse_valid_responses(
        insights.filter(f"object_kind = {literal(object_kind)}"),
        "'data'",
        _ENTRIES_SCHEMA,
    )


def _with_metric_entries(
    responses: DataFrame, metric_names: Mapping[str, str]
) -> DataFrame:
    """Extract one column per metric, containing the last entry with that name, or null if there is none."""
    entry_exprs = (
        f"get(content, {last_index_of('names', name)}) AS {column}"
        for column, name in metric_names.items()
    )
    return responses.selectExpr("*", "content.name AS names").selectExpr(
        *_OBJECT_KEY, *_RESPONSE_ORDER, *entry_exprs
    )


def _latest_metrics(entries: DataFrame, value_exprs: Mapping[str, str]) -> DataFrame:
    """Return metrics from the latest response per object and run. Unparseable values are 0; missing entries are null."""
    string_exprs = (
        f"IF({name} IS NULL, NULL, coalesce({expr}, '')) AS {name}"
        for name, expr in value_exprs.items()
    )
    bigint_exprs = (
        f"IF({name} IS NULL, NULL, coalesce({parse_bigint(name)}, 0)) AS {name}"
        for name in value_exprs
    )
    metadata_columns = (*_OBJECT_KEY, *_RESPONSE_ORDER)
    typed_metrics = entries.selectExpr(*metadata_columns, *string_exprs).selectExpr(
        *metadata_columns, *bigint_exprs
    )
    return latest_per_key(typed_metrics, _OBJECT_KEY, _RESPONSE_ORDER).drop(
        *_RESPONSE_ORDER
    )


def _first_value(entry: str) -> str:
    return f"get({entry}.values, 0).value"


def _as_text(value: str) -> str:
    return f"try_cast({value} AS STRING)"


def _reaction_values(entry: str) -> str:
    """Build a SQL expression that extracts the values of the entry's reactions-by-type object."""
    return f"map_values(try_variant_get({_first_value(entry)}, '$', 'map<string, string>'))"


def overflowing_sums(
    posts: DataFrame, insights: DataFrame, lookback_days: int | None
) -> DataFrame:
    """Return quarantine rows for sums that overflow a bigint, which :func:`social_posts` reports as 0.

    Post reactions are reported as record 0 of their response, and media engagement as record 1 of its listing.
    """
    reaction_overflows = _overflowing_reactions(insights)
    if not _may_overflow_media_counts(posts, insights):
        return reaction_overflows
    engagement_sum = " + ".join(map(widened, _ENGAGEMENT_PARTS))
    quarantine_columns = aliased_columns(
        record_no="1",
        reject_reason=first_matching_label(
            {
                SUM_OVERFLOW: f"engagement = 0 AND try_cast({engagement_sum} AS BIGINT) IS NULL"
            }
        ),
        payload=f"to_json({struct_of(_ENGAGEMENT_PARTS)})",
    )
    media = media_insights(posts, insights, lookback_days)
    return reaction_overflows.unionByName(
        refused(media.select("*", *quarantine_columns), "record_id")
    )


def _may_overflow_media_counts(posts: DataFrame, insights: DataFrame) -> bool:
    """Check for possible overflow without parsing JSON. The sum of four counts under 19 digits always fits a bigint."""
    is_out_of_range = any_of(
        f"{name} NOT BETWEEN {-10**18} AND {10**18}"
        for name in ("like_count", "comments_count")
    )
    listings = posts.filter(f"platform = {literal(INSTAGRAM)} AND {is_out_of_range}")
    responses = insights.filter(
        "object_kind = 'media' AND body RLIKE '[0-9.][eE]|[0-9]{19}'"
    )
    return listings.select("run_date").union(responses.select("run_date")).count() > 0


def _overflowing_reactions(insights: DataFrame) -> DataFrame:
    """Return quarantine rows for post responses whose reaction total overflows a bigint.

    Only bodies with an exponent or ten consecutive digits are parsed: no body can hold enough smaller numbers to overflow.
    """
    candidates = _parse_responses(
        insights.filter("body RLIKE '[0-9.][eE]|[0-9]{10}'"), "post"
    )
    entries = _with_metric_entries(candidates, {"likes": POST_METRICS["likes"]}).select(
        "*", *aliased_columns(parts=_reaction_values("likes"))
    )
    has_overflow = (
        f"parts IS NOT NULL AND try_cast({truncated_sum('parts')} AS BIGINT) IS NULL"
    )
    quarantine_columns = aliased_columns(
        record_no="0",
        reject_reason=first_matching_label({SUM_OVERFLOW: has_overflow}),
        payload="to_json(likes)",
    )
    return refused(entries.select("*", *quarantine_columns), "response_id")


def page_daily(insights: DataFrame) -> DataFrame:
    """Return one row per page and day, taking all values from the latest response that has any metrics."""
    entries = _with_metric_entries(
        filter_without_pushdown(
            _parse_responses(insights, "page"), "size(content) > 0"
        ),
        PAGE_METRICS,
    )
    latest = _latest_metrics(
        entries, {name: _as_text(_first_value(name)) for name in PAGE_METRICS}
    )
    return latest.selectExpr(
        "object_id AS page_id", "run_date AS date", *PAGE_METRICS
    ).fillna(0)


def _listed(
    posts: DataFrame, platform: str, lookback_days: int | None, **columns: str
) -> DataFrame:
    """Return each post's latest listing among the runs whose lookback window covers its creation date."""
    listings = posts.filter(f"platform = {literal(platform)}").select(
        "post_id",
        *aliased_columns(date=leading_date("created_time")),
        "run_date",
        *aliased_columns(**columns),
        *LISTING_ORDER,
    )
    is_within_lookback = (
        "date IS NOT NULL"
        if lookback_days is None
        else f"date >= date_sub(run_date, {lookback_days})"
    )
    return latest_per_key(
        filter_without_pushdown(listings, is_within_lookback),
        ["post_id", "date"],
        LISTING_ORDER,
    )


def parse_page_posts(posts: DataFrame, lookback_days: int | None) -> DataFrame:
    """Return page posts with their caption and a post type derived from the first attachment."""
    attachment_type = "get(attachments.data, 0).type"
    return _listed(
        posts,
        FACEBOOK,
        lookback_days,
        post_type=first_matching_label(
            {t: f"contains({attachment_type}, '{t}')" for t in ("video", "photo")},
            "status",
        ),
        message=f"left({first_non_empty('message', 'story')}, {CAPTION_LENGTH})",
    )


def parse_media_posts(posts: DataFrame, lookback_days: int | None) -> DataFrame:
    """Return media items with their caption, type, and the like and comment counts from the listing."""
    return _listed(
        posts,
        INSTAGRAM,
        lookback_days,
        post_type="coalesce(lower(media_type), 'image')",
        message=f"left(coalesce(message, ''), {CAPTION_LENGTH})",
        listed_likes="like_count",
        listed_comments="comments_count",
    )


def _join_metrics(listings: DataFrame, metrics: DataFrame) -> DataFrame:
    return listings.join(
        metrics.withColumnRenamed("object_id", "post_id"),
        ["post_id", "run_date"],
        "left",
    )


def page_post_insights(
    posts: DataFrame, insights: DataFrame, lookback_days: int | None
) -> DataFrame:
    """Join :func:`parse_page_posts` with the metrics from the same run. Video metrics are 0 for non-video posts."""
    metric_names = POST_METRICS | VIDEO_POST_METRICS
    value_exprs = {name: _as_text(_first_value(name)) for name in metric_names}
    value_exprs["likes"] = _as_text(truncated_sum(_reaction_values("likes")))
    metrics = _latest_metrics(
        _with_metric_entries(_parse_responses(insights, "post"), metric_names),
        value_exprs,
    )
    return _join_metrics(parse_page_posts(posts, lookback_days), metrics).selectExpr(
        *("post_id", "date", "run_date", *LISTING_ORDER, "post_type", "message"),
        *(f"coalesce({name}, 0) AS {name}" for name in POST_METRICS),
        *(
            f"IF(post_type = 'video', coalesce({name}, 0), 0) AS {name}"
            for name in VIDEO_POST_METRICS
        ),
    )


def media_insights(
    posts: DataFrame, insights: DataFrame, lookback_days: int | None
) -> DataFrame:
    """Join :func:`parse_media_posts` with the metrics from the same run.

    An entry stores its value directly or, in the legacy schema, in a list. Likes and comments fall back to the listing
    only if the entry is missing. An engagement of 0 falls back to the sum of its components, if that fits a bigint.
    """
    metric_names = MEDIA_METRICS | REEL_METRICS
    # A JSON null is a non-null variant, so it takes precedence over the list; only a missing key is SQL null.
    value_exprs = {
        name: _as_text(f"coalesce({name}.value, {_first_value(name)})")
        for name in metric_names
    }
    metrics = _latest_metrics(
        _with_metric_entries(_parse_responses(insights, "media"), metric_names),
        value_exprs,
    )

    columns = {name: f"coalesce({name}, 0)" for name in MEDIA_METRICS}
    columns["likes"] = "coalesce(likes, listed_likes, 0)"
    columns["comments"] = "coalesce(comments, listed_comments, 0)"
    engagement_sum = " + ".join(widened(columns[name]) for name in _ENGAGEMENT_PARTS)
    columns["engagement"] = (
        f"coalesce(nullif(engagement, 0), try_cast({engagement_sum} AS BIGINT), 0)"
    )
    columns["video_views"] = columns["impressions"]
    for name in REEL_METRICS:
        columns[name] = f"IF({is_in('post_type', REEL_TYPES)}, coalesce({name}, 0), 0)"
    posts_with_metrics = _join_metrics(parse_media_posts(posts, lookback_days), metrics)
    return posts_with_metrics.select(
        "post_id",
        "date",
        "run_date",
        *LISTING_ORDER,
        "post_type",
        "message",
        *aliased_columns(**columns),
    )


def social_posts(
    posts: DataFrame, insights: DataFrame, lookback_days: int | None
) -> DataFrame:
    """Union the posts from both platforms, filling metrics that a platform lacks with 0.

    If an ID exists on both platforms, both rows are kept. The stored table resolves the conflict, since the other
    platform's row may have come from a different run.
    """
    transforms = {FACEBOOK: page_post_insights, INSTAGRAM: media_insights}
    all_posts = union_by_name(
        transform(posts, insights, lookback_days).select(
            "*", *aliased_columns(platform=literal(name))
        )
        for name, transform in transforms.items()
    )
    return all_posts.fillna(0)
