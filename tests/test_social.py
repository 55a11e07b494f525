"""Tests for posts, media items and short videos."""

import json

from tallyhouse import Run
from tallyhouse.operators import short_video
from tallyhouse.plans import loads
from tallyhouse.warehouse.catalog import POST_INSIGHTS, quarantine_of
from tests.builders import day, make_insight, post, response
from tests.support import rows


def make_metric_entry(name, *values):
    return {"name": name, "values": [{"value": value} for value in values]}


def make_attachments(*types):
    return {"data": [{"type": attachment_type} for attachment_type in types]}


def build_post_insights_batch(land, posts, insights):
    return loads.post_insights.batch(
        land(social_posts=posts, social_insights=insights), Run()
    )


def test_page_posts(land):
    entries = [
        make_metric_entry("post_reach", 1),
        make_metric_entry("post_reach", 5.9, 100),
        make_metric_entry(
            "post_reactions_by_type_total", {"like": 2, "wow": 3, "sad": None}
        ),
        make_metric_entry("post_video_views", 7),
    ]
    posts = [
        post(
            "facebook",
            "clip",
            attachments=make_attachments("video_inline"),
            message="\U0001f33f" * 201,
        ),
        post(
            "facebook",
            "link",
            attachments=make_attachments("share", "video"),
            message="",
            story="shared a link",
        ),
        post("facebook", "too old", created="2025-03-20T23:59:59-0700"),
        post("facebook", "unanswered", created="2025-03-21T00:00:00+0900"),
    ]
    insights = [make_insight("post", post_id, entries) for post_id in ("clip", "link")]
    insights += [
        make_insight("post", "clip", [], status=500),
        make_insight("post", "unanswered", entries, run="04-19"),
    ]
    columns = ("post_id", "post_type", "message", "reach", "likes", "video_views")
    assert rows(build_post_insights_batch(land, posts, insights), *columns) == [
        ("clip", "video", "\U0001f33f" * 200, 5, 5, 7),
        ("link", "status", "shared a link", 5, 5, 0),
        ("unanswered", "status", "", 0, 0, 0),
    ]


def test_missing_metric_falls_back_to_listing_but_null_metric_does_not(land):
    entries = [
        make_metric_entry("likes", 50) | {"value": None},
        make_metric_entry("saved", 4),
        make_metric_entry("ig_reels_avg_watch_time", 9),
    ]
    counts = {"like_count": 3, "comments_count": 2}
    posts = [
        post("instagram", "reel", media_type="REELS", **counts),
        post("instagram", "still", **counts),
    ]
    insights = [
        make_insight("media", "reel", entries),
        make_insight("media", "still", entries[1:]),
    ]
    columns = (
        "post_type",
        "likes",
        "comments",
        "engagement",
        "reels_avg_watch_time_ms",
    )
    assert rows(build_post_insights_batch(land, posts, insights), *columns) == [
        ("image", 3, 2, 9, 0),
        ("reels", 0, 2, 6, 9),
    ]


def test_deduplication_prefers_latest_run_then_media_item(land):
    posts = [
        post("instagram", "same run"),
        post("facebook", "same run"),
        post("instagram", "later run"),
        post("facebook", "later run", run="04-21"),
    ]
    result = rows(build_post_insights_batch(land, posts, []), "post_id", "platform")
    assert result == [("later run", "facebook"), ("same run", "instagram")]


def test_empty_page_response_does_not_overwrite_earlier_response(land):
    insights = [
        make_insight("page", "p", [make_metric_entry("page_views_total", 8)]),
        make_insight("page", "p", []),
    ]
    result = rows(
        loads.page_daily.batch(land(social_insights=insights), Run()),
        "page_views",
        "reach",
    )
    assert result == [(8, 0)]


def test_short_video_counters_are_coalesced_per_field_and_deltas_can_be_negative(land):
    def make_listing_response(date, **record):
        context = {"account_id": "a", "endpoint": "videos", "snapshot_date": day(date)}
        return response({"data": {"videos": [{"id": 1, **record}]}}, **context)

    pages = [
        make_listing_response(
            "04-01",
            view_count=1,
            like_count=5,
            statistics={"view_count": 10, "like_count": None},
        ),
        make_listing_response(
            "04-09", view_count=25, like_count=9, statistics={"like_count": "n/a"}
        ),
    ]
    snapshots_df = short_video.short_video_snapshot(
        land(short_video_pages=pages).read("short_video_pages")
    )
    assert rows(snapshots_df, "video_id", "views", "likes") == [
        ("1", 10, 5),
        ("1", 25, 0),
    ]
    deltas = rows(
        short_video.snapshot_gains(snapshots_df),
        "previous_date",
        "views_gained",
        "likes_gained",
    )
    assert deltas == [(day("04-01"), 15, -5)]


def test_bigint_sum_overflow_is_zeroed_and_quarantined_and_fractions_are_truncated(
    land, warehouse
):
    reactions = {
        "f": {"like": 9 * 10**18, "wow": 9 * 10**18},
        "g": {"like": 1, "wow": "0.9999999999999999999"},
        "h": {"like": 1e30},
        "i": {"like": 9 * 10**18, "wow": 9 * 10**18, "sad": -9 * 10**18},
    }
    posts = [
        post("instagram", "m", like_count=2**63 - 1, comments_count=1),
        *(post("facebook", post_id) for post_id in reactions),
    ]
    insights = [
        make_insight(
            "post",
            post_id,
            [make_metric_entry("post_reactions_by_type_total", reactions[post_id])],
        )
        for post_id in reactions
    ]
    loads.post_insights(
        land(social_posts=posts, social_insights=insights), warehouse, Run()
    )
    stored = rows(warehouse[POST_INSIGHTS].read(), "post_id", "likes", "engagement")
    assert stored == [
        ("f", 0, 0),
        ("g", 1, 0),
        ("h", 0, 0),
        ("i", 9 * 10**18, 0),
        ("m", 2**63 - 1, 0),
    ]
    quarantined = rows(
        warehouse[quarantine_of(POST_INSIGHTS)].read(),
        "record_no",
        "source_id",
        "reason",
    )
    expected_sources = [
        *((0, insights[i]["response_id"]) for i in (0, 2)),
        (1, posts[0]["record_id"]),
    ]
    assert quarantined == [(*source, "sum_overflow") for source in expected_sources]


def test_engagement_is_flagged_only_when_fallback_sum_overflows(land):
    large_entries = [
        make_metric_entry("shares", 5e18),
        make_metric_entry("saved", 5e18),
    ]
    metrics = {
        "over": large_entries,
        "given": [*large_entries, make_metric_entry("total_interactions", 3)],
        "fits": large_entries[:1],
    }
    posts = [post("instagram", post_id, like_count=1) for post_id in metrics]
    landing = land(
        social_posts=posts,
        social_insights=[
            make_insight("media", post_id, metrics[post_id]) for post_id in metrics
        ],
    )
    ((source_id, payload),) = rows(
        loads.post_insights.faulty_input(landing, Run()), "source_id", "payload"
    )
    assert source_id == posts[0]["record_id"]
    assert json.loads(payload) == {
        "likes": 1,
        "comments": 0,
        "shares": 5 * 10**18,
        "saves": 5 * 10**18,
    }
