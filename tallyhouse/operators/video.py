"""Video channel reports: daily channel metrics, the catalog of top videos, and window snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.functions.times import iso_date, utc_timestamp
from tallyhouse.operators.rows import (
    latest_per_key,
    top_k_per_group,
    filter_without_pushdown,
)
from tallyhouse.sources.header_rows import decode_header_rows
from tallyhouse.warehouse.catalog import CHANNEL_DAILY, VIDEO_SNAPSHOTS
from tallyhouse.warehouse.spec import metrics
from tallyhouse.warehouse.validation import coerce_columns

CATALOG_VIDEOS = 20
SNAPSHOT_VIDEOS = 50

_REPORT_COLUMNS = ("channel_id", "window_end", "fetched_at", "response_id")
_REPORT_ORDER = ("fetched_at", "response_id")
_ROW_ORDER = (*_REPORT_ORDER, "record_no")
_WINDOW_DAY_KEY = ["channel_id", "window_end", "day"]

# Column-to-header mapping for each report kind.
_HEADERS = {
    "channel": {
        "day": "day",
        "views": "views",
        "watch_time_min": "estimatedMinutesWatched",
        "gained": "subscribersGained",
        "lost": "subscribersLost",
    },
    "impressions": {
        "day": "day",
        "impressions": "videoThumbnailImpressions",
        "click_rate": "videoThumbnailImpressionsClickRate",
    },
    "top_videos": {"video_id": "video", "views": "views"},
    "video_window": {
        "video_id": "video",
        "views": "views",
        "watch_time_min": "estimatedMinutesWatched",
        "avg_view_duration": "averageViewDuration",
        "avg_view_pct": "averageViewPercentage",
        "likes": "likes",
        "comments": "comments",
    },
}
# The click rate needs four decimal places to yield a percentage with two.
_DAY_FIELDS = (
    *CHANNEL_DAILY.fields,
    *metrics("bigint", "gained", "lost"),
    *metrics("decimal(6,4)", "click_rate"),
)


def _filter_by_kind(reports: DataFrame, kind: str) -> DataFrame:
    return reports.filter(f"report_kind = {literal(kind)}")


def _parse_report_rows(reports: DataFrame, kind: str) -> DataFrame:
    tables = _filter_by_kind(reports, kind).selectExpr(
        "*", "column_headers.name AS header", "report_rows AS rows"
    )
    return decode_header_rows(tables, _REPORT_COLUMNS, _HEADERS[kind]).drop("row")


def _latest_daily_rows(reports: DataFrame, kind: str, key_cols: list[str]) -> DataFrame:
    """Keep the latest row per key before casting, since overlapping report windows restate most rows."""
    return coerce_columns(
        latest_per_key(_parse_report_rows(reports, kind), key_cols, _ROW_ORDER),
        _DAY_FIELDS,
    )


def channel_daily(reports: DataFrame) -> DataFrame:
    """Return the latest views, watch time and net new subscribers per channel and unparsed ``day``."""
    net_subscribers = "coalesce(try_subtract(gained, lost), 0) AS subscribers"
    latest = _latest_daily_rows(reports, "channel", ["channel_id", "day"])
    return latest.selectExpr(
        *_WINDOW_DAY_KEY, "views", "watch_time_min", net_subscribers, *_REPORT_ORDER
    )


def channel_impressions(reports: DataFrame) -> DataFrame:
    """Return thumbnail impressions and CTR percentage per channel, report window and unparsed ``day``."""
    latest = _latest_daily_rows(reports, "impressions", _WINDOW_DAY_KEY)
    return latest.selectExpr(
        *_WINDOW_DAY_KEY, "impressions", "CAST(click_rate * 100 AS DECIMAL(6,2)) AS ctr"
    )


def channel_with_impressions(reports: DataFrame) -> DataFrame:
    """Join :func:`channel_daily` to the same window's impressions (0 if missing) and drop invalid dates."""
    daily_metrics = channel_daily(reports).join(
        channel_impressions(reports), _WINDOW_DAY_KEY, "left"
    )
    with_date = daily_metrics.selectExpr(
        f"{iso_date('day')} AS date", "* EXCEPT (day, window_end)"
    )
    return filter_without_pushdown(with_date, "date IS NOT NULL").fillna(
        0, ["impressions", "ctr"]
    )


def top_videos(reports: DataFrame, kind: str, k: int) -> DataFrame:
    """Return the ``k`` most viewed videos per report, deduplicated by keeping each video's last row.

    A report arrives as one row, so it fits in one task, and deduplication and ranking share one shuffle by report.
    """
    rows = coerce_columns(
        _parse_report_rows(reports, kind).filter("video_id != ''"),
        VIDEO_SNAPSHOTS.fields,
    )
    videos = latest_per_key(
        rows.repartition("response_id"), ["response_id", "video_id"], ["record_no"]
    )
    return top_k_per_group(
        videos, ["response_id"], [F.desc("views"), "video_id"], k
    ).drop("rank", "record_no")


def latest_snippets(snippets: DataFrame) -> DataFrame:
    """Return each video's latest title and publish time."""
    latest = latest_per_key(snippets, ["video_id"], ["fetched_at", "record_id"])
    metadata_cols = aliased_columns(
        title="coalesce(snippet.title, '')",
        published_at=utc_timestamp("snippet.published_at"),
    )
    return latest.select("video_id", *metadata_cols)


def video_catalog(
    reports: DataFrame, snippets: DataFrame, k: int = CATALOG_VIDEOS
) -> DataFrame:
    """Return each video that has a snippet and ranked in a report's top ``k``, with views from the latest such report."""
    latest_ranked = latest_per_key(
        top_videos(reports, "top_videos", k), ["video_id"], _REPORT_ORDER
    )
    return latest_ranked.select("video_id", "channel_id", "views", *_REPORT_ORDER).join(
        latest_snippets(snippets), "video_id"
    )


def video_window_snapshot(
    reports: DataFrame,
    snippets: DataFrame,
    k: int = SNAPSHOT_VIDEOS,
    titled: int = CATALOG_VIDEOS,
) -> DataFrame:
    """Return window totals for each report's top ``k`` videos, using the window end as the snapshot date.

    Titles are populated only for the top ``titled`` videos in the window's latest ranking.
    """
    window_keys = ["channel_id", "window_end"]
    latest_rankings = latest_per_key(
        _filter_by_kind(reports, "top_videos").select(*_REPORT_COLUMNS),
        window_keys,
        _REPORT_ORDER,
    )
    top_ranked = (
        top_videos(reports, "top_videos", titled)
        .join(latest_rankings.select("response_id"), "response_id", "left_semi")
        .selectExpr(*window_keys, "video_id", "true AS leads")
    )
    # Deduplicating leaves one row per video and date, so the joins below have no skewed keys.
    totals = latest_per_key(
        top_videos(reports, "video_window", k),
        ["video_id", "window_end"],
        _REPORT_ORDER,
    )
    title_expr = "coalesce(IF(leads, title, NULL), '') AS title"
    return (
        totals.join(top_ranked, [*window_keys, "video_id"], "left")
        .join(latest_snippets(snippets), "video_id", "left")
        .selectExpr(
            "window_end AS date", "channel_id", title_expr, *_HEADERS["video_window"]
        )
    )
