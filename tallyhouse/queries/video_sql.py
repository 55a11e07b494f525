"""DuckDB SQL for :mod:`.video`."""

from tallyhouse.queries.common_sql import (
    TIME_PATTERN,
    cell,
    divide_half_up,
    is_number,
    latest,
    number_or_zero,
    count_if,
    total,
    trim,
    try_cast_number,
    parse_date,
)

_REPORT_ORDER = ("fetched_at", "response_id")
_UPLOAD_ORDER = ("fetched_at", "file_id", "pos")
_PLAYBACKS = "(SELECT DISTINCT * FROM video_playbacks)"

# (column name, CSV header, SQL type) for each table export column after the first three.
_TABLE_COLUMNS = (
    ("duration_seconds", "Duration", "BIGINT"),
    ("engaged_views", "Engaged views", "BIGINT"),
    ("avg_view_duration", "Average view duration", "VARCHAR"),
    ("avg_pct_viewed", "Average percentage viewed (%)", "DECIMAL(6,2)"),
    ("stayed_to_watch_pct", "Stayed to watch (%)", "DECIMAL(6,2)"),
    ("unique_viewers", "Unique viewers", "BIGINT"),
    ("avg_views_per_viewer", "Average views per viewer", "DECIMAL(6,4)"),
    ("new_viewers", "New viewers", "BIGINT"),
    ("returning_viewers", "Returning viewers", "BIGINT"),
    ("casual_viewers", "Casual viewers", "BIGINT"),
    ("regular_viewers", "Regular viewers", "BIGINT"),
    ("subs_gained", "Subscribers gained", "BIGINT"),
    ("likes", "Likes", "BIGINT"),
    ("dislikes", "Dislikes", "BIGINT"),
    ("likes_vs_dislikes_pct", "Likes (vs dislikes) (%)", "DECIMAL(6,2)"),
    ("shares", "Shares", "BIGINT"),
    ("comments_added", "Comments added", "BIGINT"),
    ("playlist_watch_time_hrs", "Playlist watch time (hours)", "DECIMAL(10,4)"),
    ("views_from_playlist", "Views from playlist", "BIGINT"),
    ("post_subscribers", "Post subscribers", "BIGINT"),
    ("views", "Views", "BIGINT"),
    ("watch_time_hours", "Watch time (hours)", "DECIMAL(10,4)"),
    ("subscribers", "Subscribers", "BIGINT"),
    ("impressions", "Impressions", "BIGINT"),
    ("impressions_ctr_pct", "Impressions click-through rate (%)", "DECIMAL(6,2)"),
)


def _cell_by_header(header: str) -> str:
    return cell("header", "cells", f"'{header}'")


def _report_rows(report_kind: str) -> str:
    return f"""
        SELECT response_id, channel_id, window_end, fetched_at,
            list_transform(column_headers, lambda h: h.name) AS header,
            unnest(report_rows) AS cells, generate_subscripts(report_rows, 1) AS pos
        FROM video_reports WHERE report_kind = '{report_kind}'
    """


def _latest_daily_rows(report_kind: str, dedup_key: str) -> str:
    return f"""
        SELECT * FROM (SELECT *, {parse_date(_cell_by_header("day"))} AS date FROM ({_report_rows(report_kind)}))
        WHERE date IS NOT NULL {latest(dedup_key, *_REPORT_ORDER, "pos")}
    """


def _most_viewed(report_kind: str, limit: int) -> str:
    return f"""
        SELECT * FROM (
            SELECT * FROM (
                SELECT *, {_cell_by_header("video")} AS video_id, {number_or_zero(_cell_by_header("views"))} AS views
                FROM ({_report_rows(report_kind)})
            ) WHERE video_id != '' {latest("response_id, video_id", "pos")}
        ) QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY views DESC, video_id) <= {limit}
    """


def _csv_records(file_name: str) -> str:
    """Build SQL that parses CSV by replacing unquoted delimiters with control characters and splitting on those."""
    replace_delimiters_expr = (
        r"regexp_replace(replace(piece, ',', chr(1)), '[\r\n]', chr(2), 'g')"
    )
    return f"""
        SELECT file_id, channel_id, fetched_at, records[1] AS header, unnest(records[2:]) AS cells,
            generate_subscripts(records[2:], 1) AS pos
        FROM (
            SELECT *, [
                [if(c LIKE '"%', replace(c[2:-2], '""', '"'), c) FOR c IN string_split(record, chr(1))]
                FOR record IN string_split(marked, chr(2)) IF record != ''
            ] AS records
            FROM (
                SELECT *, array_to_string(list_transform(
                    string_split(if(starts_with(body, chr(65279)), body[2:], body), '"'),
                    lambda piece, n: if(n % 2 = 1, {replace_delimiters_expr}, piece)
                ), '"') AS marked
                FROM studio_files WHERE file_name = '{file_name}'
            )
        )
    """


def _cell_text(header: str) -> str:
    return f"nullif({trim(_cell_by_header(header))}, '')"


def _cell_value(header: str, sql_type: str) -> str:
    return (
        _cell_text(header)
        if sql_type == "VARCHAR"
        else try_cast_number(_cell_by_header(header), sql_type)
    )


_HAS_OVERFLOW = " OR ".join(
    f"({is_number(_cell_by_header(header))} AND {name} IS NULL)"
    for name, header, _ in _TABLE_COLUMNS
)

CHANNEL_DAILY_LOAD = f"""
    SELECT channel_id, date, {number_or_zero(_cell_by_header("views"))} AS views, coalesce(shown, 0) AS impressions,
        coalesce(try_cast(rate * 100 AS DECIMAL(6,2)), 0)::DECIMAL(6,2) AS ctr,
        {number_or_zero(_cell_by_header("estimatedMinutesWatched"), "DECIMAL(12,1)")} AS watch_time_min,
        {number_or_zero(_cell_by_header("subscribersGained"))} - {number_or_zero(_cell_by_header("subscribersLost"))} AS subscribers
    FROM ({_latest_daily_rows("channel", "channel_id, date")})
    LEFT JOIN (
        SELECT channel_id, date, window_end, {number_or_zero(_cell_by_header("videoThumbnailImpressions"))} AS shown,
            {try_cast_number(_cell_by_header("videoThumbnailImpressionsClickRate"), "DECIMAL(30,18)")} AS rate
        FROM ({_latest_daily_rows("impressions", "channel_id, date, window_end")})
    ) USING (channel_id, date, window_end)
"""

VIDEO_CATALOG_LOAD = f"""
    SELECT video_id, channel_id, coalesce(snippet.title, '') AS title, views, 0::BIGINT AS impressions,
        0::DECIMAL(6,2) AS ctr,
        CASE WHEN regexp_full_match(snippet.published_at, '.{{10}}T{TIME_PATTERN}:[0-5][0-9]Z')
            THEN {parse_date("snippet.published_at[:10]")} + try_cast(snippet.published_at[12:19] AS TIME)
        END AS published_at
    FROM (SELECT * FROM ({_most_viewed("top_videos", 20)}) {latest("video_id", *_REPORT_ORDER)})
    JOIN (SELECT * FROM video_snippets {latest("video_id", "fetched_at", "record_id")}) USING (video_id)
"""

VIDEO_SNAPSHOTS_LOAD = f"""
    WITH titled AS (
        SELECT channel_id, window_end, video_id, title
        FROM ({_most_viewed("top_videos", 20)})
        JOIN (SELECT video_id, title FROM ({VIDEO_CATALOG_LOAD})) USING (video_id)
        WHERE response_id IN (
            SELECT response_id FROM video_reports WHERE report_kind = 'top_videos'
            {latest("channel_id, window_end", *_REPORT_ORDER)}
        )
    )
    SELECT video_id, window_end AS date, channel_id, coalesce(title, '') AS title, views,
        {number_or_zero(_cell_by_header("estimatedMinutesWatched"), "DECIMAL(12,1)")} AS watch_time_min,
        0::BIGINT AS impressions, 0::DECIMAL(6,2) AS ctr,
        {number_or_zero(_cell_by_header("likes"))} AS likes, {number_or_zero(_cell_by_header("comments"))} AS comments,
        {number_or_zero(_cell_by_header("averageViewDuration"), "DECIMAL(8,1)")} AS avg_view_duration,
        {number_or_zero(_cell_by_header("averageViewPercentage"), "DECIMAL(6,2)")} AS avg_view_pct
    FROM (SELECT * FROM ({_most_viewed("video_window", 50)}) {latest("video_id, window_end", *_REPORT_ORDER)})
    LEFT JOIN titled USING (channel_id, window_end, video_id)
"""

STUDIO_TOTALS_LOAD = f"""
    SELECT channel_id, {_cell_text("Date")} AS period, {number_or_zero(_cell_by_header("Engaged views"))} AS engaged_views
    FROM ({_csv_records("Totals.csv")}) WHERE period IS NOT NULL
    {latest("channel_id, period", *_UPLOAD_ORDER)}
"""

STUDIO_CHART_LOAD = f"""
    SELECT channel_id, coalesce({_cell_text("Date")}, '') AS period, {_cell_text("Content")} AS video_id,
        {_cell_text("Video title")} AS video_title, {_cell_text("Video publish time")} AS publish_time,
        {try_cast_number(_cell_by_header("Duration"))} AS duration_seconds, {number_or_zero(_cell_by_header("Engaged views"))} AS engaged_views
    FROM ({_csv_records("Chart data.csv")}) WHERE video_id IS NOT NULL
    {latest("channel_id, period, video_id", *_UPLOAD_ORDER)}
"""

STUDIO_VIDEO_STATS_LOAD = f"""
    SELECT channel_id, coalesce({_cell_text("Content")}, '_TOTAL_') AS video_id,
        {_cell_text("Video title")} AS video_title, {_cell_text("Video publish time")} AS publish_time,
        {", ".join(f"{_cell_value(header, sql_type)} AS {name}" for name, header, sql_type in _TABLE_COLUMNS)}
    FROM ({_csv_records("Table data.csv")}) WHERE ({_HAS_OVERFLOW}) IS NOT TRUE
    {latest("channel_id, video_id", *_UPLOAD_ORDER)}
"""

STUDIO_RECONCILIATION = f"""
    WITH totals AS ({STUDIO_TOTALS_LOAD}),
    chart AS (
        SELECT channel_id, period, {total("engaged_views")} AS chart_views, count(*) AS charted
        FROM ({STUDIO_CHART_LOAD}) GROUP BY ALL
    )
    SELECT channel_id, period, engaged_views AS total_views, chart_views, coalesce(charted, 0) AS videos,
        total_views - chart_views AS difference,
        CASE
            WHEN total_views IS NULL THEN 'no_total' WHEN chart_views IS NULL THEN 'no_chart'
            WHEN difference = 0 THEN 'equal' ELSE 'different'
        END AS status
    FROM totals FULL JOIN chart USING (channel_id, period)
"""

VIDEO_CTR_TIERS = f"""
    SELECT channel_id,
        CASE WHEN impressions_ctr_pct >= 5 THEN 'high' WHEN impressions_ctr_pct >= 2 THEN 'medium' ELSE 'low'
            END AS ctr_tier,
        count(*) AS videos, {total("views")} AS views, {total("impressions")} AS impressions
    FROM ({STUDIO_VIDEO_STATS_LOAD}) WHERE video_id NOT IN ('_TOTAL_', 'Total') GROUP BY ALL
"""

VIDEO_WINDOW_TOTALS = f"""
    SELECT video_id, count(*) AS views, {count_if("liked")} AS likes, {count_if("commented")} AS comments,
        {divide_half_up(total("timed"), "60", 18, 1)} AS watch_time_min, avg(timed) AS avg_view_duration,
        avg(100 * timed::DOUBLE / video_seconds) FILTER (video_seconds > 0) AS avg_view_pct
    FROM (SELECT *, CASE WHEN seconds_watched >= 0 THEN seconds_watched END AS timed FROM {_PLAYBACKS})
    WHERE make_timestamp(epoch_us(viewed_at))::DATE BETWEEN '2025-04-01' AND '2025-04-30' GROUP BY video_id
"""

AUDIENCE_RETENTION = f"""
    SELECT video_id, "checkpoint", count(*) AS views, {count_if("seconds_watched >= needed")} AS retained,
        100 * retained / views AS retained_pct
    FROM (
        SELECT *, unnest(['start', '30s', '60s', 'end']) AS "checkpoint",
            unnest([0, 30, 60, CASE WHEN video_seconds > 0 THEN video_seconds END]) AS needed
        FROM {_PLAYBACKS} WHERE seconds_watched >= 0
    ) GROUP BY video_id, "checkpoint"
"""

AUDIENCE_AGE_BANDS = f"""
    SELECT age_band, count(view_id) AS views, 100 * views / nullif(sum(views) OVER (), 0) AS share_pct
    FROM (
        VALUES ('18-24', 18, 24), ('25-34', 25, 34), ('35-44', 35, 44), ('45-54', 45, 54), ('55-64', 55, 64),
            ('65+', 65, NULL)
    ) AS bands(age_band, low, high)
    LEFT JOIN {_PLAYBACKS} ON viewer_age BETWEEN low AND coalesce(high, viewer_age) GROUP BY age_band
"""
