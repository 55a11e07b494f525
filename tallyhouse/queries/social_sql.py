"""DuckDB SQL for :mod:`.social`."""

from tallyhouse.queries.common_sql import (
    JSON_BODY,
    TIME_PATTERN,
    IS_VALID_RESPONSE,
    parse_number,
    json_field,
    json_list,
    json_records,
    latest,
    number_or_zero,
    total,
    try_cast_number,
    parse_date,
)

_RESPONSE_ORDER = ("fetched_at", "response_id")
_VIDEO_RECORDS = json_records(
    "short_video_pages WHERE endpoint = 'videos'", "data.videos"
)


def _responses(object_kind: str, condition: str = "true") -> str:
    return f"""
        SELECT object_id, run_date AS asked_on, {json_list(JSON_BODY, "data")} AS entries FROM social_insights
        WHERE object_kind = '{object_kind}' AND {IS_VALID_RESPONSE} AND {condition}
        {latest("object_id, run_date", *_RESPONSE_ORDER)}
    """


def _posts_with_entries(platform: str, object_kind: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT *, {parse_date("left(created_time, 10)")} AS date FROM social_posts
            WHERE platform = '{platform}' AND date >= run_date - 30
            {latest("post_id, date", "fetched_at", "record_id")}
        ) LEFT JOIN ({_responses(object_kind)}) ON object_id = post_id AND asked_on = run_date
    """


def _metric_entry(name: str) -> str:
    return f"list_filter(entries, lambda e: {json_field('name', 'e')} = '{name}')[-1]"


def _listed(name: str) -> str:
    return number_or_zero(json_field("values[0].value", _metric_entry(name)))


def _metric_value(name: str) -> str:
    direct_value = number_or_zero(json_field("value", _metric_entry(name)))
    return f"CASE WHEN json_exists({_metric_entry(name)}, '$.value') THEN {direct_value} ELSE {_listed(name)} END"


def _counter(name: str) -> str:
    return number_or_zero(
        f"coalesce({json_field(f'statistics.{name}')}, {json_field(name)})"
    )


PAGE_DAILY_LOAD = f"""
    SELECT object_id AS page_id, asked_on AS date, {_listed("page_total_media_view_unique")} AS reach,
        {_listed("page_media_view")} AS impressions, {_listed("page_post_engagements")} AS engaged_users,
        {_listed("page_views_total")} AS page_views
    FROM ({_responses("page", "len(entries) > 0")})
"""

PAGE_POST_INSIGHTS = f"""
    SELECT post_id, date, run_date,
        CASE
            WHEN attachments.data[1].type LIKE '%video%' THEN 'video'
            WHEN attachments.data[1].type LIKE '%photo%' THEN 'photo' ELSE 'status'
        END AS post_type,
        left(coalesce(nullif(message, ''), story, ''), 200) AS message,
        {_listed("post_impressions")} AS impressions, {_listed("post_reach")} AS reach,
        coalesce(try_cast(trunc(list_sum([
            {parse_number("n")} FOR n IN {json_field("values[0].value.*", _metric_entry("post_reactions_by_type_total"))}
        ])) AS BIGINT), 0) AS likes,
        {_listed("post_shares")} AS shares, {_listed("post_engaged_users")} AS engagement,
        {_listed("post_clicks")} AS clicks,
        if(post_type = 'video', {_listed("post_video_views")}, 0) AS video_views,
        if(post_type = 'video', {_listed("post_video_view_time")}, 0) AS video_view_time_ms,
        if(post_type = 'video', {_listed("post_video_complete_video_views")}, 0) AS video_complete_views
    FROM ({_posts_with_entries("facebook", "post")})
"""

MEDIA_INSIGHTS = f"""
    SELECT post_id, date, run_date, coalesce(lower(media_type), 'image') AS post_type,
        left(coalesce(message, ''), 200) AS message,
        {_metric_value("views")} AS impressions, {_metric_value("reach")} AS reach,
        if({_metric_entry("likes")} IS NULL, coalesce(like_count, 0), {_metric_value("likes")}) AS likes,
        if({_metric_entry("comments")} IS NULL, coalesce(comments_count, 0), {_metric_value("comments")})
            AS comments,
        {_metric_value("shares")} AS shares, {_metric_value("saved")} AS saves,
        coalesce(nullif({_metric_value("total_interactions")}, 0), likes + comments + shares + saves)
            AS engagement,
        impressions AS video_views,
        if(post_type IN ('video', 'reel', 'reels'), {_metric_value("ig_reels_avg_watch_time")}, 0)
            AS reels_avg_watch_time_ms,
        if(post_type IN ('video', 'reel', 'reels'), {_metric_value("ig_reels_video_view_total_time")}, 0)
            AS reels_total_watch_time_ms
    FROM ({_posts_with_entries("instagram", "media")})
"""

POST_INSIGHTS_LOAD = f"""
    SELECT post_id, platform, date, post_type, message, impressions, reach, likes,
        coalesce(comments, 0) AS comments, shares, coalesce(saves, 0) AS saves, engagement,
        coalesce(clicks, 0) AS clicks, video_views, coalesce(video_view_time_ms, 0) AS video_view_time_ms,
        coalesce(video_complete_views, 0) AS video_complete_views,
        coalesce(reels_avg_watch_time_ms, 0) AS reels_avg_watch_time_ms,
        coalesce(reels_total_watch_time_ms, 0) AS reels_total_watch_time_ms
    FROM (
        SELECT *, 'facebook' AS platform FROM ({PAGE_POST_INSIGHTS})
        UNION ALL BY NAME SELECT *, 'instagram' AS platform FROM ({MEDIA_INSIGHTS})
    ) {latest("post_id, date", "run_date", "platform")}
"""

SHORT_VIDEO_ACCOUNTS_LOAD = f"""
    SELECT account_id, snapshot_date AS date, {number_or_zero(json_field("data.user.follower_count", JSON_BODY))} AS followers,
        {number_or_zero(json_field("data.user.likes_count", JSON_BODY))} AS total_likes,
        {number_or_zero(json_field("data.user.video_count", JSON_BODY))} AS video_count
    FROM short_video_pages WHERE endpoint = 'profile' AND {IS_VALID_RESPONSE}
    {latest("account_id, snapshot_date", *_RESPONSE_ORDER)}
"""

SHORT_VIDEO_INSIGHTS_LOAD = f"""
    SELECT coalesce({json_field("id")}, '') AS video_id, snapshot_date AS date, account_id,
        left(coalesce(nullif({json_field("title")}, ''), {json_field("video_description")}, ''), 200) AS title,
        {_counter("view_count")} AS views, {_counter("like_count")} AS likes,
        {_counter("comment_count")} AS comments, {_counter("share_count")} AS shares,
        {_counter("play_count")} AS play_count
    FROM ({_VIDEO_RECORDS}) {latest("video_id, snapshot_date", *_RESPONSE_ORDER, "pos")}
"""

SHORT_VIDEO_GAINS = f"""
    WITH snapshots AS (SELECT * FROM ({SHORT_VIDEO_INSIGHTS_LOAD}) WHERE video_id != '')
    SELECT a.video_id, a.date, b.date AS previous_date, a.views - b.views AS views_gained,
        a.likes - b.likes AS likes_gained, a.comments - b.comments AS comments_gained,
        a.shares - b.shares AS shares_gained
    FROM snapshots AS a ASOF JOIN snapshots AS b ON a.video_id = b.video_id AND a.date > b.date
"""

RECENT_POSTS = f"""
    WITH items AS (
        SELECT platform, account_id, post_id, fetched_at, record_id, 0 AS pos,
            CASE WHEN regexp_full_match(created_time, '.{{10}}T{TIME_PATTERN}:[0-5][0-9][+-]{TIME_PATTERN.replace(":", "")}')
                THEN {parse_date("created_time[:10]")} + try_cast(created_time[12:19] AS TIME)
                    - to_hours(try_cast(created_time[20:22] AS INT))
                    - to_minutes(try_cast(created_time[20] || created_time[23:] AS INT))
            END AS created_at
        FROM social_posts
        UNION ALL
        SELECT 'tiktok', account_id, {json_field("id")}, fetched_at, response_id, pos,
            CASE WHEN seconds BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(seconds * 1000000) END
        FROM (SELECT *, {try_cast_number(json_field("create_time"))} AS seconds FROM ({_VIDEO_RECORDS}))
    )
    SELECT platform, account_id,
        (row_number() OVER (PARTITION BY platform, account_id ORDER BY created_at DESC, post_id))::INT
            AS rank,
        post_id, created_at
    FROM (
        SELECT * FROM items WHERE post_id != '' AND created_at IS NOT NULL
        {latest("platform, account_id, post_id", "fetched_at", "record_id", "pos")}
    ) QUALIFY rank <= if(platform = 'tiktok', 60, 50)
"""

POST_ENGAGEMENT_BY_TYPE = f"""
    SELECT platform, post_type, count(*) AS posts, {total("impressions")} AS impressions,
        {total("engagement")} AS engagement, sum(engagement) / nullif(sum(impressions), 0) AS engagement_rate,
        median(engagement)::DOUBLE AS median_engagement
    FROM (
        SELECT platform, post_type, impressions, engagement FROM ({POST_INSIGHTS_LOAD})
        UNION ALL
        SELECT 'tiktok', 'video', views, likes + comments + shares FROM ({SHORT_VIDEO_INSIGHTS_LOAD})
        WHERE video_id != '' {latest("video_id", "date")}
    ) GROUP BY platform, post_type
"""
