"""DuckDB SQL for :mod:`.overview`."""

from tallyhouse.queries import (
    ads_sql,
    events_sql,
    journey_sql,
    social_sql,
    store_sql,
    users_sql,
    video_sql,
)
from tallyhouse.queries.common_sql import divide_half_up, latest, count_if, total

_LOADS = {
    "event_counts_load": events_sql.EVENT_COUNTS_LOAD,
    "user_properties_load": events_sql.USER_PROPERTIES_LOAD,
    "user_behavior_load": users_sql.USER_BEHAVIOR_LOAD,
    "user_journey_load": journey_sql.USER_JOURNEY_LOAD,
    "store_daily_load": store_sql.STORE_DAILY_LOAD,
    "search_keywords_load": ads_sql.SEARCH_KEYWORDS_LOAD,
    "google_campaigns_load": ads_sql.GOOGLE_CAMPAIGNS_LOAD,
    "meta_campaigns_load": ads_sql.META_CAMPAIGNS_LOAD,
    "reddit_campaigns_load": ads_sql.REDDIT_CAMPAIGNS_LOAD,
    "channel_daily_load": video_sql.CHANNEL_DAILY_LOAD,
    "video_catalog_load": video_sql.VIDEO_CATALOG_LOAD,
    "video_snapshots_load": video_sql.VIDEO_SNAPSHOTS_LOAD,
    "page_daily_load": social_sql.PAGE_DAILY_LOAD,
    "post_insights_load": social_sql.POST_INSIGHTS_LOAD,
    "short_video_accounts_load": social_sql.SHORT_VIDEO_ACCOUNTS_LOAD,
    "short_video_insights_load": social_sql.SHORT_VIDEO_INSIGHTS_LOAD,
    "studio_totals_load": video_sql.STUDIO_TOTALS_LOAD,
    "studio_chart_load": video_sql.STUDIO_CHART_LOAD,
    "studio_video_stats_load": video_sql.STUDIO_VIDEO_STATS_LOAD,
}

_STORE_CTE = f"store AS ({store_sql.STORE_DAILY_LOAD})"
_ACTIVITY_CTE = f"activity AS ({events_sql.DAILY_ACTIVITY})"
_KEYWORDS_CTE = f"keywords AS ({ads_sql.SEARCH_KEYWORDS_LOAD})"
_VIDEO_CTE = f"""video AS (
    SELECT date, {total("views")} AS watched, {total("impressions")} AS shown,
        {divide_half_up("sum(ctr::DECIMAL(19,2) * impressions) * 100", "sum(impressions) * 100", 6, 2)} AS rate
    FROM ({video_sql.CHANNEL_DAILY_LOAD}) GROUP BY date
)"""
_IN_STORE_DATES = "IN (SELECT date FROM store)"


def _format_currency(amount: str) -> str:
    return f"if({amount} = 0, chr(8212), '$' || {amount}::VARCHAR)"


DAILY_REFRESH_RUN = " UNION ALL ".join(
    f"SELECT '{job}' AS job, count(*) AS stored_rows FROM ({query})"
    for job, query in _LOADS.items()
)

DAILY_SUMMARY = f"""
    WITH {_STORE_CTE}, {_ACTIVITY_CTE}, {_VIDEO_CTE},
    meta AS (SELECT date, sum(spend) AS spend FROM ({ads_sql.META_CAMPAIGNS_LOAD}) GROUP BY date),
    google AS (SELECT date, sum(spend) AS spend FROM ({ads_sql.GOOGLE_CAMPAIGNS_LOAD}) GROUP BY date)
    SELECT date, coalesce(impressions, 0) AS store_impressions, coalesce(page_views, 0) AS store_page_views,
        coalesce(downloads, 0) AS store_downloads, coalesce(watched, 0) AS yt_views,
        coalesce(shown, 0) AS yt_impressions, coalesce(rate, 0)::DECIMAL(6,2) AS yt_ctr,
        coalesce(sessions, 0) AS sessions, coalesce(meta.spend, 0)::DECIMAL(18,2) AS meta_spend,
        coalesce(google.spend, 0)::DECIMAL(18,2) AS google_spend
    FROM (
        SELECT date FROM store UNION SELECT date FROM video UNION SELECT date FROM activity WHERE sessions > 0
    )
    LEFT JOIN store USING (date) LEFT JOIN video USING (date) LEFT JOIN activity USING (date)
    LEFT JOIN meta USING (date) LEFT JOIN google USING (date)
    ORDER BY date
"""

DASHBOARD_SERIES = f"""
    WITH {_STORE_CTE}, {_ACTIVITY_CTE}, {_VIDEO_CTE}
    SELECT date, strftime(date, '%b %-d') AS label, impressions,
        {divide_half_up("impressions", "50", 18, 1)} AS impressions_scaled, page_views, downloads,
        coalesce(sessions, 0) AS sessions, coalesce(active_devices, 0) AS active_devices,
        coalesce(watched, 0) AS video_views, max(date) OVER () AS last_updated
    FROM (SELECT * FROM store ORDER BY date LIMIT 90)
    LEFT JOIN activity USING (date) LEFT JOIN (SELECT * FROM video ORDER BY date LIMIT 90) USING (date)
"""

DASHBOARD_KEYWORDS = f"""
    WITH {_KEYWORDS_CTE}
    SELECT rank, date, keyword, impressions, taps, installs, {ads_sql.KEYWORD_OUTCOME} AS outcome,
        {divide_half_up("impressions::HUGEINT * 100", "most", 6, 1)} AS pct_of_max,
        {_format_currency("spend")} AS spend_label, {_format_currency("cpt")} AS cpt_label, rank <= 10 AS in_chart
    FROM (
        SELECT *, (row_number() OVER (ORDER BY impressions DESC, date, keyword))::INT AS rank,
            max(impressions) OVER () AS most
        FROM keywords
    ) WHERE rank <= 50
"""

DASHBOARD_VIDEOS = f"""
    SELECT channel_id,
        (row_number() OVER (PARTITION BY channel_id ORDER BY views DESC, video_id))::INT AS rank,
        video_id, title, views, impressions, ctr,
        CASE WHEN ctr >= 5 THEN 'high' WHEN ctr >= 2 THEN 'medium' ELSE 'low' END AS ctr_tier,
        coalesce(strftime(published_at, '%b %-d'), chr(8212)) AS published_label
    FROM ({video_sql.VIDEO_CATALOG_LOAD}) QUALIFY rank <= 10
"""

PAID_ORGANIC_DAILY = f"""
    WITH {_STORE_CTE}, {_KEYWORDS_CTE}
    SELECT date, store.impressions, {total("keywords.impressions")} AS paid_impressions,
        greatest(0, store.impressions - paid_impressions) AS organic_impressions
    FROM store LEFT JOIN keywords USING (date) GROUP BY date, store.impressions
"""

PAID_ORGANIC_TOTAL = f"""
    SELECT {total("impressions")} AS impressions, {total("paid_impressions")} AS paid_impressions,
        greatest(0, {total("impressions - paid_impressions")}) AS organic_impressions
    FROM ({PAID_ORGANIC_DAILY})
"""

DOWNLOAD_ATTRIBUTION = f"""
    WITH {_STORE_CTE}, {_KEYWORDS_CTE},
    claimed AS (
        SELECT 'search_ads' AS source, {total("installs")} AS downloads FROM keywords
        WHERE date {_IN_STORE_DATES}
        UNION ALL
        SELECT 'video', count(DISTINCT view_id) FROM video_playbacks
        WHERE led_to_install AND make_timestamp(epoch_us(viewed_at))::DATE {_IN_STORE_DATES}
    )
    SELECT * FROM claimed
    UNION ALL
    SELECT 'organic', greatest(0, {total("downloads")} - (SELECT {total("downloads")} FROM claimed))
    FROM store
"""

WEEKLY_ROLLUP = f"""
    WITH {_STORE_CTE}, {_ACTIVITY_CTE}
    SELECT date_trunc('week', date - 1)::DATE + 1 AS week_start, min(date) AS first_date,
        max(date) AS last_date, count(*) AS days, {total("downloads")} AS downloads,
        {total("sessions")} AS sessions
    FROM store LEFT JOIN activity USING (date) GROUP BY week_start
"""

ACQUISITION_FUNNEL = f"""
    WITH {_STORE_CTE}, {_ACTIVITY_CTE}
    SELECT 1 AS stage_no, 'ad_impressions' AS stage, {total("impressions")} AS total
    FROM ({ads_sql.DAILY_METRICS})
    UNION ALL SELECT 2, 'store_impressions', {total("impressions")} FROM store
    UNION ALL SELECT 3, 'page_views', {total("page_views")} FROM store
    UNION ALL SELECT 4, 'downloads', {total("downloads")} FROM store
    UNION ALL SELECT 5, 'sessions', {total("sessions")} FROM activity WHERE date {_IN_STORE_DATES}
    UNION ALL SELECT 6, 'active_day_7', {count_if("total_day_span >= 7")} FROM ({users_sql.USER_BEHAVIOR_LOAD})
"""

SOURCE_FRESHNESS = f"""
    WITH {_STORE_CTE}, {_ACTIVITY_CTE}, {_VIDEO_CTE},
    dates AS (
        SELECT channel AS source, date FROM ({ads_sql.DAILY_METRICS})
        UNION SELECT 'store', date FROM store
        UNION SELECT 'events', date FROM activity
        UNION SELECT 'video', date FROM video
        UNION SELECT 'page', date FROM ({social_sql.PAGE_DAILY_LOAD})
        UNION SELECT 'short_video', date FROM ({social_sql.SHORT_VIDEO_ACCOUNTS_LOAD})
    )
    SELECT source, min(date) AS first_date, max(date) AS last_date, count(date) AS days_present,
        last_date - first_date + 1 - days_present AS days_missing,
        DATE '2025-04-30' - last_date AS days_behind
    FROM unnest(['store', 'events', 'video', 'page', 'short_video', 'apple', 'google', 'meta', 'reddit'])
        AS sources(source)
    LEFT JOIN dates USING (source) GROUP BY source
"""

STORED_TABLE_READS = f"""
    WITH {_STORE_CTE}, counts AS ({events_sql.EVENT_COUNTS_LOAD})
    SELECT 'profiles' AS request,
        row_number() OVER (ORDER BY days_actually_active DESC, total_events DESC, user_pseudo_id) AS row_no,
        NULL::DATE AS date, user_pseudo_id AS name, total_events AS value
    FROM ({users_sql.USER_BEHAVIOR_LOAD})
    UNION ALL
    SELECT 'event_counts', row_number() OVER (ORDER BY event_count DESC, date, event_name), date, event_name,
        event_count
    FROM counts
    UNION ALL
    SELECT 'sessions', row_number() OVER (ORDER BY date), date, event_name, event_count
    FROM counts WHERE event_name = 'session_start'
    UNION ALL
    SELECT 'newest_store_days', row_number() OVER (ORDER BY date DESC) AS row_no, date, NULL, downloads
    FROM store QUALIFY row_no <= 90
"""

_PUBLISHED_DATASETS = {
    "dashboard_series": (DASHBOARD_SERIES, "sessions"),
    "dashboard_keywords": (DASHBOARD_KEYWORDS, "impressions"),
    "dashboard_videos": (DASHBOARD_VIDEOS, "views"),
    "paid_organic_daily": (PAID_ORGANIC_DAILY, "organic_impressions"),
    "paid_organic_total": (PAID_ORGANIC_TOTAL, "organic_impressions"),
    "download_attribution": (DOWNLOAD_ATTRIBUTION, "downloads"),
    "weekly_rollup": (WEEKLY_ROLLUP, "downloads"),
    "spend_by_channel": (ads_sql.SPEND_BY_CHANNEL, "spend"),
    "acquisition_funnel": (ACQUISITION_FUNNEL, "total"),
    "audience_retention": (video_sql.AUDIENCE_RETENTION, "retained"),
    "audience_age_bands": (video_sql.AUDIENCE_AGE_BANDS, "views"),
}
_DATASET_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, count(*) AS published_rows, coalesce(sum({metric}), 0)::DECIMAL(38,2) AS total
    FROM ({query})"""
    for name, (query, metric) in _PUBLISHED_DATASETS.items()
)

DASHBOARD_PUBLISH_RUN = f"SELECT *, (SELECT max(date) FROM ({DASHBOARD_SERIES})) AS last_updated FROM ({_DATASET_TOTALS})"

_NIGHTS = ("2025-04-27", "2025-04-28", "2025-04-29", "2025-04-30", "2025-05-01")

# Covers only the maintenance report columns that are independent of the physical file layout.
NIGHTLY_STORED_TOTALS = f"""
    WITH nights AS (SELECT unnest({list(_NIGHTS)})::DATE AS run_date),
    versions AS (
        SELECT 'event_counts_load' AS job, date || event_name AS key, event_count AS value, started, 0 AS id
        FROM ({" UNION ALL ".join(map(events_sql.scheduled_counts, ("2025-04-26", *_NIGHTS[:-1])))})
        UNION ALL SELECT 'user_behavior_load', user_pseudo_id, total_events, started, 0
        FROM ({" UNION ALL ".join(map(users_sql.scheduled_profiles, _NIGHTS))})
        UNION ALL SELECT 'user_journey_load', user_id, total_logs, updated_at, record_id
        FROM ({journey_sql.CLASSIFIED_RECORDS}) WHERE user_id IS NOT NULL
    ),
    stored AS (FROM nights JOIN versions ON started::DATE <= run_date {latest("run_date, job, key", "started", "id")})
    SELECT run_date, job, count(key) AS stored_rows, {total("value")} AS total
    FROM (SELECT *, unnest(['event_counts_load', 'user_behavior_load', 'user_journey_load']) AS job FROM nights)
    LEFT JOIN stored USING (run_date, job) GROUP BY ALL
"""
