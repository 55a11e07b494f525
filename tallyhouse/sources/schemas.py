"""Explicit schemas for all landing zone inputs. Schema inference is never used."""

SCHEMAS = {
    "app_events": """
        user_pseudo_id string, event_date string, event_timestamp bigint, event_name string,
        geo struct<city: string, region: string, country: string>,
        user_properties array<struct<key: string, value: struct<string_value: string>>>,
        shard_kind string, shard_date date, landed_at timestamp
    """,
    "journey_records": """
        record_id bigint, user_id string, fetched_at timestamp,
        timing struct<signed_up: string, first_log: string, last_log: string, last_meep: string>,
        profile_setup struct<
            profile_about_you: boolean, profile_symptoms: boolean,
            profile_root_causes: boolean, profile_medication: boolean>,
        treatments struct<inhalers: bigint, medications: bigint, supplements: bigint>,
        health_determinants map<string, bigint>, health_indicators map<string, bigint>,
        mdric struct<
            mdric_meeps: bigint, mdric_weekly: bigint, mdric_monthly: bigint,
            mdric_report: bigint, mdric_memories: bigint>,
        session struct<
            last_login_at: string, has_session: boolean, session_country: string, city: string,
            region: string, auth_platform: string, app_source: string, device_type: string,
            os_version: string, app_version: string, language: string, device_country: string>
    """,
    "store_segments": """
        segment_id bigint, report_name string, report_position int, processing_date date, instance_no int,
        body string
    """,
    "ad_pages": """
        response_id bigint, network string, parent_id string, request_date date, page_no int,
        fetched_at timestamp, http_status int, body string
    """,
    "ad_parents": "network string, id string, account_id string, parent_name string",
    "video_reports": """
        response_id bigint, channel_id string, report_kind string, window_start date, window_end date,
        fetched_at timestamp, column_headers array<struct<name: string>>, report_rows array<array<string>>
    """,
    "video_snippets": """
        record_id bigint, video_id string, fetched_at timestamp,
        snippet struct<title: string, published_at: string>
    """,
    "video_playbacks": """
        view_id bigint, video_id string, viewed_at timestamp, seconds_watched int, video_seconds int,
        viewer_age int, liked boolean, commented boolean, led_to_install boolean
    """,
    "studio_files": "file_id bigint, channel_id string, file_name string, fetched_at timestamp, body string",
    "social_posts": """
        record_id bigint, platform string, account_id string, run_date date, fetched_at timestamp,
        post_id string, created_time string, message string, story string,
        attachments struct<data: array<struct<type: string>>>,
        media_type string, like_count bigint, comments_count bigint
    """,
    "social_insights": """
        response_id bigint, object_kind string, object_id string, run_date date, fetched_at timestamp,
        http_status int, body string
    """,
    "short_video_pages": """
        response_id bigint, account_id string, endpoint string, snapshot_date date, page_no int,
        fetched_at timestamp, http_status int, body string
    """,
}
