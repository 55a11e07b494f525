"""DuckDB SQL for :mod:`.streams`: the expected contents of each table after all input is processed."""

from tallyhouse.queries import ads_sql, events_sql, journey_sql, store_sql, users_sql
from tallyhouse.queries.common_sql import to_utc

STREAM_EVENT_COUNTS = events_sql.event_counts(
    f"shard_kind = 'final' AND {to_utc('landed_at')} < shard_date + 30 + INTERVAL 2 HOUR"
)

STREAM_USER_BEHAVIOR = f"""
    SELECT user_pseudo_id, first_seen_date, last_seen_date, days_actually_active, total_events,
        unique_features_used, total_sessions, journey_stage
    FROM ({users_sql.profiles("true")})
"""

STREAM_USER_JOURNEY = f"""
    SELECT user_id, record_id, journey_stage, current_status, days_active, total_logs, updated_at
    FROM ({journey_sql.LATEST_RECORDS})
"""

STREAM_DAILY_METRICS = ads_sql.DAILY_METRICS

STREAM_STORE_DAILY = store_sql.STORE_DAILY_LOAD
