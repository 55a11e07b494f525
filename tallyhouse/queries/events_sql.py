"""DuckDB SQL for :mod:`.events`."""

from tallyhouse.queries.common_sql import count_if, total, to_utc, parse_date

_ISO_EVENT_DATE = "concat(event_date[1:4], '-', event_date[5:6], '-', event_date[7:])"
_DATED_EVENTS = f"(SELECT * FROM (SELECT *, {parse_date(_ISO_EVENT_DATE)} AS date FROM app_events) WHERE date IS NOT NULL)"
_IS_FINAL = "shard_kind = 'final'"


def event_counts(condition: str) -> str:
    return f"""
        SELECT date, event_name, count(*) AS event_count, count(DISTINCT user_pseudo_id) AS unique_users
        FROM {_DATED_EVENTS} WHERE {condition} GROUP BY date, event_name
    """


def _lookback_filter(target: str, days: int = 30) -> str:
    return f"{_IS_FINAL} AND shard_date BETWEEN DATE '{target}' - {days - 1} AND DATE '{target}'"


def _latest_shard_filter(target: str) -> str:
    return f"""(shard_date, shard_kind) IN (
        SELECT (shard_date, shard_kind) FROM app_events
        WHERE shard_kind IN ('final', 'intraday') AND shard_date BETWEEN DATE '{target}' - 30 AND '{target}'
        ORDER BY shard_date DESC, shard_kind LIMIT 1
    )"""


def _property_groups(condition: str, limit: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT date, property, value, count(DISTINCT user_pseudo_id) AS user_count
            FROM (
                SELECT date, user_pseudo_id, entry.key AS property, entry.value.string_value AS value
                FROM (SELECT *, unnest(user_properties) AS entry FROM {_DATED_EVENTS} WHERE {condition})
            )
            WHERE property IS NOT NULL AND value IS NOT NULL
            GROUP BY ALL ORDER BY user_count DESC, date, property, value LIMIT {limit}
        ) WHERE value != ''
    """


def scheduled_counts(target: str) -> str:
    started_at = f"TIMESTAMP '{target} 02:00:00' + INTERVAL 1 DAY"
    as_of_filter = (
        f"{_lookback_filter(target)} AND {to_utc('landed_at')} < {started_at}"
    )
    return f"SELECT *, {started_at} AS started FROM ({event_counts(as_of_filter)})"


EVENT_COUNTS_LOAD = event_counts(_lookback_filter("2025-04-30"))

EVENT_COUNTS_SINGLE_DAY = event_counts(_latest_shard_filter("2025-04-30"))

EVENT_COUNTS_ROLLING_REFRESH = f"""
    SELECT date, event_name, arg_max(event_count, started) AS event_count,
        arg_max(unique_users, started) AS unique_users, min(started) AS created_at
    FROM ({" UNION ALL ".join(map(scheduled_counts, ("2025-03-31", "2025-04-15", "2025-04-30")))})
    GROUP BY date, event_name
"""

EVENT_COUNTS_BACKFILL = f"""
    WITH final AS ({event_counts(_lookback_filter("2025-04-30", 90))}),
    provisional AS ({event_counts("shard_kind = 'intraday'")})
    SELECT * FROM final UNION ALL SELECT * FROM provisional ANTI JOIN final USING (date, event_name)
"""

USER_PROPERTIES_LOAD = _property_groups(_lookback_filter("2025-04-30"), "1000")

USER_PROPERTIES_SINGLE_DAY = _property_groups(_latest_shard_filter("2025-04-13"), "500")

USER_PROPERTY_COUNTS = _property_groups(_IS_FINAL, "ALL")

SESSION_EVENT_COUNTS = event_counts(
    f"""{_IS_FINAL}
    AND event_name IN ('session_start', 'app_open', 'first_open', 'user_engagement', 'screen_view')"""
)

DAILY_ACTIVITY = f"""
    SELECT date, {count_if("event_name = 'session_start'")} AS sessions,
        count(DISTINCT user_pseudo_id) FILTER (event_name = 'app_open') AS active_devices
    FROM {_DATED_EVENTS} WHERE {_IS_FINAL} GROUP BY date
"""

EXCLUDED_TRAFFIC_REPORT = """
    SELECT shard_kind, shard_date,
        CASE
            WHEN user_pseudo_id = 'QA-DEVICE-01' THEN 'listed_user'
            WHEN geo.city = 'Rackfield' THEN 'listed_city'
            WHEN geo.country = 'Testmark' THEN 'listed_country'
            WHEN user_pseudo_id IS NULL OR geo.city IS NULL OR geo.country IS NULL THEN 'null_field'
            ELSE 'kept'
        END AS reason,
        count(*) AS event_count, count(DISTINCT user_pseudo_id) AS unique_users
    FROM app_events GROUP BY ALL
"""

INTRADAY_FINAL_RECONCILIATION = f"""
    SELECT shard_date, {total("f")} AS final_rows, {total("i")} AS intraday_rows,
        {count_if("f > 0 AND i > 0")} AS in_both, {count_if("f > 0 AND i = 0")} AS final_only,
        {count_if("f = 0 AND i > 0")} AS intraday_only
    FROM (
        SELECT shard_date, {count_if(_IS_FINAL)} AS f, {count_if("shard_kind = 'intraday'")} AS i
        FROM app_events GROUP BY shard_date, user_pseudo_id, event_timestamp, event_name
    ) GROUP BY shard_date
"""

EVENT_SHARD_ARCHIVE = f"""
    SELECT shard_kind, shard_date, count(*) AS event_count, count(DISTINCT user_pseudo_id) AS unique_users,
        {total("len(user_properties)")} AS property_entries,
        make_timestamp(min(event_timestamp)) AS first_event_at,
        make_timestamp(max(event_timestamp)) AS last_event_at
    FROM app_events GROUP BY ALL
"""

EVENT_LANDING_DELAYS = f"""
    SELECT *, sum(event_count) OVER (ORDER BY lookback_days) / sum(event_count) OVER () AS share_covered
    FROM (
        SELECT greatest(floor(late / 86400e6) + 1, 1)::INT AS lookback_days, count(*) AS event_count
        FROM (
            SELECT epoch_us(landed_at) - epoch_us(shard_date + INTERVAL 2 HOUR) AS late
            FROM app_events WHERE {_IS_FINAL}
        ) GROUP BY lookback_days
    )
"""
