"""DuckDB SQL for :mod:`.journey`."""

from tallyhouse.queries.common_sql import (
    TIME_PATTERN,
    latest,
    count_if,
    trim,
    to_utc,
    parse_date,
)

_FLAGS = (
    "profile_about_you",
    "profile_symptoms",
    "profile_root_causes",
    "profile_medication",
)
_COUNTERS = {
    "treatments": ("inhalers", "medications", "supplements"),
    "health_determinants": (
        "hd_food",
        "hd_hydration",
        "hd_sleep",
        "hd_activity",
        "hd_stress",
    ),
    "health_indicators": (
        "hi_symptoms",
        "hi_flareups",
        "hi_peak_flow",
        "hi_vitals",
        "hi_surveys",
    ),
    "mdric": (
        "mdric_meeps",
        "mdric_weekly",
        "mdric_monthly",
        "mdric_report",
        "mdric_memories",
    ),
}


def _parse_timestamp(expr: str) -> str:
    text = trim(f"split_part({expr}, '(', 1)")
    midnight = f"({parse_date(f'left({text}, 10)')})::TIMESTAMP"
    has_valid_time = rf"regexp_full_match({text}, '.{{10}}[T ]{TIME_PATTERN}(:[0-5][0-9](\.[0-9]+)?)?(Z|[+-]{TIME_PATTERN})?')"
    time_of_day = rf"regexp_extract({text}, '^.{{11}}([0-9:]+(\.[0-9]{{1,6}})?)', 1)"
    utc_offset = f"ltrim(regexp_extract({text}, '[+-][0-9]{{2}}:[0-9]{{2}}$'), '+')"
    utc_interval = f"try_cast({time_of_day} AS INTERVAL) - coalesce(try_cast({utc_offset} AS INTERVAL), INTERVAL 0 DAY)"
    return f"CASE WHEN {has_valid_time} THEN {midnight} + ({utc_interval}) ELSE {midnight} END"


_RECORDS = f"""
    SELECT *, {_parse_timestamp("timing.signed_up")} AS signed_up_at, {_parse_timestamp("timing.first_log")} AS first_log_at,
        {_parse_timestamp("timing.last_log")} AS last_log_at, {_parse_timestamp("timing.last_meep")} AS last_meep_at,
        {_parse_timestamp("session.last_login_at")} AS last_login_at,
        (coalesce(list_sum(map_values(health_determinants)), 0)
            + coalesce(list_sum(map_values(health_indicators)), 0))::BIGINT AS total_logs,
        {" + ".join(f"coalesce(profile_setup.{flag}::INT, 0)" for flag in _FLAGS)} AS flags,
        {to_utc("fetched_at")} AS updated_at
    FROM (SELECT DISTINCT ON (record_id) * FROM journey_records)
"""

CLASSIFIED_RECORDS = f"""
    SELECT *,
        CASE
            WHEN flags = 0 THEN 'onboarding' WHEN flags < 4 THEN 'setup'
            WHEN total_logs = 0 THEN 'activated' WHEN total_logs < 10 THEN 'early_logger'
            WHEN mdric.mdric_meeps > 0 THEN 'engaged_mdric' ELSE 'active_logger'
        END AS journey_stage,
        greatest(0, 1 + floor(
            (epoch_us(coalesce(last_log_at, last_meep_at)) - epoch_us(signed_up_at)) / 86400e6
        ))::BIGINT AS days_active,
        CASE
            WHEN coalesce(last_meep_at, last_log_at) > updated_at - INTERVAL 192 HOUR THEN 'active'
            ELSE 'inactive'
        END AS current_status
    FROM ({_RECORDS})
"""

LATEST_RECORDS = f"""
    SELECT * FROM ({CLASSIFIED_RECORDS}) WHERE user_id IS NOT NULL
    {latest("user_id", "fetched_at", "record_id")}
"""

JOURNEY_TIMESTAMPS = f"""
    SELECT record_id, signed_up_at, first_log_at, last_log_at, last_meep_at, last_login_at FROM ({_RECORDS})
"""

JOURNEY_STAGES = f"""
    SELECT record_id, user_id, total_logs, journey_stage, days_active, current_status
    FROM ({CLASSIFIED_RECORDS})
"""

USER_JOURNEY_LOAD = f"""
    SELECT user_id, signed_up_at, first_log_at, last_log_at, last_meep_at, last_login_at,
        {", ".join(f"coalesce(profile_setup.{flag}, false) AS {flag}" for flag in _FLAGS)},
        {", ".join(f"coalesce({group}['{name}'], 0) AS {name}" for group in _COUNTERS for name in _COUNTERS[group])},
        coalesce(session.has_session, false) AS has_session,
        session.* EXCLUDE (last_login_at, has_session),
        journey_stage, current_status, days_active, total_logs, updated_at
    FROM ({LATEST_RECORDS})
"""

USER_KEY_ACCESS = f"""
    SELECT batch_no, user_id, lag(user_id) OVER batches IS NOT NULL AS was_stored,
        lag(journey_stage) OVER batches AS stage_before, lag(total_logs) OVER batches AS logs_before,
        journey_stage AS stage_after, total_logs AS logs_after, updated_at
    FROM (
        SELECT *, least(greatest(updated_at::DATE - DATE '2025-04-27', 0), 4)::INT AS batch_no
        FROM ({CLASSIFIED_RECORDS}) WHERE user_id IS NOT NULL {latest("user_id, batch_no", "fetched_at", "record_id")}
    ) WINDOW batches AS (PARTITION BY user_id ORDER BY batch_no) QUALIFY batch_no > 0
"""

JOURNEY_STAGE_TRANSITIONS = f"""
    SELECT from_stage, journey_stage AS to_stage, count(*) AS transitions, count(DISTINCT user_id) AS users,
        {count_if("from_status = 'active' AND current_status = 'inactive'")} AS went_inactive,
        avg(gap) / 86400e6 AS mean_days
    FROM (
        SELECT user_id, journey_stage, current_status, lag(journey_stage) OVER fetches AS from_stage,
            lag(current_status) OVER fetches AS from_status,
            epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER fetches AS gap
        FROM ({CLASSIFIED_RECORDS}) WHERE user_id IS NOT NULL
        WINDOW fetches AS (PARTITION BY user_id ORDER BY fetched_at, record_id)
    ) WHERE from_stage IS NOT NULL GROUP BY ALL
"""
