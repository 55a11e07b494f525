"""DuckDB SQL for :mod:`.users`."""

from tallyhouse.queries.common_sql import latest, count_if, to_utc

_EVENT_DATE = "make_timestamp(event_timestamp)::DATE"
_USER_DAYS = f"SELECT DISTINCT user_pseudo_id AS who, {_EVENT_DATE} AS day FROM app_events WHERE who IS NOT NULL"


def _count_events(event_name: str) -> str:
    return count_if(f"event_name = '{event_name}'")


def _latest_geo_field(place: str) -> str:
    order_by = "event_timestamp DESC, geo.city DESC, geo.region DESC NULLS LAST, geo.country DESC"
    return f"first(geo.{place} ORDER BY {order_by}) AS {place}"


def profiles(condition: str) -> str:
    return f"""
        SELECT user_pseudo_id, {", ".join(map(_latest_geo_field, ("city", "region", "country")))},
            min(day) AS first_seen_date, max(day) AS last_seen_date, max(day) - min(day) AS total_day_span,
            count(DISTINCT day) AS days_actually_active, count(*) AS total_events,
            count(DISTINCT event_name) AS unique_features_used, {_count_events("session_start")} AS total_sessions,
            {_count_events("onboarding")} AS onboarding_events, {_count_events("login")} AS login_events,
            {_count_events("otp")} AS otp_events, {_count_events("health_profile")} AS health_profile_events,
            {_count_events("today_tab")} AS today_tab_visits, {_count_events("peak_flow_card")} AS peak_flow_logs,
            {_count_events("symptoms_card")} AS symptom_logs, {_count_events("sleep_card")} AS sleep_logs,
            {_count_events("treatment_sheet")} AS treatment_views, {_count_events("progress")} AS progress_views,
            CASE
                WHEN today_tab_visits > 0 THEN 'Fully Activated'
                WHEN health_profile_events > 0 THEN 'Health Profile Done'
                WHEN otp_events > 0 THEN 'Reached OTP'
                WHEN login_events > 0 THEN 'Reached Login'
                WHEN onboarding_events > 0 THEN 'Onboarding Only'
                ELSE 'Bounced'
            END AS journey_stage,
            'Active' AS current_status
        FROM (SELECT *, {_EVENT_DATE} AS day FROM app_events)
        WHERE shard_kind = 'intraday' AND {condition}
            AND geo.city != 'Rackfield' AND geo.country != 'Testmark' AND user_pseudo_id != 'QA-DEVICE-01'
        GROUP BY user_pseudo_id
    """


def scheduled_profiles(run_date: str) -> str:
    started_at = f"TIMESTAMP '{run_date} 02:00:00'"
    event_filter = f"DATE '{run_date}' - day BETWEEN 1 AND 31 AND {to_utc('landed_at')} < {started_at}"
    return f"SELECT *, {started_at} AS started FROM ({profiles(event_filter)})"


def _funnel_step(step_no: int, event_name: str) -> str:
    return f"""step{step_no} AS (
        SELECT who, min(event_timestamp) AS passed, min(event_timestamp) - min(before.passed) AS took
        FROM step{step_no - 1} AS before JOIN app_events ON who = user_pseudo_id
        WHERE event_name = '{event_name}' AND event_timestamp >= before.passed GROUP BY who
    )"""


def _funnel_row(step_no: int, event_name: str) -> str:
    conversion = f"count(*) / nullif((SELECT count(*) FROM step{step_no - 1}), 0)"
    return f"SELECT {step_no}, '{event_name}', count(*), {conversion}, avg(took) / 1e6 FROM step{step_no}"


_LATER_STEPS = list(enumerate(("login", "otp", "health_profile", "today_tab"), start=2))

USER_BEHAVIOR_LOAD = profiles("day BETWEEN '2025-03-31' AND '2025-04-30'")

USER_BEHAVIOR_REFRESH = f"""
    SELECT user_pseudo_id, first_seen_date, last_seen_date, days_actually_active, total_events,
        total_sessions, journey_stage, current_status,
        min(started) OVER (PARTITION BY user_pseudo_id) AS updated_at
    FROM ({scheduled_profiles("2025-04-10")} UNION ALL {scheduled_profiles("2025-05-01")})
    {latest("user_pseudo_id", "started")}
"""

CHURN_BY_FUNNEL_STAGE = f"""
    SELECT stage_no, journey_stage, count(user_pseudo_id) AS users,
        {count_if("last_seen_date >= '2025-04-24'")} AS active_users,
        {count_if("last_seen_date < '2025-04-24'")} AS churned_users,
        (sum(users) OVER (ORDER BY stage_no DESC))::BIGINT AS users_reached,
        churned_users / nullif(users, 0) AS churn_rate
    FROM (
        VALUES (1, 'Bounced'), (2, 'Onboarding Only'), (3, 'Reached Login'), (4, 'Reached OTP'),
            (5, 'Health Profile Done'), (6, 'Fully Activated')
    ) AS stages(stage_no, journey_stage)
    LEFT JOIN ({USER_BEHAVIOR_LOAD}) USING (journey_stage)
    GROUP BY stage_no, journey_stage
"""

COHORT_RETENTION = f"""
    WITH days AS ({_USER_DAYS}),
    users AS (SELECT who, min(day) AS born, max(day) AS last_day FROM days GROUP BY who),
    cells AS (
        SELECT born AS cohort_date, day, count(*) AS active_users FROM days JOIN users USING (who)
        GROUP BY ALL
    )
    SELECT cohort_date, (day - cohort_date)::INT AS day_no, count(*) AS cohort_users, active_users,
        {count_if("last_day >= day")} AS retained_users, retained_users / cohort_users AS retention
    FROM cells JOIN users ON born = cohort_date GROUP BY cohort_date, day, active_users
"""

ROLLING_ACTIVE_USERS = f"""
    WITH days AS ({_USER_DAYS})
    SELECT date, count(DISTINCT who) FILTER (day = date) AS users_1d,
        count(DISTINCT who) FILTER (day > date - 7) AS users_7d, count(DISTINCT who) AS users_30d
    FROM (SELECT DISTINCT day AS date FROM days) JOIN days ON day BETWEEN date - 29 AND date
    GROUP BY date
"""

ORDERED_ACTIVATION_FUNNEL = f"""
    WITH step1 AS (
        SELECT user_pseudo_id AS who, min(event_timestamp) AS passed FROM app_events
        WHERE event_name = 'onboarding' AND who IS NOT NULL GROUP BY who
    ), {", ".join(_funnel_step(*step) for step in _LATER_STEPS)}
    SELECT 1 AS step_no, 'onboarding' AS event_name, count(*) AS users, NULL::DOUBLE AS conversion,
        NULL::DOUBLE AS mean_seconds
    FROM step1 UNION ALL {" UNION ALL ".join(_funnel_row(*step) for step in _LATER_STEPS)}
"""

SESSION_DEPTH = """
    WITH events AS (
        SELECT DISTINCT user_pseudo_id, make_timestamp(event_timestamp) AS sent, event_name FROM app_events
        WHERE shard_kind = 'final' AND user_pseudo_id IS NOT NULL
    ),
    starts AS (SELECT user_pseudo_id AS who, sent AS started_at FROM events WHERE event_name = 'session_start')
    SELECT user_pseudo_id, started_at, max(sent) AS ended_at, count(*) AS event_count,
        count(DISTINCT event_name) AS features_used
    FROM events ASOF JOIN starts ON who = user_pseudo_id AND sent >= started_at
    GROUP BY user_pseudo_id, started_at
"""
