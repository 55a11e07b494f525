"""Derive timestamps, journey stage, tenure and status from the backend's nested user records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import beyond_bigint, map_total
from tallyhouse.functions.sql import first_matching_label, literal, aliased_columns
from tallyhouse.functions.times import (
    MICROS_PER_DAY,
    parse_lenient_timestamp,
    micros_between,
)
from tallyhouse.operators.rows import latest_per_key
from tallyhouse.operators.sequences import with_next_values
from tallyhouse.warehouse.catalog import USER_JOURNEY
from tallyhouse.warehouse.validation import SUM_OVERFLOW, refused

RECORD_ORDER = ("fetched_at", "record_id")
MISSING_USER_ID = "missing_user_id"

# Users with fewer logs than this are still early loggers.
REGULAR_LOGS = 10
# A user is active if at most this many whole days have passed since their last activity.
ACTIVE_DAYS = 7

_TIMESTAMP_FIELDS = {
    "signed_up_at": "timing.signed_up",
    "first_log_at": "timing.first_log",
    "last_log_at": "timing.last_log",
    "last_meep_at": "timing.last_meep",
    "last_login_at": "session.last_login_at",
}
_STRUCT_GROUPS = ("profile_setup", "treatments", "mdric", "session")
# Map columns holding log counts, indexed by the prefix of their keys.
_LOG_GROUPS = {"hd_": "health_determinants", "hi_": "health_indicators"}
_TOTAL_LOGS_EXPR = " + ".join(map(map_total, _LOG_GROUPS.values()))


def normalize_timestamps(records: DataFrame) -> DataFrame:
    """Parse the five inconsistently formatted time fields into timestamp columns."""
    return records.select(
        "*",
        *aliased_columns(
            **{
                name: parse_lenient_timestamp(path)
                for name, path in _TIMESTAMP_FIELDS.items()
            }
        ),
    )


def journey_stage(records: DataFrame) -> DataFrame:
    """Add ``total_logs``, including unknown log types, and the user's ``journey_stage``.

    A total that overflows a bigint is set to 0 and reported by :func:`get_invalid_records`. The stage uses the true total.
    """
    setup_flags = records.schema["profile_setup"].dataType.names
    completed_steps = " + ".join(
        f"int(profile_setup.{flag} IS TRUE)" for flag in setup_flags
    )
    stage = first_matching_label(
        {
            "onboarding": f"{completed_steps} = 0",
            "setup": f"{completed_steps} < {len(setup_flags)}",
            "activated": "_logs = 0",
            "early_logger": f"_logs < {REGULAR_LOGS}",
            "engaged_mdric": "mdric.mdric_meeps > 0",
        },
        otherwise="active_logger",
    )
    derived_cols = aliased_columns(
        total_logs="coalesce(try_cast(_logs AS BIGINT), 0)", journey_stage=stage
    )
    return (
        records.select("*", *aliased_columns(_logs=_TOTAL_LOGS_EXPR))
        .select("*", *derived_cols)
        .drop("_logs")
    )


def days_active(records: DataFrame) -> DataFrame:
    """Add ``days_active``: the 1-based 24-hour period after signup of the last log, falling back to the last meep."""
    tenure_micros = micros_between(
        "signed_up_at", "coalesce(last_log_at, last_meep_at)"
    )
    return records.select(
        "*",
        *aliased_columns(
            days_active=f"IF({tenure_micros} >= 0, {tenure_micros} DIV {MICROS_PER_DAY} + 1, 0)"
        ),
    )


def with_recency_status(
    records: DataFrame, max_idle_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Add ``current_status`` as of the fetch time, based on the last meep and falling back to the last log."""
    idle_micros = micros_between("coalesce(last_meep_at, last_log_at)", "fetched_at")
    status = first_matching_label(
        {"active": f"{idle_micros} < {(max_idle_days + 1) * MICROS_PER_DAY}"},
        otherwise="inactive",
    )
    return records.select("*", *aliased_columns(current_status=status))


def classify_records(records: DataFrame) -> DataFrame:
    """Add the parsed timestamps, log total, stage, tenure and status."""
    return with_recency_status(
        days_active(journey_stage(normalize_timestamps(records)))
    )


def get_record_timestamps(records: DataFrame) -> DataFrame:
    """Return the five parsed timestamps for each record."""
    return (
        normalize_timestamps(records).select("record_id", *_TIMESTAMP_FIELDS).distinct()
    )


def get_record_stages(records: DataFrame) -> DataFrame:
    """Return the stage, tenure, status and fetch time for each record."""
    derived_cols = ("total_logs", "journey_stage", "days_active", "current_status")
    return (
        classify_records(records)
        .select("record_id", "user_id", *derived_cols, "fetched_at")
        .distinct()
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each user's latest record, classified. Older records are dropped before timestamps are parsed."""
    return classify_records(
        latest_per_key(records.filter("user_id IS NOT NULL"), ["user_id"], RECORD_ORDER)
    )


def flatten_journey(records: DataFrame) -> DataFrame:
    """Flatten each user's latest record into one journey table row, keeping its fetch time and record ID."""
    source_exprs = {
        name: f"{parent_col}.{name}"
        for parent_col in _STRUCT_GROUPS
        for name in records.schema[parent_col].dataType.names
        if name not in _TIMESTAMP_FIELDS
    }
    for prefix, parent_col in _LOG_GROUPS.items():
        keys = [name for name in USER_JOURNEY.columns if name.startswith(prefix)]
        source_exprs |= {
            key: f"try_element_at({parent_col}, {literal(key)})" for key in keys
        }
    source_exprs["updated_at"] = "fetched_at"
    return get_latest_records(records).selectExpr(
        *(
            f"coalesce({source_exprs.get(field.name, field.name)}, {literal(field.default)}) AS {field.name}"
            for field in USER_JOURNEY.fields
        ),
        *RECORD_ORDER,
    )


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return one quarantine row per record with a null user ID or a log total that overflows a bigint."""
    reason = first_matching_label(
        {MISSING_USER_ID: "user_id IS NULL"}, otherwise=SUM_OVERFLOW
    )
    reject_cols = aliased_columns(
        record_no="0", reject_reason=reason, payload="to_json(struct(*))"
    )
    invalid_records = records.filter(
        f"user_id IS NULL OR {beyond_bigint(_TOTAL_LOGS_EXPR)}"
    ).select(*RECORD_ORDER, *reject_cols)
    return refused(invalid_records, "record_id").dropDuplicates(["source_id"])


def stage_transitions(records: DataFrame) -> DataFrame:
    """Aggregate users' stage transitions between consecutive fetches, including same-stage transitions."""
    stages = get_record_stages(records.filter("user_id IS NOT NULL")).drop(
        "total_logs", "days_active"
    )
    lead_cols = ["journey_stage", "current_status", "fetched_at"]
    return (
        with_next_values(stages, "user_id", RECORD_ORDER, lead_cols)
        .filter("next IS NOT NULL")
        .groupBy(
            *aliased_columns(from_stage="journey_stage", to_stage="next.journey_stage")
        )
        .agg(
            *aliased_columns(
                transitions="count(*)",
                users="count(DISTINCT user_id)",
                went_inactive="count_if(current_status = 'active' AND next.current_status = 'inactive')",
                mean_days=f"avg({micros_between('fetched_at', 'next.fetched_at')}) / {MICROS_PER_DAY}",
            )
        )
    )
