"""Strict date and timestamp parsing. All results are independent of the session time zone."""

from tallyhouse.functions.numbers import parse_bigint
from tallyhouse.functions.sql import literal
from tallyhouse.functions.text import regexp_extract_or_null

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_PATTERN = r"(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND_PATTERN = r"[0-5][0-9]"
_DATETIME_PATTERN = rf"{_DATE_PATTERN}T{_HOUR_PATTERN}:{_MINUTE_OR_SECOND_PATTERN}:{_MINUTE_OR_SECOND_PATTERN}"
# Fast path: most timestamps cast directly once any parenthesized suffix is removed. Spark supports offsets up to 18h.
_CASTABLE_TIMESTAMP_PATTERN = literal(
    rf"^{_DATETIME_PATTERN}(?:\.[0-9]{{1,6}})?(?:Z|[+-](?:0[0-9]|1[0-7]):{_MINUTE_OR_SECOND_PATTERN})(?: \(|\z)"
)
# Epoch seconds at the start of year 1 and at the end of year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def iso_date(text: str) -> str:
    """Parse ``text`` as a ``yyyy-MM-dd`` date. Return null if it is not a valid calendar date."""
    return _extract_date(text, rf"^({_DATE_PATTERN})\z")


def leading_date(text: str) -> str:
    """Parse the date at the start of ``text``, ignoring any time zone that follows."""
    return _extract_date(text, f"^({_DATE_PATTERN})")


def compact_date(text: str) -> str:
    """Parse ``text`` as a ``yyyyMMdd`` date. Return null if it is not a valid calendar date."""
    return iso_date(
        f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7))"
    )


def _extract_date(text: str, pattern: str) -> str:
    return f"try_cast({regexp_extract_or_null(text, pattern)} AS DATE)"


def micros_to_utc_date(micros: str) -> str:
    """Convert epoch microseconds to a UTC date."""
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}))"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to a UTC date."""
    return micros_to_utc_date(f"unix_micros({timestamp})")


def micros_between(start: str, end: str) -> str:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def utc_timestamp(text: str) -> str:
    """Parse a timestamp in the exact format ``2025-03-09T14:30:00Z``. Return null if invalid."""
    return _parse_utc_timestamp(
        regexp_extract_or_null(text, rf"^({_DATETIME_PATTERN})Z\z")
    )


def offset_timestamp(text: str) -> str:
    """Parse a timestamp in the format ``2025-03-09T14:30:00-0700``. Return null if invalid."""
    local_time = _parse_utc_timestamp(
        regexp_extract_or_null(
            text,
            rf"^({_DATETIME_PATTERN})[+-]{_HOUR_PATTERN}{_MINUTE_OR_SECOND_PATTERN}\z",
        )
    )
    offset = f"concat(substr({text}, 20, 3), ':', substr({text}, 23))"
    return f"({local_time} - try_cast({offset} AS INTERVAL HOUR TO MINUTE))"


def epoch_timestamp(text: str) -> str:
    """Parse epoch seconds into a timestamp. Return null if ``text`` is invalid or outside the years 1 to 9999."""
    seconds = parse_bigint(text)
    return f"IF({seconds} BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}, timestamp_seconds({seconds}), NULL)"


def parse_lenient_timestamp(text: str) -> str:
    """Parse a human-readable timestamp such as ``2025-01-05T10:30+01:00 (26d ago)``.

    A parenthesized suffix is ignored and the time zone defaults to UTC. Input that starts with a date but
    is not a full ISO timestamp falls back to midnight on that date; anything else returns null.
    """
    timestamp_pattern = (
        rf"(?U)^\s*+({_DATE_PATTERN}[T ]{_HOUR_PATTERN}:{_MINUTE_OR_SECOND_PATTERN}(?::{_MINUTE_OR_SECOND_PATTERN}(?:\.[0-9]++)?)?)"
        rf"(?:Z|([+-]{_HOUR_PATTERN}:{_MINUTE_OR_SECOND_PATTERN}))?\s*+(?:\(|\z)"
    )
    with_seconds = f"regexp_replace({regexp_extract_or_null(text, timestamp_pattern)}, '^.{{16}}$', '$0:00')"
    offset = f"CAST(coalesce({regexp_extract_or_null(text, timestamp_pattern, 2)}, '0:0') AS INTERVAL HOUR TO MINUTE)"
    date_prefix = regexp_extract_or_null(text, rf"(?U)^\s*+({_DATE_PATTERN})")
    midnight = f"concat({date_prefix}, 'T00:00:00')"
    fallback = f"coalesce({_parse_utc_timestamp(with_seconds)} - {offset}, {_parse_utc_timestamp(midnight)})"
    return f"IF({text} RLIKE {_CASTABLE_TIMESTAMP_PATTERN}, try_cast(substring_index({text}, ' (', 1) AS TIMESTAMP), {fallback})"


def _parse_utc_timestamp(naive_datetime: str) -> str:
    return f"try_cast(concat({naive_datetime}, 'Z') AS TIMESTAMP)"
