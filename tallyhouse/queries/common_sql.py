"""Shared DuckDB expressions for the queries' reference SQL.

The reference SQL computes each result independently of the Spark code. It favours readability over
scalability, for example by using a window over all of a user's rows.
"""

from __future__ import annotations

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_WHITESPACE_PATTERN = r"[\s\v\x{85}\pZ]"

TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
IS_VALID_RESPONSE = "http_status = 200 AND json_valid(body)"
# DuckDB may evaluate a JSON function before the filter that guards it.
JSON_BODY = "CASE WHEN json_valid(body) THEN body::JSON END"


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_blank(expr: str) -> str:
    return f"(coalesce({trim(expr)}, '') = '')"


def is_number(expr: str) -> str:
    return f"regexp_full_match({trim(expr)}, '{_NUMBER_PATTERN}')"


def parse_number(expr: str) -> str:
    """Parse a numeric string as a decimal, returning null on failure."""
    return (
        f"CASE WHEN {is_number(expr)} THEN try_cast({trim(expr)} AS DECIMAL(38,18)) END"
    )


def try_cast_number(expr: str, sql_type: str = "BIGINT") -> str:
    """Cast a string to a bigint (truncated) or decimal (rounded), returning null on invalid input or overflow."""
    return f"try_cast({f'trunc({parse_number(expr)})' if sql_type == 'BIGINT' else parse_number(expr)} AS {sql_type})"


def number_or_zero(expr: str, sql_type: str = "BIGINT") -> str:
    """Cast a string to a number, defaulting to 0 for null or invalid input."""
    return f"coalesce({try_cast_number(expr, sql_type)}, 0)::{sql_type}"


def strict_number(expr: str, sql_type: str = "BIGINT") -> str:
    """Cast a string to a number, returning 0 for null or blank input and null for invalid input."""
    return f"(CASE WHEN {is_blank(expr)} THEN 0 ELSE {try_cast_number(expr, sql_type)} END)::{sql_type}"


def parse_date(expr: str) -> str:
    is_iso_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso_date} THEN try_cast({expr} AS DATE) END"


def to_utc(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def divide_half_up(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Divide two integers, rounding half up to ``scale`` decimal places using integer arithmetic."""
    numerator = f"({dividend})::HUGEINT"
    denominator = f"nullif({divisor}, 0)::HUGEINT"
    unscaled = f"(2 * {10**scale} * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    signed = f"(sign({numerator}) * sign({denominator}) * ({unscaled}))::DECIMAL(30,0)"
    return f"({signed} * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def json_list(document: str, path: str) -> str:
    """Extract the elements of the JSON array at ``path``, or null if the value is not an array."""
    return f"CASE WHEN json_type({document}, '$.{path}') = 'ARRAY' THEN ({document}) -> '$.{path}[*]' END"


def json_records(pages: str, path: str) -> str:
    """Explode the valid responses in ``pages`` into one row per object ``r`` at ``path``, with its index ``pos``."""
    return f"""
        SELECT * FROM (
            SELECT * EXCLUDE (body, items), unnest(items) AS r, generate_subscripts(items, 1) AS pos
            FROM (SELECT *, {json_list(JSON_BODY, path)} AS items FROM {pages} AND {IS_VALID_RESPONSE})
        ) WHERE json_type(r) = 'OBJECT'
    """


def json_field(path: str, document: str = "r") -> str:
    """Extract the value at a dotted JSON path as a string."""
    return f"json_extract_string({document}, '$.{path}')"


def cell(header: str, cells: str, name_expr: str) -> str:
    """Return the cell whose header equals the SQL expression ``name_expr``, using the last match if duplicated."""
    return f"{cells}[len({header}) + 1 - list_position(list_reverse({header}), {name_expr})]"


def latest(key: str, *order_by: str) -> str:
    """Build a QUALIFY clause that deduplicates on ``key``, keeping the row with the highest ``order_by`` values."""
    descending = ", ".join(f"{column} DESC" for column in order_by)
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {descending}) = 1"


def total(expr: str) -> str:
    """Sum an integer expression, returning 0 for empty input."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def count_if(condition: str) -> str:
    """Count the rows that match ``condition``."""
    return f"count(*) FILTER ({condition})"
