"""Text cleaning and display labels."""

from tallyhouse.functions.sql import literal

MISSING_VALUE_LABEL = literal("\N{EM DASH}")

_TRIM_PATTERN = literal(r"(?Us)^\s*+(.*\S)?")
_NON_WHITESPACE_PATTERN = literal(r"(?U)\S")


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` does not remove tabs or line breaks."""
    return f"regexp_extract({text}, {_TRIM_PATTERN}, 1)"


def is_not_blank(text: str) -> str:
    """Check whether ``text`` contains a non-whitespace character. Return null for null input."""
    return f"({text} RLIKE {_NON_WHITESPACE_PATTERN})"


def regexp_extract_or_null(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group of ``pattern`` from ``text``. Return null if it is unmatched or empty."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, {group}), '')"


def first_non_empty(*texts: str) -> str:
    """Return the first of ``texts`` that is neither null nor empty, defaulting to an empty string."""
    candidates = ", ".join(f"nullif({text}, '')" for text in texts)
    return f"coalesce({candidates}, '')"


def contains_ignoring_case(text: str, substring: str) -> str:
    """Check whether ``text`` contains the Python string ``substring``, ignoring case."""
    return f"contains(lower({text}), {literal(substring.lower())})"


def format_money(amount: str) -> str:
    """Format an amount with two decimal places as ``$1204.50``, or as a dash if it is zero."""
    return f"IF({amount} = 0, {MISSING_VALUE_LABEL}, concat('$', CAST({amount} AS STRING)))"


def format_day(day: str) -> str:
    """Format a date as ``Mar 9``, or as a dash if it is null."""
    return f"coalesce(date_format({day}, 'MMM d'), {MISSING_VALUE_LABEL})"
