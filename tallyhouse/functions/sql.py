"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one column per keyword for ``select`` or ``agg``: ``aliased_columns(users="count(DISTINCT user_id)")``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal. Strings are escaped, so user-supplied settings are safe to pass."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).lower()
        case float():
            return f"double('{value}')"
        case str():
            escaped = (
                value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("${", "\\u0024{")
            )
            return f"'{escaped}'"
        case datetime() if value.tzinfo is None:
            raise ValueError(f"{value} needs a time zone")
        case datetime():
            return f"TIMESTAMP'{value.isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def is_in(value: str, choices: Iterable[object]) -> str:
    """Check whether ``value`` is in ``choices``. Return false if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with OR. Return false if there are none."""
    return f"({' OR '.join(f'({condition})' for condition in conditions) or 'false'})"


def first_matching_label(rules: Mapping[object, str], otherwise: object = None) -> str:
    """Build a CASE expression that returns the first label in ``rules`` whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def case_by_value(
    value: str, results: Mapping[object, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that maps ``value`` to its expression in ``results``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in results.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END"


def struct_of(columns: Iterable[str]) -> str:
    """Combine ``columns`` into a struct, which is compared field by field."""
    return f"struct({', '.join(columns)})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator column that explodes each input row into ``rows``, which map column names to expressions."""
    structs = (
        struct_of(f"{value} AS `{name}`" for name, value in row.items()) for row in rows
    )
    return F.expr(f"inline(array({', '.join(structs)}))")
