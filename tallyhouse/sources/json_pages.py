"""Parse landed API responses: rows with an ``http_status`` and a JSON ``body``.

Each body is parsed once into a variant and then cast to a declared schema. Unlike ``from_json``, this never
returns partial results for a truncated body, and it turns a type mismatch into null without losing sibling
values. Numbers keep full precision: those that a variant would store as a double are preserved as strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import first_matching_label, literal, aliased_columns
from tallyhouse.operators.rows import filter_without_pushdown

FAILED = "failed"
UNREADABLE = "unreadable"

# The parser stops after the first complete value. Parsing ``[<body>,"<marker>"]`` and finding the marker as
# the second element verifies that the body is a single value with no trailing content.
_END_MARKER = "tallyhouse:end-of-body"
# Group 2 matches the next number that has an exponent or is too long for a decimal; group 1, the text before it.
_INEXACT_NUMBER = literal(
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9.]{1,38}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)
_MAY_BE_INEXACT = literal(r"[0-9](?:[eE][-+0-9]|[0-9.]{38})")
# Bodies below this size cannot reach the 128 MiB variant size limit.
_LARGE_BODY_BYTES = 16 << 20


def with_parsed_content(responses: DataFrame, path_expr: str, schema: str) -> DataFrame:
    """Add ``content``, the value at a JSON path in the body, and ``fault``, which is null for valid responses.

    Args:
        path_expr: SQL expression for the dotted path, which may vary by row.
        schema: The SQL type of the content. Values that do not match it become null.

    A valid body that is too large for Spark to parse fails the job so that it is not misclassified as unreadable.
    """
    wrapped_json = f"""concat('[', body, ',"{_END_MARKER}"]')"""
    quoted_json = f"""regexp_replace({wrapped_json}, {_INEXACT_NUMBER}, '$1"$2"')"""
    lossless_json = f"IF(body RLIKE {_MAY_BE_INEXACT}, {quoted_json}, {wrapped_json})"
    size_check = (
        f"IF(octet_length(body) > {_LARGE_BODY_BYTES} AND json_array_length({wrapped_json}) = 2,"
        " raise_error('a valid response of ' || octet_length(body) || ' bytes is too large to parse'), NULL)"
    )
    variant = f"IF(http_status = 200, coalesce(try_parse_json({lossless_json}), {size_check}), NULL)"
    parsed = responses.select("*", *aliased_columns(_json=variant))
    is_complete = f"try_variant_get(_json, '$[1]', 'string') <=> {literal(_END_MARKER)}"
    return parsed.select(
        "*",
        *aliased_columns(
            fault=first_matching_label(
                {FAILED: "http_status != 200", UNREADABLE: f"NOT {is_complete}"}
            ),
            content=f"IF({is_complete}, try_variant_get(_json, concat('$[0].', {path_expr}), {literal(schema)}), NULL)",
        ),
    ).drop("_json")


def parse_valid_responses(
    responses: DataFrame, path_expr: str, schema: str
) -> DataFrame:
    """Return successful responses whose body is valid JSON, with their parsed ``content``."""
    return filter_without_pushdown(
        with_parsed_content(responses, path_expr, schema), "fault IS NULL"
    ).drop("fault", "body")


def read_json_pages(
    responses: DataFrame, path_expr: str, record_schema: str
) -> DataFrame:
    """Explode the array at ``path_expr`` into one row per ``record``, with a 1-based ``record_no``.

    A response without records yields one row with a null record and ``record_no`` 0, so a single pass can feed
    both the load and the quarantine. Only failed or unreadable responses retain their ``body``.
    """
    pages = with_parsed_content(responses, path_expr, f"array<struct<{record_schema}>>")
    context_cols = [name for name in pages.columns if name not in ("body", "content")]
    records = pages.selectExpr(
        *context_cols, "IF(fault IS NULL, NULL, body) AS body", "content"
    ).selectExpr(*context_cols, "body", "posexplode_outer(content) AS (place, record)")
    return records.selectExpr(
        *context_cols, "body", "coalesce(place + 1, 0) AS record_no", "record"
    )
