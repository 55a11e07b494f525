"""Decode reports that consist of an array of header names and an array of positional rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.lists import last_index_of


def decode_header_rows(
    reports: DataFrame,
    context_cols: Sequence[str],
    columns: Mapping[str, str],
    cells_expr: str = "row",
) -> DataFrame:
    """Explode ``rows`` and extract cells by their name in ``header``, regardless of column order.

    Column indexes are resolved once per report, not per row. Duplicate names resolve to the last occurrence; a
    missing header or a short row yields null. ``record_no`` is 1-based and ``row`` holds the raw row.

    Args:
        reports: DataFrame with the array columns ``header`` and ``rows``.
        context_cols: Report-level columns to copy to each output row.
        columns: Maps each output string column to its header name.
        cells_expr: SQL expression that splits ``row`` into an array, if it is not one already.
    """
    index_exprs = {
        name: last_index_of("header", header) for name, header in columns.items()
    }
    value_exprs = (f"get(cells, {name}) AS {name}" for name in columns)
    return explode_rows(reports, context_cols, index_exprs, cells_expr).selectExpr(
        *context_cols, "record_no", "row", *value_exprs
    )


def explode_rows(
    reports: DataFrame,
    context_cols: Sequence[str],
    index_exprs: Mapping[str, str],
    cells_expr: str,
) -> DataFrame:
    """Explode ``rows`` into ``row``, ``record_no`` and ``cells``, with ``index_exprs`` evaluated on each header.

    Uses an outer explode because Catalyst infers a non-empty filter for an inner one. Pushing that filter down
    to the scan would split every file several more times.
    """
    return (
        reports.selectExpr(
            *context_cols,
            "rows",
            *(f"{expr} AS {name}" for name, expr in index_exprs.items()),
        )
        .selectExpr(
            *context_cols, *index_exprs, "posexplode_outer(rows) AS (_index, row)"
        )
        .filter("_index IS NOT NULL")
        .selectExpr(
            *context_cols,
            *index_exprs,
            "_index + 1 AS record_no",
            "row",
            f"{cells_expr} AS cells",
        )
    )
