"""Parsers for TSV report segments and CSV exports whose headers vary between files.

Spark's CSV reader applies one header to all files and silently misaligns values when their columns differ. Here each
report is one row, holding either its text in ``body`` or a file path (see :mod:`.report_files`). In both cases
the header is resolved once, and records are split into cells by the same built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.lists import last_index_of
from tallyhouse.functions.sql import literal, aliased_columns
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.sources.header_rows import explode_rows
from tallyhouse.sources.report_files import (
    StagedRecords,
    find_large_files,
    read_small_reports,
)

_NON_BLANK_LINE = r"(?Udm)^[^\S\n]*+\S[^\n]*+"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_BODY_WITHOUT_BOM = (
    f"IF(startswith(body, {literal(_BYTE_ORDER_MARK)}), substr(body, 2), body)"
)
# Possessive quantifiers keep matching time linear and stack usage constant for fields of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}")?+[^,\r\n]*+'
_CSV_RECORD = rf"(?=[^\r\n]){_CSV_FIELD}(?:,{_CSV_FIELD})*+"
_CSV_CELL = rf'"?((?<="){_QUOTED_TEXT}|[^,]*+)[^,]*+,'


def parse_tsv_headers(segments: DataFrame, context_cols: Sequence[str]) -> DataFrame:
    """Return each segment's ``context_cols`` and the trimmed ``header`` names from its first non-blank line."""
    headers = _split_tsv_segments(segments, context_cols).select(
        *context_cols, "header"
    )
    if (large_files := find_large_files(segments)) is None:
        return headers
    first_rows = StagedRecords.lines_of(large_files).first_rows()
    return headers.union(
        first_rows.select(
            *context_cols, *aliased_columns(header=_tsv_header("first_row"))
        )
    )


def parse_tsv_rows(
    segments: DataFrame, context_cols: Sequence[str], index_exprs: Mapping[str, str]
) -> DataFrame:
    """Return one row per data line, in the format of :func:`~.header_rows.explode_rows`.

    Blank lines are skipped, cells are not trimmed, and quotes are treated as literal characters.
    """
    rows = explode_rows(
        _split_tsv_segments(segments, context_cols),
        context_cols,
        index_exprs,
        _tsv_cells("row"),
    )
    if (large_files := find_large_files(segments)) is None:
        return rows
    file_rows = StagedRecords.lines_of(large_files).under_headers(
        _tsv_header("first_row"), context_cols, index_exprs
    )
    return rows.union(file_rows.select("*", *aliased_columns(cells=_tsv_cells("row"))))


def parse_csv_records(
    files: DataFrame, context_cols: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Parse quoted CSV into records with ``record_no``, the raw ``row``, and ``columns`` resolved by header name.

    Cells are trimmed strings, or null if blank or missing. A byte order mark and empty lines are skipped.
    """
    index_exprs = {
        name: last_index_of("header", header) for name, header in columns.items()
    }
    reports = _split_header_and_rows(
        read_small_reports(files, context_cols),
        _BODY_WITHOUT_BOM,
        _CSV_RECORD,
        _csv_header("get(rows, 0)"),
    )
    rows = explode_rows(reports, context_cols, index_exprs, _csv_cells("row"))
    if (large_files := find_large_files(files)) is not None:
        file_rows = StagedRecords.csv_records_of(
            large_files, _CSV_RECORD
        ).under_headers(_csv_header("first_row"), context_cols, index_exprs)
        rows = rows.union(
            file_rows.select("*", *aliased_columns(cells=_csv_cells("row")))
        )
    cell_exprs = (
        f"nullif({trim_whitespace(_unescape_quotes(f'get(cells, {name})'))}, '') AS {name}"
        for name in columns
    )
    return rows.selectExpr(*context_cols, "record_no", "row", *cell_exprs)


def _split_tsv_segments(segments: DataFrame, context_cols: Sequence[str]) -> DataFrame:
    reports = read_small_reports(segments, context_cols, file_text=_BODY_WITHOUT_BOM)
    return _split_header_and_rows(
        reports, "body", _NON_BLANK_LINE, _tsv_header("get(rows, 0)")
    )


def _split_header_and_rows(
    reports: DataFrame, text_expr: str, row_pattern: str, header_expr: str
) -> DataFrame:
    reports = reports.filter("body IS NOT NULL")
    split_reports = reports.selectExpr(
        "* EXCEPT (body)",
        f"regexp_extract_all({text_expr}, {literal(row_pattern)}, 0) AS rows",
    )
    return split_reports.selectExpr(
        "* EXCEPT (rows)",
        f"{header_expr} AS header",
        "slice(rows, 2, size(rows)) AS rows",
    )


def _tsv_header(line: str) -> str:
    return f"transform({_tsv_cells(line)}, name -> {trim_whitespace('name')})"


def _tsv_cells(line: str) -> str:
    return f"split({line}, '\\t')"


def _csv_header(record: str) -> str:
    return f"transform({_csv_cells(record)}, name -> {_unescape_quotes('name')})"


def _csv_cells(record: str) -> str:
    return f"regexp_extract_all(concat({record}, ','), {literal(_CSV_CELL)}, 1)"


def _unescape_quotes(cell: str) -> str:
    return f"""replace({cell}, '""', '"')"""
