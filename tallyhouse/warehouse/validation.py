"""Cast rows to a table's schema and flag those that fail validation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import parse_decimal, is_number, parse_bigint
from tallyhouse.functions.sql import (
    any_of,
    first_matching_label,
    literal,
    aliased_columns,
)
from tallyhouse.functions.text import is_not_blank
from tallyhouse.functions.times import iso_date, to_utc_date
from tallyhouse.operators.rows import filter_without_pushdown, join_skewed_lookup
from tallyhouse.warehouse.spec import Field

REJECT_REASON = "reject_reason"

BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"
BAD_TYPE = "bad_type"
OVERFLOW = "overflow"
MISSING_VALUE = "missing_value"
DUPLICATE_KEY = "duplicate_key"
SUM_OVERFLOW = "sum_overflow"
# Row-level reject reasons in priority order; a row that fails several checks gets the first matching reason.
ROW_REJECT_REASONS = (BAD_DATE, BAD_NUMBER, BAD_TYPE, OVERFLOW, MISSING_VALUE)


def conform_to_schema(
    rows: DataFrame,
    fields: Sequence[Field],
    refuse: Collection[str] = ROW_REJECT_REASONS,
) -> DataFrame:
    """Cast the columns in ``fields`` to their declared types and add a ``reject_reason`` column.

    Strings are parsed strictly: integers are truncated, decimals are rounded half up, and null or blank
    numbers use the column default. An unparseable value never fails the job. It also falls back to the
    default, and its row is flagged if the reason is in ``refuse``. Other columns pass through.
    """
    source_types = dict(rows.dtypes)
    present_fields = [field for field in fields if field.name in source_types]
    fields_to_cast = [
        field for field in present_fields if source_types[field.name] != field.type
    ]
    exprs = {name: f"`{name}`" for name in source_types}
    exprs |= {
        field.name: _apply_default(
            _typed_column_name(field), field, source_types[field.name]
        )
        for field in fields_to_cast
    }
    conditions = _cast_error_conditions(fields_to_cast, source_types)
    conditions[MISSING_VALUE] = [
        f"{exprs[field.name]} IS NULL" for field in present_fields if not field.nullable
    ]
    reason_expr = first_matching_label(
        {
            reason: any_of(conditions[reason])
            for reason in ROW_REJECT_REASONS
            if reason in refuse
        }
    )
    typed_df = rows.selectExpr(
        "*",
        *(
            f"{_cast_expr(f, source_types[f.name])} AS {_typed_column_name(f)}"
            for f in fields_to_cast
        ),
    )
    return typed_df.select(*aliased_columns(**exprs, **{REJECT_REASON: reason_expr}))


def coerce_columns(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Like :func:`conform_to_schema`, but never reject a row: unparseable values fall back to the column default."""
    source_types = dict(rows.dtypes)
    exprs = {name: f"`{name}`" for name in source_types}
    for field in fields:
        if source_types.get(field.name, field.type) != field.type:
            exprs[field.name] = _apply_default(
                _cast_expr(field, source_types[field.name]),
                field,
                source_types[field.name],
            )
    return rows.select(*aliased_columns(**exprs))


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that have no reject reason."""
    return filter_without_pushdown(rows, f"{REJECT_REASON} IS NULL").drop(REJECT_REASON)


def refused(rows: DataFrame, source_id: str) -> DataFrame:
    """Return the rejected rows in the quarantine table schema.

    ``rows`` must also contain ``fetched_at``, ``record_no`` and the raw ``payload``.
    """
    return filter_without_pushdown(rows, f"{REJECT_REASON} IS NOT NULL").select(
        *aliased_columns(
            date=to_utc_date("fetched_at"), source_id=source_id, reason=REJECT_REASON
        ),
        "record_no",
        "payload",
    )


def flag_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag all otherwise valid rows that share a ``key`` as duplicates.

    Keys are counted with an aggregation and only the duplicates are joined back, so the rows of a heavily
    skewed key are never shuffled to a single task.
    """
    duplicate_keys = (
        filter_valid_rows(rows)
        .groupBy(*key)
        .agg(*aliased_columns(_copies="count(*)"))
        .filter("_copies > 1")
    )
    reason_expr = (
        f"coalesce({REJECT_REASON}, IF(_copies > 1, {literal(DUPLICATE_KEY)}, NULL))"
    )
    data_columns = [name for name in rows.columns if name != REJECT_REASON]
    return join_skewed_lookup(rows, duplicate_keys, key).select(
        *data_columns, *aliased_columns(**{REJECT_REASON: reason_expr})
    )


def _typed_column_name(field: Field) -> str:
    return f"_typed_{field.name}"


def _cast_expr(field: Field, source_type: str) -> str:
    if source_type == "string":
        if field.type == "date":
            return iso_date(field.name)
        if field.type == "bigint":
            return parse_bigint(field.name)
        if field.is_numeric:
            return parse_decimal(field.name, field.type)
    return f"try_cast({field.name} AS {field.type})"


def _apply_default(expr: str, field: Field, source_type: str) -> str:
    if source_type == "string" and field.default is not None:
        return f"coalesce({expr}, CAST({literal(field.default)} AS {field.type}))"
    return expr


def _cast_error_conditions(
    fields_to_cast: Sequence[Field], source_types: Mapping[str, str]
) -> dict[str, list[str]]:
    """Map each cast-related reject reason to the SQL conditions that detect it."""
    conditions = defaultdict(list)
    unparsed_numbers = []
    for field in fields_to_cast:
        if field.is_numeric and source_types[field.name] == "string":
            unparsed_numbers.append(
                f"IF({_typed_column_name(field)} IS NULL, {field.name}, NULL)"
            )
        else:
            reason = (
                BAD_DATE
                if field.type == "date"
                else OVERFLOW if field.is_numeric else BAD_TYPE
            )
            conditions[reason].append(
                f"{_typed_column_name(field)} IS NULL AND {field.name} IS NOT NULL"
            )
    if unparsed_numbers:
        unparsed_array = f"array({', '.join(unparsed_numbers)})"
        conditions[BAD_NUMBER].append(
            f"exists({unparsed_array}, text -> {is_not_blank('text')} AND NOT {is_number('text')})"
        )
        conditions[OVERFLOW].append(
            f"exists({unparsed_array}, text -> {is_number('text')})"
        )
    return conditions
