"""Change log for table merges, with one row per inserted or updated key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns, struct_of
from tallyhouse.warehouse.spec import TableSpec, optional, required

_JSON_OPTIONS = """map(
    'ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")"""


def change_log_spec(spec: TableSpec) -> TableSpec:
    """Return the change log spec for ``spec``. Keys and values are JSON, and ``old_values`` is null for inserts.

    ``date`` is the run's target date, and ``based_on`` is the table version that the merge started from.
    Entries are written before the merge commits. Retrying an interrupted merge starts from the same version and
    overwrites them with identical entries; rerunning a completed merge finds no changes.
    """
    return TableSpec(
        f"{spec.name}_changes",
        key=("date", "based_on", "row_key"),
        dated_by="date",
        fields=(
            *required("date", "date"),
            *required("string", "table_name"),
            *required("int", "based_on"),
            *required("string", "row_key"),
            *optional("string", "old_values"),
            *required("string", "new_values"),
        ),
    )


def diff_rows(
    existing_df: DataFrame, merged_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return ``row_key``, ``old_values`` and ``new_values`` for merged rows that are new or differ from existing rows."""
    logged_columns = [name for name in spec.columns if name not in spec.unlogged]
    values_expr = f"to_json({struct_of(logged_columns)}, {_JSON_OPTIONS})"
    old_df = existing_df.select(*spec.key, *aliased_columns(old_values=values_expr))
    joined_df = merged_df.select(
        *spec.key, *aliased_columns(new_values=values_expr)
    ).join(old_df, list(spec.key), "left")
    row_key = aliased_columns(
        row_key=f"to_json({struct_of(spec.key)}, {_JSON_OPTIONS})"
    )
    return joined_df.filter("NOT old_values <=> new_values").select(
        *row_key, "old_values", "new_values"
    )


def count_net_changes(change_log_df: DataFrame) -> DataFrame:
    """Count the net ``inserted`` and ``changed`` keys per ``table_name`` across the given log entries."""
    before_after_exprs = aliased_columns(
        before="min_by(old_values, based_on)", after="max_by(new_values, based_on)"
    )
    count_exprs = aliased_columns(
        inserted="count_if(before IS NULL)", changed="count_if(before != after)"
    )
    return (
        change_log_df.groupBy("table_name", "row_key")
        .agg(*before_after_exprs)
        .groupBy("table_name")
        .agg(*count_exprs)
    )
