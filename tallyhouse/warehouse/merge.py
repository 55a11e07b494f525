"""Merge a batch into existing rows by key, computing the upserted and the untouched rows.

Keys are unique on both sides, so no join has a hot key. The stored table is only joined to the batch with a semi
join and an anti join, neither of which requires shuffling the table, unlike a single full outer join.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, aliased_columns, struct_of
from tallyhouse.warehouse.spec import CREATED_AT, CONFLICTING_ROWS, Field, TableSpec


@dataclass(frozen=True)
class MergeRules:
    """Overrides for the default merge behavior, which overwrites every column that the batch provides.

    Attributes:
        unsent_if_null: Columns in which null means "not provided" and does not overwrite the existing value.
        newer_by: Columns that order row versions when the table declares no precedence. With either mechanism,
            an older row does not replace a newer one.
        added: Columns to increment when the incoming row is strictly newer by ``newer_by``, so retries are idempotent.
    """

    unsent_if_null: Collection[str] = ()
    newer_by: Sequence[str] = ()
    added: Collection[str] = ()

    def __post_init__(self) -> None:
        if self.added and not self.newer_by:
            raise ValueError(
                "adding to columns needs newer_by, or a repeated batch would count twice"
            )


def upserted_rows(
    known: DataFrame,
    batch: DataFrame,
    spec: TableSpec,
    written_at: datetime,
    rules: MergeRules = MergeRules(),
    changed_only: bool = False,
) -> DataFrame:
    """Return the merged row for each key in ``batch``, given the existing rows in ``known``.

    If the table has a conflict policy, ``known`` must contain only keys that are in ``batch``.

    For existing keys, the batch's columns overwrite stored values, even with nulls, and other columns are preserved.
    For new keys, missing columns get their defaults and ``created_at`` is set to ``written_at``. ``changed_only``
    filters the result like :func:`get_changed_rows`, reusing the merge join to detect changes.
    """
    if spec.rivalry:
        candidates_df = _explode_candidates(known, spec)
        source_spec = spec.by_source
        upserted_df = upserted_rows(
            candidates_df, batch, source_spec, written_at, rules
        )
        resolved_df = resolve_key_conflicts(
            upserted_df.unionByName(
                get_untouched_rows(candidates_df, batch, source_spec)
            ),
            spec,
        )
        return (
            get_changed_rows(known, resolved_df, spec) if changed_only else resolved_df
        )
    batch_columns = set(batch.columns)
    is_matched = f"old.{CREATED_AT} IS NOT NULL"

    def is_newer(order_columns: Sequence[str], operator: str = ">=") -> str:
        return operator.join(
            struct_of(f"{side}.{name}" for name in order_columns)
            for side in ("new", "old")
        )

    def build_update_condition(column: str) -> str:
        matching_rules = (
            rule for rule in spec.precedence if column in (*rule.decides, *rule.columns)
        )
        rule = next(matching_rules, None) or next(
            (rule for rule in spec.precedence if not rule.decides), None
        )
        if rule and batch_columns >= set(rule.columns):
            return is_newer(rule.columns)
        return is_newer(rules.newer_by) if rules.newer_by else "true"

    def build_merge_expr(field: Field) -> str:
        if field.name in spec.key:
            return field.name
        existing_or_default = (
            f"IF({is_matched}, old.{field.name}, {_default_expr(field)})"
        )
        if field.name not in batch_columns:
            return existing_or_default
        if field.name in rules.added:
            return f"{existing_or_default} + IF(NOT {is_matched} OR {is_newer(rules.newer_by, '>')}, new.{field.name}, 0)"
        is_provided = (
            f"new.{field.name} IS NOT NULL"
            if field.name in rules.unsent_if_null
            else "true"
        )
        return f"IF((NOT {is_matched} OR {build_update_condition(field.name)}) AND {is_provided}, new.{field.name}, {existing_or_default})"

    column_exprs = {field.name: build_merge_expr(field) for field in spec.batch_fields}
    column_exprs[CREATED_AT] = f"coalesce(old.{CREATED_AT}, {literal(written_at)})"
    joined_df = batch.alias("new").join(known.alias("old"), list(spec.key), "left")
    if changed_only:
        equality_checks = (
            f"({expr}) <=> old.{name}"
            for name, expr in column_exprs.items()
            if name not in spec.key
        )
        joined_df = joined_df.filter(
            f"NOT array_min(array({', '.join(equality_checks)}))"
        )
    return _select_aliased(joined_df, column_exprs)


def get_untouched_rows(
    existing_df: DataFrame, batch: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the existing rows whose key is not in ``batch``."""
    return existing_df.join(batch, list(spec.key), "left_anti")


def get_changed_rows(
    known: DataFrame, merged_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the rows of ``merged_df`` that are new or differ from ``known`` in any column, including hidden ones."""
    same_key = " AND ".join(f"new.{name} = old.{name}" for name in spec.key)
    # If combined with AND, these comparisons would become join keys and both sides would be reshuffled on all columns.
    same_values = f"array_min(array({', '.join(f'new.{name} <=> old.{name}' for name in merged_df.columns)}))"
    return merged_df.alias("new").join(
        known.alias("old"), F.expr(f"{same_key} AND {same_values}"), "left_anti"
    )


def build_insert_rows(
    batch: DataFrame, spec: TableSpec, written_at: datetime
) -> DataFrame:
    """Build the rows to insert. Equivalent to :func:`upserted_rows` with no existing rows, but without the joins."""
    batch_columns = set(batch.columns)

    def build_insert_expr(field: Field) -> str:
        if field.name not in batch_columns:
            return _default_expr(field)
        return (
            field.name
            if field.nullable
            else f"coalesce({field.name}, {_default_expr(field)})"
        )

    column_exprs = {
        field.name: build_insert_expr(field) for field in spec.batch_fields
    } | {CREATED_AT: literal(written_at)}
    return resolve_key_conflicts(_select_aliased(batch, column_exprs), spec)


def resolve_key_conflicts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the highest-ranked source's row for each key, storing the other sources' rows in ``CONFLICTING_ROWS``."""
    if not spec.rivalry:
        return df
    candidate_struct = struct_of(
        field.name for field in spec.rival_fields if field.name in df.columns
    )
    # The collected list is bounded: it has one entry per source.
    ranked_expr = f"sort_array(collect_list(struct({struct_of(spec.rivalry.won_by)} AS place, {candidate_struct} AS own)), false).own"
    created_at_agg = (
        {CREATED_AT: f"min({CREATED_AT})"} if CREATED_AT in df.columns else {}
    )
    ranked_df = df.groupBy(*spec.key).agg(
        *aliased_columns(_ranked=ranked_expr, **created_at_agg)
    )
    return ranked_df.selectExpr("*", "_ranked[0] AS _winner").selectExpr(
        *(
            f"_winner.{name}" if name not in (*spec.key, CREATED_AT) else name
            for name in df.columns
        ),
        f"slice(_ranked, 2, size(_ranked)) AS {CONFLICTING_ROWS}",
    )


def _explode_candidates(existing_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Explode each row into one row per source, reversing :func:`resolve_key_conflicts`."""
    candidate_struct = struct_of(field.name for field in spec.rival_fields)
    candidates_df = existing_df.selectExpr(
        *spec.key,
        CREATED_AT,
        f"inline(array({candidate_struct}) || coalesce({CONFLICTING_ROWS}, array()))",
    )
    return (
        candidates_df.fillna(spec.added_defaults)
        if spec.added_defaults
        else candidates_df
    )


def _select_aliased(df: DataFrame, column_exprs: dict[str, str]) -> DataFrame:
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in column_exprs.items()))


def _default_expr(field: Field) -> str:
    return f"CAST({literal(field.default)} AS {field.type})"
