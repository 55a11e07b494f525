"""Table specifications: columns, types, defaults and primary key."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

CREATED_AT = "created_at"
CONFLICTING_ROWS = "rivals"


@dataclass(frozen=True)
class Field:
    """A column definition. ``added`` marks a column added by schema evolution, which older files do not contain."""

    name: str
    type: str
    default: str | int | bool | None = None
    nullable: bool = False
    added: bool = False

    @property
    def is_numeric(self) -> bool:
        return self.type == "bigint" or self.type.startswith("decimal")


def required(
    sql_type: str, *names: str, default: str | int | bool | None = None
) -> tuple[Field, ...]:
    """Define non-nullable columns."""
    return tuple(Field(name, sql_type, default) for name in names)


def optional(sql_type: str, *names: str) -> tuple[Field, ...]:
    """Define nullable columns, where null means the value is unknown."""
    return tuple(Field(name, sql_type, nullable=True) for name in names)


def metrics(sql_type: str, *names: str) -> tuple[Field, ...]:
    """Define non-nullable numeric columns that default to 0."""
    return required(sql_type, *names, default=0)


def field_types(fields: Iterable[Field]) -> dict[str, str]:
    """Map each field name to its SQL type."""
    return {field.name: field.type for field in fields}


@dataclass(frozen=True)
class Precedence:
    """A rule that chooses between two versions of a row, regardless of load order.

    Attributes:
        fields: Ordering columns, stored with each row but hidden from readers. The version with the greater values
            wins, and ties go to the incoming row. A batch that omits these columns always wins.
        decides: The columns this rule applies to. Defaults to all columns not listed by another rule.
    """

    fields: tuple[Field, ...]
    decides: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


@dataclass(frozen=True)
class ConflictPolicy:
    """Resolves conflicts when a few sources can send the same key and precedence applies only within a source.

    The within-source and cross-source orderings do not form a total order: a losing row can win again once the
    winner is restated. The latest row from each source is therefore retained, with the losing rows in a hidden
    column of the winner, and every merge resolves the conflict again.

    Attributes:
        source: The column that identifies the source. A batch may contain one row per key and source.
        won_by: The columns that rank conflicting rows. The row with the greatest values wins.
    """

    source: str
    won_by: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage options. Stored rows also have ``created_at``, the time they were first written.

    Attributes:
        dated_by: The date column in the key that partitions the table. A merge reads only the affected partitions.
        period: Partition granularity, ``month`` or ``day``. Overrides the warehouse default.
        precedence: Rules that prevent an older report from overwriting a newer one.
        rivalry: The policy for resolving conflicts between sources that send the same key.
        unlogged: Incidental columns to exclude from the change log.
        bucketed_by: The key columns used for bucketing and lookups. Defaults to the full key.
        insert_only: Whether rows are immutable. If so, no layer shadows another's rows and reads need no join.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    dated_by: str | None = None
    period: str | None = None
    precedence: tuple[Precedence, ...] = ()
    rivalry: ConflictPolicy | None = None
    unlogged: tuple[str, ...] = ()
    bucketed_by: tuple[str, ...] = ()
    insert_only: bool = False

    def __post_init__(self) -> None:
        if not set(self.key) <= {
            field.name for field in self.fields if not field.nullable
        }:
            raise ValueError(f"{self.name}: the key must consist of required columns")
        if non_key_columns := {self.dated_by, *self.bucketed_by} - {None, *self.key}:
            raise ValueError(
                f"{self.name}: {', '.join(sorted(non_key_columns))} must be part of the key"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def hidden_columns(self) -> list[str]:
        return [name for rule in self.precedence for name in rule.columns] + (
            [CONFLICTING_ROWS] if self.rivalry else []
        )

    @property
    def bucket_key(self) -> tuple[str, ...]:
        return self.bucketed_by or self.key

    @property
    def by_source(self) -> TableSpec:
        """The spec for incoming batches. Its key includes the source column if the table has a conflict policy."""
        return (
            replace(self, key=(*self.key, self.rivalry.source), rivalry=None)
            if self.rivalry
            else self
        )

    @property
    def batch_fields(self) -> tuple[Field, ...]:
        """All fields a batch may contain, including precedence fields."""
        return (
            *self.fields,
            *(field for rule in self.precedence for field in rule.fields),
        )

    @property
    def rival_fields(self) -> list[Field]:
        return [field for field in self.batch_fields if field.name not in self.key]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        struct_ddl = ", ".join(
            f"{field.name}: {field.type}" for field in self.rival_fields
        )
        conflict_fields = (
            optional(f"array<struct<{struct_ddl}>>", CONFLICTING_ROWS)
            if self.rivalry
            else ()
        )
        return (*self.batch_fields, Field(CREATED_AT, "timestamp"), *conflict_fields)

    @property
    def added_defaults(self) -> dict[str, str | int | bool]:
        """Defaults for added non-nullable columns, used when reading files that predate them."""
        return {
            field.name: field.default
            for field in self.fields
            if field.added and not field.nullable
        }

    def allowing_null(self, names: Collection[str]) -> list[Field]:
        """Return the batch fields, with those in ``names`` made nullable."""
        return [
            replace(field, nullable=True) if field.name in names else field
            for field in self.batch_fields
        ]

    def add_columns(self, *fields: Field) -> TableSpec:
        """Return a copy of this spec extended with any ``fields`` it does not already have.

        No files are rewritten: existing rows are read with the new columns' defaults.
        """
        new_fields = [
            replace(field, added=True)
            for field in fields
            if field.name not in self.columns
        ]
        for field in new_fields:
            if field.default is None and not field.nullable:
                raise ValueError(
                    f"{self.name}: the required column {field.name} needs a default"
                )
        return replace(self, fields=(*self.fields, *new_fields))
