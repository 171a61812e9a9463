"""Table schemas and constraints. Spark enforces few constraints on files, so the jobs do."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace


def match_key(column_name: str) -> str:
    """Normalize a column name for matching, so that ``Unit_Price`` matches ``unitprice``."""
    return column_name.strip().replace("_", "").lower()


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in code points and ``default`` is a SQL expression."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    default: str | None = None

    @property
    def ddl(self) -> str:
        """The column DDL for a ``CREATE TABLE`` statement."""
        sql_type = f"varchar({self.max_length})" if self.max_length else self.type
        default_clause = f" DEFAULT {self.default}" if self.default else ""
        return f"`{self.name}` {sql_type}{default_clause}"


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that each non-null value of ``column`` matches a primary key in ``parent``."""

    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and key constraints."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in table order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string for DataFrame readers."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def with_default(self, column: str, default: str) -> TableSpec:
        """Return a copy of this spec with a new default for ``column``."""
        if column not in self.columns:
            raise ValueError(f"table {self.name} has no column {column!r}")
        fields = (
            replace(f, default=default) if f.name == column else f for f in self.fields
        )
        return replace(self, fields=tuple(fields))

    def spelled_as(self, columns: Iterable[str]) -> TableSpec:
        """Return a copy of this spec with fields and keys renamed to match the source columns."""
        source_names = {match_key(column): column for column in columns}

        def resolve_name(name: str) -> str:
            return source_names.get(match_key(name), name)

        return TableSpec(
            self.name,
            tuple(
                replace(field, name=resolve_name(field.name)) for field in self.fields
            ),
            tuple(resolve_name(column) for column in self.primary_key),
            tuple(
                replace(key, column=resolve_name(key.column))
                for key in self.foreign_keys
            ),
        )
