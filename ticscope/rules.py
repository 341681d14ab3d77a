"""Types and helpers for declaring tables and their constraints.

Parquet does not enforce constraints, so they are declared here as plain data and
``ticscope.operators.constraints`` turns them into Spark jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import DataType, StructField, StructType

NULL = "null"
RANGE = "range"
CONSENT = "consent"
DOMAIN = "domain"
DUPLICATE = "duplicate"
ORPHAN = "orphan"


@dataclass(frozen=True)
class Rule:
    """A row-level SQL constraint. It is violated only when the condition is false; NULL passes."""

    kind: str
    column: str
    condition: str


def required(*columns: str) -> tuple[Rule, ...]:
    """Build a NOT NULL rule for each column. Empty strings and NaN do not count as null."""
    return tuple(Rule(NULL, column, f"`{column}` IS NOT NULL") for column in columns)


def check(column: str, condition: str) -> Rule:
    """Build a range or cross-column rule. ``condition`` is the SQL fragment that follows ``column``."""
    return Rule(RANGE, column, f"`{column}` {condition}")


def requires_consent(column: str) -> Rule:
    """Build a rule requiring ``column`` to be true. Consent must be explicit, so NULL fails."""
    return Rule(CONSENT, column, f"`{column}` <=> true")


def one_of(column: str, values: Sequence[str]) -> Rule:
    """Build a rule requiring ``column`` to exactly match one of ``values``."""
    return Rule(DOMAIN, column, f"`{column}` IN ({', '.join(map(repr, values))})")


def max_length(column: str, code_points: int) -> Rule:
    """Build a rule limiting string length, including spaces."""
    return Rule(DOMAIN, column, f"char_length(`{column}`) <= {code_points}")


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``column`` to the primary key of ``parent``. Parent deletes cascade or are restricted."""

    column: str
    parent: str
    cascade: bool = False


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns, constraints and defaults.

    ``defaults`` supplies values for omitted columns; ``load_time`` names the column that defaults
    to the load timestamp.
    """

    name: str
    columns: Mapping[str, DataType]
    primary_key: str | None = None
    rules: tuple[Rule, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    load_time: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def refused_name(self) -> str:
        """The name of the quarantine table for this table's rejected rows."""
        return f"{self.name}_refused"

    def rules_of(self, *kinds: str) -> list[Rule]:
        """Return the row-level rules of the given kinds (all kinds by default), in column order."""
        column_names = list(self.columns)
        matching_rules = [
            rule for rule in self.rules if not kinds or rule.kind in kinds
        ]
        return sorted(matching_rules, key=lambda rule: column_names.index(rule.column))
