"""Table constraint validation and column defaults for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticscope.model import Model
from ticscope.operators.relational import (
    MAX_BROADCAST_ROWS,
    has_at_most_rows,
    hint_hash_join_if_large,
    join_aggregated,
)
from ticscope.rules import Rule, Table
from ticscope.schema import MODEL_TABLES
from ticscope.session import allows_broadcasts, materialize

REJECTION_COLUMN = "refusal"
INVALID = "invalid"
DUPLICATED = "duplicate"
ORPHANED = "orphaned"

# Broadcast up to this many missing parent ids to avoid shuffling the child rows.
MAX_BROADCAST_IDS = 200_000


def utc_now() -> datetime:
    """Return the default load time: the current UTC time, timezone-naive like every timestamp in the model."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def apply_defaults(rows: DataFrame, table: Table, loaded_at: datetime) -> DataFrame:
    """Conform ``rows`` to the table's schema. Missing columns get their default; existing nulls are preserved."""
    defaults = {**table.defaults, table.load_time: loaded_at.isoformat()}
    input_columns = set(rows.columns)
    values = {
        name: F.col(name) if name in input_columns else F.lit(defaults.get(name))
        for name in table.columns
    }
    return rows.select(
        [
            values[name].cast(data_type).alias(name)
            for name, data_type in table.columns.items()
        ]
    )


def satisfies_rules(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true for rows that violate none of the rules."""
    return F.expr(
        " AND ".join(f"coalesce({rule.condition}, true)" for rule in rules) or "true"
    )


def failure_reasons(rules: Sequence[Rule]) -> Column:
    """Return a column listing every violated rule, e.g. ``tic:range,pos_z:null``, or null for a valid row."""
    reasons = [
        F.expr(f"CASE WHEN NOT ({rule.condition}) THEN '{rule.column}:{rule.kind}' END")
        for rule in rules
    ]
    return F.when(~satisfies_rules(rules), F.concat_ws(",", *reasons))


def find_rule_violations(
    rows: DataFrame, rules: Sequence[Rule], row_id: str
) -> DataFrame:
    """Return one row per rule violation (``row_id``, ``kind``, ``column_name``, ``value``) in a single scan.

    The filter is a plain disjunction, so Parquet statistics can be used to skip row groups without violations.
    """
    check_exprs = [
        f"named_struct('broken', NOT ({rule.condition}), 'kind', '{rule.kind}', "
        f"'column_name', '{rule.column}', 'value', string(`{rule.column}`))"
        for rule in rules
    ]
    return (
        rows.where(" OR ".join(f"NOT ({rule.condition})" for rule in rules))
        .selectExpr(f"`{row_id}` AS row_id", f"inline(array({', '.join(check_exprs)}))")
        .where("broken")
        .drop("broken")
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return duplicate key values with their ``copies`` and ``first_row_id``, ignoring keys that contain a null."""
    return (
        rows.where(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("copies"), F.min(row_id).alias("first_row_id"))
        .where("copies > 1")
    )


def find_missing_parent_ids(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the distinct ``foreign_key`` values with no matching parent, computed eagerly from the keys alone."""
    referenced_ids = (
        children.select(foreign_key).where(F.col(foreign_key).isNotNull()).distinct()
    )
    parent_ids = hint_hash_join_if_large(
        parents.select(F.col(parent_key).alias(foreign_key))
    )
    return materialize(referenced_ids.join(parent_ids, foreign_key, "left_anti"))


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose ``foreign_key`` is not null and has no matching parent.

    Broadcasts the parent ids, or failing that the missing ids, to avoid shuffling the child rows. Falls
    back to a shuffle hash join if both are too large or broadcasts are disabled. A sort-merge join is
    never used, because it would buffer all of a parent's child rows in a single task.
    """
    non_null_children = children.where(F.col(foreign_key).isNotNull())
    parent_ids = parents.select(F.col(parent_key).alias(foreign_key))
    if allows_broadcasts(children.sparkSession):
        if has_at_most_rows(parent_ids, MAX_BROADCAST_ROWS):
            return non_null_children.join(
                F.broadcast(parent_ids), foreign_key, "left_anti"
            )
        missing_ids = find_missing_parent_ids(
            children, foreign_key, parents, parent_key
        )
        if has_at_most_rows(missing_ids, MAX_BROADCAST_IDS):
            return non_null_children.join(
                F.broadcast(missing_ids), foreign_key, "left_semi"
            )
    return non_null_children.join(
        parent_ids.hint("shuffle_hash"), foreign_key, "left_anti"
    )


def with_rejection_reason(
    rows: DataFrame, table: Table, parents: Model, stored: DataFrame | None = None
) -> DataFrame:
    """Add the first reason each row cannot be inserted into ``table``, or null if it passes every check.

    - ``invalid``: it violates a row-level rule.
    - ``duplicate``: it shares a unique key with a ``stored`` row or with a valid row that has a lower id.
    - ``orphaned``: a foreign key has no match in ``parents``.

    The primary key is only checked when ``stored`` is given, in which case new rows that share a
    primary key are all rejected.
    """
    is_valid = satisfies_rules(table.rules)
    checked, reason = rows, F.when(~is_valid, INVALID)
    primary_keys = (
        ((table.primary_key,),) if table.primary_key and stored is not None else ()
    )
    for index, key in enumerate((*primary_keys, *table.unique)):
        key_rows = rows.where(is_valid).select(
            *key, F.col(table.primary_key).alias("_holder")
        )
        if stored is not None:
            key_rows = key_rows.unionByName(
                stored.select(*key, F.lit("").alias("_holder"))
            )
        first_id_col = f"_first_holder_{index}"
        duplicates = find_duplicate_keys(key_rows, key, "_holder").select(
            *key, F.col("first_row_id").alias(first_id_col)
        )
        checked = join_aggregated(checked, duplicates, key, "left")
        is_duplicate = (
            F.col(first_id_col).isNotNull()
            if key in primary_keys
            else F.col(first_id_col) < F.col(table.primary_key)
        )
        reason = reason.when(is_duplicate, DUPLICATED)
    for fk in table.foreign_keys:
        orphan_flag_col = f"_lost_{fk.column}"
        missing_ids = find_missing_parent_ids(
            rows, fk.column, parents[fk.parent], MODEL_TABLES[fk.parent].primary_key
        )
        join_hint = (
            "broadcast"
            if has_at_most_rows(missing_ids, MAX_BROADCAST_IDS)
            else "shuffle_hash"
        )
        checked = checked.join(
            missing_ids.withColumn(orphan_flag_col, F.lit(True)).hint(join_hint),
            fk.column,
            "left",
        )
        reason = reason.when(F.isnull(fk.column) | F.col(orphan_flag_col), ORPHANED)
    return checked.select(*rows.columns, reason.alias(REJECTION_COLUMN))
