"""Read-only checks that find stored rows violating the model's constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.errors import IntegrityError
from ticscope.model import Model, empty_table
from ticscope.operators.constraints import (
    find_orphans,
    find_duplicate_keys,
    find_rule_violations,
)
from ticscope.operators.relational import join_aggregated, union_all
from ticscope.operators.sequences import is_split, slice_window
from ticscope.operators.trajectories import SESSION_TRACK
from ticscope.quality.dependants import build_dependency_tree, with_dependant_counts
from ticscope.rules import DOMAIN, DUPLICATE, NULL, ORPHAN, RANGE, Table
from ticscope.schema import MODEL_TABLES, TEXT, VOLUNTEERS
from ticscope.sources.tables import open_model

# Common output schema of the checks. For key violations, ``column_name`` holds the comma-separated key columns.
VIOLATIONS = Table(
    "violations",
    dict.fromkeys(("table_name", "row_id", "kind", "column_name", "value"), TEXT),
)


def _union_violations(model: Model, violations: Sequence[DataFrame]) -> DataFrame:
    return union_all([empty_table(model.spark, VIOLATIONS.schema), *violations])


def _key_violations(
    df: DataFrame, table: Table, kind: str, columns: Sequence[str]
) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.primary_key).alias("row_id"),
        F.lit(kind).alias("kind"),
        F.lit(",".join(columns)).alias("column_name"),
        F.concat_ws(",", *columns).alias("value"),
    )


def broken_rules(model: Model, *kinds: str) -> DataFrame:
    """Return violations of row-level rules of the given kinds (all kinds by default)."""
    violations = []
    for table in model.stored:
        if rules := table.rules_of(*kinds):
            table_violations = find_rule_violations(
                model[table.name], rules, table.primary_key
            )
            violations.append(
                table_violations.withColumn("table_name", F.lit(table.name))
            )
    return _union_violations(model, violations)


def find_unique_violations(model: Model) -> DataFrame:
    """Return a violation for every row with a duplicated unique key, including the first occurrence."""
    violations = []
    for table in model.stored:
        for key in table.unique:
            duplicate_values = find_duplicate_keys(
                model[table.name], key, table.primary_key
            ).select(*key)
            duplicate_rows = join_aggregated(
                model[table.name], duplicate_values, key, "left_semi"
            )
            violations.append(_key_violations(duplicate_rows, table, DUPLICATE, key))
    return _union_violations(model, violations)


def orphaned_rows(model: Model) -> DataFrame:
    """Return a violation for every foreign key with no direct parent. Children of orphans are not reported."""
    violations = []
    for table in model.stored:
        for fk in table.foreign_keys:
            orphans = find_orphans(
                model[table.name],
                fk.column,
                model[fk.parent],
                MODEL_TABLES[fk.parent].primary_key,
            )
            violations.append(_key_violations(orphans, table, ORPHAN, [fk.column]))
    return _union_violations(model, violations)


def find_all_violations(model: Model) -> DataFrame:
    """Return all row-level, unique key and foreign key violations, each with its table name and row id."""
    return union_all(
        [broken_rules(model), find_unique_violations(model), orphaned_rows(model)]
    )


def duplicate_keys(model: Model) -> DataFrame:
    """Return each duplicated unique key value with its row count and minimum row id."""

    def select_key_values(table: Table, key: Sequence[str]) -> DataFrame:
        first, second, *_ = [
            *(F.col(name).cast(TEXT) for name in key),
            F.lit(None).cast(TEXT),
        ]
        return (
            model[table.name]
            .dropna(subset=list(key))
            .select(
                F.lit(table.name).alias("table_name"),
                F.lit(",".join(key)).alias("key_name"),
                first.alias("value_1"),
                second.alias("value_2"),
                F.col(table.primary_key).alias("row_id"),
            )
        )

    keyed_tables = [table for table in model.stored if table.unique] or [VOLUNTEERS]
    return (
        union_all(
            select_key_values(table, key)
            for table in keyed_tables
            for key in table.unique
        )
        .groupBy("table_name", "key_name", "value_1", "value_2")
        .agg(F.count("*").alias("copies"), F.min("row_id").alias("first_row_id"))
        .where("copies > 1")
    )


def require_integrity(model: Model, tables: Sequence[Table]) -> None:
    """Raise ``IntegrityError`` if any primary, unique or foreign key in ``tables`` is violated.

    Each row is exploded into the key values it defines and those it references. One aggregation then
    finds all values that are duplicated or referenced but missing, with a single scan of each table.
    It groups by 64-bit hashes, and only values with a suspect hash are then compared in full.
    """

    def build_key_struct(
        table_name: str, key: Sequence[str], columns: Sequence[str], defined: int
    ) -> str:
        value_sql = ", ".join(f"length(`{name}`), ':', `{name}`" for name in columns)
        return f"named_struct('key', '{table_name}({','.join(key)})', 'value', concat({value_sql}), 'held', {defined})"

    def explode_keys(table: Table) -> DataFrame:
        definitions = [
            build_key_struct(table.name, key, key, 1)
            for key in ((table.primary_key,), *table.unique)
        ]
        references = [
            build_key_struct(
                fk.parent, [MODEL_TABLES[fk.parent].primary_key], [fk.column], 0
            )
            for fk in table.foreign_keys
        ]
        return model[table.name].selectExpr(
            f"inline(array({', '.join(definitions + references)}))"
        )

    key_values = (
        union_all(map(explode_keys, tables))
        .where("value IS NOT NULL")
        .withColumn("hash", F.xxhash64("key", "value"))
    )
    # A second hash detects a missing value whose first hash collides with that of an existing value.
    secondary_hash = F.hash("key", "value")
    is_suspect = (F.sum("held") != 1) | (F.min(secondary_hash) != F.max(secondary_hash))
    suspect_hashes = (
        key_values.groupBy("hash").agg(is_suspect.alias("suspect")).where("suspect")
    )
    if suspect_hashes.count() == 0:
        return
    violations = (
        key_values.join(suspect_hashes, "hash", "left_semi")
        .groupBy("key", "value")
        .agg(F.sum("held").alias("holders"))
        .where("holders <> 1")
        .groupBy("key", F.when(F.col("holders") == 0, "missing").otherwise("repeated"))
        .count()
        .collect()
    )
    if violations:
        raise IntegrityError(
            "; ".join(
                f"{count} {kind} in {key}" for key, kind, count in sorted(violations)
            )
        )


def find_consent_violations(model: Model) -> DataFrame:
    """Return volunteers stored without consent, with their row counts in each dependent table."""
    counts = with_dependant_counts(
        model.volunteers.where("consent_given IS NOT TRUE"),
        VOLUNTEERS,
        build_dependency_tree(VOLUNTEERS),
        model,
        few=True,
    )
    return counts.selectExpr(
        "id AS user_id",
        "consent_given",
        "players AS profiles",
        "participants AS participations",
        "telemetry AS samples",
        "ux_answers AS sheets",
        "ux_responses AS responses",
    )


def duplicate_tics(samples: DataFrame) -> DataFrame:
    """Return the tics at which a participant has multiple samples. A single distinct position indicates a resend.

    The model allows these duplicates, so they do not fail loads or audits. One sort finds the samples that
    share a tic with an adjacent row, or might across a slice boundary, and only those are aggregated.
    """
    window = slice_window(SESSION_TRACK.keys, ["tic"])
    tic = F.col("tic")
    is_duplicate = (F.lag(tic).over(window) == tic) | (F.lead(tic).over(window) == tic)
    flagged = SESSION_TRACK.points(samples, "registered_at").withColumn(
        "suspect", F.coalesce(is_duplicate, is_split())
    )
    candidates = flagged.where("suspect")
    per_position = candidates.groupBy("participant_id", "tic", "pos_x", "pos_y").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("registered_at", "tel_id")).alias("first"),
        F.max("registered_at").alias("last"),
    )
    return (
        per_position.groupBy("participant_id", "tic")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("positions"),
            F.min("first")["tel_id"].alias("first_tel_id"),
            F.max("last").alias("last_registered_at"),
        )
        .where("copies > 1")
    )


def run_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List nulls in the required columns of the stored model."""
    return broken_rules(open_model(spark, folder), NULL).select(
        "table_name", "row_id", "column_name"
    )


def run_check_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List range and cross-column rule violations in the stored model."""
    return broken_rules(open_model(spark, folder), RANGE).selectExpr(
        "table_name", "row_id", "column_name AS rule_name"
    )


def run_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List stored strings that are too long or not among their column's allowed values."""
    return broken_rules(open_model(spark, folder), DOMAIN).selectExpr(
        "table_name", "row_id", "column_name", "value AS bad_value"
    )


def run_consent_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List volunteers stored without consent and count the rows held on each."""
    return find_consent_violations(open_model(spark, folder))


def run_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List unique key values that occur more than once."""
    return duplicate_keys(open_model(spark, folder))


def run_duplicate_tics(spark: SparkSession, folder: str) -> DataFrame:
    """Report resent and conflicting samples, which share a participant and tic."""
    return duplicate_tics(open_model(spark, folder).telemetry)


def run_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List stored rows whose parent does not exist."""
    return orphaned_rows(open_model(spark, folder)).selectExpr(
        "table_name", "row_id", "column_name", "value AS missing_id"
    )
