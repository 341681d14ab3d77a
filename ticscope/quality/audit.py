"""Audit a model and copy the rows that satisfy all constraints."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope import rules
from ticscope.model import Model
from ticscope.operators.constraints import (
    DUPLICATED,
    INVALID,
    ORPHANED,
    REJECTION_COLUMN,
    with_rejection_reason,
)
from ticscope.operators.relational import row_counts, union_all
from ticscope.quality.violations import VIOLATIONS, find_all_violations
from ticscope.rules import Table
from ticscope.schema import INSTRUMENTS, ITEMS, MODEL_TABLES
from ticscope.session import run_concurrently
from ticscope.sources.tables import open_model, open_target
from ticscope.sources.warehouse import Transaction, Snapshot

# Maps each violation kind to its audit summary column.
AUDIT_COLUMNS = {
    rules.NULL: "null_rows",
    rules.RANGE: "check_rows",
    rules.CONSENT: "consent_rows",
    rules.DOMAIN: "domain_rows",
    rules.DUPLICATE: "duplicate_rows",
    rules.ORPHAN: "orphaned_rows",
}


def audit_summary(model: Model, violations: DataFrame) -> DataFrame:
    """Return each stored table's row count, violating row counts by kind and overall, and a ``passed`` flag."""
    columns = list(AUDIT_COLUMNS.values())
    per_row = violations.groupBy("table_name", "row_id").agg(
        *(
            F.bool_or(F.col("kind") == kind).alias(column)
            for kind, column in AUDIT_COLUMNS.items()
        )
    )
    per_table = per_row.groupBy("table_name").agg(
        *(F.count_if(name).alias(name) for name in columns),
        F.count("*").alias("bad_rows"),
    )
    totals = row_counts(
        {table.name: model[table.name] for table in model.stored}, "total_rows"
    )
    return (
        totals.join(per_table, "table_name", "left")
        .fillna(0)
        .withColumn("passed", F.col("bad_rows") == 0)
    )


def copy_valid_rows(txn: Transaction, source: Model) -> None:
    """Replace the model with the rows of ``source`` that satisfy all constraints.

    Parents are written before their children are validated, so rejections cascade to all
    dependants. Rejected rows are quarantined in ``<table>_refused`` with their rejection reason.
    """

    def copy_table(table: Table, parents: Model) -> None:
        validated = with_rejection_reason(source[table.name], table, parents)
        is_valid = F.isnull(REJECTION_COLUMN)
        if table.unique:
            txn.append_split(
                validated, REJECTION_COLUMN, table.name, table.refused_name
            )
        else:
            # These rows need no shuffle, and scanning twice avoids the sort that a single split write requires.
            txn.append(
                {
                    table.name: validated.where(is_valid).drop(REJECTION_COLUMN),
                    table.refused_name: validated.where(~is_valid),
                }
            )

    for table in MODEL_TABLES.values():
        txn.drop(table.name, table.refused_name)
    for level in _dependency_levels(source.stored):
        run_concurrently(txn.spark, partial(copy_table, parents=txn.model), level)


def _dependency_levels(tables: Sequence[Table]) -> Iterator[list[Table]]:
    """Yield groups of tables in topological order, each depending only on earlier groups."""
    by_name = {table.name: table for table in tables}
    fallback_parents = (
        {} if INSTRUMENTS.name in by_name else {INSTRUMENTS.name: ITEMS.name}
    )
    sorter = TopologicalSorter()
    for table in tables:
        sorter.add(
            table.name,
            *(fallback_parents.get(fk.parent, fk.parent) for fk in table.foreign_keys),
        )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [by_name[name] for name in ready if name in by_name]
        sorter.done(*ready)


def copy_summary(snapshot: Snapshot) -> DataFrame:
    """Count the input, rejected (by reason) and kept rows for each table written by ``copy_valid_rows``."""
    tables = snapshot.model.stored
    reasons = [INVALID, DUPLICATED, ORPHANED]
    rejections = [
        snapshot.read(table.refused_name).select(
            F.lit(table.name).alias("table_name"), REJECTION_COLUMN
        )
        for table in tables
    ]
    rejected_counts = (
        union_all(rejections)
        .groupBy("table_name")
        .pivot(REJECTION_COLUMN, reasons)
        .count()
    )
    valid_counts = row_counts(
        {table.name: snapshot.read(table.name) for table in tables}, "kept"
    )
    rows_in = sum(map(F.col, reasons), F.col("kept")).alias("rows_in")
    return (
        valid_counts.join(rejected_counts, "table_name", "left")
        .fillna(0)
        .select("table_name", rows_in, *reasons, "kept")
    )


def run_model_integrity_audit(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Check every constraint, store all violations, and report whether each table passed."""
    model = open_model(spark, folder)
    with open_target(spark, target).change() as txn:
        txn.replace({VIOLATIONS.name: find_all_violations(model)})
    return audit_summary(model, txn.read(VIOLATIONS.name))


def run_model_constrained_copy(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish a copy of the model that excludes invalid rows and their dependants."""
    with open_target(spark, target).change() as txn:
        copy_valid_rows(txn, open_model(spark, folder))
    return copy_summary(txn)
