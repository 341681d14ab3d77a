"""Traverse the declared foreign keys to find a table's direct and transitive dependants."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticscope.model import Model
from ticscope.operators.relational import has_at_most_rows
from ticscope.rules import ForeignKey, Table
from ticscope.schema import MODEL_TABLES
from ticscope.session import materialize

# Maximum number of parent ids to broadcast as a filter; above this, aggregating first shuffles less data.
MAX_PASSED_IDS = 500_000


@dataclass(frozen=True)
class Dependant:
    """A dependency tree node: a table, the foreign key (``link``) to its parent, and its own dependants."""

    table: Table
    link: ForeignKey
    below: Sequence[Dependant]


def build_dependency_tree(parent: Table) -> list[Dependant]:
    """Build the tree of tables that reference ``parent``, directly or transitively."""
    return [
        Dependant(table, fk, build_dependency_tree(table))
        for table in MODEL_TABLES.values()
        for fk in table.foreign_keys
        if fk.parent == parent.name
    ]


def cascade_subtree(tree: Sequence[Dependant]) -> list[Dependant]:
    """Return the subtree that a delete cascades to."""
    return [
        replace(child, below=cascade_subtree(child.below))
        for child in tree
        if child.link.cascade
    ]


def restrict_subtree(tree: Sequence[Dependant]) -> list[Dependant]:
    """Return the subtree leading to foreign keys that restrict a delete, directly or through a cascade."""
    pruned = [
        replace(
            child, below=restrict_subtree(child.below) if child.link.cascade else ()
        )
        for child in tree
    ]
    return [child for child in pruned if child.below or not child.link.cascade]


def flatten_tree(tree: Sequence[Dependant]) -> Iterator[Dependant]:
    """Yield every node of the tree in pre-order (parents first)."""
    for child in tree:
        yield child
        yield from flatten_tree(child.below)


def with_dependant_counts(
    df: DataFrame,
    table: Table,
    tree: Sequence[Dependant],
    model: Model,
    few: bool = False,
) -> DataFrame:
    """Add a column named after each table in ``tree`` that counts each row's dependants in that table.

    Counts are aggregated bottom-up, so every join has one row per id on both sides.
    Set ``few`` when ``df`` is a small subset of the table: its ids are then used to prefilter the
    child tables, so unrelated rows are not aggregated.
    """
    if few and tree:
        df = materialize(df)
        few = has_at_most_rows(df, MAX_PASSED_IDS)
    parent_ids = df.select(table.primary_key)
    for child in tree:
        child_df = model[child.table.name].select(
            child.table.primary_key, child.link.column
        )
        if few:
            child_df = child_df.join(
                F.broadcast(parent_ids.toDF(child.link.column)),
                child.link.column,
                "left_semi",
            )
        descendant_names = [node.table.name for node in flatten_tree(child.below)]
        counts = (
            with_dependant_counts(child_df, child.table, child.below, model, few)
            .groupBy(F.col(child.link.column).alias(table.primary_key))
            .agg(
                F.count("*").alias(child.table.name),
                *(F.sum(name).alias(name) for name in descendant_names),
            )
        )
        df = df.join(counts, table.primary_key, "left").fillna(
            0, [child.table.name, *descendant_names]
        )
    return df
