"""Delete rows while enforcing the CASCADE and RESTRICT actions of the model's foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.errors import DeleteBlockedError
from ticscope.model import Model
from ticscope.operators.relational import has_at_most_rows, union_all
from ticscope.operators.sieves import split_match_candidates
from ticscope.quality.dependants import (
    MAX_PASSED_IDS,
    Dependant,
    cascade_subtree,
    build_dependency_tree,
    flatten_tree,
    restrict_subtree,
    with_dependant_counts,
)
from ticscope.rules import Table
from ticscope.schema import GAMES, INSTRUMENTS, ITEMS, MAPS, PLAYERS, VOLUNTEERS
from ticscope.session import materialize
from ticscope.sources.tables import open_model, open_target
from ticscope.sources.warehouse import Transaction

# Entities whose deletion can be blocked by a foreign key.
ENTITIES = {
    "map": MAPS,
    "player": PLAYERS,
    "volunteer": VOLUNTEERS,
    "item": ITEMS,
    "instrument": INSTRUMENTS,
}

MAX_BLOCKED_IDS_SHOWN = 5


def _blocking_tables(table: Table) -> list[str]:
    return [
        child.table.name
        for child in flatten_tree(restrict_subtree(build_dependency_tree(table)))
        if not child.link.cascade
    ]


def _blocker_counts(model: Model, table: Table, rows: DataFrame) -> DataFrame:
    """Return each row's primary key with one count column per blocking table."""
    counts = with_dependant_counts(
        rows.select(table.primary_key),
        table,
        restrict_subtree(build_dependency_tree(table)),
        model,
    )
    return counts.select(table.primary_key, *_blocking_tables(table))


def find_delete_blockers(model: Model) -> DataFrame:
    """Return the blocking tables and blocking row counts for every row that cannot be deleted on its own."""
    return union_all(
        _blocker_counts(model, table, model[table.name])
        .unpivot(
            table.primary_key,
            _blocking_tables(table),
            "blocking_table",
            "blocking_rows",
        )
        .where("blocking_rows > 0")
        .select(
            F.lit(entity).alias("entity"),
            F.col(table.primary_key).alias("entity_id"),
            "blocking_table",
            "blocking_rows",
        )
        for entity, table in ENTITIES.items()
    )


def delete_rows(
    txn: Transaction, table: Table, condition: Column | str, skip_blocked: bool = False
) -> DataFrame:
    """Delete the rows of ``table`` that match ``condition``, cascading to their dependants.

    A blocked row fails the whole delete unless ``skip_blocked`` is set, in which case it is skipped.
    Returns one row per matching row: its id, its ``blocking_rows``, and the number of rows deleted
    from each cascading table, in a column named after that table.
    """
    model = txn.model
    key = table.primary_key
    tree = cascade_subtree(build_dependency_tree(table))
    blocking_rows = sum(
        map(F.col, _blocking_tables(table)), F.lit(0).cast("long")
    ).alias("blocking_rows")
    requests = _blocker_counts(model, table, model[table.name].where(condition)).select(
        key, blocking_rows
    )
    is_deletable = F.col("blocking_rows") == 0
    report = materialize(
        with_dependant_counts(requests, table, tree, model, few=True).withColumns(
            {
                child.table.name: F.when(
                    is_deletable, F.col(child.table.name)
                ).otherwise(0)
                for child in flatten_tree(tree)
            }
        )
    )
    if _blocking_tables(table) and not skip_blocked:
        if (
            blocked := report.where(~is_deletable)
            .select(key)
            .orderBy(key)
            .take(MAX_BLOCKED_IDS_SHOWN)
        ):
            raise DeleteBlockedError(
                f"Rows of {table.name} are still in use: {', '.join(row[key] for row in blocked)}"
            )
    delete_keys = report.where(is_deletable).select(key)
    if not delete_keys.isEmpty():
        txn.replace(_remaining_after_delete(model, table, key, delete_keys, tree))
    return report


def _remaining_after_delete(
    model: Model,
    table: Table,
    column: str,
    delete_keys: DataFrame,
    tree: Sequence[Dependant],
) -> dict[str, DataFrame]:
    """Return ``table`` and its dependants after deleting the rows whose ``column`` is in ``delete_keys``.

    Leaf tables hold most of the rows, so they are rewritten in one pass when the keys fit the broadcast
    limit also used for counting. Prefiltering with ``split_match_candidates`` takes two passes.
    """
    rows = model[table.name]
    delete_keys = delete_keys.toDF(column)
    if not tree and has_at_most_rows(delete_keys, MAX_PASSED_IDS):
        return {
            table.name: rows.join(F.broadcast(delete_keys), column, "left_anti").select(
                *rows.columns
            )
        }
    candidates, unmatched = split_match_candidates(rows, column, delete_keys)
    hinted_keys = delete_keys.hint("shuffle_hash")
    remaining = {
        table.name: unmatched.unionByName(
            candidates.join(hinted_keys, column, "left_anti")
        )
    }
    deleted_ids = delete_keys
    if tree and column != table.primary_key:
        deleted_ids = materialize(
            candidates.join(hinted_keys, column, "left_semi").select(table.primary_key)
        )
    for child in tree:
        remaining.update(
            _remaining_after_delete(
                model, child.table, child.link.column, deleted_ids, child.below
            )
        )
    return remaining


def run_delete_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """List the maps, players, volunteers, questionnaires and items that cannot be deleted, and why."""
    return find_delete_blockers(open_model(spark, folder))


def run_game_cascade_delete(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    state: str = "abandoned",
) -> DataFrame:
    """Delete games in the given state with their participants and samples, and return per-game delete counts."""
    with open_target(spark, target, start_from=folder).change() as txn:
        report = delete_rows(txn, GAMES, F.col("state") == state)
    return report.selectExpr(
        "game_id",
        "participants AS participants_deleted",
        "telemetry AS samples_deleted",
    )


def run_volunteer_erasure(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Delete volunteers without consent, along with their profiles and answer sheets, unless they have played."""
    with open_target(spark, target, start_from=folder).change() as txn:
        report = delete_rows(
            txn, VOLUNTEERS, "consent_given IS NOT TRUE", skip_blocked=True
        )
    return report.selectExpr(
        "id AS user_id",
        "IF(blocking_rows > 0, 'blocked', 'deleted') AS status",
        "blocking_rows",
        "players AS players_deleted",
        "ux_answers AS sheets_deleted",
        "ux_responses AS responses_deleted",
    )
