"""Append-only loads into a stored model; existing rows are never modified."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.functions.keys import content_hash
from ticscope.functions.numbers import wide
from ticscope.loading import normalise
from ticscope.loading.normalise import MAP_KEY, SESSION_KEY
from ticscope.loading.staging import (
    QUARANTINE,
    filter_valid_rows,
    filter_invalid_rows,
    with_source_location,
)
from ticscope.model import Model
from ticscope.operators.constraints import (
    REJECTION_COLUMN,
    apply_defaults,
    utc_now,
    with_rejection_reason,
)
from ticscope.operators.relational import broadcast_if_small, join_aggregated
from ticscope.rules import Table
from ticscope.schema import STAGING
from ticscope.session import materialize
from ticscope.sources.tables import open_target, read_table
from ticscope.sources.warehouse import Transaction

MERGED_GAMES = "merged_games"
MERGED_FILES = "merged_files"
REJECTED_ROWS = "staging_refused"
MERGE_RESULT_COLUMNS = [
    *SESSION_KEY,
    "status",
    "stored_player_id",
    "stored_map_id",
    "new_user",
    "samples",
]

MERGED = "merged"
HAS_PLAYER = "has_player"
NO_CONSENT = "no_consent"

_BATCH_FEED = "staging batch "


def append_rows(
    change: Transaction,
    table: Table,
    rows: DataFrame,
    loaded_at: datetime | None = None,
) -> None:
    """Append rows, filling omitted columns with defaults before enforcing all constraints.

    Rows that violate a constraint are written to ``<table>_refused`` with the rejection reason.
    """
    if unknown_columns := sorted(set(rows.columns) - set(table.columns)):
        raise ValueError(f"{table.name} has no column {', '.join(unknown_columns)}")
    with_defaults = apply_defaults(rows, table, loaded_at or utc_now())
    validated = with_rejection_reason(
        with_defaults,
        table,
        change.model,
        stored=change.read(table.name, like=with_defaults),
    )
    change.append_split(validated, REJECTION_COLUMN, table.name, table.refused_name)


def batch_fingerprint(staging: DataFrame) -> str:
    """Return a content fingerprint of the batch, independent of row order and location."""
    row_count, digest = staging.agg(
        F.count("*"), F.sum(wide(content_hash(0, *STAGING.columns)))
    ).first()
    return f"{row_count}:{digest}"


def merge_staging(
    change: Transaction,
    staging: DataFrame,
    batch_id: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append a staging batch as new games, reusing existing volunteers, players and maps.

    A new player whose name matches existing volunteers is linked to the one with the lowest id who
    has consented and has no player. If none qualifies, the player's games are rejected and their
    rows are written to ``staging_refused``.

    The merge is idempotent: a batch is identified by ``batch_id``, or by its content if omitted.
    Returns one row per game in the batch with its status and reused ids; a replay returns the same rows.
    """
    batch_id = batch_id or batch_fingerprint(staging)
    if change.claim(_BATCH_FEED + batch_id, 0):
        model = change.model
        valid_rows = filter_valid_rows(staging)
        is_merged = F.col("status") == MERGED
        visits = normalise.count_sector_visits(valid_rows)
        resolved = materialize(_resolve_sessions(model, visits, batch_id))
        sessions = resolved.where(is_merged)
        rejected_players = broadcast_if_small(
            materialize(
                resolved.where(~is_merged).select("player_name", "status").distinct()
            )
        )
        new_rows = _build_missing_parents(
            model, sessions, visits.join(rejected_players, "player_name", "left_anti")
        )
        samples = normalise.build_telemetry(
            valid_rows.join(rejected_players, "player_name", "left_anti"),
            scope=batch_id,
        )
        new_rows.update(games=sessions, participants=sessions, telemetry=samples)
        change.append(
            {
                **normalise.conform_game_tables(new_rows, loaded_at or utc_now()),
                QUARANTINE: filter_invalid_rows(staging),
                REJECTED_ROWS: valid_rows.join(rejected_players, "player_name").select(
                    *STAGING.columns, "status"
                ),
                MERGED_GAMES: resolved.select(
                    F.lit(batch_id).alias("batch"), *MERGE_RESULT_COLUMNS
                ),
            }
        )
    return change.read(MERGED_GAMES).where(F.col("batch") == batch_id).drop("batch")


def reset_merge_history(change: Transaction) -> None:
    """Clear the merge history, so batches and files can be merged again after their games are replaced."""
    change.clear(MERGED_GAMES, MERGED_FILES, REJECTED_ROWS)
    change.progress = {
        feed: batch
        for feed, batch in change.progress.items()
        if not feed.startswith(_BATCH_FEED)
    }


def _get_stored_map_ids(model: Model) -> DataFrame:
    return model.game_maps.groupBy(*MAP_KEY).agg(F.min("id_map").alias("stored_map_id"))


def _resolve_sessions(model: Model, visits: DataFrame, batch_id: str) -> DataFrame:
    """Build the batch's sessions with a merge status, reusing stored player and map ids (the lowest if several)."""
    players = model.players.groupBy("player_name").agg(
        F.min("player_id").alias("stored_player_id")
    )
    users_with_profile = model.players.selectExpr(
        "user_id AS id", "true AS taken"
    ).distinct()
    eligible_user_id = F.when(F.col("consent_given") & F.isnull("taken"), F.col("id"))
    users = (
        model.volunteers.join(users_with_profile, "id", "left")
        .groupBy(F.col("user_name").alias("player_name"))
        .agg(
            F.min(eligible_user_id).alias("stored_user_id"),
            F.count_if("consent_given").alias("consenting"),
        )
    )
    is_new_user = F.isnull("stored_player_id") & F.isnull("consenting")
    can_merge = (
        is_new_user | F.isnotnull("stored_player_id") | F.isnotnull("stored_user_id")
    )
    sample_counts = visits.groupBy(*SESSION_KEY).agg(F.sum("samples").alias("samples"))
    sessions = (
        normalise.build_sessions(visits, scope=batch_id)
        .join(sample_counts, SESSION_KEY)
        .join(_get_stored_map_ids(model), MAP_KEY, "left")
    )
    return join_aggregated(
        sessions, players.join(users, "player_name", "full"), ["player_name"], "left"
    ).withColumns(
        {
            "player_id": F.coalesce("stored_player_id", "player_id"),
            "map_id": F.coalesce("stored_map_id", "map_id"),
            "new_user": is_new_user,
            "status": F.when(can_merge, MERGED)
            .when(F.col("consenting") > 0, HAS_PLAYER)
            .otherwise(NO_CONSENT),
        }
    )


def _build_missing_parents(
    model: Model, sessions: DataFrame, visits: DataFrame
) -> dict[str, DataFrame]:
    """Build the volunteers, players, maps and sectors that the sessions need but are not yet in the model."""
    new_users = normalise.build_users(sessions.where("new_user"))
    users_without_profile = (
        sessions.where("stored_player_id IS NULL AND NOT new_user")
        .select(
            F.col("stored_user_id").alias("id"), F.col("player_name").alias("user_name")
        )
        .distinct()
    )
    sectors = (
        normalise.build_sectors(visits)
        .join(_get_stored_map_ids(model), MAP_KEY, "left")
        .withColumn("map_id", F.coalesce("stored_map_id", "map_id"))
    )
    return {
        "volunteers": new_users,
        "players": normalise.build_players(
            new_users.select("id", "user_name").unionByName(users_without_profile)
        ),
        "game_maps": normalise.build_maps(
            sessions.where("stored_map_id IS NULL"), model.game_maps
        ),
        "sectors": sectors.join(model.sectors, ["map_id", "sector_code"], "left_anti"),
    }


def run_staging_merge_into_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge the staging rows into the model as new games, and return each game's reused ids or rejection reason."""
    with open_target(spark, target, start_from=folder).change() as change:
        return merge_staging(
            change, with_source_location(read_table(spark, folder, STAGING))
        )
