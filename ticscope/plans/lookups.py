"""Copies of the large tables clustered for selective reads by trajectory, cell, player, map and user."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.functions.geometry import in_cell
from ticscope.model import Model
from ticscope.operators.relational import join_aggregated, semi_join_with_pushdown
from ticscope.operators.trajectories import Track, trajectory_ends
from ticscope.schema import CELL_SIZE, TELEMETRY
from ticscope.session import materialize
from ticscope.sources.layouts import (
    BY_CELL,
    BY_MAP,
    BY_PLAYER,
    BY_TRAJECTORY,
    BY_USER,
    Layout,
    by_cell,
    store_layouts,
)
from ticscope.sources.tables import open_folder, open_target
from ticscope.sources.warehouse import Snapshot


@dataclass(frozen=True)
class SampleLookup:
    """Looks up samples by cell, map or player using the stored layouts.

    Falls back to the base table when a layout is missing or stale, so results always match the model.
    """

    tables: Snapshot

    def in_cell(self, map_code: str, cell_x: int, cell_y: int) -> DataFrame:
        cell_samples = BY_CELL.read(self.tables).where(
            in_cell("pos_x", cell_x) & in_cell("pos_y", cell_y)
        )
        return cell_samples.join(
            self._sessions_on(map_code), "participant_id", "left_semi"
        ).select(*TELEMETRY.columns)

    def on_map(self, map_code: str) -> DataFrame:
        """Return the samples recorded on a map.

        The map's many session ids are materialized because they are reused to collect keys, filter and join.
        """
        return self._samples_of(
            materialize(self._sessions_on(map_code).select("participant_id"))
        )

    def of_player(self, player_name: str) -> DataFrame:
        players = self.tables.model.players.where(F.col("player_name") == player_name)
        return self._samples_of(
            semi_join_with_pushdown(
                BY_PLAYER.read(self.tables), players.select("player_id")
            )
        )

    def _sessions_on(self, map_code: str) -> DataFrame:
        maps = self.tables.model.game_maps.where(F.col("map_code") == map_code)
        games = semi_join_with_pushdown(
            BY_MAP.read(self.tables), maps.selectExpr("id_map AS map_id")
        )
        return self.tables.model.participants.join(games, "game_id", "left_semi")

    def _samples_of(self, sessions: DataFrame) -> DataFrame:
        samples = semi_join_with_pushdown(
            BY_TRAJECTORY.read(self.tables), sessions.select("participant_id")
        )
        return samples.select(*TELEMETRY.columns)


def player_activity_counts(model: Model) -> DataFrame:
    """Count participations, distinct stored games and maps played, and answer sheets per player."""
    participation_counts = model.participants.groupBy("player_id", "game_id").agg(
        F.count("*").alias("participations")
    )
    player_totals = (
        participation_counts.join(
            model.games.select("game_id", "map_id"), "game_id", "left"
        )
        .groupBy("player_id")
        .agg(
            F.sum("participations").alias("participations"),
            F.count("map_id").alias("games_played"),
            F.count_distinct("map_id").alias("maps_played"),
        )
    )
    sheet_counts = model.ux_answers.groupBy("user_id").agg(F.count("*").alias("sheets"))
    return (
        join_aggregated(model.players, sheet_counts, ["user_id"], "left")
        .join(player_totals, "player_id", "left")
        .select("player_id", "participations", "games_played", "maps_played", "sheets")
        .fillna(0)
    )


def _store(
    spark: SparkSession, folder: str, target: str | None, *layouts: Layout
) -> Snapshot:
    with open_target(spark, target, start_from=folder).change() as transaction:
        store_layouts(transaction, layouts, open_folder(spark, folder))
    return transaction


def run_trajectory_store(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write samples clustered and sorted by trajectory, and return each trajectory's endpoints."""
    return trajectory_ends(
        _store(spark, folder, target, BY_TRAJECTORY).read(BY_TRAJECTORY.name)
    )


def run_cell_store(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cell_size: float = CELL_SIZE,
    x: str = "pos_x",
    y: str = "pos_y",
) -> DataFrame:
    """Write samples clustered by grid cell, and return each sample's cell."""
    layout = replace(
        BY_CELL, arrange=partial(by_cell, cell_size=cell_size, track=Track(x=x, y=y))
    )
    stored_samples = _store(spark, folder, target, layout).read(layout.name)
    return stored_samples.select(
        "tel_id", "participant_id", "cell_x", "cell_y", "celda"
    )


def run_player_games_lookup(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write participants by player, games by map and answer sheets by user, and return player activity counts."""
    layouts = (BY_PLAYER, BY_MAP, BY_USER)
    snapshot = _store(spark, folder, target, *layouts)
    clustered_tables = {layout.table: snapshot.read(layout.name) for layout in layouts}
    return player_activity_counts(
        open_folder(spark, folder).model.replace(**clustered_tables)
    )
