"""The study's standard reports on play time, distance, hotspots and questionnaire scores.

Reports use the model as stored: rows are not deduplicated, consent is not checked, all
questionnaires are pooled, and scores are neither reverse-scored nor range-checked.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.functions.geometry import cell_label, in_cell
from ticscope.functions.numbers import rounded_ratio, wide
from ticscope.model import Model
from ticscope.operators.grid import CELL_KEY
from ticscope.operators.relational import first_per_group
from ticscope.operators.trajectories import (
    SESSION_TRACK,
    path_lengths,
    tic_spans,
    tics_between,
)
from ticscope.plans import links
from ticscope.schema import CELL_SIZE, TICS_PER_SECOND
from ticscope.session import run_concurrently, materialize
from ticscope.sources.layouts import BY_CELL
from ticscope.sources.tables import open_folder, open_model

MOVEMENT_VIEW = "v_player_movement"
HOTSPOT_VIEW = "v_sector_hotspots"


class Reports:
    """Standard reports over a single model snapshot.

    The reports are built on three small telemetry aggregates. Call ``share_summaries`` before running
    several reports to compute those aggregates only once. With ``look_ahead`` disabled, the eager
    scan for long sessions is skipped, so no telemetry is read until a path report is executed.
    """

    def __init__(
        self, model: Model, cell_size: float = CELL_SIZE, look_ahead: bool = True
    ):
        self.model = model
        self.cell_size = cell_size
        self.look_ahead = look_ahead

    @cached_property
    def paths(self) -> DataFrame:
        return path_lengths(
            SESSION_TRACK.points(self.model.telemetry, look_ahead=self.look_ahead)
        )

    @cached_property
    def spans(self) -> DataFrame:
        return tic_spans(self.model.telemetry)

    @cached_property
    def cells(self) -> DataFrame:
        return links.count_samples_by_map_cell(self.model, self.cell_size)

    def share_summaries(self) -> Reports:
        self.paths, self.cells = run_concurrently(
            self.model.spark, materialize, [self.paths, self.cells]
        )
        self.spans = self.paths
        return self

    def session_duration_by_map(
        self, tics_per_second: int = TICS_PER_SECOND
    ) -> DataFrame:
        """Return the game count and mean duration in seconds per map code and name, longest first.

        A game's duration runs from the minimum to the maximum tic across all its participants.
        """
        game_durations = (
            links.with_player(self.spans, self.model)
            .groupBy("game_id")
            .agg(tics_between(F.min("first_tic"), F.max("last_tic")).alias("tics"))
        )
        return (
            game_durations.join(self.model.games, "game_id")
            .join(links.map_catalogue(self.model), "map_id")
            .groupBy("map_code", "map_name")
            .agg(
                F.count("*").alias("sesiones"),
                rounded_ratio(F.sum("tics"), F.count("*") * tics_per_second, 1).alias(
                    "duracion_media_seg"
                ),
            )
            .orderBy(F.desc("duracion_media_seg"))
        )

    def trajectory_extremes(self) -> DataFrame:
        """Return the minimum and maximum single-game path length per player name, longest first."""
        return (
            self._walked()
            .groupBy("player_name")
            .agg(
                F.round(F.min("shortest"), 2).alias("trayectoria_min"),
                F.round(F.max("longest"), 2).alias("trayectoria_max"),
            )
            .orderBy(F.desc("trayectoria_max"))
        )

    def above_average_responses(self) -> DataFrame:
        """Return all responses from players whose total play time is strictly above the mean.

        The mean includes every player with telemetry, surveyed or not. The comparison uses integer
        arithmetic so that a player exactly at the mean is always excluded.
        """
        play_time = materialize(
            links.with_player(self.spans, self.model)
            .groupBy("player_id")
            .agg(F.sum("tics").alias("dur_tics"))
        )
        truncated_mean = play_time.agg(
            F.call_function("div", F.sum(wide("dur_tics")), F.count("*"))
        ).scalar()
        return (
            play_time.where(F.col("dur_tics") > truncated_mean)
            .join(links.enrolled_players(self.model), "player_id")
            .join(self.model.ux_answers.select("answer_id", "user_id"), "user_id")
            .join(self.model.ux_responses, "answer_id")
            .join(self.model.ux_items, "item_id")
            .select("player_name", "dur_tics", "item_pos", "subscale", "score")
            .orderBy("player_name", "item_pos")
        )

    def top_hotspot(self) -> DataFrame:
        """Return the cell with the most samples per episode and map code, breaking ties by lowest x, then y."""
        cells = self.cells.join(links.map_catalogue(self.model), "map_id")
        return (
            first_per_group(
                cells, ["episode", "map_code"], [F.desc("visitas"), *CELL_KEY]
            )
            .select("episode", "map_code", cell_label().alias("celda"), "visitas")
            .orderBy("episode", F.asc_nulls_last("map_code"))
        )

    def shortest_path_ux(self) -> DataFrame:
        """Return the player with the lowest total distance per episode, with that player's overall mean score.

        If that player has no responses, the episode is omitted; there is no fallback to the next player.
        """
        episode_distances = (
            links.with_map(self.paths.where("dist IS NOT NULL"), self.model)
            .join(links.map_catalogue(self.model), "map_id")
            .groupBy("episode", "player_id")
            .agg(F.sum("dist").alias("dist"))
            .join(self.model.players, "player_id")
        )
        return (
            first_per_group(
                episode_distances, ["episode"], ["dist", "player_name", "player_id"]
            )
            .join(self.model.volunteers.select(F.col("id").alias("user_id")), "user_id")
            .join(
                links.score_totals(self.model.ux_responses, self.model.ux_answers),
                "user_id",
            )
            .select(
                "episode",
                "player_name",
                F.round("dist", 2).alias("trayectoria_total"),
                rounded_ratio("score_sum", "scored", 2).alias("ux_promedio"),
            )
            .orderBy("episode")
        )

    def player_distance_speed(self) -> DataFrame:
        """Return total distance, tics and mean speed per player name, rounded and sorted by descending distance."""
        return (
            self._walked()
            .groupBy("player_name")
            .agg(
                F.round(F.sum("dist"), 2).alias("distancia_total"),
                F.sum("tics").alias("tics_totales"),
                F.round(F.try_divide(F.sum("dist"), F.sum("tics")), 4).alias(
                    "velocidad_media_por_tic"
                ),
            )
            .orderBy(F.desc("distancia_total"))
        )

    def player_movement(self) -> DataFrame:
        """Return unrounded distance, tics and speed per player ID for downstream queries."""
        return self._walked().selectExpr(
            "player_id",
            "player_name",
            "dist AS distancia_total",
            "tics AS tics_totales",
            "try_divide(dist, tics) AS velocidad_media",
        )

    def sector_hotspots(self) -> DataFrame:
        """Count the samples in every occupied cell, per episode and map code."""
        return (
            self.cells.join(links.map_catalogue(self.model), "map_id")
            .groupBy("episode", "map_code", cell_label().alias("celda"))
            .agg(F.sum("visitas").alias("visitas"))
        )

    def player_ux_summary(self) -> DataFrame:
        """Return the mean score and response count per player and subscale."""
        return (
            links.enrolled_players(self.model)
            .join(links.subscale_totals(self.model), "user_id")
            .select(
                "player_id",
                "player_name",
                "subscale",
                rounded_ratio("score_sum", "scored", 2).alias("puntaje_medio"),
                F.col("responses").alias("items"),
            )
        )

    def cell_stats(self, map_code: str, cell_x: int, cell_y: int) -> DataFrame:
        """Return a single row with the sample count and mean health for one cell across maps with ``map_code``.

        The cell filter is pushed down to the Parquet reader as a position range, so most data is
        skipped when telemetry is clustered by cell.
        """
        cell_filter = in_cell("pos_x", cell_x, self.cell_size) & in_cell(
            "pos_y", cell_y, self.cell_size
        )
        session_stats = (
            self.model.telemetry.where(cell_filter)
            .groupBy("participant_id")
            .agg(
                F.count("*").alias("samples"),
                F.count("salud").alias("readings"),
                F.sum("salud").alias("health"),
            )
        )
        maps = links.map_catalogue(self.model).where(F.col("map_code") == map_code)
        return (
            links.with_map(session_stats, self.model)
            .join(maps, "map_id", "left_semi")
            .agg(
                F.zeroifnull(F.sum("samples")).alias("count"),
                F.try_divide(F.sum("health"), F.sum("readings")).alias("avg"),
            )
        )

    def _walked(self) -> DataFrame:
        """Aggregate total distance, tics and min/max path length per player, excluding single-sample sessions."""
        return (
            links.with_player(self.paths.where("dist IS NOT NULL"), self.model)
            .groupBy("player_id")
            .agg(
                F.sum("dist").alias("dist"),
                F.sum("tics").alias("tics"),
                F.min("dist").alias("shortest"),
                F.max("dist").alias("longest"),
            )
            .join(self.model.players, "player_id")
        )


def run_session_duration_by_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return the game count and mean duration per map."""
    return Reports(open_model(spark, folder)).session_duration_by_map()


def run_trajectory_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's minimum and maximum single-game path length."""
    return Reports(open_model(spark, folder)).trajectory_extremes()


def run_above_average_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return questionnaire responses from players with above-average play time."""
    return Reports(open_model(spark, folder)).above_average_responses()


def run_top_hotspot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cell with the most samples for each episode and map."""
    return Reports(open_model(spark, folder)).top_hotspot()


def run_shortest_path_ux(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean UX score of the player with the lowest total distance in each episode."""
    return Reports(open_model(spark, folder)).shortest_path_ux()


def run_player_distance_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's total distance, play time and mean speed."""
    return Reports(open_model(spark, folder)).player_distance_speed()


def run_player_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return unrounded movement totals per player and register them as the v_player_movement temp view."""
    Reports(open_model(spark, folder)).player_movement().createOrReplaceTempView(
        MOVEMENT_VIEW
    )
    return spark.table(MOVEMENT_VIEW)


def run_sector_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Return sample counts for all occupied cells and register them as the v_sector_hotspots temp view."""
    Reports(open_model(spark, folder)).sector_hotspots().createOrReplaceTempView(
        HOTSPOT_VIEW
    )
    return spark.table(HOTSPOT_VIEW)


def run_player_ux_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's mean score per subscale."""
    return Reports(open_model(spark, folder)).player_ux_summary()


def run_cell_stats(
    spark: SparkSession,
    folder: str,
    map_code: str = "E3M2",
    cell_x: int = 0,
    cell_y: int = -2,
) -> DataFrame:
    """Return the sample count and mean health for one cell of one map.

    Reads telemetry from the cell-clustered layout if it is up to date.
    """
    snapshot = open_folder(spark, folder)
    return Reports(snapshot.model.replace(telemetry=BY_CELL.read(snapshot))).cell_stats(
        map_code, cell_x, cell_y
    )
