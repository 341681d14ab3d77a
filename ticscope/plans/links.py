"""Joins and aggregations shared across analyses. Unmatched rows are dropped.

The many side is pre-aggregated before joining, so a very long session or a user with many
responses does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticscope.model import Model
from ticscope.operators.grid import CELL_KEY, with_grid_cell
from ticscope.schema import CELL_SIZE

MAP_CELL_KEY = ["map_id", *CELL_KEY]


def with_player(df: DataFrame, model: Model) -> DataFrame:
    """Add ``game_id`` and ``player_id`` by joining on ``participant_id``."""
    return df.join(
        model.participants.select("participant_id", "game_id", "player_id"),
        "participant_id",
    )


def sessions(model: Model, *game_columns: str) -> DataFrame:
    """Return each participant with its ``player_id`` and its game's ``map_id`` and ``game_columns``."""
    games = model.games.select("game_id", "map_id", *game_columns)
    return model.participants.select("participant_id", "game_id", "player_id").join(
        games, "game_id"
    )


def with_map(df: DataFrame, model: Model, *game_columns: str) -> DataFrame:
    """Add the ``sessions`` columns by joining on ``participant_id``."""
    return df.join(sessions(model, *game_columns), "participant_id")


def count_samples_by_session_cell(
    model: Model, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Count samples (``visitas``) per participant and cell, and add the player and map ids."""
    counts = (
        with_grid_cell(model.telemetry, cell_size)
        .groupBy("participant_id", *CELL_KEY)
        .agg(F.count("*").alias("visitas"))
    )
    return with_map(counts, model)


def count_samples_by_map_cell(model: Model, cell_size: float = CELL_SIZE) -> DataFrame:
    """Count samples (``visitas``) per map and occupied cell."""
    return (
        count_samples_by_session_cell(model, cell_size)
        .groupBy(*MAP_CELL_KEY)
        .agg(F.sum("visitas").alias("visitas"))
    )


def map_catalogue(model: Model) -> DataFrame:
    """Return the maps with ``id_map`` renamed to ``map_id``, the join key used by games."""
    return model.game_maps.select(
        F.col("id_map").alias("map_id"), "episode", "map_code", "map_name"
    )


def consenting_volunteers(model: Model) -> DataFrame:
    """Return the volunteers who gave consent, keyed by ``user_id``."""
    return model.volunteers.where("consent_given").withColumnRenamed("id", "user_id")


def enrolled_players(model: Model) -> DataFrame:
    """Return the players with a matching volunteer record, regardless of consent."""
    return model.players.join(
        model.volunteers.select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )


def score_totals(
    responses: DataFrame, answer_sheets: DataFrame, *group_columns: str
) -> DataFrame:
    """Count ``responses`` and ``scored`` responses, and compute ``score_sum``, per user and ``group_columns``."""
    aggs = {
        "responses": F.count("*"),
        "scored": F.count("score"),
        "score_sum": F.sum("score"),
    }
    sheet_totals = responses.groupBy("answer_id", *group_columns).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return (
        sheet_totals.join(answer_sheets.select("answer_id", "user_id"), "answer_id")
        .groupBy("user_id", *group_columns)
        .agg(*(F.sum(name).alias(name) for name in aggs))
    )


def subscale_totals(model: Model, questionnaire: str | None = None) -> DataFrame:
    """Compute ``score_totals`` per subscale for one questionnaire, or across all of them if none is given."""
    items = model.ux_items
    if questionnaire is not None:
        items = items.where(F.col("instrument_name") == questionnaire)
    responses = model.ux_responses.join(items.select("item_id", "subscale"), "item_id")
    return score_totals(responses, model.ux_answers, "subscale")


def respondent_means(model: Model, questionnaire: str) -> DataFrame:
    """Compute each consenting volunteer's mean score (``own_mean``) per scored subscale of a questionnaire."""
    totals = subscale_totals(model, questionnaire).where("scored > 0")
    means = totals.selectExpr("user_id", "subscale", "score_sum / scored AS own_mean")
    return means.join(consenting_volunteers(model), "user_id")
