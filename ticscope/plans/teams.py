"""Cooperation metrics: co-play groups and teammate proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticscope.functions.geometry import distance
from ticscope.functions.keys import hash_bucket
from ticscope.model import Model
from ticscope.operators.graphs import connected_components
from ticscope.operators.grid import CELL_KEY, with_grid_cell
from ticscope.operators.relational import (
    MEMBERS_PER_BLOCK,
    first_per_group,
    join_aggregated,
    join_cooccurring_members,
    fanout_join,
    estimate_fanout_partitions,
    rows_per_task,
    spread,
    union_all,
)
from ticscope.operators.sequences import PARTS_PER_TASK, clock_slice
from ticscope.operators.sieves import split_match_candidates
from ticscope.plans import links
from ticscope.plans.links import MAP_CELL_KEY
from ticscope.schema import CELL_SIZE, MAIN_QUESTIONNAIRE
from ticscope.session import materialize
from ticscope.sources.tables import open_model

_GAME_TIME_BUCKET_KEY = ["game_id", "stretch"]


def team_participants(model: Model) -> DataFrame:
    """Return the participants of games with at least two distinct players."""
    game_flags = model.participants.groupBy("game_id").agg(
        (F.min("player_id") != F.max("player_id")).alias("shared")
    )
    multiplayer = join_aggregated(
        model.participants, game_flags.where("shared"), ["game_id"]
    )
    return multiplayer.select("participant_id", "game_id", "player_id")


def _team_positions(
    samples: DataFrame, teams: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Deduplicate samples to the lowest position per game, tic and player. Only games in ``teams`` are sorted.

    If ``num_partitions`` is set, repartition by game and time bucket (``stretch``) and preserve that partitioning.
    """
    dedup_key = ["game_id", "tic", "player_id"]
    positions = samples.join(teams.hint("shuffle_hash"), "participant_id").select(
        *dedup_key, "pos_x", "pos_y"
    )
    if num_partitions:
        positions = positions.withColumn("stretch", clock_slice("tic")).repartition(
            num_partitions, *_GAME_TIME_BUCKET_KEY
        )
        dedup_key = [*_GAME_TIME_BUCKET_KEY, "tic", "player_id"]
    return first_per_group(positions, dedup_key, ["pos_x", "pos_y"])


def _time_bucket_sizes(samples: DataFrame, teams: DataFrame) -> DataFrame:
    """Count participants (``present``) and ``samples`` per game and time bucket. Solo games get a null game id."""
    sample_counts = samples.groupBy(
        "participant_id", clock_slice("tic").alias("stretch")
    ).count()
    counts_with_game = sample_counts.join(
        teams.hint("shuffle_hash"), "participant_id", "left"
    )
    return counts_with_game.groupBy(*_GAME_TIME_BUCKET_KEY).agg(
        F.count("*").alias("present"), F.sum("count").alias("samples")
    )


def _join_teammate_positions(samples: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the positions of every pair of teammates at the same tic.

    A single shuffle by game and time bucket serves both the deduplication and the self-join.
    Skewed games, with too many participants or samples in one bucket, are partitioned by tic instead.
    """
    bucket_sizes = materialize(_time_bucket_sizes(samples, teams))
    sample_count = bucket_sizes.agg(F.sum("samples")).first()[0] or 0
    is_oversized = (F.col("present") > MEMBERS_PER_BLOCK) | (
        F.col("samples") > rows_per_task(samples) / PARTS_PER_TASK
    )
    skewed_games = bucket_sizes.where(is_oversized & F.isnotnull("game_id")).select(
        "game_id"
    )

    def build_pairs(participants: DataFrame, skewed: bool) -> DataFrame:
        candidates, _ = split_match_candidates(samples, "participant_id", participants)
        positions = _team_positions(
            candidates,
            participants,
            None if skewed else estimate_fanout_partitions(samples, sample_count),
        )
        join_key = ["game_id", "tic"] if skewed else [*_GAME_TIME_BUCKET_KEY, "tic"]
        return join_cooccurring_members(
            positions, join_key, "player_id", size=sample_count, crowds=skewed
        ).drop("stretch")

    if skewed_games.isEmpty():
        return build_pairs(teams, skewed=False)
    skewed_pairs = build_pairs(
        teams.join(skewed_games, "game_id", "left_semi"), skewed=True
    )
    regular_teams = teams.join(skewed_games, "game_id", "left_anti")
    return (
        skewed_pairs
        if regular_teams.isEmpty()
        else skewed_pairs.unionByName(build_pairs(regular_teams, skewed=False))
    )


def teammate_proximity(model: Model, close_distance: float = CELL_SIZE) -> DataFrame:
    """Return co-occurrence counts and mean distance for each pair of players recorded at the same tic of a game."""
    pair_distance = distance("pos_x_a", "pos_y_a", "pos_x_b", "pos_y_b")
    return (
        _join_teammate_positions(model.telemetry, materialize(team_participants(model)))
        .groupBy(
            F.col("player_id_a").alias("player_a"),
            F.col("player_id_b").alias("player_b"),
        )
        .agg(
            F.count_distinct("game_id").alias("shared_games"),
            F.count("*").alias("shared_tics"),
            F.avg(pair_distance).alias("mean_distance"),
            F.count_if(pair_distance <= close_distance).alias("close_tics"),
        )
    )


def teammate_shared_cells(model: Model, cell_size: float = CELL_SIZE) -> DataFrame:
    """Count the tics and games in which teammates occupied each cell together, and the peak number of players."""
    occupancy_key = ["game_id", "tic", *CELL_KEY]
    player_cells = with_grid_cell(
        _team_positions(model.telemetry, team_participants(model)), cell_size
    ).select(*occupancy_key)
    shared_cells = (
        spread(player_cells, occupancy_key, model.telemetry.count())
        .groupBy(*occupancy_key)
        .count()
        .where("count > 1")
    )
    per_game = shared_cells.groupBy("game_id", *CELL_KEY).agg(
        F.count("*").alias("tics"), F.max("count").alias("peak")
    )
    return (
        per_game.join(model.games, "game_id")
        .groupBy(*MAP_CELL_KEY)
        .agg(
            F.sum("tics").alias("together_tics"),
            F.count("*").alias("shared_games"),
            F.max("peak").alias("peak_players"),
        )
    )


def teamwork_ux(
    model: Model, questionnaire: str = MAIN_QUESTIONNAIRE, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return consenting volunteers' mean scores by subscale and play style.

    ``together`` players share their cell with a teammate for at least half of their tics in multiplayer
    games, ``apart`` players for less than half, and ``solo`` players have joined games but have no such tics.
    """
    positions = with_grid_cell(
        _team_positions(model.telemetry, team_participants(model)), cell_size
    )
    shares_cell = F.count("*").over(Window.partitionBy("game_id", "tic", *CELL_KEY)) > 1
    tic_counts = (
        positions.withColumn("in_company", shares_cell)
        .groupBy("player_id")
        .agg(F.count("*").alias("tics"), F.count_if("in_company").alias("in_company"))
    )
    mostly_together = F.sum("in_company") * 2 >= F.sum("tics")
    play_styles = (
        model.players.join(
            model.participants.select("player_id").distinct(), "player_id"
        )
        .join(tic_counts, "player_id", "left")
        .groupBy("user_id")
        .agg(
            F.when(mostly_together, "together")
            .when(~mostly_together, "apart")
            .otherwise("solo")
            .alias("manner")
        )
    )
    return (
        links.respondent_means(model, questionnaire)
        .join(play_styles, "user_id")
        .groupBy("subscale", "manner")
        .agg(F.count("*").alias("respondents"), F.avg("own_mean").alias("mean_score"))
    )


def coplay_groups(model: Model) -> DataFrame:
    """Return each player's connected component in the co-play graph and their number of direct ``teammates``.

    The group id is the component's minimum player id. Each game links its players to a single one of them
    rather than pairwise, which yields the same components.
    """
    players = model.players.select("player_id")
    game_players = (
        model.participants.select("game_id", "player_id")
        .distinct()
        .join(players, "player_id")
    )
    rosters = game_players.groupBy("game_id").agg(
        F.count("*").alias("roster"), F.min("player_id").alias("host")
    )
    game_players = materialize(
        join_aggregated(game_players, rosters.where("roster > 1"), ["game_id"])
    )
    components = connected_components(
        players.withColumn("node", F.col("player_id")),
        game_players.selectExpr("player_id AS a", "host AS b"),
    )
    groups = components.groupBy("component").agg(
        F.min("player_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        join_aggregated(components, groups, ["component"])
        .join(_teammate_counts(game_players), "player_id", "left")
        .select(
            "player_id",
            "group_id",
            "group_size",
            F.zeroifnull("teammates").alias("teammates"),
        )
    )


def _teammate_counts(game_players: DataFrame) -> DataFrame:
    """Count each player's distinct teammates while generating as few pairs as possible.

    Players with identical sets of games are collapsed into a cohort (``circle``) whose size is its
    ``weight``. Teammates in a cohort's largest game are counted from the roster size. Only cohorts in
    its other games are enumerated, and they are added unless they are also in the largest game.
    """
    game_set_hash = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "game_id")).alias(half)
            for half in ("low", "high")
        )
    )
    player_cohorts = materialize(
        game_players.groupBy("player_id").agg(game_set_hash.alias("circle"))
    )
    representatives = player_cohorts.groupBy("circle").agg(
        F.min("player_id").alias("player_id"), F.count("*").alias("weight")
    )
    cohort_games = materialize(
        game_players.join(representatives, "player_id").select(
            "circle", "weight", "game_id", "roster"
        )
    )
    largest_games = first_per_group(
        cohort_games, ["circle"], [F.desc("roster"), "game_id"]
    ).selectExpr("circle", "game_id AS largest_game", "roster - 1 AS teammates")
    other_games = materialize(
        join_aggregated(cohort_games, largest_games, ["circle"]).where(
            "game_id <> largest_game"
        )
    )

    # Salt the join: hash each game's left-side cohorts into blocks and replicate the right side to every block.
    block_counts = materialize(
        other_games.groupBy("game_id").agg(
            F.ceil(F.count("*") / MEMBERS_PER_BLOCK).alias("blocks")
        )
    )
    salted = other_games.join(block_counts, "game_id").select(
        "game_id",
        hash_bucket(F.col("blocks"), "circle").alias("block"),
        "circle",
        "largest_game",
    )
    teammates = cohort_games.selectExpr("game_id", "circle AS mate", "weight")
    replicated = teammates.join(block_counts, "game_id").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    additional_teammates = (
        fanout_join(salted, replicated, ["game_id", "block"])
        .selectExpr("circle", "largest_game", "mate", "weight AS teammates")
        .distinct()
        .join(
            teammates.selectExpr("game_id AS largest_game", "mate"),
            ["largest_game", "mate"],
            "left_anti",
        )
    )
    partial_counts = union_all(
        df.select("circle", "teammates") for df in (largest_games, additional_teammates)
    )
    totals = partial_counts.groupBy("circle").agg(F.sum("teammates").alias("teammates"))
    return join_aggregated(player_cohorts, totals, ["circle"]).drop("circle")


def run_teammate_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Report how close each pair of players stays in their shared games."""
    return teammate_proximity(open_model(spark, folder))


def run_teammate_shared_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cells of each map that teammates occupy at the same time."""
    return teammate_shared_cells(open_model(spark, folder))


def run_teamwork_ux(
    spark: SparkSession, folder: str, questionnaire: str = MAIN_QUESTIONNAIRE
) -> DataFrame:
    """Compare questionnaire scores by whether players stay with their teammates."""
    return teamwork_ux(open_model(spark, folder), questionnaire)


def run_coplay_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of players connected, directly or transitively, by shared games."""
    return coplay_groups(open_model(spark, folder))
