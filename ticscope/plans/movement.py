"""Per-session trajectory analyses. Only telemetry is read, so unknown participants are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.operators.grid import CELL_KEY, with_grid_cell
from ticscope.operators.reshaping import resample, simplify
from ticscope.operators.trajectories import (
    MAX_GAP_TICS,
    MAX_SPEED,
    Track,
    is_jump,
    path_lengths,
    steps,
    segment_trajectories,
)
from ticscope.schema import CELL_SIZE, TICS_PER_SECOND
from ticscope.sources.tables import open_model


def session_summary(samples: DataFrame, cell_size: float = CELL_SIZE) -> DataFrame:
    """Compute sample count, duration, distance, speed, distinct cells and mean health per participant."""
    session_stats = (
        with_grid_cell(samples, cell_size)
        .groupBy("participant_id")
        .agg(
            F.count_distinct(*CELL_KEY).alias("cells"),
            F.avg("salud").alias("mean_health"),
        )
    )
    return (
        path_lengths(samples)
        .select(
            "participant_id",
            "samples",
            "tics",
            "dist",
            F.try_divide("dist", "tics").alias("speed"),
        )
        .join(session_stats, "participant_id")
    )


def tic_gap_segments(samples: DataFrame, max_gap: int = MAX_GAP_TICS) -> DataFrame:
    """Split trajectories at gaps longer than ``max_gap`` tics, so those gaps add no distance or duration."""
    segments = segment_trajectories(samples, F.col("elapsed") > max_gap)
    return segments.selectExpr(
        "participant_id",
        "stretch_no AS segment_no",
        "first_tic",
        "last_tic",
        "samples",
        "dist",
        "gap_before",
    )


def idle_spells(
    samples: DataFrame, min_tics: int = 3 * TICS_PER_SECOND, max_gap: int = MAX_GAP_TICS
) -> DataFrame:
    """Find periods of at least ``min_tics`` in which a participant was stationary, with no recording gaps."""
    idle_segments = segment_trajectories(
        samples,
        F.expr("pos_x <> px OR pos_y <> py") | (F.col("elapsed") > max_gap),
        min_tics,
    )
    return idle_segments.selectExpr(
        "participant_id",
        "first_tic",
        "last_tic",
        "start_x AS pos_x",
        "start_y AS pos_y",
        "samples",
    )


def impossible_moves(samples: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Find sessions with position jumps (e.g. respawns or cheats) and split their distance into jumped and walked."""
    exceeds_max_speed = is_jump(max_speed)
    step = F.col("step")
    return (
        steps(samples, by_id=False)
        .groupBy("participant_id")
        .agg(
            F.count(step).alias("steps"),
            F.count_if(exceeds_max_speed).alias("jumps"),
            F.min(F.when(exceeds_max_speed, F.col("tic"))).alias("first_jump_tic"),
            F.max(F.when(exceeds_max_speed, step)).alias("longest_jump"),
            F.sum(F.when(exceeds_max_speed, step)).alias("jump_dist"),
            F.zeroifnull(F.sum(F.when(~exceeds_max_speed, step))).alias("walked_dist"),
        )
        .where("jumps > 0")
    )


def run_step_distances(
    spark: SparkSession,
    folder: str,
    key: str = "participant_id",
    clock: str = "tic",
    x: str = "pos_x",
    y: str = "pos_y",
) -> DataFrame:
    """Report each sample's previous position and step distance."""
    sample_steps = steps(open_model(spark, folder).telemetry, Track([key], clock, x, y))
    return sample_steps.select("tel_id", key, clock, "px", "py", "step")


def run_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report path length, duration, speed and cells visited per session."""
    return session_summary(open_model(spark, folder).telemetry)


def run_tic_gap_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Split each recording into contiguous segments."""
    return tic_gap_segments(open_model(spark, folder).telemetry)


def run_idle_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position and time range of each idle period."""
    return idle_spells(open_model(spark, folder).telemetry)


def run_impossible_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Report sessions whose distance is inflated by position jumps."""
    return impossible_moves(open_model(spark, folder).telemetry)


def run_trajectory_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each trajectory to one position per second, regardless of its original sampling rate."""
    return resample(open_model(spark, folder).telemetry)


def run_trajectory_simplify(
    spark: SparkSession, folder: str, tolerance: float = 16.0
) -> DataFrame:
    """Simplify each trajectory to the samples needed to approximate it within a tolerance."""
    return simplify(open_model(spark, folder).telemetry, tolerance)
