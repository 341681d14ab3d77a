"""Gameplay feature extraction from telemetry samples.

Samples are first aggregated per session. The aggregates are additive, so the same features can be
computed at session, game, player or volunteer level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ticscope.operators.trajectories import MAX_GAP_TICS, is_jump, steps
from ticscope.schema import TICS_PER_SECOND

# Input columns required in addition to the trajectory columns.
MEASURES = ("salud", "municion")

# A *pair* is two consecutive samples of normal play: at most one second apart, with no position jump.
_TOTAL_EXPRESSIONS = {
    "samples": "count(*)",
    "pairs": "count_if(pair)",
    "dist": "sum(IF(pair, step, 0))",
    "tics": "sum(IF(pair, elapsed, 0))",
    "moving_tics": "sum(IF(pair AND step > 0, elapsed, 0))",
    "idle_pairs": "count_if(pair AND step = 0)",
    "hurt_pairs": "count_if(pair AND salud < salud_before)",
    "firing_pairs": "count_if(pair AND municion < municion_before)",
    "jumps": "count_if(jump)",
    "repeated_tics": "count_if(elapsed = 0)",
    "gaps": f"count_if(elapsed > {MAX_GAP_TICS})",
    "health_readings": "count_if(salud BETWEEN 0 AND 200)",
    "health": "sum(IF(salud BETWEEN 0 AND 200, salud, 0))",
}

# Maps each feature to its (numerator, denominator) aggregates.
_RATIO_FEATURES = {
    "speed": ("dist", "tics"),
    "moving_speed": ("dist", "moving_tics"),
    "idle_share": ("idle_pairs", "pairs"),
    "hurt_share": ("hurt_pairs", "pairs"),
    "hurt_rate": ("hurt_pairs", "tics"),
    "firing_rate": ("firing_pairs", "tics"),
    "sampling_interval": ("tics", "pairs"),
    "mean_health": ("health", "health_readings"),
    "jump_share": ("jumps", "samples"),
    "repeat_share": ("repeated_tics", "samples"),
    "gap_share": ("gaps", "samples"),
}

# Features that indicate skill. ``moved`` distinguishes slow players from those with no observed movement.
SKILL_FEATURES = [
    "moving_speed",
    "idle_share",
    "hurt_rate",
    "firing_rate",
    "sampling_interval",
    "mean_health",
    "moved",
]


def aggregate_sessions(samples: DataFrame) -> DataFrame:
    """Aggregate samples into additive totals, one row per ``participant_id``."""
    flagged_steps = steps(
        samples, previous={f"{name}_before": name for name in MEASURES}
    ).withColumns(
        {
            "jump": is_jump(),
            "pair": F.col("elapsed").between(1, TICS_PER_SECOND) & ~is_jump(),
        }
    )
    return flagged_steps.groupBy("participant_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in _TOTAL_EXPRESSIONS.items())
    )


def compute_play_features(sessions: GroupedData) -> DataFrame:
    """Compute ``samples``, ``pairs`` and all features from grouped ``aggregate_sessions`` output.

    Ratios with a zero denominator default to 0.
    """
    return sessions.agg(
        F.sum("samples").alias("samples"),
        F.sum("pairs").alias("pairs"),
        F.signum(F.sum("moving_tics")).alias("moved"),
        *(
            F.expr(
                f"zeroifnull(try_divide(sum({numerator}), sum({denominator}))) AS {name}"
            )
            for name, (numerator, denominator) in _RATIO_FEATURES.items()
        ),
    )
