"""Step distances, path lengths and segmentation of trajectories.

Samples are ordered by clock, then position, then id. Distances are 2D and ignore time gaps.
A duplicate sample produces a step of length 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticscope.functions.geometry import as_column, distance
from ticscope.operators.sequences import (
    SLICE_COLUMN,
    with_running_total,
    with_shifted_columns,
    slice_long_sequences,
    slice_window,
)
from ticscope.schema import TICS_PER_SECOND
from ticscope.session import materialize

# Loggers sample at least once a second, so a gap of over two seconds means recording was interrupted.
MAX_GAP_TICS = 2 * TICS_PER_SECOND

# Maximum speed of a player on foot, in units per tic.
MAX_SPEED = 30


@dataclass(frozen=True)
class Track:
    """Names of the key, clock, position and row id columns of a trajectory table."""

    keys: Sequence[str] = ("participant_id",)
    clock: str = "tic"
    x: str = "pos_x"
    y: str = "pos_y"
    row_id: str = "tel_id"

    @property
    def path_order(self) -> list[str]:
        """Sort columns for calculations that depend only on position. Omits the row id to avoid shuffling it."""
        return [self.clock, self.x, self.y]

    @property
    def sample_order(self) -> list[str]:
        return [*self.path_order, self.row_id]

    def points(
        self, samples: DataFrame, *extra_columns: str, look_ahead: bool = True
    ) -> DataFrame:
        """Select the trajectory columns and ``extra_columns``, and split long trajectories into slices."""
        columns = [
            *self.keys,
            *self.sample_order,
            *extra_columns,
            *({SLICE_COLUMN} & set(samples.columns)),
        ]
        return slice_long_sequences(
            samples.select(*columns),
            self.keys,
            self.sample_order,
            look_ahead=look_ahead,
        )


SESSION_TRACK = Track()


def tics_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` as a long, since the difference of two 32-bit clock values can overflow an int."""
    return as_column(end).cast("long") - as_column(start)


def steps(
    samples: DataFrame,
    track: Track = SESSION_TRACK,
    previous: Mapping[str, str] | None = None,
    by_id: bool = True,
) -> DataFrame:
    """Return each sample with its previous position (``px``, ``py``), ``step`` distance and ``elapsed`` tics.

    All four are null for the first sample of a trajectory. ``previous`` defines additional lag
    columns, mapping output name to source column. Pass ``by_id=False`` to skip the row id
    tie-breaker when the order of samples with the same clock and position doesn't matter.
    """
    previous = previous or {}
    lag_sources = {
        "px": track.x,
        "py": track.y,
        "_previous_tic": track.clock,
        **previous,
    }
    lagged = with_shifted_columns(
        track.points(samples, *previous.values()),
        track.keys,
        track.sample_order if by_id else track.path_order,
        {name: (source, 1) for name, source in lag_sources.items()},
    )
    return lagged.withColumns(
        {
            "step": distance("px", "py", track.x, track.y),
            "elapsed": tics_between("_previous_tic", track.clock),
        }
    ).drop("_previous_tic")


def is_jump(max_speed: float = MAX_SPEED) -> Column:
    """Return a predicate for ``steps`` rows that exceed ``max_speed``. Zero elapsed time is treated as one tic."""
    return F.col("step") > F.greatest("elapsed", F.lit(1)) * max_speed


def tic_spans(samples: DataFrame, track: Track = SESSION_TRACK) -> DataFrame:
    """Compute ``samples``, ``first_tic``, ``last_tic`` and duration (``tics``) per trajectory, without sorting."""
    spans = samples.groupBy(*track.keys).agg(*_tic_span_aggs(track))
    return spans.withColumn("tics", tics_between("first_tic", "last_tic"))


def trajectory_ends(samples: DataFrame, track: Track = SESSION_TRACK) -> DataFrame:
    """Return each trajectory's sample count and the tic and position of its first and last samples."""
    point = F.struct(*track.path_order)
    endpoints = samples.groupBy(*track.keys).agg(
        F.count("*"), F.min(point).alias("first"), F.max(point).alias("last")
    )
    return endpoints.select(*endpoints.columns[:-2], "first.*", "last.*").toDF(
        *track.keys,
        "samples",
        "first_tic",
        "start_x",
        "start_y",
        "last_tic",
        "end_x",
        "end_y",
    )


def path_lengths(samples: DataFrame, track: Track = SESSION_TRACK) -> DataFrame:
    """Compute the ``tic_spans`` columns, path length and start and end positions per trajectory.

    ``dist`` is null for a single-sample trajectory. Samples are shuffled once, then aggregated to
    one row per slice before merging.
    """
    window = slice_window(track.keys, track.path_order)
    step = distance(
        F.lag(track.x).over(window), F.lag(track.y).over(window), track.x, track.y
    )
    sample_steps = track.points(samples).withColumns(
        {"_step": step, "_next_tic": F.lead(track.clock).over(window)}
    )
    partials = sample_steps.groupBy(*track.keys, SLICE_COLUMN).agg(
        *_tic_span_aggs(track),
        F.sum("_step").alias("dist"),
        *_position_aggs(track, "start", F.isnull("_step")),
        *_position_aggs(track, "end", F.isnull("_next_tic")),
    )
    return merge_path_summaries(partials, track.keys, SLICE_COLUMN)


def merge_path_summaries(
    partials: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge consecutive partial path summaries, adding the distance across each boundary.

    Input and output both use the ``path_lengths`` schema, so stored results can be merged again.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    boundary_step = distance(
        F.lag("end_x").over(window), F.lag("end_y").over(window), "start_x", "start_y"
    )
    return (
        partials.withColumn("_bridge", boundary_step)
        .withColumn(
            "dist", F.coalesce(F.col("dist") + F.col("_bridge"), "dist", "_bridge")
        )
        .groupBy(*keys)
        .agg(
            *_merge_tic_span_aggs(),
            *(F.min_by(name, order_by).alias(name) for name in ("start_x", "start_y")),
            *(F.max_by(name, order_by).alias(name) for name in ("end_x", "end_y")),
        )
        .withColumn("tics", tics_between("first_tic", "last_tic"))
    )


def segment_trajectories(
    samples: DataFrame,
    split_condition: Column,
    min_tics: int = 0,
    track: Track = SESSION_TRACK,
) -> DataFrame:
    """Split trajectories into segments and keep those lasting at least ``min_tics``.

    A new segment starts at every ``steps`` row that matches ``split_condition``. Each output row has
    ``samples``, ``dist`` (0 for a single sample), the first and last tic, the start position,
    a 1-based ``stretch_no``, and ``gap_before`` (tics since the previous sample).
    """
    window = slice_window(track.keys, track.path_order)
    is_start = F.col("_opens")
    flagged = steps(samples, track, by_id=False).withColumn(
        "_opens", F.isnull("step") | split_condition
    )
    lead_columns = {
        "_next_tic": F.lead(track.clock).over(window),
        "_closes": F.lead(is_start).over(window),
    }
    flagged = flagged.withColumns(
        {"_piece": F.count_if(is_start).over(window), **lead_columns}
    )
    if min_tics > 0:
        # Single-sample segments have zero duration. Drop them after numbering to avoid creating a group for each.
        flagged = flagged.where(
            "(_opens AND _closes AND _next_tic IS NOT NULL) IS NOT TRUE"
        )
    partials = flagged.groupBy(*track.keys, SLICE_COLUMN, "_piece").agg(
        *_tic_span_aggs(track),
        F.sum(F.when(is_start, 0.0).otherwise(F.col("step"))).alias("dist"),
        *_position_aggs(track, "start", is_start),
        F.max(F.when(is_start, F.col("elapsed"))).alias("gap_before"),
        F.max(F.when(F.isnull("_next_tic"), F.col("_piece")).otherwise(0)).alias(
            "_opened_in_slice"
        ),
    )
    # _piece 0 continues a segment from the previous slice. Always keep a slice's last partial segment:
    # it may continue in the next slice, and it holds the number of segments started in its own.
    meets_min_duration = tics_between("first_tic", "last_tic") >= min_tics
    partials = materialize(
        partials.where(
            meets_min_duration | (F.col("_piece") == F.col("_opened_in_slice"))
        )
    )
    return (
        with_running_total(
            partials, track.keys, ["_piece"], "_opened_in_slice", "_opened"
        )
        .groupBy(
            *track.keys,
            F.expr("_opened - _opened_in_slice + _piece").alias("stretch_no"),
        )
        .agg(
            *_merge_tic_span_aggs(),
            *(F.max(name).alias(name) for name in ("start_x", "start_y", "gap_before")),
        )
        .where(meets_min_duration)
    )


def _tic_span_aggs(track: Track) -> list[Column]:
    return [
        F.count("*").alias("samples"),
        F.min(track.clock).alias("first_tic"),
        F.max(track.clock).alias("last_tic"),
    ]


def _position_aggs(track: Track, prefix: str, condition: Column) -> list[Column]:
    """Build aggregates that extract the position of the single sample matching ``condition``."""
    return [
        F.max(F.when(condition, F.col(source))).alias(f"{prefix}_{axis}")
        for axis, source in zip("xy", (track.x, track.y))
    ]


def _merge_tic_span_aggs() -> list[Column]:
    agg_funcs = {"samples": F.sum, "dist": F.sum, "first_tic": F.min, "last_tic": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
