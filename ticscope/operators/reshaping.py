"""Trajectory resampling at fixed intervals and shape-preserving simplification."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticscope.operators.kernels import uses_random_pivot, thin_pieces
from ticscope.operators.relational import (
    broadcast_if_small,
    first_per_group,
    spread,
    union_all,
)
from ticscope.operators.sequences import (
    filter_split_rows,
    is_split,
    with_shifted_columns,
    slice_window,
)
from ticscope.operators.trajectories import SESSION_TRACK, Track, tics_between
from ticscope.schema import TICS_PER_SECOND
from ticscope.session import materialize, spool

# Maximum number of samples from one trajectory that a task simplifies at once.
SAMPLES_PER_CHUNK = 2**18


def resample(
    samples: DataFrame,
    every: int = TICS_PER_SECOND,
    max_gap: int = 10 * TICS_PER_SECOND,
    track: Track = SESSION_TRACK,
) -> DataFrame:
    """Return each trajectory's position at each multiple of ``every`` tics, with an ``interpolated`` flag.

    Samples with the same tic are deduplicated to the lowest position. Positions between two samples
    are linearly interpolated; gaps longer than ``max_gap`` are not filled.
    """
    segments = _build_interpolation_segments(samples, track)
    end_tic = F.col(track.clock)
    gap = tics_between("_from_tic", track.clock)
    first_step = F.ceil(
        F.when(gap <= max_gap, F.col("_from_tic") + 1).otherwise(end_tic) / every
    )
    last_step = F.floor(end_tic / every)
    steps = segments.where(first_step <= last_step).withColumn(
        "_beat", F.explode(F.sequence(first_step, last_step))
    )

    tic = (F.col("_beat") * every).cast("int")
    fraction = tics_between("_from_tic", tic) / gap
    positions = [
        F.when(tic == end_tic, F.col(end))
        .otherwise(F.col(start) + (F.col(end) - F.col(start)) * fraction)
        .alias(end)
        for start, end in (("_from_x", track.x), ("_from_y", track.y))
    ]
    return steps.select(
        *track.keys,
        tic.alias(track.clock),
        *positions,
        (tic != end_tic).alias("interpolated"),
    )


def _build_interpolation_segments(samples: DataFrame, track: Track) -> DataFrame:
    """Return the lowest position per tic, with the previous one as ``_from_tic``, ``_from_x`` and ``_from_y``.

    Only split trajectories are deduplicated before the shuffle, so that the correct position crosses
    each slice boundary. For the rest, a second window pass over the sorted rows is enough.
    """
    points = track.points(samples)
    deduplicated = first_per_group(
        filter_split_rows(points), [*track.keys, track.clock], [track.x, track.y]
    )
    lag_cols = dict(zip(("_from_tic", "_from_x", "_from_y"), track.path_order))
    shifts = {name: (source, 1) for name, source in lag_cols.items()}
    window = slice_window(track.keys, track.path_order)
    return (
        with_shifted_columns(
            points.where(~is_split()).unionByName(deduplicated),
            track.keys,
            track.path_order,
            shifts,
        )
        .where(~F.col("_from_tic").eqNullSafe(F.col(track.clock)))
        .withColumns(
            {
                name: F.coalesce(F.lag(source).over(window), name)
                for name, source in lag_cols.items()
            }
        )
    )


def simplify(
    samples: DataFrame,
    tolerance: float = 16.0,
    track: Track = SESSION_TRACK,
    piece_samples: int = SAMPLES_PER_CHUNK,
) -> DataFrame:
    """Simplify each trajectory to within ``tolerance`` using the Douglas-Peucker algorithm.

    Every dropped sample lies within ``tolerance`` of the segment between its retained neighbours.
    Trajectories longer than ``piece_samples`` are first split using Spark aggregations, at the same
    pivots a single task would choose, so the result does not depend on chunk size or configuration.
    """
    columns = [track.row_id, *track.keys, *track.path_order]
    segment_keys = [*track.keys, "_segment"]
    points = samples.select(*columns).withColumns(
        {
            "_segment": F.lit(0).cast("long"),
            "_depth": F.lit(0),
            "_lot": F.hash(track.row_id),
            "_copy": F.lit(False),
        }
    )
    chunks = []
    for depth in count():
        oversized = materialize(
            points.groupBy(*segment_keys).count().where(F.col("count") > piece_samples)
        )
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        chunks.append(points.join(oversized, segment_keys, "left_anti"))
        points = spool(
            _split_segments(
                points.join(oversized, segment_keys, "left_semi"),
                depth,
                tolerance,
                track,
            )
        )

    is_start = (
        F.row_number().over(
            Window.partitionBy(*segment_keys).orderBy(*track.sample_order)
        )
        == 1
    )
    flagged = spread(
        union_all([*chunks, points]), segment_keys, samples.count()
    ).withColumn("_opens", is_start)
    ordered = flagged.sortWithinPartitions(*segment_keys, *track.sample_order)
    simplified = ordered.mapInArrow(
        partial(thin_pieces, x=track.x, y=track.y, tolerance=tolerance), ordered.schema
    )
    return simplified.where("NOT _copy").select(*columns)


def _split_segments(
    points: DataFrame, depth: int, tolerance: float, track: Track
) -> DataFrame:
    """Split each segment at a pivot copied into the second half, or keep only its endpoints if within tolerance."""
    segment_keys = [*track.keys, "_segment"]
    point = F.struct(*track.sample_order)
    pivot = F.col("_pivot")
    endpoints = points.groupBy(*segment_keys).agg(
        F.min(point).alias("_start"), F.max(point).alias("_end")
    )
    with_endpoints = points.join(
        broadcast_if_small(materialize(endpoints)), segment_keys
    )
    distance_sq = _squared_deviation(F.col("_start"), F.col("_end"), track)
    score = F.col("_lot").cast("double") if uses_random_pivot(depth) else distance_sq
    pivot_candidates = with_endpoints.where(distance_sq > tolerance**2).groupBy(
        *segment_keys
    )
    pivots = materialize(
        pivot_candidates.agg(F.min_by(point, F.struct(-score, point)).alias("_pivot"))
    )
    halves = F.array(
        F.when(pivot.isNull() | (point <= pivot), 0), F.when(point >= pivot, 1)
    )
    return (
        with_endpoints.join(broadcast_if_small(pivots), segment_keys, "left")
        .where(
            pivot.isNotNull() | (point == F.col("_start")) | (point == F.col("_end"))
        )
        .withColumn("_half", F.explode(F.array_compact(halves)))
        .withColumns(
            {
                "_segment": F.xxhash64("_segment", "_half"),
                "_depth": F.lit(depth + 1),
                "_copy": F.col("_copy") | (F.col("_half") == 1) & (point == pivot),
            }
        )
        .select(*points.columns)
    )


def _squared_deviation(start: Column, end: Column, track: Track) -> Column:
    """Return the squared distance from a sample to the segment between ``start`` and ``end``."""
    dx, dy = (end[axis] - start[axis] for axis in (track.x, track.y))
    x, y = (F.col(axis) - start[axis] for axis in (track.x, track.y))
    t = F.least(
        F.greatest(F.try_divide(x * dx + y * dy, dx * dx + dy * dy), F.lit(0.0)),
        F.lit(1.0),
    )
    return (x - t * dx) * (x - t * dx) + (y - t * dy) * (y - t * dy)
