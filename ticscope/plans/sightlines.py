"""Cell visibility based on player heading and field of view. Walls and height are ignored."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.model import Model
from ticscope.operators.grid import CELL_KEY, with_grid_cell
from ticscope.plans import links
from ticscope.plans.links import MAP_CELL_KEY
from ticscope.schema import CELL_SIZE
from ticscope.sources.tables import open_model

SIGHT_RANGE = 750.0
# Prevents floating-point error from excluding cells exactly on the field-of-view boundary.
FOV_TOLERANCE_DEGREES = 1e-6


def _offsets_in_range(radius: float) -> list[tuple[int, int]]:
    """Return the offsets of cells whose centre is within ``radius`` cells of some point in the current cell."""
    axis_offsets = range(-math.ceil(radius) - 1, math.ceil(radius) + 2)
    return [
        (x, y)
        for x in axis_offsets
        for y in axis_offsets
        if math.hypot(max(abs(x) - 0.5, 0), max(abs(y) - 0.5, 0)) <= radius
    ]


def _is_in_field_of_view(dx: Column, dy: Column) -> Column:
    """Check whether a direction is within a sample's field of view; null if the heading or FOV is invalid."""
    heading, fov = F.col("angulo"), F.col("fov")
    angle_diff = F.abs(F.pmod(F.degrees(F.atan2(dy, dx)) - heading + 180, 360) - 180)
    return F.when(
        (heading >= 0) & (heading < 360) & (fov > 0) & (fov <= 360),
        angle_diff <= fov / 2 + FOV_TOLERANCE_DEGREES,
    )


def sightline_coverage(
    model: Model, sight_range: float = SIGHT_RANGE, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Count ``views``, distinct ``viewers`` and occupying ``samples`` for each visible or occupied cell.

    A cell other than the sample's own is visible if its centre is within ``sight_range`` and the field of view.
    The few dozen candidate cells per sample are filtered and pre-aggregated per session before any shuffle.
    """
    offsets = _offsets_in_range(sight_range / cell_size)
    offset_array = F.array(
        *(F.struct(F.lit(x).alias("right"), F.lit(y).alias("up")) for x, y in offsets)
    )
    candidates = with_grid_cell(model.telemetry, cell_size).select(
        "*", F.inline(offset_array)
    )
    candidates = candidates.withColumns(
        {
            "cell_x": F.expr("bigint(cell_x) + `right`"),
            "cell_y": F.expr("bigint(cell_y) + up"),
        }
    )
    dx, dy = (
        (F.col(cell_col) + 0.5) * cell_size - F.col(pos_col)
        for cell_col, pos_col in zip(CELL_KEY, ("pos_x", "pos_y"))
    )
    is_current_cell = (F.col("right") == 0) & (F.col("up") == 0)
    session_counts = (
        candidates.where(
            is_current_cell
            | (dx * dx + dy * dy <= sight_range**2) & _is_in_field_of_view(dx, dy)
        )
        .groupBy("participant_id", *CELL_KEY)
        .agg(
            F.count_if(~is_current_cell).alias("views"),
            F.count_if(is_current_cell).alias("samples"),
        )
    )
    return (
        links.with_map(session_counts, model)
        .groupBy(*MAP_CELL_KEY)
        .agg(
            F.sum("views").alias("views"),
            F.count_if(F.col("views") > 0).alias("viewers"),
            F.sum("samples").alias("samples"),
        )
    )


def run_sightline_coverage(
    spark: SparkSession, folder: str, sight_range: float = SIGHT_RANGE
) -> DataFrame:
    """Return view and distinct viewer counts per cell, including cells that are never entered."""
    return sightline_coverage(open_model(spark, folder), sight_range)
