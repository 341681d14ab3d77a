"""Spatial binning of samples into the square grid cells used by all hotspot analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticscope.functions.geometry import cell_index, cell_label
from ticscope.operators.sequences import SLICE_COLUMN
from ticscope.operators.trajectories import SESSION_TRACK, Track, steps
from ticscope.schema import CELL_SIZE

CELL_KEY = ["cell_x", "cell_y"]


def with_grid_cell(
    df: DataFrame, cell_size: float = CELL_SIZE, x: str = "pos_x", y: str = "pos_y"
) -> DataFrame:
    """Add each row's grid cell as ``cell_x``, ``cell_y`` and the label ``celda``."""
    binned = df.withColumns(
        {"cell_x": cell_index(x, cell_size), "cell_y": cell_index(y, cell_size)}
    )
    return binned.withColumn("celda", cell_label())


def find_cell_entries(
    samples: DataFrame, cell_size: float = CELL_SIZE, track: Track = SESSION_TRACK
) -> DataFrame:
    """Return the samples at which a trajectory enters a cell, with the previous cell as ``from_x``, ``from_y``.

    A trajectory's first sample counts as an entry with a null previous cell. The result remains
    sliced and ordered by ``track.path_order``.
    """
    binned = with_grid_cell(
        steps(samples, track, by_id=False), cell_size, track.x, track.y
    ).withColumns(
        {"from_x": cell_index("px", cell_size), "from_y": cell_index("py", cell_size)}
    )
    is_same_cell = F.col("from_x").eqNullSafe(F.col("cell_x")) & F.col(
        "from_y"
    ).eqNullSafe(F.col("cell_y"))
    return binned.where(~is_same_cell).select(
        *track.keys, SLICE_COLUMN, *track.path_order, "from_x", "from_y", *CELL_KEY
    )
