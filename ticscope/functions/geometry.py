"""Column expressions for distances and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticscope.schema import CELL_SIZE


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def distance(
    x1: Column | str, y1: Column | str, x2: Column | str, y2: Column | str
) -> Column:
    """Return the 2D Euclidean distance between two points, or null if any coordinate is null."""
    dx = as_column(x2) - as_column(x1)
    dy = as_column(y2) - as_column(y1)
    return F.sqrt(dx * dx + dy * dy)


def cell_index(coordinate: Column | str, cell_size: float = CELL_SIZE) -> Column:
    """Return the grid cell index of a coordinate. By default, -0.5 maps to cell -1 and 250 to cell 1.

    The data model guarantees that indices fit in 32 bits at the default cell size; finer grids use 64.
    """
    return F.floor(as_column(coordinate) / cell_size).cast(
        "int" if cell_size >= CELL_SIZE else "long"
    )


def in_cell(
    coordinate: Column | str, index: int, cell_size: float = CELL_SIZE
) -> Column:
    """Check whether a coordinate lies in cell ``index``, allowing Parquet predicate pushdown.

    Spark pushes down range predicates but not ``floor``. The range is slightly wider than the cell,
    so boundary values are decided only by the exact check.
    """
    margin = cell_size / 1000
    in_range = as_column(coordinate).between(
        index * cell_size - margin, (index + 1) * cell_size + margin
    )
    return in_range & (F.floor(as_column(coordinate) / cell_size) == index)


def cell_label(
    cell_x: Column | str = "cell_x", cell_y: Column | str = "cell_y"
) -> Column:
    """Format a cell as a string such as ``(0,-2)``."""
    x = as_column(cell_x).cast("string")
    y = as_column(cell_y).cast("string")
    return F.concat(F.lit("("), x, F.lit(","), y, F.lit(")"))
