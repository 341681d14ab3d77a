"""Cluster rows before writing to enable data skipping on selective reads.

Parquet stores min/max statistics for each column per row group and page. When rows are sorted
across files, these statistics act as an index. Every sort key ends with the row ID, so a skewed
session or cell is split across adjacent files instead of producing one oversized bucket or
partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from ticscope.functions.geometry import cell_label
from ticscope.operators.grid import CELL_KEY, with_grid_cell
from ticscope.operators.trajectories import SESSION_TRACK, Track
from ticscope.schema import CELL_SIZE
from ticscope.sources.warehouse import Transaction, Snapshot

_SOURCE_NOTE_PREFIX = "source of "


def clustered(
    rows: DataFrame, keys: Sequence[Column | str], files: int | None = None
) -> DataFrame:
    """Range-partition and sort ``rows`` by ``keys``. Spark picks the partition count unless ``files`` is set."""
    partitioned_df = (
        rows.repartitionByRange(files, *keys)
        if files
        else rows.repartitionByRange(*keys)
    )
    return partitioned_df.sortWithinPartitions(*keys)


def by_trajectory(
    samples: DataFrame, track: Track = SESSION_TRACK, files: int | None = None
) -> DataFrame:
    """Cluster samples by trajectory, in sample order within each trajectory."""
    return clustered(samples, [*track.keys, *track.sample_order], files)


def by_cell(
    samples: DataFrame,
    cell_size: float = CELL_SIZE,
    track: Track = SESSION_TRACK,
    files: int | None = None,
) -> DataFrame:
    """Add grid cell columns to the samples and cluster them by cell."""
    gridded_df = with_grid_cell(samples, cell_size, track.x, track.y)
    sorted_df = clustered(
        gridded_df.drop("celda"),
        [*CELL_KEY, *track.keys, track.clock, track.row_id],
        files,
    )
    return sorted_df.withColumn("celda", cell_label()).select(*gridded_df.columns)


@dataclass(frozen=True)
class Layout:
    """A sorted copy of a model table, stored as ``name`` along with the source table's fingerprint."""

    name: str
    table: str
    arrange: Callable[[DataFrame], DataFrame]

    def is_current(self, snapshot: Snapshot) -> bool:
        return self.name in snapshot and snapshot.notes.get(
            _SOURCE_NOTE_PREFIX + self.name
        ) == snapshot.fingerprint(self.table)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the sorted copy, falling back to the source table if the copy is missing or stale."""
        return (
            snapshot.read(self.name)
            if self.is_current(snapshot)
            else snapshot.model[self.table]
        )


def _sorted_copy(table: str, suffix: str, *keys: str) -> Layout:
    return Layout(f"{table}_by_{suffix}", table, partial(clustered, keys=keys))


BY_TRAJECTORY = Layout("telemetry_by_trajectory", "telemetry", by_trajectory)
BY_CELL = Layout("telemetry_by_cell", "telemetry", by_cell)
BY_PLAYER = _sorted_copy(
    "participants", "player", "player_id", "game_id", "participant_id"
)
BY_MAP = _sorted_copy("games", "map", "map_id", "game_id")
BY_USER = _sorted_copy("ux_answers", "user", "user_id", "answer_id")
LAYOUTS = (BY_TRAJECTORY, BY_CELL, BY_PLAYER, BY_MAP, BY_USER)


def store_layouts(
    change: Transaction, layouts: Sequence[Layout], source: Snapshot
) -> None:
    """Rebuild the layouts from the model in ``source``. They are redundant copies, so zstd is used to save space."""
    model = source.model
    change.notes.update(
        {
            _SOURCE_NOTE_PREFIX + layout.name: source.fingerprint(layout.table)
            for layout in layouts
        }
    )
    change.replace(
        {layout.name: layout.arrange(model[layout.table]) for layout in layouts},
        compression="zstd",
    )


def refresh_layouts(change: Transaction, layouts: Sequence[Layout] = LAYOUTS) -> None:
    """Rebuild only the layouts that are missing or stale."""
    store_layouts(
        change, [layout for layout in layouts if not layout.is_current(change)], change
    )
