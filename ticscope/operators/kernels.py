"""Python kernels that run inside Spark tasks, each on a bounded amount of data.

This module is pickled by value and shipped with the task, so executors need NumPy, pandas and
PyArrow but do not need this library installed.
"""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Batches per chunk in ``local_roots``: two million edges at the default Arrow batch size.
RANDOM_PIVOT_INTERVAL = 200


def thin_pieces(
    batches: Iterator[pa.RecordBatch], x: str, y: str, tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify consecutive polylines, each starting where ``_opens`` is true. A polyline may span batches."""

    def simplify_table(rows: pa.Table) -> list[pa.RecordBatch]:
        if not rows.num_rows:
            return []
        points = rows[x].to_numpy() + 1j * rows[y].to_numpy()
        is_start, depths, priorities = (
            rows[name].to_numpy() for name in ("_opens", "_depth", "_lot")
        )
        return rows.filter(
            douglas_peucker(points, is_start, tolerance, depths, priorities)
        ).to_batches()

    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        last_start = np.flatnonzero(rows["_opens"].to_numpy())[-1]
        yield from simplify_table(rows.slice(0, last_start))
        buffered = rows.slice(last_start).to_batches()
    if buffered:
        yield from simplify_table(pa.Table.from_batches(buffered))


def uses_random_pivot(depth: np.ndarray | int) -> np.ndarray | bool:
    """Return whether a segment at this depth splits at a random out-of-tolerance point instead of the farthest.

    On a zigzag or a spiral, the farthest point is always next to an endpoint. Without random pivots,
    such a path would take one pass per point. Typical paths never reach this depth.
    """
    return (depth >= 64) & (depth % 4 == 0)


def douglas_peucker(
    points: np.ndarray,
    is_start: np.ndarray,
    tolerance: float,
    depths: np.ndarray,
    priorities: np.ndarray,
) -> np.ndarray:
    """Return a mask of the points (complex numbers) to keep. Each pass splits all pending segments of all polylines.

    ``depths`` holds the split depth of each point's polyline, and ``priorities`` holds a random number per point.
    """
    keep = is_start | np.append(is_start[1:], True)
    pending, splits = np.flatnonzero(~keep), 0
    while pending.size:
        vertices = np.flatnonzero(keep)
        end_idx = np.searchsorted(vertices, pending)
        start = points[vertices[end_idx - 1]]
        chord = points[vertices[end_idx]] - start
        offset = points[pending] - start
        length_sq = chord.real**2 + chord.imag**2
        t = np.clip(
            (offset.real * chord.real + offset.imag * chord.imag)
            / np.where(length_sq > 0, length_sq, 1),
            0,
            1,
        )
        distance_sq = (offset.real - t * chord.real) ** 2 + (
            offset.imag - t * chord.imag
        ) ** 2
        score = np.where(
            uses_random_pivot(depths[pending] + splits),
            priorities[pending],
            distance_sq,
        )
        score = np.where(distance_sq > tolerance**2, score, -np.inf)

        new_segment = np.diff(end_idx, prepend=-1) > 0
        max_score = np.maximum.reduceat(score, np.flatnonzero(new_segment))[
            np.cumsum(new_segment) - 1
        ]
        pivots = np.flatnonzero((score == max_score) & (max_score > -np.inf))
        keep[pending[pivots[np.diff(end_idx[pivots], prepend=-1) > 0]]] = True
        pending = pending[(max_score > -np.inf) & ~keep[pending]]
        splits = splits + 1
    return keep


def local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the smallest node in its connected component, per bounded chunk of ``a``-``b`` edges."""
    while chunk := list(islice(batches, RANDOM_PIVOT_INTERVAL)):
        yield _find_component_roots(pd.concat(chunk))


def _find_component_roots(edges: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]), sort=True)
    return pd.DataFrame(
        {
            "node": nodes,
            "root": nodes[label_components(len(nodes), *np.split(codes, 2))],
        }
    )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each zero-indexed node with the smallest node in its connected component, given edges ``src``-``dst``."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def compute_conditional_means(
    scores: np.ndarray,
    models: np.ndarray,
    gaussians: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Return each entry's conditional mean given its row's other observed entries, under the row's Gaussian model."""
    expected = np.empty_like(scores)
    groups, group_ids = np.unique(
        np.column_stack([models, ~np.isnan(scores)]), axis=0, return_inverse=True
    )
    for group_id, (model, *pattern) in enumerate(groups):
        (means, covariance), observed, rows = (
            gaussians[model],
            np.flatnonzero(pattern),
            group_ids.ravel() == group_id,
        )
        precision = np.linalg.inv(covariance[np.ix_(observed, observed)])
        weights = precision @ covariance[observed]
        weights[:, observed] = np.eye(len(observed)) - precision / precision.diagonal()
        expected[rows] = (
            means + (scores[np.ix_(rows, observed)] - means[observed]) @ weights
        )
    return expected


def _index_cells(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return the distinct cells in one tile's edges, and each edge's origin and destination as indices into them."""
    endpoints = np.concatenate(
        [rows[["from_x", "from_y"]].to_numpy(), rows[["cell_x", "cell_y"]].to_numpy()]
    )
    cells, index = np.unique(endpoints, axis=0, return_inverse=True)
    cells_df = pd.DataFrame(
        {"map_id": rows["map_id"].iloc[0], "cell_x": cells[:, 0], "cell_y": cells[:, 1]}
    )
    return cells_df, *np.split(index.ravel(), 2)


def settle_flow(rows: pd.DataFrame) -> pd.DataFrame:
    """Iteratively solve ``visits = supply + flow along edges`` in one tile; seed rows hold each cell's supply.

    For a destination outside the tile, ``visits`` is the outflow to that cell.
    """
    cells, origin, destination = _index_cells(rows)
    is_seed = rows["seed"].to_numpy()
    weight = rows["weight"].to_numpy()
    supply = np.bincount(destination[is_seed], weight[is_seed], len(cells))
    origin = origin[~is_seed]
    destination = destination[~is_seed]
    weight = weight[~is_seed]
    visits, delta = supply, supply
    while delta.max() > 1e-10:
        delta = np.bincount(destination, delta[origin] * weight, len(cells))
        visits = visits + delta
    return cells.assign(visits=visits)


def cheapest_paths(rows: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra on one tile's edges; seed rows give the source cells and their initial costs."""
    cells, origin, destination = _index_cells(rows)
    queue = []
    adjacency = defaultdict(list)
    min_costs = {}
    for is_seed, start, end, cost in zip(
        rows["seed"], origin.tolist(), destination.tolist(), rows["weight"].tolist()
    ):
        (queue if is_seed else adjacency[start]).append((cost, end))
    heapq.heapify(queue)
    while queue:
        path_cost, cell = heapq.heappop(queue)
        if cell not in min_costs:
            min_costs[cell] = path_cost
            for cost, end in adjacency[cell]:
                heapq.heappush(queue, (path_cost + cost, end))
    return cells.iloc[list(min_costs)].assign(cost=list(min_costs.values()))
