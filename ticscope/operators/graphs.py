"""Iterative graph algorithms that run to convergence, checkpointing after each iteration.

Instead of advancing one hop per iteration, as a join would, each task fully solves a bounded
subgraph. Only updates that cross subgraph boundaries are left for the next iteration.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticscope.operators import kernels
from ticscope.operators.relational import broadcast_if_small, join_aggregated, union_all
from ticscope.session import materialize

NODE_KEY = ["map_id", "cell_x", "cell_y"]
TILE_KEY = ["map_id", "tile_x", "tile_y"]

EDGES_PER_TASK = 100_000
MAX_ROWS_PER_TILE = 1_000_000

_SHUFFLE_DIGITS = 8
# Candidate tile side lengths, in cells. The largest is wider than any map.
_CANDIDATE_TILE_SIZES = [4**power for power in range(18)]


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` column to ``nodes`` that identifies each node's connected component.

    Nodes are strings or numbers in the ``node`` column; edges are undirected, between ``a`` and ``b``.
    Each task contracts every local component to its minimum node. When a node gets different roots
    in different tasks, those roots are linked by new edges, which form a smaller graph that needs
    fewer tasks in the next iteration. Nodes are ordered by hash, so long chains contract as fast as
    randomly ordered ones.
    """

    def prefix_with_hash(column: str) -> Column:
        node_id = F.col(column).cast("string")
        return F.concat(F.substring(F.md5(node_id), 1, _SHUFFLE_DIGITS), node_id)

    remaining_edges = edges.where("a <> b").select(
        prefix_with_hash("a").alias("a"), prefix_with_hash("b").alias("b")
    )
    levels = []
    while True:
        remaining_edges = materialize(remaining_edges.distinct())
        # Sort so that batches are deterministic across task retries.
        partitioned_edges = remaining_edges.coalesce(
            1 + remaining_edges.count() // edges_per_task
        ).sortWithinPartitions("a", "b")
        roots = partitioned_edges.mapInPandas(
            kernels.local_roots, "node string, root string"
        )
        level = materialize(
            roots.groupBy("node").agg(F.collect_set("root").alias("one_root_per_lot"))
        )
        min_root = F.array_min("one_root_per_lot")
        levels.append(level.select("node", min_root.alias("component")))
        remaining_edges = level.select(
            min_root.alias("a"),
            F.explode(F.array_remove("one_root_per_lot", min_root)).alias("b"),
        )
        if remaining_edges.isEmpty():
            break

    def relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
        joined = df.join(labels.toDF("component", "_merged"), "component", "left")
        return joined.withColumn(
            "component", F.coalesce("_merged", "component")
        ).select(*df.columns)

    labels = levels.pop()
    for level in reversed(levels):
        labels = materialize(relabel(level, labels))
    return relabel(nodes.withColumn("component", prefix_with_hash("node")), labels)


def _tile_coordinates(x: str, y: str) -> dict[str, Column]:
    """Return the coordinates of a cell's tile. Tiles are ``side`` cells wide, with one centred on the origin."""
    return {
        tile_col: F.floor(F.col(cell_col) / F.col("side") + 0.5)
        for tile_col, cell_col in zip(TILE_KEY[1:], (x, y))
    }


def _to_self_loops(seeds: DataFrame) -> DataFrame:
    return seeds.select(
        *NODE_KEY,
        F.col("cell_x").alias("from_x"),
        F.col("cell_y").alias("from_y"),
        "weight",
    )


def _choose_tile_sizes(edges: DataFrame, tile_rows: int) -> DataFrame:
    """Choose each map's tile ``side``. All candidates are evaluated at once, only for maps that exceed one tile."""
    single_tile_size = F.when(
        F.count("*") <= tile_rows, _CANDIDATE_TILE_SIZES[-1]
    ).alias("side")
    tile_sizes = materialize(edges.groupBy("map_id").agg(single_tile_size))
    if (large_maps := tile_sizes.where("side IS NULL")).isEmpty():
        return tile_sizes
    max_rows_by_size = (
        edges.groupBy("map_id", "from_x", "from_y")
        .count()
        .join(large_maps, "map_id", "left_semi")
        .withColumn("side", F.explode(F.lit(_CANDIDATE_TILE_SIZES)))
        .withColumns(_tile_coordinates("from_x", "from_y"))
        .groupBy(*TILE_KEY, "side")
        .agg(F.sum("count").alias("rows"))
        .groupBy("map_id", "side")
        .agg(F.max("rows").alias("rows"))
    )
    max_tile_size = F.max(
        F.when(F.col("rows") <= tile_rows, F.col("side")).otherwise(1)
    ).alias("side")
    return materialize(
        max_rows_by_size.groupBy("map_id")
        .agg(max_tile_size)
        .unionByName(tile_sizes.where("side IS NOT NULL"))
    )


class TiledGraph:
    """The weighted ``edges`` of all maps, partitioned by the tile of their source cell.

    Each map uses the largest square tile size at which no tile has more than ``tile_rows`` edges and
    ``seeds`` combined, falling back to single cells. Sizes are chosen per map, so a small enough map
    is always a single tile.
    """

    def __init__(self, edges: DataFrame, seeds: DataFrame, tile_rows: int):
        self._edges = materialize(edges.select(*NODE_KEY, "from_x", "from_y", "weight"))
        self.sides = broadcast_if_small(
            _choose_tile_sizes(
                self._edges.unionByName(_to_self_loops(seeds)), tile_rows
            )
        )

    def solve(
        self,
        seeds: DataFrame,
        solver: Callable[[pd.DataFrame], pd.DataFrame],
        result_schema: str,
    ) -> DataFrame:
        """Run ``solver`` on the seeds and edges of each seeded tile. ``home`` flags results for cells in that tile."""

        def assign_tiles(df: DataFrame, is_seed: bool) -> DataFrame:
            return df.join(self.sides, "map_id").withColumns(
                {**_tile_coordinates("from_x", "from_y"), "seed": F.lit(is_seed)}
            )

        def solve_tile(tile: pd.DataFrame) -> pd.DataFrame:
            return solver(tile).assign(
                **{name: tile[name].iloc[0] for name in ("tile_x", "tile_y", "side")}
            )

        seeds = assign_tiles(_to_self_loops(seeds), True)
        edges = assign_tiles(self._edges, False).join(
            broadcast_if_small(seeds.select(*TILE_KEY).distinct()),
            TILE_KEY,
            "left_semi",
        )
        output_schema = f"map_id string, cell_x int, cell_y int, {result_schema}, tile_x long, tile_y long, side long"
        tile_results = (
            edges.unionByName(seeds)
            .groupBy(*TILE_KEY)
            .applyInPandas(solve_tile, output_schema)
        )
        cell_tile_x, cell_tile_y = _tile_coordinates("cell_x", "cell_y").values()
        return tile_results.withColumn(
            "home", (cell_tile_x == F.col("tile_x")) & (cell_tile_y == F.col("tile_y"))
        )


def compute_pagerank(
    cells: DataFrame,
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    tile_rows: int = MAX_ROWS_PER_TILE,
) -> DataFrame:
    """Compute PageRank per map: the ``share`` of time a random walk spends in each of ``cells``.

    ``transitions`` are edges from ``from_x``, ``from_y`` to a cell, weighted by their ``share`` of the
    source cell's traffic. Ranks are proportional to the visit counts of walks that start once in every
    cell and continue with probability ``damping``. Each iteration propagates the walks to the tile
    boundary and carries the residual weight over to the next. Iteration stops when no cell's residual
    exceeds ``tolerance``, which bounds the relative error of every rank.
    """
    residuals = cells.select(*NODE_KEY, F.lit(1.0).alias("weight"))
    is_local = F.col("home")
    exceeds_tolerance = F.col("weight") > tolerance
    graph = TiledGraph(
        transitions.withColumn("weight", F.col("share") * damping), residuals, tile_rows
    )
    visits = []
    while True:
        tile_results = materialize(
            graph.solve(
                residuals.where(exceeds_tolerance), kernels.settle_flow, "visits double"
            )
        )
        visits.append(tile_results.where(is_local))
        cross_tile_flow = tile_results.where(~is_local).select(
            *NODE_KEY, F.col("visits").alias("weight")
        )
        pending_flow = cross_tile_flow.unionByName(residuals.where(~exceeds_tolerance))
        residuals = materialize(
            pending_flow.groupBy(*NODE_KEY).agg(F.sum("weight").alias("weight"))
        )
        if residuals.where(exceeds_tolerance).isEmpty():
            break
    cell_visits = (
        union_all(visits).groupBy(*NODE_KEY).agg(F.sum("visits").alias("visits"))
    )
    map_totals = cell_visits.groupBy("map_id").agg(F.sum("visits").alias("total"))
    return join_aggregated(cell_visits, map_totals, ["map_id"]).select(
        *NODE_KEY, (F.col("visits") / F.col("total")).alias("share")
    )


def compute_shortest_path_costs(
    start_cells: DataFrame, edges: DataFrame, tile_rows: int = MAX_ROWS_PER_TILE
) -> DataFrame:
    """Compute the minimum total ``cost`` from each map's ``start_cells`` to every cell reachable via ``edges``.

    Edges lead from ``from_x``, ``from_y`` to a cell and have a non-negative integer ``cost``. A tile is
    searched again only when another tile finds a cheaper path into it.
    """
    frontier = start_cells.select(*NODE_KEY, F.lit(0).cast("long").alias("weight"))
    best_costs = None
    graph = TiledGraph(
        edges.withColumn("weight", F.col("cost").cast("long")), frontier, tile_rows
    )
    while True:
        candidates = graph.solve(frontier, kernels.cheapest_paths, "cost long").select(
            *NODE_KEY, "cost", "home"
        )
        if best_costs is not None:
            candidates = candidates.unionByName(
                best_costs.select(*NODE_KEY, "cost", F.lit(True).alias("home"))
            )
        min_searched_cost = F.min(F.when(F.col("home"), F.col("cost")))
        best_costs = materialize(
            candidates.groupBy(*NODE_KEY).agg(
                F.min("cost").alias("cost"),
                F.min("cost").eqNullSafe(min_searched_cost).alias("searched"),
            )
        )
        frontier = best_costs.where("NOT searched").select(
            *NODE_KEY, F.col("cost").alias("weight")
        )
        if frontier.isEmpty():
            return best_costs.drop("searched")
