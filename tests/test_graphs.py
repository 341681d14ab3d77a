"""Tests comparing graph algorithms with reference solutions on graphs that span multiple partitions or tiles."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_rows_equal, run_named_query, collect_tuples
from ticscope.operators.graphs import (
    TiledGraph,
    connected_components,
    compute_shortest_path_costs,
    compute_pagerank,
)
from ticscope.plans.routes import run_cell_flow_rank

EDGE_SCHEMA = "map_id string, from_x int, from_y int, cell_x int, cell_y int"
NODE_SCHEMA = "map_id string, cell_x int, cell_y int"


def reference_pagerank(cells, edges, damping=0.85):
    index = {cell: i for i, cell in enumerate(cells)}
    link_matrix = np.zeros((len(cells), len(cells)))
    for src, dst, share in edges:
        link_matrix[index[src], index[dst]] = damping * share
    transition_matrix = link_matrix + (
        1 - link_matrix.sum(axis=1, keepdims=True)
    ) / len(cells)
    return dict(zip(cells, np.linalg.matrix_power(transition_matrix, 512)[0]))


def test_connected_components_finds_chain_star_and_isolated_nodes_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = [f"c{i:04}" for i in range(1500)]
    star = ["", *(f"s{i}" for i in range(700))]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star),
        ("x", "y"),
        ("y", "x"),
        ("self", "self"),
    ]
    expected = [chain, star, ["x", "y"], ["self"], ["alone"]]
    nodes = spark.createDataFrame(
        [(node,) for component in expected for node in component], "node string"
    )
    components = defaultdict(list)
    edges = spark.createDataFrame(edges, "a string, b string")
    for node, label in collect_tuples(
        connected_components(nodes, edges, edges_per_task=200)
    ):
        components[label].append(node)
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))


def test_pagerank_converges_to_stationary_distribution_across_tiles(spark):
    rng = random.Random(1)
    cells = [(x, y) for x in range(-3, 3) for y in range(2)]
    edges = [
        (src, dst, share)
        for src in cells[2:]
        for dst, share in zip(
            rng.sample([cell for cell in cells if cell != src], 2), (0.25, 0.75)
        )
    ]
    result = compute_pagerank(
        spark.createDataFrame(
            [("m", *cell) for cell in cells] + [("still", 0, 0)], NODE_SCHEMA
        ),
        spark.createDataFrame(
            [("m", *src, *dst, share) for src, dst, share in edges],
            f"{EDGE_SCHEMA}, share double",
        ),
        damping=0.5,
        tolerance=1e-3,
        tile_rows=25,
    )
    expected = {
        ("m", *cell): rank
        for cell, rank in reference_pagerank(cells, edges, 0.5).items()
    }
    assert {row[:3]: row[3] for row in collect_tuples(result)} == pytest.approx(
        {**expected, ("still", 0, 0): 1}, rel=1e-3
    )


def test_cell_flow_rank_matches_reference_pagerank_for_each_map(spark, awkward):
    cells = defaultdict(list)
    edges = defaultdict(list)
    for row in run_named_query(awkward, "map_cell_counts"):
        cells[row["map_id"]].append((row["cell_x"], row["cell_y"]))
    for row in run_named_query(awkward, "cell_transitions"):
        edges[row["map_id"]].append(
            ((row["from_x"], row["from_y"]), (row["to_x"], row["to_y"]), row["share"])
        )
    expected = {
        (name, *cell): rank
        for name in cells
        for cell, rank in reference_pagerank(cells[name], edges[name]).items()
    }
    assert {
        row[:3]: row[3] for row in collect_tuples(run_cell_flow_rank(spark, awkward))
    } == pytest.approx(expected, rel=1e-4)


def test_shortest_path_can_leave_and_reenter_tile(spark):
    edges = [
        (0, 1, 100),
        (0, 50, 1),
        (50, 51, 0),
        (51, 50, 0),
        (51, 1, 2),
        (1, 2, 2**33),
        (7, 0, 1),
    ]
    result = compute_shortest_path_costs(
        spark.createDataFrame([("m", 0, 0), ("bare", 4, 4)], NODE_SCHEMA),
        spark.createDataFrame(
            [("m", src, 0, dst, 0, cost) for src, dst, cost in edges],
            f"{EDGE_SCHEMA}, cost long",
        ),
        tile_rows=6,
    )
    costs = {0: 0, 50: 1, 51: 1, 1: 3, 2: 2**33 + 3}
    assert_rows_equal(
        result, [("bare", 4, 4, 0), *(("m", x, 0, cost) for x, cost in costs.items())]
    )


def test_tiled_graph_sizes_tiles_per_map_and_solves_only_seeded_tiles(spark):
    edges = [
        (name, x, 0, x + 1, 0, 1)
        for name, size in [("huge", 200), ("small", 20)]
        for x in range(size)
    ]
    seeds = spark.createDataFrame([("huge", 0, 0, 0)], f"{NODE_SCHEMA}, weight long")
    graph = TiledGraph(
        spark.createDataFrame(edges, f"{EDGE_SCHEMA}, weight long"), seeds, tile_rows=20
    )
    tile_sizes = dict(collect_tuples(graph.sides))
    assert tile_sizes["huge"] == 16 and tile_sizes["small"] > 2**32
    result = graph.solve(
        seeds, lambda rows: rows[["map_id", "cell_x", "cell_y", "from_x"]], "from_x int"
    )
    assert_rows_equal(
        result.select("map_id", "from_x").distinct(), [("huge", x) for x in range(8)]
    )
