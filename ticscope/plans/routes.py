"""Cell transition and route analysis for each map.

A *move* is a pair of consecutive samples in different cells, regardless of the distance or time between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.functions.geometry import cell_label
from ticscope.model import Model
from ticscope.operators.graphs import compute_shortest_path_costs, compute_pagerank
from ticscope.operators.grid import CELL_KEY, find_cell_entries
from ticscope.operators.histograms import histogram, lower_median
from ticscope.operators.relational import first_per_group, join_aggregated
from ticscope.operators.sequences import with_shifted_columns
from ticscope.operators.similarity import find_similar_sets
from ticscope.operators.trajectories import SESSION_TRACK, tics_between
from ticscope.plans import links
from ticscope.plans.links import MAP_CELL_KEY
from ticscope.session import materialize
from ticscope.sources.tables import open_model

ORIGIN_KEY = ["from_x", "from_y"]


def _entry_counts(model: Model) -> DataFrame:
    """Count ``moves`` and ``movers`` per map, origin and destination. A session's first sample has a null origin."""
    session_counts = (
        find_cell_entries(model.telemetry)
        .groupBy("participant_id", *ORIGIN_KEY, *CELL_KEY)
        .count()
    )
    return materialize(
        links.with_map(session_counts, model)
        .groupBy(*MAP_CELL_KEY, *ORIGIN_KEY)
        .agg(F.sum("count").alias("moves"), F.count("*").alias("movers"))
    )


def _with_shares(entry_counts: DataFrame) -> DataFrame:
    transitions = entry_counts.where("from_x IS NOT NULL")
    origin_totals = transitions.groupBy("map_id", *ORIGIN_KEY).agg(
        F.sum("moves").alias("departures")
    )
    return join_aggregated(
        transitions, origin_totals, ["map_id", *ORIGIN_KEY]
    ).withColumn("share", F.col("moves") / F.col("departures"))


def cell_transitions(model: Model) -> DataFrame:
    """Return ``moves``, distinct ``movers`` and transition probability (``share``) per map, origin and destination."""
    return _with_shares(_entry_counts(model)).selectExpr(
        "map_id",
        *ORIGIN_KEY,
        "cell_x AS to_x",
        "cell_y AS to_y",
        "moves",
        "movers",
        "share",
    )


def cell_flow_rank(model: Model, damping: float = 0.85) -> DataFrame:
    """Compute each occupied cell's PageRank over the graph of observed transitions."""
    entry_counts = _entry_counts(model)
    ranks = compute_pagerank(
        entry_counts.select(*MAP_CELL_KEY).distinct(),
        _with_shares(entry_counts),
        damping,
    )
    return ranks.withColumnRenamed("share", "flow_rank")


def frequent_routes(
    model: Model,
    lengths: Sequence[int] = (3, 4, 5),
    min_support: int = 2,
    support_divisor: int = 20,
) -> DataFrame:
    """Find cell sequences shared by at least ``min_support`` and ``1 / support_divisor`` of a map's participants."""
    lag_specs = {
        f"back_{offset}": ("back_0", offset) for offset in range(1, max(lengths))
    }
    visits = materialize(
        find_cell_entries(model.telemetry)
        .withColumn("back_0", cell_label())
        .drop(*ORIGIN_KEY, *CELL_KEY)
    )
    ngram_exprs = [
        F.struct(
            F.concat_ws(
                ">", *(f"back_{offset}" for offset in reversed(range(length)))
            ).alias("route"),
            F.when(F.col(f"back_{length - 1}").isNotNull(), length).alias("cells"),
        )
        for length in lengths
    ]
    session_routes = (
        with_shifted_columns(
            visits, SESSION_TRACK.keys, SESSION_TRACK.path_order, lag_specs
        )
        .select("participant_id", F.inline(F.array(*ngram_exprs)))
        .where("cells IS NOT NULL")
        .distinct()
    )
    support = (
        links.with_map(session_routes, model)
        .groupBy("map_id", "route", "cells")
        .agg(F.count("*").alias("support"))
    )
    participant_counts = (
        links.with_map(visits.select("participant_id").distinct(), model)
        .groupBy("map_id")
        .count()
    )
    is_frequent = (F.col("support") >= min_support) & (
        F.col("support") * support_divisor >= F.col("count")
    )
    return (
        join_aggregated(support, participant_counts, ["map_id"])
        .where(is_frequent)
        .drop("count")
    )


def fastest_routes(model: Model) -> DataFrame:
    """Compute shortest-path ``travel_tics`` from each map's most common start cell to every occupied cell.

    An edge connects two adjacent cells that a participant entered consecutively, weighted by the
    median time between the two entries. The result is null for unreachable cells.
    """
    visits = materialize(find_cell_entries(model.telemetry))
    lagged_visits = with_shifted_columns(
        visits,
        SESSION_TRACK.keys,
        SESSION_TRACK.path_order,
        {"entered_origin": ("tic", 1)},
    )
    is_adjacent = F.expr(
        "abs(bigint(cell_x) - from_x) <= 1 AND abs(bigint(cell_y) - from_y) <= 1"
    )
    transitions = links.with_map(
        lagged_visits.where(is_adjacent).withColumn(
            "tics", tics_between("entered_origin", "tic")
        ),
        model,
    )
    edge_keys = [*MAP_CELL_KEY, *ORIGIN_KEY]
    edges = (
        histogram(transitions, edge_keys, "tics")
        .groupBy(*edge_keys)
        .agg(lower_median("tics").alias("cost"))
    )

    session_cells = visits.groupBy("participant_id", *CELL_KEY).agg(
        F.count_if(F.isnull("from_x")).alias("starts")
    )
    cells = materialize(
        links.with_map(session_cells, model)
        .groupBy(*MAP_CELL_KEY)
        .agg(F.sum("starts").alias("starts"))
    )
    start_cells = first_per_group(cells, ["map_id"], [F.desc("starts"), *CELL_KEY])
    return cells.join(
        compute_shortest_path_costs(start_cells, edges), MAP_CELL_KEY, "left"
    ).select(*MAP_CELL_KEY, F.col("cost").alias("travel_tics"))


def similar_routes(
    model: Model, threshold: float = 0.8, min_cells: int = 5
) -> DataFrame:
    """Match each session to another player's on the same map with visited-cell Jaccard similarity >= ``threshold``."""
    session_cells = links.count_samples_by_session_cell(model).selectExpr(
        "participant_id AS set_id",
        "map_id AS group",
        "player_id AS owner",
        "struct(cell_x, cell_y) AS element",
    )
    return find_similar_sets(session_cells, threshold, min_cells).withColumnRenamed(
        "set_id", "participant_id"
    )


def run_cell_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return cell-to-cell transition counts and probabilities for each map."""
    return cell_transitions(open_model(spark, folder))


def run_cell_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PageRank of each map's cells based on player movement."""
    return cell_flow_rank(open_model(spark, folder))


def run_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequently traversed sequences of three to five cells."""
    return frequent_routes(open_model(spark, folder))


def run_fastest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return typical travel times from each map's start cell to all its occupied cells."""
    return fastest_routes(open_model(spark, folder))


def run_similar_routes(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Match each session to another player's session that visited a similar set of cells."""
    return similar_routes(open_model(spark, folder), threshold)
