"""Spatial aggregates per map. Samples without a matching participant and game are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.functions.geometry import cell_index
from ticscope.model import Model
from ticscope.operators.constraints import satisfies_rules
from ticscope.operators.graphs import connected_components
from ticscope.operators.grid import CELL_KEY, with_grid_cell
from ticscope.operators.histograms import histogram
from ticscope.operators.relational import join_aggregated
from ticscope.operators.sequences import with_shifted_columns
from ticscope.operators.trajectories import (
    MAX_GAP_TICS,
    SESSION_TRACK,
    steps,
    tics_between,
    trajectory_ends,
)
from ticscope.plans import links
from ticscope.plans.links import MAP_CELL_KEY
from ticscope.schema import CELL_SIZE, TELEMETRY
from ticscope.session import materialize
from ticscope.sources.tables import open_model

# Maps each pickup type to the telemetry column holding the player's current amount.
SUPPLIES = {"health": "salud", "armour": "armadura", "ammunition": "municion"}


def cell_dwell(
    model: Model, cell_size: float = CELL_SIZE, max_gap: int = MAX_GAP_TICS
) -> DataFrame:
    """Compute ``entries``, distinct ``visitors`` and ``dwell_tics`` per cell, independent of the sampling rate.

    A sample's dwell time is the interval to the next sample, or 0 if that exceeds ``max_gap``. Every
    visit ends exactly once, so entries are counted at exits and both metrics share one lead window.
    """
    lead_specs = {
        "next_tic": ("tic", 1),
        "next_x": ("pos_x", 1),
        "next_y": ("pos_y", 1),
    }
    samples = with_shifted_columns(
        SESSION_TRACK.points(model.telemetry),
        SESSION_TRACK.keys,
        SESSION_TRACK.path_order,
        lead_specs,
        ahead=True,
    )
    next_in_same_cell = (cell_index("next_x", cell_size) == F.col("cell_x")) & (
        cell_index("next_y", cell_size) == F.col("cell_y")
    )
    tics_to_next = tics_between("tic", "next_tic")
    session_totals = (
        with_grid_cell(samples, cell_size)
        .groupBy("participant_id", *CELL_KEY)
        .agg(
            (F.count("*") - F.count_if(next_in_same_cell)).alias("entries"),
            F.sum(F.when(tics_to_next <= max_gap, tics_to_next).otherwise(0)).alias(
                "tics"
            ),
        )
    )
    return (
        links.with_map(session_totals, model)
        .groupBy(*MAP_CELL_KEY)
        .agg(
            F.sum("entries").alias("entries"),
            F.count("*").alias("visitors"),
            F.sum("tics").alias("dwell_tics"),
        )
    )


def damage_heatmap(model: Model, cell_size: float = CELL_SIZE) -> DataFrame:
    """Compute sample count, damage, deaths and mean health per cell, excluding samples with out-of-range health."""
    samples = steps(
        model.telemetry.where("salud BETWEEN 0 AND 200"),
        previous={"health_before": "salud"},
    )
    health_lost = F.col("health_before") - F.col("salud")
    aggs = {
        "samples": F.count("*"),
        "damage": F.sum(F.greatest(health_lost, F.lit(0))),
        "deaths": F.count_if((F.col("salud") == 0) & (health_lost > 0)),
        "health": F.sum("salud"),
    }
    session_totals = (
        with_grid_cell(samples, cell_size)
        .groupBy("participant_id", *CELL_KEY)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    return (
        links.with_map(session_totals, model)
        .groupBy(*MAP_CELL_KEY)
        .agg(*(F.sum(name).alias(name) for name in aggs))
        .withColumn("mean_health", F.col("health") / F.col("samples"))
        .drop("health")
    )


def pickup_spots(
    model: Model, cell_size: float = CELL_SIZE, max_gap: int = MAX_GAP_TICS
) -> DataFrame:
    """Compute the pickup count, distinct ``collectors`` and total amount gained per cell and ``supply``.

    A pickup is an increase in a supply between consecutive samples, unless it occurs within the same
    tic, across a recording gap or on a respawn. Samples with out-of-range supply values are excluded.
    """
    valid_samples = model.telemetry.where(
        satisfies_rules(
            [rule for rule in TELEMETRY.rules if rule.column in SUPPLIES.values()]
        )
    )
    gains = (
        F.struct(
            F.lit(supply).alias("supply"),
            (F.col(column) - F.col(f"{supply}_before")).alias("gain"),
        )
        for supply, column in SUPPLIES.items()
    )
    samples = steps(
        valid_samples,
        previous={f"{supply}_before": column for supply, column in SUPPLIES.items()},
    )
    session_totals = (
        with_grid_cell(samples, cell_size)
        .where(
            F.col("elapsed").between(1, max_gap) & ~F.col("health_before").eqNullSafe(0)
        )
        .select("participant_id", *CELL_KEY, F.inline(F.array(*gains)))
        .where("gain > 0")
        .groupBy("participant_id", *CELL_KEY, "supply")
        .agg(F.count("*").alias("pickups"), F.sum("gain").alias("gained"))
    )
    return (
        links.with_map(session_totals, model)
        .groupBy(*MAP_CELL_KEY, "supply")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.count("*").alias("collectors"),
            F.sum("gained").alias("gained"),
        )
    )


def abandonment_hotspots(model: Model, cell_size: float = CELL_SIZE) -> DataFrame:
    """Count the sessions ending in each cell and their abandonment rate, for finished or abandoned games."""
    last_cells = with_grid_cell(
        trajectory_ends(model.telemetry), cell_size, "end_x", "end_y"
    )
    return (
        links.with_map(last_cells, model, "state")
        .where("state IN ('finished', 'abandoned')")
        .groupBy(*MAP_CELL_KEY)
        .agg(
            F.count("*").alias("endings"),
            F.count_if(F.col("state") == "abandoned").alias("abandoned"),
        )
        .withColumn("abandoned_share", F.col("abandoned") / F.col("endings"))
    )


def heatmap_zoom_levels(
    model: Model, base_cell_size: int = CELL_SIZE // 2, levels: int = 4
) -> DataFrame:
    """Compute sample counts and shares per cell, doubling ``base_cell_size`` at each zoom level.

    Samples are counted once on the finest grid, then rolled up to the coarser ones.
    """
    base_counts = materialize(links.count_samples_by_map_cell(model, base_cell_size))
    cells_by_level = base_counts.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))
    ).selectExpr(
        "map_id",
        f"shiftleft({base_cell_size}, level) AS cell_size",
        "shiftright(bigint(cell_x), level) AS cell_x",
        "shiftright(bigint(cell_y), level) AS cell_y",
        "visitas",
    )
    counts = cells_by_level.groupBy("map_id", "cell_size", *CELL_KEY).agg(
        F.sum("visitas").alias("visitas")
    )
    map_totals = base_counts.groupBy("map_id").agg(F.sum("visitas").alias("total"))
    return (
        join_aggregated(counts, map_totals, ["map_id"])
        .withColumn("share", F.col("visitas") / F.col("total"))
        .drop("total")
    )


def map_exploration(model: Model, cell_size: float = CELL_SIZE) -> DataFrame:
    """Compute distinct ``cells`` visited, coverage and rank per map and player.

    Coverage is relative to the cells visited by any player. Ranks are derived from a histogram of
    cell counts to avoid sorting all of a popular map's players in one partition.
    """
    visited_cells = materialize(
        links.count_samples_by_session_cell(model, cell_size)
        .select("player_id", *MAP_CELL_KEY)
        .distinct()
    )
    player_cell_counts = visited_cells.groupBy("map_id", "player_id").agg(
        F.count("*").alias("cells")
    )
    map_cell_counts = visited_cells.groupBy("map_id").agg(
        F.count_distinct(*CELL_KEY).alias("extent")
    )
    ranks = (
        histogram(player_cell_counts, ["map_id"], "cells")
        .join(map_cell_counts, "map_id")
        .selectExpr(
            "map_id",
            "cells",
            "cells / extent AS coverage",
            "size - up_to + 1 AS explorer_rank",
        )
    )
    return join_aggregated(player_cell_counts, ranks, ["map_id", "cells"]).select(
        "map_id", "player_id", "cells", "coverage", "explorer_rank"
    )


def hot_zones(model: Model, cell_size: float = CELL_SIZE) -> DataFrame:
    """Return the cells with a sample count above their map's mean, each labelled with its zone.

    A zone is a connected component of such cells that share a side. It is identified by its cell
    with the lowest x, then y.
    """

    def node_id(dx: int = 0, dy: int = 0) -> Column:
        return F.concat_ws(
            ",",
            F.col("cell_x").cast("long") + dx,
            F.col("cell_y").cast("long") + dy,
            "map_id",
        )

    cell_counts = materialize(links.count_samples_by_map_cell(model, cell_size))
    map_means = cell_counts.groupBy("map_id").agg(
        F.expr("sum(visitas) div count(*)").alias("whole_part_of_mean")
    )
    hot_cells = (
        join_aggregated(cell_counts, map_means, ["map_id"])
        .where("visitas > whole_part_of_mean")
        .select(*cell_counts.columns, node_id().alias("node"))
    )
    candidate_edges = hot_cells.select(
        F.col("node").alias("a"),
        F.explode(F.array(node_id(dx=1), node_id(dy=1))).alias("b"),
    )
    labelled_cells = materialize(
        connected_components(
            hot_cells,
            candidate_edges.join(hot_cells.select(F.col("node").alias("b")), "b"),
        )
    )
    zones = (
        labelled_cells.groupBy("component")
        .agg(
            F.min(F.struct(*CELL_KEY)).alias("corner"),
            F.count("*").alias("zone_cells"),
            F.sum("visitas").alias("zone_visitas"),
        )
        .selectExpr(
            "component",
            "corner.cell_x AS zone_x",
            "corner.cell_y AS zone_y",
            "zone_cells",
            "zone_visitas",
        )
    )
    return join_aggregated(labelled_cells, zones, ["component"]).drop(
        "component", "node"
    )


def run_cell_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Report entries, visitors and dwell time per cell."""
    return cell_dwell(open_model(spark, folder))


def run_damage_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Report damage taken and deaths per cell."""
    return damage_heatmap(open_model(spark, folder))


def run_pickup_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Report health, armour and ammunition pickups per cell."""
    return pickup_spots(open_model(spark, folder))


def run_abandonment_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Report the abandonment rate per map cell."""
    return abandonment_hotspots(open_model(spark, folder))


def run_heatmap_zoom_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Build each map's heatmap at four cell sizes."""
    return heatmap_zoom_levels(open_model(spark, folder))


def run_map_exploration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank players by their coverage of each map."""
    return map_exploration(open_model(spark, folder))


def run_hot_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group adjacent high-traffic cells into zones."""
    return hot_zones(open_model(spark, folder))
