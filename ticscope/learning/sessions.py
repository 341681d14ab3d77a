"""Per-map route clustering and session anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticscope.functions.geometry import cell_label
from ticscope.learning.features import compute_play_features, aggregate_sessions
from ticscope.model import Model
from ticscope.operators.clustering import kmeans_by_group
from ticscope.operators.grid import CELL_KEY, find_cell_entries
from ticscope.operators.relational import join_aggregated
from ticscope.operators.sequences import with_running_total
from ticscope.operators.trajectories import SESSION_TRACK
from ticscope.plans import links
from ticscope.schema import CELL_SIZE
from ticscope.session import materialize
from ticscope.sources.tables import open_model

# Features used to detect bots, cheats and faulty loggers, each mapped to its minimum spread.
# Most sessions have no jumps, so without a floor a single jump would have an infinite z-score.
ANOMALY_FEATURES = {
    "moving_speed": 0.5,
    "idle_share": 0.05,
    "hurt_rate": 0.005,
    "firing_rate": 0.005,
    "jump_share": 0.015,
    "repeat_share": 0.02,
    "gap_share": 0.015,
}
ANOMALY_THRESHOLD = 4.0

# Session count at which a map's own quantiles and the global quantiles are weighted equally.
SHRINKAGE_PRIOR_SESSIONS = 20

# Short sessions are noisy, so their z-scores are shrunk. At this sample count, the variance is halved.
SHRINKAGE_PRIOR_SAMPLES = 20

# The quantiles that define the baseline, and the absolute z-score of the outer two
# under a normal distribution.
_QUANTILES = [0.05, 0.5, 0.95]
_OUTER_QUANTILE_Z_SCORE = 1.645


def score_movement_anomalies(
    model: Model, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each session by its distance from its map's baseline, using robust z-scores.

    Deviations from the median are scaled by the spread on the same side of it, because heavy combat
    is common and should not be flagged. The quantiles are robust to a few outliers.
    Per-map quantiles are shrunk towards the global ones, since a map with few sessions has no reliable
    baseline. ``map_weight``, the weight of the per-map quantiles, grows smoothly with the session count.
    ``main_feature`` is the largest contributor to the score, and ``main_deviation`` is its signed z-score.
    """
    features = compute_play_features(
        aggregate_sessions(model.telemetry).groupBy("participant_id")
    )
    sessions = materialize(
        links.with_map(features, model).select(
            "participant_id", "player_id", "map_id", "samples", *ANOMALY_FEATURES
        )
    )
    quantiles = F.struct(
        *(
            F.percentile_approx(name, _QUANTILES).alias(name)
            for name in ANOMALY_FEATURES
        )
    )
    map_weight = F.count("*") / (F.count("*") + SHRINKAGE_PRIOR_SESSIONS)

    def shrink_quantile(per_map: Column, pooled: Column) -> Column:
        return F.coalesce(pooled + F.col("map_weight") * (per_map - pooled), pooled)

    shrunk_quantiles = (
        F.zip_with(F.col("own")[name], F.col("pooled")[name], shrink_quantile).alias(
            name
        )
        for name in ANOMALY_FEATURES
    )
    baselines = (
        sessions.groupBy("map_id")
        .agg(quantiles.alias("own"), map_weight.alias("map_weight"))
        .withColumn("pooled", sessions.agg(quantiles).scalar())
        .select("map_id", "map_weight", F.struct(*shrunk_quantiles).alias("norm"))
    )

    def compute_z_score(name: str) -> Column:
        lower, median, upper = (F.col("norm")[name][i] for i in range(3))
        one_sided_range = F.when(F.col(name) > median, upper - median).otherwise(
            median - lower
        )
        spread = F.greatest(
            one_sided_range / _OUTER_QUANTILE_Z_SCORE, F.lit(ANOMALY_FEATURES[name])
        )
        shrinkage_factor = F.sqrt(
            F.col("samples") / (F.col("samples") + SHRINKAGE_PRIOR_SAMPLES)
        )
        return (F.col(name) - median) / spread * shrinkage_factor

    z_scores = {name: F.col(f"{name}_deviation") for name in ANOMALY_FEATURES}
    score = F.sqrt(sum(value * value for value in z_scores.values()))
    top_feature = F.greatest(
        *(
            F.struct(F.abs(value), F.lit(name).alias("name"), value.alias("value"))
            for name, value in z_scores.items()
        )
    )
    return (
        join_aggregated(sessions, baselines, ["map_id"])
        .withColumns(
            {f"{name}_deviation": compute_z_score(name) for name in ANOMALY_FEATURES}
        )
        .select(
            *sessions.columns,
            "map_weight",
            score.alias("anomaly_score"),
            (score > threshold).alias("anomalous"),
            top_feature["name"].alias("main_feature"),
            top_feature["value"].alias("main_deviation"),
        )
    )


def vectorize_routes(samples: DataFrame, num_waypoints: int) -> DataFrame:
    """Encode each trajectory as a ``vector`` of the mean cell x and y in each of ``num_waypoints`` equal segments.

    Segments are equal in cell visits rather than time, so the result is independent of speed, pauses and
    sampling rate. Every visit contributes; one that spans a segment boundary is split proportionally.
    """
    visits = materialize(find_cell_entries(samples).withColumn("one", F.lit(1)))
    numbered_visits = with_running_total(
        visits, SESSION_TRACK.keys, SESSION_TRACK.path_order, "one", "visit_no"
    )
    # Scale the route to ``num_visits * num_waypoints`` units so that visit and segment bounds are integers.
    num_visits = F.col("count")
    waypoint = F.col("waypoint")
    start = (F.col("visit_no") - 1) * num_waypoints
    end = F.col("visit_no") * num_waypoints
    overlap = F.least(end, (waypoint + 1) * num_visits) - F.greatest(
        start, waypoint * num_visits
    )
    means = [
        F.sum(F.when(waypoint == i, overlap * F.col(axis))) / num_visits
        for i in range(num_waypoints)
        for axis in CELL_KEY
    ]
    return (
        join_aggregated(
            numbered_visits,
            visits.groupBy("participant_id").count(),
            ["participant_id"],
        )
        .withColumn(
            "waypoint",
            F.explode(
                F.sequence(F.floor(start / num_visits), F.floor((end - 1) / num_visits))
            ),
        )
        .groupBy("participant_id", num_visits)
        .agg(F.array(*means).alias("vector"))
        .drop("count")
    )


def cluster_routes(
    model: Model, archetypes: int = 4, num_waypoints: int = 8
) -> DataFrame:
    """Cluster each map's sessions by route shape, and pick the session nearest each centroid as its representative.

    Returns one row per session. Archetypes are numbered from 1 in descending order of ``members``.
    ``deviation`` is the RMS distance of the session's waypoints from the centroid route, in map units,
    and ``typical_route`` lists the cells of the representative session's waypoints.
    """
    route_vectors = links.with_map(
        vectorize_routes(model.telemetry, num_waypoints), model
    ).select("map_id", "participant_id", "vector")
    sessions = materialize(
        kmeans_by_group(
            route_vectors, "map_id", "participant_id", 2 * num_waypoints, archetypes
        )
    )
    clusters = sessions.groupBy("map_id", "cluster").agg(
        F.count("*").alias("members"),
        F.min(F.struct("squared_distance", "participant_id", "vector")).alias(
            "typical"
        ),
    )
    representative = F.col("typical")
    waypoint_labels = [
        cell_label(
            *(
                F.round(representative["vector"][2 * i + axis]).cast("int")
                for axis in range(2)
            )
        )
        for i in range(num_waypoints)
    ]
    size_rank_window = Window.partitionBy("map_id").orderBy(
        F.desc("members"), representative["participant_id"]
    )
    cluster_summaries = clusters.select(
        "map_id",
        "cluster",
        F.row_number().over(size_rank_window).alias("archetype"),
        "members",
        representative["participant_id"].alias("typical_participant_id"),
        F.concat_ws(">", *waypoint_labels).alias("typical_route"),
    )
    return join_aggregated(sessions, cluster_summaries, ["map_id", "cluster"]).select(
        "map_id",
        "participant_id",
        "archetype",
        (F.sqrt(F.col("squared_distance") / num_waypoints) * CELL_SIZE).alias(
            "deviation"
        ),
        "members",
        "typical_participant_id",
        "typical_route",
    )


def run_movement_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each session against its map's baseline to detect bots, cheats and faulty loggers."""
    return score_movement_anomalies(open_model(spark, folder))


def run_route_archetypes(
    spark: SparkSession, folder: str, archetypes: int = 4
) -> DataFrame:
    """Cluster each map's sessions by route shape, and report a representative route for each cluster."""
    return cluster_routes(open_model(spark, folder), archetypes)
