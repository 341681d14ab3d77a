"""K-means clustering of many groups in parallel. Spark ML can only fit one group at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticscope.functions.keys import hash_bucket
from ticscope.session import materialize

# Broadcast centroids up to this total number of coordinates (about 8 MB); use a shuffle join above it.
MAX_BROADCAST_COORDINATES = 1_000_000

_RANDOM_RESOLUTION = 2**40
_CENTRE_DIGITS = 9
_ROUNDING_ERROR = 1e-12


def kmeans_by_group(
    points: DataFrame,
    group_col: str,
    key_col: str,
    num_dimensions: int,
    num_clusters: int,
) -> DataFrame:
    """Add each point's ``cluster`` within its group and its ``squared_distance`` to that cluster's centroid.

    ``points`` must have the array column ``vector``. Centroids are initialised as in k-means++, using a
    hash of ``key_col`` for sampling, and refined until convergence. Each group stops iterating as soon as
    it converges, so results are independent across groups. A group with fewer than ``num_clusters``
    distinct points gets fewer clusters.
    """
    points = materialize(points)
    centroids = materialize(
        points.groupBy(group_col).agg(
            F.array(F.min_by("vector", F.xxhash64(key_col))).alias("centres")
        )
    )
    can_broadcast = (
        centroids.count() * num_clusters * num_dimensions <= MAX_BROADCAST_COORDINATES
    )

    def assign_clusters(centroids: DataFrame) -> DataFrame:
        return _assign_nearest_centroid(
            points.join(
                F.broadcast(centroids) if can_broadcast else centroids, group_col
            )
        )

    exponential_sample = -F.log(
        (hash_bucket(_RANDOM_RESOLUTION, key_col, F.size("centres")) + 1)
        / (_RANDOM_RESOLUTION + 1)
    )
    next_centroid = F.min_by(
        "vector", F.try_divide(exponential_sample, "squared_distance")
    )
    for _ in range(num_clusters - 1):
        extended_centroids = F.array_compact(
            F.array_append(F.first("centres"), next_centroid)
        )
        centroids = materialize(
            assign_clusters(centroids)
            .groupBy(group_col)
            .agg(extended_centroids.alias("centres"))
        )

    # Round so that floating-point summation order cannot shift a centroid whose points are unchanged.
    mean_vector = F.array(
        *(
            F.round(F.avg(F.col("vector")[axis]), _CENTRE_DIGITS)
            for axis in range(num_dimensions)
        )
    )
    centroids = centroids.withColumns(
        {"cost": F.lit(float("inf")), "moving": F.lit(True)}
    )
    while not (unconverged := centroids.where("moving")).isEmpty():
        updated_centroids = (
            assign_clusters(unconverged)
            .groupBy(group_col, "cost", "cluster")
            .agg(mean_vector.alias("centre"), F.sum("squared_distance").alias("spread"))
            .groupBy(group_col)
            .agg(
                F.array_sort(F.collect_list("centre")).alias("centres"),
                F.sum("spread").alias("cost"),
                (F.sum("spread") < F.max("cost") * (1 - _ROUNDING_ERROR)).alias(
                    "moving"
                ),
            )
        )
        centroids = materialize(
            updated_centroids.unionByName(centroids.where("NOT moving")).hint(
                "rebalance"
            )
        )
    return assign_clusters(centroids.select(group_col, "centres")).drop("centres")


def _assign_nearest_centroid(points: DataFrame) -> DataFrame:
    def squared_distance(centroid: Column) -> Column:
        return F.aggregate(
            F.zip_with("vector", centroid, lambda a, b: a - b),
            F.lit(0.0),
            lambda acc, d: acc + d * d,
        )

    min_distance = F.array_min("_distances")
    return (
        points.withColumn("_distances", F.transform("centres", squared_distance))
        .withColumns(
            {
                "squared_distance": min_distance,
                "cluster": (F.array_position("_distances", min_distance) - 1).cast(
                    "int"
                ),
            }
        )
        .drop("_distances")
    )
