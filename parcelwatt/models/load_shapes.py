"""K-means clustering of daily load shapes.

Clusters are initialized by bucketing shapes on their peak hour rather than by random sampling.
The result is therefore deterministic and never fits worse than that initial grouping.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from parcelwatt.storage.checkpoints import materialize

HOURS = 24
# Iteration stops when no shape changes cluster or no centroid moves further than this.
TOLERANCE = 0.0004

Centroids = Sequence[Sequence[float]]


def daily_shapes(profiles: DataFrame) -> DataFrame:
    """Return ``total_kwh`` and its hourly shares (``shape``) for each archetype with a positive total."""
    hourly_sums = ", ".join(
        f"sum(IF(hour_no = {hour}, kwh, 0D))" for hour in range(HOURS)
    )
    return (
        profiles.filter("kwh IS NOT NULL")
        .groupBy("bldg_id", F.hour("ts").alias("hour_no"))
        .agg(F.sum("kwh").alias("kwh"))
        .groupBy("bldg_id")
        .agg(F.sum("kwh").alias("total_kwh"), expr(f"array({hourly_sums}) AS hourly"))
        .filter("total_kwh > 0")
        .selectExpr(
            "bldg_id", "total_kwh", "transform(hourly, kwh -> kwh / total_kwh) AS shape"
        )
    )


def cluster_shapes(shapes: DataFrame, k: int = 4) -> DataFrame:
    """Add each shape's ``cluster_no``, its centroid (``centre``) and the ``distance`` to it.

    Clusters are numbered from 1 in order of their lowest ``bldg_id``. Each iteration is one
    aggregation and collects only the ``k`` centroids to the driver.
    """
    shapes = materialize(shapes)
    cluster_expr = f"(array_position(shape, array_max(shape)) - 1) * {k} DIV {HOURS}"
    clusters = _compute_centroids(shapes, cluster_expr)
    while clusters:
        centroids = _reseed_empty_clusters(
            shapes, [cluster.centre for cluster in clusters], k
        )
        cluster_expr = f"{_nearest_centroid_sql(centroids)}.place"
        previous_clusters, clusters = clusters, _compute_centroids(shapes, cluster_expr)
        max_shift = max(
            math.dist(cluster.centre, centroids[cluster.place]) for cluster in clusters
        )
        if max_shift <= TOLERANCE or {c.members for c in clusters} == {
            c.members for c in previous_clusters
        }:
            break

    sorted_clusters = sorted(clusters, key=lambda cluster: cluster.first_id)
    cluster_indices = f"CAST(array({', '.join(str(cluster.place) for cluster in sorted_clusters)}) AS array<int>)"
    final_centroids = _centroids_sql([cluster.centre for cluster in sorted_clusters])
    return (
        shapes.withColumn(
            "cluster_no",
            expr(f"int(array_position({cluster_indices}, {cluster_expr}))"),
        )
        .withColumn("centre", expr(f"element_at({final_centroids}, cluster_no)"))
        .withColumn("distance", expr(_distance_sql("centre")))
    )


def _compute_centroids(shapes: DataFrame, cluster_expr: str) -> list[Row]:
    hourly_means = ", ".join(f"avg(shape[{hour}])" for hour in range(HOURS))
    clusters = shapes.groupBy(expr(cluster_expr).alias("place")).agg(
        expr(f"array({hourly_means}) AS centre"),
        expr("min(bldg_id) AS first_id"),
        expr("bit_xor(xxhash64(bldg_id)) AS members"),
    )
    return sorted(clusters.collect())


def _reseed_empty_clusters(shapes: DataFrame, centroids: list, k: int) -> Centroids:
    """Reseed empty clusters with the shapes furthest from their nearest centroid."""
    while len(centroids) < k:
        distances = shapes.withColumn(
            "distance", expr(f"{_nearest_centroid_sql(centroids)}.distance")
        )
        furthest = distances.orderBy(desc("distance"), "bldg_id").first()
        if furthest.distance <= TOLERANCE:
            break
        centroids = [*centroids, furthest.shape]
    return centroids


def _centroids_sql(centroids: Centroids) -> str:
    array_exprs = (
        f"array({', '.join(f'{share!r}D' for share in centroid)})"
        for centroid in centroids
    )
    return f"CAST(array({', '.join(array_exprs)}) AS array<array<double>>)"


def _distance_sql(centroid: str) -> str:
    squared_diffs = f"zip_with(shape, {centroid}, (a, b) -> (a - b) * (a - b))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"


def _nearest_centroid_sql(centroids: Centroids) -> str:
    candidate = f"named_struct('distance', {_distance_sql('c')}, 'place', i)"
    return f"array_min(transform({_centroids_sql(centroids)}, (c, i) -> {candidate}))"
