"""Cluster ships by voyage count, mean voyage duration and mean container count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from voyagemart.functions.sql import exprs
from voyagemart.plans.star import Star
from voyagemart.runtime.scratch import checkpoint

# Counts span orders of magnitude, so they are log-transformed.
_FEATURES = (
    "ln(1 + voyages)",
    "coalesce(mean_days, 0)",
    "ln(1 + greatest(mean_containers, 0))",
)

Point = list[float]


def segment_ships(star: Star, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each ship's activity metrics and zero-based ``segment``, from k-means on standardised features.

    No segment is empty as long as there are at least ``num_segments`` distinct feature vectors.
    """
    ships = checkpoint(
        star.facts("idbarco", "numdias", "numcontentores")
        .groupBy("idbarco")
        .agg(
            *exprs(
                "count(*) AS voyages",
                "avg(numdias) AS mean_days",
                "avg(numcontentores) AS mean_containers",
            )
        )
    )
    feature_stats = ships.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in _FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return ships.selectExpr("*", "0 AS segment")
    scaled_features = (
        f"({feature} - {mean!r}D) / {stddev!r}D" if stddev > 1e-12 else "0D"
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    )
    points = ships.selectExpr("*", f"array({', '.join(scaled_features)}) AS point")
    model = KMeans(k=num_segments, seed=seed, tol=1e-2).fit(
        points.select(array_to_vector("point").alias("features"))
    )
    centroids = _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )
    return points.selectExpr(
        *ships.columns, f"{_nearest_centroid_sql(centroids)} AS segment"
    )


def _squared_distances_sql(centroids: list[Point]) -> str:
    def squared_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )

    return f"array({', '.join(map(squared_distance_sql, centroids))})"


def _nearest_centroid_sql(centroids: list[Point]) -> str:
    return f"int(array_position({_squared_distances_sql(centroids)}, array_min({_squared_distances_sql(centroids)})) - 1)"


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Reseed each cluster that k-means left empty with the point currently farthest from its centroid."""
    while True:
        centroids = sorted(centroids)
        squared_error = f"array_min({_squared_distances_sql(centroids)})"
        nonempty_clusters = sorted(
            points.groupBy(*exprs(f"{_nearest_centroid_sql(centroids)} AS segment"))
            .agg(
                *exprs(
                    f"max(struct({squared_error} AS error, point)) AS worst",
                    "min(point) != max(point) AS divisible",
                )
            )
            .collect()
        )
        centroids = [centroids[row.segment] for row in nonempty_clusters]
        seed_candidates = [row.worst for row in nonempty_clusters if row.divisible]
        if len(centroids) == num_segments or not seed_candidates:
            return centroids
        centroids.append(max(seed_candidates).point)
