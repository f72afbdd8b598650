"""K-means clustering of courses by grade distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, expr, get, lit, max_by, struct

from courselens.operators import grades
from courselens.sources.scratch import materialize

SHARE_COLUMNS = {
    count.replace("_count", "_share"): count for count in grades.LETTER_MEASURES
}

# Clustering has converged once every centroid is within this distance of its cluster's mean.
_CONVERGENCE_TOLERANCE = 0.004
_MAX_ITERATIONS = 200

Centroids = Sequence[Sequence[float]]


def cluster_profiles(
    distributions: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Return each graded course's letter-grade shares, k-means ``cluster`` and ``distance`` from the cluster mean.

    Clusters are numbered from 1 by descending share of A grades and are never empty. Fewer than ``num_clusters``
    are returned only if there are fewer distinct profiles.
    """
    totals = grades.with_gpa(grades.sum_letter_counts(distributions, "course")).filter(
        "graded > 0"
    )
    profiles = materialize(
        totals.selectExpr(
            "course",
            *[f"{count} / graded AS {share}" for share, count in SHARE_COLUMNS.items()],
        )
    )
    if profiles.isEmpty():
        return profiles.selectExpr(
            "*", "CAST(NULL AS int) AS cluster", "CAST(NULL AS double) AS distance"
        )
    vectors = profiles.select(array_to_vector(array(*SHARE_COLUMNS)).alias("features"))
    # The default solver can crash when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE / 2,
        solver="row",
    ).fit(vectors)
    centroids, means = _refine_centroids(
        profiles,
        [centroid.tolist() for centroid in model.clusterCenters()],
        num_clusters,
    )
    means_by_a_share = sorted(means, reverse=True)
    nearest_index = _nearest_centroid(centroids)["index"]
    return profiles.withColumns(
        {
            "cluster": get(
                lit([means_by_a_share.index(mean) + 1 for mean in means]), nearest_index
            ),
            "distance": get(
                array(*[expr(_distance_sql(mean)) for mean in means]), nearest_index
            ),
        }
    )


def _refine_centroids(
    profiles: DataFrame, centroids: Centroids, num_clusters: int
) -> tuple[Centroids, Centroids]:
    """Iterate until the centroids converge with no empty cluster, and return them with the cluster means.

    k-means may leave a cluster empty; it is then reseeded with the profile furthest from its nearest centroid.
    """
    for _ in range(_MAX_ITERATIONS):
        assigned = profiles.withColumn("nearest", _nearest_centroid(centroids))
        clusters = sorted(
            assigned.groupBy("nearest.index").agg(*map(avg, SHARE_COLUMNS)).collect()
        )
        centroids, means = [centroids[cluster[0]] for cluster in clusters], [
            list(cluster[1:]) for cluster in clusters
        ]
        if (
            len(clusters) < num_clusters
            and len(clusters)
            < profiles.select(*SHARE_COLUMNS).distinct().limit(num_clusters).count()
        ):
            centroids.append(
                list(
                    assigned.agg(
                        max_by(struct(*SHARE_COLUMNS), "nearest.distance")
                    ).first()[0]
                )
            )
        elif max(map(math.dist, centroids, means)) > _CONVERGENCE_TOLERANCE:
            centroids = means
        else:
            return centroids, means
    raise ArithmeticError(f"the clusters did not settle within {_MAX_ITERATIONS} steps")


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates_sql = ", ".join(
        f"struct({_distance_sql(centroid)} AS distance, {index} AS index)"
        for index, centroid in enumerate(centroids)
    )
    return expr(f"array_min(array({candidates_sql}))")


def _distance_sql(centroid: Sequence[float]) -> str:
    return f"sqrt({' + '.join(f'pow({share} - ({value!r}D), 2)' for share, value in zip(SHARE_COLUMNS, centroid))})"
