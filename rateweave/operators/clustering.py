"""K-means clustering of dense vectors, iterated as Spark jobs.

Each round is one pass over the cached points:

1. an Arrow-batched NumPy function gives every point its nearest centroid
   (ties to the lowest cluster number);
2. one grouped aggregate (combined map-side) returns, per cluster, the
   element-wise mean of its members and a fingerprint of who they are, so
   repeated assignments are noticed without storing them between rounds.

Only the k centroids (bounded by k) travel between the driver and the
executors.  The loop stops after a round that changes no assignment or after
``max_iter`` rounds.  A cluster that loses all members moves to the zero
vector.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateweave.session import ship_with_tasks

ship_with_tasks(__name__)

_ASSIGNMENT = T.StructType([T.StructField("cluster_id", T.IntegerType()), T.StructField("distance", T.DoubleType())])
# Points compared with the centroids at once, and those in a task, which may all come to it in one Arrow batch.
_SLICE, _TASK_POINTS = 512, 2048


@dataclass
class KMeansModel:
    centroids: list[list[float]]
    rounds: int
    converged: bool
    # What the last round assigned points to; ``centroids`` are the means of the members found then.
    assigned_to: list[list[float]]


def spread_points(points: DataFrame, at_most: int, id_col: str = "item_id") -> DataFrame:
    """The points, ``at_most`` so many, in parts of a size that doesn't grow with their number."""
    parts = max(math.ceil(at_most / _TASK_POINTS), points.sparkSession.sparkContext.defaultParallelism)
    return points.repartition(parts, id_col)


def _by_slices(run: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]):
    """A function of Arrow lists that gives ``run`` a matrix of at most ``_SLICE`` of them at a time."""
    def assign(vectors: pa.Array) -> pa.Array:
        found = []
        for begin in range(0, len(vectors), _SLICE):
            part = vectors.slice(begin, _SLICE)
            found.append(run(part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)))
        clusters, distances = (np.concatenate([f[i] for f in found]) if found else np.empty(0) for i in (0, 1))
        return pa.StructArray.from_arrays([pa.array(clusters.astype("int32")), pa.array(distances.astype("float64"))],
                                          ["cluster_id", "distance"])
    return F.arrow_udf(assign, _ASSIGNMENT)


def _nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centroid (lowest index on ties) and the squared distance."""
    dist = np.empty((x.shape[0], centroids.shape[0]))
    for c in range(centroids.shape[0]):
        diff = x - centroids[c]
        dist[:, c] = np.einsum("ij,ij->i", diff, diff)
    best = np.argmin(dist, axis=1)
    return best, dist[np.arange(x.shape[0]), best]


def kmeans_assign(points: DataFrame, centroids: list[list[float]], features: str = "features") -> DataFrame:
    """Nearest centroid (ties to the lowest number) and distance for every point."""
    centres = np.asarray(centroids, dtype=float)

    def run(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, squared = _nearest(x, centres)
        return best, np.sqrt(squared)
    return points.withColumn("_a", _by_slices(run)(F.col(features))).select(*points.columns, "_a.cluster_id", "_a.distance")


def kmeans_seed(points: DataFrame, k: int, order_by: str = "item_id", features: str = "features") -> list[list[float]]:
    """The vectors of the k points first in ``order_by`` order (the k-th is cluster k-1)."""
    rows = points.orderBy(order_by).select(features).limit(k).collect()
    if len(rows) < k:
        raise ValueError(f"k-means needs at least k={k} points, found {len(rows)}")
    return [list(r[0]) for r in rows]


def cluster_means(assigned: DataFrame, k: int, dim: int, features: str = "features",
                  id_col: str = "item_id") -> tuple[list[list[float]], dict]:
    """Member means per cluster (zero vector when empty), and a fingerprint of each cluster's members."""
    stats = (assigned.groupBy("cluster_id")
             .agg(vector_to_array(Summarizer.mean(array_to_vector(F.col(features)))).alias("mean"),
                  F.count(F.lit(1)).alias("n"),
                  F.sum(F.xxhash64(id_col).cast("decimal(38,0)")).alias("id_hashes"))
             .collect())
    means = [[0.0] * dim for _ in range(k)]
    for row in stats:
        means[row["cluster_id"]] = list(row["mean"])
    return means, {row["cluster_id"]: (row["n"], row["id_hashes"]) for row in stats}


def kmeans_fit(points: DataFrame, k: int = 10, max_iter: int = 100, features: str = "features",
               order_by: str = "item_id", on_round=None) -> KMeansModel:
    """Lloyd's iterations from the first k points, until assignments repeat.

    ``on_round(round, centroids, changed)`` is called after each round with
    the updated centroids and whether any point changed its cluster.
    """
    cached = points.select(order_by, features).persist()
    try:
        start = kmeans_seed(cached, k, order_by, features)
        dim = len(start[0])
        current, previous, members = start, None, None
        rounds, converged = 0, False
        while rounds < max_iter and not converged:
            rounds += 1
            means, found = cluster_means(kmeans_assign(cached, current, features), k, dim, features, order_by)
            converged = found == members
            previous, current, members = current, means, found
            if on_round is not None:
                on_round(rounds, means, not converged)
        return KMeansModel(current, rounds, converged, previous)
    finally:
        cached.unpersist()


def final_members(points: DataFrame, model: KMeansModel, features: str = "features") -> DataFrame:
    """Points with the cluster the last round put them in and the distance to that cluster's mean.

    Differs from :func:`kmeans_assign` only if the fit stopped before assignments repeated.
    """
    assigned_to, centroids = np.asarray(model.assigned_to, dtype=float), np.asarray(model.centroids, dtype=float)

    def run(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = _nearest(x, assigned_to)[0]
        return own, np.linalg.norm(x - centroids[own], axis=1)
    return points.withColumn("_a", _by_slices(run)(F.col(features))).select(*points.columns, "_a.cluster_id", "_a.distance")


def centroid_report(assigned: DataFrame, model: KMeansModel) -> DataFrame:
    """Per cluster 0..k-1: member count, centroid and sum of squared distances."""
    spark = assigned.sparkSession
    per = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_members"),
                                             F.sum(F.col("distance") * F.col("distance")).alias("sse"))
    clusters = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(model.centroids)],
                                     "cluster_id int, centroid array<double>")
    return clusters.join(per, "cluster_id", "left").select(
        "cluster_id", F.coalesce("n_members", F.lit(0)).alias("n_members"), "centroid",
        F.coalesce("sse", F.lit(0.0)).alias("sse"))
