"""Exact k-means clustering of vectors, with most distance computations skipped.

Every vector remembers its nearest and its second nearest centroid, an upper bound
on the distance to the first and a lower bound on the distance to all others
(Borgelt, 2020).  After the centroids have moved, the bounds are widened by how
far; while the upper one stays below the lower one, the vector keeps its centroid
unseen.  Otherwise the search starts from the closer of the two remembered
centroids and scans its neighbours in order of distance, within a ball that
shrinks with each closer centroid found.

Components are integers, and so are the distances that decide; the floating-point
bounds only tell what need not be looked at, and have room for rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import written

STATE = "id {id}, vector array<long>, cluster int, second int, upper double, lower double, distance long"
# Beyond this a sum of squares could leave the range of 64 bits.
LARGEST = 1 << 27
ROOM = 1e-9


@dataclass(frozen=True)
class Settings:
    """``scale`` turns components into integers; ``seed`` chooses the first centroids."""

    clusters: int = 40
    size: int = 64
    scale: int = 256
    rounds: int = 5
    seed: int = 2


def squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, row by row."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


def search(vectors: np.ndarray, start: np.ndarray, other: np.ndarray, centroids: np.ndarray, order: np.ndarray,
           between: np.ndarray) -> tuple[np.ndarray, ...]:
    """(nearest, second, squared distances to both) of each vector.

    ``start`` and ``other`` are two centroids known to be near; ``order`` lists every
    centroid's neighbours from near to far, and ``between`` their distances.  Of equally
    near centroids the smaller number counts as nearer.
    """
    first, second = start.copy(), other.copy()
    near, next_near = squares(vectors, centroids[first]), squares(vectors, centroids[second])
    swap = (next_near < near) | ((next_near == near) & (second < first))
    first[swap], second[swap] = other[swap], start[swap]
    near[swap], next_near[swap] = next_near[swap], near[swap]
    origin, to_origin = first.copy(), np.sqrt(near)
    open_rows = np.arange(len(vectors))
    for step in range(1, len(centroids)):
        # A centroid outside this ball is farther than the second nearest so far.
        ball = (to_origin[open_rows] + np.sqrt(next_near[open_rows])) * (1 + ROOM) + ROOM
        open_rows = open_rows[between[origin[open_rows], step] <= ball]
        if not len(open_rows):
            break
        tried = order[origin[open_rows], step]
        new = tried != second[open_rows]
        rows, tried = open_rows[new], tried[new]
        found = squares(vectors[rows], centroids[tried])
        best = (found < near[rows]) | ((found == near[rows]) & (tried < first[rows]))
        better = ~best & ((found < next_near[rows]) | ((found == next_near[rows]) & (tried < second[rows])))
        at = rows[best]
        second[at], next_near[at] = first[at], near[at]
        first[at], near[at] = tried[best], found[best]
        second[rows[better]], next_near[rows[better]] = tried[better], found[better]
    return first, second, near, next_near


def neighbours(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each centroid's neighbours from near to far, itself first, and their distances."""
    apart = np.sqrt([squares(centroids, centroid) for centroid in centroids])
    np.fill_diagonal(apart, -1)
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, axis=1)


def assigned(state: DataFrame, centroids: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """The vectors with their nearest centroids; ``moved`` tells how far each centroid went
    since the last assignment, and is None for the first."""
    order, between = neighbours(centroids)
    names = ["id", "vector", "cluster", "second", "upper", "lower", "distance"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, centroids.shape[1])
            cluster, second, upper, lower = (batch.column(k).to_numpy(zero_copy_only=False).copy() for k in (2, 3, 4, 5))
            if len(centroids) == 1:
                cluster[:] = second[:] = 0
            elif moved is None:
                lost = np.arange(len(vectors))
            else:
                upper += moved[cluster]
                farthest, runner_up = np.argsort(-moved, kind="stable")[:2]
                lower -= np.where(cluster == farthest, moved[runner_up], moved[farthest])
                lost = np.flatnonzero(upper * (1 + ROOM) + ROOM >= lower)
                upper[lost] = np.sqrt(squares(vectors[lost], centroids[cluster[lost]]))
                lost = lost[upper[lost] * (1 + ROOM) + ROOM >= lower[lost]]
            if len(centroids) > 1 and len(lost):
                cluster[lost], second[lost], near, next_near = search(vectors[lost], cluster[lost], second[lost], centroids, order, between)
                upper[lost], lower[lost] = np.sqrt(near), np.sqrt(next_near)
            distance = squares(vectors, centroids[cluster])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, (cluster, second, upper, lower, distance))], names)

    return state.mapInArrow(rows, STATE.format(id=state.schema["id"].dataType.simpleString()))


def whole_vectors(table: DataFrame, key: str, vector: str, settings: Settings) -> DataFrame:
    """(id, vector) of the usable vectors, in integers.

    Left out are null vectors, those of another length, and those with a component
    that is null, not finite, or too large for exact distances.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * settings.scale)
    usable = (F.size(vector) == settings.size) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return table.where(F.coalesce(usable, F.lit(False))).select(
        F.col(key).alias("id"), F.transform(scaled, lambda x: F.floor(x)).alias("vector"))


def cluster(table: DataFrame, key: str = "vec_id", vector: str = "embedding", settings: Settings = Settings()) -> DataFrame:
    """One row per usable vector: its key, cluster, distance, cluster_inertia, inertia and centroid.

    ``distance`` is the squared distance to the cluster's centroid in scaled integers,
    ``cluster_inertia`` and ``inertia`` are its sums over the cluster and over all.
    The first centroids are the vectors whose keys have the smallest hashes; with
    fewer vectors than clusters, every vector is one.  A cluster that loses its
    vectors keeps its centroid.  A null key hashes like the text ``null``; repeated
    rows count each.  Other columns are not read.
    """
    vectors = whole_vectors(table, key, vector, settings)
    name = F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null")))
    first = vectors.orderBy(F.sha2(name, 256), "vector").limit(settings.clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, settings.size)
    state, moved = vectors.select("id", "vector", F.lit(0).alias("cluster"), F.lit(min(1, max(0, len(first) - 1))).alias("second"),
                                  F.lit(0.0).alias("upper"), F.lit(0.0).alias("lower"), F.lit(0).cast("long").alias("distance")), None
    for _ in range(settings.rounds if first else 0):
        state = written(assigned(state, centroids, moved), "clusters")
        sums = state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(*(F.sum(F.col("vector")[k]) for k in range(settings.size))).alias("sums"))
        before = centroids.copy()
        for row in sums.collect():
            centroids[row.cluster] = [total // row.n for total in row.sums]
        moved = np.sqrt(squares(centroids, before))
    if first:
        state = written(assigned(state, centroids, moved), "clusters")
    totals = {row.cluster: row.total for row in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    found = [(k, totals.get(k, 0), sum(totals.values()), centroid) for k, centroid in enumerate(centroids.tolist())]
    per_cluster = table.sparkSession.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (state.join(F.broadcast(per_cluster), "cluster")
            .select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
