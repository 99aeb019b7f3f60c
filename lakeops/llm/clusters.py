"""Vectors grouped around centroids, comparing only those whose centroid may have changed.

Each vector carries an upper bound on the distance to its own centroid and a lower bound on that to any other. When
centroids move, the lower bound has to give way. A full step of the fastest centroid would be safe but loose, so the
step is tightened per cluster: its vectors lie in a sphere, and in the plane through the sphere's centre and another
centroid's old and new place, no point of the sphere comes nearer to that centroid than the angle allows. Vectors
whose bounds overlap are compared with all centroids in exact integer arithmetic, so the result is that of the
plain method.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.session import shared_dir

#: Share of a distance that rounding may take from a bound.
ROUNDING = 1e-9
#: Components of this size and above would make squared distances overflow.
LARGEST = 1 << 27

STATE = "vec_id bigint, vector array<int>, cluster int, upper double, lower double"
SUMS = "cluster int, dimension int, total bigint, n bigint, radius double"


@dataclass
class Step:
    """Where the centroids are, how far each moved, and what each cluster's lower bounds lose by it."""
    centroids: np.ndarray
    moved: np.ndarray
    loosened: np.ndarray


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most that any other centroid's move brings it nearer to a point of the cluster's sphere.

    Seen from the middle of a move of length d, a point at the angle t to the move's direction gains d * cos(t) at
    most, and nothing beyond a right angle. The sphere spans asin(radius / distance) to each side of its centre.
    """
    move = (new - old).astype(float)
    length = np.sqrt((move ** 2).sum(axis=1))
    away = old[:, None].astype(float) - (old + new)[None] / 2
    distance = np.sqrt((away ** 2).sum(axis=2))
    scale = np.maximum(distance * length, 1e-300)
    angle = np.arccos(np.clip((away * move[None]).sum(axis=2) / scale, -1, 1))
    spread = np.arcsin(np.clip(radius[:, None] / np.maximum(distance, 1e-300), 0, 1))
    gain = length * np.where(radius[:, None] < distance, np.cos(np.clip(angle - spread, 0, np.pi / 2)), 1)
    np.fill_diagonal(gain, 0)
    return gain.max(axis=1)


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector to each centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def reassign(state: DataFrame, step: Step) -> DataFrame:
    """The vectors with their nearest centroid and new bounds."""
    width = step.centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), width)
            cluster, upper, lower = (batch.column(i).to_numpy(zero_copy_only=False).copy() for i in (2, 3, 4))
            upper += step.moved[cluster]
            lower -= step.loosened[cluster]
            unsure = np.flatnonzero(upper * (1 + ROUNDING) >= lower * (1 - ROUNDING))
            # The true distance to the own centroid settles many of them.
            upper[unsure] = np.sqrt(((vectors[unsure] - step.centroids[cluster[unsure]]) ** 2).sum(axis=1))
            unsure = unsure[upper[unsure] * (1 + ROUNDING) >= lower[unsure] * (1 - ROUNDING)]
            if len(unsure):
                found = squared(vectors[unsure], step.centroids)
                cluster[unsure] = found.argmin(axis=1)
                nearest = np.sort(found, axis=1)
                upper[unsure] = np.sqrt(nearest[:, 0])
                lower[unsure] = np.sqrt(nearest[:, 1]) if found.shape[1] > 1 else np.inf
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, (cluster, upper, lower))],
                                             ["vec_id", "vector", "cluster", "upper", "lower"])

    return state.mapInArrow(run, STATE)


def cluster_sums(state: DataFrame, k: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum of the vectors, their number and the largest upper bound of each cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n, radius = np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64), np.zeros(k)
        for batch in batches:
            cluster = batch.column(1).to_numpy()
            np.add.at(total, cluster, matrix(batch.column(0), width))
            n += np.bincount(cluster, minlength=k)
            np.maximum.at(radius, cluster, batch.column(2).to_numpy())
        at, dimension = np.divmod(np.arange(k * width, dtype=np.int32), width)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (at, dimension, total.ravel(), n[at], radius[at])],
                                         [c.split()[0] for c in SUMS.split(", ")])

    parts = state.select("vector", "cluster", "upper").mapInArrow(run, SUMS)
    total, n, radius = np.zeros((k, width), dtype=object), np.zeros(k, dtype=object), np.zeros(k)
    for r in parts.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                                       F.sum("n").alias("n"), F.max("radius").alias("radius")).collect():
        total[r["cluster"], r["dimension"]] = int(r["total"])
        n[r["cluster"]], radius[r["cluster"]] = r["n"], r["radius"]
    return total, n, radius


def integer_vectors(vectors: DataFrame, width: int, scale: int, column: str = "embedding") -> DataFrame:
    """vec_id and ``vector``, each component times ``scale`` and rounded down, of the vectors that are whole.

    Vectors of another width, and null ones or those with null or non-finite components, are left out. Components
    too large for exact squared distances stop the job.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    down = lambda x: F.floor(x.cast("double") * scale)
    whole = vectors.filter((F.size(column) == width) & F.forall(column, finite))
    fits = lambda x: F.when(F.abs(x.cast("double") * scale) < LARGEST, down(x).cast("int")).otherwise(
        F.raise_error(F.lit("vector component too large for exact distances")))
    return whole.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(column, fits).alias("vector"))


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (vec_id, ``vector`` of integers) with ``cluster`` and squared ``distance``, and the centroids.

    The first centroids are the ``k`` vectors (all, if fewer) whose ids have the smallest hash with ``seed``. Each
    round assigns every vector to its nearest centroid, ties to the smaller number, and moves each centroid to the
    mean of its vectors, rounded down; one without vectors stays. Then vectors are assigned once more. Repeated rows
    count each time. Without vectors there are no centroids.

    Only sums and radii of clusters reach the driver. Vectors are kept on the executors between rounds, in one copy at
    a time; a lost one is read and assigned again. The result is written to shared storage.
    """
    shared_dir(vectors.sparkSession)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(order, "vector").limit(k).collect()
    if not start:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), np.zeros((0, 0), dtype=np.int64)
    centroids = np.array([r["vector"] for r in start], dtype=np.int64)
    k, width = centroids.shape
    step = Step(centroids, np.zeros(k), np.zeros(k))
    unknown = vectors.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    state = reassign(unknown, step).persist()
    for _ in range(rounds):
        total, n, radius = cluster_sums(state, k, width)
        moved = np.array([[t // m for t in sums] if m else old.tolist() for sums, m, old in zip(total, n, step.centroids)], dtype=np.int64)
        if (moved == step.centroids).all():
            break
        own = np.sqrt(((moved - step.centroids).astype(float) ** 2).sum(axis=1))
        step = Step(moved, own, loosening(step.centroids, moved, radius * (1 + ROUNDING)))
        last, state = state, reassign(state, step).persist()
        state.count()
        last.unpersist()
    place = F.element_at(F.array(*(F.array(*map(F.lit, c)) for c in step.centroids.tolist())), F.col("cluster") + 1)
    apart = F.zip_with("vector", place, lambda a, b: (a.cast("bigint") - b) * (a.cast("bigint") - b))
    distance = F.aggregate(apart, F.lit(0).cast("bigint"), lambda s, x: s + x)
    found = state.select("vec_id", "cluster", distance.alias("distance")).checkpoint()
    state.unpersist()
    return found, step.centroids


def centroid_hash(centroid: np.ndarray) -> str:
    """SHA-256 of the components as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
